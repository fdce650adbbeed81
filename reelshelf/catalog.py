"""Catalog table schemas, sentinel values and the four multi-valued attributes."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNKNOWN = "Unknown"
NOT_RATED = "NR"
TITLE_TYPES = ("Movie", "TV Show")
DURATION_UNITS = ("Minutes", "Seasons")
VALID_YEAR_RANGE = (1900, 2025)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMA = schema(
    show_id=TEXT,
    type=TEXT,
    title=TEXT,
    director=TEXT,
    cast_list=TEXT,
    country=TEXT,
    date_added=TEXT,
    release_year=INT,
    rating=TEXT,
    duration=TEXT,
    listed_in=TEXT,
    description=TEXT,
)

# Ingested rows are raw catalog rows prefixed with their arrival order and send timestamp.
INGEST_SCHEMA = schema(schema(row_no=LONG, sent_at=TimestampType()), RAW_SCHEMA)

RECORD_SCHEMA = schema(record_no=LONG, file_name=TEXT, record_text=TEXT)

CLEAN_SCHEMA = schema(
    show_id=TEXT,
    type=TEXT,
    title=TEXT,
    director=TEXT,
    cast_list=TEXT,
    country=TEXT,
    date_added=DATE,
    year_added=INT,
    month_added=INT,
    release_year=INT,
    rating=TEXT,
    duration=TEXT,
    duration_value=INT,
    duration_unit=TEXT,
    listed_in=TEXT,
    primary_genre=TEXT,
    primary_country=TEXT,
    description=TEXT,
)

TITLE_SCHEMA = schema(
    show_id=TEXT,
    type=TEXT,
    title=TEXT,
    date_added=DATE,
    year_added=INT,
    month_added=INT,
    release_year=INT,
    rating=TEXT,
    duration_value=INT,
    duration_unit=TEXT,
    description=TEXT,
)

REQUEST_SCHEMA = schema(
    request_id=LONG,
    page=TEXT,
    query_text=TEXT,
    top_n=INT,
    same_type=BooleanType(),
    type_filter=TEXT,
    year_from=INT,
    year_to=INT,
    ratings=ArrayType(TEXT),
    genre_names=ArrayType(TEXT),
    country_names=ArrayType(TEXT),
)


@dataclass(frozen=True)
class MultiValuedAttribute:
    """The table and column names of a multi-valued title attribute at each pipeline stage."""

    source_column: str
    name_table: str
    link_table: str
    id_column: str
    name_column: str
    corpus_column: str


GENRE = MultiValuedAttribute(
    "listed_in", "genres", "title_genres", "genre_id", "genre_name", "genres"
)
COUNTRY = MultiValuedAttribute(
    "country", "countries", "title_countries", "country_id", "country_name", "countries"
)
DIRECTOR = MultiValuedAttribute(
    "director",
    "directors",
    "title_directors",
    "director_id",
    "director_name",
    "directors",
)
ACTOR = MultiValuedAttribute(
    "cast_list", "actors", "title_cast", "actor_id", "actor_name", "cast_list"
)

ATTRIBUTES = (GENRE, COUNTRY, DIRECTOR, ACTOR)
LIST_COLUMNS = tuple(attribute.source_column for attribute in ATTRIBUTES)

STORE_SCHEMAS = {
    "titles": TITLE_SCHEMA,
    **{
        a.name_table: schema(**{a.id_column: LONG, a.name_column: TEXT})
        for a in ATTRIBUTES
    },
    **{a.link_table: schema(show_id=TEXT, **{a.id_column: LONG}) for a in ATTRIBUTES},
}
