"""Small test catalogs. All titles, people and malformed records are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from reelshelf.catalog import (
    ATTRIBUTES,
    INGEST_SCHEMA,
    LONG,
    RAW_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    STORE_SCHEMAS,
    TEXT,
    schema,
)
from reelshelf.sources.store import Store

OTHER_TABLES = ("orders", "lineitem", "events")
SCHEMAS = {
    **STORE_SCHEMAS,
    "raw_titles": INGEST_SCHEMA,
    "csv_records": RECORD_SCHEMA,
    "saved_requests": REQUEST_SCHEMA,
    **dict.fromkeys(OTHER_TABLES, schema(id=LONG, amount=DoubleType(), note=TEXT)),
}

Rows = list[dict]


def _to_arrow_table(rows: Rows, table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def create_df(
    spark: SparkSession, table_schema: StructType | str, rows: list
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(rows, table_schema), table_schema)


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), table_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_raw_row(row_no: int, show_id: str | None, **overrides) -> dict:
    """Build a valid raw row, with optional field overrides."""
    defaults = {
        "type": "Movie",
        "title": f"Title {row_no}",
        "director": "Ines Valk",
        "cast_list": "Omar Reet, Pia Lund",
        "country": "Norland",
        "date_added": "March 4, 2020",
        "release_year": 2019,
        "rating": "PG",
        "duration": "90 min",
        "listed_in": "Capers, Sagas",
        "description": "A baker plans a heist.",
    }
    return {"row_no": row_no, "show_id": show_id, **defaults, **overrides}


def build_store_tables(titles: Rows) -> dict[str, Rows]:
    """Normalize titles with ``genres``, ``countries``, ``directors`` and ``cast_list`` into the nine store tables."""
    titles = [
        {
            "show_id": f"s{n}",
            "type": "Movie",
            "title": f"T{n}",
            "release_year": 2020,
            **t,
        }
        for n, t in enumerate(titles, 1)
    ]
    tables = {"titles": titles}
    for attr in ATTRIBUTES:
        links = [
            (title["show_id"], name)
            for title in titles
            for name in title.get(attr.corpus_column, ())
        ]
        ids = {
            name: 10 * n
            for n, name in enumerate(dict.fromkeys(name for _, name in links), 1)
        }
        tables[attr.name_table] = [
            {attr.id_column: name_id, attr.name_column: name}
            for name, name_id in ids.items()
        ]
        tables[attr.link_table] = [
            {"show_id": show_id, attr.id_column: ids[name]} for show_id, name in links
        ]
    return tables


def build_store(spark: SparkSession, titles: Rows) -> Store:
    """Build an in-memory store from titles in the format accepted by ``build_store_tables``."""
    tables = build_store_tables(titles)
    return Store(lambda name: create_df(spark, STORE_SCHEMAS[name], tables[name]))


def csv_record(fields: list) -> str:
    """Serialize the fields as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


GENRES = [
    "Capers",
    "Sagas",
    "sagas",
    "Unknown",
    "Small-Studio Picks",
    "Épics",
    "All",
    "Sci-Fi & Co",
]
COUNTRIES = [
    "United States",
    "Norland",
    "Unknown",
    "unknown",
    "Östmark",
    "𝒵embla",
    "ｚ-land",
]
PEOPLE = [
    "Unknown",
    "Ines Valk",
    "ines valk",
    "Raúl Ötz",
    "Ива Лен",
    "O'Hare-Quin",
    "X",
    *(f"Kim No{n}" for n in range(25)),
]
WORDS = 'heist baker the of wedding café CAFÉ r2_d2 x 1984 星港 ghost ship orbit it\'s a\\b "so" line\nbreak 🎬'.split(
    " "
)
TITLES = [
    "Heist",
    "heist",
    " Heist ",
    "100% Heist",
    "A_B (20?)",
    "None",
    "Unknown",
    "Café 🎬",
    'The "Ship", II',
    "z" * 300,
]


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, "", "Synopsis to follow.", "It is as it is."])
    return " ".join(rng.choices(WORDS, k=rng.choice([1, 3, 6, 12, 200])))


def _generate_edge_case_store(rng: random.Random) -> dict[str, Rows]:
    titles = []
    for _ in range(260):
        added = rng.choice(
            [
                None,
                date(2015, 2, 28),
                date(2021, 12, 31),
                date(2022, 1, 1),
                *[date(2019, 7, 4)] * 4,
            ]
        )
        titles.append(
            {
                "type": rng.choice(["Movie", "Movie", "Movie", "TV Show", "Short"]),
                "title": rng.choice(TITLES),
                "date_added": added,
                "year_added": added and added.year,
                "month_added": added and added.month,
                "release_year": rng.choice(
                    [-15, 0, 1899, 1999, 2012, 2016, 2018, 2019, 2031]
                ),
                "rating": rng.choice([None, "NR", "UR", "R", "PG", "TV-MA", ""]),
                "duration_value": rng.choice(
                    [None, 1, 1, 80, 90, 95, 100, 104, 2_000_000_000]
                ),
                "duration_unit": rng.choice(
                    [None, "Minutes", "Minutes", "Minutes", "Seasons"]
                ),
                "description": _random_text(rng),
                "genres": rng.sample(GENRES, rng.choice([0, 1, 1, 3])),
                "countries": rng.sample(COUNTRIES, rng.choice([0, 1, 1, 2])),
                "directors": rng.sample(PEOPLE[:9], rng.choice([0, 1, 2])),
                "cast_list": rng.sample(PEOPLE, rng.choice([0, 0, 1, 2, 20])),
            }
        )
    tables = build_store_tables(titles + titles[:4] * 3)
    for attr in ATTRIBUTES:
        # Add a second id for a name, an unlinked name, orphan links (missing title, name or both) and duplicate links.
        names = tables[attr.name_table]
        links = tables[attr.link_table]
        names += [
            {**names[0], attr.id_column: 5},
            {attr.id_column: 7, attr.name_column: "Unlinked"},
        ]
        pairs = [
            (links[0]["show_id"], 5),
            ("gone", 10),
            ("gone", 20),
            ("s1", 9_999),
            ("S1", 9_998),
        ]
        links += [
            {"show_id": show_id, attr.id_column: name_id} for show_id, name_id in pairs
        ] + links[::9]
    return tables


def _generate_edge_case_delivery(rng: random.Random) -> Rows:
    def random_delimited_list(names: list[str]) -> str:
        return rng.choice([",", ", ", " ,\t, "]).join(
            rng.choices([*names, "", "New Name"], k=rng.choice([0, 1, 2, 4]))
        )

    dirty_values = {
        "type": [None, "movie", " TV Show\n", "TV Show"],
        "title": [None, "\u3000", *TITLES],
        "date_added": [
            None,
            "",
            "JULY  04,  2021 ",
            "February 30, 2020",
            "Mar 4, 2020",
            "March 4, 20",
            "May 1, 0001",
        ],
        "release_year": [None, 0, 1900, 2025, 2026],
        "rating": [
            None,
            " ",
            "74 min",
            "74MIN\n",
            "74 min\n\n",
            "74 mins",
            "99999999999 min",
        ],
        "duration": [
            None,
            "0 min",
            "1 Season",
            "1.5 SEASONS",
            "2h 10min",
            "about 007 min",
            "95",
            "99999999999 min",
        ],
    }
    rows = []
    for row_no in rng.sample(range(-5, 900), 320):
        show_id = rng.choice(
            [None, " ", "s1", "s1", " s2\t", "S2", *[f"s{rng.randrange(500)}"] * 12]
        )
        sent_at = rng.choice(
            [
                None,
                *(
                    datetime(2025, 9, 1, tzinfo=UTC) + timedelta(hours=h)
                    for h in (-1, 0, 23, 24)
                ),
            ]
        )
        overrides = {
            column: rng.choice(values)
            for column, values in dirty_values.items()
            if rng.random() < 0.25
        }
        pools = {
            "director": PEOPLE,
            "cast_list": PEOPLE,
            "country": COUNTRIES,
            "listed_in": GENRES,
        }
        list_fields = {
            column: rng.choice(
                [None, random_delimited_list(pool), random_delimited_list(pool)]
            )
            for column, pool in pools.items()
        }
        rows.append(
            make_raw_row(
                row_no,
                show_id,
                sent_at=sent_at,
                description=_random_text(rng),
                **overrides,
                **list_fields,
            )
        )
    return [
        *rows,
        *({**row, "row_no": row["row_no"] + 1_000} for row in rows[:9]),
        {"row_no": 5_000},
        {"row_no": 5_001},
    ]


def _generate_edge_case_records(raw_rows: Rows) -> Rows:
    texts = [
        csv_record([row.get(column) for column in RAW_SCHEMA.names]) for row in raw_rows
    ]
    texts += [
        ",".join(RAW_SCHEMA.names),
        '"show_id",type',
        "show_id2,Movie",
        "",
        " ",
        "s9,Movie",
        's9,NA,"N/A",na',
    ]
    texts += [
        texts[0] + ",",
        texts[1] + ",a,b",
        's9,"open',
        *(f"s9,Movie,T,,,,,{year}" for year in ("20l9", "2" * 11, "-7")),
    ]
    return [
        {"record_no": 3 * n, "file_name": f"part-{n % 3}.csv", "record_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_edge_case_requests(rng: random.Random) -> Rows:
    def random_filter(values: list) -> list | None:
        return rng.choice(
            [
                None,
                [],
                [None],
                *(rng.choices([*values, None, "Unlisted"], k=k) for k in (1, 3, 6)),
                None,
            ]
        )

    top_n_values = [None, -1, 0, 1, 3, 20]
    type_filters = [None, None, "All", "Movie", "TV Show", "movie"]
    queries = [
        None,
        "",
        "\t",
        "HEIST ",
        "%",
        "_",
        "(20?",
        "🎬",
        "e",
        "zzzzzzzzzz",
        "it's",
        "no such title",
        *TITLES,
    ]
    requests = [
        {
            "page": "recommend",
            "query_text": text,
            "top_n": rng.choice(top_n_values),
            "same_type": rng.choice([None, True, False]),
        }
        for text in queries
    ]
    for text in [
        *queries,
        *(_random_text(rng) for _ in range(12)),
        "ines valk capers",
        "unknown",
    ]:
        requests.append(
            {
                "page": "search",
                "query_text": text,
                "top_n": rng.choice(top_n_values),
                "type_filter": rng.choice(type_filters),
            }
        )
    for _ in range(40):
        year_bounds = {
            bound: rng.choice([None, None, 1999, 2018])
            for bound in ("year_from", "year_to")
        }
        list_filters = {
            "ratings": random_filter(["R", "NR", ""]),
            "genre_names": random_filter(GENRES),
            "country_names": random_filter(COUNTRIES),
        }
        requests.append(
            {
                "page": "explore",
                "type_filter": rng.choice(type_filters),
                **year_bounds,
                **list_filters,
            }
        )
    requests += [
        {"page": "explore"},
        {"page": "home"},
        {"page": "search", "query_text": "heist", "top_n": 5_000},
    ]
    return [{"request_id": 7 * n, **request} for n, request in enumerate(requests)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate every input table with nulls, padding, ties, duplicates, orphans, non-Latin text and extreme values."""
    rng = random.Random(seed)
    raw_rows = _generate_edge_case_delivery(rng)
    amounts = [None, float("nan"), 1.5]
    notes = [None, "", "a", "long " * 40, "long " * 40 + "!"]
    other_tables = {
        name: [
            {
                "id": rng.choice([None, 1, 2]),
                "amount": rng.choice(amounts),
                "note": rng.choice(notes),
            }
            for _ in range(40)
        ]
        for name in OTHER_TABLES
    }
    return {
        **_generate_edge_case_store(rng),
        **other_tables,
        "raw_titles": raw_rows,
        "csv_records": _generate_edge_case_records(raw_rows),
        "saved_requests": _generate_edge_case_requests(rng),
    }
