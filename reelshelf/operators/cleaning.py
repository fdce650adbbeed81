"""Transformations from a raw delivery to the clean catalog.

Every step except ``remove_duplicates`` is a row-level transformation, so the pipeline needs only one
shuffle and the steps work on both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    try_to_date,
    when,
    year,
)
from pyspark.sql.types import StringType

from reelshelf.catalog import CLEAN_SCHEMA, LIST_COLUMNS, NOT_RATED, RAW_SCHEMA, UNKNOWN
from reelshelf.functions.formulas import identifier, literal, aliased_columns, total
from reelshelf.functions.text import (
    LIST_SEPARATOR,
    first_item,
    join_items,
    split_list_items,
    null_if_empty,
    strip,
)
from reelshelf.operators.combine import join_summaries
from reelshelf.operators.ranking import deduplicate_by_key
from reelshelf.operators.validation import (
    CLEAN_RULES,
    LOAD_RULES,
    filter_valid_rows,
    get_invalid_rows,
)

FILLED_COLUMNS = ("director", "cast_list", "country")

# Source data formats: "74 min" in the rating column, "2 Seasons" and "March 4, 2020".
MISPLACED_DURATION_PATTERN = r"\A[0-9]+\p{IsWhite_Space}*(?i:min)\n?\z"
DURATION_PATTERN = r"([0-9]+)\p{IsWhite_Space}*([A-Za-z]+)"
DATE_PATTERN = r"\A[A-Za-z]+ +[0-9]{1,2}, +(?!0000)[0-9]{4}\z"
DATE_FORMAT = "MMMM d, yyyy"


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def strip_whitespace(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Trim the given string columns (all by default) and convert empty strings to null."""
    target_columns = _get_string_columns(rows) if columns is None else columns
    return rows.withColumns(
        {column: null_if_empty(strip(identifier(column))) for column in target_columns}
    )


def remove_duplicates(
    rows: DataFrame, key: str = "show_id", order_column: str = "row_no"
) -> DataFrame:
    """Keep the first row per ``key``. If that column is missing, deduplicate on all columns except ``order_column``."""
    key_columns = (
        [key]
        if key in rows.columns
        else [column for column in rows.columns if column != order_column]
    )
    return deduplicate_by_key(rows, key_columns, order_column)


def normalize_lists(
    rows: DataFrame, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Trim the items of comma-separated lists and drop empty items. An empty list becomes null."""
    existing_columns = [column for column in columns if column in rows.columns]
    return rows.withColumns(
        {
            column: null_if_empty(join_items(split_list_items(column)))
            for column in existing_columns
        }
    )


def repair_leaked_duration(rows: DataFrame) -> DataFrame:
    """Move durations misplaced in ``rating`` to ``duration`` and mark those titles as not rated."""
    is_misplaced = col("rating").rlike(MISPLACED_DURATION_PATTERN)
    return rows.withColumns(
        {
            "duration": when(is_misplaced, col("rating")).otherwise(col("duration")),
            "rating": when(is_misplaced, NOT_RATED).otherwise(col("rating")),
        }
    )


def split_duration(rows: DataFrame) -> DataFrame:
    """Add ``duration_value`` and ``duration_unit``. An unrecognized unit becomes null, but the value is kept."""
    unit = regexp_extract("duration", DURATION_PATTERN, 2)
    is_minutes = unit.rlike("(?i)^min$")
    is_seasons = unit.rlike("(?i)^seasons?$")
    return rows.withColumns(
        {
            "duration_value": regexp_extract("duration", DURATION_PATTERN, 1).try_cast(
                "int"
            ),
            "duration_unit": when(is_minutes, "Minutes").when(is_seasons, "Seasons"),
        }
    )


def fill_rating(rows: DataFrame) -> DataFrame:
    """Mark titles without a rating as not rated."""
    return rows.fillna(NOT_RATED, subset=["rating"])


def parse_date_added(rows: DataFrame) -> DataFrame:
    """Parse ``date_added`` as a date (null if invalid) and add ``year_added`` and ``month_added``."""
    date_string = when(
        col("date_added").rlike(DATE_PATTERN), regexp_replace("date_added", "  +", " ")
    )
    parsed_df = rows.withColumn("date_added", try_to_date(date_string, DATE_FORMAT))
    return parsed_df.withColumns(
        {"year_added": year("date_added"), "month_added": month("date_added")}
    )


def fill_missing(
    rows: DataFrame, columns: Sequence[str] = FILLED_COLUMNS, value: str = UNKNOWN
) -> DataFrame:
    """Fill nulls in frequently missing list columns with a placeholder, so those titles are still counted."""
    return rows.fillna(value, subset=list(columns))


def add_primary_values(rows: DataFrame) -> DataFrame:
    """Add the first listed country and genre, for reports that need one value per title."""
    source_columns = {"primary_country": "country", "primary_genre": "listed_in"}
    return rows.withColumns(
        {
            target: coalesce(first_item(source), lit(UNKNOWN))
            for target, source in source_columns.items()
        }
    )


def _null_count_expr(columns: Sequence[str]) -> str:
    return " + ".join(f"int({column} IS NULL)" for column in columns)


def _add_repair_flags(rows: DataFrame) -> DataFrame:
    """Flag the values that later steps will repair, since repairs cannot be detected from their output."""
    misplaced_flag = (
        col("rating").rlike(MISPLACED_DURATION_PATTERN).alias("leak_repaired")
    )
    return rows.select(
        "*",
        misplaced_flag,
        *aliased_columns(
            rating_filled="rating IS NULL",
            names_filled=_null_count_expr(FILLED_COLUMNS),
        ),
    )


def clean_rows(raw_df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Run all cleaning steps without validating rows. Columns outside the catalog schema pass through."""
    trimmed_key_df = strip_whitespace(raw_df, ["show_id"])
    return (
        (trimmed_key_df if keep_repeats else remove_duplicates(trimmed_key_df))
        .transform(
            strip_whitespace,
            [column for column in _get_string_columns(raw_df) if column != "show_id"],
        )
        .transform(normalize_lists)
        .transform(_add_repair_flags)
        .transform(repair_leaked_duration)
        .transform(split_duration)
        .transform(fill_rating)
        .transform(parse_date_added)
        .transform(fill_missing)
        .transform(add_primary_values)
    )


def accepted(cleaned_df: DataFrame) -> DataFrame:
    """Return the clean catalog: the rows that pass validation, projected to ``CLEAN_SCHEMA``."""
    return filter_valid_rows(cleaned_df, CLEAN_RULES).selectExpr(*CLEAN_SCHEMA.names)


def quarantined(cleaned_df: DataFrame) -> DataFrame:
    """Return the cleaned rows that fail validation, with their rejection ``reasons``."""
    return get_invalid_rows(
        cleaned_df.selectExpr("row_no", *CLEAN_SCHEMA.names), CLEAN_RULES
    )


def filter_loadable(cleaned_df: DataFrame) -> DataFrame:
    """Return the clean catalog rows that pass the store's load rules."""
    return filter_valid_rows(cleaned_df, LOAD_RULES).selectExpr(*CLEAN_SCHEMA.names)


def summarize_cleaning(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return a single-row summary of what ``clean_rows`` removed, repaired and filled in ``raw_df``."""
    invalid_predicate = " OR ".join(CLEAN_RULES.values())
    null_count_expr = _null_count_expr(FILLED_COLUMNS)
    raw_stats_df = raw_df.agg(
        *aliased_columns(rows_in="count(*)", nulls_before=total(null_count_expr))
    )
    cleaned_stats_df = cleaned_df.agg(
        *aliased_columns(
            first_rows="count(*)",
            rows_quarantined=f"count_if({invalid_predicate})",
            nulls_after=total(null_count_expr, where=f"NOT ({invalid_predicate})"),
            leaks_repaired="count_if(leak_repaired)",
            ratings_filled="count_if(rating_filled)",
            names_filled=total("names_filled"),
            dates_missing="count_if(date_added IS NULL)",
        )
    )
    new_columns = LIST_SEPARATOR.join(
        sorted(set(CLEAN_SCHEMA.names) - set(RAW_SCHEMA.names))
    )
    return join_summaries(raw_stats_df, cleaned_stats_df).selectExpr(
        "rows_in",
        "rows_in - first_rows AS repeats_removed",
        "rows_quarantined",
        "first_rows - rows_quarantined AS rows_out",
        "nulls_before",
        "nulls_after",
        "leaks_repaired",
        "ratings_filled",
        "names_filled",
        "dates_missing",
        f"{literal(new_columns)} AS new_columns",
    )
