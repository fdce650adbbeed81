"""Ingest CSV deliveries: split files into records, then parse the records into typed rows.

Each record is parsed independently. A malformed record therefore cannot affect others, keeps its
raw text for the supplier, and is validated the same way in batch and streaming jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace

from reelshelf.catalog import RAW_SCHEMA, RECORD_SCHEMA, TITLE_TYPES
from reelshelf.functions.formulas import literal, aliased_columns, isin_expr
from reelshelf.sources import files
from reelshelf.sources.workspace import materialize

# Tokens that suppliers use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,\r\n]*+)'
_FIELD_AFTER_COMMA_PATTERN = rf",({_FIELD_PATTERN})"
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_VALID_FIELD_COUNT_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(RAW_SCHEMA) - 1}}}+\z"
)
_EMPTY_OR_HEADER_PATTERN = r'\A(?:\z|("?)show_id\1(?:,|\z))'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
_ENDS_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_COMPLETE_FIELD_PATTERN = rf"\G{_FIELD_PATTERN}(,)"
_UP_TO_OPEN_QUOTE_PATTERN = rf'\A((?:{_FIELD_PATTERN},)*+)"'
_YEAR_FIELD_INDEX = RAW_SCHEMA.names.index("release_year")
_FULL_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},){{{_YEAR_FIELD_INDEX}}}[0-9]+(?:,{_FIELD_PATTERN}){{{len(RAW_SCHEMA) - _YEAR_FIELD_INDEX - 1}}}\r?\z"
_ID_AND_TYPE_PATTERN = rf"\A[^,]++,(?:{'|'.join(TITLE_TYPES)}),"

# A quote that is not closed within this many bytes is treated as a stray quote.
MAX_RECORD_BYTES = 16 << 20


def read_records(
    spark: SparkSession, source: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read ``record_no, file_name, record_text`` from a ``.parquet`` table of records or from CSV files.

    In a CSV file, a multiline record may extend at most ``max_record_bytes`` past its first line.
    """
    if not files.exists(spark, source):
        raise FileNotFoundError(
            f"No delivery at {source}: expected CSV files or a Parquet table of CSV records."
        )
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(RECORD_SCHEMA).parquet(source)
    return _split_files_into_records(spark, source, max_record_bytes)


def _line_flag_exprs(line: str) -> dict[str, str]:
    """Return SQL expressions that classify a line both as a record start and as a quoted field's continuation."""
    continuation = f"""('"' || {line})"""

    def rlike_expr(text: str, pattern: str) -> str:
        return f"{text} RLIKE {literal(pattern)}"

    def complete_field_count_expr(text: str) -> str:
        return f"regexp_count({text}, {literal(_COMPLETE_FIELD_PATTERN)})"

    has_open_quote = rlike_expr(line, _ENDS_IN_QUOTES_PATTERN)
    without_open_quote = (
        f"regexp_replace({line}, {literal(_UP_TO_OPEN_QUOTE_PATTERN)}, '$1')"
    )
    return {
        "n_bytes": f"octet_length({line}) + 1",
        "open_field_no": f"if({has_open_quote}, {complete_field_count_expr(line)} + 1, NULL)",
        "stands_alone": rlike_expr(
            f"if({has_open_quote}, {without_open_quote}, {line})", _FULL_RECORD_PATTERN
        ),
        "begins_title": rlike_expr(line, _ID_AND_TYPE_PATTERN),
        "stays_open": rlike_expr(continuation, _ENDS_IN_QUOTES_PATTERN),
        "ends_record": rlike_expr(continuation, _ENDS_RECORD_PATTERN),
        "n_fields": complete_field_count_expr(continuation),
    }


def _drop_stray_quotes(lines_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Flag the lines that start a multiline record in an ``opens`` column, ignoring stray quotes.

    The flag depends on the *stop* line: the next line on which an open quote does not stay open. That line must end
    the record, and the span up to it must be within the byte and field limits. Both are computed as reverse cumulative
    sums, first within each block and then over one summary row per block, so a span's size is a difference of two sums.

    Two stray quotes can also enclose a span within those limits. A span is therefore rejected if its last line is a
    complete record that starts with an id and a known type. Unless the quote opens the last field, which is free text,
    it is also rejected if its first and last lines are both complete records.
    """
    metrics = ("n_bytes", "n_fields")
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flags = ("ends_record", "stands_alone", "begins_title")
    block_window = f"OVER (PARTITION BY file, block ORDER BY line_no DESC {frame})"
    file_window = f"OVER (PARTITION BY file ORDER BY block DESC {frame})"

    def file_relative_stop_expr(stop_col: str) -> str:
        counts = ", ".join(
            f"{stop_col}.{metric}_after + {metric}_behind AS {metric}_after"
            for metric in metrics
        )
        return f"if({stop_col} IS NULL, NULL, struct({counts}, {', '.join(f'{stop_col}.{flag}' for flag in flags)}))"

    offsets_df = lines_df.select(
        "*",
        *aliased_columns(
            **{
                f"{metric}_after": f"coalesce(sum({metric}) {block_window}, 0)"
                for metric in metrics
            }
        ),
    )
    own_stop_expr = f"if(stays_open, NULL, struct(n_bytes_after, n_fields_after, {', '.join(flags)}))"
    stops_df = offsets_df.select("*", *aliased_columns(own_stop=own_stop_expr))
    lines_df = materialize(
        stops_df.select(
            "*", *aliased_columns(next_stop=f"last(own_stop, true) {block_window}")
        )
    )
    block_offset_exprs = {
        f"{metric}_behind": f"coalesce(sum({metric}) {file_window}, 0)"
        for metric in metrics
    }
    blocks_df = (
        lines_df.groupBy("file", "block")
        .agg(
            *aliased_columns(
                **{metric: f"sum({metric})" for metric in metrics},
                first_stop="max(own_stop)",
            )
        )
        .select("*", *aliased_columns(**block_offset_exprs))
        .select(
            "file",
            "block",
            *block_offset_exprs,
            *aliased_columns(
                later_stop=f"last({file_relative_stop_expr('first_stop')}, true) {file_window}"
            ),
        )
    )
    bytes_to_stop, fields_to_stop = (
        f"{metric}_after + {metric}_behind - stop.{metric}_after" for metric in metrics
    )
    starts_multiline_record = f"""
        stop.ends_record AND {bytes_to_stop} <= {max_record_bytes} AND open_field_no + {fields_to_stop} <= {len(RAW_SCHEMA)}
        AND NOT (stop.stands_alone AND (stop.begins_title OR stands_alone AND open_field_no < {len(RAW_SCHEMA)}))"""
    return (
        lines_df.join(blocks_df, ["file", "block"])
        .select(
            "*",
            *aliased_columns(
                stop=f"coalesce({file_relative_stop_expr('next_stop')}, later_stop)"
            ),
        )
        .select(
            "file",
            "block",
            "line_no",
            "stays_open",
            *aliased_columns(opens=f"({starts_multiline_record}) IS TRUE"),
        )
    )


def _propagate_quote_state(segments_df: DataFrame, window_spec: str) -> DataFrame:
    """Propagate the quote state across consecutive text segments, ordered by ``window_spec``.

    On input, ``if_outside`` and ``if_inside`` say whether a segment ends inside quotes when it starts
    outside or inside them. On output, they say whether it *starts* inside quotes, given the first
    segment's initial state. Each segment sets, toggles or preserves the state, so the result is the
    value from the last segment that set it, toggled once for each toggling segment since.
    """
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        segments_df.selectExpr(
            "*",
            f"count_if(if_outside AND NOT if_inside) {preceding_window} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"last(if(if_outside = if_inside, if_outside != flipped, NULL), true) {preceding_window} AS fixed",
        )
        .withColumns(
            {
                "if_outside": expr("coalesce(fixed, false) != flipped"),
                "if_inside": expr("coalesce(fixed, true) != flipped"),
            }
        )
        .drop("fixed", "flipped")
    )


def _split_files_into_records(
    spark: SparkSession, path: str, max_record_bytes: int
) -> DataFrame:
    """Split CSV files into records, numbered from 1 in file name and line order.

    Spark's multiline CSV reader assigns each file to a single task, regardless of size. This reads the
    files as lines in splittable blocks instead. Each block is evaluated for both initial quote states,
    and a pass over one summary row per block resolves which applies. A line with an unclosed quote that
    does not start a record matching the schema becomes its own record, so it cannot corrupt others.
    Record boundaries are computed from a few numbers per line, before any text is shuffled.
    """
    text_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            *aliased_columns(
                file="_metadata.file_path",
                block="_metadata.file_block_start",
                file_name="_metadata.file_name",
            ),
            *aliased_columns(
                line_no="monotonically_increasing_id()", **_line_flag_exprs("value")
            ),
            "value",
        )
    )
    lines_df = _drop_stray_quotes(text_df.drop("value", "file_name"), max_record_bytes)
    block_window_spec = "PARTITION BY file, block ORDER BY line_no"
    quote_states = ("outside", "inside")
    quote_state_df = _propagate_quote_state(
        lines_df.selectExpr("*", "opens AS if_outside", "stays_open AS if_inside"),
        block_window_spec,
    )
    record_count_exprs = {
        f"starts_{state}": f"count_if(NOT if_{state}) OVER ({block_window_spec})"
        for state in quote_states
    }
    lines_df = materialize(
        quote_state_df.select("*", *aliased_columns(**record_count_exprs))
    )
    block_summaries_df = lines_df.groupBy("file", "block").agg(
        *aliased_columns(
            **{
                f"if_{state}": f"max_by(if(if_{state}, stays_open, opens), line_no)"
                for state in quote_states
            }
        ),
        *aliased_columns(
            **{f"starts_{state}": f"max(starts_{state})" for state in quote_states}
        ),
    )
    n_record_starts = "if(inside, starts_inside, starts_outside)"
    blocks_df = (
        _propagate_quote_state(block_summaries_df, "PARTITION BY file ORDER BY block")
        .withColumnRenamed("if_outside", "inside")
        .selectExpr(
            "file",
            "block",
            "inside",
            f"sum({n_record_starts}) OVER (ORDER BY file, block) - {n_record_starts} AS earlier",
        )
    )
    record_text_expr = r"array_join(sort_array(collect_list(struct(block, line_no, value))).value, '\n')"
    return (
        lines_df.join(blocks_df, ["file", "block"])
        .join(text_df.select("line_no", "file_name", "value"), "line_no")
        .groupBy(
            *aliased_columns(record_no=f"earlier + {n_record_starts}"), "file_name"
        )
        .agg(regexp_replace(expr(record_text_expr), r"\r\z", "").alias("record_text"))
    )


def _unquote_expr(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def parse_records(
    records_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse and validate each record, setting its ``outcome`` to accepted, rejected or skipped.

    Accepted records have the twelve typed columns; rejected records have a ``reason`` and their ``record_text``.
    Fields are extracted with a regex because ``from_csv`` cannot distinguish too few fields from too many
    and alters some control characters.
    """
    fields_expr = (
        f"regexp_extract_all(',' || record_text, {literal(_FIELD_AFTER_COMMA_PATTERN)})"
    )
    unquoted_exprs = {
        name: _unquote_expr(f"get(fields, {index})")
        for index, name in enumerate(RAW_SCHEMA.names)
    }
    cast_exprs = {
        field.name: f"try_cast(if({isin_expr(field.name, null_tokens)}, NULL, {field.name}) AS {field.dataType.typeName()})"
        for field in RAW_SCHEMA
    }
    is_invalid_year = f"try_cast(release_year AS int) IS NULL AND NOT {isin_expr('release_year', null_tokens)}"
    validation_expr = f"""
        CASE WHEN record_text RLIKE {literal(_EMPTY_OR_HEADER_PATTERN)} THEN 'skipped'
             WHEN record_text RLIKE {literal(_VALID_FIELD_COUNT_PATTERN)}
                 THEN if(release_year IS NOT NULL AND {is_invalid_year}, 'bad_release_year', 'accepted')
             WHEN record_text RLIKE {literal(_VALID_QUOTING_PATTERN)} THEN 'too_many_fields'
             ELSE 'broken_quoting' END"""
    is_rejected = "verdict NOT IN ('accepted', 'skipped')"
    outcome_columns = aliased_columns(
        reason=f"if({is_rejected}, verdict, NULL)",
        record_text=f"if({is_rejected}, record_text, NULL)",
        outcome=f"if({is_rejected}, 'rejected', verdict)",
    )
    return (
        records_df.select("*", *aliased_columns(fields=fields_expr))
        .select(*RECORD_SCHEMA.names, *aliased_columns(**unquoted_exprs))
        .select(
            *RECORD_SCHEMA.names,
            *aliased_columns(**cast_exprs, verdict=validation_expr),
        )
        .select("record_no", "file_name", *RAW_SCHEMA.names, *outcome_columns)
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records as raw catalog rows, with their ``record_no`` and ``file_name``."""
    return parsed_df.filter("outcome = 'accepted'").selectExpr(
        "record_no", "file_name", *RAW_SCHEMA.names
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records, each with its ``reason``."""
    return parsed_df.filter("outcome = 'rejected'").select(
        *RECORD_SCHEMA.names, "reason"
    )


def tally(parsed_df: DataFrame) -> DataFrame:
    """Count each file's records by outcome, and its accepted records with a null ``date_added``."""
    outcome_count_exprs = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')"
        for outcome in ("accepted", "rejected", "skipped")
    }
    undated_count_expr = "count_if(outcome = 'accepted' AND date_added IS NULL)"
    return parsed_df.groupBy("file_name").agg(
        *aliased_columns(
            n_records="count(*)", **outcome_count_exprs, n_undated=undated_count_expr
        )
    )
