"""Resolve free-text queries to titles by exact or substring match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from reelshelf.functions.formulas import string_array_expr
from reelshelf.functions.text import strip

MAX_INLINE_PATTERNS = 200
NGRAM_LENGTHS = (1, 2, 4, 8)


def _find_substring_matches(
    titles: DataFrame, patterns: DataFrame, max_inline_patterns: int
) -> DataFrame:
    """Pair each title with every pattern (``needle``) that its ``folded`` text contains. Pairs may be duplicated.

    Up to ``max_inline_patterns`` are inlined as literals and matched in one scan. Beyond that, each pattern is keyed
    by its longest middle n-gram and each title by all its n-grams, and an equi-join yields the candidates to check.
    """
    inline_patterns = [row.needle for row in patterns.take(max_inline_patterns + 1)]
    if len(inline_patterns) <= max_inline_patterns:
        matches_expr = f"filter({string_array_expr(inline_patterns)}, needle -> contains(folded, needle))"
        return titles.selectExpr("*", f"explode({matches_expr}) AS needle")
    lengths_expr = f"array{NGRAM_LENGTHS}"
    pattern_ngrams = patterns.selectExpr(
        "needle", f"array_max(filter({lengths_expr}, n -> n <= length(needle))) AS n"
    ).selectExpr(
        "needle", "substring(needle, int((length(needle) - n) / 2) + 1, n) AS gram"
    )
    sliding_windows = regexp_extract_all(
        "folded", lit(f"(?s)(?=(.{{1,{max(NGRAM_LENGTHS)}}}))."), 1
    )
    title_ngrams = (
        titles.select("*", explode(array_distinct(sliding_windows)).alias("window"))
        .selectExpr("*", f"explode({lengths_expr}) AS n")
        .selectExpr(*titles.columns, "left(window, n) AS gram")
    )
    return (
        title_ngrams.join(pattern_ngrams, "gram")
        .filter("contains(folded, needle)")
        .drop("gram")
    )


def resolve_titles(
    requests: DataFrame,
    titles: DataFrame,
    max_inline_patterns: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Add to each request the ``match_kind`` and ``show_id`` of the title that best matches its ``query_text``.

    Matching ignores case and surrounding whitespace. Exact matches take precedence over substring matches,
    and ties go to the earliest loaded title: the shortest ``show_id``, then the lowest.
    """
    normalized = requests.withColumn("needle", lower(strip("query_text")))
    patterns = normalized.select("needle").filter("needle != ''").distinct()
    sort_key = struct(
        (strip("folded") != col("needle")).alias("is_partial"),
        length("show_id"),
        "show_id",
    )
    candidates = _find_substring_matches(
        titles.selectExpr("show_id", "lower(title) AS folded"),
        patterns,
        max_inline_patterns,
    )
    resolved = normalized.join(
        candidates.groupBy("needle").agg(F.min(sort_key).alias("best")),
        "needle",
        "left",
    )
    match_kind_expr = "CASE WHEN best IS NULL THEN 'none' WHEN best.is_partial THEN 'substring' ELSE 'exact' END"
    return resolved.selectExpr(
        *requests.columns, f"{match_kind_expr} AS match_kind", "best.show_id AS show_id"
    )
