"""Data quality scoring for any table: completeness, validity, uniqueness and consistency.

A rule applies only if the table has the columns it needs. Every metric is rounded half-even to two
decimal places before further use; decimal arithmetic keeps rounding ties exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelshelf.catalog import VALID_YEAR_RANGE, RAW_SCHEMA, TITLE_TYPES
from reelshelf.functions.formulas import (
    identifier,
    literal,
    aliased_columns,
    isin_expr,
    percent,
    inline_rows_expr,
)
from reelshelf.operators.cleaning import MISPLACED_DURATION_PATTERN
from reelshelf.operators.combine import join_summaries
from reelshelf.operators.profiling import count_distinct_rows, nan_to_null
from reelshelf.sources.workspace import materialize

# The weight of each dimension in the score, and the minimum score for each grade.
WEIGHTS = {"completeness": 0.4, "validity": 0.3, "uniqueness": 0.2, "consistency": 0.1}
GRADES = {"A+": 97, "A": 93, "A-": 90, "B": 85, "C": 75, "D": 65}
FAILING_GRADE = "F"

# Each rule's column, and the condition under which a row passes.
VALIDITY_RULES = {
    "type_in_domain": ("type", isin_expr("string(type)", TITLE_TYPES)),
    "release_year_in_range": (
        "release_year",
        f"try_cast(release_year AS double) BETWEEN {VALID_YEAR_RANGE[0]} AND {VALID_YEAR_RANGE[1]}",
    ),
    "duration_value_positive": (
        "duration_value",
        "try_cast(duration_value AS double) > 0",
    ),
    "rating_not_duration": (
        "rating",
        f"(string(rating) RLIKE {literal(MISPLACED_DURATION_PATTERN)}) IS NOT TRUE",
    ),
}
EXPECTED_UNIT_EXPR = (
    "CASE string(type) WHEN 'Movie' THEN 'Minutes' WHEN 'TV Show' THEN 'Seasons' END"
)

QUALITY_METRICS = ("missing_cells_pct", "duplicate_pct", *WEIGHTS, "score")


def _rate_expr(part: str, whole: str = "n_rows") -> str:
    return f"CAST(bround({percent(part, whole)}, 2) AS decimal(5, 2))"


def _pass_count_exprs(df: DataFrame) -> dict[str, str]:
    return {
        rule: f"count_if({condition})"
        for rule, (column, condition) in VALIDITY_RULES.items()
        if column in df.columns
    }


def weighted_score_expr(weights: Mapping[str, float] = WEIGHTS) -> str:
    """Build a SQL expression for the weighted mean of the non-null dimension columns."""
    weighted_sum = " + ".join(
        f"coalesce({weight} * {dimension}, 0)" for dimension, weight in weights.items()
    )
    total_weight = " + ".join(
        f"if({dimension} IS NULL, 0, {weight})" for dimension, weight in weights.items()
    )
    return f"bround(try_divide({weighted_sum}, {total_weight}), 2)"


def grade(score: str) -> str:
    """Build a SQL expression that maps a score to its letter grade."""
    when_clauses = " ".join(
        f"WHEN {score} >= {min_score} THEN {literal(letter)}"
        for letter, min_score in GRADES.items()
    )
    return f"CASE {when_clauses} ELSE {literal(FAILING_GRADE)} END"


@dataclass(frozen=True)
class Measures:
    """One row of aggregate ``counts`` over a table with the given ``columns``, used to derive its quality metrics."""

    counts: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, count_repeats: bool = True) -> "Measures":
        """Aggregate a table's counts. Only ``count_repeats`` shuffles rows; disable it if duplicates are absent or irrelevant."""
        has_units = {"type", "duration_unit"} <= set(df.columns)
        consistent_expr = (
            f"count_if(string(duration_unit) = {EXPECTED_UNIT_EXPR})"
            if has_units
            else "bigint(NULL)"
        )
        non_null_counts = {
            f"filled_{i}": f"count({identifier(column)})"
            for i, column in enumerate(df.columns)
        }
        counts = nan_to_null(df).agg(
            *aliased_columns(
                n_rows="count(*)",
                n_consistent=consistent_expr,
                **non_null_counts,
                **_pass_count_exprs(df),
            )
        )
        if count_repeats:
            return cls(join_summaries(counts, count_distinct_rows(df)), df.columns)
        return cls(counts.selectExpr("*", "n_rows AS n_distinct_rows"), df.columns)

    def stored(self) -> "Measures":
        """Materialize the counts so that several reports can reuse them without rescanning the table."""
        return Measures(materialize(self.counts), self.columns)

    @property
    def _rules(self) -> list[str]:
        return [rule for rule in VALIDITY_RULES if rule in self.counts.columns]

    def pass_rates(self) -> DataFrame:
        """Return ``rule, n_passed, pass_pct`` for each validity rule that applies to the table."""
        pass_counts = {
            rule: rule if rule in self._rules else "bigint(NULL)"
            for rule in VALIDITY_RULES
        }
        entries = (
            {
                "rule": literal(rule),
                "n_passed": n,
                "pass_pct": f"double({_rate_expr(n)})",
            }
            for rule, n in pass_counts.items()
        )
        return self.counts.selectExpr(inline_rows_expr(entries)).filter(
            "n_passed IS NOT NULL"
        )

    def completeness(self, output_column: str = "filled_pct") -> DataFrame:
        """Return the percentage of non-null values in each column."""
        rates = {
            column: _rate_expr(f"filled_{i}") for i, column in enumerate(self.columns)
        }
        entries = (
            {"column_name": literal(column), output_column: f"double({rate})"}
            for column, rate in rates.items()
        )
        return self.counts.selectExpr(inline_rows_expr(entries))

    def scores(self, weights: Mapping[str, float] = WEIGHTS) -> DataFrame:
        """Return one row with the table's size, the four quality dimensions as percentages, ``score`` and ``grade``."""
        rules, n_columns = self._rules, len(self.columns)
        non_null_cells = " + ".join(f"filled_{i}" for i in range(n_columns))
        duplicate_rows = "n_rows - n_distinct_rows"
        dimensions = aliased_columns(
            completeness=f"coalesce({_rate_expr(non_null_cells, f'n_rows * {n_columns}')}, 0)",
            validity=(
                f"bround(({' + '.join(map(_rate_expr, rules))}) / {len(rules)}, 2)"
                if rules
                else "decimal(NULL)"
            ),
            uniqueness=f"100 - coalesce({_rate_expr(duplicate_rows)}, 0)",
            consistency=_rate_expr("n_consistent"),
        )
        derived = aliased_columns(
            missing_cells_pct="100 - completeness", duplicate_pct="100 - uniqueness"
        )
        scored = self.counts.select("*", *dimensions).select(
            "*", *derived, *aliased_columns(score=weighted_score_expr(weights))
        )
        sizes = aliased_columns(
            n_rows="n_rows", n_columns=str(n_columns), duplicate_rows=duplicate_rows
        )
        return scored.select(
            *sizes,
            *aliased_columns(
                **{metric: f"double({metric})" for metric in QUALITY_METRICS},
                grade=grade("score"),
            ),
        )


def assess_quality(df: DataFrame, weights: Mapping[str, float] = WEIGHTS) -> DataFrame:
    """Score and grade a table."""
    return Measures.of(df).scores(weights)


def compare_scores(scores: DataFrame) -> DataFrame:
    """Return ``metric, raw_value, clean_value, lift`` from the score rows of the raw and clean ``dataset``."""
    metrics = ("n_rows", "n_columns", *QUALITY_METRICS)
    unpivoted = scores.selectExpr(
        "dataset",
        inline_rows_expr(
            {"metric": literal(m), "value": f"double({m})"} for m in metrics
        ),
    )
    pivot_exprs = {
        f"{dataset}_value": f"max(CASE WHEN dataset = '{dataset}' THEN value END)"
        for dataset in ("raw", "clean")
    }
    return (
        unpivoted.groupBy("metric")
        .agg(*aliased_columns(**pivot_exprs))
        .selectExpr("*", "bround(clean_value - raw_value, 2) AS lift")
    )


def compare_completeness(raw: Measures, clean: Measures) -> DataFrame:
    """Return ``column_name, raw_pct, clean_pct`` for every column in either table."""
    return join_summaries(
        raw.completeness("raw_pct"), clean.completeness("clean_pct"), by=["column_name"]
    )


def compute_daily_quality(delivery: DataFrame) -> DataFrame:
    """Compute completeness and rule failure counts per UTC day of ``sent_at``. Supports streaming DataFrames."""
    pass_counts = _pass_count_exprs(delivery)
    non_null_cells = " + ".join(f"count({column})" for column in RAW_SCHEMA.names)
    utc_day_expr = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"
    return (
        delivery.filter("sent_at IS NOT NULL")
        .groupBy(*aliased_columns(sent_day=utc_day_expr))
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                completeness=percent(non_null_cells, f"count(*) * {len(RAW_SCHEMA)}"),
                n_bad_type=f"count(*) - {pass_counts['type_in_domain']}",
                n_bad_year=f"count(*) - {pass_counts['release_year_in_range']}",
                n_leaked_ratings=f"count(*) - {pass_counts['rating_not_duration']}",
            )
        )
    )
