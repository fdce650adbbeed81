"""Row-level validation rules and table-level data quality checks for cleaned data."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from reelshelf.catalog import DURATION_UNITS, VALID_YEAR_RANGE, TITLE_TYPES
from reelshelf.functions.formulas import (
    literal,
    aliased_columns,
    isin_expr,
    inline_rows_expr,
)

log = logging.getLogger(__name__)

# Each rule is a SQL predicate that is true when a row violates it. None of them can evaluate to null.
CLEAN_RULES = {
    "id_missing": "show_id IS NULL",
    "type_invalid": f"({isin_expr('type', TITLE_TYPES)}) IS NOT TRUE",
    "title_missing": "title IS NULL",
    "duration_invalid": "duration_unit IS NULL OR (duration_value > 0) IS NOT TRUE",
}
LOAD_RULES = {**CLEAN_RULES, "release_year_missing": "release_year IS NULL"}
DUPLICATE_ID_RULE = "id_repeated"

REQUIRED_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast_list",
    "country",
    "rating",
    "duration_value",
    "duration_unit",
    "primary_country",
    "primary_genre",
)


class InvalidCatalogError(ValueError):
    """Raised when a catalog fails critical checks. ``failures`` maps each failed check to its violation count."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{check} ({n_rows} rows)" for check, n_rows in failures.items()
        )
        super().__init__(f"The catalog failed critical checks: {details}")


def _failed_rules_expr(rules: Mapping[str, str]) -> Column:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {literal(rule)} END"
        for rule, condition in rules.items()
    )
    return expr(f"array_compact(array({case_exprs}))")


def filter_valid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.filter(f"NOT ({' OR '.join(rules.values())})")


def get_invalid_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the rows that violate any rule, with all violated rules listed in ``reasons``."""
    return df.filter(" OR ".join(rules.values())).withColumn(
        "reasons", _failed_rules_expr(rules)
    )


def find_load_violations(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per input row and violated load rule, including duplicate ids.

    First occurrences are joined back on the unique ``row_no``, so a heavily duplicated id does not skew the join.
    """
    first_occurrences = (
        cleaned_df.groupBy("show_id")
        .agg(*aliased_columns(row_no="min(row_no)"))
        .selectExpr("row_no", "true AS is_first")
    )
    flagged_df = cleaned_df.select(
        "row_no", "show_id", *aliased_columns(**LOAD_RULES)
    ).join(first_occurrences, "row_no", "left")
    rules = {
        **{rule: rule for rule in LOAD_RULES},
        DUPLICATE_ID_RULE: "show_id IS NOT NULL AND is_first IS NULL",
    }
    return flagged_df.select(
        "row_no", explode(_failed_rules_expr(rules)).alias("rule"), "show_id"
    )


def violations_per_rule(violations: DataFrame) -> DataFrame:
    """Count the rows from ``find_load_violations`` per rule, including rules with no violations."""
    rules = [*LOAD_RULES, DUPLICATE_ID_RULE]
    counts = violations.agg(
        *aliased_columns(
            **{rule: f"count_if(rule = {literal(rule)})" for rule in rules}
        )
    )
    return counts.selectExpr(
        inline_rows_expr(
            {"rule": literal(rule), "n_violations": rule} for rule in rules
        )
    )


def run_checks(
    cleaned_df: DataFrame, year_range: tuple[int, int] = VALID_YEAR_RANGE
) -> DataFrame:
    """Run seven data quality checks in one aggregation and return ``check_name, severity, n_violations, passed``."""
    any_null_expr = " OR ".join(
        f"{column} IS NULL"
        for column in REQUIRED_COLUMNS
        if column in cleaned_df.columns
    )
    critical_checks = {
        "show_id_unique": "count(*) - count(DISTINCT show_id)",
        "type_values_valid": f"count_if(NOT {isin_expr('type', TITLE_TYPES)})",
        "duration_unit_valid": f"count_if(NOT {isin_expr('duration_unit', DURATION_UNITS)})",
        "duration_value_positive": "count_if(duration_value < 1)",
        "no_nulls_in_key_columns": f"count_if({any_null_expr})",
    }
    soft_checks = {
        "release_year_in_range": f"count(*) - count_if(release_year BETWEEN {year_range[0]} AND {year_range[1]})",
        "date_added_mostly_parsed": "count_if(date_added IS NULL)",
    }
    results_expr = inline_rows_expr(
        {
            "check_name": literal(check),
            "severity": literal(severity),
            "n_violations": check,
            "passed": f"{check} = 0",
        }
        for severity, checks in (("critical", critical_checks), ("soft", soft_checks))
        for check in checks
    )
    return cleaned_df.agg(
        *aliased_columns(**critical_checks, **soft_checks)
    ).selectExpr(results_expr)


def enforce_checks(checks: DataFrame) -> dict[str, bool]:
    """Log a warning for each soft failure from ``run_checks``, and raise one error listing all critical failures.

    Returns whether each check passed.
    """
    results = checks.collect()
    failures = [result for result in results if not result.passed]
    for result in failures:
        if result.severity == "soft":
            log.warning(
                "Soft check %s failed on %d rows",
                result.check_name,
                result.n_violations,
            )
    critical_failures = {
        result.check_name: result.n_violations
        for result in failures
        if result.severity == "critical"
    }
    if critical_failures:
        raise InvalidCatalogError(critical_failures)
    return {result.check_name: result.passed for result in results}


def require_valid(
    cleaned_df: DataFrame, year_range: tuple[int, int] = VALID_YEAR_RANGE
) -> dict[str, bool]:
    """Validate a table before writing it: run the checks and pass the results to ``enforce_checks``."""
    return enforce_checks(run_checks(cleaned_df, year_range))
