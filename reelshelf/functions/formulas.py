"""Reusable Spark SQL expressions. Expressions are passed and returned as SQL strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECADE = "int(release_year div 10 * 10)"
YEARS_TO_ADD = "bigint(year_added) - release_year"
RUNTIME_MINUTES = "CASE WHEN duration_unit = 'Minutes' THEN duration_value END"


def aliased_columns(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{expr} AS {identifier(name)}") for name, expr in exprs.items()]


def identifier(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def isin_expr(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate testing ``value`` against the string ``choices``, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def string_array_expr(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal from ``values``."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def inline_rows_expr(rows: Iterable[dict[str, str]]) -> str:
    """Build a generator that explodes each input row into ``rows``, each mapping column names to expressions."""
    structs = (
        ", ".join(f"{literal(name)}, {expr}" for name, expr in row.items())
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def total(counts: str, where: str = "true") -> str:
    """Sum ``counts`` over the rows matching ``where``, returning 0 if none match."""
    return f"coalesce(sum(CASE WHEN {where} THEN {counts} END), 0)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if ``denominator`` is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def exp_entropy_expr(counts: str) -> str:
    """Compute the exponential Shannon entropy (effective number of groups) of positive ``counts``."""
    return f"exp(ln(sum({counts})) - sum({counts} * ln({counts})) / sum({counts}))"


def format_decimal_expr(value: str, decimals: int) -> str:
    """Format ``value`` to ``decimals`` places, with half-even rounding and no thousands separators."""
    return f"string(CAST(bround({value}, {decimals}) AS decimal(38, {decimals})))"
