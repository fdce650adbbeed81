"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare the jobs against them."""

from importlib.resources import files


def read_sql_query(name: str) -> str:
    """Return the query in ``sql/<name>.sql``. It expects views named after the input tables."""
    return (files("reelshelf.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
