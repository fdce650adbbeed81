"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

The statements live in the ``sql`` directories next to the jobs. They favour simplicity over
performance, and the tests compare each job's output with its statement's. A ``-- uses: a, b`` line
makes the statements ``a`` and ``b`` available as CTEs. ``{a over b}`` inlines statement ``a`` as a
subquery, with its input tables overridden by the ``WITH`` clause ``b``.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("reelshelf.plans") / "sql", files("reelshelf.streaming") / "sql")
_SUBQUERY_PATTERN = re.compile(r"\{(\w+) over (\w+)\}")


def _read_statement(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{name}.sql").is_file():
            return (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition of {name}.")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    statements = (
        _read_statement(name),
        *(
            _read_statement(override)
            for _, override in _SUBQUERY_PATTERN.findall(_read_statement(name))
        ),
    )
    directives = re.findall(r"^-- uses: (.+)$", "\n".join(statements), re.MULTILINE)
    direct_deps = [dep for directive in directives for dep in directive.split(", ")]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _expand_subqueries(name: str) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_read_statement(match[2])}SELECT * FROM ({build_sql_query(match[1])}))"

    return _SUBQUERY_PATTERN.sub(render_subquery, _read_statement(name))


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    }


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_expand_subqueries(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
