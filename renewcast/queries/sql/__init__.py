"""DuckDB SQL reference implementations that the tests compare the Spark queries against.

The SQL is deliberately naive, using all-pairs joins and whole-group windows, so that its logic is
independent of the Spark code. Each file declares its dependencies in a ``-- uses:`` line and may
use these macros:

* ``{{date cell}}``, ``{{number cell}}`` and ``{{term cell}}`` parse a string value.
* ``{{each measures: sum($name) AS $name}}`` repeats an expression for a list of columns.
* ``{{query name}}`` inlines a subquery, whose table names resolve in the enclosing scope.
"""

import re
from importlib.resources import files
from string import Template

from renewcast import catalog
from renewcast.sources.layouts import DEALS, OPPORTUNITIES

_SQL_FOLDER = files(__name__)
_COLUMN_LISTS = {
    "terms": catalog.TERM_COLUMNS,
    "sources": catalog.SOURCE_COLUMNS,
    "stages": catalog.STAGE_COLUMNS,
    "sales": dict.fromkeys(catalog.SALES_COLUMNS),
    "measures": dict.fromkeys(catalog.MEASURES),
    "features": dict.fromkeys(catalog.FEATURES),
    "numeric": dict.fromkeys(catalog.NUMERIC_COLUMNS),
    "deal_columns": dict.fromkeys(DEALS.columns),
    "deal_dates": dict.fromkeys(DEALS.date_columns),
    "opportunity_dates": dict.fromkeys(OPPORTUNITIES.date_columns),
}


def names() -> set[str]:
    """Return the names of queries with a SQL file, excluding the fragments in ``parts``."""
    file_names = (file.name for file in _SQL_FOLDER.iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over views named after the input tables."""
    *deps, _ = _resolve_dependencies(name)
    ctes = ",\n".join(f"{dep} AS (\n{_render_template(dep)})" for dep in deps)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_template(name)})"
        if deps
        else _render_template(name)
    )


def _read_template(name: str) -> str:
    folder = _SQL_FOLDER if name in names() else _SQL_FOLDER / "parts"
    return (folder / f"{name}.sql").read_text()


def _resolve_dependencies(name: str) -> list[str]:
    """Return a template's transitive dependencies in topological order, followed by its name."""
    direct_deps = re.findall(
        r"\w+",
        "".join(re.findall(r"^-- uses:(.*)", _read_template(name), re.MULTILINE)),
    )
    all_deps = (
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    )
    return [*dict.fromkeys(all_deps), name]


def _render_template(name: str) -> str:
    def expand_each(match: re.Match) -> str:
        columns = _COLUMN_LISTS[match[1]].items()
        return ", ".join(
            Template(match[2]).substitute(name=n, title=t) for n, t in columns
        )

    def expand_parser(match: re.Match) -> str:
        return _render_template(f"read_{match[1]}").strip().replace("$cell", match[2])

    sql = re.sub(r"^--.*\n", "", _read_template(name), flags=re.MULTILINE)
    sql = re.sub(r"\{\{each (\w+):\s*((?:\{\{.*?\}\}|[^}])+)\}\}", expand_each, sql)
    sql = re.sub(r"\{\{(date|number|term) (\w+)\}\}", expand_parser, sql)
    return re.sub(
        r"\{\{query (\w+)\}\}", lambda match: f"({build_statement(match[1])})", sql
    )
