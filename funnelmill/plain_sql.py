"""Reference SQL for validating query results with DuckDB.

Each statement is a ``sql/<name>.sql`` file next to the query's code and reads the input datasets as
views. A first line such as ``-- uses: a, b as c`` includes other statements as CTEs, and
the parsing macros below can be called on a column name.
"""

import re
from pathlib import Path

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
_SLASH_DATE_PATTERN = r"\d\d?/\d\d?/\d{4}"

# Macros are expanded in order, so each may only call those defined after it.
_PARSING_MACROS = {
    "local_time": "(utc_time(@) - INTERVAL 3 HOUR)",
    "utc_time": (
        r"(CASE WHEN is_time(@) THEN try_cast(regexp_replace(trim(@, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
        r" - coalesce(try_cast(replace(regexp_extract(trim(@, ' '), '[+-]\d\d:\d\d$'), '+', '') || ':00'"
        r" AS INTERVAL), INTERVAL 0 HOUR) END)"
    ),
    "date_day_first": (
        "(CASE WHEN is_time(@) THEN try_cast(left(trim(@, ' '), 10) AS DATE)"
        " WHEN is_slashed(@) THEN try_strptime(trim(@, ' '), '%d/%m/%Y')::DATE END)"
    ),
    "date_month_first": (
        "(CASE WHEN is_time(@) THEN try_cast(left(trim(@, ' '), 10) AS DATE)"
        " WHEN is_slashed(@) THEN try_strptime(trim(@, ' '), '%m/%d/%Y')::DATE END)"
    ),
    "read_integer": r"(CASE WHEN regexp_full_match(@, ' *[+-]?\d+(\.0+)? *') THEN try_cast(@ AS INTEGER) END)",
    "strict_flag": "coalesce(lower(trim(@, ' ')) = 'true' OR is_number(@) AND regexp_matches(@, '[1-9]'), false)",
    "loose_flag": (
        "coalesce(NOT (lower(trim(@, ' ')) = 'false' OR is_number(@) AND NOT regexp_matches(@, '[1-9]')), true)"
    ),
    "is_number": r"regexp_full_match(@, ' *[+-]?\d+(\.\d+)? *')",
    "is_time": f"regexp_full_match(trim(@, ' '), '{_TIMESTAMP_PATTERN}')",
    "is_slashed": f"regexp_full_match(trim(@, ' '), '{_SLASH_DATE_PATTERN}')",
}


def build_sql_query(name: str) -> str:
    """Build a self-contained query for statement ``name``, with dependencies as CTEs and macros expanded."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    query = "WITH " + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    for macro, expansion in _PARSING_MACROS.items():
        query = re.sub(
            rf"\b{macro}\(([\w.]+)\)",
            expansion.replace("\\", r"\\").replace("@", r"\1"),
            query,
        )
    return f"{query}\nSELECT * FROM {name}"


def _collect_dependencies(reference: str, ctes: dict[str, str]) -> None:
    """Add a statement, referenced as ``name`` or ``name as alias``, to ``ctes`` after its dependencies."""
    name, _, alias = reference.partition(" as ")
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.*)", sql):
        for dependency in uses_match.group(1).split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(alias or name, sql)
