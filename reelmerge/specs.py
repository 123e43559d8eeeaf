"""Reference queries in DuckDB SQL that define each job's expected output for the tests.

The queries live in each package's ``sql`` directory and favour clarity over speed. A
``-- uses: a, b`` directive includes other queries as CTEs, and ``a=other`` substitutes
``other`` for ``a`` in all subsequent queries. ``${name}`` is a placeholder for a caller-supplied parameter.
"""

import re
from pathlib import Path

_WHITESPACE = r"\t\n\x0B\f\r "
_TRIM_SQL = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# SQL macros available to the queries; each takes one column.
MACROS = {
    "title_key": (
        rf"regexp_replace(regexp_replace(lower({_TRIM_SQL}), '[^\p{{{{L}}}}\p{{{{N}}}}{_WHITESPACE}]', '', 'g'),"
        rf" '[{_WHITESPACE}]+', ' ', 'g')"
    ),
    "first_int": "try_cast(regexp_extract({0}, '[0-9]+') AS INTEGER)",
    "lenient_int": (
        rf"CASE WHEN regexp_full_match({_TRIM_SQL}, '[+-]?([0-9]+|[0-9]*\.[0-9]*)')"
        rf" THEN try_cast(regexp_replace({_TRIM_SQL}, '^([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END"
    ),
    "lenient_double": (
        rf"CASE WHEN regexp_full_match({_TRIM_SQL}, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')"
        rf" THEN try_cast({_TRIM_SQL} AS DOUBLE) END"
    ),
    "strict_amount": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS BIGINT) END",
    "utc_day": "make_timestamp(epoch_us({0}))::DATE",
}


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    macro_regex = rf"\b({'|'.join(MACROS)})\(([\w.\[\]]+)\)"
    return re.sub(
        macro_regex,
        lambda match: MACROS[match[1]].format(match[2]),
        path.read_text(encoding="utf-8"),
    )


def sql_spec(name: str, **params: object) -> str:
    """Build the named query with its dependencies as CTEs. It reads from views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, query_name: str) -> None:
        sql = re.sub(
            r"\$\{(\w+)\}", lambda match: str(params[match[1]]), _read_sql(query_name)
        )
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for entry in line.split(", "):
                dependency, _, override = entry.partition("=")
                if dependency not in ctes:
                    add_cte(dependency, override or dependency)
        ctes[alias] = sql

    add_cte("result", name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
