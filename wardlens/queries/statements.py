"""Reference implementations of the queries in DuckDB SQL, independent of the Spark code.

Each file in `sql/` may select from the input tables and from other files by name, and may use
the macros below, where `@` is a plain column name and `#` is the number of decimal places.
"""

import re
from functools import cache
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]+"
_STRIP_SQL = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"
)
_EXTRACT_NUMBER_SQL = r"regexp_extract(@, '^[\s\x0b]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0b]*$', 1)"
_PARSE_NUMBER_SQL = f"try_cast({_EXTRACT_NUMBER_SQL} AS DOUBLE)"
MACROS = {
    "stripped": _STRIP_SQL,
    "padded": f"(repeat('0', 6 - length({_STRIP_SQL})) || {_STRIP_SQL})",
    "titled": (
        rf"array_to_string(list_transform(regexp_extract_all({_STRIP_SQL}, '\pL+|\PL+|^$'), "
        "lambda run: upper(run[1]) || lower(run[2:])), '')"
    ),
    "number": f"(CASE WHEN {_PARSE_NUMBER_SQL} = 0 THEN 0 WHEN isfinite({_PARSE_NUMBER_SQL}) THEN {_PARSE_NUMBER_SQL} END)",
    "thousandths": "(round_even(round(@ * 1000, 6), 0) / 1000)",
    "half_up": "(round(round(@ * 1e#, 6)) / 1e#)",
    "tier": (
        "(CASE WHEN @ IS NULL THEN 'Unrated' WHEN @ >= 4 THEN 'High Performing' "
        "WHEN @ = 3 THEN 'Average' ELSE 'Below Average' END)"
    ),
}


@cache
def _load_sql_files() -> dict[str, str]:
    folder = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text() for file in folder.iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_files())


def get_statement(name: str) -> str:
    """Return the named SQL statement, expanded to depend only on the input tables."""
    return expand_sql(_load_sql_files()[name])


def expand_sql(sql: str) -> str:
    """Prepend the statements that `sql` depends on as CTEs and expand the macros."""
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in _load_sql_files() and name not in ctes:
                collect_ctes(_load_sql_files()[name])
                ctes[name] = f"{name} AS (\n{_load_sql_files()[name]})"

    collect_ctes(sql)
    if ctes:
        sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
    return re.sub(rf"\b({'|'.join(MACROS)})\((\w+)(?:, (\d))?\)", _expand_macro, sql)


def _expand_macro(call: re.Match) -> str:
    name, column, decimals = call.groups("")
    return MACROS[name].replace("@", column).replace("#", decimals)
