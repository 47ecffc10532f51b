"""DuckDB SQL equivalents of the queries. The tests cross-check the two implementations.

There is one file per result, querying views named after the input tables. A file may select from another file by
name, and ``$SPACE`` is a placeholder for the whitespace characters.
"""

import re
from importlib.resources import files

from hearthroll.functions.text import WHITE_SPACE

_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
)


def has_equivalent_sql(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named result, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if source not in ctes and has_equivalent_sql(source):
                add_cte(source)
        ctes[cte_name] = sql.replace("$SPACE", _WHITESPACE_SQL)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
