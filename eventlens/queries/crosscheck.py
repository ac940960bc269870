"""DuckDB SQL reference implementations of the queries, using the landing data and default settings.

Each file in `sql` contains one SELECT and can reference other files by name as tables. The placeholder
`{{silver_daily clean_bars=loaded}}` expands to the `silver_daily` query with `loaded` in place of `clean_bars`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)([\s\w=]+)\}\}")


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str, **table_overrides: str) -> str:
    """Build the SQL for the named query, with its dependencies defined as CTEs."""
    ctes = {
        table: f"SELECT * FROM {replacement}"
        for table, replacement in table_overrides.items()
    }

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for table in _TABLE_PATTERN.findall(sql):
            if table not in ctes and has_statement(table):
                add_cte(table)
        ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(_expand_placeholder, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{cte_sql})"
        for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_placeholder(placeholder: re.Match) -> str:
    return statement(
        placeholder[1], **dict(pair.split("=") for pair in placeholder[2].split())
    )
