"""Independent statements of the queries' results in DuckDB SQL.

Each package keeps one ``sql/<name>.sql`` file per result beside the code that computes it. A file
may select from the raw tables and from any other file by its name. The tests compare both.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """The text of every SQL file by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def build_duckdb_sql(name: str) -> str:
    """One statement that computes the named result from the raw tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(sql: str) -> str:
    """``sql`` preceded by the definitions that it uses, directly or not."""
    needed: dict[str, str] = {}

    def collect(text: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(text):
            if name in definitions() and name not in needed:
                collect(definitions()[name])
                needed[name] = definitions()[name]

    collect(sql)
    if not needed:
        return sql
    steps = ",\n".join(f"{name} AS (\n{text})" for name, text in needed.items())
    return f"WITH {steps}\nSELECT * FROM (\n{sql}\n)"
