"""Reference implementations of the queries in plain, single-node SQL for DuckDB.

Each package keeps these statements in its ``sql`` folder, one file per result. They favour clear
correctness over speed, and the tests compare the Spark queries against them. A statement may read
the feed tables and, by name, the result of any other file.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"(?<!DISTINCT )\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def build_plain_sql(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it reads only the feed tables."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
