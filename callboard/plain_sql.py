"""Reference SQL that defines each query's expected result, for validation with DuckDB.

A package's ``sql`` folder holds one statement per result, named for what it computes. The
statements favor obvious correctness over performance and read the tables through views of the
same names. A header line such as ``-- uses: accepted_calls, usable_lines`` lists the other
statements that a statement depends on.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_HEADER_PATTERN = re.compile(r"-- uses: (.+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    header_match = _USES_HEADER_PATTERN.match(_load_statements()[name])
    return header_match[1].split(", ") if header_match else []


def has_plain_sql(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()


def build_plain_sql(name: str) -> str:
    """Build a single query with the named statement and its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = _get_dependencies(cte_name)
        pending.extend(dependencies[cte_name])
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
