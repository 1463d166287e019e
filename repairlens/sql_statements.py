"""Plain SQL statements of what some jobs compute, kept beside their code.

Each ``<name>.sql`` file in the package states the result of the job
``name`` in portable SQL over the model tables (DuckDB dialect), and serves as
an independent check of the Spark plan.  A first line
``-- requires: alias=other_name, ...`` makes another statement available to
the file as a named subquery.
"""

from __future__ import annotations

import os
import re

_ROOT = os.path.dirname(os.path.abspath(__file__))
_REQUIRES = re.compile(r"^--\s*requires:\s*(.+)$", re.MULTILINE)


def _index() -> dict[str, str]:
    found = {}
    for folder, _, files in os.walk(_ROOT):
        for f in files:
            if f.endswith(".sql"):
                found[f[:-4]] = os.path.join(folder, f)
    return found


def available() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(_index())


def sql_statement(name: str) -> str:
    """The SQL statement for ``name`` with its required statements inlined."""
    path = _index().get(name)
    if path is None:
        raise KeyError(f"no SQL statement named {name!r}")
    with open(path, encoding="utf-8") as fh:
        body = fh.read().strip().rstrip(";")
    match = _REQUIRES.search(body)
    if not match:
        return body
    parts = []
    for item in match.group(1).split(","):
        alias, _, dep = item.strip().partition("=")
        parts.append(f"{alias.strip()} AS (\n{sql_statement(dep.strip())}\n)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM (\n{body}\n)"
