"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states.

Each statement lives in `sql/<query>.sql` beside this module and reads the raw
tables as views named after them. Tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("clickmart.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
