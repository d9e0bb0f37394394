"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/NAME.sql`` states in plain SQL (DuckDB dialect, over views named
like the tables) what job ``NAME`` returns. A file may include another as a
subquery with ``{other}``. The statements are brute-force formulations -
single ordered windows, self-joins on the key - that are easy to read but not
how the jobs run at scale.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _body(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        lines = [ln for ln in f.read().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), _body(name))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
