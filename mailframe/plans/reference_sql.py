"""DuckDB statements that state what some jobs return, used to test the jobs.

Each ``<job>.sql`` file beside this module computes the same result as the
job of that name over the tables registered as views under their names.
Clock-dependent statements take the ``{as_of}`` placeholder.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(as_of: dt.datetime) -> dict[str, str]:
    """All reference statements, keyed by job name, with ``as_of`` filled in."""
    literal = f"TIMESTAMP '{as_of:%Y-%m-%d %H:%M:%S}'"
    return {p.stem: p.read_text().replace("{as_of}", literal) for p in sorted(_HERE.glob("*.sql"))}
