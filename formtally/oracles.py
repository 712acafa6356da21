"""Reference SQL for the jobs, used to test them.

Each ``<job name>.sql`` file beside the plans and sources states in plain
SQL (DuckDB dialect, over views named after the input tables) what the job
of that name returns.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "sources" / "sql")


def reference_sql() -> dict:
    """Job name -> SQL text."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
