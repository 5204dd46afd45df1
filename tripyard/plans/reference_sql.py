"""Reference SQL of the snapshot queries, for checking them with another
engine (the statements are written for DuckDB).

Each ``sql/<query>.sql`` file states what its query returns over the raw
tables ``green_trips`` and ``taxi_zones``; ``sql/_inputs.sql`` types them as
the snapshot and lookup loaders do.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """A self-contained statement: the typed inputs as CTEs, then the query."""
    inputs = (_DIR / "_inputs.sql").read_text().strip()
    body = (_DIR / f"{name}.sql").read_text().strip()
    if body[:4].upper() == "WITH":
        return f"WITH {inputs},\n{body[4:].lstrip()}"
    return f"WITH {inputs}\n{body}"
