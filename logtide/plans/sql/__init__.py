"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the log tables as views named after them.  The
test suite runs these files in DuckDB and compares them with the Spark
queries of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
