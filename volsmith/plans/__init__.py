"""End-to-end jobs: each reads the tables under a root folder and returns a DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame``, where ``root`` holds
``book_train.parquet``, ``trade_train.parquet``, ``vol_targets.parquet`` and the test
split's tables. Jobs whose result is fully determined by their inputs have a
reference statement in SQL beside them (``{job}.sql``), written for DuckDB over the
same tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
