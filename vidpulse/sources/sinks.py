"""Writing staging and stored tables.

A staging table is replaced whole, content and schema, in the folder that holds it.  Only a
folder that this process has written itself is ever written over: each run stages in a folder of
its own (`vidpulse.plans.warehouse`).  Stored daily tables are appended to, partitioned by
date so that later reads of one day prune to its folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_written: set[str] = set()


def replace_staging(rows: DataFrame, path: str) -> DataFrame:
    """Make ``rows`` all that the staging table at ``path`` holds, and read them back.

    Fails if the folder has content that this process didn't write.
    """
    path = path.rstrip("/")
    rows.write.mode("overwrite" if path in _written else "errorifexists").parquet(path)
    _written.add(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_query(rows: DataFrame, path: str) -> DataFrame:
    """Drop and recreate a table from a query's rows, and read it back."""
    return replace_staging(rows, path)


def append_rows(rows: DataFrame, path: str, columns: Sequence[str],
                partition_col: str | None = None) -> None:
    """Append ``rows`` under an explicit column list, keeping what is stored."""
    writer = rows.select(*columns).write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
