"""What several operations share: table reads, stored intermediates, ranks in large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse.session import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, for sending its texts to Python workers 4 MB at a time.

    The executor and the worker each hold several copies of a batch, so Spark's own bound of
    many times that costs hundreds of megabytes.  This is a setting of the session; one that
    the session already has is left alone.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES, "4m")
    return docs


def with_rank(rows: DataFrame, within: list[str], order: list[str], name: str,
              parts: int = 256) -> DataFrame:
    """Adds a gapless rank from 0 within each group.

    A group is ranked in ``parts`` pieces whose sizes are then summed up, so a group that
    holds most rows still spreads over many tasks.  The rank follows no particular order.
    ``order`` must identify a row; ``within`` must not be null.  ``rows`` is read twice, so
    pass a stored table.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*within, "_part"]
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    ahead = sizes.select(*keys, (F.sum("_n").over(Window.partitionBy(*within).orderBy("_part"))
                                 - F.col("_n")).alias("_ahead"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(ahead, keys)
            .withColumn(name, F.col("_ahead") + F.col("_place"))
            .drop("_part", "_ahead", "_place"))


def unit_hash(seed: int, *cols: str) -> Column:
    """A repeatable number from 0 up to 1, evenly spread, for each value of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids``.  Few ids are sent to the texts, if Spark finds
    them small enough to broadcast; otherwise both sides are joined on doc_id."""
    return docs.join(stored(ids.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)
