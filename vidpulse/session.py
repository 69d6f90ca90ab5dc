"""Session settings the jobs rely on, and where they keep their own tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> SparkSession:
    """All instants are UTC; date arithmetic and text formatting follow the session
    zone, so the jobs pin it on whatever session they are given."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write on their own behalf.

    This is the cluster's checkpoint folder (`spark.checkpoint.dir`, or the
    context's checkpoint directory); when neither is set, the session's warehouse
    folder.  It is never a machine-local temporary folder.
    """
    for candidate in (
        spark.conf.get("spark.checkpoint.dir", None),
        spark.sparkContext.getCheckpointDir(),
        spark.conf.get("spark.sql.warehouse.dir", None),
    ):
        if candidate:
            return candidate.rstrip("/")
    raise RuntimeError("no shared folder: set spark.checkpoint.dir")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/vidpulse/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder on the cluster's shared storage and read back,
    so that neither a lost executor nor a second use repeats the work behind it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int | str = "*", app: str = "vidpulse",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and small runs, configured like the cluster one."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.vidpulse.parsePartitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("VIDPULSE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder (the context's, or the session's
    ``spark.checkpoint.dir``), this is a reliable `DataFrame.checkpoint`; without
    one, the rows are written as a Parquet table under the shared folder and read
    back.  Either way a lost executor does not force the upstream plan to rerun,
    and later plans that use the result start from a scan instead of repeating the
    whole upstream tree.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
