"""Typed reads of the landed and stored tables, each with its declared schema.

Reading with a schema keeps types stable across files and lets the Parquet scan
prune columns and push filters (dates, channel ids) down to the row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vidpulse import schemas


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.CHANNEL_WATCHLIST)


PARSE_PARTITIONS = "spark.vidpulse.parsePartitions"


def spread_bodies(df: DataFrame) -> DataFrame:
    """Deal landed responses over as many tasks as the session setting
    ``spark.vidpulse.parsePartitions`` says, before their bodies are parsed.

    It helps where few files with one large row group each would leave cores idle.
    Unset, the scan's own split stands.  Filters and column pruning still reach the scan.
    """
    n = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(n)) if n else df


def read_channel_responses(spark: SparkSession, path: str) -> DataFrame:
    return spread_bodies(_read(spark, path, schemas.CHANNEL_RESPONSES))


def read_search_responses(spark: SparkSession, path: str) -> DataFrame:
    return spread_bodies(_read(spark, path, schemas.SEARCH_RESPONSES))


def read_statistics_responses(spark: SparkSession, path: str) -> DataFrame:
    return spread_bodies(_read(spark, path, schemas.STATISTICS_RESPONSES))


def read_video_stats(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.VIDEO_STATS)


def read_subscriber_log(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.SUBSCRIBER_LOG)


def scan_table(spark: SparkSession, path: str, schema: T.StructType = schemas.VIDEO_STATS) -> DataFrame:
    """Every stored row as stored, typed by the table's declared schema."""
    return _read(spark, path, schema)


def landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four landed inputs of a run, keyed by table name."""
    return {
        "channel_watchlist": read_watchlist(spark, table_path(data_dir, "channel_watchlist")),
        "channel_responses": read_channel_responses(spark, table_path(data_dir, "channel_responses")),
        "search_responses": read_search_responses(spark, table_path(data_dir, "search_responses")),
        "statistics_responses": read_statistics_responses(
            spark, table_path(data_dir, "statistics_responses")),
    }
