"""Where the daily job keeps its tables, and how it writes them safely.

Layout under one root folder (on shared storage):

* ``staging-<run>/``     - the staging tables of one run, and its rejected responses and items;
* ``video_stats/<write>/publish_month=<month>/`` - the video table.  A run writes only the
  months that it changes, to a new folder, and leaves the files of all others alone;
* ``channel_days/<write>/publish_month=<month>/`` - each channel's totals per publish day over the
  month folder of the same name.  A run changes them by what it changed in the videos;
* ``video_versions/``    - one small file for each version of the video table: which folder holds
  each month.  Two runs can't both add the next version, so neither loses the other's videos;
* ``subscriber_log/``, ``channel_ranking/`` - append-only, partitioned by date, on
  top of an optional read-only base table (the history the job started from);
* ``runs/``              - progress log: one row per completed run date.

Every write is either to a new folder or an append of rows that an anti join has
checked against what is stored, so rerunning a date after a stop at any point
leaves the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse import schemas
from vidpulse.operators.aggregates import (change_totals, channel_totals_from_days, totals_by_day,
                                            trailing_window)
from vidpulse.operators.joins import insert_new_videos, refresh_video_metrics, stored_and_staged
from vidpulse.sources.responses import ITEM_SCHEMAS, parse_landed
from vidpulse.sources.sinks import replace_staging

RUNS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("staging", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("job_name", T.StringType()),
])


CHANNEL_DAYS = T.StructType([
    T.StructField("publish_day", T.DateType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in (
        "view_count", "like_count", "comment_count", "with_view_count", "with_like_count",
        "with_comment_count", "videos")],
])

VERSIONS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("months", T.MapType(T.StringType(), T.StringType())),
])


def publish_month() -> Column:
    return F.coalesce(F.date_format("published_at", "yyyy-MM"), F.lit("none"))


class ConcurrentRun(RuntimeError):
    """Another run changed the video table first; nothing of this one was stored.  Run it again."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    video_base: str | None = None
    subscriber_base: str | None = None
    ranking_base: str | None = None

    def __post_init__(self) -> None:
        self.staging = self.path(f"staging-{uuid.uuid4().hex}")

    # --- paths ---------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # --- reads ---------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        """One of the job's own tables, or None before its first write."""
        try:
            return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def runs(self) -> DataFrame:
        return self._read(self.path("runs"), RUNS) or self._empty(RUNS)

    def run_dates(self) -> list[dt.date]:
        """The completed run dates."""
        return [r["run_date"] for r in self.runs().select("run_date").distinct().collect()]

    def version(self) -> tuple[int, dict[str, str]]:
        """The number of the video table's current version and the folder of each month."""
        try:
            row = (self.spark.read.schema(VERSIONS).json(self.path("video_versions"))
                   .orderBy(F.col("version").desc()).first())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return (row["version"], row["months"]) if row else (0, {})

    def videos(self, months: dict[str, str] | None = None) -> DataFrame:
        """The video table, or only the given month folders of it."""
        months = self.version()[1] if months is None else months
        paths = sorted(months.values()) or ([self.video_base] if self.video_base else [])
        if not paths:
            return self._empty(schemas.VIDEO_STATS)
        return self.spark.read.schema(schemas.VIDEO_STATS).parquet(*paths)

    def _days_of(self, month: str) -> str:
        """The folder with the totals per publish day of a month folder's videos."""
        return self.path("/".join(["channel_days", *month.rsplit("/", 2)[1:]]))

    def channel_days(self, months: dict[str, str], run_date=None, days: int = 7) -> DataFrame:
        """Each channel's totals per publish day over the given months; with ``run_date``, those of
        its trailing window at least.  Months without stored totals are summed up from their videos."""
        found, missing = self._empty(CHANNEL_DAYS), {}
        for month, path in months.items():
            totals = self._read(self._days_of(path), CHANNEL_DAYS)
            if totals is None:
                missing[month] = path
            else:
                found = found.unionByName(totals)
        if missing:
            videos = self.videos(missing)
            found = found.unionByName(totals_by_day(
                trailing_window(videos, run_date, days) if run_date else videos))
        return found

    def channel_totals(self, months: dict[str, str], run_date, days: int = 7) -> DataFrame:
        """Each channel's totals over the trailing window of a day, from its totals per publish day."""
        first = f"{dt.date.fromisoformat(str(run_date)) - dt.timedelta(days):%Y-%m}"
        recent = {m: path for m, path in months.items() if first <= m != "none"}
        return channel_totals_from_days(self.channel_days(recent, run_date, days), run_date, days)

    def _layered(self, base: str | None, name: str, schema: T.StructType) -> DataFrame:
        # A configured base has to exist: taking it for empty would log its rows again.
        stored = (self.spark.read.schema(schema).parquet(base).select(*schema.fieldNames())
                  if base else None)
        parts = [p for p in (stored, self._read(self.path(name), schema)) if p is not None]
        if not parts:
            return self._empty(schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def subscriber_log(self) -> DataFrame:
        return self._layered(self.subscriber_base, "subscriber_log", schemas.SUBSCRIBER_LOG)

    def ranking_store(self) -> DataFrame:
        return self._layered(self.ranking_base, "channel_ranking", schemas.CHANNEL_RANKING)

    # --- writes --------------------------------------------------------------
    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one of this run's staging tables, content and schema, and read it back."""
        return replace_staging(rows, f"{self.staging}/{name}")

    def parse(self, landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Parse the run's landed responses once and keep them as staging tables
        (typed items and outcomes, without the raw bodies), so the rejects and
        both stages read the parsed rows instead of parsing the JSON again."""
        parsed = parse_landed(landed)
        return {name: (self.replace(f"parsed_{name}", df) if name in ITEM_SCHEMAS else df)
                for name, df in parsed.items()}

    def write_months(self, videos: DataFrame) -> dict[str, str]:
        """Write video rows to a new folder for each publish month; return the folders.

        Rows are sorted by publish time inside each file, so the trailing-window
        filter of later reads skips row groups by their min/max statistics.
        """
        path = self.path(f"video_stats/{uuid.uuid4().hex}")
        (videos.select(*schemas.VIDEO_COLUMNS).withColumn("publish_month", publish_month())
         .hint("rebalance", "publish_month").sortWithinPartitions("publish_month", "published_at")
         .write.partitionBy("publish_month").parquet(path))
        written = self.spark.read.parquet(path).select(F.col("publish_month").cast("string")).distinct()
        return {r[0]: f"{path}/publish_month={r[0]}" for r in written.collect()}

    def merge_videos(self, stage: DataFrame, run_date, job_name: str, days: int = 7) -> dict[str, str]:
        """Merge a run's stored video stage into the video table as its next version, and return
        the months' folders.  Only months that hold a staged video, stored or new, are written."""
        number, months = self.version()
        stored = self.videos(months)
        later = [d for d in self.run_dates() if str(d) > str(run_date)]
        touched, old = None, stored
        if months:
            known = stored_and_staged(stored.select("video_id", "published_at"), stage)
            new = stage.select("video_id", "published_at")
            touched = {r[0] for r in known.union(new).select(publish_month()).distinct().collect()}
            old = (self.videos({m: path for m, path in months.items() if m in touched})
                   if touched & months.keys() else self._empty(schemas.VIDEO_STATS))
        new = insert_new_videos(stage, old, run_date, job_name)
        written = self.write_months(
            refresh_video_metrics(old, stage, run_date, job_name, days, later).unionByName(new))
        if months and written:
            before = stored_and_staged(old, stage)
            after = refresh_video_metrics(before, stage, run_date, job_name, days, later).unionByName(new)
            self.write_channel_days(change_totals(
                self.channel_days({m: path for m, path in months.items() if m in touched}), before, after), written)
        return self.add_version(number, {**months, **written})

    def write_channel_days(self, totals: DataFrame, months: dict[str, str]) -> None:
        """Write totals per publish day beside the month folders that they belong to."""
        path = self._days_of(next(iter(months.values()))).rsplit("/", 1)[0]
        month = F.coalesce(F.date_format("publish_day", "yyyy-MM"), F.lit("none"))
        (totals.select(*CHANNEL_DAYS.fieldNames()).withColumn("publish_month", month)
         .hint("rebalance", "publish_month").write.partitionBy("publish_month").parquet(path))

    def add_version(self, after: int, months: dict[str, str]) -> dict[str, str]:
        """Make ``months`` the video table, unless it has changed since version ``after``."""
        number = after + 1
        while not self._write_new(f"video_versions/{number:09d}.json",
                                  json.dumps({"version": number, "months": months})):
            # A file without content is left of a run that died on writing it, if it stays so.
            time.sleep(2)
            if self.version()[0] > after:
                raise ConcurrentRun(f"the video table has had version {self.version()[0]} since this run "
                                    f"started from version {after}; run it again")
            number += 1
        return months

    def _write_new(self, name: str, text: str) -> bool:
        """Write a small file that doesn't exist yet; of two writers only one succeeds."""
        file = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        try:
            out = file.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(file, False)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            return False
        out.write(bytearray(text.encode()))
        out.close()
        return True

    def append(self, name: str, rows: DataFrame, partition_col: str,
               schema: T.StructType) -> None:
        """Append rows in files for each value of ``partition_col``.  They are dealt out by it
        first; else every task would write a file for every date of a catch-up."""
        (rows.select(*schema.fieldNames()).hint("rebalance", partition_col).write.mode("append")
         .partitionBy(partition_col).parquet(self.path(name)))

    def append_snapshots(self, rows: DataFrame) -> None:
        self.append("subscriber_log", rows, "snapshot_date", schemas.SUBSCRIBER_LOG)

    def append_rankings(self, rows: DataFrame) -> None:
        self.append("channel_ranking", rows, "ranking_date", schemas.CHANNEL_RANKING)

    def quarantine(self, rejects: DataFrame, tag: str) -> DataFrame:
        """Keep a run's rejected responses and items, and read them back."""
        return self.replace(f"quarantine/{tag}", rejects)

    def finish(self, run_dates: list[str], job_name: str) -> None:
        """Record run dates as completed, with the staging tables of their run."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(dt.date.fromisoformat(d), self.staging, now, job_name) for d in run_dates]
        self.spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("append").parquet(
            self.path("runs"))
