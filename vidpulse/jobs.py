"""Ready-to-run jobs over a data folder.

Each job takes a Spark session and a folder holding the landed tables
(``channel_watchlist``, ``channel_responses``, ``search_responses``,
``statistics_responses``) and the stored ones (``video_history``,
``subscriber_history``) as ``<name>.parquet``, and returns a DataFrame.  Dates
and the job name are keyword parameters; their defaults are the example run
used throughout the documentation.  Jobs that write (staging, loads, the daily
run) put their tables in a fresh folder under the session's shared folder
(`vidpulse.session.shared_dir`), never next to the inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.operators import aggregates, joins, quality, ranking, records
from vidpulse.plans import daily as daily_plans
from vidpulse.plans import outlook, reports, stage
from vidpulse.plans.ranking import daily_ranking as rank_day
from vidpulse.plans.warehouse import Warehouse
from vidpulse.session import materialize, new_work_dir, pin_utc
from vidpulse.sources import responses, sinks, tables

JOB_NAME = "daily_channel_etl"
RANKING_DATE = "2024-01-03"
LOAD_DATE = "2024-01-04"


# --- inputs ------------------------------------------------------------------

def _p(data_dir: str, name: str) -> str:
    return tables.table_path(data_dir, name)


def _landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    pin_utc(spark)
    return tables.landed_tables(spark, data_dir)


def _videos(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return tables.read_video_stats(spark, _p(data_dir, "video_history"))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return tables.read_subscriber_log(spark, _p(data_dir, "subscriber_history"))


def _rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return tables.scan_table(spark, _p(data_dir, "channel_ranking"), schemas.CHANNEL_RANKING)


def _directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_table(spark, _p(data_dir, "channel_directory"), schemas.CHANNEL_DIRECTORY)


def _on(df: DataFrame, run_date, col: str = "run_date") -> DataFrame:
    return df.where(F.col(col) == F.lit(str(run_date)).cast("date"))


def _warehouse(spark: SparkSession, data_dir: str, purpose: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or new_work_dir(spark, purpose),
                     video_base=_p(data_dir, "video_history"),
                     subscriber_base=_p(data_dir, "subscriber_history"))


# --- sources -----------------------------------------------------------------

def read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_channels(_landed(spark, data_dir)["channel_responses"])


def read_video_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_video_search(_landed(spark, data_dir)["search_responses"])


def read_video_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_video_statistics(_landed(spark, data_dir)["statistics_responses"])


def first_channel_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.first_channel_item(_landed(spark, data_dir)["channel_responses"])


def combine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.combine_batches(_landed(spark, data_dir)["search_responses"])


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _videos(spark, data_dir)


def dedupe_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return records.dedupe_landed_responses(t["channel_responses"], t["search_responses"],
                                           t["statistics_responses"])


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable responses and items with their reasons, written to a quarantine table."""
    t = _landed(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "rejects"))
    return wh.quarantine(quality.check_required_fields(
        t["channel_responses"], t["search_responses"], t["statistics_responses"]), "all")


def rejected_responses_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return quality.rejects_by_day(t["channel_responses"], t["search_responses"],
                                  t["statistics_responses"])


# --- search and statistics items ---------------------------------------------

def only_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.only_videos(_landed(spark, data_dir)["search_responses"])


def resolve_video_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.resolve_video_id(_landed(spark, data_dir)["search_responses"])


def video_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.video_titles(_landed(spark, data_dir)["search_responses"])


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.search_hits(_landed(spark, data_dir)["search_responses"])


def recent_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.recent_videos(_hits(spark, data_dir))


def publish_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.publish_days(read_video_search(spark, data_dir))


def parse_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_published_at(read_video_search(spark, data_dir))


def video_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.video_id_batches(read_video_search(spark, data_dir))


def drop_missing_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.drop_missing_duration(_landed(spark, data_dir)["statistics_responses"])


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.duration_rows(_landed(spark, data_dir)["statistics_responses"])


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.fill_defaults(_landed(spark, data_dir)["statistics_responses"])


def coerce_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.coerce_counters(fill_defaults(spark, data_dir))


def engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.engagement_ratios(coerce_counters(spark, data_dir))


def flag_shorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flag_shorts(duration_seconds(spark, data_dir))


def statistics_for_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.statistics_for_videos(read_video_statistics(spark, data_dir),
                                       read_video_search(spark, data_dir)).select(
        "response_id", "item_index", "run_date", "channel_id", "video_id")


def attach_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.attach_statistics(read_video_search(spark, data_dir),
                                   read_video_statistics(spark, data_dir))


# --- channels and snapshots --------------------------------------------------

def tracked_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return joins.tracked_channels(t["channel_responses"], t["channel_watchlist"])


def subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.subscriber_snapshot(read_channels(spark, data_dir))


def cast_snapshot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.cast_snapshot_fields(subscriber_snapshot(spark, data_dir))


def _subscriber_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return stage.build_subscriber_stage(t["channel_responses"], t["channel_watchlist"])


def build_subscriber_stage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The subscriber staging table of every run date, written under ``root`` (by default a new
    shared folder) beside a quarantine table of the unusable channel responses."""
    wh = Warehouse(spark, root or new_work_dir(spark, "subscriber_stage"))
    t = _landed(spark, data_dir)
    parsed = wh.parse({"channel_responses": t["channel_responses"]})["channel_responses"]
    wh.quarantine(quality.channel_rejects(parsed), "channels")
    return wh.replace("subscriber_stage",
                      stage.build_subscriber_stage(parsed, t["channel_watchlist"]))


def attach_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = read_video_search(spark, data_dir)
    return joins.attach_channel(hits, _subscriber_stage(spark, data_dir)).select(
        "response_id", "item_index", "run_date", "channel_id", "channel_name", "video_id")


def run_bounds(spark: SparkSession, data_dir: str, run_time: dt.time = dt.time(6)) -> DataFrame:
    return records.run_bounds(_landed(spark, data_dir)["search_responses"], run_time)


# --- video staging -----------------------------------------------------------

def build_video_stage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The video staging table of every run date, written under ``root`` (by default a new
    shared folder) beside a quarantine table of the rejected responses and items."""
    wh = Warehouse(spark, root or new_work_dir(spark, "video_stage"))
    return daily_plans.stage_runs(wh, _landed(spark, data_dir), "all")[1]


def _video_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _landed(spark, data_dir)
    return stage.build_video_stage(t["channel_responses"], t["search_responses"],
                                   t["statistics_responses"], t["channel_watchlist"])


def strict_staging(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Which run dates a strict run would finish: one where a malformed response fails the run.
    Only finished dates are staged.  `daily_run` takes ``strict`` to run a date that way."""
    wh = Warehouse(spark, root or new_work_dir(spark, "strict_staging"))
    return daily_plans.strict_outcomes(wh, _landed(spark, data_dir))


def _stage_of(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    t = _landed(spark, data_dir)
    day = {k: (_on(v, run_date) if k != "channel_watchlist" else v) for k, v in t.items()}
    return stage.build_video_stage(day["channel_responses"], day["search_responses"],
                                   day["statistics_responses"], day["channel_watchlist"])


def _subscriber_stage_of(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    t = _landed(spark, data_dir)
    return stage.build_subscriber_stage(_on(t["channel_responses"], run_date),
                                        t["channel_watchlist"])


def latest_videos_per_channel(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return aggregates.latest_videos_per_channel(_video_stage(spark, data_dir), k)


def videos_by_date(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE) -> DataFrame:
    return aggregates.videos_by_date(_stage_of(spark, data_dir, run_date))


def stamp_audit(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE,
                job_name: str = JOB_NAME) -> DataFrame:
    return joins.stamp_audit(_stage_of(spark, data_dir, run_date), run_date, job_name)


def replace_staging(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE) -> DataFrame:
    target = new_work_dir(spark, "video_stage")
    return sinks.replace_staging(_stage_of(spark, data_dir, run_date), target)


# --- video loads -------------------------------------------------------------

def refresh_video_metrics(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE,
                          job_name: str = JOB_NAME) -> DataFrame:
    staged = materialize(_stage_of(spark, data_dir, run_date), "video_stage")
    return joins.refresh_video_metrics(_videos(spark, data_dir), staged, run_date, job_name)


def insert_new_videos(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE,
                      job_name: str = JOB_NAME) -> DataFrame:
    staged = materialize(_stage_of(spark, data_dir, run_date), "video_stage")
    return joins.insert_new_videos(staged, _videos(spark, data_dir), run_date, job_name)


def upsert_videos(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE,
                  job_name: str = JOB_NAME) -> DataFrame:
    """The merged video table, written to a new location and read back."""
    wh = _warehouse(spark, data_dir, "upsert_videos")
    staged = wh.replace("video_stage", _stage_of(spark, data_dir, run_date))
    return wh.videos(wh.merge_videos(staged, run_date, job_name))


# --- subscriber loads --------------------------------------------------------

def insert_new_snapshots(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE,
                         job_name: str = JOB_NAME) -> DataFrame:
    return joins.insert_new_snapshots(_subscriber_stage_of(spark, data_dir, run_date),
                                      _log(spark, data_dir), run_date, job_name)


def load_subscriber_log(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE,
                        job_name: str = JOB_NAME) -> DataFrame:
    """The log after appending the day's new snapshots (appended to the shared
    folder on top of the stored log, which stays untouched)."""
    wh = _warehouse(spark, data_dir, "subscriber_log")
    new = joins.insert_new_snapshots(_subscriber_stage_of(spark, data_dir, run_date),
                                     wh.subscriber_log(), run_date, job_name)
    wh.append_snapshots(new)
    return wh.subscriber_log()


def append_rows(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE,
                job_name: str = JOB_NAME) -> DataFrame:
    """Append the day's staged snapshots to the log by column name, unchecked."""
    wh = _warehouse(spark, data_dir, "append_rows")
    rows = _subscriber_stage_of(spark, data_dir, run_date).select(
        "channel_id", "channel_name", "snapshot_date", "subscriber_count",
        F.lit(run_date).cast("date").alias("inserted_on"), F.lit(job_name).alias("updated_by"))
    sinks.append_rows(rows, wh.path("subscriber_log"), schemas.SUBSCRIBER_COLUMNS,
                      partition_col="snapshot_date")
    return wh.subscriber_log()


# --- ranking -----------------------------------------------------------------

def trailing_window(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    return aggregates.trailing_window(_videos(spark, data_dir), run_date)


def subscribers_on_date(spark: SparkSession, data_dir: str,
                        run_date: str = RANKING_DATE) -> DataFrame:
    return records.subscribers_on_date(_log(spark, data_dir), run_date).select(
        "channel_id", "snapshot_date", "subscriber_count")


def channel_totals(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    return aggregates.channel_totals(_videos(spark, data_dir), run_date)


def attach_subscribers(spark: SparkSession, data_dir: str,
                       run_date: str = RANKING_DATE) -> DataFrame:
    totals = channel_totals(spark, data_dir, run_date)
    return joins.attach_subscribers(
        totals, records.subscribers_on_date(_log(spark, data_dir), run_date))


def _ranked(spark: SparkSession, data_dir: str, run_date: str) -> DataFrame:
    rows = materialize(attach_subscribers(spark, data_dir, run_date), "ranking_input")
    return materialize(ranking.rank_channels(rows), "ranking_ranked")


def _single_rank(spark, data_dir, run_date, out: str, value: str) -> DataFrame:
    rows = (channel_totals(spark, data_dir, run_date) if value != "subscriber_count"
            else attach_subscribers(spark, data_dir, run_date))
    return ranking.with_rank(materialize(rows, "ranking_input"), ["ranking_date"], value, out).select(
        "channel_id", "channel_name", value, out)


def rank_by_views(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    return _single_rank(spark, data_dir, run_date, "rank_by_views", "total_views")


def rank_by_likes(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    return _single_rank(spark, data_dir, run_date, "rank_by_likes", "total_likes")


def rank_by_comments(spark: SparkSession, data_dir: str,
                     run_date: str = RANKING_DATE) -> DataFrame:
    return _single_rank(spark, data_dir, run_date, "rank_by_comments", "total_comments")


def rank_by_subscribers(spark: SparkSession, data_dir: str,
                        run_date: str = RANKING_DATE) -> DataFrame:
    return _single_rank(spark, data_dir, run_date, "rank_by_subscribers", "subscriber_count")


def mean_rank(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    return ranking.with_mean_rank(_ranked(spark, data_dir, run_date)).select(
        "channel_id", "channel_name", "subscriber_count", "mean_rank")


def rank_of_the_day(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    return ranking.with_rank_of_the_day(_ranked(spark, data_dir, run_date)).select(
        "channel_id", "channel_name", "subscriber_count", "mean_rank", "rank_of_the_day")


def daily_ranking(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    """How the channels rank on one day: the flagship report."""
    return rank_day(_videos(spark, data_dir), _log(spark, data_dir), run_date)


def daily_ranking_best_first(spark: SparkSession, data_dir: str,
                             run_date: str = RANKING_DATE) -> DataFrame:
    return rank_day(_videos(spark, data_dir), _log(spark, data_dir), run_date, best_first=True)


def materialize_query(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    target = new_work_dir(spark, "ranking_stage")
    return sinks.materialize_query(daily_ranking(spark, data_dir, run_date), target)


def insert_new_rankings(spark: SparkSession, data_dir: str, stored_date: str = "2024-01-02",
                        run_date: str = RANKING_DATE, job_name: str = JOB_NAME) -> DataFrame:
    """Store one day's ranking, then append that day again and the next one: only
    unseen (channel, day) rows go in."""
    wh = _warehouse(spark, data_dir, "channel_ranking")
    videos, log = _videos(spark, data_dir), _log(spark, data_dir)
    first = joins.stamp_ranking(rank_day(videos, log, stored_date), job_name)
    wh.append_rankings(joins.insert_new_rankings(first, wh.ranking_store(), [stored_date]))
    again = joins.stamp_ranking(
        rank_day(videos, log, stored_date).unionByName(rank_day(videos, log, run_date)), job_name)
    wh.append_rankings(joins.insert_new_rankings(again, wh.ranking_store(),
                                                 [stored_date, run_date]))
    return wh.ranking_store()


# --- whole runs --------------------------------------------------------------

def daily_run(spark: SparkSession, data_dir: str, run_date: str = LOAD_DATE,
              job_name: str = JOB_NAME, root: str | None = None, strict: bool = False) -> DataFrame:
    """Run one date.  Give the same ``root`` folder every day to go on from the tables that
    earlier runs left there; without it the run starts from the stored tables.  With ``strict``,
    a malformed response fails the run instead of being set aside."""
    wh = _warehouse(spark, data_dir, "daily_run", root)
    return daily_plans.daily_run(wh, _landed(spark, data_dir), run_date, job_name, strict=strict)


def replay_daily_runs(spark: SparkSession, data_dir: str, job_name: str = JOB_NAME,
                      chunk_days: int | None = None, root: str | None = None) -> DataFrame:
    """Catch up over every landed run date that ``root`` has no finished run of, in order."""
    landed = _landed(spark, data_dir)
    dates = [r["run_date"] for r in
             landed["channel_responses"].select("run_date").distinct().collect()]
    wh = _warehouse(spark, data_dir, "replay", root)
    return daily_plans.replay_daily_runs(wh, landed, dates, job_name, chunk_days=chunk_days)


def backfill_missed_run(spark: SparkSession, data_dir: str,
                        run_dates: Sequence[str] = ("2024-01-04", "2024-01-14", "2024-01-09"),
                        job_name: str = JOB_NAME, root: str | None = None) -> DataFrame:
    """The video table after separate daily runs in the given order, on tables that last from
    run to run.  A late date adds its videos and leaves newer metrics alone."""
    root = root or new_work_dir(spark, "backfill")
    for run_date in run_dates:
        daily_run(spark, data_dir, run_date, job_name, root)
    return _warehouse(spark, data_dir, "backfill", root).videos().select(*schemas.VIDEO_COLUMNS)


def ranking_history(spark: SparkSession, data_dir: str, first_day: str = "2023-11-16",
                    last_day: str = "2023-12-31", channel_id: str | None = None) -> DataFrame:
    """Stored daily rankings of a date range, of one channel or all, each with the rank that
    the same channel name had the day before and the movement since."""
    stored = _rankings(spark, data_dir)
    if channel_id is not None:
        stored = stored.where(F.col("channel_id") == channel_id)
    before = stored.groupBy("channel_id", "channel_name",
                            F.date_add("ranking_date", 1).alias("ranking_date")).agg(
        F.min("rank_of_the_day").alias("previous_rank"))
    return (stored.where(F.col("ranking_date").between(F.lit(first_day).cast("date"),
                                                       F.lit(last_day).cast("date")))
            .join(before, ["channel_id", "channel_name", "ranking_date"], "left")
            .select(*schemas.RANKING_COLUMNS, "previous_rank",
                    (F.col("rank_of_the_day") - F.col("previous_rank")).alias("rank_change")))


# --- reports on channels -----------------------------------------------------

def missed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked channels that a run date has no usable snapshot for, to fetch them again."""
    t = _landed(spark, data_dir)
    return reports.missed_channels(t["channel_responses"], t["channel_watchlist"],
                                   _directory(spark, data_dir), _subscriber_stage(spark, data_dir))


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and comments per view of each channel, to choose where to advertise."""
    return reports.channel_engagement(_videos(spark, data_dir))


def video_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, likes and comments each video gained from one run to the next."""
    return reports.video_growth(_video_stage(spark, data_dir))


def channel_trend(spark: SparkSession, data_dir: str, first_day: str = "2023-11-15",
                  last_day: str = "2024-01-03") -> DataFrame:
    """Daily subscribers and trailing-window views of each tracked channel, with their change."""
    return reports.channel_trend(_landed(spark, data_dir)["channel_watchlist"],
                                 _directory(spark, data_dir), _log(spark, data_dir),
                                 _rankings(spark, data_dir), first_day, last_day)


def lost_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos that each run's searches found but its stage lacks, with the reason, to fetch them
    again."""
    wh = Warehouse(spark, new_work_dir(spark, "lost_videos"))
    parsed = wh.parse(_landed(spark, data_dir))
    search, statistics, watchlist = (parsed[n] for n in ("search_responses", "statistics_responses",
                                                         "channel_watchlist"))
    subscribers = wh.replace("subscriber_stage", stage.build_subscriber_stage(parsed["channel_responses"], watchlist))
    videos = wh.replace("video_stage", stage.build_video_stage(parsed["channel_responses"], search, statistics,
                                                               watchlist, subscriber_stage=subscribers))
    return outlook.lost_videos(search, statistics, watchlist, subscribers, videos)


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's names and when each was valid, to follow renamed channels."""
    return outlook.channel_name_history(_log(spark, data_dir), _subscriber_stage(spark, data_dir))


def projected_week_views(spark: SparkSession, data_dir: str, run_date: str = "2024-02-29") -> DataFrame:
    """The first-week views that a run's young videos are heading for, to place advertising early."""
    return outlook.projected_week_views(build_video_stage(spark, data_dir), run_date)


def expected_reach(spark: SparkSession, data_dir: str, run_date: str = RANKING_DATE) -> DataFrame:
    """The first-week views to expect of a channel's next video, by format."""
    return outlook.expected_reach(_videos(spark, data_dir), run_date)


# --- repair ------------------------------------------------------------------

def repair_stored_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the stored tables again with one row per video and one per channel and day, and return
    the videos.  ``root`` must be a folder without tables; daily runs can go on from there."""
    wh = Warehouse(spark, root or new_work_dir(spark, "repaired"))
    months = wh.add_version(0, wh.write_months(outlook.one_row_per_video(_videos(spark, data_dir))))
    wh.append_snapshots(outlook.one_row_per_snapshot(_log(spark, data_dir)))
    return wh.videos(months)
