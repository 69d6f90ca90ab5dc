"""The daily job and the catch-up over many days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.operators.joins import insert_new_rankings, stamp_ranking
from vidpulse.operators.quality import check_required_fields, lasting_faults
from vidpulse.operators.records import subscribers_on_date
from vidpulse.plans.catchup import new_rankings, run_days
from vidpulse.operators.joins import insert_new_snapshots
from vidpulse.plans.ranking import rank_totals
from vidpulse.plans.stage import build_subscriber_stage, build_video_stage
from vidpulse.plans.warehouse import Warehouse
from vidpulse.sources.responses import ITEM_SCHEMAS

DEFAULT_JOB_NAME = "daily_channel_etl"


def _landed_for(landed: dict[str, DataFrame], dates: Sequence[str]) -> dict[str, DataFrame]:
    """Landed responses of the given run dates (a filter the Parquet scan applies)."""
    out = dict(landed)
    for name in ("channel_responses", "search_responses", "statistics_responses"):
        out[name] = landed[name].where(F.col("run_date").isin(list(dates)))
    return out


class MalformedResponse(ValueError):
    """A strict run met a response that it can't use."""


def stage_runs(warehouse: Warehouse, landed: dict[str, DataFrame], tag: str,
               strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the subscriber and video staging tables of the landed responses, and the rejected
    ones with their reasons to quarantine ``tag``; return both stages.

    Rejects are set aside and the rest is staged.  With ``strict``, the first lasting fault
    (`vidpulse.operators.quality.lasting_faults`) raises `MalformedResponse` instead, and the
    staging tables stay as they were.
    """
    parsed = warehouse.parse(landed)
    warehouse.quarantine(check_required_fields(
        parsed["channel_responses"], parsed["search_responses"], parsed["statistics_responses"]), tag)
    if strict:
        fault = lasting_faults(parsed).orderBy("run_date").first()
        if fault:
            raise MalformedResponse(
                f"{fault['run_date']}: {fault['failed_responses']} unusable responses, such as "
                f"{fault['example']['endpoint']} response {fault['example']['response_id']} "
                f"({fault['example']['reason']})")
    subscribers = warehouse.replace("subscriber_stage", build_subscriber_stage(
        parsed["channel_responses"], parsed["channel_watchlist"]))
    videos = warehouse.replace("video_stage", build_video_stage(
        parsed["channel_responses"], parsed["search_responses"], parsed["statistics_responses"],
        parsed["channel_watchlist"], subscriber_stage=subscribers))
    return subscribers, videos


def strict_outcomes(warehouse: Warehouse, landed: dict[str, DataFrame]) -> DataFrame:
    """Stage every run date as strict runs would, in one pass, and report which dates finish.

    A date with a lasting fault stages nothing.  Columns: run_date, status ('completed' or
    'failed'), failed_responses, staged_videos.
    """
    parsed = warehouse.parse(landed)
    tables = [parsed[name] for name in ITEM_SCHEMAS]
    faults = warehouse.replace("strict_faults", lasting_faults(parsed))
    whole = {name: (df.join(faults, "run_date", "left_anti") if name in ITEM_SCHEMAS else df)
             for name, df in parsed.items()}
    staged = warehouse.replace("video_stage", build_video_stage(
        whole["channel_responses"], whole["search_responses"], whole["statistics_responses"],
        whole["channel_watchlist"]))
    dates = tables[0].select("run_date")
    for table in tables[1:]:
        dates = dates.unionByName(table.select("run_date"))
    none = F.lit(0).cast("long")
    return (dates.distinct().join(faults, "run_date", "left")
            .join(staged.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")), "run_date", "left")
            .select("run_date",
                    F.when(F.col("failed_responses") > 0, "failed").otherwise("completed").alias("status"),
                    F.coalesce("failed_responses", none).alias("failed_responses"),
                    F.coalesce("n", none).alias("staged_videos")))


def daily_run(warehouse: Warehouse, landed: dict[str, DataFrame], run_date: dt.date | str,
              job_name: str = DEFAULT_JOB_NAME, days: int = 7, strict: bool = False) -> DataFrame:
    """Run the daily job for one date and return the ranking rows stored for it.

    In order: stage the day's responses (and quarantine rejects), merge the video
    stage into a new version of the video table (if another run has added one meanwhile, this
    run fails here with `ConcurrentRun` and has stored nothing), append new snapshots to the
    subscriber log, replace the ranking staging table with the day's ranking of
    the loaded state, append unseen ranking rows, and record the date as done.
    Every step can be repeated, so rerunning a date after a stop is safe.  With ``strict``, a
    malformed response fails the run before anything is staged.
    """
    r = str(run_date)
    subs_stage, video_stage = stage_runs(warehouse, _landed_for(landed, [r]), r, strict)

    months = warehouse.merge_videos(video_stage, r, job_name, days)

    warehouse.append_snapshots(insert_new_snapshots(subs_stage, warehouse.subscriber_log(), r,
                                                    job_name))

    ranking = warehouse.replace("ranking_stage", rank_totals(
        warehouse.channel_totals(months, r, days), subscribers_on_date(warehouse.subscriber_log(), r)))
    store = warehouse.ranking_store()
    warehouse.append_rankings(insert_new_rankings(stamp_ranking(ranking, job_name), store, [r]))
    warehouse.finish([r], job_name)
    return warehouse.ranking_store().where(F.col("ranking_date") == F.lit(r).cast("date"))


def replay_daily_runs(warehouse: Warehouse, landed: dict[str, DataFrame],
                      run_dates: Sequence[dt.date | str], job_name: str = DEFAULT_JOB_NAME,
                      days: int = 7, chunk_days: int | None = None) -> DataFrame:
    """Catch up: the daily job for every date in order, each starting from the state
    the previous one left, and return the ranking store at the end.

    Dates already recorded as done are skipped, so a stopped replay resumes at
    the first unfinished date.  Dates are processed ``chunk_days`` at a time (all
    at once by default) by the one-pass plan of `vidpulse.plans.catchup`, which
    writes the video table once per chunk instead of once per day.
    """
    todo = sorted({str(d) for d in run_dates})
    done = {str(d) for d in warehouse.run_dates()}
    todo = [d for d in todo if d not in done]
    step = chunk_days or max(len(todo), 1)
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        subs_stage, video_stage = stage_runs(warehouse, _landed_for(landed, chunk),
                                             f"{chunk[0]}_{chunk[-1]}")
        number, months = warehouse.version()
        outcome = run_days(warehouse.videos(months), warehouse.subscriber_log(), video_stage,
                           subs_stage, chunk, job_name, days, done)
        warehouse.add_version(number, warehouse.write_months(outcome.videos))
        warehouse.append_snapshots(outcome.new_snapshots)
        ranking = warehouse.replace("ranking_stage", outcome.rankings)
        warehouse.append_rankings(new_rankings(ranking, warehouse.ranking_store(), chunk))
        warehouse.finish(chunk, job_name)
        done |= set(chunk)
    return warehouse.ranking_store()
