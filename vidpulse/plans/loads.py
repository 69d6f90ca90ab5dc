"""Loads of one run: merge the video stage into the video table, and append new
snapshots to the subscriber log.

Both return DataFrames; writing them is the caller's choice (see
`vidpulse.plans.warehouse`).  The merged video table must go to a new location:
Spark cannot overwrite a Parquet folder that the same plan reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from vidpulse import schemas
from vidpulse.operators.joins import (
    insert_new_snapshots,
    insert_new_videos,
    refresh_video_metrics,
)


def upsert_videos(videos: DataFrame, stage: DataFrame, run_date, job_name: str,
                  days: int = 7, later_runs: Sequence[dt.date | str] = ()) -> DataFrame:
    """The whole video table after merging one run's stage: recent videos' metrics
    refreshed, unseen videos inserted (whatever their age), nothing deleted.
    Merging the same stage into the result again changes nothing."""
    refreshed = refresh_video_metrics(videos, stage, run_date, job_name, days, later_runs)
    inserted = insert_new_videos(stage, videos, run_date, job_name)
    return refreshed.unionByName(inserted).select(*schemas.VIDEO_COLUMNS)


def load_subscriber_log(log: DataFrame, stage: DataFrame, run_date, job_name: str) -> DataFrame:
    """The whole log after appending one run's snapshots for pairs not yet logged;
    the first write of a day wins."""
    new = insert_new_snapshots(stage, log, run_date, job_name)
    return log.select(*schemas.SUBSCRIBER_COLUMNS).unionByName(
        new.select(*schemas.SUBSCRIBER_COLUMNS))
