"""The daily channel ranking: totals over the trailing window, that day's
subscribers, four ranks and the overall rank of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.operators.aggregates import channel_totals, totals_by_channel
from vidpulse.operators.joins import attach_subscribers
from vidpulse.operators.ranking import rank_channels, with_rank_of_the_day
from vidpulse.operators.records import subscribers_on_date
from vidpulse.session import materialize


def rank_totals(totals: DataFrame, subscriber_log: DataFrame, best_first: bool = False) -> DataFrame:
    """Totals (with ``ranking_date``) to ranking rows: subscribers attached, the four
    ranks and the overall rank, each day ranked on its own.

    The ranking input (one row per channel and day) and the ranked rows are
    materialized: each rank reads its input twice (to rank the values and to join
    the ranks back), so without a cut the plan would repeat the whole upstream
    tree once per rank.
    """
    with_subs = materialize(attach_subscribers(totals, subscriber_log), "ranking_input")
    ranked = materialize(rank_channels(with_subs),
                         "ranking_ranked")
    return with_rank_of_the_day(ranked, best_first=best_first).select(*schemas.RANKING_COLUMNS)


def daily_ranking(videos: DataFrame, subscriber_log: DataFrame, run_date,
                  best_first: bool = False, days: int = 7) -> DataFrame:
    """One day's ranking of channels with a video in the trailing window.

    ``rank_of_the_day`` gives 1 to the largest mean of the four ranks (the weakest
    channel), as the stored ranking always has; ``best_first`` reverses it.
    """
    totals = channel_totals(videos, run_date, days)
    return rank_totals(totals, subscribers_on_date(subscriber_log, run_date), best_first)


def ranking_for_days(video_days: DataFrame, subscriber_log: DataFrame,
                     best_first: bool = False) -> DataFrame:
    """Rankings of several days at once from (ranking_date, video row) pairs."""
    totals = totals_by_channel(video_days, ["ranking_date"])
    days = video_days.select("ranking_date").distinct()
    subs = subscriber_log.join(days.select(F.col("ranking_date").alias("snapshot_date")),
                               "snapshot_date", "left_semi")
    return rank_totals(totals, subs, best_first)
