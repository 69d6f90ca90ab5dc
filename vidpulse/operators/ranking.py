"""Ranks over one day's channels, computed without putting a whole day in one task.

A plain ``rank().over(Window.partitionBy('ranking_date').orderBy(...))`` sends all
of a day's rows to a single task.  The day's ranking has one row per channel, so
that task grows with the number of channels.  Here a rank is computed instead as
"1 + the number of rows ahead of this value", which splits into shuffle-friendly
pieces:

1. count the rows per distinct value (map-side combine collapses hot values, such
   as the many channels with zero subscribers);
2. cut the values into fixed ranges, each about 1 % wide, so a day's values spread over
   some hundred ranges whatever their size;
3. count rows per range, and take a running sum over the ranges of a day;
4. rank inside each range with a window partitioned by (day, range), so a task
   holds only a small part of a day's distinct values;
5. join the ranks back to the rows by (day, value).

Ties share a rank and leave a gap, like SQL ``RANK``.  A NULL value sorts ahead of
every number when ``nulls_first`` (and NULLs tie with each other).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.scalars import mean_rank

RANGES_PER_DOUBLING = 64

RANK_COLUMNS = {
    "rank_by_views": "total_views",
    "rank_by_likes": "total_likes",
    "rank_by_comments": "total_comments",
    "rank_by_subscribers": "subscriber_count",
}


def value_range(value: Column) -> Column:
    """The number of the range that holds ``value``; it never falls as the value rises."""
    return (F.signum(value) * F.floor(RANGES_PER_DOUBLING * F.log2(1 + F.abs(value.cast("double"))))).cast("int")


def value_ranks(values: DataFrame, group_cols: Sequence[str], value: str,
                descending: bool = True, nulls_first: bool = True) -> DataFrame:
    """Rank of every distinct ``value`` within each group.

    Returns one row per (group, value) with columns ``*group_cols, value, _rank``.
    """
    group_cols = list(group_cols)
    counts = (values.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", value_range(F.col(value))))

    def ordered(column: str) -> Column:
        c = F.col(column)
        if descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()

    def before(n: str, keys: list[str], order: str) -> Column:
        w = Window.partitionBy(*keys).orderBy(ordered(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(n).over(w), F.lit(0))

    ranges = counts.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_rn")).select(
        *[F.col(g).alias(f"_r_{g}") for g in group_cols], F.col("_range").alias("_r"),
        before("_rn", group_cols, "_range").alias("_before"))
    inside = counts.withColumn("_inside", before("_n", [*group_cols, "_range"], value))
    same = [F.col(g) == F.col(f"_r_{g}") for g in group_cols] + [F.col("_range").eqNullSafe(F.col("_r"))]
    return inside.join(ranges, same).select(
        *group_cols, value,
        (1 + F.col("_before") + F.col("_inside")).cast("long").alias("_rank"))


def _join_rank(rows: DataFrame, ranks: DataFrame, group_cols: Sequence[str], value: str,
               out: str) -> DataFrame:
    l, r = rows.alias("_l"), ranks.alias("_r")
    cond = [F.col(f"_l.{g}") == F.col(f"_r.{g}") for g in group_cols]
    cond.append(F.col(f"_l.{value}").eqNullSafe(F.col(f"_r.{value}")))
    return l.join(r, cond, "left").select("_l.*", F.col("_r._rank").alias(out))


def with_rank(rows: DataFrame, group_cols: Sequence[str], value: str, out: str,
              descending: bool = True, nulls_first: bool = True) -> DataFrame:
    """``rows`` plus column ``out``: the RANK of ``value`` within each group."""
    ranks = value_ranks(rows.select(*group_cols, value), group_cols, value,
                        descending=descending, nulls_first=nulls_first)
    return _join_rank(rows, ranks, group_cols, value, out)


def with_ranks(rows: DataFrame, group_cols: Sequence[str], outs: Mapping[str, str],
               descending: bool = True, nulls_first: bool = True) -> DataFrame:
    """Several ranks at once over 64-bit columns (``out -> value``).

    The values of all columns are stacked into one table, ranked together, and brought back to
    one row.  ``rows`` is read twice, so pass a stored table.
    """
    group_cols = list(group_cols)
    single = rows.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("_id"))
    stacked = single.select("_id", "_row", F.explode(
        F.array(*[F.struct(F.lit(out).alias("_metric"), F.col(f"_row.{v}").cast("long").alias("_value"))
                  for out, v in outs.items()])).alias("_s"))
    stacked = stacked.select("_id", "_row", *[F.col(f"_row.{g}").alias(g) for g in group_cols], "_s.*")
    keys = [*group_cols, "_metric"]
    ranked = _join_rank(stacked, value_ranks(stacked.select(*keys, "_value"), keys, "_value", descending,
                                             nulls_first), keys, "_value", "_rank")
    return ranked.groupBy("_id").agg(F.first("_row").alias("_row"), *[
        F.max(F.when(F.col("_metric") == out, F.col("_rank"))).alias(out) for out in outs]).select("_row.*", *outs)


def rank_channels(totals: DataFrame, group_cols: Sequence[str] = ("ranking_date",)) -> DataFrame:
    """The four daily ranks: views, likes and comments (NULL totals first) and
    subscribers, each descending with ties sharing a rank."""
    return with_ranks(totals, group_cols, RANK_COLUMNS)


def with_mean_rank(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("mean_rank", mean_rank(*RANK_COLUMNS.keys()))


def with_rank_of_the_day(ranked: DataFrame, best_first: bool = False,
                         group_cols: Sequence[str] = ("ranking_date",)) -> DataFrame:
    """Overall rank from the mean of the four ranks.

    By default the largest mean (the weakest channel) gets 1, as the stored
    ranking has always done; ``best_first`` gives 1 to the smallest mean.
    """
    with_mean = with_mean_rank(ranked)
    return with_rank(with_mean, group_cols, "mean_rank", "rank_of_the_day",
                     descending=not best_first)
