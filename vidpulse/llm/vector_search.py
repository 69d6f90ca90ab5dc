"""Exact top-k search by inner product.

Vectors are cut into segments.  A segment's mean and deviation bound what it can add to an
inner product (Cauchy and Schwarz on the centred parts), which bounds from below how far a
candidate is from a query, distance being the negated product.  A few wide segments rule out
most candidates, more and finer ones most of the rest, and the survivors are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse.llm.common import stored

LEVELS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment its mean and deviation, both times the root of its length, such that the
    product of two rows is at least the inner product of the vectors."""
    out = []
    for part in np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1):
        root = max(part.shape[1], 1) ** 0.5
        out += [part.mean(axis=1) * root if part.size else np.zeros(len(part)),
                part.std(axis=1) * root if part.size else np.zeros(len(part))]
    return np.stack(out, axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best in one block, ties to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    exact = np.float64 if largest * max(queries.shape[1], 1) < 2 ** 52 else np.int64
    q, v = queries.astype(exact), vectors.astype(exact)
    bounds = [(segment_statistics(queries.astype(float), n), segment_statistics(vectors.astype(float), n))
              for n in LEVELS]
    slack = 1 + 1e-9 * largest * max(queries.shape[1], 1)
    coarse = bounds[0][0] @ bounds[0][1].T + slack
    found = []
    for i, own in enumerate(query_ids):
        others = ids != own
        upper = np.where(others, coarse[i], -np.inf)
        alive = np.flatnonzero(others)
        if len(alive) > 4 * k:
            # The most promising candidates give a score that the k-th best must reach.
            pilot = np.argpartition(-upper, 2 * k)[:2 * k]
            reach = np.partition(v[pilot] @ q[i], -k)[-k]
            alive = np.flatnonzero(upper >= reach)
            for own_stats, stats in bounds[1:]:
                alive = alive[stats[alive] @ own_stats[i] + slack >= reach]
        scores = v[alive] @ q[i]
        best = np.lexsort((ids[alive], -scores))[:k]
        found += zip([int(own)] * len(best), ids[alive[best]].tolist(), scores[best].astype(np.int64).tolist())
    return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int, query_block: int = 4096,
          vector_block: int = 8192) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k best vectors of each query.

    Both tables have vec_id and vector (whole numbers).  A query never finds its own id.
    Vectors of different lengths are compared as if the shorter went on with zeros.  An id
    that comes more than once counts once, with its greatest vector; null vectors take no part.

    Every block of queries meets every block of vectors, each in a task of bounded size; only
    a block's k best leave the task.
    """
    def once(df: DataFrame) -> DataFrame:
        return stored(df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                      .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                      .agg(F.max("vector").alias("vector")), "vectors")

    def search(theirs: pa.Table, ours: pa.Table) -> pa.Table:
        width = max((max(t["vector"].combine_chunks().value_lengths().to_numpy(), default=0)
                     for t in (theirs, ours)), default=0)
        rows = search_block(theirs["vec_id"].to_numpy(), _matrix(theirs["vector"], width),
                            ours["vec_id"].to_numpy(), _matrix(ours["vector"], width),
                            k) if len(theirs) and len(ours) else []
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                        names=["query_id", "vec_id", "score"])

    vectors, queries = once(vectors), once(queries)
    across, down = queries.count() // query_block + 1, vectors.count() // vector_block + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).select(
            F.col("q").cast("long"), F.col("v").cast("long"), "vec_id", "vector")

    found = dealt(queries, "q", across, "v", down).groupBy("q", "v").cogroup(
        dealt(vectors, "v", down, "q", across).groupBy("q", "v")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """vec_id and vector: each component x as floor(scale * x).  Rows whose embedding is null
    or holds null, NaN or infinity are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))
