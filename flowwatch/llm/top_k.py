"""Exact top-k search by selecting each query's k-th best score from global histograms.

Every pass scores all vectors against a block of queries. Score histograms, summed over all tasks,
narrow down for each query the range that holds its k-th best score until that range is a single
value. A last pass keeps the scores that reach it and breaks ties by the smaller vector id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.session import ship_package

BINS = 1024
# Queries that are answered together. Their vectors are collected and sent to every task.
BLOCK_QUERIES = 8192
# Vectors scored at once within a task, against at most QUERY_TILE queries.
TILE, QUERY_TILE = 1024, 2048


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(vec_id, vec): each component as floor(scale * x). Unusable vectors are left out."""
    x = F.transform(F.col(vector_col), lambda v: F.floor(F.lit(float(scale)) * v.cast("double")))
    usable = F.forall(F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull())
            .where(F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vec")))


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Tiles of (first query, vector ids, scores by query and vector, whether the pair counts)."""
    for batch in batches:
        vectors = batch.column(1)
        wide = np.diff(vectors.offsets.to_numpy()) == queries.shape[1]
        if not wide.all():
            batch = batch.filter(pa.array(wide))
            vectors = batch.column(1)
        rows = vectors.flatten().to_numpy().reshape(-1, queries.shape[1]).astype(np.float64)
        names = batch.column(0).to_numpy()
        for a in range(0, len(rows), TILE):
            for q in range(0, len(queries), QUERY_TILE):
                # Integers below 2 ** 53, so that products of doubles are exact.
                scores = (queries[q:q + QUERY_TILE] @ rows[a:a + TILE].T).astype(np.int64)
                yield q, names[a:a + TILE], scores, ids[q:q + QUERY_TILE, None] != names[None, a:a + TILE]


def _histogram(batches, ids, queries, low, width, k):
    """Counts of the highest bins; those below a task's own k-th best can't hold the global one."""
    counts = np.zeros((len(queries), BINS + 1), np.int64)
    for q, _, scores, counted in _scores(batches, ids, queries):
        span = slice(q, q + len(scores))
        bins = (scores - low[span, None]) // width[span, None]
        inside = counted & (bins >= 0)
        flat = np.arange(len(scores))[:, None] * (BINS + 1) + np.minimum(bins, BINS)
        counts[span] += np.bincount(flat[inside], minlength=len(scores) * (BINS + 1)).reshape(-1, BINS + 1)
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query, of = np.nonzero((counts > 0) & (above < k))
    return pa.record_batch({"query": pa.array(query, pa.int64()), "bin": pa.array(of, pa.int64()),
                            "n": pa.array(counts[query, of], pa.int64())})


def _reaching(batches, ids, queries, least, k):
    """Pairs that reach the k-th best score; of ties at it only the k smallest ids can matter."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
    for q, names, scores, counted in _scores(batches, ids, queries):
        hits = counted & (scores >= least[q:q + len(scores), None])
        for i in np.flatnonzero(hits.any(axis=1)):
            s = np.concatenate([best[q + i][0], scores[i][hits[i]]])
            v = np.concatenate([best[q + i][1], names[hits[i]]])
            first = np.lexsort((v, -s))[:k]
            best[q + i] = s[first], v[first]
    n = [len(s) for s, _ in best]
    return pa.record_batch({"query": pa.array(np.repeat(np.arange(len(best)), n), pa.int64()),
                            "query_id": pa.array(np.repeat(ids, n), pa.int64()),
                            "vec_id": pa.array(np.concatenate([v for _, v in best]), pa.int64()),
                            "score": pa.array(np.concatenate([s for s, _ in best]), pa.int64())})


def _block_top_k(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, largest: float) -> DataFrame:
    """The k best vectors of every query of one block."""
    context = vectors.sparkSession.sparkContext
    sent = context.broadcast((ids, queries))
    reach = np.floor(np.sqrt((queries ** 2).sum(axis=1)) * largest).astype(np.int64) + 1
    low, width = -reach, -(-(2 * reach + 1) // BINS)
    above = np.zeros(len(ids), np.int64)  # scores beyond the range under refinement
    while True:
        state = context.broadcast((low, width))

        def count(batches):
            yield _histogram(batches, *sent.value, *state.value, k)

        found = (vectors.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
                 .withColumn("upto", F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))))
                 .where((F.col("upto") >= k) & (F.col("upto") - F.col("n") < k)).select("query", "bin").toPandas())
        # Queries with fewer than k partners aren't found and keep the lowest bound.
        low = low.copy()
        low[found["query"]] += found["bin"] * width[found["query"]]
        if (width == 1).all():
            break
        short = np.ones(len(ids), bool)
        short[found["query"]] = False
        width = np.where(short, 1, -(-width // BINS))
    least = context.broadcast(low)

    def reach_least(batches):
        yield _reaching(batches, *sent.value, least.value, k)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return (vectors.mapInArrow(reach_least, "query long, query_id long, vec_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest integer inner products of every query row: (query_id, rank, vec_id, score).

    `is_query` picks the query rows by the columns of `vectors`; a query's own id is no candidate.
    Equal scores are ranked by the smaller id. Vectors that are null or hold null or non-finite
    components take no part, and vectors of different lengths aren't compared. A query with fewer
    than k partners gets them all, one without any has no row. Queries are answered in blocks of
    bounded size, each against all vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    table = whole_vectors(vectors, id_col, vector_col, scale)
    queries = whole_vectors(vectors.where(is_query), id_col, vector_col, scale)
    square = F.aggregate("vec", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    sizes = queries.groupBy(F.size("vec").alias("width")).count().collect()
    largest = float(np.sqrt(table.agg(F.max(square)).first()[0] or 0.0)) * (1 + 1e-9)
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for width, n in sorted(tuple(r) for r in sizes if r[0] > 0):
        blocks = -(-n // BLOCK_QUERIES)
        for block in range(blocks):
            part = queries.where((F.size("vec") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if part.num_rows:
                ids = part.column(0).to_numpy()
                vecs = part.column(1).combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
                out = out.unionByName(_block_top_k(table, ids, vecs, k, largest))
    return out
