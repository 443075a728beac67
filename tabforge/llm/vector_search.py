"""Exact search for the largest inner products, by branch and bound over ball trees.

Each shard of the vectors is arranged as a tree of balls. A ball with centre
``c`` and radius ``r`` holds no vector whose inner product with a query ``q``
exceeds ``q.c + |q| r``, so a ball is skipped for every query whose k-th best
score is already above that. The more promising half of a ball goes first. The
k-th scores start from a sample of the vectors and are kept from shard to shard
within a task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.shipping import ship_by_value
from tabforge.sources.tables import read_table

ship_by_value(__name__)

#: Queries sent to the tasks at a time; bounds what is broadcast.
QUERY_BLOCK = 16_384
#: Vectors whose scores give each query its first lower bound.
SEED_VECTORS = 2_048
LEAF = 512
#: Vectors of one tree.
SHARD = 65_536


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter vectors end in zeros, longer ones are cut, which leaves products with the queries as they are."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (size == width).all():
        return flat.reshape(-1, width)
    row, at = np.repeat(np.arange(len(size)), size), np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    out = np.zeros((len(size), width))
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


class Best:
    """The best ``k`` hits of each query, best first; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int):
        self.query_ids, self.queries, self.bound, self.k = ids, queries, bound.copy(), k
        self.norm = np.sqrt((queries**2).sum(axis=1))
        self.hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[active] @ vectors.T
        q, v = np.nonzero((scores >= self.bound[active, None]) & (ids != self.query_ids[active, None]))
        if not len(q):
            return
        new = active[q], ids[v], scores[q, v]
        query, vec, score = (np.concatenate(x) for x in zip(self.hits, new))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth = rank == self.k - 1
        self.bound[query[kth]] = np.maximum(self.bound[query[kth]], score[kth])
        self.hits = query[rank < self.k], vec[rank < self.k], score[rank < self.k]


def search_ball(best: Best, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Offer all vectors that can be among the best of the ``active`` queries, splitting balls on the way down."""
    if len(ids) <= LEAF:
        best.offer(active, ids, vectors)
        return
    far = vectors[np.argmax(((vectors - vectors[0])**2).sum(axis=1))]
    along = vectors @ (far - vectors[np.argmax(((vectors - far)**2).sum(axis=1))])
    order = np.argpartition(along, len(ids) // 2)
    halves = []
    for part in (order[:len(ids) // 2], order[len(ids) // 2:]):
        centre = vectors[part].mean(axis=0)
        radius = np.sqrt(((vectors[part] - centre)**2).sum(axis=1).max())
        upper = best.queries[active] @ centre + best.norm[active] * radius
        halves.append((upper + 1e-9 * np.abs(upper) + 1e-6, part))  # rounding must not lower a bound
    for upper, part in sorted(halves, key=lambda h: -h[0].mean()):
        if (left := active[upper >= best.bound[active]]).size:
            search_ball(best, left, ids[part], vectors[part])


def _first_bounds(ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """A score that the ``k``-th best of each query reaches at least."""
    scores = queries @ queries[:SEED_VECTORS].T
    scores[ids[:, None] == ids[None, :SEED_VECTORS]] = -np.inf
    return np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query with the vectors of other ids.

    Both tables have ``vec_id`` and ``vector``, an array of doubles that hold
    whole numbers. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores rank by smaller ``vec_id``; a query with fewer
    partners has fewer rows. Rows without an id take no part. Of queries that
    repeat an id, the one with the smallest vector counts; every row of
    ``vectors`` is a candidate. A shorter vector counts as ending in zeros.

    Queries are worked through in blocks of bounded size, each against all
    vectors; a block is one pass of the cluster over the table.
    """
    session = vectors.sparkSession
    queries = queries.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    schema = "query_id long, vec_id long, score long"
    found = [session.createDataFrame([], schema)]
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        width = max(1, int(pa.compute.max(pa.compute.list_value_length(rows["vector"])).as_py()))
        ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["vector"].combine_chunks(), width)
        sent = session.sparkContext.broadcast((ids, matrix, _first_bounds(ids, matrix, k)))

        def run(batches, sent=sent, width=width):
            ids, matrix, bound = sent.value
            best, waiting, size = Best(ids, matrix, bound, k), [], 0

            def search():
                search_ball(best, np.arange(len(ids)), *(np.concatenate(x) for x in zip(*waiting)))

            for batch in batches:
                waiting.append((batch["vec_id"].to_numpy(), _matrix(batch["vector"], width)))
                size += batch.num_rows
                if size >= SHARD:
                    search()
                    waiting, size = [], 0
            if size:
                search()
            query, vec, score = best.hits
            yield pa.record_batch([ids[query], vec, score.astype(np.int64)], names=["query_id", "vec_id", "score"])

        found.append(vectors.filter("vec_id IS NOT NULL").select("vec_id", "vector").mapInArrow(run, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, by inner product of components in 256ths."""
    whole = (read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
             .filter("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
             .select("vec_id", F.expr("transform(embedding, x -> double(floor(256 * double(x))))").alias("vector")))
    return top_inner_products(whole, whole.filter("vec_id % 50 = 0"), k=5)
