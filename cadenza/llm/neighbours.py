"""Nearest neighbours by stable projections and a kd-tree.

Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (VLDB 2014). Unit vectors are projected on a few random
Gaussian directions and indexed by a kd-tree in that space. A query takes the leaves in the
order of their projected distance and verifies their vectors in full. The squared projected
distance over the squared true distance follows a chi-square law, so the search stops where
a vector nearer than those found would almost surely have been projected nearer than the
next leaf.

The table is dealt into shards, each with a tree of its own; every query asks every shard,
and the shards' best are merged. Nearest on the unit sphere is nearest by cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.near_vectors import usable_vectors

DIRECTIONS = 8
LEAF = 128
SHARD_ROWS = 20_000
#: A better neighbour is passed over with less than this chance.
MISS = 0.03


def chi_square_bound(share: float, freedom: int, draws: int = 200_000) -> float:
    """The value that ``share`` of the draws of a chi-square law stay below, by simulation."""
    return float(np.quantile((np.random.default_rng(3).standard_normal((draws, freedom)) ** 2).sum(1), share))


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of ``points`` by leaf of a kd-tree that halves the widest direction."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class _Shard:
    """A kd-tree over the projections of some unit vectors."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray):
        self.ids, self.unit = ids, unit
        self.turn = np.random.default_rng(29).standard_normal((unit.shape[1], DIRECTIONS))
        points = unit @ self.turn
        self.leaves = kd_leaves(points)
        self.low = np.array([points[rows].min(0) for rows in self.leaves])
        self.high = np.array([points[rows].max(0) for rows in self.leaves])

    def nearest(self, own: int, vector: np.ndarray, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest of the shard but ``own``, nearest first."""
        point = vector @ self.turn
        gap = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)
        order, step = np.argsort(gap, kind="stable"), 1
        ids, best = np.empty(0, np.int64), np.empty(0)
        # Rounding may put an equal vector's cosine above 1; all leaves at its distance are still read.
        while len(order) and not (len(best) == k and gap[order[0]] > bound * max(2 - 2 * best[-1], 1e-12)):
            rows = np.concatenate([self.leaves[i] for i in order[:step]])
            rows = rows[self.ids[rows] != own]
            # Row by row, so that equal vectors get equal scores.
            ids, best = np.append(ids, self.ids[rows]), np.append(best, (self.unit[rows] * vector).sum(1))
            top = np.lexsort((ids, -best))[:k]
            ids, best, order, step = ids[top], best[top], order[step:], min(2 * step, 16)
        return ids, best


def _answers(batches: Iterator[pa.RecordBatch], k: int, bound: float) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, its own vectors first, then the queries."""
    now, held, tree = None, [], None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        ids = batch.column("vec_id").to_numpy()
        unit = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        for shard in np.unique(shards):
            if shard != now:
                now, held, tree = shard, [], None
            mine = shards == shard
            if (own := mine & ~asks).any():
                held.append((ids[own], unit[own]))
            if not (mine & asks).any() or not held:
                continue
            tree = tree or _Shard(np.concatenate([i for i, _ in held]), np.concatenate([u for _, u in held]))
            found = [(q, *tree.nearest(q, v, k, bound)) for q, v in zip(ids[mine & asks], unit[mine & asks])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                 pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                ["query_id", "vec_id", "score"])


def _found(rows: DataFrame, asked: DataFrame, total: int, k: int, bound: float) -> DataFrame:
    """Each shard's nearest of ``total`` vectors to each of ``asked``, all of one length."""
    shards = max(1, math.ceil(total / SHARD_ROWS))
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"),
                        "vec_id", "embedding")
    dealt = dealt.union(asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True),
                                     "vec_id", "embedding"))
    return dealt.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(
        lambda batches: _answers(batches, k, bound), "query_id long, vec_id long, score double")


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``embeddings`` nearest to each of ``queries`` by cosine.

    Both have vec_id (unique long) and embedding (array of numbers); other columns are
    ignored. Only vectors of one length are compared with each other. A query's own
    vec_id is no neighbour of it. Returns query_id, rank
    (from 1, nearest first, ties to the smaller vec_id), vec_id and score (the cosine). All
    others are returned where there are fewer than ``k``. Null, zero and non-finite vectors
    take no part.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    rows, asked = usable_vectors(embeddings).select(*columns), usable_vectors(queries).select(*columns)
    sizes = rows.groupBy(F.size("embedding").alias("dims")).count().collect() or [(0, 0)]
    bound = chi_square_bound(1 - MISS, DIRECTIONS)
    found = reduce(DataFrame.union, [
        _found(*(x.where(F.size("embedding") == dims) for x in (rows, asked)), total, k, bound)
        for dims, total in sorted(sizes)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
