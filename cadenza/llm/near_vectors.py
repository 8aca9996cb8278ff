"""Near-duplicate embeddings by passes of random hashes.

Each pass gives every vector a few random hashes: turned by a random rotation, a vector's
largest coordinate and its sign (cross-polytope hashing, Andoni et al., 2015). Vectors are
grouped by label and by the concatenated hashes; those of one group are compared. Large
groups are cut into windows of bounded size, and each window is compared with itself and
with every other one, so no vector is out of reach and no task holds a whole group. Verified pairs of all passes
unite; a pair that an earlier pass has compared is left out of later counts.

Equal vectors of one label are compared as one, which counts for all of them, so a group of
copies costs no more than its first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.blocks import groups_of_rows, smallest_linked
from cadenza.llm.components import connected_components
from cadenza.llm.scratch import saved

WINDOW = 512
#: Vectors that one stretch of equal hashes should hold where vectors are spread evenly.
STRETCH = 64


def same_hash_share(cosine: float, dims: int, draws: int = 20_000) -> float:
    """How often two vectors of this cosine get the same single hash, by simulation."""
    rng = np.random.default_rng(5)
    x, y = rng.standard_normal((2, draws, dims))
    y = cosine * x + math.sqrt(1 - cosine**2) * y
    at, to = np.abs(x).argmax(1), np.abs(y).argmax(1)
    rows = np.arange(draws)
    return float(((at == to) & (np.sign(x[rows, at]) == np.sign(y[rows, to]))).mean())


def _hashed(batches: Iterator[pa.RecordBatch], dims: int, passes: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors with one key of ``hashes`` concatenated hashes for each pass."""
    rng = np.random.default_rng(17)
    turns = rng.standard_normal((passes * hashes, dims, dims))
    for batch in batches:
        raw = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        keys = np.zeros((len(unit), passes), np.int64)
        for i, turn in enumerate(turns):
            seen = unit @ turn
            best = np.abs(seen).argmax(1)
            sign = seen[np.arange(len(seen)), best] < 0
            keys[:, i // hashes] = keys[:, i // hashes] * (2 * dims) + 2 * best + sign
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys.tolist(), pa.list_(pa.int64())),
             pa.array(unit.tolist(), pa.list_(pa.float64())), batch.column(2), batch.column(3)],
            ["vec_id", "keys", "unit", "label", "copies"])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and has finite components only."""
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    # A null or NaN component makes the sum null or NaN, an infinite one infinite.
    return embeddings.where((size > 0) & (size < float("inf")))


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within one window, or between two: per vector, the number of new links and the
    smallest vector that it reaches within these windows."""
    for rows in groups_of_rows(batches, "pair"):
        side, ids = rows.column("side").to_numpy(), rows.column("vec_id").to_numpy()
        unit = rows.column("unit").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if rows.column("two")[0].as_py() == 0:
            right = left
        if not len(left) or not len(right):
            continue
        close = unit[left] @ unit[right].T >= cosine
        if not close.any():
            continue
        for earlier in range(rows.column("turn")[0].as_py()):
            close &= keys[left, earlier][:, None] != keys[right, earlier][None, :]
        close &= ids[left][:, None] != ids[right][None, :]
        copies = rows.column("copies").to_numpy()
        links = np.zeros(len(ids), np.int64)
        links[left] += close @ copies[right]
        if right is not left:
            links[right] += copies[left] @ close
        root = smallest_linked(ids, left, right, close)
        some = links > 0
        if some.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])],
                                             ["vec_id", "n", "root"])


def _links(rows: DataFrame, total: int, dims: int, cosine: float, recall: float) -> DataFrame:
    """Links between ``total`` different vectors of ``dims`` numbers: (vec_id, n, root) as :func:`_compare` gives them."""
    hashes = max(1, math.ceil(math.log(max(total, 2) / STRETCH, 2 * dims))) if total > STRETCH else 1
    passes = math.ceil(math.log(1 - recall) / math.log(1 - same_hash_share(cosine, dims) ** hashes + 1e-12))
    hashed = saved(rows.mapInArrow(lambda batches: _hashed(batches, dims, passes, hashes),
                                   "vec_id long, keys array<long>, unit array<double>, label string, copies long"), "hashed")
    linked = hashed.select("*", F.posexplode("keys").alias("turn", "key"))
    # Groups of equal hashes in a pass, and the windows they fall into.
    stretches = linked.groupBy("turn", "label", "key").count().where("count > 1").withColumn(
        "windows", F.ceil(F.col("count") / WINDOW).cast("int"))
    window = F.pmod(F.xxhash64("vec_id"), F.col("windows")).cast("int")
    placed = linked.join(stretches, ["turn", "label", "key"]).withColumn("own", window)
    # Each window meets itself and every other one: the smaller of two is the left side.
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("other")).select(
        F.xxhash64("turn", "label", "key", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
        "turn", (F.col("own") != F.col("other")).cast("int").alias("two"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "vec_id", "keys", "unit", "copies")
    return saved(placed.repartition("pair").sortWithinPartitions("pair", "vec_id").mapInArrow(
        lambda batches: _compare(batches, cosine), "vec_id long, n long, root long"), "links")


def near_vectors(embeddings: DataFrame, cosine: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``; group them by links.

    ``embeddings`` has vec_id (unique long), embedding (array of numbers) and label; other
    columns are ignored. Only vectors of one length are compared with each other. The number
    of passes follows from ``recall``, the chance that a pair exactly at the threshold is compared; closer pairs are missed more
    rarely still. The number of hashes in a key grows with the logarithm of the number of
    rows, and the passes with it, at the same recall. Returns one row per vector: vec_id,
    n_links (vectors linked directly), component_id (smallest vec_id reachable, its own
    included), kept (vec_id = component_id). Null, zero and non-finite vectors and those
    without a label link with nothing.
    """
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    rows = usable_vectors(embeddings).where("label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"),
        F.sha2(F.col("embedding").cast("string"), 256).alias("digest"))
    repeated = saved(rows.groupBy("label", "digest").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "equal")
    placed = rows.join(repeated, ["label", "digest"], "left").select(
        "vec_id", "embedding", "label", F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("first", "vec_id").alias("first"))
    rows = placed.where("vec_id = first").drop("first")
    sizes = rows.groupBy(F.size("embedding").alias("dims")).count().where("count > 1").collect() or [(1, 0)]
    met = reduce(DataFrame.union, [_links(rows.where(F.size("embedding") == dims), total, dims, cosine, recall)
                                   for dims, total in sorted(sizes)])
    counts = met.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(met.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    # A vector that takes no part stands for itself.
    own = ids.join(placed.select("vec_id", "first", "copies"), "vec_id", "left").select(
        "vec_id", F.coalesce("first", "vec_id").alias("first"), (F.coalesce("copies", F.lit(1)) - 1).alias("equal"))
    return (own.join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
            .join(components.withColumnRenamed("node", "first"), "first", "left")
            .select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("equal")).cast("long").alias("n_links"),
                    F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
