"""Near-duplicate documents by MinHash sketches, banding and exact verification.

1. Each text becomes its set of distinct word shingles and a sketch of that set
   (:mod:`cadenza.llm.sketches`), cut into bands.
2. Documents of one and the same set are one class; only its smallest id goes on.
3. Classes that share a band are candidates, and candidates of candidates make a cluster. The
   smallest of a band is compared with all others first, which joins most of a large group of
   copies with a few comparisons for each member.
4. What is left of a cluster beside its largest component is compared with all of the cluster,
   in blocks within tasks, so no pairs are written.

All comparisons use the full sets; links make components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.blocks import groups_of_rows, smallest_linked
from cadenza.llm.components import connected_components
from cadenza.llm.scratch import saved
from cadenza.llm.sketches import bands, sketch
from cadenza.llm.text import mix, text_shingles

BANDS, BAND_ROWS = 28, 5
BLOCK = 256
#: Shingles that are counted at once when two blocks are compared.
COLUMNS = 1 << 14


def _signatures(batches: Iterator[pa.RecordBatch], words: int, count: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for rows, values, offsets in text_shingles(batch.column(1), words):
            size = np.diff(offsets)
            owner = np.repeat(np.arange(len(size)), size)
            marks = np.zeros((2, len(size)), np.uint64)
            np.add.at(marks[0], owner, mix(values))
            np.add.at(marks[1], owner, mix(values ^ np.uint64(0x5BD1E995)))
            keys = bands(sketch(values, offsets, count * band_rows), band_rows)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), count)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(rows.start, len(size)), pa.array(size.astype(np.int64)),
                 pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
                 keys.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, values, offsets in text_shingles(batch.column(1), words):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(rows.start, len(offsets) - 1),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))],
                ["doc_id", "shingles"])


def _linked_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the two sides of each pair of blocks, as the smallest id reached."""
    for rows in groups_of_rows(batches, "pair"):
        ids, side = rows.column("doc_id").to_numpy(), rows.column("side").to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(left) or not len(right):
            continue
        sets = rows.column("shingles").combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        values, column = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), sizes)
        both = np.zeros((len(left), len(right)), np.float32)
        place = np.empty(len(ids), np.int64)
        place[left], place[right] = np.arange(len(left)), np.arange(len(right))
        # Only shingles that both sides hold can be shared.
        held = np.zeros((2, len(values)), bool)
        held[side[owner], column] = True
        number = np.cumsum(held.all(0)) - 1
        some = held.all(0)[column]
        owner, column = owner[some], number[column[some]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [first, first + COLUMNS])
            of, at = owner[a:b], column[a:b] - first
            dense = [np.zeros((len(x), min(COLUMNS, int(at.max()) + 1)), np.float32) for x in (left, right)]
            for k in (0, 1):
                mine = side[of] == k
                dense[k][place[of[mine]], at[mine]] = 1
            both += dense[0] @ dense[1].T
        union = sizes[left][:, None] + sizes[right][None, :] - both
        close = (100 * both >= percent * union) & (ids[left][:, None] != ids[right][None, :])
        root = smallest_linked(ids, left, right, close)
        moved = root != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(root[moved])], ["a", "b"])


def _shingles_of(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    return saved(texts.join(ids, "doc_id", "left_semi").mapInArrow(
        lambda batches: _sets(batches, words), "doc_id long, shingles array<long>"), "sets")


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80, count: int = BANDS,
                band_rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    ``documents`` has doc_id (unique long) and text; other columns are ignored. Returns one
    row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, its own included) and kept (doc_id = component_id). A text of fewer than
    ``words`` words is one shingle as a whole; null, empty and blank texts have none, link
    with nothing and are kept. A pair exactly at the threshold shares no band once in some
    70,000 times; links over third documents make a lost component rarer still. Sketches have
    ``count`` bands of ``band_rows`` values, which short texts can do with fewer of.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(texts.mapInArrow(
        lambda batches: _signatures(batches, words, count, band_rows),
        "doc_id long, n_shingles long, mark_a long, mark_b long, keys array<long>"), "signatures")

    same = ["n_shingles", "mark_a", "mark_b"]
    classes = saved(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    members = (signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.explode("keys").alias("key")))

    # Leaders: the smallest of each band. A window moves the bands once, a join would move them twice.
    leader = F.min("doc_id").over(Window.partitionBy("key"))
    tried = saved(members.select(F.col("doc_id").alias("a"), leader.alias("b")).where("a != b").distinct(), "pairs")
    clusters = saved(connected_components(tried).withColumnRenamed("component", "cluster"), "clusters")
    sets = _shingles_of(texts, clusters.select(F.col("node").alias("doc_id")), words)
    shared = F.size(F.array_intersect("x", "y"))
    links = saved(tried.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                  .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
                  .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"), "links")

    # The rest: whatever is not in the largest component of its cluster, against all of it.
    placed = clusters.join(connected_components(links), "node", "left").select(
        F.col("node").alias("doc_id"), "cluster", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(
        F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("all")).select(
        "cluster", F.col("most.component").alias("largest"), F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("all") - F.col("most.count")) / BLOCK).cast("int").alias("rest")).where("rest > 0")
    placed = saved(placed.join(largest, "cluster"), "placed")

    def dealt(side: int, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int")
        pair = [block, F.col("other")] if side == 0 else [F.col("other"), block]
        return placed.where("component != largest" if side == 0 else "true").withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(
            "doc_id", F.lit(side).alias("side"), F.xxhash64("cluster", *pair).alias("pair"))

    blocks = dealt(0, "rest", "blocks").union(dealt(1, "blocks", "rest")).join(sets, "doc_id")
    more = blocks.repartition("pair").sortWithinPartitions("pair").mapInArrow(
        lambda batches: _linked_blocks(batches, percent), "a long, b long")
    links = links.union(more)

    components = connected_components(links).withColumnRenamed("node", "first")
    classes = classes.join(components, "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
