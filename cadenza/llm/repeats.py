"""Byte strings that stand earlier in a corpus too, found by induced suffix sorting.

Sorting all suffixes of a corpus would move many times its size. Two steps leave the few that
matter:

* The windows of ``width`` bytes are told apart by an anchor: the ``GRAM``-byte string inside
  them with the lowest hash. Equal windows have equal anchors at equal distances, so only
  stretches around anchors that occur twice go on.
* Stretches that are equal as a whole need no sorting: all but the first repeat.

The different stretches of an anchor are sorted as suffix tuples, as in Bingmann, Fischer and
Osipov, "Inducing Suffix and LCP Arrays in External Memory" (ALENEX 2013). Spark's external
sort, which spills to disk, orders the suffixes that begin at anchors. All others are induced:
the suffixes one byte earlier are ordered by that byte and by the rank of the suffix after it,
and the length of the prefix that neighbours share is carried along. Neighbours that share
``width`` bytes are the same window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.scratch import saved
from cadenza.llm.text import byte_slices, mix, seeds

GRAM = 24
#: An anchor with more different stretches than this is not sorted in one task.
SORTED_ROWS = 50_000
BATCH_ROWS = 20_000
_BASE = 0x9E3779B97F4A7C15
_VALUE = seeds(256, 71)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept between slices."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _POWERS[i] = np.full(n, base, np.uint64)
            _POWERS[i][0] = 1
            np.cumprod(_POWERS[i], out=_POWERS[i])
    return _POWERS[0][:n], _POWERS[1][:n]


def stretches(data: np.ndarray, offsets: np.ndarray, width: int):
    """Runs of windows with one anchor, in the texts that ``offsets`` bound in ``data``.

    Returns text, start (in the text), length in bytes, the anchor's distance from the start,
    and hashes of the anchor and of the whole stretch.
    """
    n = len(data)
    empty = np.empty(0, np.int64)
    if n < width:
        return empty, empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    power, back = _powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:n], out=total[1:])
    grams = mix((total[GRAM:] - total[:-GRAM]) * back[:n - GRAM + 1])
    low = (grams & ~np.uint64((1 << 32) - 1)) | np.arange(len(grams), dtype=np.uint64)
    reach, span = width - GRAM + 1, 1
    while 2 * span <= reach:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < reach:
        low = np.minimum(low[:span - reach], low[reach - span:])
    anchor = (low & np.uint64((1 << 32) - 1)).astype(np.int64)
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - width + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) - (np.cumsum(counts) - counts)[text] + offsets[:-1][text]
    anchor = anchor[at]
    heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))) if len(at) else empty
    start = at[heads]
    end = at[np.append(heads[1:], len(at)) - 1] + width if len(at) else empty
    whole = mix((total[end] - total[start]) * back[start] + np.uint64(7) * (anchor[heads] - start).astype(np.uint64))
    return (text[heads], start - offsets[:-1][text[heads]], end - start, anchor[heads] - start,
            grams[anchor[heads]], whole)


def _scan(batches: Iterator[pa.RecordBatch], width: int, anchors_only: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in byte_slices(batch.column(1)):
            text, start, size, lead, anchor, whole = stretches(data, offsets, width)
            anchor = pa.array(anchor.view(np.int64))
            if anchors_only:
                yield pa.RecordBatch.from_arrays([anchor], ["anchor"])
                continue
            ids = batch.column(0).slice(rows.start, len(offsets) - 1).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [anchor, pa.array(whole.view(np.int64)), ids, pa.array(start.astype(np.int32)),
                 pa.array(size.astype(np.int16)), pa.array(lead.astype(np.int16))],
                ["anchor", "whole", "doc_id", "at", "size", "lead"])


def induced_repeats(anchor: np.ndarray, age: np.ndarray, before: np.ndarray, after: np.ndarray,
                    lead: np.ndarray, room: np.ndarray, width: int) -> np.ndarray:
    """Which windows repeat, by suffix (row) and distance of the window's start to the anchor.

    Rows are sorted by anchor and by ``after``, the bytes from the anchor on (``room`` of them
    count); ``before`` has the bytes before the anchor, nearest first (``lead`` count). The
    row of the lowest ``age`` keeps a window.
    """
    n, reach = len(anchor), width - GRAM
    out = np.zeros((n, reach + 1), bool)
    # Prefix that each suffix shares with the one before it in the order.
    differ = after[1:] != after[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), after.shape[1])
    shared = np.minimum(shared, np.minimum(room[1:], room[:-1]))
    common = np.zeros(n + 1, np.int64)
    common[1:n] = np.where(anchor[1:] == anchor[:-1], shared, 0)
    group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
    order = np.arange(n)
    for distance in range(reach + 1):
        if distance:
            live = lead[order] >= distance
            # Only suffixes that reach this far back go on; what lies between them counts.
            byte = before[order, distance - 1].astype(np.int64)
            key = np.where(live, group[order] * 256 + byte, -1)
            ranks = np.argsort(key, kind="stable")
            ranks = ranks[np.count_nonzero(~live):]
            if len(ranks) < 2:
                break
            follows = np.flatnonzero(key[ranks[1:]] == key[ranks[:-1]])
            new = np.zeros(len(ranks) + 1, np.int64)
            if len(follows):
                bounds = np.stack([ranks[follows] + 1, ranks[follows + 1] + 1], 1).ravel()
                new[follows + 1] = np.minimum.reduceat(common, bounds)[::2] + 1
            order, common = order[ranks], new
        heads = np.flatnonzero(common[:len(order)] < width)
        if len(heads) < len(order):
            run = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
            first = np.minimum.reduceat(age[order], heads)
            out[order, distance] = age[order] != first[run]
    return out


def _sorted_marks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Repeats among the stretches of each anchor; rows come sorted by anchor and suffix."""
    held = None
    for batch in batches:
        now = pa.Table.from_batches([batch])
        held = now if held is None else pa.concat_tables([held, now])
        if held.num_rows >= BATCH_ROWS:
            anchor = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if whole:
                yield _marks(held.slice(0, whole), width)
                held = held.slice(whole).combine_chunks()
    if held is not None and held.num_rows:
        yield _marks(held, width)


def _marks(rows: pa.Table, width: int) -> pa.RecordBatch:
    column = {name: rows.column(name).to_numpy() for name in ("anchor", "doc_id", "at", "lead")}
    lead, n, reach = column["lead"].astype(np.int64), rows.num_rows, width - GRAM
    data = rows.column("bytes").combine_chunks()
    data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
    bounds = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + n + 1].astype(np.int64)
    flat = np.frombuffer(data.buffers()[2], np.uint8)
    centre, last = bounds[:-1] + lead, len(flat) - 1
    after = flat[np.minimum(centre[:, None] + np.arange(width), last)]
    before = flat[np.maximum(centre[:, None] - 1 - np.arange(reach), 0)]
    age = np.empty(n, np.int64)
    age[np.lexsort((column["at"] + lead, column["doc_id"]))] = np.arange(n)
    found = induced_repeats(column["anchor"], age, before, after, lead, bounds[1:] - centre, width)
    # Neighbouring windows make one span.
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, near = np.nonzero(edge == 1)
    far = np.nonzero(edge == -1)[1] - 1
    centre = column["at"][row].astype(np.int64) + lead[row]
    return pa.RecordBatch.from_arrays(
        [pa.array(column["doc_id"][row]), pa.array((centre - far).astype(np.int32)),
         pa.array((centre - near + width).astype(np.int32))], ["doc_id", "start", "end"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What remains of each text without its spans."""
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("spans").to_pylist()
        out = []
        for rows, data, offsets in byte_slices(texts):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                merged: list[list[int]] = []
                for span in sorted((s["start"], s["end"]) for s in spans[rows.start + i] or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                digest, at = hashlib.sha256(), 0
                for start, end in [*merged, [b - a, b - a]]:
                    digest.update(data[a + at:a + start])
                    at = end
                out.append((b - a, sum(e - s for s, e in merged), len(merged), digest.hexdigest(), merged))
        n_bytes, removed, count, digests, merged = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(count, pa.int64()), pa.array(digests, pa.string()),
             pa.array(merged, pa.list_(pa.list_(pa.int32())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def _all_but_first(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Of rows with equal keys: the first of each, and the spans of all others."""
    # Written first, so that the join below can split a stretch that very many texts hold.
    firsts = saved(rows.groupBy(*keys).agg(
        F.min(F.struct("doc_id", "at", "size", "lead")).alias("first"), F.count("*").alias("copies")), "firsts")
    place = firsts.where("copies > 1").select(*keys, F.col("first.doc_id").alias("first_id"), F.col("first.at").alias("first_at"))
    others = rows.join(place, keys).where("doc_id != first_id or at != first_at").select(
        "doc_id", F.col("at").alias("start"), (F.col("at") + F.col("size")).cast("int").alias("end"))
    return firsts.select(*keys, "first.*"), others


def repeated_bytes(documents: DataFrame, width: int = 100) -> DataFrame:
    """Find the bytes covered by ``width``-byte strings that start earlier too.

    ``documents`` has doc_id (unique long) and text; other columns are ignored. Earlier means
    in a document of smaller doc_id, or further ahead in the same one. Strings are judged on
    the texts as given, never cross documents, and may overlap. Returns one row per document:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the other
    bytes, concatenated) and spans ([start, end) byte offsets). Null texts count as empty.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Written first, so that the join below can split an anchor that very many texts hold.
    twice = saved(texts.mapInArrow(lambda batches: _scan(batches, width, True), "anchor long").groupBy("anchor").count()
                  .where("count > 1").select("anchor"), "anchors")
    scanned = texts.mapInArrow(lambda batches: _scan(batches, width, False),
                               "anchor long, whole long, doc_id long, at int, size smallint, lead smallint")
    found = saved(scanned.join(twice, "anchor", "left_semi"), "stretches")
    firsts, copies = _all_but_first(found, ["anchor", "whole"])

    crowds = firsts.groupBy("anchor").agg(F.count("*").alias("crowd")).where("crowd > 1")
    wanted = firsts.join(crowds, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "at", "size", "lead", "crowd")).alias("wanted"))
    cut = F.transform("wanted", lambda w: w.withField("bytes", F.substring(F.col("text").cast("binary"), w["at"] + 1, w["size"])))
    different = saved(texts.join(wanted, "doc_id").select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*"), "different")
    suffix = F.substring("bytes", F.col("lead") + 1, F.lit(width))
    by_order = different.where(F.col("crowd") <= SORTED_ROWS).repartition("anchor").sortWithinPartitions(
        "anchor", suffix).mapInArrow(lambda batches: _sorted_marks(batches, width), "doc_id long, start int, end int")
    # The windows of a very common anchor one by one: those that are equal fall together.
    place = F.explode(F.sequence(F.lit(0), F.col("size") - width))
    windows = different.where(F.col("crowd") > SORTED_ROWS).select("doc_id", "at", "lead", "bytes", place.alias("i")).select(
        F.xxhash64(F.substring("bytes", F.col("i") + 1, F.lit(width))).alias("window"), "doc_id",
        (F.col("at") + F.col("i")).cast("int").alias("at"), F.lit(width).alias("size"), "lead")
    spans = copies.union(by_order).union(_all_but_first(windows, ["window"])[1])
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<int>>")
