"""Passages that documents share: repeated runs of words, and near copies of paragraphs.

A pasted passage rarely starts and ends with a line, so every run of enough words that an
earlier document holds counts, wherever it stands. Fingerprints find them (Schleimer et al.,
"Winnowing", 2003): of the short runs within each such run the one with the lowest hash is
taken, so equal runs share one for certain. Only around shared fingerprints are all runs
compared, and the passage is known to its first and last word.

Paragraphs and lines with small changes are found by MinHash banding and compared in full
(:mod:`cadenza.llm.near_copies`), equal ones once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.near_copies import near_copies
from cadenza.llm.scratch import saved
from cadenza.llm.text import byte_slices, hash_words, shingle_runs, word_bounds

#: Bands of paragraphs; a pair of similarity 0.8 shares none once in some 100,000 times.
BANDS, BAND_ROWS = 16, 3
MIN_WORDS = 16


def paragraph_bounds(data: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of each line and paragraph, and of the word after its last.

    Blank lines part paragraphs. One that is a single line or a whole text of many lines is
    not repeated beside its lines. ``start`` and ``first`` as in :func:`word_bounds`.
    """
    breaks = np.append(0, np.cumsum(data == 10))[start]
    gap = np.diff(breaks, prepend=0)
    heads = first[:-1][np.diff(first) > 0]
    gap[heads] = 2
    lines, blocks = np.flatnonzero(gap > 0), np.flatnonzero(gap > 1)
    line_ends, block_ends = np.append(lines[1:], len(start)), np.append(blocks[1:], len(start))
    many = np.searchsorted(lines, block_ends) - np.searchsorted(lines, blocks) > 1
    many &= ~(np.isin(blocks, heads) & np.isin(block_ends, first))
    return np.append(lines, blocks[many]), np.append(line_ends[:len(lines)], block_ends[:len(blocks)][many])


def _paragraphs(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each line and paragraph of at least ``words`` words."""
    for batch in batches:
        for rows, data, offsets in byte_slices(batch.column(1)):
            start, end, first = word_bounds(data, offsets)
            if not len(start):
                continue
            lo, hi = paragraph_bounds(data, start, first)
            long = hi - lo >= words
            lo, hi = lo[long], hi[long]
            text, raw = np.searchsorted(first, lo, "right") - 1, data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(rows.start, len(offsets) - 1).take(pa.array(text)),
                 pa.array((lo - first[text]).astype(np.int32)), pa.array((hi - lo).astype(np.int32)),
                 pa.array([raw[a:b] for a, b in zip(start[lo], end[hi - 1])], pa.binary()).cast(pa.string())],
                ["doc_id", "start", "n_words", "text"])


def fingerprints(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the short runs within every run of ``length`` words the one of lowest hash: its hash,
    its text and its place in the text. ``first`` bounds the texts in ``words``."""
    short = (length + 1) // 2
    reach = length - short + 1
    runs, text = shingle_runs(words, first, short)
    heads = np.searchsorted(text, np.arange(len(first) - 1))
    n = max(len(runs) - reach + 1, 0)
    whole = text[:n] == text[len(runs) - n:]
    least = runs[:n].copy()
    for step in range(1, reach):
        np.minimum(least, runs[step:step + n], out=least)
    taken = np.zeros(len(runs), bool)
    for step in range(reach):
        taken[step:step + n] |= whole & (runs[step:step + n] == least)
    at = np.flatnonzero(taken)
    return runs[at], text[at], at - heads[text[at]]


def _fingerprints(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in byte_slices(batch.column(1)):
            start, end, first = word_bounds(data, offsets)
            keys, text, _ = fingerprints(hash_words(data, start, end), first, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(rows.start, len(offsets) - 1).take(pa.array(text)), pa.array(keys.view(np.int64))],
                ["doc_id", "key"])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All runs of ``length`` words that hold one of the fingerprints in the column ``keys``."""
    short = (length + 1) // 2
    for batch in batches:
        for rows, data, offsets in byte_slices(batch.column(1)):
            start, end, first = word_bounds(data, offsets)
            hashed = hash_words(data, start, end)
            keys, text, at = fingerprints(hashed, first, length)
            # A fingerprint that is shared is so for every text that holds it.
            shared = batch.column(2).slice(rows.start, len(offsets) - 1).flatten().to_numpy().view(np.uint64)
            some = np.isin(keys, shared)
            text, at = text[some], at[some]
            runs, owner = shingle_runs(hashed, first, length)
            heads = np.searchsorted(owner, np.arange(len(first)))
            wanted = np.zeros(len(runs), bool)
            for back in range(length - short + 1):
                place = heads[text] + at - back
                wanted[place[(at >= back) & (place < heads[text + 1])]] = True
            place = np.flatnonzero(wanted)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(rows.start, len(offsets) - 1).take(pa.array(owner[place])),
                 pa.array((place - heads[owner[place]]).astype(np.int32)), pa.array(runs[place].view(np.int64))],
                ["doc_id", "start", "run"])


def _with_first(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` more than one document holds, with the first of these documents."""
    # A window moves each row once; a join with the smallest of each key would move it twice.
    same = Window.partitionBy(key)
    return rows.withColumn("first_doc_id", F.min("doc_id").over(same)).withColumn("last", F.max("doc_id").over(same)).where(
        "last > first_doc_id").drop("last")


def _repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    marks = texts.mapInArrow(lambda batches: _fingerprints(batches, length), "doc_id long, key long")
    # Each step is written, so that what it shuffled can go before the next one shuffles.
    keys = saved(_with_first(marks, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "keys")
    runs = texts.join(keys, "doc_id").select("doc_id", "text", "keys").mapInArrow(
        lambda batches: _runs(batches, length), "doc_id long, start int, run long")
    return saved(_with_first(runs, "run").where("doc_id != first_doc_id").select(
        "doc_id", "start", F.lit(length).alias("n_words"), "first_doc_id"), "runs")


def _repeated_paragraphs(texts: DataFrame, words: int, percent: int) -> DataFrame:
    # Paragraphs are cut out anew where they are needed: to keep or to move their texts takes more disk.
    found = texts.mapInArrow(lambda batches: _paragraphs(batches, words), "doc_id long, start int, n_words int, text string")
    number = F.xxhash64("doc_id", "start", "n_words")
    alike = saved(near_copies(found.select(number.alias("doc_id"), "text"), words, percent, BANDS, BAND_ROWS).select(
        F.col("doc_id").alias("paragraph"), "component_id"), "alike")
    placed = found.select("doc_id", "start", "n_words", number.alias("paragraph")).join(alike, "paragraph")
    return _with_first(placed, "component_id").where("doc_id != first_doc_id").select(
        "doc_id", "start", "n_words", "first_doc_id")


def repeated_passages(documents: DataFrame, words: int = 5, percent: int = 80,
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that an earlier document (smaller doc_id) holds too, or nearly so.

    ``documents`` has doc_id (unique long) and text; other columns are ignored. Every run of
    ``min_words`` words that an earlier document holds is repeated. So are lines and
    paragraphs of ``words`` words or more whose ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more: they are linked, and of each component of links the
    first document keeps its own. Repeats that overlap or stand in a row make one passage,
    which needs ``min_words`` words, so that set phrases stay. Returns one row per passage:
    doc_id, start (the place of its first word in the text, from 0), n_words, first_doc_id
    (the first document that keeps any of it). Null, empty and short texts give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = _repeated_runs(texts, min_words).union(_repeated_paragraphs(texts, words, percent))
    in_text = Window.partitionBy("doc_id").orderBy("start", "n_words")
    before = F.max(F.col("start") + F.col("n_words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", (F.col("start") > F.coalesce(before, F.lit(-1))).cast("int"))
    return (spans.withColumn("passage", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(
                F.min("start").alias("start"),
                (F.max(F.col("start") + F.col("n_words")) - F.min("start")).alias("n_words"),
                F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("n_words") >= min_words).drop("passage"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document = batch.column("document")
        columns = dict(zip([field.name for field in document.type], document.flatten()))
        texts, out = columns["text"], []
        passages = batch.column("passages").to_pylist()
        for rows, data, offsets in byte_slices(texts):
            start, _, first = word_bounds(data, offsets)
            for i in range(len(offsets) - 1):
                kept, at = [], offsets[i]
                for passage in sorted(passages[rows.start + i] or (), key=lambda p: p["start"]):
                    head = first[i] + passage["start"]
                    kept.append(data[at:start[head]].tobytes())
                    # Up to the next word, or the end of the text.
                    after = head + passage["n_words"]
                    at = offsets[i + 1] if after == first[i + 1] else start[after]
                out.append(b"".join([*kept, data[at:offsets[i + 1]].tobytes()]).decode())
        keep = pa.array(out, texts.type)
        keep = pa.compute.if_else(texts.is_null(), texts, keep)
        columns["text"] = keep
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def without_passages(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """``documents`` with the passages that :func:`repeated_passages` found cut out.

    All columns stay, and every document stays, with an empty text if all of it repeats.
    """
    passages = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("passages"))
    # Kept in one column, the documents' own names meet no others.
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(passages, F.col("document.doc_id") == F.col("doc_id"), "left").select("document", "passages")
    return joined.mapInArrow(_without, documents.schema)
