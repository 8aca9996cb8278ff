"""Text quality learned from trusted positives and unlabelled web text.

Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).
With a share ``prior`` of good texts among all, the risk of a scorer is that of missing the
trusted texts, plus that of accepting unlabelled ones less what their good part would add.
The second part can't be negative in truth, so it is not let below zero in training.

A text is described by its letters, marks and word forms, counted in whole. The training rows
are a bounded sample; the model is a few hundred numbers that go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import byte_slices, hash_words, word_bounds

#: Training rows of each kind, at most: those with the lowest hash of their id.
SAMPLE_ROWS = 20_000
#: Classes of neighbouring bytes that are counted, by the kind of either byte.
_KIND = np.full(256, 7, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3
_KIND[[32]], _KIND[[9, 10, 13]] = 4, 5
_KIND[[ord(c) for c in ".,;:'\"-()"]] = 6
KINDS = 8
FEATURES = KINDS * KINDS + 128 + 7


def describe(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """A row of numbers for each text: shares of byte pairs by kind, shares of ASCII
    characters, and word figures. An empty text has zeros only."""
    for rows, data, offsets in byte_slices(texts):
        n = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        out = np.zeros((n, FEATURES))
        if len(data):
            kind = _KIND[data]
            pair = kind * KINDS + np.append(kind[1:], 0)
            pairs = np.bincount(owner * KINDS**2 + pair, minlength=n * KINDS**2).reshape(n, -1)
            chars = np.bincount(owner * 129 + np.minimum(data, 128), minlength=n * 129).reshape(n, -1)[:, :128]
            start, end, first = word_bounds(data, offsets)
            words = np.diff(first)
            of = np.repeat(np.arange(n), words)
            hashed = hash_words(data, start, end) >> np.uint64(16)
            distinct = np.unique((of.astype(np.uint64) << np.uint64(48)) | hashed) >> np.uint64(48)
            length = end - start
            mean = np.bincount(of, length, n) / np.maximum(words, 1)
            spread = np.sqrt(np.maximum(np.bincount(of, length**2, n) / np.maximum(words, 1) - mean**2, 0))
            again = np.append(False, (hashed[1:] == hashed[:-1]) & (of[1:] == of[:-1])) if len(of) else np.zeros(0)
            ends_in_mark = np.bincount(of, _KIND[data[end - 1]] >= 6, n) / np.maximum(words, 1)
            figures = [mean / 10, spread / 10, np.bincount(distinct.astype(np.int64), minlength=n) / np.maximum(words, 1),
                       np.log1p(words) / 10, ends_in_mark, words > 0,
                       np.bincount(of, again, n) / np.maximum(words, 1)]
            out = np.hstack([np.sqrt(pairs / size[:, None]), np.sqrt(chars / size[:, None]), np.stack(figures, 1)])
        yield rows, out


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, numbers in describe(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("known").slice(rows.start, len(numbers)),
                                              pa.array(numbers.astype(np.float32).tolist(), pa.list_(pa.float32()))],
                                             ["known", "numbers"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05):
    """Weights of a linear scorer of least non-negative risk under the logistic loss, by Adam.

    Returns (centre, spread, weights, bias); the score of x is the sigmoid of
    (x - centre) / spread @ weights + bias. The loss is convex but for the bound at zero, the
    start is zero and all rows take part in each step, so fits repeat.
    """
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 0.02
    p = np.column_stack([(trusted - centre) / spread, np.ones(len(trusted))])
    u = np.column_stack([(unlabelled - centre) / spread, np.ones(len(unlabelled))])
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        good, some = _sigmoid(p @ w), _sigmoid(u @ w)
        # Logistic loss: gradient of log(1 + e^-z) is -(1 - s), of log(1 + e^z) is s.
        negative = -np.log(1 - some + 1e-12).mean() + prior * np.log(1 - good + 1e-12).mean()
        rest = u.T @ some / len(u) - prior * p.T @ good / len(p)
        slope = -prior * p.T @ (1 - good) / len(p) + rest if negative >= 0 else -rest
        slope = slope + 1e-3 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return centre, spread, w[:-1], w[-1]


def _scores(texts: pa.Array, model) -> np.ndarray:
    centre, spread, weights, bias = model
    return np.concatenate([np.zeros(0), *(_sigmoid((numbers - centre) / spread @ weights + bias)
                                          for _, numbers in describe(texts))])


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))],
                                         ["doc_id", "score"])


def _good(batches: Iterator[pa.RecordBatch], model, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_scores(batch.column("text"), model) >= least))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """The weights of a quality scorer, see :func:`fit`.

    ``documents`` has doc_id (unique long) and text; ``labels`` has doc_id and quality, 1 for
    trusted texts and 0 for poor ones. Only the trusted rows teach the scorer what is good;
    the share of 1 among the labels estimates how common good texts are. At most
    ``sample_rows`` trusted and as many unlabelled texts are used, those whose doc_id has the
    lowest hash. Without trusted or unlabelled texts, the scorer gives 0.5 to all.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0] or 0.5
    by_hash = F.xxhash64(F.lit("sample"), "doc_id")
    # Bounded by sample_rows, so both id lists can go to every task.
    trusted = known.where("quality = 1").select("doc_id").orderBy(by_hash, "doc_id").limit(sample_rows)
    others = texts.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").orderBy(by_hash, "doc_id").limit(sample_rows)
    chosen = trusted.withColumn("known", F.lit(True)).union(others.withColumn("known", F.lit(False)))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "known").mapInArrow(
        _described, "known boolean, numbers array<float>").toArrow()
    numbers = rows.column("numbers").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    mark = rows.column("known").to_numpy()
    if not mark.any() or mark.all():
        return np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0
    return fit(numbers[mark], numbers[~mark], min(max(prior, 0.01), 0.99))


def quality_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every text between 0 and 1, higher where good quality is likelier.

    Takes what :func:`train` takes and returns doc_id and score. Other columns are ignored.
    Null and empty texts get the score of a text without words.
    """
    model = train(documents, labels, sample_rows)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _scored(batches, model), "doc_id long, score double")


def good_documents(documents: DataFrame, labels: DataFrame, least: float, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score ``least`` or more."""
    model = train(documents, labels, sample_rows)
    return documents.mapInArrow(lambda batches: _good(batches, model, least), documents.schema)
