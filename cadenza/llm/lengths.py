"""Exact token counts of a corpus for every context limit."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Where byte-level vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that :data:`PATTERN` would take whole, and fail on by its length.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def encoded_length(encoder: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a text, however long its runs of white space.

    Such a run is one piece, but for its last character where a word follows, which goes on with that.
    """
    total = start = 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoder.encode_ordinary(text[start:run.start()])) + len(encoder._encode_single_piece(text[run.start():end]))
        start = end
    return total + len(encoder.encode_ordinary(text[start:]))


def _counted(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines()) if token}
    encoder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    for batch in batches:
        sizes = [encoded_length(encoder, text.as_py() or "") for text in batch.column(0)]
        # Most texts of a batch share their length with another one or will with one elsewhere.
        lengths, counts = np.unique(np.array(sizes, np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts)], ["length", "documents"])


def length_histogram(documents: DataFrame, ranks: bytes) -> DataFrame:
    """How many texts have each encoded length: (length, documents).

    ``ranks`` is the content of a vocabulary file with a base64 token and its rank on each
    line. A null counts as an empty text, of length 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    return documents.select("text").mapInArrow(
        lambda batches: _counted(batches, shared), "length long, documents long",
    ).groupBy("length").agg(F.sum("documents").alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """What a corpus holds at each context limit that some text just fits into.

    Returns, for each length of the histogram: length, documents (of that length), fitting
    (texts no longer), share_fitting, tokens_fitting (their tokens), truncated_total (tokens
    of all texts when each is cut to that length), total (tokens of all texts). Between two
    rows, ``truncated_total`` grows by the number of longer texts with each token of the
    limit; the quantile ``q`` of the lengths is the first with ``share_fitting >= q``. The sums
    run over the distinct lengths, whose number is bounded by the longest text.
    """
    up = Window.orderBy("length")
    tokens = F.col("length") * F.col("documents")
    summed = histogram.select(
        "length", "documents", F.sum("documents").over(up).alias("fitting"), F.sum(tokens).over(up).alias("tokens_fitting"),
        F.sum("documents").over(Window.partitionBy()).alias("all"), F.sum(tokens).over(Window.partitionBy()).alias("total"))
    return summed.select(
        "length", "documents", "fitting", (F.col("fitting") / F.col("all")).alias("share_fitting"), "tokens_fitting",
        (F.col("tokens_fitting") + F.col("length") * (F.col("all") - F.col("fitting"))).alias("truncated_total"), "total")
