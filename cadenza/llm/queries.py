"""The pipeline's operations over the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import alignment, lengths, mixing, near_copies, near_vectors, neighbours, passages, pieces, quality, repeats, warc
from cadenza.llm.scratch import saved
from cadenza.sources.store import new_run_folder

HELD_OUT_FOLDS, HELD_OUT = 4, 2
GOOD_FROM = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("TOKENIZER_DIR must name the folder of the tokenizer files")
    return f"{folder}/{name}"


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that scorers learn from; the others are held out to judge them by."""
    return _table(spark, root, "labels").where(_fold() != HELD_OUT)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings"), 0.93)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every text without the 100-byte strings that stand earlier too."""
    return repeats.repeated_bytes(_table(spark, root, "documents"), 100)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of each 50th one."""
    rows = _table(spark, root, "embeddings")
    return neighbours.nearest_vectors(rows, rows.where("vec_id % 50 = 0"), 5)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every text; a quarter of the labels is held out to judge it by."""
    scores = quality.quality_scores(_table(spark, root, "documents"), training_labels(spark, root))
    return scores.select("doc_id", (_fold() == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that an earlier document holds too, or nearly so."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def token_totals(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Documents and tokens of the corpus for every context limit."""
    content = pieces.read_model(spark, ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    return lengths.totals_by_limit(lengths.length_histogram(_table(spark, root, "documents"), content))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources, weighted 3, 1, 2 in turn, takes of each document."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their runs of four words."""
    return near_copies.near_copies(_table(spark, root, "documents"), words=4, percent=80)


def piece_ids(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every text, and whether they give the text back."""
    content = pieces.read_model(spark, model or tokenizer_file("piece_bpe_32k.model"))
    return pieces.encode_documents(_table(spark, root, "documents"), content)


def token_alignment(spark: SparkSession, root: str, byte_level: str | None = None, model: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every text alike, and how usual their links are."""
    files = (byte_level or tokenizer_file("byte_bpe_50k.json"), model or tokenizer_file("piece_bpe_32k.model"))
    aligned = alignment.align_tokens(_table(spark, root, "documents"), *(pieces.read_model(spark, f) for f in files))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = alignment.score_links(saved(aligned.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", digest.alias("groups_sha256"), "links"), "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all pages to web archives, and report what the archives hold of each."""
    folder = folder or new_run_folder(spark, "archives")
    pages = _table(spark, root, "pages")
    warc.write_archives(pages, folder)
    return warc.read_archives(spark, folder).where("record_type in ('response', 'revisit') or not intact").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")
