"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``docs`` is what the
step before it kept and ``folder`` holds the tables, and returns the columns of documents; the last
one returns token ids. :func:`run` writes each step's result to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs at most the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import mixing, near_copies, passages, pieces, quality
from cadenza.llm.queries import GOOD_FROM, tokenizer_file, training_labels
from cadenza.llm.scratch import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of poor quality. Null and empty texts score as texts without words do."""
    return quality.good_documents(docs, training_labels(spark, folder), GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words.

    Null, empty and blank texts are no copies of each other: all stay.
    """
    kept = near_copies.near_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds. Documents without a word, before or after that, go."""
    cut = passages.without_passages(docs, passages.repeated_passages(docs)).where(F.col("text").rlike(mixing.WORD))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's share of the mix asks for. Texts without words are never taken."""
    return mixing.take_documents(docs, mixing.mix_sources(docs))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every text; null and empty texts have none."""
    return pieces.encode_documents(docs, pieces.read_model(spark, tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_near_copies),
    ("substring dedup", cut_shared_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
