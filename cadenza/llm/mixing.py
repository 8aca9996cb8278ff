"""Mix sources to target weights: random order, prefix sums of sizes, exact budgets.

Every document gets a random place in its source, drawn from a hash of its id, so reruns
agree. Places fall into slices; sums over the slices and within them give the number of words
before each document without any task seeing a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.scratch import saved

#: Slices of each source; a task of the prefix sums holds a few of them.
SLICES = 2048
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Words to take of each source: (name, source_size, target).

    ``totals`` has name, source and source_size. Sources in code-point order, a null one
    last, get the ``weights`` in turn and share ``share`` times all words by them; none gets
    more than ``repeats`` times its own words, and what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place]).withColumn(
        "most", repeats * F.col("source_size"))
    # Sources fill up in the order of what they can hold per weight. With those before it
    # full, each source would leave this level for the rest; the highest is the true one.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "name")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
             ) / F.sum("weight").over(after)
    return weighted.withColumn("level", level).select(
        "name", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words a mix takes of each document.

    ``documents`` has doc_id (unique), text and source; other columns are ignored. Returns
    doc_id, size (words of the text, 0 for null), source_size, target (of its source, see
    :func:`source_targets`) and taken. A source is taken in random order, whole as often as
    its target allows, and then up to the word that fills the target, so a source's taken
    words differ from its target by less than one. Taken words count once for each repeat;
    for a document cut by the budget they are the first ones of its last repeat.
    """
    # A name that is never null, to join and group by.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    place = F.xxhash64("doc_id", F.lit(seed))
    sized = saved(documents.select(
        "doc_id", "source", name.alias("name"), place.alias("place"), F.pmod(place, F.lit(SLICES)).alias("slice"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    slices = sized.groupBy("name", "slice").agg(F.first("source").alias("source"), F.sum("size").alias("slice_size"))
    targets = source_targets(
        slices.groupBy("name").agg(F.first("source").alias("source"), F.sum("slice_size").alias("source_size")),
        weights, share, repeats)
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("name", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start")).join(
        targets, "name")
    within = Window.partitionBy("name", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["name", "slice"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - whole * F.col("source_size") - F.col("start") - F.col("before")
    return placed.select("doc_id", "size", "source_size", "target", (
        whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long").alias("taken"))


def take_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as a mix takes them; columns stay as they are.

    A document cut by its source's budget counts as whole if at least half of it is taken.
    """
    copies = mix.where("taken > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    # Kept in one column, the documents' own names meet no others.
    rows = documents.select(F.struct("*").alias("document"))
    return rows.join(copies.where("copies > 0"), F.col("document.doc_id") == F.col("doc_id")).select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
