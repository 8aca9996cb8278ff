"""Frequent itemsets and association rules over playlist baskets.

Mining uses Spark ML's parallel FP-growth (Li et al., "PFP: Parallel FP-Growth for Query
Recommendation", RecSys 2008): transactions are sharded by item group and each group
grows its own conditional FP-tree, so no step enumerates item pairs inside a basket.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8


def fit_patterns(baskets: DataFrame, min_support: float = MIN_SUPPORT,
                 min_confidence: float = MIN_CONFIDENCE,
                 num_partitions: int | None = None) -> FPGrowthModel:
    """Fit FP-growth on ``baskets.items``; an itemset is frequent when it occurs in at
    least ``ceil(min_support * number of baskets)`` baskets.

    Item groups are sharded over ``num_partitions`` tasks, by default the cluster's
    parallelism, so the conditional trees spread over every executor whatever the
    partitioning of the baskets.
    """
    parts = num_partitions or baskets.sparkSession.sparkContext.defaultParallelism
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence,
                  numPartitions=parts)
    return fp.fit(baskets.select("items"))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """Every frequent itemset (singletons included), items sorted, with its basket count."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Rules X => y with one consequent and confidence >= the model's threshold."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent",
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"))


def rules_from_itemsets(itemsets: DataFrame, baskets: int,
                        min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules derived from stored frequent itemsets, without mining again.

    Every frequent itemset S of two or more items yields one candidate per item y: the
    antecedent S - {y} is itself frequent (support is anti-monotone), so an equi-join on
    the sorted antecedent finds freq(X), and one on the singleton finds freq(y). The work
    is linear in the total size of the itemsets.
    """
    sets = itemsets.select(F.array_sort("items").alias("items"), "freq")
    candidates = sets.where(F.size("items") >= 2).select(
        "items", F.col("freq").alias("joint"), F.explode("items").alias("y"))
    candidates = candidates.select(
        F.array_remove("items", F.col("y")).alias("antecedent"), "y", "joint")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("base"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("y"), F.col("freq").alias("single"))
    confidence = F.col("joint") / F.col("base")
    return (
        candidates.join(antecedents, "antecedent").join(singles, "y")
        .where(confidence >= min_confidence)
        .select("antecedent", F.array("y").alias("consequent"),
                confidence.cast("double").alias("confidence"),
                (confidence / (F.col("single") / F.lit(baskets))).cast("double").alias("lift"),
                (F.col("joint") / F.lit(baskets)).cast("double").alias("support"))
    )
