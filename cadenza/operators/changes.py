"""What changed between two exports of a table, as rows to add and to remove."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(columns: list[str]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in columns])


def _balanced(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "row_values").agg(F.sum("copies").alias("copies")).where("copies <> 0")


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that ``old`` and ``new`` hold a different number of times: (id, row_values, copies).

    ``row_values`` has the values as text in the column order of ``new``; columns match by name. ``copies`` is
    positive for rows to add to ``old``, negative for rows to remove. Repeats are counted before the
    shuffle, so a row repeated very often is one row there.
    """
    sides = [t.select("id", _values(new.columns).alias("row_values"), F.lit(n).cast("bigint").alias("copies")) for t, n in ((new, 1), (old, -1))]
    return _balanced(sides[0].union(sides[1]))


def apply_changes(old: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``old`` with the rows of ``changes`` added and removed. ``columns`` is the order in which they list values."""
    now = _balanced(old.select("id", _values(columns).alias("row_values"), F.lit(1).cast("bigint").alias("copies")).union(
        changes.select("id", "row_values", "copies")))
    missing = F.raise_error(F.concat(F.lit("the table lacks a row to remove, of id "), F.coalesce("id", F.lit("null"))))
    rows = now.select("row_values", F.explode(F.sequence(F.lit(1).cast("bigint"), F.when(F.col("copies") > 0, F.col("copies")).otherwise(
        missing.cast("bigint")))))
    return rows.select(*[F.get("row_values", F.lit(i)).cast(old.schema[c].dataType).alias(c) for i, c in enumerate(columns)])
