"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadenza.sources.store import new_run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the folder named in ``spark.checkpoint.dir`` and read it back.

    That cuts the lineage: an executor lost later costs reads of files, not the work before.
    Each call writes to a folder of its own; the folders stay until the checkpoint folder is
    cleaned.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
