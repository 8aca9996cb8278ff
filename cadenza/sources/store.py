"""Stored tables: replace, clustered layout, JSON export, reusable intermediates.

A :class:`TableStore` is a folder (any Hadoop-compatible file system) or any Spark
DataSource format keyed by table name, e.g. ``mongodb`` with a database option. File
formats are the tested path.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate and stored results of the ready-to-run queries live below it, so every
    executor sees them and they outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the folder named in ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder below the shared scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/cadenza/{label}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, label: str, root: str) -> str:
    """The folder below the shared scratch root where runs of one job over one input keep
    their results and progress, so that a later run replaces or resumes them."""
    return f"{scratch_root(spark)}/cadenza/{label}-{fingerprint(root=root.rstrip('/'))}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory()]


class TableStore:
    """Named tables under one root (a folder) or in one external DataSource.

    ``fmt`` is any Spark DataSource short name. File formats (parquet, orc, json, csv)
    store each table in ``<root>/<name>``; other formats receive ``options`` plus
    ``collection=<name>`` (the naming used by document-store connectors).
    """

    FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    @property
    def is_files(self) -> bool:
        return self.fmt in self.FILE_FORMATS

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _target(self, name: str) -> dict:
        opts = dict(self.options)
        if self.is_files:
            opts["path"] = self.path(name)
        else:
            opts.setdefault("collection", name)
        return opts

    def read(self, name: str) -> DataFrame:
        """Scan a stored table; record ids a document store adds (``_id``) are dropped."""
        df = self.spark.read.format(self.fmt).options(**self._target(name)).load()
        return df.drop("_id") if "_id" in df.columns else df

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
        """Replace the table's whole content with ``df`` (overwrite, never append).

        ``partition_by`` stores one folder per value of those columns, so filters on them
        prune whole folders. Returns the number of rows written, counted while writing.
        """
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.format(self.fmt).mode("overwrite").options(**self._target(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save()
        rows = int(obs.get["rows"])
        if partition_by and self.is_files and not rows:
            # Without a value there is no folder to hold the columns' names and types.
            return self.replace(self.spark.createDataFrame([], df.schema), name)
        return rows

    def write_clustered(self, df: DataFrame, name: str,
                        keys: Sequence[tuple[str, int]], layout: str = "range",
                        cut_keys: int = 1) -> int:
        """Replace the table with ``df`` laid out by its lookup keys.

        ``layout="range"``: rows are range-partitioned on the first ``cut_keys`` keys and
        sorted on all keys within each partition. With one, files cover disjoint ranges of
        the leading key, so a lookup of one value reads one file. Where single values of the
        leading key hold very many rows (a popularity, a user), cut on more keys: a value
        may then span neighbouring files. Range bounds come from a sample of ``df``, which
        costs one extra pass over it.

        ``layout="hash"``: rows are hash-partitioned on the leading key and sorted within
        each file, with no sampling pass. All rows of one key value land in one file, in
        key order, so row-group statistics still confine a lookup to one row group; use it
        for large derived tables that would be expensive to compute twice.
        """
        if not keys:
            return self.replace(df, name)
        order = [F.col(c).asc_nulls_last() if d >= 0 else F.col(c).desc_nulls_last()
                 for c, d in keys]
        if layout == "hash":
            laid_out = df.repartition(F.col(keys[0][0])).sortWithinPartitions(*order)
        elif layout == "range":
            laid_out = df.repartitionByRange(*order[:cut_keys]).sortWithinPartitions(*order)
        else:
            raise ValueError(f"unknown layout {layout!r}")
        return self.replace(laid_out, name)


def read_table(store: TableStore, name: str) -> DataFrame:
    """Scan a stored table by name (see :meth:`TableStore.read`)."""
    return store.read(name)


def replace_table(df: DataFrame, store: TableStore, name: str) -> int:
    """Replace a stored table's whole content (see :meth:`TableStore.replace`)."""
    return store.replace(df, name)


def write_clustered(df: DataFrame, store: TableStore, name: str,
                    keys: Sequence[tuple[str, int]], layout: str = "range", cut_keys: int = 1) -> int:
    """Replace a stored table, laid out by its lookup keys (see
    :meth:`TableStore.write_clustered`)."""
    return store.write_clustered(df, name, keys, layout, cut_keys)


def export_search_documents(df: DataFrame, target: str, fmt: str = "json",
                            options: Mapping[str, str] | None = None) -> int:
    """Export rows as one JSON document per row, replacing the previous export.

    ``target`` is a folder for ``fmt="json"``; for a search-engine connector format it is
    the index name passed as the connector's ``path``. No document id is derived from
    the data. Returns the number of documents written.
    """
    obs = Observation(f"docs_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.format(fmt).mode("overwrite").options(**dict(options or {}))
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "true")
    writer.save(target)
    return int(obs.get["rows"])


def input_signature(spark: SparkSession, df: DataFrame) -> str:
    """A digest of the files ``df`` reads: their full paths, sizes and modification times.

    It changes whenever an input file is added, removed or rewritten. Each folder is listed
    once by Spark's file reader, which spreads large listings over the cluster, and no file
    is opened: the binary reader takes only the columns asked for.
    """
    folders = sorted({path.rsplit("/", 1)[0] for path in df.inputFiles()})
    if not folders:
        return fingerprint(files=[])
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    files, total = spark.read.format("binaryFile").load(folders).agg(F.count("*"), F.sum(mark)).first()
    return fingerprint(folders=folders, files=files, total=str(total))


# Checkpoints shared by the queries of one application, keyed by stage and by the
# signature of the files the stage reads, so rewritten inputs are never served stale.
_SESSION_CHECKPOINTS: dict[tuple, DataFrame] = {}


def reuse_checkpoint(spark: SparkSession, stage: str, inputs: DataFrame,
                     build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` checkpointed once per application, stage and input signature.

    The checkpoint is written to the shared ``spark.checkpoint.dir``, so later queries of
    the same application read it instead of recomputing (or refitting), and a lost
    executor costs the re-read of a file rather than the whole lineage.

    The signature is taken from the files the raw-table plan ``inputs`` reads: their
    paths, sizes and modification times. Without any input file the result is not shared.
    """
    ensure_checkpoint_dir(spark)
    if not inputs.inputFiles():
        return build().checkpoint(eager=True)
    key = (spark.sparkContext.applicationId, stage, input_signature(spark, inputs))
    if key not in _SESSION_CHECKPOINTS:
        _SESSION_CHECKPOINTS[key] = build().checkpoint(eager=True)
    return _SESSION_CHECKPOINTS[key]


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads; returns name -> result.

    Spark schedules jobs submitted from several threads of one application side by side,
    so small independent writes fill the cluster instead of queueing one by one.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def fingerprint(**params) -> str:
    """A short stable digest of the parameters a saved result depends on."""
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                refresh: bool = False, **params) -> DataFrame:
    """Return a complete saved copy of ``build()`` at ``path``, computing it when needed.

    Each save goes to its own attempt folder ``<path>/<fingerprint>/attempt-<id>`` and is
    complete only once Spark's ``_SUCCESS`` mark exists. A complete attempt with the same
    parameter fingerprint is read instead of recomputed; attempts of a stopped write lack
    the mark and are ignored, and ``refresh`` forces a new attempt. Results saved under
    different parameters never serve each other. Nothing is deleted.
    """
    base = f"{path.rstrip('/')}/{fingerprint(**params)}"
    if not refresh:
        complete = sorted(
            d for d in _list_dirs(spark, base)
            if d.rsplit("/", 1)[-1].startswith("attempt-") and path_exists(spark, f"{d}/_SUCCESS")
        )
        if complete:
            return spark.read.parquet(complete[-1])
    # Attempt names sort by creation time, so the newest complete attempt wins.
    attempt = f"{base}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    build().write.mode("errorifexists").parquet(attempt)
    return spark.read.parquet(attempt)


def summarize(df: DataFrame, n: int = 5, order: Sequence | None = None) -> DataFrame:
    """Row count and the first ``n`` rows of a result in ``order``.

    One row per shown row: ``position`` (1..n), the row's columns and ``total``, the row
    count of all of ``df``. The first rows come from a bounded top-n (no full sort) and the
    total is a scalar subquery, so ``df`` is scanned twice at most and never collected.
    """
    order = list(order or [])
    head = df.orderBy(*order).limit(n) if order else df.limit(n)
    total = df.groupBy().count().scalar()
    # n rows at most: ranking them in one partition is bounded by n.
    from pyspark.sql import Window

    w = Window.orderBy(*order) if order else Window.orderBy(F.monotonically_increasing_id())
    return head.select(
        F.row_number().over(w).cast("int").alias("position"), *df.columns,
        total.alias("total"),
    )
