"""Raw catalog tables: declared-schema binding, CSV exports and catalog manifests."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cadenza import schemas
from cadenza.sources.store import run_concurrently


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to a record type by column name.

    Returns exactly the declared columns in declared order, each cast to its declared
    type (a value that cannot be cast becomes null). Extra columns are dropped; a missing
    declared column raises ``ValueError`` before any data is read.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")
    types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if types[f.name] != f.dataType.simpleString():
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


NULL_MARKER = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    as_text: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export with a header line, binding columns by header name.

    Fields may be quoted with ``"``; a doubled quote inside a quoted field is a literal
    quote, and quoted fields may hold commas and line breaks (``multi_line``). An empty
    unquoted field is null, a quoted empty field ``""`` is the empty string.

    Columns are always read as text first, so numbers keep their exact written form.
    With a ``schema`` the result is bound by name (see :func:`conform`); with
    ``as_text`` every declared column stays a string. Without a schema, types are inferred.

    A folder's files are bound each by its own header, whatever the order of its columns.
    ``multi_line=False`` lets Spark split large files whose fields hold no line breaks.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        # Unquoted empty fields take the null marker and become null; a quoted empty
        # field stays the empty string. The marker text itself never occurs in exports.
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    elif as_text:
        schema = StructType([f.__class__(f.name, StringType(), True) for f in schema.fields])
    groups = _files_by_header(spark, path)
    parts = [reader.csv(files) for files in groups] if len(groups) > 1 else [reader.csv(path)]
    if schema is not None:
        parts = [conform(part, schema) for part in parts]
    return reduce(DataFrame.unionByName, parts)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The non-empty files at ``path``, grouped by their first line; no more of them is read."""
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    lines = run_concurrently({file: spark.read.text(file).first for file in files}, workers=16)
    grouped: dict[str, list[str]] = {}
    for file in sorted(files):
        if lines[file] is not None:
            grouped.setdefault(lines[file].value, []).append(file)
    return [grouped[header] for header in sorted(grouped)]


def load_catalog(
    spark: SparkSession,
    manifest: Mapping[str, Mapping],
    *,
    text_columns: Mapping[str, StructType] | None = None,
    multi_line: bool = True,
) -> tuple[dict[str, DataFrame], dict[str, list[tuple[str, int]]]]:
    """Load every table of a parsed manifest ``{name: {"path": ..., "index": [...]}}``.

    ``index`` is an optional list of single-key orders ``{column: 1 | -1}``. Known catalog
    tables are bound to their declared schema by header name (validated columns stay
    text); other entries are read with inferred types. Scans are lazy.

    Returns ``(tables, index_specs)`` where ``index_specs[name]`` is a list of
    ``(column, direction)`` in manifest order (empty when the entry has none).
    """
    declared = dict(schemas.RAW_TABLES)
    if text_columns:
        declared.update(text_columns)
    tables: dict[str, DataFrame] = {}
    specs: dict[str, list[tuple[str, int]]] = {}
    for name, entry in manifest.items():
        tables[name] = read_csv(spark, entry["path"], declared.get(name), multi_line=multi_line)
        keys: list[tuple[str, int]] = []
        for order in entry.get("index") or []:
            for column, direction in order.items():
                if direction not in (1, -1):
                    raise ValueError(f"{name}.{column}: index direction must be 1 or -1")
                keys.append((column, int(direction)))
        specs[name] = keys
    return tables, specs


class Catalog:
    """Lazy access to the raw catalog tables stored as ``<root>/<name>.parquet``.

    Each table is read with its declared record type, bound by column name, so a table
    whose files order columns differently still reads correctly. Cleaned tables are
    derived on demand; every property returns a fresh lazy plan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def raw(self, name: str) -> DataFrame:
        df = self.spark.read.format(self.fmt).load(self.path(name))
        schema = schemas.RAW_TABLES.get(name)
        if name in schemas.LOG_TABLES:
            schema = schemas.LOG_RECORDS
        return conform(df, schema) if schema is not None else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES or name in schemas.LOG_TABLES:
            return self.raw(name)
        raise AttributeError(name)

    @property
    def clean_tracks(self) -> DataFrame:
        from cadenza.operators.cleaning import clean_tracks

        return clean_tracks(self.raw("tracks"))

    @property
    def clean_albums(self) -> DataFrame:
        from cadenza.operators.cleaning import clean_albums

        return clean_albums(self.raw("albums"))

    @property
    def clean_artists(self) -> DataFrame:
        from cadenza.operators.cleaning import clean_artists

        return clean_artists(self.raw("artists"))


def catalog_summary(spark: SparkSession, tables: Mapping[str, DataFrame],
                    specs: Mapping[str, list[tuple[str, int]]]) -> DataFrame:
    """One row per loaded table: table_name, row_count and index_keys (``'column:1'``
    or ``'column:-1'`` in manifest order). The counts run as one union of partial counts."""
    from functools import reduce

    parts = []
    for name, df in tables.items():
        keys = [f"{c}:{d}" for c, d in specs.get(name, [])]
        parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(k) for k in keys]).cast("array<string>").alias("index_keys")))
    return reduce(DataFrame.unionAll, parts)
