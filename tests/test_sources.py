"""Raw CSV exports, stores, clustered layout, JSON export and saved intermediates."""

import glob
import json
import os

import pyarrow.parquet as pq

from cadenza import schemas
from cadenza.sources import TableStore, export_search_documents, load_catalog, materialize, read_csv
from cadenza.sources.catalog import catalog_summary


def _export(df, path):
    (df.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def test_csv_binds_by_header_and_keeps_text(spark, workdir):
    # Made-up track rows with quotes, commas, line breaks, blanks and non-ASCII text.
    rows = [("t1", 1, 200, 0, "t1", 'say "hi", ok', None, "3", "007", "True"),
            ("t2", None, 300, 1, None, "two\nlines", "", " 4", "", ""),
            ("t3", 2, 100, 0, "t3", "  lead ünï 日本", "u", "5", None, None)]
    df = spark.createDataFrame(rows, schemas.RAW_TRACKS)
    _export(df.select(*reversed(df.columns)), f"{workdir}/tracks")
    back = read_csv(spark, f"{workdir}/tracks", schemas.RAW_TRACKS, as_text=True)
    assert back.columns == [f.name for f in schemas.RAW_TRACKS.fields]
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(None if v is None else str(v) for v in r) for r in rows)
    assert got == want


def test_load_catalog_counts_and_index_specs(spark, sf001, workdir):
    manifest = {}
    for name in ["tracks", "genres"]:
        _export(spark.read.parquet(f"{sf001}/{name}.parquet"), f"{workdir}/{name}")
        manifest[name] = {"path": f"{workdir}/{name}"}
    manifest["tracks"]["index"] = [{"id": 1}, {"popularity": -1}]
    tables, specs = load_catalog(spark, manifest)
    assert specs == {"tracks": [("id", 1), ("popularity", -1)], "genres": []}
    got = {r.table_name: (r.row_count, r.index_keys) for r in catalog_summary(spark, tables, specs).collect()}
    assert got == {"tracks": (pq.read_metadata(f"{sf001}/tracks.parquet").num_rows, ["id:1", "popularity:-1"]),
                   "genres": (640, [])}


def test_replace_overwrites(spark, workdir):
    store = TableStore(spark, workdir)
    assert store.replace(spark.range(10), "t") == 10
    assert store.replace(spark.range(3), "t") == 3
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_clustered_files_cover_disjoint_id_ranges(spark, sf01, workdir):
    from cadenza.operators.cleaning import clean_tracks

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = TableStore(spark, workdir)
        clean = clean_tracks(spark.read.parquet(f"{sf01}/tracks.parquet"))
        n = store.write_clustered(clean, "tracks", schemas.INDEX_KEYS["tracks"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n == clean.count()
    ranges = []
    for f in sorted(glob.glob(f"{workdir}/tracks/part-*.parquet")):
        ids = pq.read_table(f, columns=["id"]).column("id").to_pylist()
        assert ids == sorted(ids)
        ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert store.read("tracks").exceptAll(clean).count() == 0


def test_export_writes_json_documents_and_replaces(spark, workdir):
    df = spark.createDataFrame([("t1", 'quo"te', None), ("t2", "日本", "x")], "track_id string, track_name string, genres string")
    assert export_search_documents(df, f"{workdir}/docs") == 2
    assert export_search_documents(df.limit(1), f"{workdir}/docs") == 1
    docs = [json.loads(line) for f in glob.glob(f"{workdir}/docs/part-*") for line in open(f)]
    assert len(docs) == 1 and set(docs[0]) <= {"track_id", "track_name", "genres"}


def test_materialize_reuses_only_complete_saves(spark, workdir):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    first = materialize(spark, workdir, build, source="a")
    second = materialize(spark, workdir, build, source="a")
    assert len(calls) == 1 and sorted(r.id for r in second.collect()) == [0, 1, 2, 3, 4]
    # A stopped write leaves an attempt without its completion mark: it is ignored.
    base = next(d for d in glob.glob(f"{workdir}/*") if os.path.isdir(d))
    partial = f"{base}/attempt-99999999999999999999-partial"
    os.makedirs(partial)
    spark.range(1).write.mode("overwrite").parquet(partial)
    os.remove(f"{partial}/_SUCCESS")
    assert sorted(r.id for r in materialize(spark, workdir, build, source="a").collect()) == [0, 1, 2, 3, 4]
    materialize(spark, workdir, build, source="b")
    materialize(spark, workdir, build, refresh=True, source="a")
    assert len(calls) == 3


def test_an_empty_partitioned_table_keeps_its_columns(spark, workdir):
    store = TableStore(spark, workdir)
    rows = spark.range(3).selectExpr("id", "id % 2 AS half")
    for kept in (rows, rows.where("false"), rows):
        assert store.replace(kept, "halves", partition_by=["half"]) == store.read("halves").count() == kept.count()
        assert set(store.read("halves").columns) == {"id", "half"}
