"""Whole jobs: what they store, what they report, and that reruns replace."""

import glob

from pyspark.sql import functions as F

from cadenza.plans import catalog, charts, cleaning, jobs, storage
from cadenza.sources import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_stores_and_reruns_without_appending(spark, sf001, workdir):
    store = TableStore(spark, f"{workdir}/store")
    first = {r.table_name: r.row_count for r in jobs.ingest_catalog(spark, sf001, store).collect()}
    second = {r.table_name: r.row_count for r in jobs.ingest_catalog(spark, sf001, store).collect()}
    assert first == second and len(first) == 11
    assert first["tracks"] == cleaning.clean_tracks(spark, sf001).count()
    assert first["playlist"] == spark.read.parquet(f"{sf001}/playlist.parquet").count()
    assert store.read("albums").count() == first["albums"]
    docs = spark.read.schema(storage.SEARCH_DOCUMENT).json(store.path("search_documents"))
    assert _rows(docs) == _rows(catalog.search_documents(spark, sf001))


def test_charts_job_stores_each_chart(spark, sf001, workdir):
    store = TableStore(spark, f"{workdir}/store")
    report = {r.chart: r.row_count for r in jobs.popularity_charts(spark, sf001, store).collect()}
    expected = {"TopTracks": charts.top_tracks, "TopAlbums": charts.top_albums,
                "AnnualTopAlbums": charts.recent_top_albums, "AnnualTopTracks": charts.recent_top_tracks,
                "FaveSingers": charts.top_artists_by_popularity, "TopSingers": charts.top_artists_by_followers,
                "FaveGenres": charts.genre_chart, "AnnualFaveGenres": charts.monthly_genre_chart}
    assert set(report) == set(expected)
    for name, query in expected.items():
        want = query(spark, sf001)
        assert report[name] == want.count()
        if name not in ("FaveSingers", "TopSingers"):
            assert _rows(store.read(name)) == _rows(want), name


def test_similarity_job_stores_all_pairs(spark, sf001, workdir):
    store = TableStore(spark, f"{workdir}/store")
    stored = jobs.track_similarity_job(spark, sf001, store)
    assert stored.columns == ["ori_track_id", "sea_track_id", "norm"]
    from cadenza.plans import similarity

    pairs = similarity.track_similarity(spark, sf001).select("ori_track_id", "sea_track_id", "norm")
    assert stored.count() == pairs.count()
    assert stored.where(F.col("ori_track_id") == F.col("sea_track_id")).count() == 0


def test_result_preview(spark, sf01):
    got = storage.result_preview(spark, sf01).collect()
    top = charts.top_tracks(spark, sf01).collect()
    assert [r.position for r in got] == [1, 2, 3, 4, 5]
    assert all(r.total == len(top) for r in got)
    assert [(r.popularity, r.id) for r in got] == [(t.popularity, t.id) for t in top[:5]]


def test_quarantine_reports(spark, sf01):
    report = {(r.bridge, r.id_column): (r.rows, r.dangling)
              for r in catalog.dangling_bridge_rows(spark, sf01).collect()}
    assert len(report) == 7
    bridge = spark.read.parquet(f"{sf01}/r_albums_tracks.parquet")
    clean_ids = cleaning.clean_tracks(spark, sf01).select(F.col("id").alias("track_id")).distinct()
    assert report[("r_albums_tracks", "track_id")] == (bridge.count(), bridge.join(clean_ids, "track_id", "left_anti").count())
    rejected = cleaning.rejected_catalog_rows(spark, sf01)
    for table, clean in [("tracks", cleaning.clean_tracks), ("albums", cleaning.clean_albums),
                         ("artists", cleaning.clean_artists)]:
        raw = spark.read.parquet(f"{sf01}/{table}.parquet").count()
        assert rejected.where(F.col("table_name") == table).count() + clean(spark, sf01).count() == raw
