"""Validation and quarantine on made-up raw rows and on the test tables."""

from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators import cleaning
from cadenza.sources import conform


def _raw_artists(spark):
    # Made-up artist rows: dirty popularity/followers texts and a repeated row.
    rows = [("A", "a1", "12", "5000"), ("A", "a1", "12", "5000"), ("B ", "a2", " 7", "10"),
            (None, "a3", "007", "99999999999999999999"), ("D", "a4", "5", None),
            ("E", "a5", "n/a", "x"), ("F", "a6", "99999999999", "1")]
    return spark.createDataFrame(rows, schemas.RAW_ARTISTS)


def test_clean_artists_keeps_repeats_and_nulls_overflow(spark):
    got = [tuple(r) for r in cleaning.clean_artists(_raw_artists(spark)).collect()]
    assert got == [("A", "a1", 12, 5000), ("A", "a1", 12, 5000), (None, "a3", 7, None),
                   ("F", "a6", None, 1)]


def test_rejected_rows_complement_clean_rows(spark):
    raw = _raw_artists(spark)
    rejected = cleaning.rejected_rows(raw, "artists").collect()
    assert [(r.id, r.column, r.bad_value) for r in rejected] == [
        ("a2", "popularity", " 7"), ("a4", "followers", None), ("a5", "popularity", "n/a")]
    assert len(rejected) + cleaning.clean_artists(raw).count() == raw.count()


def test_clean_albums_signed_release_date(spark):
    # Made-up album rows around the release-date rules.
    rows = [("b1", "x", "album", "album", "-86400000", "50"),
            ("b2", "x", "album", "album", " 1600000000000", "50"),
            ("b3", "x", "album", "album", "2020-01-01", "50"),
            ("b4", "x", "album", "album", "1987", "50"),
            ("b5", "x", "album", "album", "15e11", "50"),
            ("b6", "x", "album", "album", None, "50")]
    got = cleaning.clean_albums(spark.createDataFrame(rows, schemas.RAW_ALBUMS)).collect()
    assert [(r.id, r.release_date, r.popularity) for r in got] == [("b1", -86400000, 50),
                                                                    ("b4", 1987, 50)]


def test_conform_binds_by_name_and_fails_on_missing(spark):
    df = spark.createDataFrame([("1", "x", "oops", 3)], "popularity string, name string, followers string, id int")
    out = conform(df, schemas.RAW_ARTISTS)
    assert out.columns == ["name", "id", "popularity", "followers"]
    assert tuple(out.first()) == ("x", "3", "1", "oops")
    bad = spark.createDataFrame([("x",)], "name string")
    try:
        conform(bad, schemas.RAW_ARTISTS)
    except ValueError as exc:
        assert "id" in str(exc)
    else:
        raise AssertionError("missing columns must fail")


def test_cleaning_filter_reaches_the_scan(spark, sf01):
    df = cleaning.clean_tracks(spark.read.parquet(f"{sf01}/tracks.parquet")).where(F.col("id") == "x")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(popularity), IsNotNull(id), EqualTo(id,x)]" in plan
