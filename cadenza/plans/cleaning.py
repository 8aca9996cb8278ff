"""Validation queries over the raw catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza import schemas
from cadenza.functions import release_month as month_of
from cadenza.operators import cleaning
from cadenza.plans.oracle_sql import MONTH_EXPR, with_clean
from cadenza.sources import Catalog, TableStore, conform
from cadenza.sources.store import new_run_folder


def clean_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Raw tracks with valid unsigned popularity text, popularity typed int."""
    return Catalog(spark, root).clean_tracks


def clean_albums(spark: SparkSession, root: str) -> DataFrame:
    """Raw albums with valid popularity and signed release-date text, both typed."""
    return Catalog(spark, root).clean_albums


def clean_artists(spark: SparkSession, root: str) -> DataFrame:
    """Raw artists with valid popularity and followers text, both typed."""
    return Catalog(spark, root).clean_artists


def conform_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """The audio feature table bound to its declared record type by column name."""
    raw = spark.read.parquet(Catalog(spark, root).path("audio_features"))
    return conform(raw, schemas.AUDIO_FEATURES)


def lookup_track(spark: SparkSession, root: str, track_id: str) -> DataFrame:
    """Clean tracks rows with exactly this id; the equality reaches the Parquet scan."""
    return cleaning.lookup_track(Catalog(spark, root).clean_tracks, track_id)


def integer_text_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct validated-column texts classified as unsigned / signed integer text."""
    c = Catalog(spark, root)
    return cleaning.integer_text_check(c.tracks, c.albums, c.artists)


def parse_integer(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid signed integer texts with their int and bigint values."""
    c = Catalog(spark, root)
    return cleaning.parse_integer_table(c.tracks, c.albums, c.artists)


def release_month(spark: SparkSession, root: str) -> DataFrame:
    """Each clean album's release date and its UTC year-month."""
    return Catalog(spark, root).clean_albums.select(
        "id", "release_date", month_of("release_date").alias("releaseDate"))


def rejected_catalog_rows(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Raw rows cleaning drops, with the first failing column and its raw text.

    The report is written to the quarantine table ``rejected_catalog_rows`` of ``store``
    (a new folder below the shared scratch root by default) and read back from there.
    """
    c = Catalog(spark, root)
    store = store or TableStore(spark, new_run_folder(spark, "quarantine"))
    report = cleaning.rejected_catalog_rows(c.tracks, c.albums, c.artists)
    store.replace(report, "rejected_catalog_rows")
    return store.read("rejected_catalog_rows")


CLEAN_TRACKS_SQL = with_clean("SELECT * FROM clean_tracks")
CLEAN_ALBUMS_SQL = with_clean("SELECT * FROM clean_albums")
CLEAN_ARTISTS_SQL = with_clean("SELECT * FROM clean_artists")
CONFORM_AUDIO_FEATURES_SQL = """
SELECT id, acousticness, analysis_url, danceability, duration, energy, instrumentalness, key,
       liveness, loudness, mode, speechiness, tempo, time_signature, valence
FROM audio_features
"""
RELEASE_MONTH_SQL = with_clean(f"SELECT id, release_date, {MONTH_EXPR} AS releaseDate FROM clean_albums")
_TEXTS = """
SELECT DISTINCT text FROM (
  SELECT popularity AS text FROM tracks UNION ALL SELECT popularity FROM albums
  UNION ALL SELECT release_date FROM albums UNION ALL SELECT popularity FROM artists
  UNION ALL SELECT followers FROM artists) t WHERE text IS NOT NULL
"""
INTEGER_TEXT_CHECK_SQL = f"""
SELECT text, regexp_full_match(text, '[0-9]+') AS unsigned_ok,
       regexp_full_match(text, '-?[0-9]+') AS signed_ok
FROM ({_TEXTS}) x
"""
PARSE_INTEGER_SQL = f"""
SELECT text, TRY_CAST(text AS INTEGER) AS as_int, TRY_CAST(text AS BIGINT) AS as_bigint
FROM ({_TEXTS}) x WHERE regexp_full_match(text, '-?[0-9]+')
"""
REJECTED_CATALOG_ROWS_SQL = """
SELECT 'tracks' AS table_name, id, 'popularity' AS "column", popularity AS bad_value
FROM tracks WHERE NOT coalesce(regexp_full_match(popularity, '[0-9]+'), false)
UNION ALL
SELECT 'albums', id,
       CASE WHEN NOT coalesce(regexp_full_match(popularity, '[0-9]+'), false) THEN 'popularity'
            ELSE 'release_date' END,
       CASE WHEN NOT coalesce(regexp_full_match(popularity, '[0-9]+'), false) THEN popularity
            ELSE release_date END
FROM albums
WHERE NOT (coalesce(regexp_full_match(popularity, '[0-9]+'), false)
           AND coalesce(regexp_full_match(release_date, '-?[0-9]+'), false))
UNION ALL
SELECT 'artists', id,
       CASE WHEN NOT coalesce(regexp_full_match(popularity, '[0-9]+'), false) THEN 'popularity'
            ELSE 'followers' END,
       CASE WHEN NOT coalesce(regexp_full_match(popularity, '[0-9]+'), false) THEN popularity
            ELSE followers END
FROM artists
WHERE NOT (coalesce(regexp_full_match(popularity, '[0-9]+'), false)
           AND coalesce(regexp_full_match(followers, '[0-9]+'), false))
"""
