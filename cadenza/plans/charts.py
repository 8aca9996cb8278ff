"""Popularity chart queries over a catalog folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import charts
from cadenza.plans.oracle_sql import MONTH_EXPR, with_clean
from cadenza.sources import Catalog


def _album_rows(c: Catalog) -> DataFrame:
    return charts.top_album_rows(c.clean_albums)


def _album_tracks(c: Catalog) -> DataFrame:
    return charts.album_tracks(c.r_albums_tracks, charts.top_track_rows(c.clean_tracks),
                               _album_rows(c))


def _artist_genre_rows(c: Catalog) -> DataFrame:
    return charts.artist_genre_rows(c.r_artist_genre, c.clean_artists)


def _album_genre_rows(c: Catalog) -> DataFrame:
    return charts.album_genre_rows(c.r_albums_artists, _artist_genre_rows(c), _album_rows(c))


def album_totals(spark: SparkSession, root: str) -> DataFrame:
    """Albums and artists by album type, release year and genre, with all subtotals."""
    c = Catalog(spark, root)
    return charts.album_totals(c.clean_albums, c.r_albums_artists, c.r_artist_genre)


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Chart TopTracks: clean tracks with popularity above 10, most popular first."""
    return charts.top_tracks(Catalog(spark, root).clean_tracks)


def top_albums(spark: SparkSession, root: str) -> DataFrame:
    """Chart TopAlbums: clean albums with popularity above 10 and their release month."""
    return charts.top_albums(Catalog(spark, root).clean_albums)


def recent_top_albums(spark: SparkSession, root: str) -> DataFrame:
    """Chart AnnualTopAlbums: top albums released from January 2020 on."""
    return charts.recent_top_albums(_album_rows(Catalog(spark, root)))


def album_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows whose track and album both have popularity above 10."""
    return _album_tracks(Catalog(spark, root))


def recent_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Chart AnnualTopTracks: popular tracks on popular albums from January 2020 on."""
    return charts.recent_top_tracks(_album_tracks(Catalog(spark, root)))


def top_artists_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Chart FaveSingers: the 200 most popular clean artists."""
    return charts.top_artists_by_popularity(Catalog(spark, root).clean_artists)


def top_artists_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """Chart TopSingers: the 200 clean artists with the most followers."""
    return charts.top_artists_by_followers(Catalog(spark, root).clean_artists)


def artist_genre_rows(spark: SparkSession, root: str) -> DataFrame:
    """Artist-genre bridge rows with their clean artist's name and measures."""
    return _artist_genre_rows(Catalog(spark, root))


def genre_chart(spark: SparkSession, root: str) -> DataFrame:
    """Chart FaveGenres: per genre, count and popularity of artists above 10."""
    return charts.genre_chart(_artist_genre_rows(Catalog(spark, root)))


def album_genre_rows(spark: SparkSession, root: str) -> DataFrame:
    """Popular albums with the genres of each of their artists."""
    return _album_genre_rows(Catalog(spark, root))


def monthly_genre_chart(spark: SparkSession, root: str) -> DataFrame:
    """Chart AnnualFaveGenres: per genre and month from 2020 on, popular albums' counts."""
    return charts.monthly_genre_chart(_album_genre_rows(Catalog(spark, root)))


def genre_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: artist count and approximate median and 90th-percentile popularity."""
    return charts.genre_popularity_quantiles(_artist_genre_rows(Catalog(spark, root)))


_TOP_ALBUM_ROWS = f"""
top_album_rows AS (
  SELECT id, name, {MONTH_EXPR} AS releaseDate, popularity FROM clean_albums WHERE popularity > 10)
"""
_ARTIST_GENRE_ROWS = """
artist_genre_rows AS (
  SELECT g.artist_id, a.name, a.popularity, a.followers, g.genre_id AS genre
  FROM r_artist_genre g JOIN clean_artists a ON g.artist_id = a.id)
"""
_ALBUM_TRACKS = _TOP_ALBUM_ROWS + """,
album_tracks AS (
  SELECT b.album_id, b.track_id, al.name AS album_name, t.name AS track_name,
         t.audio_feature_id, t.popularity AS track_popularity, al.releaseDate
  FROM r_albums_tracks b
  JOIN clean_tracks t ON b.track_id = t.id AND t.popularity > 10
  JOIN top_album_rows al ON b.album_id = al.id)
"""
_ALBUM_GENRE_ROWS = _TOP_ALBUM_ROWS + "," + _ARTIST_GENRE_ROWS + """,
album_genre_rows AS (
  SELECT ra.artist_id, ra.album_id, g.genre, al.popularity, al.releaseDate
  FROM r_albums_artists ra
  JOIN artist_genre_rows g ON ra.artist_id = g.artist_id
  JOIN top_album_rows al ON ra.album_id = al.id)
"""

TOP_TRACKS_SQL = with_clean("""
SELECT id, name, audio_feature_id, popularity, preview_url FROM clean_tracks
WHERE popularity > 10 ORDER BY popularity DESC, id
""")
TOP_ALBUMS_SQL = with_clean("SELECT * FROM top_album_rows ORDER BY popularity DESC, id",
                            _TOP_ALBUM_ROWS)
RECENT_TOP_ALBUMS_SQL = with_clean("""
SELECT * FROM top_album_rows WHERE releaseDate > 202000
ORDER BY releaseDate DESC, popularity DESC, id
""", _TOP_ALBUM_ROWS)
ALBUM_TRACKS_SQL = with_clean("SELECT * FROM album_tracks", _ALBUM_TRACKS)
RECENT_TOP_TRACKS_SQL = with_clean("""
SELECT * FROM album_tracks WHERE releaseDate > 202000
ORDER BY releaseDate DESC, track_popularity DESC, album_id, track_id
""", _ALBUM_TRACKS)
TOP_ARTISTS_BY_POPULARITY_SQL = with_clean("""
SELECT name, id, popularity, followers FROM clean_artists
ORDER BY popularity DESC NULLS LAST, id LIMIT 200
""")
TOP_ARTISTS_BY_FOLLOWERS_SQL = with_clean("""
SELECT name, id, popularity, followers FROM clean_artists
ORDER BY followers DESC NULLS LAST, id LIMIT 200
""")
ARTIST_GENRE_ROWS_SQL = with_clean("SELECT * FROM artist_genre_rows", _ARTIST_GENRE_ROWS)
GENRE_CHART_SQL = with_clean("""
SELECT CAST(sum(popularity) AS BIGINT) AS sum_popularity, avg(popularity) AS avg_popularity,
       count(*) AS count, genre
FROM artist_genre_rows WHERE popularity > 10 GROUP BY genre
ORDER BY count DESC, avg_popularity DESC, genre
""", _ARTIST_GENRE_ROWS)
ALBUM_GENRE_ROWS_SQL = with_clean("SELECT * FROM album_genre_rows", _ALBUM_GENRE_ROWS)
MONTHLY_GENRE_CHART_SQL = with_clean("""
SELECT CAST(sum(popularity) AS BIGINT) AS sum_popularity, avg(popularity) AS avg_popularity,
       count(*) AS count, genre, releaseDate
FROM album_genre_rows WHERE releaseDate > 202000 GROUP BY genre, releaseDate
ORDER BY releaseDate DESC, count DESC, avg_popularity DESC, genre
""", _ALBUM_GENRE_ROWS)
ALBUM_TOTALS_SQL = with_clean("""
SELECT concat_ws(',', CASE WHEN grouping(album_type) = 0 THEN 'album_type' END,
                 CASE WHEN grouping(release_year) = 0 THEN 'release_year' END,
                 CASE WHEN grouping(genre) = 0 THEN 'genre' END) AS grouped_by,
       album_type, release_year, genre, count(DISTINCT album_id) AS albums, count(DISTINCT artist_id) AS artists
FROM typed_albums GROUP BY CUBE (album_type, release_year, genre)
""", """
typed_albums AS (
  SELECT al.id AS album_id, al.album_type, CAST(year(epoch_ms(al.release_date)) AS INTEGER) AS release_year,
         ra.artist_id, g.genre_id AS genre
  FROM clean_albums al LEFT JOIN r_albums_artists ra ON ra.album_id = al.id
  LEFT JOIN r_artist_genre g ON g.artist_id = ra.artist_id)
""")
