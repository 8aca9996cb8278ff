"""Catalog join queries: genre sets, search documents, credits and bridge validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import catalog as ops
from cadenza.operators import matching
from cadenza.plans.oracle_sql import with_clean
from cadenza.sources import Catalog, TableStore
from cadenza.sources.store import new_run_folder

BRIDGES = ["r_albums_artists", "r_albums_tracks", "r_track_artist", "r_artist_genre"]


def build_search_documents(c: Catalog) -> DataFrame:
    return ops.search_documents(c.clean_artists, c.clean_albums, c.clean_tracks,
                                c.r_albums_artists, c.r_albums_tracks, c.r_artist_genre)


def build_track_credits(c: Catalog) -> DataFrame:
    return ops.track_credits(c.clean_artists, c.clean_tracks, c.r_track_artist)


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Denormalized search rows: track, album, album artist and the artist's genres."""
    return build_search_documents(Catalog(spark, root))


def artist_genre_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's distinct genres as one sorted, pipe-joined string."""
    return ops.artist_genre_sets(Catalog(spark, root).r_artist_genre)


def deduplicate_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row distinct of the track-artist bridge."""
    return ops.deduplicate(Catalog(spark, root).r_track_artist)


def track_credits(spark: SparkSession, root: str) -> DataFrame:
    """Each credited (artist, track) pair with the clean artist's and track's names."""
    return build_track_credits(Catalog(spark, root))


def song_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each track's song: the tracks of equal title that artists link."""
    return matching.song_versions(build_track_credits(Catalog(spark, root)))


def dangling_bridge_rows(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Per bridge and id column: rows, and rows whose id has no clean catalog row.

    The dangling rows themselves go to the quarantine table ``dangling_bridge_rows`` of
    ``store``; the report counts them from that table instead of recomputing the anti joins.
    """
    c = Catalog(spark, root)
    store = store or TableStore(spark, new_run_folder(spark, "quarantine"))
    bridges = {name: c.raw(name) for name in BRIDGES}
    clean = {"tracks": c.clean_tracks, "albums": c.clean_albums, "artists": c.clean_artists}
    store.replace(ops.dangling_rows(bridges, clean), "dangling_bridge_rows")
    return ops.dangling_report(ops.bridge_row_counts(bridges), store.read("dangling_bridge_rows"))


_GENRE_SETS = """
genre_sets AS (
  SELECT artist_id, array_to_string(list_sort(list(DISTINCT genre_id)), '|') AS genres
  FROM r_artist_genre GROUP BY artist_id)
"""
_CREDITS = """
credits AS (
  SELECT ta.artist_id, a.name AS artist_name, ta.track_id, t.name AS track_name
  FROM r_track_artist ta JOIN clean_artists a ON ta.artist_id = a.id
  JOIN clean_tracks t ON ta.track_id = t.id)
"""
ARTIST_GENRE_SETS_SQL = with_clean("SELECT * FROM genre_sets", _GENRE_SETS)
DEDUPLICATE_BRIDGES_SQL = "SELECT DISTINCT track_id, artist_id FROM r_track_artist"
TRACK_CREDITS_SQL = with_clean("SELECT * FROM credits", _CREDITS)
SONG_VERSIONS_SQL = with_clean("""
SELECT track_id, song_id, count(*) OVER (PARTITION BY song_id) AS versions
FROM (SELECT track_id, min(version) AS song_id FROM reached GROUP BY track_id) s
""", _CREDITS + """,
titles AS (SELECT DISTINCT track_id, artist_id, trim(lower(regexp_extract(track_name, '^(.*?)( - | \\(|$)', 1, 's'))) AS title
           FROM credits WHERE track_name IS NOT NULL),
links AS (SELECT DISTINCT a.track_id, b.track_id AS version
          FROM titles a JOIN titles b USING (artist_id, title) WHERE title <> ''),
reached AS (SELECT track_id, version FROM links
            UNION SELECT r.track_id, l.version FROM reached r JOIN links l ON l.track_id = r.version)
""").replace("WITH", "WITH RECURSIVE", 1)
SEARCH_DOCUMENTS_SQL = with_clean("""
SELECT DISTINCT t.id AS track_id, t.name AS track_name, al.id AS album_id, al.name AS album_name,
       a.id AS artist_id, a.name AS artist_name, g.genres
FROM clean_artists a
JOIN r_albums_artists ra ON ra.artist_id = a.id
JOIN clean_albums al ON al.id = ra.album_id
JOIN r_albums_tracks rt ON rt.album_id = al.id
JOIN clean_tracks t ON t.id = rt.track_id
JOIN genre_sets g ON g.artist_id = a.id
""", _GENRE_SETS)


def _dangling(bridge: str, column: str, table: str) -> str:
    return f"""
SELECT '{bridge}' AS bridge, '{column}' AS id_column, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_{table} c WHERE c.id = b.{column}))
         AS dangling
FROM {bridge} b"""


DANGLING_BRIDGE_ROWS_SQL = with_clean("\nUNION ALL".join(
    _dangling(b, col, t) for b, col, t in ops.BRIDGE_SIDES))
