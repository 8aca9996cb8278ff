"""Catalog joins: genre sets, search documents, track credits and bridge validation.

All joins are inner equi-joins without hints: Spark's adaptive execution picks broadcast
or sort-merge from runtime sizes and splits skewed keys (an artist with hundreds of
albums, a genre carried by many artists).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import join_set


def deduplicate(df: DataFrame) -> DataFrame:
    """Whole-row distinct; values compare exactly (case-sensitive, untrimmed)."""
    return df.distinct()


def artist_genre_sets(r_artist_genre: DataFrame, name: str = "genres") -> DataFrame:
    """Each artist's distinct genres, sorted by code point and joined with '|'.

    ``collect_set`` is combined map-side, so a genre repeated across many bridge rows
    costs one set entry per task, and a set is bounded by the artist's genres.
    """
    return r_artist_genre.groupBy("artist_id").agg(
        join_set(F.collect_set("genre_id")).alias(name)
    )


def search_documents(clean_artists: DataFrame, clean_albums: DataFrame, clean_tracks: DataFrame,
                     r_albums_artists: DataFrame, r_albums_tracks: DataFrame,
                     r_artist_genre: DataFrame) -> DataFrame:
    """Denormalized search rows: track, its album, each of the album's artists and that
    artist's genre set; distinct over all seven columns.

    The artist is the album's artist. Artists without a genre and dangling bridge rows
    drop out of the inner joins.
    """
    albums = clean_albums.select(F.col("id").alias("album_id"), F.col("name").alias("album_name"))
    tracks = clean_tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track_name"))
    artists = clean_artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    genres = artist_genre_sets(r_artist_genre)
    # album_id-keyed joins first so they share one partitioning, then artists, then tracks.
    rows = (
        r_albums_artists.select("album_id", "artist_id")
        .join(albums, "album_id")
        .join(r_albums_tracks.select("album_id", "track_id"), "album_id")
        .join(artists, "artist_id")
        .join(genres, "artist_id")
        .join(tracks, "track_id")
    )
    return rows.select(
        "track_id", "track_name", "album_id", "album_name", "artist_id", "artist_name", "genres"
    ).distinct()


def track_credits(clean_artists: DataFrame, clean_tracks: DataFrame,
                  r_track_artist: DataFrame) -> DataFrame:
    """Each credited (artist, track) pair with the artist's and the track's names.

    Repeats in any input multiply; names are kept exactly.
    """
    artists = clean_artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    tracks = clean_tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track_name"))
    return (
        r_track_artist.select("track_id", "artist_id")
        .join(artists, "artist_id")
        .join(tracks, "track_id")
        .select("artist_id", "artist_name", "track_id", "track_name")
    )


# (bridge, id column, catalog table the id refers to)
BRIDGE_SIDES = [
    ("r_albums_artists", "album_id", "albums"),
    ("r_albums_artists", "artist_id", "artists"),
    ("r_albums_tracks", "album_id", "albums"),
    ("r_albums_tracks", "track_id", "tracks"),
    ("r_track_artist", "track_id", "tracks"),
    ("r_track_artist", "artist_id", "artists"),
    ("r_artist_genre", "artist_id", "artists"),
]


def dangling_rows(bridges: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Bridge rows whose id in one column has no clean catalog row (left anti joins).

    Columns: bridge, id_column, and the bridge row's columns as ``left_id``/``right_id``
    in the bridge's own column order.
    """
    parts = []
    for bridge, column, table in BRIDGE_SIDES:
        df = bridges[bridge]
        ids = clean[table].select(F.col("id").alias(column)).distinct()
        a, b = df.columns[:2]
        parts.append(
            df.join(ids, column, "left_anti").select(
                F.lit(bridge).alias("bridge"), F.lit(column).alias("id_column"),
                F.col(a).alias("left_id"), F.col(b).alias("right_id"))
        )
    return reduce(DataFrame.unionAll, parts)


def bridge_row_counts(bridges: dict[str, DataFrame]) -> DataFrame:
    """Row count of every bridge side, repeats included (one partial count per side)."""
    parts = [
        bridges[bridge].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(bridge).alias("bridge"), F.lit(column).alias("id_column"), "rows")
        for bridge, column, _ in BRIDGE_SIDES
    ]
    return reduce(DataFrame.unionAll, parts)


def dangling_report(row_counts: DataFrame, dangling: DataFrame) -> DataFrame:
    """Per (bridge, id column): total rows and dangling rows."""
    counts = dangling.groupBy("bridge", "id_column").agg(F.count(F.lit(1)).alias("dangling"))
    return (
        row_counts.join(counts, ["bridge", "id_column"], "left")
        .select("bridge", "id_column", "rows",
                F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"))
    )
