"""Popularity leaderboards of tracks, albums, artists and genres.

Thresholds are strict. The unordered row sets (``*_rows``) compose into later joins; the
chart functions add the stored order with ids as tie-breakers, so results are stable.
Global sorts are range-partitioned by Spark; the artist top-k is a bounded
``TakeOrderedAndProject`` that never sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions import release_month
from cadenza.operators.similarity import ranked

POPULARITY_ABOVE = 10
AFTER_MONTH = 202000
TOP_ARTISTS = 200


def top_track_rows(clean_tracks: DataFrame, popularity_above: int = POPULARITY_ABOVE) -> DataFrame:
    return clean_tracks.where(F.col("popularity") > popularity_above).select(
        "id", "name", "audio_feature_id", "popularity", "preview_url")


def top_tracks(clean_tracks: DataFrame, popularity_above: int = POPULARITY_ABOVE) -> DataFrame:
    """Clean tracks with popularity above the threshold, most popular first."""
    return top_track_rows(clean_tracks, popularity_above).orderBy(
        F.col("popularity").desc(), F.col("id").asc())


def top_album_rows(clean_albums: DataFrame, popularity_above: int = POPULARITY_ABOVE) -> DataFrame:
    return clean_albums.where(F.col("popularity") > popularity_above).select(
        "id", "name", release_month("release_date").alias("releaseDate"), "popularity")


def top_albums(clean_albums: DataFrame, popularity_above: int = POPULARITY_ABOVE) -> DataFrame:
    """Clean albums with popularity above the threshold and their UTC release month."""
    return top_album_rows(clean_albums, popularity_above).orderBy(
        F.col("popularity").desc(), F.col("id").asc())


def recent_top_albums(top_album_rows_: DataFrame, after_month: int = AFTER_MONTH) -> DataFrame:
    """Top albums released after ``after_month`` (yyyyMM), newest month first."""
    return top_album_rows_.where(F.col("releaseDate") > after_month).orderBy(
        F.col("releaseDate").desc(), F.col("popularity").desc(), F.col("id").asc())


def album_tracks(r_albums_tracks: DataFrame, top_track_rows_: DataFrame,
                 top_album_rows_: DataFrame) -> DataFrame:
    """Bridge rows whose track and album are both in the top charts; repeats multiply."""
    tracks = top_track_rows_.select(
        F.col("id").alias("track_id"), F.col("name").alias("track_name"),
        "audio_feature_id", F.col("popularity").alias("track_popularity"))
    albums = top_album_rows_.select(
        F.col("id").alias("album_id"), F.col("name").alias("album_name"), "releaseDate")
    return (
        r_albums_tracks.select("album_id", "track_id")
        .join(tracks, "track_id")
        .join(albums, "album_id")
        .select("album_id", "track_id", "album_name", "track_name", "audio_feature_id",
                "track_popularity", "releaseDate")
    )


def recent_top_tracks(album_tracks_: DataFrame, after_month: int = AFTER_MONTH) -> DataFrame:
    """Album tracks released after ``after_month``, newest month and most popular first."""
    return album_tracks_.where(F.col("releaseDate") > after_month).orderBy(
        F.col("releaseDate").desc(), F.col("track_popularity").desc(),
        F.col("album_id").asc(), F.col("track_id").asc())


def _top_artists(clean_artists: DataFrame, by: str, k: int) -> DataFrame:
    return clean_artists.select("name", "id", "popularity", "followers").orderBy(
        F.col(by).desc_nulls_last(), F.col("id").asc()).limit(k)


def top_artists_by_popularity(clean_artists: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """The ``k`` most popular clean artists (ties by id)."""
    return _top_artists(clean_artists, "popularity", k)


def top_artists_by_followers(clean_artists: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """The ``k`` clean artists with the most followers (ties by id)."""
    return _top_artists(clean_artists, "followers", k)


def artist_genre_rows(r_artist_genre: DataFrame, clean_artists: DataFrame) -> DataFrame:
    """Each artist-genre bridge row with its clean artist's name, popularity, followers."""
    artists = clean_artists.select(F.col("id").alias("artist_id"), "name", "popularity", "followers")
    return (
        r_artist_genre.select("artist_id", F.col("genre_id").alias("genre"))
        .join(artists, "artist_id")
        .select("artist_id", "name", "popularity", "followers", "genre")
    )


def _popularity_measures():
    return [
        F.sum("popularity").cast("bigint").alias("sum_popularity"),
        F.avg("popularity").alias("avg_popularity"),
        F.count(F.lit(1)).alias("count"),
    ]


def genre_chart(artist_genre_rows_: DataFrame, popularity_above: int = POPULARITY_ABOVE) -> DataFrame:
    """Per genre: count, total and average popularity of its artists above the threshold.

    Partial aggregation runs before the shuffle, so a genre carried by a third of all
    artists still moves one row per task.
    """
    return (
        artist_genre_rows_.where(F.col("popularity") > popularity_above)
        .groupBy("genre").agg(*_popularity_measures())
        .select("sum_popularity", "avg_popularity", "count", "genre")
        .orderBy(F.col("count").desc(), F.col("avg_popularity").desc(), F.col("genre").asc())
    )


def album_genre_rows(r_albums_artists: DataFrame, artist_genre_rows_: DataFrame,
                     top_album_rows_: DataFrame) -> DataFrame:
    """Each popular album with the genres of each of its artists; the popularity is the
    album's. An album whose two artists share a genre gives two rows."""
    albums = top_album_rows_.select(F.col("id").alias("album_id"), "popularity", "releaseDate")
    genres = artist_genre_rows_.select("artist_id", "genre")
    return (
        r_albums_artists.select("album_id", "artist_id")
        .join(albums, "album_id")
        .join(genres, "artist_id")
        .select("artist_id", "album_id", "genre", "popularity", "releaseDate")
    )


def monthly_genre_chart(album_genre_rows_: DataFrame, after_month: int = AFTER_MONTH) -> DataFrame:
    """Per (genre, release month) after ``after_month``: count and album popularity."""
    return (
        album_genre_rows_.where(F.col("releaseDate") > after_month)
        .groupBy("genre", "releaseDate").agg(*_popularity_measures())
        .select("sum_popularity", "avg_popularity", "count", "genre", "releaseDate")
        .orderBy(F.col("releaseDate").desc(), F.col("count").desc(),
                 F.col("avg_popularity").desc(), F.col("genre").asc())
    )


def genre_popularity_quantiles(artist_genre_rows_: DataFrame,
                               popularity_above: int = POPULARITY_ABOVE,
                               accuracy: int = 1_000) -> DataFrame:
    """Per genre: exact row count and approximate median and 90th-percentile popularity.

    ``percentile_approx`` keeps a bounded quantile sketch per genre (rank error about
    ``1/accuracy``) and merges sketches map-side, so no genre's values are ever gathered.
    """
    return (
        artist_genre_rows_.where(F.col("popularity") > popularity_above)
        .groupBy("genre").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("popularity", [0.5, 0.9], accuracy).alias("q"))
        .select("genre", "n", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"))
    )


def chart_places(charts: Mapping[tuple[str, str], DataFrame], keys: Mapping[str, Sequence[tuple[str, int]]],
                 items: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each item's place in each chart, from 1 without gaps: (month, chart, item, place).

    ``charts`` holds rows by (month, chart name), ``keys`` each chart's sort keys (column, 1
    ascending / -1 descending) with descending numbers first and ``items`` the columns that
    name an item. An item counts once, at its first row. All charts are ranked in one
    distributed sort.
    """
    def placed(month: str, chart: str, rows: DataFrame) -> DataFrame:
        falling = [F.coalesce(-F.col(c).cast("decimal(38,18)"), F.lit("1e19").cast("decimal(38,18)"))
                   for c, direction in keys[chart] if direction < 0]
        falling += [F.lit(0).cast("decimal(38,18)")] * (3 - len(falling))
        return rows.select(F.lit(month).alias("month"), F.lit(chart).alias("chart"),
                           F.array(*[F.col(c).cast("string") for c in items[chart]]).alias("item"),
                           F.array(*falling).alias("order"))

    rows = reduce(DataFrame.unionAll, [placed(*name, df) for name, df in charts.items()])
    first = rows.groupBy("month", "chart", "item").agg(F.min("order").alias("order"))
    places = ranked(first, [F.col(c) for c in ("month", "chart", "order", "item")], "at")
    starts = places.groupBy("month", "chart").agg(F.min("at").alias("start"))
    return places.join(starts, ["month", "chart"]).select(
        "month", "chart", "item", (F.col("at") - F.col("start") + 1).cast("long").alias("place"))


def chart_movement(places: DataFrame, previous: str, current: str) -> DataFrame:
    """How far each chart item rose (positive) or fell between two months of
    :func:`chart_places`; null where one of them lacks it."""
    def place(month: str) -> Column:
        return F.max(F.when(F.col("month") == month, F.col("place")))

    return places.groupBy("chart", "item").agg(
        place(previous).alias("previous_rank"), place(current).alias("current_rank"),
    ).withColumn("movement", F.col("previous_rank") - F.col("current_rank"))


def album_totals(clean_albums: DataFrame, r_albums_artists: DataFrame, r_artist_genre: DataFrame) -> DataFrame:
    """Distinct albums and artists by album type, release year and genre, with all subtotals.

    ``grouped_by`` names the columns of each subtotal, '' for the grand total; the others are null. Albums
    without artists, and artists without genres, count with a null there. All eight groupings come
    from one pass over the joined rows.
    """
    by = ["album_type", "release_year", "genre"]
    year = F.floor(release_month("release_date") / 100).cast("int")
    rows = clean_albums.select(F.col("id").alias("album_id"), "album_type", year.alias("release_year")).distinct().join(
        r_albums_artists.select("album_id", "artist_id").distinct(), "album_id", "left").join(
        r_artist_genre.select("artist_id", F.col("genre_id").alias("genre")).distinct(), "artist_id", "left")
    totals = rows.cube(*by).agg(F.countDistinct("album_id").alias("albums"), F.countDistinct("artist_id").alias("artists"),
                                *[F.grouping(c).alias(f"_{c}") for c in by])
    names = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, c) for c in by])
    return totals.select(names.alias("grouped_by"), *by, "albums", "artists")
