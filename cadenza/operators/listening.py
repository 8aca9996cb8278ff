"""What listening events tell: sittings, and the newest album at each play.

Events are those of :mod:`cadenza.streaming.events`, each once, with their own time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60_000
DAY_MS = 86_400_000
#: Plays of one artist that are sorted together at most, about.
PLAYS = 200_000


def sessions(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each user's sittings: user_id, session_start, session_end, events, tracks.

    An event ``gap_ms`` or more after the user's previous one starts a new sitting. Events are cut into
    sittings within each day first, and those that touch across days are joined after, so a user who plays
    day and night is no task of its own.
    """
    day = ["user_id", "day"]
    by_time = Window.partitionBy(*day).orderBy("time")
    started = F.coalesce(F.col("time") - F.lag("time").over(by_time) >= gap_ms, F.lit(True))
    cut = events.withColumn("day", F.floor(F.col("time") / DAY_MS)).withColumn("starts", started.cast("int")).withColumn(
        "part", F.sum("starts").over(by_time.rangeBetween(Window.unboundedPreceding, 0)))
    tracks = cut.groupBy(*day, "part", "track_id").agg(
        F.count("*").alias("events"), F.min("time").alias("first"), F.max("time").alias("last"))
    parts = tracks.groupBy(*day, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_start = Window.partitionBy("user_id").orderBy("first")
    joined = F.col("first") - F.lag("last").over(by_start) < gap_ms
    starts = parts.withColumn("start", F.when(F.coalesce(~joined, F.lit(True)), F.col("first"))).select(
        *day, "part", F.last("start", ignorenulls=True).over(by_start).alias("start"))
    return tracks.join(starts, [*day, "part"]).groupBy("user_id", "start").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.countDistinct("track_id").alias("tracks")).select(
        "user_id", F.timestamp_millis("start").alias("session_start"), F.timestamp_millis("last").alias("session_end"), "events", "tracks")


def newest_albums(events: DataFrame, track_artists: DataFrame, album_artists: DataFrame, albums: DataFrame) -> DataFrame:
    """For each play and artist of its track, the album that the artist had released last by then.

    ``albums`` has id and release_date in epoch milliseconds. Returns user_id, track_id, played_at,
    artist_id, album_id and release_date, the last two null where there was none; of albums released
    together, the lowest id counts. An artist's albums and plays are sorted as one list, and each play
    takes the last album before it. The plays of a popular artist are dealt out to several lists, each
    with all of the artist's albums.
    """
    plays = events.where("action = 'play'").select("user_id", "track_id", "time").distinct().join(
        track_artists.select("track_id", "artist_id").distinct(), "track_id")
    lists = plays.groupBy("artist_id").agg(F.ceil(F.count("*") / PLAYS).alias("lists"))
    released = album_artists.select("album_id", "artist_id").distinct().join(
        albums.where("release_date is not null").select(F.col("id").alias("album_id"), "release_date").distinct(), "album_id")
    dealt = plays.join(lists, "artist_id").select(
        "artist_id", F.pmod(F.xxhash64("user_id", "track_id", "time"), "lists").alias("list"), "time", F.lit(1).alias("kind"),
        "user_id", "track_id", F.lit(None).cast("struct<album_id: string, release_date: bigint>").alias("album"))
    offered = released.join(lists, "artist_id").select(
        "artist_id", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list"), F.col("release_date").alias("time"),
        F.lit(0).alias("kind"), F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("track_id"),
        F.struct("album_id", "release_date").alias("album"))
    in_time = Window.partitionBy("artist_id", "list").orderBy("time", "kind", F.desc("album.album_id")).rowsBetween(
        Window.unboundedPreceding, 0)
    newest = dealt.unionByName(offered).withColumn("newest", F.last("album", ignorenulls=True).over(in_time)).where("kind = 1")
    return newest.select("user_id", "track_id", F.timestamp_millis("time").alias("played_at"), "artist_id", "newest.album_id", "newest.release_date")


def track_audience(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users who play each track most: track_id, rank (from 1; ties by user_id), user_id, plays."""
    plays = events.where("action = 'play'").groupBy("track_id", "user_id").agg(F.count("*").alias("plays"))
    order = Window.partitionBy("track_id").orderBy(F.desc("plays"), "user_id")
    return plays.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("track_id", "rank", "user_id", "plays")
