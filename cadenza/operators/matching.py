"""Matching jobs: playlists copied from one another, and tracks that are versions of one song."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.store import ensure_checkpoint_dir

SIMILAR_PERCENT = 80
MIN_ITEMS = 5
MARKS = 4


def _ordered_items(sets: DataFrame) -> DataFrame:
    """Each set's items as 64-bit hashes in one order for all, those in the fewest sets first, and its marks.

    An item flips one of the 64 bits of one of the ``MARKS``; so the marks of two sets differ in no
    more bits than there are items in only one of them.
    """
    items = sets.select("set", F.explode("items").alias("item")).select("set", F.xxhash64("item").alias("item"))
    holders = items.groupBy("item").agg(F.count("*").alias("sets"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("item", 8), F.lit(64)).cast("int"))
    marks = [F.bit_xor(F.when(F.pmod("item", F.lit(MARKS)) == m, bit).otherwise(0)) for m in range(MARKS)]
    return items.join(holders, "item").groupBy("set").agg(
        F.array_sort(F.collect_list(F.struct("sets", "item")))["item"].alias("items"), F.array(*marks).alias("marks"))


def _possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different sets that hold all with a Jaccard similarity of ``percent`` or more, and few others.

    Two such sets share one of their rarest items, as the others are too few for the
    similarity (prefix filtering; Chaudhuri et al., 2006). So sets meet only at those items,
    and only if what follows them can still suffice and their marks differ little enough.
    """
    size = F.size("items")
    # A set can lack so many of its items in the other one, and no more.
    first = F.slice("items", F.lit(1), F.floor(size * (100 - percent) / 100).cast("int") + 1)
    starts = _ordered_items(sets).select("set", size.alias("n"), "marks", F.posexplode(first).alias("at", "item")).checkpoint()
    left, right = (starts.select("item", *[F.col(c).alias(f"{side}_{c}") for c in ("set", "n", "marks", "at")]) for side in "ab")
    most = F.least("a_at", "b_at") + F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    apart = sum(F.bit_count(F.col("a_marks")[m].bitwiseXOR(F.col("b_marks")[m])) for m in range(MARKS))
    both = F.col("a_n") + F.col("b_n")
    return left.join(right, "item").where(F.col("a_set") < F.col("b_set")).where(100 * most >= percent * (both - most)).where(
        (100 + percent) * apart <= (100 - percent) * both).select(F.col("a_set").alias("a"), F.col("b_set").alias("b")).distinct()


def _similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different sets whose Jaccard similarity is ``percent`` or more: (a, b, common, united)."""
    a, b = (sets.select(F.col("set").alias(side), F.col("items").alias(f"{side}_items")) for side in "ab")
    common = F.size(F.array_intersect("a_items", "b_items"))
    return _possible_pairs(sets, percent).join(a, "a").join(b, "b").select(
        "a", "b", common.alias("common"), (F.size("a_items") + F.size("b_items") - common).alias("united"),
    ).where(100 * F.col("common") >= percent * F.col("united"))


def copied_playlists(baskets: DataFrame, percent: int = SIMILAR_PERCENT, min_items: int = MIN_ITEMS) -> DataFrame:
    """Pairs of playlists that share ``percent`` or more of the tracks that either holds.

    ``baskets`` has user_id, playlistname and items (distinct track ids); those with fewer than
    ``min_items`` take no part. Playlists with equal items are compared with others once.
    Returns user_id and playlistname of the one that comes first by both, other_user_id and
    other_playlistname, common_tracks and similarity, one row per pair.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    # Playlists with equal items are one set, which has the number of one of them.
    named = baskets.where(F.size("items") >= min_items).select(
        F.struct("user_id", "playlistname").alias("playlist"), F.array_sort("items").alias("items"),
        F.monotonically_increasing_id().alias("number")).withColumn(
        "set", F.min("number").over(Window.partitionBy("items"))).checkpoint()
    sets = named.where("number = set").select("set", "items")
    members = named.select("set", "playlist", F.size("items").alias("n"))

    one = members.select(F.col("set").alias("a"), F.col("playlist").alias("one"))
    other = members.select(F.col("set").alias("b"), F.col("playlist").alias("other"))
    alike = _similar_sets(sets, percent).join(one, "a").join(other, "b").select("one", "other", "common", "united")
    equal = one.join(members, one.a == members.set).where(F.col("one") < F.col("playlist")).select(
        "one", F.col("playlist").alias("other"), F.col("n").alias("common"), F.col("n").alias("united"))
    first, second = F.least("one", "other"), F.greatest("one", "other")
    return alike.union(equal).select(
        first["user_id"].alias("user_id"), first["playlistname"].alias("playlistname"),
        second["user_id"].alias("other_user_id"), second["playlistname"].alias("other_playlistname"),
        F.col("common").cast("long").alias("common_tracks"), (F.col("common") / F.col("united")).alias("similarity"))


def song_title(name: str) -> Column:
    """A track's name without what follows the first ' - ' or ' (', in lower case."""
    return F.trim(F.lower(F.split(name, r" - | \(", 2)[0]))


def song_versions(credits: DataFrame) -> DataFrame:
    """Tracks of equal title and artist are versions of one song, and so are versions of versions.

    ``credits`` has artist_id, track_id and track_name. Returns a row for each track with a
    title: track_id, song_id (the lowest track id among its versions and itself) and versions
    (the tracks of that song).

    Tracks take the lowest id of each of their groups, and then that track's own lowest id,
    until none changes: chains shorten by jumps, and groups are only ever reduced to minima.
    """
    ensure_checkpoint_dir(credits.sparkSession)
    titled = credits.select("track_id", F.struct("artist_id", song_title("track_name").alias("title")).alias("group")).where(
        F.col("group.title") != "").distinct().checkpoint()
    shared = titled.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    links = titled.join(shared, "group").checkpoint()
    songs = links.select("track_id", F.col("track_id").alias("song_id")).distinct()
    changed = not links.isEmpty()
    while changed:
        lowest = links.join(songs, "track_id").groupBy("group").agg(F.min("song_id").alias("song_id"))
        reached = links.join(lowest, "group").groupBy("track_id").agg(F.min("song_id").alias("song_id"))
        onward = reached.select(F.col("track_id").alias("song_id"), F.col("song_id").alias("next"))
        # A song's id is a track with shared titles itself, so each row finds its own.
        moved = reached.join(onward, "song_id").select("track_id", F.col("next").alias("song_id")).checkpoint()
        changed = not moved.join(songs, ["track_id", "song_id"], "left_anti").isEmpty()
        songs = moved
    every = titled.select("track_id").distinct().join(songs, "track_id", "left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"))
    return every.join(every.groupBy("song_id").agg(F.count("*").alias("versions")), "song_id").select(
        "track_id", "song_id", "versions")
