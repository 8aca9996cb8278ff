"""Validation of the raw catalog: typing dirty numeric text, quarantining rejected rows.

Validation is a whole-string match of ASCII digits; typing is a cast that gives null on
overflow instead of failing, so an oversized but well-formed number keeps its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import is_integer_text, parse_integer

# Validated columns per table: (column, signed, type), in the order they are checked.
VALIDATED = {
    "tracks": [("popularity", False, "int")],
    "albums": [("popularity", False, "int"), ("release_date", True, "bigint")],
    "artists": [("popularity", False, "int"), ("followers", False, "bigint")],
}
# Order in which a rejected row's first failing column is reported.
CHECK_ORDER = ["popularity", "release_date", "followers"]


def _clean(raw: DataFrame, table: str) -> DataFrame:
    rules = VALIDATED[table]
    keep = reduce(lambda a, b: a & b,
                  [is_integer_text(c, signed) for c, signed, _ in rules])
    typed = {c: parse_integer(c, dtype).alias(c) for c, _, dtype in rules}
    return raw.where(keep).select(*[typed.get(c, F.col(c)) for c in raw.columns])


def clean_tracks(raw: DataFrame) -> DataFrame:
    """Raw tracks whose popularity is unsigned integer text; popularity typed ``int``."""
    return _clean(raw, "tracks")


def clean_albums(raw: DataFrame) -> DataFrame:
    """Raw albums with unsigned-integer popularity and signed-integer release date
    (epoch milliseconds); typed ``int`` and ``bigint``."""
    return _clean(raw, "albums")


def clean_artists(raw: DataFrame) -> DataFrame:
    """Raw artists whose popularity and followers are unsigned integer text; typed
    ``int`` and ``bigint``."""
    return _clean(raw, "artists")


def lookup_track(clean_tracks_: DataFrame, track_id: str) -> DataFrame:
    """Rows with exactly this id (case-sensitive, untrimmed); the equality is pushed to
    the Parquet scan, and a table clustered by id skips every other file."""
    return clean_tracks_.where(F.col("id") == F.lit(track_id))


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Rows of one raw table that cleaning drops, with the first failing column.

    Columns: table_name, id, column, bad_value (the raw text, null when null).
    """
    rules = sorted(VALIDATED[table], key=lambda r: CHECK_ORDER.index(r[0]))
    ok = {c: F.coalesce(is_integer_text(c, signed), F.lit(False)) for c, signed, _ in rules}
    first_bad = None
    for c, _, _ in reversed(rules):
        first_bad = F.when(~ok[c], F.lit(c)) if first_bad is None else \
            F.when(~ok[c], F.lit(c)).otherwise(first_bad)
    bad_value = None
    for c, _, _ in reversed(rules):
        bad_value = F.when(~ok[c], F.col(c)) if bad_value is None else \
            F.when(~ok[c], F.col(c)).otherwise(bad_value)
    return (
        raw.select(F.col("id"), first_bad.alias("column"), bad_value.alias("bad_value"))
        .where(F.col("column").isNotNull())
        .select(F.lit(table).alias("table_name"), "id", "column", "bad_value")
    )


def rejected_catalog_rows(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Quarantine report of every raw tracks, albums and artists row cleaning drops."""
    return (
        rejected_rows(tracks, "tracks")
        .unionAll(rejected_rows(albums, "albums"))
        .unionAll(rejected_rows(artists, "artists"))
    )


def _validated_texts(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    cols = [
        tracks.select(F.col("popularity").alias("text")),
        albums.select(F.col("popularity").alias("text")),
        albums.select(F.col("release_date").alias("text")),
        artists.select(F.col("popularity").alias("text")),
        artists.select(F.col("followers").alias("text")),
    ]
    return reduce(DataFrame.unionAll, cols).where(F.col("text").isNotNull()).distinct()


def integer_text_check(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Each distinct non-null text of the validated columns, classified as unsigned and
    signed integer text."""
    return _validated_texts(tracks, albums, artists).select(
        "text",
        is_integer_text("text").alias("unsigned_ok"),
        is_integer_text("text", signed=True).alias("signed_ok"),
    )


def parse_integer_table(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Each distinct valid signed integer text of the validated columns with its value as
    ``int`` and ``bigint`` (null where it overflows)."""
    return (
        _validated_texts(tracks, albums, artists)
        .where(is_integer_text("text", signed=True))
        .select("text", parse_integer("text", "int").alias("as_int"),
                parse_integer("text", "bigint").alias("as_bigint"))
    )
