"""Catalog names that misspelt playlist entries probably mean.

Two texts within ``n`` typing errors share one of any ``n + 1`` pieces of the first, at nearly the
same place (Li et al., "PASS-JOIN", 2011). So entries meet only the catalog names with which they
share a piece, not all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = 2


def _piece(i: int, length: Column, pieces: int) -> tuple[Column, Column]:
    """First place (from 1) and size of the piece ``i`` of a text of some length; the last ones are longer by one."""
    size, longer = F.floor(length / pieces), length % pieces
    before = F.greatest(F.lit(0), longer - (pieces - i))
    return size * i + before + 1, size + (longer >= pieces - i).cast("int")


def catalog_pieces(text: Column, errors: int = ERRORS) -> Column:
    """The pieces of a catalog text, as (length of the text, number of the piece, piece)."""
    length = F.char_length(text)
    return F.array(*[F.struct(length.alias("length"), F.lit(i).alias("i"), F.substring(text, *_piece(i, length, errors + 1)).alias("piece"))
                     for i in range(errors + 1)])


def entry_pieces(text: Column, errors: int = ERRORS) -> Column:
    """The pieces that a catalog text within ``errors`` of ``text`` could share with it.

    A piece moves by at most the errors before it, and by the difference in length less the errors behind it.
    """
    own, out = F.char_length(text), []
    for longer in range(-errors, errors + 1):
        length = own - longer
        for i in range(errors + 1):
            at, size = _piece(i, length, errors + 1)
            for shift in range(max(-i, longer - (errors - i)), min(i, longer + errors - i) + 1):
                fits = (length >= 0) & (at + shift >= 1) & (at + shift + size - 1 <= own)
                out.append(F.when(fits, F.struct(length.alias("length"), F.lit(i).alias("i"), F.substring(text, at + shift, size).alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*out)))


def near_names(entries: DataFrame, credits: DataFrame, errors: int = ERRORS) -> DataFrame:
    """The catalog's names within ``errors`` of each entry's that the catalog lacks.

    ``entries`` has trackname and artistname, ``credits`` track_name and artist_name. The distance is the
    number of characters to insert, delete or replace in both names together, whatever their
    case and outer spaces. Returns trackname, artistname, track_name, artist_name, distance. Entries with a
    null name have no row.
    """
    plain = lambda c: F.trim(F.lower(c))
    both = lambda track, artist: F.concat(plain(track), F.lit("\n"), plain(artist))
    names = credits.select("track_name", "artist_name").where("track_name is not null and artist_name is not null").distinct()
    wrong = entries.select("trackname", "artistname").where("trackname is not null and artistname is not null").distinct().join(
        names, (F.col("trackname") == F.col("track_name")) & (F.col("artistname") == F.col("artist_name")), "left_anti")
    left = wrong.withColumn("key", F.explode(entry_pieces(both("trackname", "artistname"), errors)))
    right = names.withColumn("key", F.explode(catalog_pieces(both("track_name", "artist_name"), errors)))
    # Past the limit, each distance is -1.
    track, artist = (F.levenshtein(plain(a), plain(b), errors) for a, b in (("trackname", "track_name"), ("artistname", "artist_name")))
    found = left.join(right, "key").select("trackname", "artistname", "track_name", "artist_name", track.alias("t"), artist.alias("a"))
    return found.where(f"t >= 0 and a >= 0 and t + a <= {errors}").select(
        "trackname", "artistname", "track_name", "artist_name", (F.col("t") + F.col("a")).alias("distance")).distinct()
