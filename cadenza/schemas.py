"""Declared record types of the raw catalog exports and the log topic.

Validated columns (popularity, release_date, followers) are declared as text:
they arrive dirty and are typed only after validation.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

RAW_TRACKS = _struct(
    ("id", S), ("disc_number", I), ("duration", I), ("explicit", I),
    ("audio_feature_id", S), ("name", S), ("preview_url", S),
    ("track_number", S), ("popularity", S), ("is_playable", S),
)
RAW_ALBUMS = _struct(
    ("id", S), ("name", S), ("album_group", S), ("album_type", S),
    ("release_date", S), ("popularity", S),
)
RAW_ARTISTS = _struct(("name", S), ("id", S), ("popularity", S), ("followers", S))
AUDIO_FEATURES = _struct(
    ("id", S), ("acousticness", D), ("analysis_url", S), ("danceability", D),
    ("duration", I), ("energy", D), ("instrumentalness", D), ("key", I),
    ("liveness", D), ("loudness", D), ("mode", I), ("speechiness", D),
    ("tempo", D), ("time_signature", I), ("valence", D),
)
GENRES = _struct(("id", S))
R_ALBUMS_ARTISTS = _struct(("album_id", S), ("artist_id", S))
R_ALBUMS_TRACKS = _struct(("album_id", S), ("track_id", S))
R_ARTIST_GENRE = _struct(("genre_id", S), ("artist_id", S))
R_TRACK_ARTIST = _struct(("track_id", S), ("artist_id", S))
PLAYLIST = _struct(("user_id", S), ("artistname", S), ("trackname", S), ("playlistname", S))

LOG_RECORDS = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# The tables that hold records of the log topic.
LOG_TABLES = ("log_lines", "player_log")

# The ten raw catalog tables and their declared record types.
RAW_TABLES = {
    "tracks": RAW_TRACKS,
    "albums": RAW_ALBUMS,
    "artists": RAW_ARTISTS,
    "audio_features": AUDIO_FEATURES,
    "genres": GENRES,
    "r_albums_artists": R_ALBUMS_ARTISTS,
    "r_albums_tracks": R_ALBUMS_TRACKS,
    "r_artist_genre": R_ARTIST_GENRE,
    "r_track_artist": R_TRACK_ARTIST,
    "playlist": PLAYLIST,
}

# The 13 audio values used as similarity features, in feature order.
AUDIO_COLUMNS = [
    "acousticness", "danceability", "duration", "energy", "instrumentalness",
    "key", "liveness", "loudness", "mode", "speechiness", "tempo",
    "time_signature", "valence",
]

# Lookup keys of each stored table as (column, 1 ascending / -1 descending).
INDEX_KEYS = {
    "playlist": [("user_id", 1), ("playlistname", 1)],
    "audio_features": [("id", 1)],
    "albums": [("id", 1), ("popularity", -1)],
    "tracks": [("id", 1), ("popularity", -1)],
    "artists": [("id", 1), ("popularity", -1), ("followers", -1)],
}
