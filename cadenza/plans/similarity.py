"""Track similarity queries over a catalog folder.

The feature rows and the scaled vectors are checkpointed to the shared folder named in
``spark.checkpoint.dir``: each model fit rereads a short lineage instead of recomputing
the catalog joins, and a lost executor costs one stage, not the whole chain.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import similarity as sim
from cadenza.plans.oracle_sql import with_clean
from cadenza.schemas import AUDIO_COLUMNS
from cadenza.sources import Catalog
from cadenza.sources.store import reuse_checkpoint


class SimilarityInputs:
    """The similarity model's stages for one catalog, built lazily and checkpointed once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.catalog = Catalog(spark, root)
        self._features = None
        self._scaled = None

    @property
    def eligible_artists(self) -> DataFrame:
        return sim.eligible_artists(self.catalog.clean_artists)

    @property
    def eligible_tracks(self) -> DataFrame:
        return sim.eligible_tracks(self.catalog.clean_tracks)

    @property
    def artist_genres(self) -> DataFrame:
        return sim.eligible_artist_genres(self.catalog.r_artist_genre, self.eligible_artists)

    @property
    def track_audio(self) -> DataFrame:
        return sim.track_audio(self.eligible_tracks, self.catalog.audio_features)

    @property
    def track_features(self) -> DataFrame:
        return sim.track_features(self.catalog.r_track_artist, self.artist_genres,
                                  self.track_audio)

    @property
    def complete_features(self) -> DataFrame:
        """Feature rows without nulls, checkpointed: the input of every model fit."""
        if self._features is None:
            features = self.track_features
            self._features = reuse_checkpoint(self.spark, "similarity-features", features,
                                              lambda: sim.complete_rows(features))
        return self._features

    @property
    def embedded(self) -> DataFrame:
        """Complete rows with artist index, genre tokens and embedding, checkpointed."""
        def build():
            indexed = sim.index_artists(self.complete_features, self.artist_genres)
            return sim.embed_genres(sim.genre_tokens(indexed))

        return reuse_checkpoint(self.spark, "similarity-embedded", self.track_features, build)

    @property
    def assembled(self) -> DataFrame:
        return sim.assemble_features(self.embedded)

    @property
    def reduced(self) -> DataFrame:
        return sim.reduce_features(self.assembled)

    @property
    def scaled_columns(self) -> DataFrame:
        """artist_id, track_id and the 8 scaled coordinates v0..v7, checkpointed."""
        if self._scaled is None:
            self._scaled = reuse_checkpoint(
                self.spark, "similarity-scaled", self.track_features,
                lambda: sim.vector_columns(sim.scale_features(self.reduced), "scaledFeatures",
                                           sim.DIMENSIONS))
        return self._scaled

    def tiles(self, rows: DataFrame, rows_per_tile: int = sim.ROWS_PER_TILE) -> int:
        return sim.tile_count(rows.count(), self.spark.sparkContext.defaultParallelism, rows_per_tile)


SCALED = [f"v{i}" for i in range(sim.DIMENSIONS)]


def eligible_artists(spark: SparkSession, root: str) -> DataFrame:
    """Clean artists with more than 1000 followers and popularity above 50."""
    return SimilarityInputs(spark, root).eligible_artists


def eligible_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Clean tracks with popularity above 60."""
    return SimilarityInputs(spark, root).eligible_tracks


def eligible_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    """Pipe-joined genre set of each eligible artist."""
    return SimilarityInputs(spark, root).artist_genres


def track_audio(spark: SparkSession, root: str) -> DataFrame:
    """Eligible tracks joined to their audio features."""
    return SimilarityInputs(spark, root).track_audio


def track_features(spark: SparkSession, root: str) -> DataFrame:
    """One raw feature row per (eligible artist, eligible track) credit."""
    return SimilarityInputs(spark, root).track_features


def index_artists(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the artist's alphabetical index among eligible artists."""
    s = SimilarityInputs(spark, root)
    return sim.index_artists(s.track_features, s.artist_genres).select(
        "artist_id", "track_id", "artist_idIndex")


def index_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per feature-row track: row count and frequency index."""
    return sim.index_tracks(SimilarityInputs(spark, root).track_features)


def genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows' genre strings split into word tokens."""
    return sim.genre_tokens(SimilarityInputs(spark, root).track_features).select(
        "artist_id", "track_id", "tokens")


def embed_genres(spark: SparkSession, root: str) -> DataFrame:
    """Complete feature rows with the mean embedding vector of their genre tokens."""
    return SimilarityInputs(spark, root).embedded.select(
        "artist_id", "track_id", "genre", vector_to_array("genreVec").alias("genreVec"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The 16-value feature vector of each complete feature row."""
    return SimilarityInputs(spark, root).assembled.select(
        "artist_id", "track_id", vector_to_array("features").alias("features"))


def reduce_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors projected on their top 8 principal components."""
    return SimilarityInputs(spark, root).reduced.select(
        "artist_id", "track_id", vector_to_array("pcaFeatures").alias("features"))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Projected coordinates divided by their sample standard deviations."""
    s = SimilarityInputs(spark, root).scaled_columns
    return s.select("artist_id", "track_id", F.array(*SCALED).alias("features"))


def track_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All ordered pairs of complete feature rows of different tracks."""
    s = SimilarityInputs(spark, root)
    rows = s.complete_features
    return sim.track_pairs(rows, s.tiles(rows))


def raw_feature_distance(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance over the 13 raw audio values for every track pair."""
    s = SimilarityInputs(spark, root)
    rows = s.complete_features
    return sim.pair_distances(rows, AUDIO_COLUMNS, s.tiles(rows))


def track_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Distance between every pair of eligible feature rows of different tracks in the
    scaled 8-dimensional space (smaller is more similar)."""
    s = SimilarityInputs(spark, root)
    rows = s.scaled_columns
    return sim.pair_distances(rows, SCALED, s.tiles(rows))


def nearest_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each eligible track's 10 nearest other tracks in the scaled space."""
    s = SimilarityInputs(spark, root)
    rows = s.scaled_columns
    return sim.nearest_tracks(rows, SCALED, s.tiles(rows, sim.ROWS_PER_SEARCHED_TILE))


def approx_nearest_tracks(spark: SparkSession, root: str, radius: float = 1.0) -> DataFrame:
    """Pairs of eligible tracks within ``radius`` in the scaled space, found by LSH."""
    return sim.approx_nearest_tracks(SimilarityInputs(spark, root).scaled_columns, SCALED,
                                     radius=radius)


_AUDIO = ", ".join(AUDIO_COLUMNS)
_STAGES = f"""
eligible_artists AS (
  SELECT name, id, popularity, followers FROM clean_artists
  WHERE followers > 1000 AND popularity > 50),
eligible_tracks AS (SELECT * FROM clean_tracks WHERE popularity > 60),
artist_genres AS (
  SELECT artist_id, array_to_string(list_sort(list(DISTINCT genre_id)), '|') AS genre
  FROM r_artist_genre WHERE artist_id IN (SELECT id FROM eligible_artists) GROUP BY artist_id),
track_audio AS (
  SELECT t.id AS track_id, t.audio_feature_id, t.popularity,
         {", ".join("f." + c for c in AUDIO_COLUMNS)}
  FROM eligible_tracks t JOIN audio_features f ON t.audio_feature_id = f.id),
track_features AS (
  SELECT DISTINCT ta.artist_id, ta.track_id, g.genre, a.popularity, {", ".join("a." + c for c in AUDIO_COLUMNS)}
  FROM r_track_artist ta JOIN artist_genres g ON ta.artist_id = g.artist_id
  JOIN track_audio a ON ta.track_id = a.track_id),
complete AS (
  SELECT * FROM track_features
  WHERE popularity IS NOT NULL AND {" AND ".join(c + " IS NOT NULL" for c in AUDIO_COLUMNS)}),
pairs AS (
  SELECT a.track_id AS ori_track_id, a.artist_id AS ori_artist_id,
         b.track_id AS sea_track_id, b.artist_id AS sea_artist_id,
         sqrt({" + ".join(f"(CAST(a.{c} AS DOUBLE) - b.{c}) ^ 2" for c in AUDIO_COLUMNS)}) AS norm
  FROM complete a JOIN complete b ON a.track_id <> b.track_id)
"""
ELIGIBLE_ARTISTS_SQL = with_clean("SELECT * FROM eligible_artists", _STAGES)
ELIGIBLE_TRACKS_SQL = with_clean("SELECT * FROM eligible_tracks", _STAGES)
ELIGIBLE_ARTIST_GENRES_SQL = with_clean("SELECT * FROM artist_genres", _STAGES)
TRACK_AUDIO_SQL = with_clean("SELECT * FROM track_audio", _STAGES)
TRACK_FEATURES_SQL = with_clean("SELECT * FROM track_features", _STAGES)
INDEX_ARTISTS_SQL = with_clean("""
SELECT f.artist_id, f.track_id, CAST(i.idx AS DOUBLE) AS artist_idIndex
FROM track_features f JOIN (
  SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS idx FROM artist_genres) i
  ON f.artist_id = i.artist_id
""", _STAGES)
INDEX_TRACKS_SQL = with_clean("""
SELECT track_id, n, CAST(row_number() OVER (ORDER BY n DESC, track_id) - 1 AS DOUBLE) AS track_idIndex
FROM (SELECT track_id, count(*) AS n FROM track_features GROUP BY track_id) x
""", _STAGES)
GENRE_TOKENS_SQL = with_clean("""
SELECT artist_id, track_id,
       CASE WHEN genre = '' THEN ['']
            WHEN regexp_replace(genre, '[ |]+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(genre, '[ |]+$', ''), '[ |]') END AS tokens
FROM track_features
""", _STAGES)
TRACK_PAIRS_SQL = with_clean(
    "SELECT ori_track_id, ori_artist_id, sea_track_id, sea_artist_id FROM pairs", _STAGES)
RAW_FEATURE_DISTANCE_SQL = with_clean("SELECT * FROM pairs", _STAGES)
