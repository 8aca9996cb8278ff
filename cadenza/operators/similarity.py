"""Track similarity: eligible features, embedding, PCA, scaling and pair distances.

The model follows a fixed recipe: one feature row per (eligible artist, eligible track)
credit holds 16 values (artist index, genre embedding, popularity, 13 audio values); the
vectors are projected on their top 8 principal components *before* scaling, then each
coordinate is divided by its sample standard deviation. Distances are Euclidean.

Artists are ranked by a distributed sort, and the word embedding is trained on distributed
counts of word pairs; PCA gathers one 16x16 covariance matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from cadenza.functions import euclidean_distance
from cadenza.functions import genre_tokens as split_genres
from cadenza.operators.catalog import artist_genre_sets
from cadenza.schemas import AUDIO_COLUMNS
from cadenza.sources.store import ensure_checkpoint_dir

FOLLOWERS_ABOVE = 1000
ARTIST_POPULARITY_ABOVE = 50
TRACK_POPULARITY_ABOVE = 60
DIMENSIONS = 8
NEIGHBOURS = 10
#: Rows of a tile where pairs are output, where they are sorted first, and where only the nearest are output.
ROWS_PER_TILE, ROWS_PER_SORTED_TILE, ROWS_PER_SEARCHED_TILE = 16384, 1024, 65536

# Feature order of the assembled 16-value vector.
FEATURE_COLUMNS = ["artist_idIndex", "genreValue", "popularity", *AUDIO_COLUMNS]
RAW_VALUE_COLUMNS = ["popularity", *AUDIO_COLUMNS]


def eligible_artists(clean_artists: DataFrame, followers_above: int = FOLLOWERS_ABOVE,
                     popularity_above: int = ARTIST_POPULARITY_ABOVE) -> DataFrame:
    """Clean artists with more followers and higher popularity than the thresholds."""
    return clean_artists.where(
        (F.col("followers") > followers_above) & (F.col("popularity") > popularity_above)
    ).select("name", "id", "popularity", "followers")


def eligible_tracks(clean_tracks: DataFrame,
                    popularity_above: int = TRACK_POPULARITY_ABOVE) -> DataFrame:
    """Clean tracks with popularity above the threshold."""
    return clean_tracks.where(F.col("popularity") > popularity_above)


def eligible_artist_genres(r_artist_genre: DataFrame, eligible_artists_: DataFrame) -> DataFrame:
    """Genre set (sorted, pipe-joined) of each eligible artist that has a genre."""
    ids = eligible_artists_.select(F.col("id").alias("artist_id"))
    return artist_genre_sets(r_artist_genre.join(ids, "artist_id", "left_semi"), name="genre")


def track_audio(eligible_tracks_: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Eligible tracks with their audio features (the audio table's duration)."""
    audio = audio_features.select(F.col("id").alias("audio_feature_id"), *AUDIO_COLUMNS)
    return (
        eligible_tracks_.select(F.col("id").alias("track_id"), "audio_feature_id", "popularity")
        .join(audio, "audio_feature_id")
        .select("track_id", "audio_feature_id", "popularity", *AUDIO_COLUMNS)
    )


def track_features(r_track_artist: DataFrame, artist_genres: DataFrame,
                   track_audio_: DataFrame) -> DataFrame:
    """One raw feature row per distinct (eligible artist, eligible track) credit."""
    return (
        r_track_artist.select("track_id", "artist_id")
        .join(artist_genres, "artist_id")
        .join(track_audio_.drop("audio_feature_id"), "track_id")
        .select("artist_id", "track_id", "genre", *RAW_VALUE_COLUMNS)
        .distinct()
    )


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows with no null among popularity and the 13 audio values."""
    cond = None
    for c in RAW_VALUE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.where(cond)


def ranked(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` with a column ``name``: their 0-based place in ``order``, which must not tie.

    Rows are range-sorted over the cluster; a row's place is its place within its partition
    plus the rows of the partitions before it, of which only the counts meet.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # One row for each partition.
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        name, place.cast("double")).drop("_at", "_part", "_start")


def index_artists(features: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Attach ``artist_idIndex``: the artist id's 0-based alphabetical rank among the
    eligible artists."""
    artists = ranked(artist_genres.select("artist_id").distinct(), [F.col("artist_id")], "artist_idIndex")
    return features.join(artists, "artist_id").select(*features.columns, "artist_idIndex")


def index_tracks(features: DataFrame) -> DataFrame:
    """Per distinct track: feature row count ``n`` and ``track_idIndex``, 0-based by
    count descending then id ascending."""
    counts = features.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    return ranked(counts, [F.desc("n"), F.col("track_id")], "track_idIndex")


def genre_tokens(features: DataFrame) -> DataFrame:
    """Adds ``tokens``: the genre string split at every space or '|'."""
    return features.withColumn("tokens", split_genres("genre"))


def word_values(token_lists: DataFrame, window: int = 5, steps: int = 4, seed: int = 42) -> DataFrame:
    """One number for each word, near for words that occur together: (word, value).

    ``token_lists`` has tokens and count (how often that list occurs). Words start at random
    values, drawn from a hash, and move ``steps`` times to the average of their neighbours
    within ``window`` words and their own. What differs between words of unlike company fades
    last (diffusion maps, Coifman and Lafon, 2006). The values have mean 0 and standard
    deviation 1 over the words' pairs. All sums are of decimals, so that they do not depend on
    the order or the partitions of the rows.
    """
    ensure_checkpoint_dir(token_lists.sparkSession)
    placed = token_lists.select("count", "tokens", F.posexplode("tokens").alias("at", "word"))
    near = placed.select("word", F.explode(F.slice("tokens", F.col("at") + 2, F.lit(window))).alias("other"), "count")
    own = placed.select("word", F.col("word").alias("other"), "count")
    pairs = near.union(near.select("other", "word", "count")).union(own).groupBy("word", "other").agg(
        F.sum("count").alias("weight")).checkpoint()
    number = "decimal(18,12)"
    values = pairs.select(F.col("word").alias("other")).distinct().withColumn(
        "value", (F.xxhash64("other", F.lit(seed)) / F.lit(2.0**63)).cast(number))
    for _ in range(steps):
        total = F.sum((F.col("weight") * F.col("value")).cast("decimal(38,12)")).cast("double")
        values = pairs.join(values.select("other", "value"), "other").groupBy("word").agg(
            (total / F.sum("weight")).cast(number).alias("value"), F.sum("weight").alias("weight"),
        ).withColumnRenamed("word", "other")
    values = values.checkpoint()
    weighted = [F.sum((F.col("weight") * x).cast("decimal(38,12)")).cast("double") / F.sum("weight")
                for x in (F.col("value"), F.col("value") * F.col("value"))]
    mean, square = values.agg(*weighted).first()
    spread = math.sqrt(max(square - mean**2, 0)) if mean is not None else 0
    return values.select(F.col("other").alias("word"), ((F.col("value").cast("double") - (mean or 0)) / (spread or 1)).alias("value"))


def embed_genres(features: DataFrame, window: int = 5, steps: int = 4, seed: int = 42) -> DataFrame:
    """Train a one-dimensional embedding of the genre words (:func:`word_values`);
    ``genreVec`` is the mean of a row's token values.

    Training sees how often words occur together, counted over all rows, so a refit on the
    same rows gives the same vectors. A row without tokens gets 0.
    """
    tokens = features if "tokens" in features.columns else genre_tokens(features)
    lists = tokens.where("size(tokens) > 0").groupBy("tokens").count()
    words = word_values(lists, window, steps, seed)
    means = lists.select("tokens", F.explode("tokens").alias("word")).join(words, "word").groupBy("tokens").agg(
        F.avg(F.col("value").cast("decimal(18,12)")).cast("double").alias("_mean"))
    return tokens.join(means, "tokens", "left").select(
        *[tokens[c] for c in tokens.columns], array_to_vector(F.array(F.coalesce("_mean", F.lit(0.0)))).alias("genreVec"))


def assemble_features(embedded: DataFrame) -> DataFrame:
    """Adds ``features``: the 16-value vector in the fixed feature order."""
    df = embedded.withColumn("genreValue", vector_to_array("genreVec")[0])
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features",
                           handleInvalid="error").transform(df)


def _fit_transform(model: Estimator, rows: DataFrame) -> DataFrame:
    """``rows`` with the output of ``model``, fitted to them. Both models here measure how rows
    vary: no rows give no rows, a single one raises ``ValueError``."""
    found = rows.limit(2).count()
    if not found:
        return rows.withColumn(model.getOutputCol(), F.col(model.getInputCol()))
    if found == 1:
        raise ValueError("the similarity model needs at least two eligible feature rows, found one")
    return model.fit(rows).transform(rows)


def reduce_features(assembled: DataFrame, k: int = DIMENSIONS) -> DataFrame:
    """Adds ``pcaFeatures``: the unscaled vectors projected on their top ``k`` principal
    components (the covariance is centered, the projection is not)."""
    return _fit_transform(PCA(k=k, inputCol="features", outputCol="pcaFeatures"), assembled)


def scale_features(reduced: DataFrame) -> DataFrame:
    """Adds ``scaledFeatures``: each coordinate divided by its sample standard deviation,
    without centering."""
    return _fit_transform(StandardScaler(inputCol="pcaFeatures", outputCol="scaledFeatures", withStd=True,
                                         withMean=False), reduced)


def vector_columns(df: DataFrame, vector: str, k: int, prefix: str = "v") -> DataFrame:
    """Unpack the first ``k`` elements of a vector column into columns ``v0..v{k-1}``."""
    arr = vector_to_array(vector)
    return df.select("artist_id", "track_id", *[arr[i].alias(f"{prefix}{i}") for i in range(k)])


# ---------------------------------------------------------------------------------------
# Pair frames.
#
# All pairs of N rows are N^2 rows whatever the method. They are produced as a grid of
# T x T tile pairs (Okcan & Riedewald, "Processing Theta-Joins using MapReduce", SIGMOD
# 2011): a row's tile is a hash of its track id, every row is sent to the T tile pairs of
# its row and column, and the tile pairs meet in an equi-join. Tiles are hash ranges, not
# data keys, so each task pairs about (N/T)^2 rows whatever the skew of the catalog.
# ---------------------------------------------------------------------------------------


def tile_count(rows: int, parallelism: int = 1, rows_per_tile: int = ROWS_PER_TILE) -> int:
    """Tiles per side: a tile pair holds at most about ``rows_per_tile`` squared pairs, and
    there are at least four tile pairs per task slot so the grid balances over the cluster.

    Each row is copied once per tile, so larger tiles move less; a task holds two of them."""
    by_size = math.ceil(rows / rows_per_tile)
    by_slots = math.ceil(math.sqrt(4 * max(1, parallelism)))
    return max(1, by_size, by_slots)


def _grid(df: DataFrame, tiles: int) -> DataFrame:
    # An explicit partition count: the replicated rows are small, the pairs they yield are
    # not, and adaptive coalescing would otherwise pack the whole grid into a few tasks.
    return df.repartition(tiles * tiles, "_row_tile", "_col_tile")


def _tiled(rows: DataFrame, tiles: int, side: str, prefix: bool = True) -> DataFrame:
    """Rows placed on the grid: the ``ori`` side fixes the row tile and visits every
    column tile, the ``sea`` side the reverse. Columns get the side as prefix."""
    own = F.pmod(F.xxhash64("track_id"), F.lit(tiles)).cast("int")
    peers = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    cols = [F.col(c).alias(f"{side}_{c}") if prefix else F.col(c) for c in rows.columns]
    fixed, visited = ("_row_tile", "_col_tile") if side == "ori" else ("_col_tile", "_row_tile")
    return _grid(rows.select(*cols, own.alias(fixed)).withColumn(visited, peers), tiles)


def tile_pairs(rows: DataFrame, tiles: int) -> DataFrame:
    """Every ordered pair of ``rows`` with different track ids; columns of the first row
    are prefixed ``ori_``, of the second ``sea_``, plus the tile pair ``_row_tile``,
    ``_col_tile`` (the join's partitioning)."""
    left, right = _tiled(rows, tiles, "ori"), _tiled(rows, tiles, "sea")
    return left.join(right, ["_row_tile", "_col_tile"]).where(
        F.col("ori_track_id") != F.col("sea_track_id"))


def track_pairs(rows: DataFrame, tiles: int) -> DataFrame:
    """All ordered pairs of feature rows of different tracks, both directions."""
    ids = rows.select("track_id", "artist_id")
    return tile_pairs(ids, tiles).select(
        F.col("ori_track_id"), F.col("ori_artist_id"), F.col("sea_track_id"),
        F.col("sea_artist_id"))


def pair_distances(rows: DataFrame, value_columns: list[str], tiles: int,
                   keep_tile: bool = False) -> DataFrame:
    """Euclidean distance over ``value_columns`` for every pair of :func:`track_pairs`.

    With ``keep_tile`` the first row's tile comes along as ``ori_tile``: the pairs are
    already grouped by it, which lets a writer lay them out without another shuffle.
    """
    pairs = tile_pairs(rows.select("track_id", "artist_id", *value_columns), tiles)
    norm = euclidean_distance([f"ori_{c}" for c in value_columns],
                              [f"sea_{c}" for c in value_columns])
    tile = [F.col("_row_tile").alias("ori_tile")] if keep_tile else []
    return pairs.select(*tile, "ori_track_id", "ori_artist_id", "sea_track_id",
                        "sea_artist_id", norm.alias("norm"))


def _blocks(starts, size: int):
    """Split group start offsets into runs of whole groups of about ``size`` rows."""
    bounds, first = [], 0
    for i in range(1, len(starts)):
        if starts[i] - starts[first] >= size:
            bounds.append((first, i))
            first = i
    bounds.append((first, len(starts)))
    return bounds


def _nearest_in_tile_pair(value_columns: list[str], k: int, block_rows: int = 1024):
    """Per tile pair: each ori track's ``k`` nearest sea tracks, by numpy.

    Both sides are sorted by track id and cut into blocks of whole tracks of about
    ``block_rows`` rows, so a task holds one block-by-block distance matrix at a time
    however large its tiles. Distances are first taken from a matrix product; only rows that
    can be nearer than the ``k`` best so far get an exact one.
    """
    import numpy as np
    import pandas as pd

    def top_k(ori: pd.DataFrame, sea: pd.DataFrame) -> pd.DataFrame:
        if ori.empty or sea.empty:
            return pd.DataFrame({"ori_track_id": pd.Series([], dtype=object),
                                 "sea_track_id": pd.Series([], dtype=object),
                                 "norm": pd.Series([], dtype="float64")})
        ori = ori.sort_values("track_id", kind="stable")
        sea = sea.sort_values("track_id", kind="stable")
        a = ori[value_columns].to_numpy(dtype="float64")
        b = sea[value_columns].to_numpy(dtype="float64")
        ori_ids, ori_start, ori_at = np.unique(ori["track_id"].to_numpy(), return_index=True, return_inverse=True)
        sea_ids, sea_start, sea_at = np.unique(sea["track_id"].to_numpy(), return_index=True, return_inverse=True)
        ori_end = np.append(ori_start[1:], len(a))
        sea_end = np.append(sea_start[1:], len(b))
        square_a, square_b = (a * a).sum(1), (b * b).sum(1)
        # What rounding can add to a squared distance that comes from a product, amply.
        slack = 1e-12 * (square_a.max() + square_b.max())
        # A few tracks first, so that the others find a limit.
        few = min(len(sea_ids), 8 * k)
        sea_blocks = [(0, few)]
        if few < len(sea_ids):
            sea_blocks += [(few + s0, few + s1) for s0, s1 in _blocks(sea_start[few:], block_rows)]
        parts = []
        for o0, o1 in _blocks(ori_start, block_rows):
            rows = slice(ori_start[o0], ori_end[o1 - 1])
            limit = np.full(o1 - o0, np.inf)
            best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for s0, s1 in sea_blocks:
                cols = slice(sea_start[s0], sea_end[s1 - 1])
                about = square_a[rows, None] + square_b[None, cols] - 2 * (a[rows] @ b[cols].T)
                i, j = np.nonzero(about <= (limit**2 * (1 + 1e-12) + slack)[ori_at[rows] - o0, None])
                diff = a[rows][i] - b[cols][j]
                o, s = ori_at[rows][i], sea_at[cols][j]
                other = ori_ids[o] != sea_ids[s]
                o, s, d = (np.concatenate(c) for c in zip(
                    best, (o[other], s[other], np.sqrt(np.einsum("ij,ij->i", diff, diff))[other])))
                # The track distance is the smallest row distance.
                order = np.lexsort((d, s, o))
                o, s, d = o[order], s[order], d[order]
                first = np.append(True, (o[1:] != o[:-1]) | (s[1:] != s[:-1]))[:len(o)]
                o, s, d = o[first], s[first], d[first]
                order = np.lexsort((s, d, o))
                o, s, d = o[order], s[order], d[order]
                place = np.arange(len(o)) - np.searchsorted(o, o)
                limit[o[place == k - 1] - o0] = d[place == k - 1]
                best = o[place < k], s[place < k], d[place < k]
            o, s, d = best
            parts.append(pd.DataFrame({"ori_track_id": ori_ids[o], "sea_track_id": sea_ids[s], "norm": d}))
        return pd.concat(parts, ignore_index=True)

    return top_k


def nearest_tracks(rows: DataFrame, value_columns: list[str], tiles: int,
                   k: int = NEIGHBOURS, block_rows: int = 1024) -> DataFrame:
    """For each track: its ``k`` nearest other tracks (rank 1..k, ties by track id).

    The distance between two tracks is the smallest distance between their feature rows.
    Rows meet in the tile grid of :func:`tile_pairs`, but instead of materializing every
    pair, each tile pair is scored with numpy in blocks of whole tracks (at most
    ``block_rows`` squared distances in memory) and keeps only its ``k`` best candidates
    per track. A track's rows share one tile, so each candidate distance is final; the one
    shuffle by track then moves at most ``T * k`` rows per track to pick the overall ``k``.
    """
    base = rows.select("track_id", *[F.col(c).cast("double") for c in value_columns])
    ori = _tiled(base, tiles, "ori", prefix=False).groupBy("_row_tile", "_col_tile")
    sea = _tiled(base, tiles, "sea", prefix=False).groupBy("_row_tile", "_col_tile")
    fn = _nearest_in_tile_pair(value_columns, k, block_rows)
    candidates = ori.cogroup(sea).applyInPandas(
        lambda left, right: fn(left, right),
        "ori_track_id string, sea_track_id string, norm double")
    final = Window.partitionBy("ori_track_id").orderBy("norm", "sea_track_id")
    return (
        candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
        .select("ori_track_id", F.col("rank").cast("int"), "sea_track_id", "norm")
    )


def lsh_projections(rows: int) -> int:
    """Projections per LSH table for ``rows`` vectors: about log2(rows) / 2, at least 4.

    Bucket occupancy falls geometrically with each concatenated projection, so the count
    grows with the log of the data to keep the candidate pairs a shrinking share of all
    pairs as the catalog grows.
    """
    return max(4, math.ceil(math.log2(max(rows, 2)) / 2))


def lsh_tables(projections: int, recall: float, width: float) -> int:
    """Tables needed to find a pair at the radius with chance ``recall``, for buckets of
    ``width`` radii."""
    tail = math.erfc(width / math.sqrt(2))
    one = 1 - tail - 2 / (math.sqrt(2 * math.pi) * width) * (1 - math.exp(-width**2 / 2))
    return math.ceil(math.log(1 - recall) / math.log(1 - one**projections))


def approx_nearest_tracks(rows: DataFrame, value_columns: list[str], radius: float = 1.0,
                          recall: float = 0.98, projections: int | None = None,
                          seed: int = 42) -> DataFrame:
    """Pairs of different tracks within ``radius``, found by p-stable LSH (Datar et al.,
    "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", SoCG 2004).

    Each hash table concatenates ``projections`` random Gaussian projections quantized to
    four radii into one key; rows meet in an equi-join on it. Concatenation keeps buckets
    small. The number of tables follows from the projections so that a pair exactly at the
    radius is found with chance ``recall`` at any size of catalog, closer pairs more often.
    Pairs are verified with the exact distance. Columns: ori_track_id, sea_track_id, norm
    (the smallest distance of their rows), each pair in both directions.

    Near rows meet in most tables, and their number can grow with the square of the tracks. So each
    row brings its keys and its track's other rows along, and a pair is kept only where its nearest
    rows meet first. No pair is moved to find the others of its kind.
    """
    if projections is None:
        projections = lsh_projections(rows.count())
    width = 4.0
    tables = lsh_tables(projections, recall, width)
    base = rows.select("track_id", *[F.col(c).cast("double").alias(c) for c in value_columns])

    def buckets(batches):
        rng = np.random.default_rng(seed)
        turn = rng.standard_normal((len(value_columns), tables * projections))
        shift = rng.uniform(0, width * radius, tables * projections)
        mark = rng.integers(1, 2**62, projections) * 2 + 1
        table = rng.integers(1, 2**62, tables)
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in value_columns], 1)
            cells = np.floor((values @ turn + shift) / (width * radius)).astype(np.int64)
            # Half of each sum's bits are enough: rows that meet by chance are told apart by their distance.
            keys = ((cells.reshape(len(values), tables, projections) * mark).sum(2) + table) >> 32
            yield pa.RecordBatch.from_arrays(
                [batch.column("track_id"), pa.array(list(values), pa.list_(pa.float64())),
                 pa.array(list(keys.astype(np.int32)), pa.list_(pa.int32()))], ["track_id", "values", "keys"])

    hashed = base.mapInArrow(buckets, StructType([
        base.schema["track_id"], StructField("values", ArrayType(DoubleType())), StructField("keys", ArrayType(IntegerType()))]))
    whole = hashed.groupBy("track_id").agg(F.collect_list(F.struct("keys", "values")).alias("rows"))
    placed = whole.select("track_id", F.posexplode("rows").alias("at", "row"), F.when(F.size("rows") > 1, F.col("rows")).alias("rows")).select(
        "track_id", "at", "row.keys", *[F.col("row.values")[i].alias(c) for i, c in enumerate(value_columns)], "rows",
        F.explode(F.array_distinct("row.keys")).alias("_bucket"))
    left, right = (placed.select(*[F.col(c).alias(f"{side}_{c}") for c in placed.columns[:-1]], "_bucket") for side in ("ori", "sea"))
    norm = euclidean_distance([f"ori_{c}" for c in value_columns], [f"sea_{c}" for c in value_columns])
    found = left.join(right, "_bucket").where(F.col("ori_track_id") < F.col("sea_track_id")).withColumn("norm", norm).where(
        F.col("norm") <= radius)

    def distance(a: Column, b: Column) -> Column:
        return euclidean_distance(*([row["values"][i] for i in range(len(value_columns))] for row in (a, b)))

    ori, sea = (F.coalesce(f"{side}_rows", F.array(F.struct(
        F.col(f"{side}_keys").alias("keys"), F.array(*[f"{side}_{c}" for c in value_columns]).alias("values")))) for side in ("ori", "sea"))
    nearest = F.array_min(F.flatten(F.transform(ori, lambda a, i: F.transform(sea, lambda b, j: F.when(
        F.arrays_overlap(a["keys"], b["keys"]), F.struct(distance(a, b).alias("norm"), i.alias("ori_at"), j.alias("sea_at")))))))
    first = F.array_intersect("ori_keys", "sea_keys")[0] == F.col("_bucket")
    single = F.col("ori_rows").isNull() & F.col("sea_rows").isNull()
    ends = F.array(F.struct("ori_track_id", "sea_track_id"),
                   F.struct(F.col("sea_track_id").alias("ori_track_id"), F.col("ori_track_id").alias("sea_track_id")))
    # No filters: as part of the join's condition, they would slow down all its comparisons.
    kept = F.when(~first, None).when(single, ends).when((nearest["ori_at"] == F.col("ori_at")) & (nearest["sea_at"] == F.col("sea_at")), ends)
    return found.select(F.explode(kept).alias("p"), "norm").select("p.ori_track_id", "p.sea_track_id", "norm")
