"""Properties of the learned similarity stages, where no SQL states the result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import similarity as sim
from cadenza.plans import similarity as plans


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return plans.SimilarityInputs(spark, f"{data_dir}/sf0.01")


def test_assembled_vector_order(inputs):
    rows = inputs.assembled.select("genre", "features", *sim.RAW_VALUE_COLUMNS, "artist_idIndex").collect()
    per_genre = {}
    for r in rows:
        v = r.features.toArray()
        assert len(v) == 16
        assert v[0] == r.artist_idIndex
        assert list(v[2:]) == [float(r[c]) for c in sim.RAW_VALUE_COLUMNS]
        per_genre.setdefault(r.genre, set()).add(v[1])
    assert all(len(values) == 1 for values in per_genre.values())


def test_embedding_is_mean_of_word_values_whatever_the_partitions(inputs):
    tokens = sim.genre_tokens(inputs.complete_features)
    words = {r.word: r.value for r in sim.word_values(tokens.groupBy("tokens").count()).collect()}
    first = {(r.artist_id, r.track_id): r.genreVec[0] for r in sim.embed_genres(tokens).collect()}
    again = {(r.artist_id, r.track_id): r.genreVec[0] for r in sim.embed_genres(tokens.repartition(13)).collect()}
    assert first == again and len(set(words.values())) > 1
    for r in tokens.collect():
        want = float(np.mean([words[t] for t in r.tokens])) if r.tokens else 0.0
        assert first[(r.artist_id, r.track_id)] == pytest.approx(want, abs=1e-6)


def test_words_that_occur_together_get_near_values(spark):
    lists = [(["a", "b", "c"], 5), (["b", "c", "a"], 5), (["x", "y", "z"], 5), (["z", "x"], 5), (["c", "x"], 1), ([], 3)]
    value = {r.word: r.value for r in sim.word_values(spark.createDataFrame(lists, "tokens array<string>, count long"), steps=20).collect()}
    near = max(abs(value["a"] - value["b"]), abs(value["y"] - value["z"]))
    assert abs(value["a"] - value["y"]) > 3 * near
    empty = spark.createDataFrame([], "tokens array<string>, count long")
    assert sim.word_values(empty).count() == 0


def test_scaled_distances_match_numpy(inputs):
    # (artist_id, track_id) is not unique, so rows are compared by position in one collect.
    rows = sim.scale_features(inputs.reduced).select("features", "scaledFeatures").collect()
    x = np.array([r.features.toArray() for r in rows])
    mine = np.array([r.scaledFeatures.toArray() for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    proj = x @ vecs[:, np.argsort(vals)[::-1][:8]]
    scaled = proj / proj.std(axis=0, ddof=1)
    d_ref = np.linalg.norm(scaled[:, None, :] - scaled[None, :, :], axis=2)
    d_ours = np.linalg.norm(mine[:, None, :] - mine[None, :, :], axis=2)
    assert np.allclose(d_ref, d_ours, rtol=1e-6, atol=1e-6)
    # Mean squared distance over all pairs of distinct rows is 2k for unit-variance
    # coordinates.
    n = len(mine)
    assert (d_ours ** 2).sum() / (n * (n - 1)) == pytest.approx(16.0, rel=1e-9)


def test_no_rows_give_no_vectors_and_one_row_is_too_few(inputs):
    rows = inputs.assembled
    scaled = sim.scale_features(sim.reduce_features(rows.where("false")))
    assert scaled.count() == 0 and {"pcaFeatures", "scaledFeatures"} <= set(scaled.columns)
    with pytest.raises(ValueError, match="at least two"):
        sim.reduce_features(rows.limit(1))


def test_pairs_are_symmetric_without_self_pairs(spark, inputs):
    rows = inputs.scaled_columns
    pairs = sim.pair_distances(rows, plans.SCALED, tiles=3)
    tracks = [r.track_id for r in rows.select("track_id").collect()]
    from collections import Counter

    per_track = Counter(tracks)
    n = len(tracks)
    assert pairs.count() == n * n - sum(c * c for c in per_track.values())
    assert pairs.where(F.col("ori_track_id") == F.col("sea_track_id")).count() == 0
    a = pairs.select("ori_track_id", "ori_artist_id", "sea_track_id", "sea_artist_id", "norm")
    b = pairs.select(F.col("sea_track_id").alias("ori_track_id"), F.col("sea_artist_id").alias("ori_artist_id"),
                     F.col("ori_track_id").alias("sea_track_id"), F.col("ori_artist_id").alias("sea_artist_id"), "norm")
    assert a.exceptAll(b).count() == 0
    # The tile count does not change the result.
    assert pairs.exceptAll(sim.pair_distances(rows, plans.SCALED, tiles=1)).count() == 0


def test_rows_are_copied_to_few_tiles():
    # Each row goes to every tile of the other side.
    assert sim.tile_count(400_000, 12) <= 25 and sim.tile_count(400_000, 12, sim.ROWS_PER_SEARCHED_TILE) <= 7
    assert sim.tile_count(3_000, 12) == 7


def test_near_pairs_come_once_and_are_not_moved(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((150, 3)) * 0.4
    # Two rows for each third track, one of them twice.
    rows = [(f"t{i}", *map(float, p)) for i, p in enumerate(points)] + [(f"t{i}", *map(float, points[i] + (i % 2))) for i in range(0, 150, 3)]
    found = sim.approx_nearest_tracks(spark.createDataFrame(rows, "track_id string, x double, y double, z double"), ["x", "y", "z"], recall=0.9999)
    best = {}
    for a, *u in rows:
        for b, *v in rows:
            norm = float(np.linalg.norm(np.subtract(u, v)))
            if a != b and norm <= 1:
                best[a, b] = min(norm, best.get((a, b), 2))
    got = [(r.ori_track_id, r.sea_track_id, r.norm) for r in found.collect()]
    assert len({g[:2] for g in got}) == len(got) >= 0.999 * len(best)
    assert all(norm == pytest.approx(best[a, b]) for a, b, norm in got)
    # Pairs come out of the join; nothing after it groups them.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]


def test_nearest_tracks_match_all_pairs(spark, inputs):
    from pyspark.sql import Window

    rows = inputs.scaled_columns
    got = {(r.ori_track_id, r.rank): (r.sea_track_id, r.norm)
           for r in sim.nearest_tracks(rows, plans.SCALED, tiles=3).collect()}
    # Tiny blocks exercise the running top-k across many blocks of whole tracks.
    blocked = {(r.ori_track_id, r.rank): (r.sea_track_id, r.norm)
               for r in sim.nearest_tracks(rows, plans.SCALED, tiles=2, block_rows=7).collect()}
    assert blocked.keys() == got.keys()
    assert all(blocked[x][0] == got[x][0] and blocked[x][1] == pytest.approx(got[x][1], abs=1e-12)
               for x in got)
    best = sim.pair_distances(rows, plans.SCALED, tiles=1).groupBy("ori_track_id", "sea_track_id").agg(
        F.min("norm").alias("norm"))
    w = Window.partitionBy("ori_track_id").orderBy("norm", "sea_track_id")
    want = {(r.ori_track_id, r.rank): (r.sea_track_id, r.norm)
            for r in best.withColumn("rank", F.row_number().over(w)).where("rank <= 10").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], abs=1e-9)


def test_approx_neighbours_are_within_radius_with_high_recall(spark, inputs):
    rows = inputs.scaled_columns
    radius = 1.5
    approx = {(r.ori_track_id, r.sea_track_id): r.norm
              for r in sim.approx_nearest_tracks(rows, plans.SCALED, radius=radius).collect()}
    exact = {(r.ori_track_id, r.sea_track_id) for r in
             sim.pair_distances(rows, plans.SCALED, tiles=1).where(F.col("norm") <= radius)
             .select("ori_track_id", "sea_track_id").distinct().collect()}
    assert set(approx) <= exact
    assert all(v <= radius for v in approx.values())
    assert len(approx) >= 0.8 * len(exact)


def test_only_the_pair_grid_joins_without_keys(spark, inputs):
    plan = sim.pair_distances(inputs.scaled_columns, plans.SCALED, tiles=2)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "PythonUDF" not in plan


def test_fitted_vectors_are_never_shared_across_catalogs(spark, data_dir, inputs):
    small = plans.SimilarityInputs(spark, f"{data_dir}/sf0.001")
    assert inputs.scaled_columns.count() == inputs.complete_features.count()
    assert small.scaled_columns.count() == small.complete_features.count()
    assert small.scaled_columns.count() != inputs.scaled_columns.count()
