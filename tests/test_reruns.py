"""Jobs run twice replace or resume what they stored, and layouts keep their promises."""

import glob
import gzip
import random

import pytest
from pyspark.sql import functions as F

from cadenza.functions import release_month
from cadenza.plans import jobs
from cadenza.operators.similarity import approx_nearest_tracks, ranked
from cadenza.schemas import RAW_TRACKS
from cadenza.sources import TableStore, read_csv


def test_pattern_job_reuses_its_baskets(spark, sf001, workdir):
    store = TableStore(spark, workdir)
    for _ in range(2):
        jobs.playlist_patterns_job(spark, sf001, store, show=0)
    assert len(glob.glob(f"{workdir}/_baskets/*/attempt-*")) == 1


def test_each_id_is_in_one_file(spark, workdir):
    rows = spark.range(3000).select((F.col("id") % 100).cast("string").alias("id"),
                                    (F.col("id") / 100).cast("int").alias("popularity"))
    store = TableStore(spark, workdir)
    store.write_clustered(rows, "t", [("id", 1), ("popularity", -1)])
    files = store.read("t").select("id", F.input_file_name().alias("file")).groupBy("id").agg(
        F.countDistinct("file").alias("files"))
    assert files.agg(F.max("files")).first()[0] == 1


def test_release_month_of_extreme_dates(spark):
    dates = [-2**63, 2**63 - 1, -1, 0, None, 951_782_400_000]
    rows = spark.createDataFrame([(d,) for d in dates], "ms bigint").select(release_month("ms").alias("m"))
    assert [r.m for r in rows.collect()] == [None, None, 196912, 197001, None, 200002]


def test_csv_files_are_bound_by_their_own_headers(spark, workdir):
    # Made-up exports of one table with two column orders.
    names = RAW_TRACKS.fieldNames()
    for i, order in enumerate((names, names[::-1])):
        with open(f"{workdir}/part-{i}.csv", "w") as f:
            f.write(",".join(order) + "\n" + ",".join("7" if n == "popularity" else f'"{n}, {i}"' for n in order) + "\n")
    got = read_csv(spark, workdir, RAW_TRACKS, as_text=True).orderBy("id").collect()
    assert [(r["id"], r["name"], r["popularity"]) for r in got] == [("id, 0", "name, 0", "7"), ("id, 1", "name, 1", "7")]


def test_binding_a_csv_file_reads_only_its_header(spark, workdir):
    # A made-up export that breaks off: whoever reads it to the end fails.
    rng = random.Random(1)
    names = RAW_TRACKS.fieldNames()
    rows = "".join(",".join(str(rng.random()) for _ in names) + "\n" for _ in range(20_000))
    packed = gzip.compress((",".join(names) + "\n" + rows).encode())
    with open(f"{workdir}/tracks.csv.gz", "wb") as f:
        f.write(packed[:len(packed) // 2])
    table = read_csv(spark, workdir, RAW_TRACKS, as_text=True)
    with pytest.raises(Exception):
        table.write.format("noop").mode("overwrite").save()


def test_one_month_of_the_chart_history_is_rerun_alone(spark, sf001, workdir):
    first = sorted(map(str, jobs.chart_history(spark, sf001, workdir).collect()))
    files = {month: sorted(glob.glob(f"{workdir}/{month}/*/*.parquet")) for month in ("last_month", "this_month")}
    again = sorted(map(str, jobs.chart_history(spark, sf001, workdir, compute=["this_month"]).collect()))
    assert again == first
    assert sorted(glob.glob(f"{workdir}/last_month/*/*.parquet")) == files["last_month"]
    assert not set(glob.glob(f"{workdir}/this_month/*/*.parquet")) & set(files["this_month"])
    with pytest.raises(ValueError):
        jobs.chart_history(spark, sf001, workdir, compute=["next_month"])


def test_ranks_follow_the_order(spark):
    rows = spark.range(1000).select(F.xxhash64("id").alias("x"))
    got = ranked(rows, [F.col("x")], "place").orderBy("x").collect()
    assert [r.place for r in got] == list(range(1000))


@pytest.mark.parametrize("projections", [6, 10, 16])
def test_recall_does_not_depend_on_projections(spark, projections):
    # 300 pairs exactly at the radius, far from each other.
    import numpy as np

    rng = np.random.default_rng(1)
    at, step = rng.standard_normal((2, 300, 8))
    step /= np.linalg.norm(step, axis=1, keepdims=True) * 1.0000001
    data = [(f"{side}{i}", *map(float, at[i] * 1000 + side * step[i])) for i in range(300) for side in (0, 1)]
    names = [f"v{i}" for i in range(8)]
    rows = spark.createDataFrame(data, ["track_id", *names])
    assert approx_nearest_tracks(rows, names, projections=projections).count() >= 0.95 * 600
