"""Approximate genre quantiles stay within the allowed rank error of the exact ones."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadenza.plans import charts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_actual_values_near_the_exact_rank(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    values = defaultdict(list)
    for r in charts.artist_genre_rows(spark, root).where(F.col("popularity") > 10).collect():
        values[r.genre].append(r.popularity)
    got = {r.genre: r for r in charts.genre_popularity_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[genre]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            rank = math.ceil(q * n)
            allowed = vals[max(0, rank - 1 - slack):min(n, rank + slack)]
            assert value in allowed, (genre, q, value)
