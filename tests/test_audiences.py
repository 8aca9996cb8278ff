"""Who listens to a track, and whom artists share."""

import random
from collections import Counter

from cadenza.operators.listening import track_audience


def test_track_audience(spark):
    rng = random.Random(4)
    events = [(f"u{rng.randrange(9)}", f"t{rng.randrange(4)}", rng.choice(["play", "skip"]), i) for i in range(400)]
    plays = Counter((t, u) for u, t, action, _ in events if action == "play")
    want = {(t, i + 1, u, -n) for t in {t for t, _ in plays}
            for i, (n, u) in enumerate(sorted((-n, u) for (own, u), n in plays.items() if own == t)[:3])}
    got = track_audience(spark.createDataFrame(events, "user_id string, track_id string, action string, time bigint"), 3)
    assert set(map(tuple, got.collect())) == want
