"""Tastes learned from playlists."""

from collections import defaultdict

import numpy as np
from cadenza.plans import jobs
from cadenza.sources import TableStore


def test_recommendations_beat_the_most_common_tracks(spark, sf01, workdir):
    store = TableStore(spark, workdir)
    rows = jobs.user_taste_recommendations(spark, sf01, store).collect()
    shares = {r.method: r.share for r in store.read("TasteHitShares").collect()}
    assert shares["tastes"] > 1.5 * shares["most common"] > 0
    has = {(r.user_id, r.track_id) for r in store.read("TastePairs").collect()}
    own = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        own[r.user_id].append(r)
    assert set(own) == {u for u, _ in has}
    for user, offers in own.items():
        assert [r.rank for r in offers] == list(range(1, 11)) and len({r.track_id for r in offers}) == 10
        assert all((user, r.track_id) not in has for r in offers) and all(a.score >= b.score for a, b in zip(offers, offers[1:]))
