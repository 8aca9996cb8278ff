"""Sittings and as-of albums against plain versions, and sittings from a log that grows."""

import random
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

from cadenza.operators import listening

EVENT = "user_id string, track_id string, action string, time bigint"


def moment(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def sittings(events) -> set[tuple]:
    by_user, out = defaultdict(list), set()
    for user, track, _, at in sorted(set(events), key=lambda e: e[3]):
        own = by_user[user]
        if not own or at - own[-1][-1][0] >= 1_800_000:
            own.append([])
        own[-1].append((at, track))
    for user, own in by_user.items():
        out |= {(user, moment(s[0][0]), moment(s[-1][0]), len(s), len({t for _, t in s})) for s in own}
    return out


def test_sessions_match_a_plain_walk(spark):
    rng = random.Random(1)
    events = [(f"u{rng.randrange(4)}", f"t{rng.randrange(5)}", "play", rng.randrange(4 * 86_400_000)) for _ in range(600)]
    events += [("night", f"t{i % 7}", "skip", i * 1_700_000) for i in range(300)]  # one sitting over six days
    events += [("edge", "t", "play", at) for at in (0, 1_800_000, 3_599_999, 86_400_000 - 1, 86_400_000)] + [("edge", "u", "play", 0)]
    got = listening.sessions(spark.createDataFrame(events, EVENT).distinct())
    assert {tuple(r) for r in got.collect()} == sittings(events)
    assert listening.sessions(got.sparkSession.createDataFrame([], EVENT)).count() == 0


def test_newest_albums_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(listening, "PLAYS", 10)  # so that artists have several lists
    rng = random.Random(2)
    events = [(f"u{rng.randrange(9)}", f"t{rng.randrange(6)}", rng.choice(["play", "play", "skip"]), rng.randrange(40)) for _ in range(400)]
    artists = [("t0", "a0"), ("t0", "a1"), ("t0", "a1"), ("t1", "a1"), ("t2", "a2"), ("t3", "a3"), ("t4", "a0")]
    albums = [(f"al{i:02}", None if i == 5 else rng.randrange(-5, 60)) for i in range(20)] + [("al03", 20), ("al04", 20)] * 2
    credits = [(f"al{i:02}", f"a{i % 3}") for i in range(20)] + [("al03", "a1"), ("al04", "a1"), ("gone", "a1")]
    want = set()
    for user, track, action, at in events:
        for own, artist in artists:
            if own == track and action == "play":
                out = [(-d, a) for a, d in albums if d is not None and d <= at and (a, artist) in credits]
                d, a = min(out) if out else (None, None)
                want.add((user, track, moment(at), artist, a, d if d is None else -d))
    got = listening.newest_albums(
        spark.createDataFrame(events, EVENT), spark.createDataFrame(artists, "track_id string, artist_id string"),
        spark.createDataFrame(credits, "album_id string, artist_id string"), spark.createDataFrame(albums, "id string, release_date bigint")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
