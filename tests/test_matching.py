"""Copied playlists and song versions against brute force on made-up rows."""

import random

from cadenza.operators.matching import _possible_pairs, copied_playlists, song_versions

BASKETS = "user_id string, playlistname string, items array<string>"
CREDITS = "artist_id string, track_id string, track_name string"


def test_copied_playlists(spark):
    rng = random.Random(4)
    lists = [rng.sample(range(300), rng.choice([3, 5, 6, 10, 25, 60])) for _ in range(60)]
    for own in lists[:40]:  # copies with up to a quarter of the tracks exchanged
        for _ in range(3):
            kept = rng.sample(own, len(own) - rng.randint(0, len(own) // 4))
            lists.append(kept + rng.sample(range(300, 400), rng.randint(0, len(own) // 8)))
    lists += [next(x for x in lists if len(x) == 10)] * 30 + [[*range(4), 400], [*range(4)] + [401, 402], [*range(5)], [*range(4)]]
    rows = [(f"u{i % 37}", f"p{i}", [f"t{x}" for x in items]) for i, items in enumerate(lists)]
    big = sorted((u, p, set(items)) for u, p, items in rows if len(items) >= 5)
    want = {(*a[:2], *b[:2], len(a[2] & b[2]), len(a[2] & b[2]) / len(a[2] | b[2]))
            for i, a in enumerate(big) for b in big[i + 1:] if 5 * len(a[2] & b[2]) >= 4 * len(a[2] | b[2])}
    got = copied_playlists(spark.createDataFrame(rows, BASKETS).repartition(5)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 500
    assert any(r.similarity == 0.8 for r in got)
    assert copied_playlists(spark.createDataFrame([], BASKETS)).count() == 0


def test_playlists_of_the_same_hits_are_told_apart_before_their_items_meet(spark):
    rng = random.Random(5)
    sets = [(i, [f"t{x}" for x in rng.sample(range(40), 6)]) for i in range(400)]
    sets += [(400 + i, [*items, "new"]) for i, items in sets[:20]]
    found = {tuple(r) for r in _possible_pairs(spark.createDataFrame(sets, "set long, items array<string>"), 80).collect()}
    assert {(i, 400 + i) for i in range(20)} <= found and len(found) < 60


def test_song_versions(spark):
    # One title handed on from artist to artist makes a long chain.
    chain = [(f"a{i + k}", f"t{(i * 7) % 40:02}", "Long Way" + (" - Live" if k else " (Remix) - 2")) for i in range(40) for k in (0, 1)]
    rows = chain + [("x", "u1", "Song - A (b)"), ("x", "u2", "SONG "), ("x", "u2", "SONG "), ("y", "u3", "song"), ("x", "u4", "Song-A"),
                    ("x", "u5", None), ("x", "u6", " (Intro)"), ("x", "u7", "  "), ("x", "u8", "Song (c - d)")]
    got = {r.track_id: (r.song_id, r.versions) for r in song_versions(spark.createDataFrame(rows, CREDITS).repartition(4)).collect()}
    assert got == {f"t{i:02}": ("t00", 40) for i in range(40)} | {
        "u1": ("u1", 3), "u2": ("u1", 3), "u8": ("u1", 3), "u3": ("u3", 1), "u4": ("u4", 1)}
    assert song_versions(spark.createDataFrame([], CREDITS)).count() == 0
