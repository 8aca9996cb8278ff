"""Misspelt names against a comparison with all names."""

import random

from cadenza.operators.spelling import near_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mistyped(rng: random.Random, text: str, errors: int) -> str:
    for _ in range(errors):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "😀"]) + text[at + rng.randrange(2):]
    return text


def test_names_within_two_errors(spark):
    rng = random.Random(3)  # made-up names of few letters, so that many are near
    name = lambda: "".join(rng.choice("abé 😀") for _ in range(rng.randrange(9)))
    catalog = [(name(), name()) for _ in range(150)] + [("A Song", "Band"), (None, "x"), ("x", None)]
    entries = [(mistyped(rng, t, rng.randrange(3)), mistyped(rng, a, rng.randrange(2))) for t, a in catalog[:150] for _ in range(2)]
    entries += [("a song ", " BAND"), ("A Song", "Band"), (None, "x"), ("a sonhg", "bnd"), ("a sonhg", "bnd")]
    want, plain = set(), lambda s: s.lower().strip(" ")
    known = {c for c in catalog if None not in c}
    for t, a in {e for e in entries if None not in e} - known:
        for track, artist in known:
            d = distance(plain(t), plain(track)) + distance(plain(a), plain(artist))
            if d <= 2:
                want.add((t, a, track, artist, d))
    got = near_names(spark.createDataFrame(entries, "trackname string, artistname string"),
                     spark.createDataFrame(catalog, "track_name string, artist_name string")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 400
    assert ("a song ", " BAND", "A Song", "Band", 0) in want and ("a sonhg", "bnd", "A Song", "Band", 2) in want
