"""Fast similarity sketching: one-permutation-like MinHash in which every place fills.

Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017): elements are thrown
into ``t`` bins in rounds, each round with new hashes and with values above all earlier
rounds; from round ``t`` on, a round aims at one bin. A set is done once all its bins hold a
value, which takes O(log t) rounds for large sets and at most ``2 t`` for any. Two sketches
agree in a place with the probability of the sets' Jaccard similarity, with the
concentration of ``t`` independent draws.
"""

from __future__ import annotations

import numpy as np

from cadenza.llm.text import mix, seeds

_EMPTY = np.uint64(2**64 - 1)


def sketch(values: np.ndarray, offsets: np.ndarray, t: int) -> np.ndarray:
    """The ``t`` sketch values of each set; ``offsets`` bound the sets in ``values``.

    An empty set keeps the highest value in all places.
    """
    n = len(offsets) - 1
    out = np.full(n * t, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    keys = seeds(2 * t, 37)
    for turn in range(2 * t):
        if not len(values):
            break
        hashed = mix(values ^ keys[turn])
        places = (hashed % np.uint64(t)).astype(np.int64) if turn < t else turn - t
        ranked = (np.uint64(turn) << np.uint64(52)) | (mix(hashed) >> np.uint64(12))
        np.minimum.at(out, owner * t + places, ranked)
        if turn < t:
            full = (out.reshape(n, t) != _EMPTY).all(axis=1)
            left = ~full[owner]
            values, owner = values[left], owner[left]
    return out.reshape(n, t)


def bands(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` neighbouring places, distinct across bands."""
    n, t = sketches.shape
    count = t // rows
    cut = sketches[:, : count * rows].reshape(n, count, rows)
    with np.errstate(over="ignore"):
        return mix((cut * seeds(rows, 41)).sum(axis=2, dtype=np.uint64) + seeds(count, 43))
