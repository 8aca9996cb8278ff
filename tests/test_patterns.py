"""Pattern mining against a brute-force level-wise count over the same baskets."""

import math
from itertools import combinations

import pytest

from cadenza.operators import patterns


def brute_force(baskets, min_support):
    need = math.ceil(min_support * len(baskets))
    sets = [frozenset(b) for b in baskets]
    level = {frozenset([i]) for b in sets for i in b}
    frequent = {}
    while level:
        counts = {c: sum(1 for b in sets if c <= b) for c in level}
        kept = {c: n for c, n in counts.items() if n >= need}
        frequent.update(kept)
        keys = list(kept)
        level = {a | b for a, b in combinations(keys, 2) if len(a | b) == len(a) + 1}
        level = {c for c in level if all(frozenset(s) in kept for s in combinations(c, len(c) - 1))}
    return frequent


def brute_rules(frequent, n, min_confidence):
    rules = {}
    for itemset, freq in frequent.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            x = itemset - {y}
            conf = freq / frequent[x]
            if conf >= min_confidence:
                rules[(tuple(sorted(x)), (y,))] = (conf, conf / (frequent[frozenset([y])] / n), freq / n)
    return rules


def test_small_baskets(spark):
    baskets = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["a", "b"], ["a", "c"], ["d"]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    model = patterns.fit_patterns(df, 0.4, 0.8)
    items = {tuple(r.items): r.freq for r in patterns.frequent_itemsets(model).collect()}
    assert items == {("a",): 5, ("b",): 4, ("c",): 3, ("a", "b"): 4, ("a", "c"): 3}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): round(r.confidence, 12)
             for r in patterns.association_rules(model).collect()}
    assert rules == {(("b",), ("a",)): 1.0, (("c",), ("a",)): 1.0, (("a",), ("b",)): 0.8}
