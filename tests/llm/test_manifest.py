"""The Merkle manifest against trees built level by level."""

import hashlib

import numpy as np
import pytest
from corpus_rows import documents, no_documents, texts
from pyspark.sql import functions as F

from cadenza.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in tree[:-1]:
        run = i // 16 * 16
        out.append((level[run:i], level[i + 1:run + 16]))
        i //= 16
    return out


def test_addresses_keep_subtrees_together():
    for height in (1, 2, 3, 4):
        places = [manifest.address(d, np.arange(16**d), height) for d in range(height)]
        assert sorted(np.concatenate(places)) == list(range(manifest.nodes_in(height))) and places[0][0] == 0
    # The lower half of four levels: each node of the third level stands before its 16 children.
    assert places[3].reshape(-1, 16).tolist() == [[p + 1 + i for i in range(16)] for p in places[2]]


def expected(rows):
    """doc_id -> leaf, subroot, root, digest of siblings; rows are (source, doc_id, leaf)."""
    by_source = {}
    for source, i, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        by_source.setdefault(source, []).append((i, leaf))
    trees = [levels([leaf for _, leaf in own]) for own in by_source.values()]
    top = levels([tree[-1][0] for tree in trees])
    return {i: (leaf, tree[-1][0], top[-1][0], digest(*[x for pair in siblings(tree, at) + siblings(top, k) for side in pair for x in side]))
            for k, (tree, own) in enumerate(zip(trees, by_source.values())) for at, (i, leaf) in enumerate(own)}


@pytest.mark.parametrize("sizes", [[1], [16, 17, 1], [4097, 3], [1] * 20])
def test_every_row_is_proved(spark, sizes):
    rows = [(None if k == 1 else f"s{k}", 1000 * i + k, digest(str(i), str(k))) for k, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, hex string").repartition(3)
    other = F.when(F.col("doc_id") % 1000 == 0, F.unhex(F.lit("00" * 32))).otherwise(F.unhex("hex"))
    built = manifest.build_manifest(table.select("source", "doc_id", F.unhex("hex").alias("leaf"), other.alias("found")))
    want = expected(rows)
    got = manifest.check_rows(built).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want and len(got) == len(rows)
    assert all(r.verified == (r.doc_id % 1000 != 0) == (r.folded_root == r.root) for r in got)
    assert all(r.verified for r in manifest.check_rows(built, "leaf").collect())


def test_odd_documents(documents, no_documents, texts):
    named = lambda table: table.select("doc_id", "source", manifest.row_digest("doc_id", "source", "text").alias("leaf"))
    got = {r.doc_id: r for r in manifest.check_rows(manifest.build_manifest(named(documents)), "leaf").collect()}
    for i, text in enumerate(texts):
        values = [str(i), None if i % 7 == 0 else f"s{i % 3}", text]
        assert got[i].leaf == digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values]) and got[i].verified
    doubled = named(documents).union(named(documents))  # equal rows are a leaf each
    assert manifest.check_rows(manifest.build_manifest(doubled), "leaf").where("verified").count() == 2 * len(texts)
    assert manifest.check_rows(manifest.build_manifest(named(no_documents)), "leaf").count() == 0
