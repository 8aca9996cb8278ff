"""A dataset's Merkle manifest: one digest for all rows, and proof of each.

Each source has a tree of its own with 16 children to a node; the sources' roots are the leaves of a
last tree. Trees are kept as blocks of up to 4,096 neighbouring nodes and the three levels above
them; the roots of a tree's blocks are the nodes of its next blocks. Within a block, nodes lie in
van Emde Boas order: the levels are halved again and again, each subtree in one piece, so that a
way from the bottom to the top touches few of them, whatever a cache or disk reads at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.scratch import saved
from cadenza.operators.similarity import ranked

FAN, HEIGHT = 16, 3
BLOCK = FAN**HEIGHT
DIGEST = 32
_TOP = -1  # the tree over the sources' roots
_PATH = "path array<binary>, subroot binary, root binary"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    text = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256))


def nodes_in(levels: int) -> int:
    """Nodes of a complete tree."""
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where a complete tree of ``levels`` levels keeps the nodes ``index`` of the level ``depth`` (0: the root)."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    below = FAN ** (depth - top)
    return nodes_in(top) + index // below * nodes_in(levels - top) + address(depth - top, index % below, levels - top)


class Block:
    """Some neighbouring nodes of a tree and the levels above them, as stored."""

    def __init__(self, count: int, size: int, nodes: bytes | None = None):
        """``count`` nodes at the bottom, of ``size`` in the whole tree."""
        height = 0
        while height < HEIGHT and FAN**height < size:
            height += 1
        self.levels = height + 1
        self.counts = [-(-count // FAN ** (height - d)) for d in range(self.levels)]
        self.nodes = (np.zeros((nodes_in(self.levels), DIGEST), np.uint8) if nodes is None
                      else np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST))

    def _at(self, depth: int) -> np.ndarray:
        return address(depth, np.arange(self.counts[depth]), self.levels)

    def fill(self, digests: bytes) -> Block:
        """Set the bottom nodes and compute those above."""
        self.nodes[self._at(self.levels - 1)] = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST)
        for depth in range(self.levels - 1, 0, -1):
            text, run = self.nodes[self._at(depth)].tobytes().hex().encode(), 2 * DIGEST * FAN
            above = b"".join(sha256(text[i:i + run]).digest() for i in range(0, len(text), run))
            self.nodes[self._at(depth - 1)] = np.frombuffer(above, np.uint8).reshape(-1, DIGEST)
        return self

    def paths(self) -> Iterator[list[bytes]]:
        """For each bottom node, the siblings before and after it and each node above it, from the bottom up."""
        levels = [self.nodes[self._at(d)].tobytes() for d in range(self.levels - 1, 0, -1)]
        for i in range(self.counts[-1]):
            path = []
            for level in levels:
                run = i // FAN * FAN
                path += [level[DIGEST * run:DIGEST * i], level[DIGEST * (i + 1):DIGEST * (run + FAN)]]
                i //= FAN
            yield path


def fold(digest: bytes, path: list[bytes]) -> bytes:
    """The root that a node and its siblings give."""
    text = digest.hex()
    for before, after in zip(path[::2], path[1::2]):
        text = sha256((before.hex() + text + after.hex()).encode()).hexdigest()
    return bytes.fromhex(text)


def _grow(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("at")
    size, first = rows["size"][0], rows.slice(0, 1)
    block = Block(len(rows), size.as_py()).fill(b"".join(rows["digest"].to_pylist()))
    return pa.table({"tree": first["tree"], "block": first["block"], "size": first["size"], "count": [len(rows)],
                     "nodes": pa.array([block.nodes.tobytes()], pa.binary())})


def _storeys(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of some trees, from the bottom up. ``nodes`` has tree, at, size (of the tree) and digest."""
    out = []
    while True:
        blocks = saved(nodes.select("tree", F.floor(F.col("at") / BLOCK).alias("block"), "at", "size", "digest").groupBy(
            "tree", "block").applyInArrow(_grow, "tree long, block long, size long, count long, nodes binary"), "manifest")
        out.append(blocks)
        nodes = blocks.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), _root().alias("digest"))
        if nodes.isEmpty():
            return out


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST)  # every block begins with its root


@dataclass
class Manifest:
    """``leaves``: the rows with tree, at and block; ``storeys`` and ``top``: the blocks of the sources'
    trees and of the tree over them, from the bottom up; ``roots``: tree, at (in the last tree) and digest."""

    leaves: DataFrame
    storeys: list[DataFrame]
    roots: DataFrame
    top: list[DataFrame]


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows``, which have doc_id, source and leaf (a digest); other columns stay.

    A source's leaves are in the order of doc_id, then leaf, nulls first; sources in the order of
    their bytes, a null one first. Equal rows are a leaf each. No task sees more than a block, however large a source.
    """
    placed = ranked(saved(rows, "manifest"), [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")], "_place")
    # A tree is named by the place of its first leaf.
    trees = saved(placed.groupBy(F.col("source").alias("_source")).agg(
        F.min("_place").cast("long").alias("tree"), F.count("*").alias("size")), "manifest")
    leaves = placed.join(trees, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "at", F.col("_place").cast("long") - F.col("tree")).withColumn("block", F.floor(F.col("at") / BLOCK)).drop("_source", "_place")
    storeys = _storeys(leaves.select("tree", "at", "size", F.col("leaf").alias("digest")))
    roots = None
    for blocks in storeys:
        own = blocks.where(F.col("size") <= BLOCK).select("tree", _root().alias("digest"))
        roots = own if roots is None else roots.union(own)
    roots = ranked(roots, [F.col("tree")], "_place").select("tree", F.col("_place").cast("long").alias("at"), "digest")
    top = _storeys(roots.select(F.lit(_TOP).cast("long").alias("tree"), "at", F.lit(trees.count()).cast("long").alias("size"), "digest"))
    return Manifest(leaves, storeys, roots, top)


def _expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            paths = [own + row["path"] for own in Block(row["count"], row["size"], row["nodes"]).paths()]
            n, at = len(paths), row["block"] * BLOCK
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * n, pa.int64()), pa.array(range(at, at + n), pa.int64()), pa.array(paths, pa.list_(pa.binary())),
                 pa.array([row["subroot"]] * n, pa.binary()), pa.array([row["root"]] * n, pa.binary())],
                ["tree", "block", "path", "subroot", "root"])


def _with_paths(storeys: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The lowest blocks, each with the siblings of its root up to the last root.

    ``trees`` has the path, subroot and root of each tree. A tree ends in the storey where one
    block holds all of it; the blocks below get their paths from the blocks above them.
    """
    above = None
    for blocks in reversed(storeys):
        found = blocks.where(F.col("size") <= BLOCK).join(trees, "tree")
        if above is not None:
            higher = above.mapInArrow(_expanded, f"tree long, block long, {_PATH}")
            found = found.unionByName(blocks.where(F.col("size") > BLOCK).join(higher, ["tree", "block"]))
        above = found
    return above


def _proved(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("at")
    row = blocks.to_pylist()[0]
    proofs, folded = [], []
    for found, own in zip(leaves["found"].to_pylist(), Block(row["count"], row["size"], row["nodes"]).paths()):
        path = own + row["path"]
        proofs.append(sha256(b"".join(path).hex().encode()).digest())
        folded.append(fold(found, path))
    n = len(leaves)
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": pa.array([row["subroot"]] * n, pa.binary()),
                     "root": pa.array([row["root"]] * n, pa.binary()), "proof": pa.array(proofs, pa.binary()),
                     "folded": pa.array(folded, pa.binary())})


def check_rows(manifest: Manifest, found: str = "found") -> DataFrame:
    """Whether each row is still the one that the manifest was built from.

    The column ``found`` of the manifest's leaves has the digest of each row as it is now. Returns doc_id,
    leaf, subroot (of its source), root, proof_sha256 (of its siblings on the way to the root, left to
    right), folded_root (what ``found`` and those siblings give) and verified: whether that is the root.
    """
    start = manifest.top[-1].select("tree", F.array().cast("array<binary>").alias("path"), _root().alias("subroot"), _root().alias("root"))
    ends = _with_paths(manifest.top, start).mapInArrow(_expanded, f"tree long, block long, {_PATH}")
    trees = saved(ends.select(F.col("block").alias("at"), "path", "root").join(manifest.roots, "at").select(
        "tree", "path", F.col("digest").alias("subroot"), "root"), "manifest")
    blocks = _with_paths(manifest.storeys, trees)
    rows = manifest.leaves.select("tree", "block", "at", "doc_id", "leaf", F.col(found).alias("found"))
    key = ["tree", "block"]
    proved = rows.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInArrow(
        _proved, "doc_id long, leaf binary, subroot binary, root binary, proof binary, folded binary")
    text = {new: F.lower(F.hex(old)).alias(new) for new, old in (
        ("leaf", "leaf"), ("subroot", "subroot"), ("root", "root"), ("proof_sha256", "proof"), ("folded_root", "folded"))}
    return proved.select("doc_id", *text.values(), (F.col("folded") == F.col("root")).alias("verified"))
