"""Deduplication against brute force on small tables."""

import hashlib
import re

import numpy as np
from corpus_rows import documents, no_documents, prose, texts

from cadenza.llm import repeats, scratch
from cadenza.llm.components import connected_components
from cadenza.llm.near_copies import near_copies
from cadenza.llm.near_vectors import near_vectors
from cadenza.llm.neighbours import DIRECTIONS, MISS, _Shard, chi_square_bound, nearest_vectors
from cadenza.llm.passages import repeated_passages, without_passages


def groups(ids, linked):
    root = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (50, 51), (51, 52), (60, 60), (52, 50)]
    want = groups({x for e in edges for x in e}, edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_loops_make_no_second_component(spark):
    edges = spark.createDataFrame([(1, 1), (3, 1), (2, 2), (3, 2)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1)]


def test_near_copies(documents, no_documents, texts):
    for words in (4, 5):
        sets = []
        for text in texts:
            w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
        linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
                  and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = groups(range(len(sets)), linked)
        got = {r.doc_id: r for r in near_copies(documents, words).collect()}
        assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
            i: (len(sets[i]), want[i], want[i] == i) for i in want}
    assert near_copies(no_documents).count() == 0


def test_repeated_bytes(documents, no_documents, texts, monkeypatch):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(gone[k] and not gone[k - 1] for k in range(len(data)))
        want[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    for rows in (repeats.SORTED_ROWS, 1):  # in order, and window by window
        monkeypatch.setattr(repeats, "SORTED_ROWS", rows)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeated_bytes(documents).collect()}
        assert got == want
    assert repeats.repeated_bytes(no_documents).count() == 0


def test_shared_passages(documents, no_documents, texts):
    found = repeated_passages(documents)
    firsts = {(r.doc_id, r.first_doc_id) for r in found.collect()}
    assert {(1, 0), (4, 0), (12, 11)} <= firsts
    assert not {5, 6, 7, 8, 9, 10, 0, 11} & {a for a, _ in firsts}
    cut = {r.doc_id: r for r in without_passages(documents, found).collect()}
    assert len(cut) == len(texts) and cut[0].text == texts[0] and cut[5].text is None and cut[1].text == ""
    own = texts[12].split(" ")
    left = cut[12].text.split(" ")
    assert own[:30] == left[:30] and own[-30:] == left[-30:] and len(left) < len(own) - 35
    assert repeated_passages(no_documents).count() == 0


def test_paragraphs_and_pasted_passages_go_whole(spark):
    line, short, pasted = prose(20, 60), prose(21, 20), prose(22, 40)
    near = " ".join("other" if i == 30 else w for i, w in enumerate(line.split(" ")))
    rows = [prose(23, 30) + "\n" + line + "\n" + prose(24, 30), prose(25, 30) + "\n" + near + "\n" + prose(26, 30),
            prose(27, 30) + "\n" + short + "\n" + prose(28, 30), prose(29, 30) + "\n" + short + "\n" + prose(30, 30),
            prose(31, 30) + " " + pasted + " " + prose(32, 30), prose(33, 25) + " " + pasted + " " + prose(34, 30)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.start, r.n_words, r.first_doc_id) for r in found.collect()) == [
        (1, 30, 60, 0), (3, 30, 20, 2), (5, 25, 40, 4)]


def test_the_search_for_passages_keeps_no_copies_of_texts(spark, monkeypatch, tmp_path):
    folders = (str(tmp_path / str(i)) for i in range(1000))
    monkeypatch.setattr(scratch, "new_run_folder", lambda spark, label: next(folders))
    rng = np.random.default_rng(5)
    # Made up: long words, so that the texts outweigh all that is kept of their words.
    rows = [(i, " ".join(rng.bytes(300).hex() for _ in range(40))) for i in range(150)]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < sum(len(t) for _, t in rows) / 4


def test_a_common_phrase_hides_no_near_copies(spark):
    phrase = prose(40, 5)
    later = [prose(41 + i, 60).split(" ") for i in range(12)]
    rows = [phrase + " " + prose(60, 55)]
    for words in later:
        rows += [" ".join([phrase, *words]), " ".join([phrase, *("other" if i % 15 == 14 and i < 30 else w for i, w in enumerate(words))])]
    found = repeated_passages(spark.createDataFrame(
        [(i, prose(100 + i, 20) + "\n" + t) for i, t in enumerate(rows)], "doc_id long, text string"), percent=70)
    assert {(r.doc_id, r.start, r.n_words, r.first_doc_id) for r in found.collect()} == {
        (i, 20, 65, i - 1) for i in range(2, len(rows), 2)}


def vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    points = [centres[i % 12] + rng.standard_normal(16) * (0.12 if i < 500 else 1) for i in range(700)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, points[0] * 3]
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], None if i % 50 == 3 else i % 2, i)
            for i, v in enumerate([*points, *odd])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component int").repartition(3)


def cosines(rows):
    x = np.array([v if v is not None and None not in v and np.isfinite(v).all() else [np.nan] * 16 for _, v, _, _ in rows], float)
    with np.errstate(all="ignore"):
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = x @ x.T
    np.fill_diagonal(out, np.nan)
    return out


def test_near_vectors(spark):
    rows, table = vectors(spark)
    close = cosines(rows) >= 0.93
    linked = [(int(a), int(b)) for a, b in zip(*np.nonzero(close)) if rows[a][2] is not None and rows[a][2] == rows[b][2]]
    want = groups(range(len(rows)), linked)
    counts = np.bincount([a for a, _ in linked], minlength=len(rows))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert got == {i: (counts[i], want[i]) for i in want}
    assert near_vectors(table.where("false")).count() == 0


def test_equal_vectors_count_for_each_other_and_cost_little(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((3, 8))
    near = base[0] + rng.standard_normal((5, 8)) * 0.05
    points = [*near, *[base[0]] * 1500, *[base[1]] * 40, base[2], *near]
    rows = [(len(points) - i, [float(x) for x in v], i % 2) for i, v in enumerate(points)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)).collect()
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    ids = np.array([r[0] for r in rows])
    # Each of these groups is linked throughout.
    want = {int(ids[i]): (int(close[i].sum()) - 1, int(ids[close[i]].min())) for i in range(len(ids))}
    assert len(got) == len(rows) and {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_nearest_vectors(spark):
    rows, table = vectors(spark)
    near = cosines(rows)
    got = nearest_vectors(table, table.where("vec_id % 7 = 0"), 5).collect()
    found = hits = 0
    for q in range(0, len(rows), 7):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        usable = np.flatnonzero(~np.isnan(near[q]))
        best = {int(i) for i in sorted(usable, key=lambda i: (-near[q][i], i))[:5]}
        assert [r.rank for r in own] == list(range(1, len(best) + 1))
        assert all(abs(r.score - near[q][r.vec_id]) < 1e-12 for r in own)
        found, hits = found + len(best), hits + len(best & {r.vec_id for r in own})
    assert hits >= 0.9 * found
    assert nearest_vectors(table.where("false"), table, 5).count() == 0


def test_equal_vectors_rank_by_id():
    rng = np.random.default_rng(2)
    bound = chi_square_bound(1 - MISS, DIRECTIONS)
    for _ in range(20):
        vector = rng.standard_normal(16)
        vector /= np.linalg.norm(vector)
        ids = rng.permutation(1000)
        found, _ = _Shard(ids, np.tile(vector, (1000, 1))).nearest(-1, vector, 5, bound)
        assert found.tolist() == [0, 1, 2, 3, 4]


def test_a_longer_vector_leaves_the_others_their_neighbours(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [1.0, 0.0, 0.0], 0), (4, [1.0, 0.1, 0.0], 0), (5, [1.0] * 4, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: r.component_id for r in near_vectors(table).collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert {(r.query_id, r.vec_id) for r in nearest_vectors(table, table).collect()} == {(1, 2), (2, 1), (3, 4), (4, 3)}
