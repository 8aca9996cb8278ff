"""Catalog search against a full scan."""

import math
import re
from collections import Counter, defaultdict
from cadenza.plans import catalog, jobs


def words(text: str) -> list[str]:
    runs = re.findall(r"[^\W_]+", text)  # letters and numbers
    return [w.lower() for w in runs]


def test_search_matches_a_full_scan(spark, data_dir, workdir):
    from cadenza.sources import TableStore

    root = f"{data_dir}/odd"
    docs = catalog.search_documents(spark, root).collect()
    counts = [Counter(words(" ".join(x for x in (d.track_name, d.album_name, d.artist_name, d.genres) if x is not None))) for d in docs]
    holders = Counter(w for c in counts for w in c)
    by_word = defaultdict(list)
    for i, c in enumerate(counts):
        for w in c:
            by_word[w].append(i)
    mean = sum(sum(c.values()) for c in counts) / len(counts)
    want = {}
    for r in spark.read.parquet(f"{root}/typed.parquet").collect():
        scores = defaultdict(float)
        for w in set(words(r.text or "")):
            for i in by_word[w]:
                n, f, size = holders[w], counts[i][w], sum(counts[i].values()) / mean
                scores[i] += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size)
        best = sorted((-round(s, 6), docs[i].track_id, docs[i].album_id, docs[i].artist_id) for i, s in scores.items())[:10]
        want |= {(r.typed_id, k + 1): (*ids, -s) for k, (s, *ids) in enumerate(best)}
    got = {(r.typed_id, r.rank): tuple(r)[2:] for r in jobs.catalog_search(spark, root, TableStore(spark, workdir)).collect()}
    assert got.keys() == want.keys() and len(got) > 300
    assert all(got[k][:3] == want[k][:3] and abs(got[k][3] - want[k][3]) < 2e-6 for k in want)
