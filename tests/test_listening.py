"""Listening events, what they count to per day, and what they lead to next."""

from collections import defaultdict
from cadenza.plans import jobs

# Made-up payloads: events, a repeated one, and malformed ones.
PAYLOADS = ["u1|t1|play|1000", "u1|t1|play|1000", "u1|t1|play|86400000", "u2|t1|play|5", "u|t|like|1234567890123",
            "", "u1|t1|play", "u1||play|5", "u1|t1|play|5x", "u1|t1|play|-5", "a|b|c|12345678901234", "a|b|c|5|", None]


def test_lookup_reads_stored_neighbours_from_one_folder(spark, sf001, workdir):
    from cadenza.sources import TableStore

    store = TableStore(spark, workdir)
    found = jobs.similarity_by_track_lookup(spark, sf001, store=store)
    rows = [tuple(r) for r in found.collect()]
    track = rows[0][0]
    everything = [tuple(r) for r in store.read("SimTrack").select("ori_track_id", "sea_track_id", "norm").collect()]
    assert rows == sorted((r for r in everything if r[0] == track), key=lambda r: (r[2], r[1]))
    assert store.read("SimTrack").select("ori_tile").distinct().count() > 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ori_tile" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert jobs.similar_tracks(store, "no such track").count() == 0


def test_chart_history(spark, sf001, workdir):
    from cadenza.sources import TableStore

    got = {(r.chart, tuple(r.item)): (r.previous_rank, r.current_rank, r.movement)
           for r in jobs.chart_history(spark, sf001, workdir).collect()}
    want = defaultdict(lambda: [None, None])
    for at, month in enumerate(("last_month", "this_month")):
        for chart, keys in jobs.CHART_KEYS.items():  # a null number comes last
            rows = [r.asDict() for r in TableStore(spark, f"{workdir}/{month}").read(chart).collect()]
            rows.sort(key=lambda r: [(r[c] is None, -(r[c] or 0)) if d < 0 else r[c] for c, d in keys])
            items = dict.fromkeys(tuple(str(r[c]) for c in jobs.CHART_ITEMS[chart]) for r in rows)
            for place, item in enumerate(items, 1):
                want[chart, item][at] = place
    assert got == {k: (a, b, None if a is None or b is None else a - b) for k, (a, b) in want.items()}
