"""Changes between two exports."""

from collections import Counter

import pytest

from cadenza.operators.changes import apply_changes, table_changes
from cadenza.plans import jobs
from cadenza.sources import TableStore


def rows(table) -> Counter:
    return Counter(map(tuple, table.collect()))


def test_changes_lead_from_one_export_to_the_next(spark):
    old = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 2, "x"), ("c", 3, ""), ("c", 3, "")], "id string, n int, t string")
    new = spark.createDataFrame([("", "a", 1), ("x", "b", 3), (None, "c", 3), (None, "c", 3), (None, "a", 1), (None, "a", 1)], "t string, id string, n int")
    found = table_changes(old, new)
    assert {(r.id, *r.row_values): r.copies for r in found.collect()} == {
        ("a", "", "a", "1"): 1, ("b", "x", "b", "3"): 1, ("b", "x", "b", "2"): -1, ("c", "", "c", "3"): -2, ("c", None, "c", "3"): 2}
    assert rows(apply_changes(old, found, new.columns)) == rows(new)
    assert {(tuple(r.row_values), -r.copies) for r in table_changes(new, old.select(new.columns)).collect()} == {
        (tuple(r.row_values), r.copies) for r in found.collect()}
    assert table_changes(old, old).isEmpty()
    with pytest.raises(Exception, match="lacks a row to remove"):
        apply_changes(new, found.where("id = 'c'"), new.columns).collect()


def test_change_job(spark, data_dir, workdir):
    root = f"{data_dir}/odd"
    got = Counter({(r.catalog_table, *r.row_values): r.copies for r in jobs.catalog_changes(spark, root, TableStore(spark, workdir)).collect()})
    want = Counter()
    for name in ("tracks", "albums", "artists"):
        new = spark.read.parquet(f"{root}/{name}.parquet")
        for table, n in ((new, 1), (spark.read.parquet(f"{root}/{name}_last_month.parquet").select(new.columns), -1)):
            for r in table.collect():
                want[(name, *(None if v is None else str(v) for v in r))] += n
    assert got == {k: n for k, n in want.items() if n}
