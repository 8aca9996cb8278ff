"""Web archives: written, read back, and damaged."""

import gzip
import hashlib
from base64 import b32encode
from datetime import datetime
from pathlib import Path

from cadenza.llm.warc import RecordReader, page_of, page_record, read_archives, record_id, write_archives


def test_pages_come_back(spark, workdir):
    texts = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "naïve 東京\r\n\r\n" * 50_000, "<p>one</p>", "x"]
    rows = [(i + 5, None if i == 1 else f"http://a.example/{i} é", t, datetime(2025, 1, i + 1), "x") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp, at string").repartition(3)
    for least, again in ((0, {7: 5, 11: 5, 9: 8}), (10, {7: 5, 11: 5}), (11, {})):
        path = f"{workdir}/{least}"
        write_archives(pages, path, least, archive_bytes=1000)
        got = {r.page_id: r for r in read_archives(spark, path).where("record_type <> 'warcinfo'").collect()}
        assert len(got) == len(rows)
        for i, url, html, at, _ in rows:
            data = (html or "").encode()
            assert tuple(got[i]) == (
                "revisit" if i in again else "response", i, url and url.replace(" é", "%20%C3%A9"), again.get(i), at, len(data),
                b32encode(hashlib.sha1(data).digest()).decode(), True)


def test_every_record_is_a_member(spark, workdir):
    write_archives(spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string").coalesce(1), f"{workdir}/a")
    file, = Path(f"{workdir}/a").glob("part-*")
    data = file.read_bytes()
    starts = [i for i in range(len(data)) if data.startswith(b"\x1f\x8b\x08", i)]
    members = [gzip.decompress(data[a:b]) for a, b in zip(starts, [*starts[1:], len(data)])]
    assert [m[:10] for m in members] == [b"WARC/1.1\r\n"] * 3 + [b""]


def test_null_ids_and_no_pages(spark, workdir):
    pages = spark.createDataFrame([(None, None, "a"), (None, None, "a"), (3, None, "a"), (3, None, "a")], "page_id long, url string, html string")
    write_archives(pages, f"{workdir}/a")
    got = read_archives(spark, f"{workdir}/a").where("record_type <> 'warcinfo'").select("page_id", "record_type", "refers_to", "url").collect()
    assert sorted(map(tuple, got), key=str) == [(3, "response", None, None)] * 2 + [(None, "revisit", 3, None)] * 2
    write_archives(pages.where("false"), f"{workdir}/none")
    assert read_archives(spark, f"{workdir}/none").count() == 0


def test_damage_costs_one_record():
    date = "2025-01-01T00:00:00Z"
    records = [page_record(i, "http://a.example", hashlib.sha512(bytes([i])).hexdigest().encode() * 9, None, date) for i in range(3)]
    broken = bytearray(records[1])
    broken[len(broken) // 2] ^= 255
    found = [(page_of(h.get("warc-record-id")), whole) for h, _, whole in RecordReader(records[0] + bytes(broken) + records[2])]
    assert found[0] == (0, True) and found[-1] == (2, True) and not any(whole for _, whole in found[1:-1]) and len(found) == 3
    assert [whole for _, _, whole in RecordReader(records[0] + records[1][:-20])] == [True, False]
    forged = gzip.compress(gzip.decompress(records[0]).replace(b"text/html", b"text/htm1"))
    assert [whole for _, _, whole in RecordReader(forged)] == [False]


def test_record_names_hold_page_ids():
    for page in (0, 1, -1, 2**63 - 1, -2**63, 1 << 62):
        assert page_of(record_id(page)) == page
    assert page_of(record_id(None)) is None and page_of("<urn:other:1>") is None and page_of(None) is None
