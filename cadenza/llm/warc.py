"""Web archives (WARC 1.1): one gzip member for each record, copies stored as revisits.

Archives are written and read through Spark's own file sources, so any store that the cluster
reaches will do, and a lost executor costs the archives it had in hand.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BytesIO
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.scratch import saved

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive is closed once its records take so many bytes; a task holds one at a time.
ARCHIVE_BYTES = 16 << 20
READ_BYTES = 1 << 16
#: Ends each file: a gzip member without content.
LAST_MEMBER = gzip.compress(b"", mtime=0)
_MEMBER_START = b"\x1f\x8b\x08"
_PAGE_SPACE = 0x70616765 << 96  # "page": the first half of the ids of records of pages
RECORD = ("record_type string, page_id long, url string, refers_to long, fetched_at timestamp, payload_bytes long, "
          "payload_digest string, intact boolean")


def record_id(page_id: int | None) -> str:
    """The name of a page's record: a UUID of the free version 8 that holds the page's id, or a random one."""
    if page_id is None:
        return f"<{uuid4().urn}>"
    low = page_id & (1 << 64) - 1
    return f"<{UUID(int=_PAGE_SPACE | 8 << 76 | low >> 62 << 64 | 2 << 62 | low & (1 << 62) - 1).urn}>"


def page_of(name: str | None) -> int | None:
    """The page id in a record's name, or none."""
    try:
        value = UUID((name or "").strip("<>")).int
    except ValueError:
        return None
    low = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return (low - (low >> 63 << 64)) if value >> 76 == _PAGE_SPACE >> 76 | 8 else None


def digest(data: bytes) -> str:
    """The SHA-1 of some bytes as archives write it."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a compressed record: a response with its payload, or a revisit of another page's
    response, which keeps the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block, name, again = http if refers_to is not None else http + payload, record_id(page_id), refers_to is not None
    return _record({
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": name, "WARC-Date": date,
        # The format asks for an address; a page without one is named by its record.
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]|^`{}\\\"<>") if url else name.strip("<>"),
        "WARC-Profile": PROFILE if again else None, "WARC-Refers-To": record_id(refers_to) if again else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response"}, block)


def _archives(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for batch in batches:
        for page, url, html, refers, at in zip(*batch.columns):
            at = at.as_py() or datetime.now(timezone.utc)
            # Scalars are turned one by one: a batch of long pages would not fit twice.
            if not held:
                held = [_record({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(None), "WARC-Date": f"{at:%Y-%m-%dT%H:%M:%SZ}",
                                 "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")]
            held.append(page_record(page.as_py(), url.as_py(), html.as_buffer().to_pybytes() if html.is_valid else b"", refers.as_py(),
                                    f"{at:%Y-%m-%dT%H:%M:%S.%fZ}"))
            total += len(held[-1])
            if total >= size:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["archive"])
                held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["archive"])


def _with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with refers_to: the smallest page_id with an equal html, null for that page itself
    and for payloads under ``least_bytes``.

    Copies are told by SHA-256, as SHA-1 can be forged. Only digests of texts that occur again meet
    the pages, so one text on a third of all pages is one row there.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    told = pages.withColumns({"_digest": F.when(F.octet_length(html) >= least_bytes, F.sha2(html, 256))})
    copied = saved(told.where("_digest is not null").groupBy("_digest").agg(
        F.min("page_id").alias("_first"), F.count("*").alias("_times")).where("_times > 1").drop("_times"), "copied-pages")
    return told.join(copied, "_digest", "left").withColumn(
        "refers_to", F.when(F.coalesce(F.col("page_id") != F.col("_first"), F.col("_first").isNotNull()), F.col("_first"))).drop(
        "_digest", "_first")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html; fetched_at if it has one) below ``path``.

    The payload is the html in UTF-8. Of the records with equal payloads of at least ``least_bytes``, that of
    the smallest page_id is a response, the others revisit it. A null html is an empty payload, a null
    fetched_at the time of writing; blanks and control characters of a URL are percent-encoded. Rows with
    equal ids get records of equal names. Without rows there is no archive. Other columns are ignored.
    """
    at = F.col("fetched_at") if "fetched_at" in pages.columns else F.current_timestamp()
    rows = _with_first_copies(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", at.alias("at")), least_bytes)
    archives = rows.select("page_id", "url", "html", "refers_to", F.to_utc_timestamp("at", F.current_timezone()).cast("timestamp_ntz").alias("at")
                           ).mapInArrow(lambda batches: _archives(batches, archive_bytes), "archive binary")
    # The text writer puts a row's bytes into the file as they are, and its line end behind them. With one
    # row to a file, that is the archive and a last member without content.
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option(
        "lineSep", LAST_MEMBER.decode("latin-1")).text(path)


class RecordReader:
    """Reads an archive's records one after another, member by member.

    Each is (headers, block, intact). A damaged member gives a record with what could be read and
    ``intact`` false, and reading goes on at the next member.
    """

    def __init__(self, data: bytes):
        self.data = memoryview(data)

    def _member(self, at: int) -> tuple[bytes, int, bool]:
        """The content of the member at ``at``, where the next one starts, and whether it is whole."""
        inflate, out = zlib.decompressobj(wbits=31), BytesIO()
        try:
            for start in range(at, len(self.data), READ_BYTES):
                part = self.data[start:start + READ_BYTES]
                out.write(inflate.decompress(part))
                if inflate.eof:
                    return out.getvalue(), start + len(part) - len(inflate.unused_data), True
        except zlib.error:
            pass
        after = bytes(self.data[at + 1:]).find(_MEMBER_START)
        return out.getvalue(), len(self.data) if after < 0 else at + 1 + after, False

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes, bool]]:
        at, sound = 0, True
        while at < len(self.data):
            content, at, whole = self._member(at)
            head, _, rest = content.partition(b"\r\n\r\n")
            if head.startswith(b"WARC/"):
                lines = head.decode(errors="replace").split("\r\n")[1:]
                headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                size = headers.get("content-length", "")
                block = rest[:int(size)] if size.isdecimal() else rest
                framed = size.isdecimal() and rest[int(size):] == b"\r\n\r\n"
                stated = headers.get("warc-block-digest", "sha1:").removeprefix("sha1:")
                yield headers, block, whole and framed and stated in ("", digest(block))
            elif content or (not whole and sound):  # neither the empty last member nor the rest of a damaged one
                yield {}, content, False
            sound = whole


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_type", "page_id", "url", "refers_to", "fetched_at", "payload_bytes", "payload_digest", "intact"]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.bool_()]
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for headers, block, intact in RecordReader(archive.as_buffer()):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, stated = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
                if kind == "revisit":
                    size = next((int(v) for k, _, v in (line.partition(b":") for line in http.split(b"\r\n"))
                                 if k.lower() == b"content-length" and v.strip().isdigit()), None)
                else:
                    payload = payload if kind == "response" else block
                    size, found = len(payload), digest(payload)
                    intact, stated = intact and stated in ("", found), found
                name, url = headers.get("warc-record-id"), headers.get("warc-target-uri")
                try:
                    date = datetime.fromisoformat(headers.get("warc-date", ""))
                except ValueError:
                    date = None
                rows.append((kind, page_of(name), None if url == (name or "").strip("<>") else url, page_of(headers.get("warc-refers-to")),
                             date, size, stated, intact))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else
                                             [pa.array([], t) for t in types], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, in any order.

    Returns record_type, page_id and refers_to (null where the record's name holds no page id), url,
    fetched_at, payload_bytes, payload_digest (SHA-1 in base32) and intact. For a revisit, size and
    digest are those that it states of the payload it stands for; all others are computed from the
    bytes. ``intact`` is false where a record is cut short, damaged, or differs from its stated length
    or digests.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD)
