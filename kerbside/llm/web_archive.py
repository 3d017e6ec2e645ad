"""WARC archives: a writer that stores equal payloads once, and a salvage reader.

Archives consist of gzip members, one per record.  The reader checks every
record's length and block digest.  Where a check fails it searches for the next
gzip member or version line that begins a sound record, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import read_table
from kerbside.session import checkpoint_dir, ship_package

#: Payloads shorter than this are stored again each time.
LEAST_SHARED_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: A gzip member ends with its length in four bytes, so below this the last byte is zero.
MEMBER_BYTES = (1 << 24) - 1
FEED = 1 << 16
#: Records in one archive at most, as the reader takes an archive as one row.
ARCHIVE_RECORDS = 10_000
PAGE_ID = "urn:page:"
RECORDS = ("path string, position long, size long, gap string, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as gzip members: a response, or a revisit that leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    record = head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"
    members = []
    for at in range(0, len(record), MEMBER_BYTES):
        packer = zlib.compressobj(5, wbits=31)
        members.append(packer.compress(record[at:at + MEMBER_BYTES]) + packer.flush())
    return b"".join(members)


def write_archives(pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write a record for every page (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Of pages with equal payloads of at least ``least_shared`` bytes the one with
    the largest id is stored, the others revisit it.  A null ``html`` is an
    empty payload.  Spark's text writer takes the records, as it reaches every
    store: each ends in a zero byte, which is given to the writer as line end.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    long = F.octet_length("payload") >= least_shared
    rows = rows.withColumn("digest", F.when(long, F.sha1("payload")))
    shared = (rows.where("digest is not null").groupBy("digest")
              .agg(F.count("*").alias("n"), F.max("page_id").alias("stored")).where("n > 1").select("digest", "stored"))
    # short pages join on their own id, which is no digest: with a null they would all meet in one task
    rows = rows.withColumn("digest", F.coalesce("digest", F.col("page_id").cast("string"))).join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = lambda v: None if pd.isna(v) else int(v)
            records = [build_record(whole(p), u, bytes(b), whole(r), date)[:-1]
                       for p, u, b, r in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"])]
            yield pd.DataFrame({"record": pd.Series(records, dtype=object)})

    lines = rows.mapInPandas(build, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


@dataclass
class Record:
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if "http" in self.fields.get("content-type", "") else self.block


def _inflate(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends; None if it is broken."""
    member, parts = zlib.decompressobj(31), []
    try:
        while not member.eof:
            if at >= len(data):
                return None
            parts.append(member.decompress(data[at:at + FEED]))
            at += FEED
    except zlib.error:
        return None
    return b"".join(parts), min(at, len(data)) - len(member.unused_data)


def _parse(raw: bytes, at: int = 0) -> tuple[Record | None, int | None]:
    """The record at ``at`` and its end; an end alone tells how many bytes it needs."""
    head = raw.find(b"\r\n\r\n", at)
    if head < 0 or not re.match(rb"WARC/1\.[01]\r\n", raw[at:at + 10]):
        return None, None
    lines = raw[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        return None, None
    start, stop = head + 4, head + 4 + int(fields["content-length"])
    if len(raw) < stop + 4:
        return None, stop + 4
    block = raw[start:stop]
    if raw[stop:stop + 4] != b"\r\n\r\n" or fields.get("warc-block-digest", _digest(block)) != _digest(block):
        return None, None
    return Record(fields, block), stop + 4


def _record_at(data: bytes, at: int) -> tuple[Record, int] | None:
    if data[at:at + 3] != GZIP:
        record, end = _parse(data, at)
        return (record, end) if record else None
    member = _inflate(data, at)
    if not member:
        return None
    raw, end = member
    record, needs = _parse(raw)
    if record is None and needs:  # a large record goes on in the next members
        parts, have = [raw], len(raw)
        while have < needs and data[end:end + 3] == GZIP and (member := _inflate(data, end)):
            parts.append(member[0])
            have, end = have + len(member[0]), member[1]
        record, _ = _parse(b"".join(parts))
    return (record, end) if record else None


def read_records(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """Position, size and record of everything in an archive; None for a gap that holds no sound record."""
    at, gap = 0, None
    while at < len(data):
        found = _record_at(data, at)
        if found:
            if gap is not None:
                yield gap, at - gap, None
                gap = None
            yield at, found[1] - at, found[0]
            at = found[1]
        else:
            gap = at if gap is None else gap
            after = START.search(data, at + 1)
            at = after.start() if after else len(data)
    if gap is not None:
        yield gap, len(data) - gap, None


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record and gap of the archives in ``folder``.

    Gaps have a reason in ``gap`` and no other fields than their place.  The
    digest is lower-case hex; that of a revisit, and its length, are those its
    record names.  ``payloads=False`` leaves the payloads out.  A folder of empty
    files gives no rows.
    """
    ship_package(spark)

    def row(path: str, position: int, size: int, record: Record | None) -> tuple:
        if record is None:
            return path, position, size, "no sound record", *[None] * 7
        fields, payload = record.fields, record.payload
        plain = lambda name: fields.get(name, "").strip("<>") or None
        digest, length = sha1(payload).hexdigest(), len(payload)
        if fields.get("warc-type") == "revisit":
            named = re.search(rb"(?i)content-length: *(\d+)", record.block)
            length = int(named[1]) if named else None
            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if "warc-payload-digest" in fields else None
        return (path, position, size, None, fields.get("warc-type"), plain("warc-record-id"), plain("warc-target-uri"),
                plain("warc-refers-to"), digest, length, payload if payloads else None)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for found in read_records(bytes(content)):
                    rows.append(row(path, *found))
                    held += len(rows[-1][-1] or b"")
                    if len(rows) >= 5000 or held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex[:12]}"
    write_archives(read_table(spark, base_dir, "pages"), folder)
    number = lambda c: F.expr(f"try_cast(substring({c}, {len(PAGE_ID) + 1}) as long)")
    return (read_archives(spark, folder, payloads=False).where("gap is null")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to")))
