"""Web archives: writing pages as WARC records and reading archives in parallel byte ranges.

A reader that starts in the middle of an archive cannot tell a record from text that looks like
one. So each task lists every place in its range that reads as a record header, together with the
place where the next record would begin. Only places that the chain of successors reaches from the
start of the file are records; pointer jumping follows the chains of all files at once.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm.tables import filesystem, store

MAGIC = b"WARC/1.1\r\n"
_HEADER_BYTES = 1 << 16
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)\r\n", re.I)
_FILES = "file string, bytes long"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_head(kind: str, page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """WARC and HTTP headers of a page; a response's payload follows them, a revisit ends here."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + size * (kind == "response")),
    }
    if kind == "revisit":
        fields["WARC-Refers-To"] = f"<urn:x-page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return MAGIC + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode() + b"\r\n" + http


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 100) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the table of files.

    Of rows with equal payloads of at least ``min_shared_bytes``, the one with the smallest
    ``page_id`` is a response and the others revisit it; rows repeating that id are responses too.
    A null html is an empty payload. Files of repeated task attempts are not in the table.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= min_shared_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
    linked = rows.join(store(shared.select("digest", "first"), "shared-payloads"), "digest", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive, root = filesystem(folder)
    archive.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, root = filesystem(folder)
        name, out, size = f"{uuid.uuid4().hex}.warc", None, 0
        for batch in batches:
            out = out or archive.open_output_stream(f"{root}/{name}")
            for page_id, url, digest, first, payload in zip(*(batch[c] for c in ("page_id", "url", "digest", "first", "payload"))):
                page_id, first, payload = page_id.as_py(), first.as_py(), payload.as_py()
                kind = "response" if first is None or first == page_id else "revisit"
                head = record_head(kind, page_id, url.as_py(), digest.as_py(), len(payload), first, date)
                record = head + (payload if kind == "response" else b"") + b"\r\n\r\n"
                out.write(record)
                size += len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "bytes": [size]})

    linked.mapInArrow(write, _FILES).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema(_FILES).parquet(f"{folder}/files")


def successors(data: bytes, start: int, stop: int) -> dict[int, int]:
    """Offsets in [start, stop) that read as a record header, each with the offset after that record.

    ``data`` begins at ``start`` and holds the whole header of each record that begins before ``stop``.
    """
    found, at, end = {}, data.find(MAGIC), -1
    while 0 <= at < stop - start:
        # Places before the same blank line share its search, so text full of such places stays cheap.
        if end < at:
            end, seen = data.find(b"\r\n\r\n", at), -1
            if end < 0:
                break
        if seen < at:
            length = _LENGTH.search(data, at, end + 2)
            seen = length.start() if length else end
        if length:
            found[start + at] = start + end + 4 + int(length[1]) + 4
        at = data.find(MAGIC, at + 1)
    return found


def _read_headers(data: pa.NativeFile, start: int, size: int) -> bytes:
    """At least ``size`` bytes from ``start``, and on to the end of the last header that begins in them."""
    text = data.read_at(size, start)
    last = text.rfind(MAGIC)
    while last >= 0 and text.find(b"\r\n\r\n", last) < 0 and (more := data.read_at(max(len(text), _HEADER_BYTES), start + len(text))):
        text += more
    return text


def exits(found: dict[int, int], stop: int) -> dict[int, int]:
    """For each candidate, where its chain leaves the range; chains that break inside it are left out."""
    out: dict[int, int] = {}
    for at in sorted(found, reverse=True):
        after = found[at]
        if after >= stop:
            out[at] = after
        elif after in out:
            out[at] = out[after]
    return out


def _range_entries(ranges: DataFrame, folder: str) -> DataFrame:
    """Where the chain from each file's start enters each byte range: (file, at)."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, root = filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with archive.open_input_file(f"{root}/{row['file']}") as data:
                    text = _read_headers(data, row["start"], row["stop"] - row["start"] + len(MAGIC))
                leave = exits(successors(text, row["start"], row["stop"]), row["stop"])
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([row["file"]] * len(leave), pa.string()),
                    "at": pa.array(leave.keys(), pa.int64()), "next": pa.array(leave.values(), pa.int64())})

    jumps = store(ranges.mapInArrow(candidates, "file string, at long, next long"), "warc-candidates")
    # Only places that another range's chain leads to can be entries.
    starts = ranges.where("start = 0").select("file", F.lit(0).cast("long").alias("at"))
    targets = jumps.select("file", F.col("next").alias("at")).distinct()
    jumps = store(jumps.join(targets.union(starts).distinct(), ["file", "at"]), "warc-jumps")
    reached, known = store(starts, "warc-reached"), -1
    while known != (count := reached.count()):
        known = count
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = store(reached.union(onward).distinct(), "warc-reached")
        second = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("second"))
        jumps = store(jumps.join(second, ["file", "next"], "left").select(
            "file", "at", F.coalesce("second", "next").alias("next")), "warc-jumps")
    return reached


def read_archives(spark: SparkSession, folder: str, range_bytes: int = 16 << 20) -> DataFrame:
    """One row per record of the archives in ``folder``: page id, size and SHA-256 of the full payload,
    record type and, for revisits, the page they refer to. Archives without records give no row."""
    ranges = (
        spark.read.schema(_FILES).parquet(f"{folder}/files").where("bytes > 0")
        .select("file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
        .select("file", "start", F.least(F.col("start") + range_bytes, "bytes").alias("stop"))
    )
    ranges = store(ranges, "warc-ranges")
    tasks = max(1, ranges.count())
    ranges = ranges.repartition(tasks)
    entries = _range_entries(ranges, folder).withColumn("start", F.col("at") - F.col("at") % range_bytes)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, root = filesystem(folder)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                with archive.open_input_file(f"{root}/{row['file']}") as data:
                    at = row["at"]
                    while at < row["stop"]:
                        parsed, at = _read_record(data, at)
                        rows.append(parsed)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return ranges.join(entries, ["file", "start"]).select("file", "at", "stop").repartition(tasks).mapInArrow(records, _RECORDS)


def _read_record(data: pa.NativeFile, at: int) -> tuple[tuple, int]:
    """Parse the record at ``at``, hashing its payload piece by piece; also returns the next offset."""
    head = _read_headers(data, at, _HEADER_BYTES)
    end = head.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head[:end].decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][12:-1]) if fields.get(name, "<urn:x-page:>") != "<urn:x-page:>" else None
    block, length = at + end + 4, int(fields["Content-Length"])
    http = data.read_at(min(length, _HEADER_BYTES), block)
    body = http.index(b"\r\n\r\n") + 4
    if fields["WARC-Type"] == "response":
        digest, size, place, stop = hashlib.sha256(), length - body, block + body, block + length
        while place < stop:
            piece = data.read_at(min(1 << 20, stop - place), place)
            digest.update(piece)
            place += len(piece)
        payload_digest = digest.hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha256:{payload_digest}":
            raise ValueError(f"payload at {at} doesn't match its digest")
    else:
        size, payload_digest = int(_LENGTH.search(http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return (page("WARC-Record-ID"), size, payload_digest, fields["WARC-Type"], page("WARC-Refers-To")), block + length + 4
