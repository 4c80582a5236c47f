"""Web archives in ZIP packages: writing WARC records and reading them back by range.

A package stores, without compressing them again, ``archive/data.warc.gz`` (records
that are gzip members of their own) and ``indexes/index.cdxj`` (a line per record with
its place). The reader parses the ZIP's central directory, ZIP64 included, finds both
members in the file, and reads runs of records by byte range. Nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.exact_dedup import group_copies
from forgeline.llm.tables import read_table
from forgeline.session import new_run_dir
from forgeline.sources.scratch import materialize

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Refers-To": f"<{RECORD_ID}{'' if refers_to is None else refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_packages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``refers_to``, ``revisit``) as ZIP packages below ``folder``.

    Returns the ``path`` of every package. Each attempt of a task writes files of its own, and
    only those of attempts that succeed are returned, so lost executors leave no half-written
    package behind in the result.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get(), 0
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number}.wacz"
            store, name = fs.FileSystem.from_uri(path)
            store.create_dir(name.rpartition("/")[0], recursive=True)
            index, offset = [], 0
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA_MEMBER, "w", force_zip64=True) as data:
                    while row is not None and offset < PACKAGE_BYTES:
                        page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                        record = warc_record(page_id, row.url, (row.html or "").encode(), refers_to, row.revisit, date)
                        index.append(json.dumps({"offset": offset, "length": len(record), "filename": "data.warc.gz"}))
                        data.write(record)
                        offset += len(record)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "".join(f"page {i} {line}\n" for i, line in enumerate(index)))
            number += 1
            yield pd.DataFrame({"path": [path]})

    return materialize(pages.select("page_id", "url", "html", "refers_to", "revisit").mapInPandas(write, "path string"), "packages")


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Name, data offset and length of each stored member of a ZIP file, from its central directory."""

    def read(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        count, length, start = struct.unpack("<32xQQQ", read(struct.unpack("<8xQ", locator[:16])[0], 56))
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, packed, unpacked, n_name, n_extra, n_comment, local = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only for those fields that overflow, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                unpacked, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (unpacked, packed, local))
            extra = extra[4 + n :]
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<26xHH", read(local, 30))
            members[name] = (local + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def parse_record(record: bytes) -> dict:
    """The fields of one unzipped WARC record. Size and digest are the payload's, or for a revisit those it states."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    page = lambda value: int(value.strip("<>").removeprefix(RECORD_ID)) if value and value != f"<{RECORD_ID}>" else None
    return {
        "page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": stated,
        "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")), "payload": None if revisit else payload,
    }


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages at ``path``: one row each, with the payload if asked for."""

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = stored_members(file, file.size())
                for index_name in (m for m in members if m.startswith("indexes/")):
                    file.seek(members[index_name][0])
                    entries = [json.loads(line.split(" ", 2)[2]) for line in file.read(members[index_name][1]).decode().splitlines()]
                    ranges: list[tuple] = []
                    for e in entries:
                        start = members[f"archive/{e['filename']}"][0] + e["offset"]
                        if not ranges or start + e["length"] - ranges[-1][1] > RANGE_BYTES:
                            ranges.append((path, start, []))
                        ranges[-1][2].append(e["length"])
                    yield pd.DataFrame(ranges, columns=["path", "start", "lengths"])

    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *(["payload"] if with_payload else [])]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (row for frame in frames for row in frame.itertuples(index=False)):
            store, name = fs.FileSystem.from_uri(part.path)
            with store.open_input_file(name) as file:
                file.seek(part.start)
                data, at, rows = file.read(int(sum(part.lengths))), 0, []
                for length in part.lengths:
                    rows.append(parse_record(gzip.decompress(data[at : at + length])))
                    at += length
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = materialize(packages.mapInPandas(locate, "path string, start long, lengths array<long>"), "record-ranges")
    payload = ", payload binary" if with_payload else ""
    schema = f"page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long{payload}"
    # The rows are tiny, but each stands for up to RANGE_BYTES of an archive; a number of tasks keeps Spark from merging them.
    tasks = max(1, min(ranges.count(), 8 * ranges.sparkSession.sparkContext.defaultParallelism))
    return ranges.repartition(tasks, "path", "start").mapInPandas(read, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to packages; returns their paths.

    Of pages with equal payloads, that with the largest id becomes a response, the others
    revisit it. A null page is an empty payload. Null ids and urls are left out of the
    record. Of rows repeated with one id, one is the response. No pages make no package.
    """
    grouped = group_copies(pages.select("page_id", "url", "html"), "page_id", "html")
    return write_packages(
        grouped.select("row.*", F.when(~F.col("kept"), F.col("keep_id")).alias("refers_to"), (~F.col("kept")).alias("revisit")), folder
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records as the archives have them."""
    packages = archive_pages(read_table(spark, data_dir, "pages"), new_run_dir(spark, "web-archive"))
    return read_packages(packages, with_payload=False).drop("url")
