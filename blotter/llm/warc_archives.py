"""Web pages as WARC records inside ZIP packages, and their random-access reader.

Each task writes one package: a stored member with gzip-compressed WARC
records, and an index member with the place of every record.  The reader
parses the central directory at the end of a package (the 64-bit one where
sizes need it), finds the stored members, and reads byte ranges of records in
parallel; nothing is extracted.

A payload that several pages share is kept once, with the largest page key;
the other pages become revisit records that refer to it.  Defined results: a
null page counts as empty; a null address is left out of its record.  A page
without a key is always a response, under a random record name.  Rows that
repeat a key get a record each.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from blotter.llm.tables import saved
from blotter.session import new_output_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RANGE_BYTES = 8 << 20
RANGES = 16                    # ranges that one task reads
BREAKS = str.maketrans({"\r": "%0D", "\n": "%0A"})


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC record; ``original`` is the page whose response holds the payload, if another."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if original is None else http
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
              f"WARC-Record-ID: <{uuid.uuid4().urn if page is None else f'urn:page:{page}'}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {url.translate(BREAKS)}")
    if original is not None:
        fields += [f"WARC-Refers-To: <urn:page:{original}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one uncompressed record, with its payload (None for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "").startswith("<urn:page:") else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "payload_bytes": length, "payload_digest": digest, "refers_to": number("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address such as file:///, hdfs:// or s3://."""
    return fs.FileSystem.from_uri(uri if uri.startswith("/") or "://" in uri else uri.replace(":", "://", 1))


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, original) rows; returns the package paths.

    A repeated task writes a new file, and only the paths of tasks that ended
    are returned, so lost executors leave no half-read package behind.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, name = open_store(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        index, at = [], 0
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while first is not None:
                    for page, url, html, original in zip(*(first[c] for c in ("page_id", "url", "html", "original"))):
                        page, original = (None if pd.isna(x) else int(x) for x in (page, original))
                        data = gzip.compress(record(page, url, (html or "").encode(), original), 3, mtime=0)
                        member.write(data)
                        index.append(json.dumps({"page": page, "offset": at, "length": len(data)}))
                        at += len(data)
                    first = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pd.DataFrame({"path": [path]})

    # Keys travel as text, since pandas turns integers beside a null into floats.
    return saved(pages.select(F.col("page_id").cast("string"), "url", "html", F.col("original").cast("string"))
                 .mapInPandas(write, "path string"), "warc_paths")


def members(read_range, size: int) -> dict[str, tuple[int, int]]:
    """Name -> (start of data, length) of the stored members of a ZIP package.

    ``read_range(start, length)`` returns bytes of the package.
    """
    tail_at = max(0, size - 65_557)
    tail = read_range(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        locator = read_range(tail_at + end - 20, 20)
        end64 = read_range(struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, start = struct.unpack_from("<3Q", end64, 32)
    directory, at, found = read_range(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_len, extra_len, note_len = struct.unpack_from("<2I3H", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra, x = directory[at + 46 + name_len:at + 46 + name_len + extra_len], 0
        while x + 4 <= len(extra):      # 64-bit values stand in this order, where the short ones are full
            kind, width = struct.unpack_from("<2H", extra, x)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, x + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            x += 4 + width
        if method == 0:
            name_size, extra_size = struct.unpack("<2H", read_range(header + 26, 4))
            found[name] = (header + 30 + name_size + extra_size, packed)
        at += 46 + name_len + extra_len + note_len
    return found


def _reader(path: str):
    store, name = open_store(path)
    source = store.open_input_file(name)
    return source, lambda start, length: source.read_at(length, start)


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages at ``path``.

    Without ``payloads``, those of responses are still read and checked, but not returned.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            source, read = _reader(path)
            with source:
                inside = members(read, source.size())
                base, _ = inside[RECORDS]
                begin, lengths = base, []
                for line in read(*inside[INDEX]).splitlines():
                    place = json.loads(line)
                    lengths.append(place["length"])
                    end = base + place["offset"] + place["length"]
                    if end - begin >= RANGE_BYTES:
                        yield pd.DataFrame({"path": [path], "start": [begin], "lengths": [lengths]})
                        begin, lengths = end, []
                if lengths:
                    yield pd.DataFrame({"path": [path], "start": [begin], "lengths": [lengths]})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        for b in batches:
            for path, start, lengths in zip(b["path"], b["start"], b["lengths"]):
                source, read = _reader(path)
                with source:
                    data, at, rows = read(int(start), int(sum(lengths))), 0, []
                for n in lengths:
                    rows.append(parse_record(gzip.decompress(data[at:at + n])))
                    if not payloads:
                        rows[-1]["payload"] = None
                    at += n
                yield pd.DataFrame(rows, columns=names, dtype=object)

    parts = saved(packages.mapInPandas(ranges, "path string, start bigint, lengths array<bigint>"), "record_ranges")
    # A range is a short row that stands for megabytes, so the number of tasks follows the ranges, not the rows' size.
    tasks = max(-(-parts.count() // RANGES), parts.sparkSession.sparkContext.defaultParallelism)
    return parts.repartition(tasks, "path", "start").mapInPandas(
        records, "page_id bigint, url string, record_type string, payload_bytes bigint, "
                 "payload_digest string, refers_to bigint, payload binary")


def archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write (page_id, url, html) pages to packages and return the package paths."""
    pages = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    digests = saved(pages.select("page_id", "digest"), "page_digests")
    keepers = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    roles = digests.join(keepers, "digest").where("page_id <> original").distinct()
    return write_packages(pages.join(roles, ["page_id", "digest"], "left"),
                          folder or new_output_dir(pages.sparkSession, "warc"))
