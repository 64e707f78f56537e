"""WARC records in ZIP packages, written and read by ranges.

A package is a ZIP file with stored, that is uncompressed, members: archives
(``archive/*.warc`` or ``*.warc.gz``, where each record is compressed on its
own), and indexes below ``indexes/`` with a line per record that ends in a JSON
object with its ``offset`` and ``length`` in the archive ``filename``. Because
members are stored, a record's place in the package is known from the central
directory and the index, and one range read gets it. Nothing is extracted.
Archives that no index names are walked once to find their records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm import files

_ARCHIVE, _INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LONGEST_COMMENT = 65_535
_CHUNK = 1 << 20  # bytes read at once where an archive is walked


# Reading the ZIP format.

@dataclass(frozen=True)
class Member:
    name: str
    stored: bool
    size: int
    header: int  # offset of its local header


def members(source, size: int) -> list[Member]:
    """The members of a ZIP file of ``size`` bytes, from its central
    directory, with 64-bit sizes and offsets where the file has them."""
    tail_start = max(0, size - _LONGEST_COMMENT - 42)
    tail = source.read_at(size - tail_start, tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack("<HII", tail[at + 10:at + 20])
    if tail[at - 20:at - 16] == b"PK\x06\x07":
        end64 = source.read_at(56, struct.unpack("<Q", tail[at - 12:at - 4])[0])
        count, length, start = struct.unpack("<QQQ", end64[32:56])
    directory, at, out = source.read_at(length, start), 0, []
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only of those fields that are full
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        out.append(Member(name, method == 0, packed, header))
        at += 46 + n_name + n_extra + n_comment
    return out


def _data_start(source, member: Member) -> int:
    n_name, n_extra = struct.unpack("<HH", source.read_at(4, member.header + 26))
    return member.header + 30 + n_name + n_extra


def _index_lines(source, index: Member) -> Iterator[dict]:
    """The JSON objects of an index, which may be compressed. Whatever stands
    before an object, such as a sort key and a time, is left out."""
    data = source.read_at(index.size, _data_start(source, index))
    if index.name.endswith(".gz"):
        data = gzip.decompress(data)
    for line in data.splitlines():
        at = line.find(b"{")
        if at >= 0 and not line.startswith(b"!"):
            yield json.loads(line[at:])


def _walk(source, start: int, size: int) -> Iterator[tuple[int, int]]:
    """Offset and length of each record of an archive of ``size`` bytes."""
    at, end = start, start + size
    while at < end:
        if source.read_at(2, at) == b"\x1f\x8b":
            unpack, read = zlib.decompressobj(31), at
            while not unpack.eof:
                data = source.read_at(min(_CHUNK, end - read), read)
                if not data:
                    raise ValueError("the last record of an archive is cut off")
                read += len(data)
                left, full = data, True
                while (left or full) and not unpack.eof:  # bounded, however well it is compressed
                    full = len(unpack.decompress(left, _CHUNK)) == _CHUNK
                    left = unpack.unconsumed_tail
            length = read - len(unpack.unused_data) - at
        else:
            head = b""
            while b"\r\n\r\n" not in head:
                data = source.read_at(min(_CHUNK, end - at - len(head)), at + len(head))
                if not data:
                    raise ValueError("the last record of an archive is cut off")
                head += data
            head = head.partition(b"\r\n\r\n")[0]
            length = len(head) + 4 + int(_headers(head)["content-length"]) + 4
        yield at, length
        at += length


def locate_records(source, size: int) -> list[tuple[int, int]]:
    """Offset and length of every record of a package."""
    found = [m for m in members(source, size) if m.stored]
    archives = {m.name: m for m in found if m.name.endswith((".warc", ".warc.gz"))}
    if not archives:
        raise ValueError("the package has no stored archive")
    short = {name.rpartition("/")[2]: name for name in archives}
    places = {name: set() for name in archives}
    for index in found:
        if not index.name.startswith("indexes/") or not index.name.removesuffix(".gz").endswith(
                (".cdx", ".cdxj", ".jsonl")):
            continue
        for x in _index_lines(source, index):
            name = short.get(x.get("filename", next(iter(short))).rpartition("/")[2])
            if name and "offset" in x and "length" in x:
                places[name].add((int(x["offset"]), int(x["length"])))
    out = []
    for name, archive in archives.items():
        start = _data_start(source, archive)
        out += ([(start + at, n) for at, n in sorted(places[name])] if places[name]
                else _walk(source, start, archive.size))
    return out


# Records.

def record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One WARC record: a response with its payload, or, if it refers to
    another page, a revisit with the response's headers alone. Pages without a
    key get a random record id; pages without an address have their record id
    as address."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if key is None else f"urn:page:{quote(key)}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
        "WARC-Target-URI": name if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{quote(refers_to)}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def parse(data: bytes) -> dict:
    """The columns of a record. A response whose payload doesn't fit its
    SHA-256 digest is an error; digests of other kinds are not checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    block, http = rest[:int(warc["content-length"])], {}
    if warc.get("content-type", "").startswith("application/http"):
        lines, _, block = block.partition(b"\r\n\r\n")
        http = _headers(lines)
    name, url, revisit = warc["warc-record-id"].strip("<>"), warc.get("warc-target-uri"), warc["warc-type"] == "revisit"
    digest = warc.get("warc-payload-digest", "").removeprefix("sha256:") or None
    plain = not revisit and "transfer-encoding" not in http
    if plain and digest and ":" not in digest and hashlib.sha256(block).hexdigest() != digest.lower():
        raise ValueError(f"damaged record {name}")
    length = http.get("content-length") if revisit else len(block)
    return {"record_id": name, "url": None if url == name else url, "date": warc.get("warc-date"),
            "record_type": warc["warc-type"], "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": None if length is None else int(length),
            "payload": None if revisit else block}


# Jobs.

def with_references(pages: DataFrame, id_column: str = "page_id", text_column: str = "html",
                    least_bytes: int = 100) -> DataFrame:
    """``pages`` with ``payload_digest`` and ``refers_to``: of pages with equal
    payloads of at least ``least_bytes``, all but that with the smallest id
    refer to it. Null ids refer to others but never are referred to."""
    own = [c for c in pages.columns if c not in ("payload_digest", "refers_to")]
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = pages.select(F.struct(*own).alias("row"), F.octet_length(text).alias("bytes"),
                         F.struct(F.col(id_column).alias("id"), F.sha2(text.cast("binary"), 256).alias("digest")).alias("page"))
    narrow = keyed.where(F.col("bytes") >= least_bytes).select("page.id", "page.digest")
    first = (narrow.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    later = (narrow.join(first, "digest").where("id is null or id != first").distinct()
             .select(F.struct("id", "digest").alias("page"), F.col("first").alias("refers_to")))
    return keyed.join(later, "page", "left").select(
        *[F.col("row")[c].alias(c) for c in own], F.col("page.digest").alias("payload_digest"), "refers_to")


def write_packages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   text_column: str = "html") -> DataFrame:
    """Write a record for every row of ``with_references``; each task writes
    one package. One row per package: ``path`` and ``n_records``. A null text
    is an empty payload. All records are dated to the start of the job. An
    empty table gives no packages."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = files.new_folder(pages.sparkSession, "packages")
    source = pages.select(*[F.col(c).cast("string").alias(n) for c, n in (
        (id_column, "key"), (url_column, "url"), (text_column, "text"), ("payload_digest", "digest"),
        ("refers_to", "refers_to"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.wacz"
        rows = (row for batch in batches for at in range(0, batch.num_rows, 100)
                for row in batch.slice(at, 100).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        index, offset = [], 0
        with files.create(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
                row = first
                while row is not None:
                    data = gzip.compress(record(row["key"], row["url"], (row["text"] or "").encode(),
                                                row["digest"], row["refers_to"], date), 1, mtime=0)
                    archive.write(data)
                    index.append(f'{{"filename": "{_ARCHIVE}", "offset": {offset}, "length": {len(data)}}}\n')
                    offset += len(data)
                    row = next(rows, None)
            with package.open(_INDEX, "w", force_zip64=True) as lines:
                lines.writelines(x.encode() for x in index)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["path", "n_records"])

    return files.stored(source.mapInArrow(write, "path string, n_records long"), "packages")


def read_packages(packages: DataFrame, at_once: int = 16_000_000) -> DataFrame:
    """All records of the packages whose ``path`` is given, those of other
    writers too: ``record_id``, ``url``, ``date``, ``record_type``,
    ``refers_to`` (a record id), ``payload_digest`` (bare if SHA-256),
    ``payload_bytes`` and ``payload`` (null for revisits). ``page`` and
    ``refers_to_page`` are the page ids that ``write_packages`` was given, null
    for records without one."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_random(path) as source:
                    found = locate_records(source, source.size())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(found), pa.string()), pa.array([a for a, _ in found], pa.int64()),
                     pa.array([n for _, n in found], pa.int64())], ["path", "offset", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source, rows, held = None, None, [], 0
        for batch in batches:
            for place in batch.to_pylist():
                if place["path"] != opened:
                    opened, source = place["path"], files.open_random(place["path"])
                data = source.read_at(place["length"], place["offset"])
                data = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data
                rows.append(parse(data))
                held += len(data)
                if held >= at_once:
                    yield pa.RecordBatch.from_pylist(rows, columns)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, columns)

    columns = pa.schema([*((c, pa.string()) for c in ("record_id", "url", "date", "record_type", "refers_to",
                                                      "payload_digest")),
                         ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    places = files.stored(packages.select("path").repartition("path").mapInArrow(
        locate, "path string, offset long, length long"), "places")
    records = (places.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset").mapInArrow(
        read, "record_id string, url string, date string, record_type string, refers_to string, "
              "payload_digest string, payload_bytes long, payload binary"))

    def page(name: str) -> Column:
        return F.when(F.col(name).startswith("urn:page:"), F.url_decode(F.substring(name, 10, 1 << 30)))
    return records.withColumns({"page": page("record_id"), "refers_to_page": page("refers_to")})
