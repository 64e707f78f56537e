"""Packages as other writers make them, and tables with odd columns. All
records are made up for the tests."""

import gzip
import io
import json
import random
import zipfile

import pytest

from gridiron.llm import web_archive


def _record(kind, name, body, http=True):
    block = (b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" if http else b"") + body
    kind_of = "application/http; msgtype=response" if http else "application/warc-fields"
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
            f"WARC-Target-URI: http://x/{name}\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Type: {kind_of}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("index", [None, "indexes/index.cdx.gz", "indexes/all.cdxj"])
def test_other_member_names(spark, tmp_path, packed, index):
    draw = random.Random(2)
    large = draw.randbytes(3_000_000) + b"\0" * 5_000_000
    records = [_record("warcinfo", "a", b"software: x\r\n", http=False), _record("response", "b", b"<p>one"),
               _record("response", "c", large), _record("response", "d", b"")]
    archive, lines = io.BytesIO(), []
    for n, data in enumerate(records):
        data = gzip.compress(data) if packed else data
        place = {"offset": str(archive.tell()), "length": str(len(data)), "filename": "crawl-7.warc" + ".gz" * packed}
        lines.append(f"com,x)/{n} 20200101000000 {json.dumps(place)}\n")
        archive.write(data)
    path = str(tmp_path / "other.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/crawl-7.warc" + ".gz" * packed, archive.getvalue())
        if index:
            text = "".join(lines).encode()
            package.writestr(index, gzip.compress(text) if index.endswith(".gz") else text)
    rows = {r.record_id: r for r in web_archive.read_packages(spark.createDataFrame([(path,)], "path string")).collect()}
    assert {k: bytes(r.payload) for k, r in rows.items()} == {
        "urn:uuid:a": b"software: x\r\n", "urn:uuid:b": b"<p>one", "urn:uuid:c": large, "urn:uuid:d": b""}
    assert {r.page for r in rows.values()} == {None} and rows["urn:uuid:b"].payload_digest == "sha1:ABC"
    assert (rows["urn:uuid:b"].url, rows["urn:uuid:b"].date) == ("http://x/b", "2020-01-01T00:00:00Z")


def test_columns_named_like_internal_ones_and_no_rows(spark):
    html = "<p>" + "x" * 200
    pages = spark.createDataFrame([(1, "u", html, "r", "p", 5, "d"), (2, "u", html, "r", "p", 5, "d")],
                                  "page_id long, url string, html string, row string, page string, bytes int, digest string")
    rows = web_archive.with_references(pages).orderBy("page_id").collect()
    assert [(r.page_id, r.row, r.page, r.bytes, r.digest, r.refers_to) for r in rows] == [
        (1, "r", "p", 5, "d", None), (2, "r", "p", 5, "d", 1)]
    packages = web_archive.write_packages(web_archive.with_references(pages.limit(0)))
    assert web_archive.read_packages(packages).count() == 0
