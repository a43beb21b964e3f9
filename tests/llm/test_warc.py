"""The web archive: whole records back, and each payload kept once; all pages are made up for the tests."""

import gzip
from hashlib import sha1
from pathlib import Path

import pytest

from hotgrid.llm import warc

LONG = "<p>é漢🙂</p>\r\n\r\nWARC/1.1\r\n" * 60
PAGES = [
    (3, "http://a/", LONG), (9, "http://b/\r\nx", LONG), (5, None, LONG), (5, None, LONG), (7, "http://c/", "short"), (8, "http://d/", "short"),
    (1, "u", None), (2, "u", ""), (None, "u", LONG + "."), (4, "u", "y" * 1000), (6, "u", "y" * 1000), (10, "u", "z" * 999), (11, "u", "z" * 999),
]


@pytest.fixture(scope="module")
def archive(spark):
    return warc.archive_pages(spark.createDataFrame([(*p, "x", b"y") for p in PAGES], "page_id long, url string, html string, digest string, payload binary").repartition(3))


def test_records_say_which_one_has_the_payload(archive):
    got = sorted((r.page_id or 0, r.url, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, bytes(r.payload)) for r in warc.read_archive(archive).collect())
    revisits = {3: 9, 5: 9, 4: 6}
    want = []
    for page, url, html in PAGES:
        data = (html or "").encode()
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        want.append((page or 0, url, "revisit" if page in revisits else "response", revisits.get(page), sha1(data).hexdigest(), len(data), data))
    assert got == sorted(want, key=lambda r: (r[0], r[1] or ""))
    assert archive.payloads.count() == len({html or "" for _, _, html in PAGES})


def test_files_can_be_read_record_by_record(archive, tmp_path):
    warc.write_warc(warc.read_archive(archive), str(tmp_path / "out"))
    data, found = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path, "out").glob("*.gz")), []
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block, end = rest[: int(fields["Content-Length"])], int(fields["Content-Length"]) + 4
        assert head.startswith(b"WARC/1.1") and rest[end - 4 : end] == b"\r\n\r\n"
        body = block.split(b"\r\n\r\n", 1)[1]
        assert (fields["WARC-Type"] == "revisit" and body == b"") or "sha1:" + sha1(body).hexdigest() == fields["WARC-Payload-Digest"]
        found.append(fields["WARC-Record-ID"])
        data = rest[end:]
    assert len(found) == len(PAGES) and "<urn:page:9>" in found


def test_damaged_payloads_are_found(archive, spark):
    damaged = warc.Archive(archive.payloads.selectExpr("digest", "cast(concat(cast(payload as string), 'x') as binary) payload"), archive.records)
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(damaged).select("payload_digest").collect()


def test_empty_table(spark):
    assert warc.read_archive(warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
