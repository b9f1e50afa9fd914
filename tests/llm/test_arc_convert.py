import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from adledger.llm.arc_convert import arc_records, convert_archives, read_arc, with_originals

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
EXTRA = {1: "", 2: "200 - - 0 made-up.arc "}
HEAD = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def archive(version, records):
    """An invented ARC file of the given version."""
    about = f"{version} 0 Nobody\n{FIELDS[version]}\n".encode()
    records = [(f"filedesc://made-up-{version}.arc", "19990101", "text/plain", about), *records]
    out = b""
    for url, date, kind, block in records:
        out += f"{url} 192.0.2.7 {date} {kind} {EXTRA[version]}{len(block)}\n".encode() + block + b"\n"
    return out


def test_header_lines_of_both_versions():
    records = [
        ("http://a.example/x y", "20010203040506", "text/html", HEAD + b"one\n\ntwo\xff"),
        ("http://a.example/empty", "200102030405", "text/html", HEAD),
        ("dns:a.example", "20010203040506", "text/dns", b"a.example. 1 IN A 192.0.2.7"),
    ]
    for version in (1, 2):
        info, page, empty, dns = arc_records(archive(version, records))
        assert (info["type"], info["date"]) == ("warcinfo", "1999-01-01T00:00:00Z")
        assert (page["type"], page["url"], page["ip"]) == ("response", "http://a.example/x y", "192.0.2.7")
        assert (page["head"], page["payload"]) == (HEAD, b"one\n\ntwo\xff")
        assert page["payload_digest"] == b32encode(sha1(b"one\n\ntwo\xff").digest()).decode()
        assert (empty["payload"], empty["date"]) == (b"", "2001-02-03T04:05:00Z")
        assert (dns["type"], dns["content_type"], dns["payload"][:9]) == ("resource", "text/dns", b"a.example")
        assert len({r["record_id"] for r in (info, page, empty, dns)}) == 4


def test_damaged_archives_lose_nothing():
    whole = archive(1, [("http://a.example/", "20010203040506", "text/html", HEAD + b"body")])
    *_, last = arc_records(whole[:-4])
    assert (last["payload"], last["truncated"]) == (b"b", "length")
    *_, last = arc_records(whole + b"no length here\nrest")
    assert (last["type"], last["payload"]) == ("metadata", b"no length here\nrest")
    assert list(arc_records(b"")) == []


@pytest.fixture
def archives(tmp_path):
    folder = tmp_path / "arc"
    folder.mkdir()
    pages = [(f"http://a.example/{i}", f"200{i}0203040506", "text/html", HEAD + body)
             for i, body in enumerate([b"same", b"other \x00\xff\r\n\r\nWARC/1.1\r\n", b"same", b"", b"same", b""])]
    (folder / "one.arc").write_bytes(archive(1, pages[:3]))
    (folder / "two.arc.gz").write_bytes(gzip.compress(archive(2, pages[3:])))
    (folder / "none.arc").write_bytes(b"")
    return str(folder)


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_converted_files_keep_every_record(spark, archives, tmp_path, least_bytes):
    written = convert_archives(spark, archives, str(tmp_path / "warc"), least_bytes=least_bytes)
    before = {r.record_id: r for r in read_arc(spark, archives).collect()}
    after = {r.record_id: r for r in written.collect()}
    assert set(before) == set(after)
    for key, record in after.items():
        source = before[key]
        assert [record[c] for c in ("url", "date", "ip", "head", "payload_digest")] == [
            source[c] for c in ("url", "date", "ip", "head", "payload_digest")
        ]
        assert record.payload == (None if record.type == "revisit" else source.payload)
    page = {r.url[-1]: r for r in after.values() if r.url}
    assert {p for p, r in page.items() if r.type == "revisit"} == ({"2", "4", "5"} if least_bytes == 0 else {"2", "4"})
    assert {page[p].refers_to for p in "24"} == {page["0"].record_id}
    resolved = {r.url[-1]: r for r in with_originals(written).collect() if r.url}
    assert [resolved[p].payload_bytes for p in "012345"] == [4, 22, 4, 0, 4, 0]
    assert [p for p, r in resolved.items() if r.original] == [p for p in resolved if page[p].type == "revisit"]
