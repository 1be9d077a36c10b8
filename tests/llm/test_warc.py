import base64
import gzip
import hashlib
import os

import pytest

from panelcast.llm import warc

PAYLOADS = [b"<p>one</p>", b"", b"WARC/1.1\r\n\r\nfiledesc: x\n", b"<p>one</p>", b"x" * 300_000, b"<p>one</p>"]


def _arc(payloads, version=1, http=True, start=0):
    """A made-up archive."""
    about = f"{version} 0 maker\nfields\n\n".encode()
    data = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about
    for i, payload in enumerate(payloads, start):
        block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + payload if http else payload
        more = "" if version == 1 else "200 - - 0 a.arc "
        data += f"http://site.invalid/{i:03} 192.0.2.7 200102030405{i:02} text/html {more}{len(block)}\n".encode() + block + b"\n"
    return data


@pytest.mark.parametrize("version", [1, 2])
def test_lengths_decide_where_arc_records_end(version):
    for data in (_arc(PAYLOADS, version), gzip.compress(_arc(PAYLOADS, version))):
        records = list(warc.read_arc(data))
        assert [warc.split_http(r.block)[1] for r in records] == PAYLOADS
        assert records[2].fields["url"] == "http://site.invalid/002" and all(r.whole for r in records)
    assert not list(warc.read_arc(data=_arc(PAYLOADS)[:-40]))[-1].whole
    assert list(warc.read_arc(b"")) == []
    with pytest.raises(ValueError):
        list(warc.read_arc(b"no header at all\n"))


def test_dates_are_completed():
    assert warc.iso_date("20010203040506") == "2001-02-03T04:05:06Z"
    assert warc.iso_date("2001") == "2001-01-01T00:00:00Z"
    assert warc.iso_date("-") == "1970-01-01T00:00:00Z"


def test_archives_hold_every_payload_once(spark, tmp_path):
    archives = spark.createDataFrame([(_arc(PAYLOADS),), (_arc(PAYLOADS[::-1], 2, start=6),), (None,), (b"",)], "content binary")
    folder, names = warc.convert_archives(archives, f"file://{tmp_path}/out")
    rows = {r["target_uri"]: r for r in warc.read_archives(spark, folder, names).collect()}
    given = PAYLOADS + PAYLOADS[::-1]
    assert len(rows) == len(given)
    for i, payload in enumerate(given):
        row, first = rows[f"http://site.invalid/{i:03}"], given.index(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        if i == first:
            assert (row["record_type"], row["refers_to_uri"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to_uri"], row["payload"]) == ("revisit", f"http://site.invalid/{first:03}", None)
    assert len({r["record_id"] for r in rows.values()}) == len(given)
    assert os.listdir(tmp_path / "out")


def test_records_that_are_no_http_responses_are_resources(spark, tmp_path):
    archives = spark.createDataFrame([(_arc([b"plain"], http=False),)], "content binary")
    folder, names = warc.convert_archives(archives, f"file://{tmp_path}/out")
    row = warc.read_archives(spark, folder, names).first()
    assert (row["record_type"], bytes(row["payload"])) == ("resource", b"plain")


def test_no_archives_give_no_records(spark, tmp_path):
    folder, names = warc.convert_archives(spark.createDataFrame([], "content binary"), f"file://{tmp_path}/out")
    assert warc.read_archives(spark, folder, names).count() == 0
