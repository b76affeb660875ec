"""Archives written and read back, and damaged ones."""

from struct import pack

import pytest
import zstandard
from pyspark.errors import PythonException

from dockwise.llm import warc
from dockwise.storage import fresh_path

PAGES = "page_id long, url string, html string, path string, content string"
LONG = "<p>long</p>" * 300_000


def archived(spark, rows, **options):
    path = fresh_path(spark, "archives")
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)
    warc.write_archives(pages.repartition(3), path, **options)
    return warc.read_archives(spark, path)


def test_round_trip(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 50} é</p>" * (1 + i % 50)) for i in range(120)]
    # Odd pages: no address, line breaks in the address, no content, no id, a repeated row, a very long text.
    rows += [(200, None, "x"), (201, "http://b.example/\r\nHost: c", "y"), (202, "u", None), (203, "u", ""), (None, "u", "z"),
             (204, "u", "twice"), (204, "u", "twice"), (205, "u", LONG), (206, "u", LONG)]
    got = archived(spark, rows).collect()
    largest = {}
    for page, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    want = []
    for page, _, html in rows:
        payload, first = (html or "").encode(), largest[html or ""]
        revisit = page is not None and page < first
        want.append((f"urn:x-page:{'' if page is None else page}", "revisit" if revisit else "response",
                     f"urn:x-page:{first}" if revisit else None, len(payload), warc.digest(payload), None if revisit else payload))
    fields = ("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    assert sorted((tuple(r[f] if f != "payload" or r[f] is None else bytes(r[f]) for f in fields) for r in got), key=str) == sorted(want, key=str)
    assert {r.target_uri for r in got if r.record_id in ("urn:x-page:200", "urn:x-page:201")} == {None, "http://b.example/%0D%0AHost:%20c"}


def test_small_pages_can_stay_whole(spark):
    kinds = {r.record_id: r.record_type for r in archived(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], least_bytes=3).collect()}
    assert kinds == {"urn:x-page:1": "response", "urn:x-page:2": "response", "urn:x-page:3": "revisit", "urn:x-page:4": "response"}


def test_empty_table(spark):
    assert archived(spark, [(1, "u", "a")]).limit(0).count() == 0
    path = fresh_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_archives(spark, path).count() == 0


def record(**changes):
    """A record invented for the test, with header values replaced or removed."""
    values = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2020-01-01T00:00:00Z", "Content-Length": "5"}
    values |= {k.replace("_", "-"): v for k, v in changes.items()}
    lines = "".join(f"{k}: {v}\r\n" for k, v in values.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\nhello\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_in_the_leading_frame(packed):
    content = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:" * 3
    writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content))
    stored = zstandard.compress(content) if packed else content
    archive = pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored + writer.compress(record()) * 2
    assert [r["payload"] for _, r in warc.read_records(archive)] == [b"hello"] * 2


@pytest.mark.parametrize("damaged", [
    record(Content_Length="4"), record(Content_Length="6"), record(WARC_Date=None), record(WARC_Payload_Digest="sha1:AAAA"), record()[:-1], b"", record() * 2])
def test_damaged_records_fail(damaged):
    with pytest.raises(ValueError, match="record at byte 0"):
        list(warc.read_records(zstandard.compress(damaged)))


def test_cut_archive_fails(spark, tmp_path):
    whole = zstandard.compress(record())
    assert len(list(warc.read_records(whole))) == 1
    (tmp_path / "cut.warc.zst").write_bytes(whole[:-3])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()
