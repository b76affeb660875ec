"""Web pages in WARC archives compressed with Zstandard: writing and reading.

An archive (``.warc.zst`` by layout) begins with a skippable frame that holds
a compression dictionary; every record then is one frame, so records can be
decoded one by one.  Of pages with the same content one is stored as
``response``; the others are ``revisit`` records that refer to it and keep its
size and digest, but not the content.

Spark's own text writer commits the files, so archives can lie on any storage
that Spark reaches, and a lost task leaves none half-written.  The writer wants
a separator between rows; an empty skippable frame serves, which any decoder
passes over.

Odd input: a null page is empty; pages without an id are stored without one and
nothing refers to them; of repeated rows of the page that others refer to, each
is a response; a null address is left out; an empty table gives no records.
An archive is read by one task, which has to hold it in compressed form.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha1
from struct import pack, unpack_from

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.batches import text_bytes, text_steps

#: Pages that the dictionary is trained on, at most, and its size in bytes.
SAMPLE_PAGES = 400
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
EMPTY_FRAME = pack("<II", SKIPPABLE_MAGICS[0], 0).decode("ascii")
PAGE_URN = "urn:x-page:"

RECORD = ("path string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives label payloads."""
    return base64.b32encode(sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, and thereby the payload's size, alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": refers_to is not None and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to is not None and f"<{PAGE_URN}{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if they are too few to learn from."""
    sample = pages.select("page_id", "url", "html").orderBy(F.xxhash64("page_id", "url"), "page_id").limit(SAMPLE_PAGES)
    # Beginnings are enough here: a dictionary helps with what a record starts with.
    records = [_record(r.page_id, r.url, r.html.encode(), None, "") for r in sample.select(
        "page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, DICTIONARY_BYTES).alias("html")).toLocalIterator()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _with_types(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, url, html, refers_to): pages with the one they revisit, which has the largest id of equal ones."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    content = F.sha2(html, 256)
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), content.alias("content"), F.octet_length(html).alias("n"))
    responses = known.where(F.col("n") >= least_bytes).groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("uses"))
    revisits = known.join(responses.where("uses > 1").drop("uses"), "content").where(
        "page_id is null or page_id < refers_to").select(F.col("page_id").alias("_id"), F.col("content").alias("_content"), "refers_to").distinct()
    # Texts move once, by their own page's id, so that pages that very many others equal don't meet in one task.
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), content.alias("content")).join(
        revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left").select(
        "page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as archives into the new folder ``path``, one per partition.

    Pages of at least ``least_bytes`` that equal another one become revisits.
    """
    dictionary = train_dictionary(pages)

    def compress(batches):
        used = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer, first = zstandard.ZstdCompressor(level=LEVEL, dict_data=used, write_checksum=True), bool(dictionary)
        for batch in batches:
            for part in text_steps([batch], "html"):
                frames = [writer.compress(_record(page, url, html, refers_to, date)) for page, url, html, refers_to in zip(
                    part.column("page_id").to_pylist(), part.column("url").to_pylist(), text_bytes(part, "html"),
                    part.column("refers_to").to_pylist())]
                if first and frames:
                    frames.insert(0, pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    first = False
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = _with_types(pages, least_bytes).mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)


def frames(archive: memoryview) -> Iterator[tuple[int, int, int]]:
    """(magic number, start, end) of each Zstandard frame, found from block sizes without decoding."""
    at = 0
    while at < len(archive):
        magic, size = unpack_from("<II", archive, at)
        if magic in SKIPPABLE_MAGICS:
            end = at + 8 + size
        elif magic == FRAME_MAGIC:
            end, last = at + zstandard.frame_header_size(archive[at:at + 18]), False
            while not last:
                block = int.from_bytes(archive[end:end + 3], "little")
                last = block & 1
                end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)  # a run of one byte is stored as that byte
            end += 4 * zstandard.get_frame_parameters(archive[at:at + 18]).has_checksum
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if end > len(archive):
            raise ValueError(f"the frame at byte {at} is cut off")
        yield magic, at, end
        at = end


def _headers(lines: bytes) -> dict[str, str]:
    named = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in named}


def parse_record(record: bytes) -> dict[str, object]:
    """A record's fields; raises ValueError if its headers, lengths or digest don't fit."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no WARC header")
    header = _headers(lines)
    if absent := {"warc-type", "warc-record-id", "warc-date", "content-length"} - header.keys():
        raise ValueError(f"missing header {min(absent)}")
    length = int(header["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes instead of {length}")
    payload, size, kind = rest[:length], length, header["warc-type"]
    if header.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = int(_headers(http).get("content-length", len(payload)))
    stated = header.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        payload = None
    elif size != len(payload) or stated and stated != digest(payload):
        raise ValueError("the payload doesn't fit its length or digest")
    return {"record_id": header["warc-record-id"].strip("<>"), "record_type": kind, "target_uri": header.get("warc-target-uri"),
            "refers_to": header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None,
            "payload_bytes": size, "payload_digest": stated or None, "payload": payload}


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, object]]]:
    """(offset, fields) of each record of an archive."""
    view, reader = memoryview(archive), zstandard.ZstdDecompressor()
    for magic, start, end in frames(view):
        if magic == DICTIONARY_MAGIC and not start:
            dictionary = bytes(view[start + 8:end])
            if dictionary[:4] == pack("<I", FRAME_MAGIC):  # it may be compressed itself
                dictionary = reader.decompressobj().decompress(dictionary)
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        elif magic == FRAME_MAGIC:
            try:
                yield start, parse_record(reader.decompressobj().decompress(view[start:end]))
            except (ValueError, zstandard.ZstdError) as error:
                raise ValueError(f"record at byte {start}: {error}") from error


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder; the job fails on the first damaged one.

    Columns: path, offset, record_id, record_type, target_uri, refers_to,
    payload_bytes and payload_digest (of the full payload, for revisits, too)
    and payload, which is null for revisits and if ``payloads`` is false.
    """
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (f.split() for f in RECORD.split(", "))])

    def read(batches):
        for batch in batches:
            for place, archive in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for offset, record in read_records(archive.as_buffer()):
                    held += record["payload_bytes"]
                    rows.append({"path": place, "offset": offset, **record, "payload": record["payload"] if payloads else None})
                    if held > 4 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD)


def page_id(urn: str):
    """The id of a page from a record's or reference's name."""
    return F.substring_index(F.col(urn), ":", -1).try_cast("long")
