"""Web archives in seekable Zstandard bundles.

WARC records are grouped into frames that decompress on their own.  Each
bundle ends in a seek table of its frames, so one record is read by its place:
bundle, frame and offset within the decompressed frame.
"""

from __future__ import annotations

import hashlib
import re
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The seekable format's magic numbers: of the frame that holds the seek table
#: and of its last four bytes, little-endian.
TABLE_MAGIC, END_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: Spark's text writer puts a separator after each row.  The last three bytes
#: of a bundle are this one character, so it serves as separator and each
#: bundle, written as a row and file of its own, is complete.
LAST_BYTES = struct.pack("<I", END_MAGIC)[1:].decode()
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are always stored.
SMALLEST_REVISIT = 100


def record_id(page_id: int | None) -> str:
    """A page's record identifier; pages without an id share one."""
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of ``refers_to`` without its
    payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8", "replace") + block + b"\r\n\r\n"


def bundle(frames: list[tuple[bytes, int]]) -> bytes:
    """Join (compressed frame, decompressed size) pairs and their seek table."""
    entries = b"".join(struct.pack("<II", len(data), size) for data, size in frames)
    table = entries + struct.pack("<IBI", len(frames), 0, END_MAGIC)
    return b"".join(data for data, _ in frames) + struct.pack("<II", TABLE_MAGIC, len(table)) + table


def frame_places(data: bytes) -> list[tuple[int, int]]:
    """(start, end) of each frame in a bundle, from its seek table."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != END_MAGIC:
        raise ValueError("The bundle does not end in a seek table.")
    places, start = [], 0
    for size, _ in struct.iter_unpack("<II", data[-9 - 8 * count:-9]):
        places.append((start, start + size))
        start += size
    return places


def records(frame: bytes):
    """(offset, headers, HTTP headers, payload) of each record in a frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        block = frame[end + 4:end + 4 + int(headers["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield at, headers, http.decode(), payload
        at = end + 4 + len(block) + 4


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                  frame_bytes: int = 1 << 20, bundle_bytes: int = 8 << 20) -> None:
    """Write a record for every page to bundles in folder ``path``.

    ``pages`` needs ``page_id, url, html``; other columns are ignored.  The
    payload is the HTML in UTF-8, empty where null.  Of equal payloads from
    100 bytes on, that with the least ``page_id`` is stored and the others
    refer to it; smaller ones are stored each.  Rows that repeat a ``page_id``
    are written each, under the same record identifier, and so are rows whose
    ``page_id`` is null; a reference and its payload digest together name one
    payload.  Frames hold about ``frame_bytes`` and bundles about
    ``bundle_bytes``; larger pages have their own.  An empty table gives no
    bundles.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = own.filter(F.octet_length("html") >= SMALLEST_REVISIT).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = (large.join(first, "digest").filter("NOT page_id <=> refers_to")
             .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct())

    def bundled(batches):
        import pyarrow as pa
        import zstandard

        press, frames, waiting = zstandard.ZstdCompressor(level=3), [], []

        def row():
            data = bundle(frames)[:-len(LAST_BYTES.encode())]
            frames.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["bundle"])

        def close_frame():
            data = b"".join(waiting)
            frames.append((press.compress(data), len(data)))
            waiting.clear()

        size = 0
        for batch in batches:
            for page, url, text, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                record = warc_record(page, url, text.encode("utf-8", "replace"), digest, refers_to, date)
                if waiting and size + len(record) > frame_bytes:
                    close_frame()
                    size = 0
                    if sum(len(data) for data, _ in frames) >= bundle_bytes:
                        yield row()
                waiting.append(record)
                size += len(record)
        if waiting:
            close_frame()
        if frames:
            yield row()

    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    rows = own.join(again, same, "left").select("page_id", "url", "html", "digest", "refers_to")
    (rows.mapInArrow(bundled, "bundle binary").select(F.col("bundle").cast("string").alias("value"))
     .write.option("lineSep", LAST_BYTES).option("maxRecordsPerFile", 1).text(path))


INDEX_SCHEMA = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
                "intact boolean, bundle string, frame int, offset long")


def _bundles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).filter("length > 0").select(F.col("path").alias("bundle"), "content")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all bundles back: what each record says of its payload, whether a
    stored payload has the stated size and digest, and the record's place."""

    def indexed(batches):
        import pyarrow as pa
        import zstandard

        unpress = zstandard.ZstdDecompressor()
        page = re.compile(r"<urn:page:(?:(-?\d+)|none)>")
        for batch in batches:
            for name, content in zip(*(column.to_pylist() for column in batch.columns)):
                for number, (start, end) in enumerate(frame_places(content)):
                    rows = []
                    for offset, headers, http, payload in records(unpress.decompress(content[start:end])):
                        size = int(re.search(r"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        refers_to = page.fullmatch(headers.get("WARC-Refers-To", ""))
                        intact = bool(refers_to) or (len(payload) == size and hashlib.sha256(payload).hexdigest() == digest)
                        own = page.fullmatch(headers["WARC-Record-ID"])[1]
                        rows.append((int(own) if own else None, headers["WARC-Type"],
                                     int(refers_to[1]) if refers_to else None, size, digest, intact, name, number, offset))
                    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int32(), pa.int64())
                    names = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "intact", "bundle", "frame", "offset")
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return _bundles(spark, path).mapInArrow(indexed, INDEX_SCHEMA)


def fetch_payloads(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """``page_id, payload`` of the stored records at ``places`` (rows of the
    index): only their frames are decompressed."""

    def fetched(batches):
        import pyarrow as pa
        import zstandard

        unpress = zstandard.ZstdDecompressor()
        for batch in batches:
            for content, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                frames = frame_places(content)
                for number in sorted({w["frame"] for w in wanted}):
                    start, end = frames[number]
                    data = unpress.decompress(content[start:end])
                    rows = [(w["page_id"], next(records(data[w["offset"]:]))[3]) for w in wanted if w["frame"] == number]
                    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                                                     names=["page_id", "payload"])

    wanted = places.groupBy("bundle").agg(F.collect_list(F.struct("page_id", "frame", "offset")).alias("wanted"))
    return _bundles(spark, path).join(wanted, "bundle").select("content", "wanted").mapInArrow(fetched, "page_id long, payload binary")
