"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

Records are grouped into independent Zstandard frames. A skippable frame at the
end of each bundle holds the seek table (the public seekable format), and an
index maps every record to its bundle, frame and place inside the frame, so one
record costs one frame to read. Pages with equal payloads are stored once: the
others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.hashing import grouped, in_small_batches
from parcelflow.session import fresh_folder

SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
CRAWL_DATE = "1970-01-01T00:00:00Z"  # used when the caller has no crawl date
ID = "urn:page:"
TASK_BYTES = 64 << 20  # compressed bytes that a reading task takes, less if tasks would stand idle
INDEX_SCHEMA = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = CRAWL_DATE) -> bytes:
    """One record; with refers_to, a revisit that has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header and payload of every record in an uncompressed run of records."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body].decode().split("\r\n")[1:] if line)
        end = body + int(head["Content-Length"])
        http, _, payload = data[body:end].partition(b"\r\n\r\n")
        head["payload_bytes"] = int(http.rpartition(b"Content-Length: ")[2])
        yield head, payload
        at = end + 4


class BundleWriter:
    """One bundle: frames of whole records, then the seek table."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        import zstandard

        self.compress = zstandard.ZstdCompressor().compress
        self.out = filesystem.open_output_stream(path, compression=None)
        self.at, self.frames = 0, []

    def add_frame(self, records: list[bytes]) -> tuple[int, int]:
        data = b"".join(records)
        frame = self.compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data)))
        start, self.at = self.at, self.at + len(frame)
        return start, len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def seek_table(bundle) -> list[tuple[int, int, int]]:
    """(start, compressed bytes, bytes) of every frame of an open bundle, for readers without an index."""
    size = bundle.size()
    bundle.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEK_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    bundle.seek(size - 9 - 8 * count)
    frames, start = [], 0
    for compressed, plain in struct.iter_unpack("<II", bundle.read(8 * count)):
        frames.append((start, compressed, plain))
        start += compressed
    return frames


def read_record(bundle: str, frame_start: int, frame_bytes: int, record_start: int, record_bytes: int) -> tuple[dict, bytes]:
    """Header and payload of one record, from its row in the index."""
    import zstandard

    filesystem, path = fs.FileSystem.from_uri(bundle)
    with filesystem.open_input_file(path) as file:
        file.seek(frame_start)
        data = zstandard.ZstdDecompressor().decompress(file.read(frame_bytes))
    return next(parse_records(data[record_start : record_start + record_bytes]))


def find_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html and refers_to: the smallest page_id with the same payload, null for that page itself."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(first, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_archives(spark: SparkSession, pages: DataFrame, date: str = CRAWL_DATE) -> DataFrame:
    """Write all pages to bundles in the shared folder and return the index of records.

    A null html is an empty payload. Each task writes its own new bundle, so a
    task that runs again leaves an unused file and never changes an indexed one.
    Repeated rows become records of their own; an empty table gives an empty index.
    """
    folder = fresh_folder(spark, "archives")
    base = folder if "://" in folder else f"file://{folder}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, writer = "", None
        for batch in grouped(batches, "html"):
            if writer is None:
                filesystem, parent = fs.FileSystem.from_uri(f"{base}/bundles")
                filesystem.create_dir(parent, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.zst"
                bundle = f"{base}/bundles/{name}"
                writer = BundleWriter(filesystem, f"{parent}/{name}")
            rows = batch.to_pylist()
            records = [warc_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], date) for r in rows]
            start, size = writer.add_frame(records)
            ends = [0]
            for record in records:
                ends.append(ends[-1] + len(record))
            yield pa.RecordBatch.from_pydict({
                "page_id": pa.array([r["page_id"] for r in rows], pa.int64()), "bundle": [bundle] * len(rows),
                "frame_start": [start] * len(rows), "frame_bytes": [size] * len(rows),
                "record_start": ends[:-1], "record_bytes": [len(r) for r in records],
            })
        if writer:
            writer.close()

    in_small_batches(find_revisits(pages)).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Every record of the indexed bundles, read frame by frame and checked against its digest.

    page_id, payload_bytes and payload_digest (both of the full payload),
    record_type, and refers_to for revisits. Frames are dealt to tasks of about
    task_bytes each, whichever bundle they stand in. An empty index gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        number = lambda name: int(name[len(ID) + 1 : -1]) if name and name != f"<{ID}>" else None
        for frame in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(frame["bundle"])
            with filesystem.open_input_file(path) as file:
                file.seek(frame["frame_start"])
                data = zstandard.ZstdDecompressor().decompress(file.read(frame["frame_bytes"]))
            rows = []
            for head, payload in parse_records(data):
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in {frame['bundle']}")
                rows.append((number(head["WARC-Record-ID"]), head["payload_bytes"], digest, head["WARC-Type"], number(head.get("WARC-Refers-To"))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    frames = index.select("bundle", "frame_start", "frame_bytes").distinct()
    total = frames.agg(F.sum("frame_bytes")).first()[0] or 0
    tasks = max(total // task_bytes + 1, index.sparkSession.sparkContext.defaultParallelism)
    return frames.repartition(tasks, "bundle", "frame_start").mapInArrow(read, RECORD_SCHEMA)
