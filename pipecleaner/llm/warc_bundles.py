"""WARC archives in seekable Zstandard bundles, written and read by many tasks.

A bundle is a ``.warc.zst`` file.  Its records are grouped into frames that
decompress on their own, and the seekable format's table of frame sizes ends the
file, so one bundle can be read by many tasks, or only where it is needed.  The
index, a Parquet table beside the bundles, maps each record id to its file, frame
and place in the decompressed frame.  Only files that the index names belong to an
archive: what a lost or repeated task leaves behind is never read.

Of equal payloads of ``SMALLEST_SHARED`` bytes or more, the row with the largest id
holds the payload; the others are ``revisit`` records that refer to it.  Rows that
repeat the id of the holder hold the payload too.  A null payload is empty.  Rows
without an id are kept as responses without one.  Other columns are ignored.
"""

from __future__ import annotations

import struct
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecleaner.llm.exact_dedup import label_copies

SMALLEST_SHARED = 1000
FRAME_BYTES = 1 << 20  # a frame is closed once it holds as many bytes; a longer record has its own
BUNDLE_BYTES = 1 << 30

# Seekable format: a skippable frame of (compressed, decompressed) sizes, then their number, flags and a magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER, _SIZES = "<IBI", "<II"

INDEX = "record_id string, file string, frame int, frame_start long, frame_bytes long, offset long, length long"
_RECORD = "record_id string, record_type string, uri string, refers_to string, digest string, payload_bytes long, payload binary"


def _schema(columns: str) -> pa.Schema:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _record(row: dict, date: str) -> bytes:
    """One WARC record with its HTTP block; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if row["refers_to"] else row["payload"])
    header = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["uri"],
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": row["refers_to"] and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written: records are added in order, and each frame is compressed when it is full."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.start, self.sizes = 0, []
        self.open, self.length = [], 0
        self.written: list[tuple] = []

    def add(self, record_id: str, record: bytes) -> None:
        self.open.append((record_id, self.length, record))
        self.length += len(record)

    def close_frame(self) -> None:
        if not self.open:
            return
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(record for _, _, record in self.open))
        self.out.write(frame)
        place = (self.name, len(self.sizes), self.start, len(frame))
        self.written += [(record_id, *place, offset, len(record)) for record_id, offset, record in self.open]
        self.sizes.append((len(frame), self.length))
        self.start += len(frame)
        self.open, self.length = [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack(_SIZES, *size) for size in self.sizes) + struct.pack(_FOOTER, len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack(_SIZES, _SKIPPABLE, len(table)) + table)
        self.out.close()


def _writer(folder: str, date: str, frame_bytes: int, bundle_bytes: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, bundle = _schema(INDEX), None

        def index() -> pa.RecordBatch:
            rows, bundle.written = bundle.written, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                bundle = bundle or _Bundle(folder)
                bundle.add(row["record_id"], _record(row, date))
                if bundle.length >= frame_bytes:
                    bundle.close_frame()
                    yield index()
                if bundle.start >= bundle_bytes:
                    bundle.close()
                    bundle = None
        if bundle:
            bundle.close()
            if bundle.written:
                yield index()

    return write


def write_archive(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    uri_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row into bundles under ``folder``, a new shared folder; returns the index.

    ``folder`` is a path or URI that every executor can write to.  ``captured_at`` is the records' date, now by default.
    """
    spark = pages.sparkSession
    sha256 = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    shared = pages.where(F.octet_length(payload_column) >= SMALLEST_SHARED)
    copies = label_copies(shared, id_column, payload_column).where(F.col(id_column) != F.col("keep_id"))
    revisits = copies.select(F.col(id_column).alias("id"), F.col("text_sha256").alias("sha256"), "keep_id").distinct()

    name = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(uri_column).alias("uri"), payload.alias("payload"),
        sha256(F.col(payload_column)).alias("sha256"),
    )
    # a line break or space in an address would end its header line
    uri = F.regexp_replace("uri", "[\\x00-\\x20\\x7F]", "%20")
    records = rows.join(revisits, ["id", "sha256"], "left").select(
        F.coalesce(name(F.col("id")), F.lit("urn:page:")).alias("record_id"),
        uri.alias("uri"),
        F.when(F.col("keep_id").isNull(), F.col("payload")).alias("payload"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("digest"),
        name(F.col("keep_id")).alias("refers_to"),
    )
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(_writer(folder, date, frame_bytes, bundle_bytes), INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of an archive lies."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _frames(folder: str):
    """Place of every frame of the named bundles, from the table at the end of each."""

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_file(f"{path}/{name}") as bundle:
                    end = bundle.size() - struct.calcsize(_FOOTER)
                    bundle.seek(end)
                    number, _, magic = struct.unpack(_FOOTER, bundle.read(struct.calcsize(_FOOTER)))
                    if magic != _SEEKABLE:
                        raise ValueError(f"{name} does not end in a table of frames")
                    table = number * struct.calcsize(_SIZES)
                    bundle.seek(end - table)
                    sizes = [size for size, _ in struct.iter_unpack(_SIZES, bundle.read(table))]
                starts = list(accumulate(sizes, initial=0))[:number]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * number), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                    ["file", "frame_start", "frame_bytes"],
                )

    return frames


def _parsed(data: bytes, offset: int) -> tuple[tuple, int]:
    """The record at ``offset`` of a decompressed frame, and where the next begins."""
    end = data.index(b"\r\n\r\n", offset)
    header = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    block = end + 4
    after = block + int(header["Content-Length"])
    body = data.index(b"\r\n\r\n", block) + 4
    http = dict(line.split(": ", 1) for line in data[block : body - 4].decode().split("\r\n")[1:])
    bare = lambda value: value and value[1:-1]
    digest = b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    payload = data[body:after] if header["WARC-Type"] == "response" else None
    record = (
        bare(header["WARC-Record-ID"]), header["WARC-Type"], header.get("WARC-Target-URI"),
        bare(header.get("WARC-Refers-To")), digest, int(http["Content-Length"]), payload,
    )
    return record, after + 4


def _records(folder: str):
    """Records of the named frames: all of a frame, or only those at the offsets given in a list."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        schema = _schema(_RECORD)
        for batch in batches:
            for frame in batch.to_pylist():
                with system.open_input_file(f"{path}/{frame['file']}") as bundle:
                    bundle.seek(frame["frame_start"])
                    data = zstandard.ZstdDecompressor().decompress(bundle.read(frame["frame_bytes"]))
                if "offsets" in frame:
                    found = [_parsed(data, offset)[0] for offset in frame["offsets"]]
                else:
                    found, at = [], 0
                    while at < len(data):
                        record, at = _parsed(data, at)
                        found.append(record)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return records


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive; the frames of a bundle are read by many tasks.

    Columns: ``record_id, record_type, uri, refers_to, digest, payload_bytes, payload``.  ``digest`` is the payload's
    SHA-1 as the record states it; ``payload`` is null for revisits, whose size and digest are those of the full payload.
    """
    files = read_index(spark, folder).select("file").distinct()
    frames = files.mapInArrow(_frames(folder), "file string, frame_start long, frame_bytes long")
    spread = frames.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "frame_start")
    return spread.mapInArrow(_records(folder), _RECORD)


def fetch_records(places: DataFrame, folder: str) -> DataFrame:
    """Only the records at ``places``, rows of the index; each frame that holds some is read once."""
    frames = places.groupBy("file", "frame_start", "frame_bytes").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    return frames.mapInArrow(_records(folder), _RECORD)
