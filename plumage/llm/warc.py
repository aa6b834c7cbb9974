"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames of about a megabyte, each compressed on its
own, and a seek table in a skippable frame ends the file, so any Zstandard tool
can read a bundle and a reader can jump to one frame.  The index maps each
record to its bundle, its frame and its place within the frame.  Only bundles named by
the index count: what a lost or repeated task wrote is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace, groups

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
MIN_SHARED_BYTES = 100
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
INDEX = "page_id long, bundle string, frame int, start long, length long"


def warc_record(page_id, url: str | None, payload: bytes | None, digest: str, size: int, refers_to) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) has no block, only the payload's digest and size."""
    revisit = refers_to is not None
    block = b"" if revisit else payload or b""
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("X-Payload-Length", str(size)),
    ]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    return fields, rest[: int(fields["Content-Length"])]


class BundleWriter:
    """Writes records into one bundle; ``add`` returns a record's frame, start and length."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self._out, self._frame_bytes = out, frame_bytes
        self._frame, self._held, self._sizes = [], 0, []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self._held and self._held + len(record) > self._frame_bytes:
            self._flush()
        place = len(self._sizes), self._held, len(record)
        self._frame.append(record)
        self._held += len(record)
        return place

    def _flush(self) -> None:
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(self._frame))
        self._out.write(data)
        self._sizes.append((len(data), self._held))
        self.written += len(data)
        self._frame, self._held = [], 0

    def close(self) -> None:
        if self._held:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes)
        footer = struct.pack("<IBI", len(self._sizes), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self._out.close()


class BundleReader:
    """Reads single frames of a bundle through its seek table."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("no seek table without checksums at the end of the file")
        source.seek(size - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", source.read(8 * count)))
        self._frames, at = [], 0
        for packed, plain in sizes:
            self._frames.append((at, packed, plain))
            at += packed

    def __len__(self) -> int:
        return len(self._frames)

    def frame(self, number: int) -> bytes:
        at, packed, plain = self._frames[number]
        self._source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self._source.read(packed), max_output_size=plain)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path that a folder's address names (local, HDFS, S3 or GCS)."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def first_holders(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``(digest, holder)`` for each payload of at least ``min_bytes`` that several rows share."""
    return (
        pages.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "holder")
    )


def write_archives(
    pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Every task writes bundles of its own into ``folder``, a place that all
    executors reach.  The index must be saved before it is used, since
    evaluating it writes the files.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        (F.col("url") if "url" in pages.columns else F.lit(None)).cast("string").alias("url"),
        html.alias("payload"),
        F.sha2(html, 256).alias("digest"),
        F.octet_length(html).cast("long").alias("size"),
    )
    joined = rows.join(first_holders(rows), "digest", "left").select(
        "page_id",
        "url",
        F.when(F.col("holder").isNull() | F.col("page_id").eqNullSafe(F.col("holder")), F.col("payload")).alias("payload"),
        "digest",
        "size",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"),
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        writer, name = None, ""
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    store.create_dir(path, recursive=True)
                    writer = BundleWriter(store.open_output_stream(f"{path}/{name}", compression=None), frame_bytes)
                places.append((row["page_id"], name, *writer.add(warc_record(**row))))
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            if places:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("page_id", "bundle", "frame", "start", "length"), p, strict=True)) for p in places],
                    pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]),
                )
        if writer:
            writer.close()

    named = joined.select("page_id", "url", "payload", "digest", "size", "refers_to")
    return named.mapInArrow(written, INDEX)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read frame by frame.

    Give a part of the index to fetch single records.  Returns ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
    ``url`` and ``payload`` (null for revisits).  A response whose payload does
    not have the digest in its header raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, reader = None, None
        for table in groups(batches, "bundle", "frame"):
            first = table.slice(0, 1).to_pylist()[0]
            if first["bundle"] != name:
                name = first["bundle"]
                reader = BundleReader(store.open_input_file(f"{path}/{name}"))
            frame = reader.frame(first["frame"])
            out = []
            for row in table.to_pylist():
                fields, block = parse_record(frame[row["start"] : row["start"] + row["length"]])
                digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"])
                revisit = fields["WARC-Type"] == "revisit"
                if not revisit and (hashlib.sha256(block).hexdigest(), len(block)) != (digest, size):
                    raise ValueError(f"damaged record of page {row['page_id']} in {name}")
                page, other = (fields.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                out.append(
                    {
                        "page_id": int(page) if page else None,
                        "payload_bytes": size,
                        "payload_digest": digest,
                        "record_type": fields["WARC-Type"],
                        "refers_to": int(other) if other else None,
                        "url": fields["WARC-Target-URI"],
                        "payload": None if revisit else block,
                    }
                )
            yield pa.RecordBatch.from_pylist(
                out,
                pa.schema(
                    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
                ),
            )

    places = index.select("page_id", "bundle", "frame", "start", "length")
    return places.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start").mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary",
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive every page in the shared folder and read all records back.

    Of rows with equal payloads of at least 100 bytes, those with the smallest
    ``page_id`` are responses and the others revisit it; all smaller payloads
    are responses.  A null ``html`` is an empty payload; a row without id never
    counts as the smallest unless no row has one.
    """
    work = Workspace(pages.sparkSession, "warc")
    index = work.save(write_archives(pages, work.path("bundles")), "index")
    return read_records(index, work.path("bundles")).drop("url", "payload")
