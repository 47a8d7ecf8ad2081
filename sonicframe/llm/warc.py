"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames of about a megabyte. After the last frame
each bundle has a skippable frame with a seek table: the compressed and the plain size of every
frame. An index maps each record identifier to its bundle, frame, and place inside the frame, so
one record is read by decompressing one frame, and any Zstandard tool reads a bundle as one stream.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.shared import written
from sonicframe.session import file_system, scratch_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20  # payload after which a task starts another bundle
_READ_BYTES = 8 << 20  # of records that one task reads back, on average
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_INDEX = "record_id string, bundle string, frame int, start int, length int"
_RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"


class Bundle:
    """Writes one bundle; ``add`` returns the place of a record."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, name = file_system(self.path)
        system.create_dir(os.path.dirname(name), recursive=True)
        self.out, self.frames, self.parts, self.size, self.total = system.open_output_stream(name, compression=None), [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        place = len(self.frames), self.size, len(record)
        self.parts.append(record)
        self.size += len(record)
        self.total += len(record)
        if self.size >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.parts:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.parts))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.parts, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_offsets(source: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Offset, compressed size and plain size of each frame, from the seek table at the end of a bundle."""
    size = source.size()
    count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    entries, at, out = source.read_at(8 * count, size - 9 - 8 * count), 0, []
    for packed, plain in struct.iter_unpack("<II", entries):
        out.append((at, packed, plain))
        at += packed
    return out


def _one_line(text: str | None) -> str:
    return (text or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> tuple[str, bytes]:
    name = f"urn:page:{'' if page is None else page}"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if original is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return name, "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != fields["WARC-Payload-Digest"][5:]:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    url = fields["WARC-Target-URI"].replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:],
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "url": url, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) into bundles under
    ``folder`` and return the index of the records.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id is
    stored whole and the others refer to it. Rows that repeat that page_id are all stored whole.
    A null html is an empty payload, a null url an empty one. Rows without page_id are stored
    whole and have no number in their identifier. An empty table gives an empty index.

    A task that runs again writes new files; the index names those of the run that counted."""
    hashed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    originals = (hashed.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                       .filter("copies > 1").select("digest", "original"))
    rows = hashed.join(originals, "digest", "left").withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, found = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if bundle is None:
                    bundle = Bundle(folder)
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                name, record = _record(row["page_id"], row["url"], row["payload"], digest, row["original"])
                found.append((name, bundle.path, *bundle.add(record)))
                if bundle.total >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["record_id", "bundle", "frame", "start", "length"]).cast(_schema())
                found = []
        if bundle is not None:
            bundle.close()

    return written(rows.select("page_id", "url", "payload", "digest", "original").mapInArrow(write, _INDEX), "warc-index")


def _schema() -> pa.Schema:
    return pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int32()), ("length", pa.int32())])


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (all of an archive's index, or some rows) names. Each frame that
    holds one of them is found by its bundle's seek table and decompressed once. The index is small
    beside the records, so the number of tasks comes from their size."""
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // _READ_BYTES
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "length")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                system, name = file_system(row["bundle"])
                with system.open_input_file(name) as source:
                    if row["bundle"] not in tables:
                        tables[row["bundle"]] = frame_offsets(source)
                    at, packed, size = tables[row["bundle"]][row["frame"]]
                    plain = zstandard.ZstdDecompressor().decompress(source.read_at(packed, at), max_output_size=size)
                records = [read_record(plain[p["start"]:p["start"] + p["length"]]) for p in row["places"]]
                yield pa.RecordBatch.from_pylist(records, schema=_record_schema())
    return frames.mapInArrow(read, _RECORD)


def _record_schema() -> pa.Schema:
    return pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all ``pages`` in a new folder under the shared checkpoint folder and read the
    archives back: page_id, payload_bytes, payload_digest, record_type, refers_to and url."""
    index = write_archives(pages, scratch_path(pages.sparkSession, "warc"))
    return read_records(index).drop("payload")
