"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with a seek table
in a skippable frame (the public "Zstandard seekable format"), so any reader can jump to a
frame, and an index table maps each record's id to its bundle, its frame and its place within
the frame's text. Of records with equal payloads one keeps the payload; the others are revisit
records that refer to it.

Each task writes its own bundles under new names into the given folder and reports them in the
index, which Spark commits as a whole. Bundles of a task that was lost stay unnamed.

Defined results: a NULL payload is empty; rows that tie for the greatest id of a payload all
keep it; a NULL url leaves out the target header; a NULL id never stands for others; an empty
table writes an empty index; extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import by_bytes
from marquee.llm.files import located, new_name

FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 256 << 20
#: Magic numbers of the seekable format: its skippable frame and its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"
_INDEX = "page_id long, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse(data: bytes) -> dict:
    """Type, digest, payload size, payload and reference of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = warc["WARC-Type"] == "revisit"
    return {
        "record_type": warc["WARC-Type"],
        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(_headers(http)["Content-Length"]) if revisit else len(payload),
        "refers_to": int(warc["WARC-Refers-To"][1:-1].removeprefix(_ID)) if revisit else None,
        "payload": None if revisit else payload,
    }


class Bundle:
    """Writes records into one seekable file."""

    def __init__(self, path: str):
        system, name = located(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.path, self.out = path, system.open_output_stream(name, compression=None)
        self.codec = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.at, self.size, self.held, self.entries = 0, 0, [], []

    def add(self, page_id: int | None, data: bytes) -> list[dict]:
        """Keep a record; returns the index rows of a frame that it completes."""
        self.held.append((page_id, self.size, len(data), data))
        self.size += len(data)
        return self.end_frame() if self.size >= FRAME_BYTES else []

    def end_frame(self) -> list[dict]:
        if not self.held:
            return []
        frame = self.codec.compress(b"".join(x[3] for x in self.held))
        self.out.write(frame)
        rows = [
            {"page_id": i, "bundle": self.path, "frame_at": self.at, "frame_bytes": len(frame), "record_at": at, "record_bytes": n}
            for i, at, n, _ in self.held
        ]
        self.entries.append(struct.pack("<II", len(frame), self.size))
        self.at, self.size, self.held = self.at + len(frame), 0, []
        return rows

    def close(self) -> list[dict]:
        rows = self.end_frame()
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """(offset, compressed bytes, text bytes) of each frame, read from the end of a bundle."""
    system, name = located(path)
    with system.open_input_file(name) as file:
        file.seek(file.size() - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        file.seek(file.size() - 9 - 8 * frames)
        sizes = list(struct.iter_unpack("<II", file.read(8 * frames)))
    out, at = [], 0
    for packed, text in sizes:
        out.append((at, packed, text))
        at += packed
    return out


def _write(folder: str, date: str):
    schema = pa.schema([(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in _INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in by_bytes(batches, "payload"):
            rows: list[dict] = []
            for page in batch.to_pylist():
                bundle = bundle or Bundle(new_name(folder, "part") + ".warc.zst")
                data = record(page["page_id"], page["url"], page["payload"], page["refers_to"], date)
                rows += bundle.add(page["page_id"], data)
                if bundle.at >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if bundle:
            yield pa.RecordBatch.from_pylist(bundle.close(), schema=schema)

    return run


def write_archives(pages: DataFrame, folder: str, date: str, least_revisit: int = 0) -> DataFrame:
    """Write a record per page (page_id, url, html); returns the index, read from ``folder``/index.

    Of payloads of at least ``least_revisit`` bytes only the copy with the greatest page_id
    is kept.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha", F.sha1("payload"))
    kept = rows.where(F.length("payload") >= least_revisit).groupBy("sha").agg(F.max("page_id").alias("kept"))
    joined = rows.join(kept, "sha", "left").select(
        "page_id", "url", "payload", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")
    )
    joined.mapInArrow(_write(f"{folder}/bundles", date), _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        for frame in batch.to_pylist():
            system, name = located(frame["bundle"])
            with system.open_input_file(name) as file:
                file.seek(frame["frame_at"])
                text = codec.decompress(file.read(frame["frame_bytes"]))
            found = [
                {"page_id": r["page_id"], **parse(text[r["record_at"] : r["record_at"] + r["record_bytes"]])}
                for r in frame["records"]
            ]
            yield pa.RecordBatch.from_pylist(found, schema=_RECORDS)


_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
     ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names; each frame is fetched and decompressed once."""
    frames = index.groupBy("bundle", "frame_at", "frame_bytes").agg(
        F.collect_list(F.struct("page_id", "record_at", "record_bytes")).alias("records")
    )
    return frames.mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
