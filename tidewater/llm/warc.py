"""Web archives of individually compressed records that share a dictionary.

An archive file begins with a skippable Zstandard frame that holds a dictionary
made from its own first records; every WARC record follows as a frame of its own,
so a record can be read alone and small records still compress well. A payload
that several pages share is stored once; the other pages refer to it.
"""

from __future__ import annotations

import base64
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Bytes of an archive's first records that its dictionary is made from.
SAMPLE_BYTES = 2 << 20
#: An archive that has grown to so many bytes is closed and the next begun.
ARCHIVE_BYTES = 1 << 30
_RECORD_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_READ_BYTES = 1 << 20


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark names it; ``file:/x`` and plain paths are local."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(row: dict, date: str) -> bytes:
    """A page as a WARC record: its response, or a revisit that refers to the page with the same payload."""
    payload = row["payload"]
    revisit = row["response_key"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(_RECORD_SPACE, f'{row["key"]} {row["url"]} {row["digest"]}')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((row["url"] or "").split())),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if row["key"] is not None:
        fields.append(("X-Page-Key", str(row["key"])))
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("X-Refers-To-Key", str(row["response_key"])))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records' own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:].rjust(8, b"\n"))


def _write_archives(records: Iterator[bytes], folder: str, stem: str) -> Iterator[tuple[str, int]]:
    """Write archives one after another; yields each file's path and number of records."""
    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)
    records, number = iter(records), 0
    while True:
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        shared = _dictionary(first)
        data = shared.as_bytes()
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        name, count = f"{stem}-{number:04d}.warc.zst", 0
        with store.open_output_stream(posixpath.join(root, name), compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            written = len(data)
            for source in (first, records):
                for record in source:
                    written += out.write(compressor.compress(record)) or 0
                    count += 1
                    if source is records and out.tell() >= ARCHIVE_BYTES:
                        break
        yield posixpath.join(folder, name), count
        number += 1


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive every page below ``folder``, which all executors share; returns ``path`` and ``records`` by file.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key is a response and the others revisit it; shorter payloads are all
    responses. A null payload is empty. Rows that repeat payload and largest key
    are all responses, and so are rows whose payload has no key at all.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    largest = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max("key").alias("largest"))
    # Only payloads that several pages share have to meet their largest key.
    other = F.when(~F.col("key").eqNullSafe(F.col("largest")), F.col("largest")).alias("response_key")
    rows = rows.join(largest, "digest", "left").select("key", "url", "payload", "digest", other)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        # A repeated attempt writes files of its own; only those of the successful one are named.
        stem = f"part-{task.partitionId():05d}-{task.taskAttemptId()}"
        date = "2026-01-01T00:00:00Z"
        names = ("key", "url", "payload", "digest", "response_key")
        rows = (dict(zip(names, (x.as_py() for x in row), strict=True)) for batch in batches for row in zip(*batch.columns, strict=True))
        records = (_record(row, date) for row in rows)
        found = list(_write_archives(records, folder, stem))
        columns = [pa.array([path for path, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "warc", "files")


def _read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, read as a stream."""
    store, root = _filesystem(path)
    with store.open_input_stream(root, compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} doesn't begin with a dictionary frame")
        shared = zstandard.ZstdCompressionDict(source.read(size))
        reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(source, read_size=_READ_BYTES, read_across_frames=True)
        held = bytearray()

        def more() -> bool:
            data = reader.read(_READ_BYTES)
            held.extend(data)
            return bool(data)

        begin = 0
        while True:
            while (end := held.find(b"\r\n\r\n", begin)) < 0:
                del held[:begin]
                begin = 0
                if not more():
                    return
            lines = held[begin:end].decode().split("\r\n")[1:]
            fields = dict(line.split(": ", 1) for line in lines)
            block = end + 4
            after = block + int(fields["Content-Length"]) + 4
            while len(held) < after:
                if not more():
                    raise ValueError(f"{path} ends within a record")
            yield fields, bytes(held[block : after - 4])
            begin = after


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives named in ``path``, one task for each file.

    Returns ``page_key`` and ``url``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``
    and ``refers_to``. No archives give an empty result.
    """
    names = ["page_key", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(zip(names, (pa.string(), pa.string(), pa.binary(), pa.int64(), *[pa.string()] * 3), strict=True))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for fields, block in _read_records(path):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    full = int(head.rpartition(b"Content-Length: ")[2])
                    kind = fields["WARC-Type"]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    own = payload if kind == "response" else None
                    rows.append((fields.get("X-Page-Key"), fields.get("WARC-Target-URI"), own, full, digest, kind, fields.get("X-Refers-To-Key")))
                    size += len(block)
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = "page_key string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    paths = files.select("path")
    return paths.repartition(max(1, files.count())).mapInArrow(read, schema)
