"""Write web pages to WARC archives and read archives back in parallel byte ranges."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.config import materialize

# Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 100
# Bytes of an archive that one task owns, and that it reads at once.
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
PROBE_BYTES = 4096

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP = 31  # zlib's code for a gzip member with the full window
_RECORD_ID = "urn:page:"
_URL_SAFE = "".join(map(chr, range(0x21, 0x7F)))

_ARCHIVES = "path string, size long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def choose_originals(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Add payload, digest and, for a repeated payload, the page that stores it.

    Among equal payloads of at least ``MIN_SHARED_BYTES`` the smallest id
    stores it and the others refer to that one.  The side that is joined holds
    only digests that occur more than once.
    """
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One page as a gzip member: a response, or a revisit that names the response with its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, _URL_SAFE.replace("%", "")),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, _GZIP)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> dict:
    """The page that :func:`encode_record` stored, or what another writer's record says of one.

    A response's length and SHA-256 are those of the payload as read; a revisit
    has no payload, so its headers give them.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    if fields.get("warc-type") == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size = int(_fields(http).get("content-length", len(payload)))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    return {
        "page_id": _page_id(fields.get("warc-record-id", "")),
        "url": unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
        "record_type": fields.get("warc-type"),
        "refers_to": _page_id(fields.get("warc-refers-to", "")) if revisit else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def _page_id(record_id: str) -> int | None:
    """The page id in one of our record ids; other writers' ids and those of pages without an id have none."""
    number = record_id.strip("<>").partition(_RECORD_ID)[2]
    return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`choose_originals`, one archive per task; returns ``path, size``.

    ``folder`` is a path or URI that every executor can write to.  Each
    attempt writes a file of its own name, and only files of attempts that
    finished are returned, so a lost or repeated task does no harm.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        file, size = None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    store.create_dir(root, recursive=True)
                    file = store.open_output_stream(path, compression=None)
                record = encode_record(*row)
                file.write(record)
                size += len(record)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return materialize(pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, _ARCHIVES))


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip member starts in ``[start, end)`` of the open file.

    The first member is found by its magic bytes; a match counts only if it
    decodes to the beginning of a record.  From there each member tells where
    the next one starts, and the last may run past the end of the range.
    """
    position, known = start, start == 0
    while position < end:
        if not known:
            position = _next_member(file, position, end)
            if position is None:
                return
        file.seek(position)
        unpacker, parts, consumed = zlib.decompressobj(_GZIP), [], 0
        while not unpacker.eof:
            chunk = file.read(READ_BYTES)
            if not chunk:
                raise EOFError(f"the record at byte {position} is cut off")
            parts.append(unpacker.decompress(chunk))
            consumed += len(chunk)
            # One read usually holds many small records.
            while unpacker.eof and unpacker.unused_data and position + consumed - len(unpacker.unused_data) < end:
                yield b"".join(parts)
                rest = unpacker.unused_data
                unpacker = zlib.decompressobj(_GZIP)
                parts = [unpacker.decompress(rest)]
        yield b"".join(parts)
        position, known = position + consumed - len(unpacker.unused_data), True


def _next_member(file, start: int, end: int) -> int | None:
    """Where the first record at or after ``start`` begins, if before ``end``."""
    for offset in range(start, end, READ_BYTES):
        # Read on far enough to decode the beginning of a member at the very end of the block.
        held = file.read_at(READ_BYTES + PROBE_BYTES, offset)
        place = held.find(GZIP_MAGIC)
        while 0 <= place < min(READ_BYTES, end - offset):
            if _begins_record(held[place : place + PROBE_BYTES]):
                return offset + place
            place = held.find(GZIP_MAGIC, place + 1)
    return None


def _begins_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read ``path, size`` archives of a folder's store into one row per record.

    Every archive is cut into byte ranges that are read by different tasks; a
    record belongs to the range it starts in, so each is read exactly once.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, size in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for record in records_in_range(file, start, min(start + split_bytes, size)):
                        rows.append(decode_record(record))
                        held += len(record)
                        if held > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))])
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start"), "size")
    spread = ranges.repartition(archives.sparkSession.sparkContext.defaultParallelism * 2, "path", "start")
    return spread.mapInArrow(run, RECORDS)


def archive_and_read(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages under ``folder`` and read them back; one row of ``RECORDS`` per page.

    Null pages have an empty payload.  Payloads under ``MIN_SHARED_BYTES`` are
    always stored.  An empty table writes nothing and reads nothing.
    """
    return read_archives(write_archives(choose_originals(pages), folder), folder)
