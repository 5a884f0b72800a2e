"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary trained on the archive's own
records. Every record follows as a frame of its own, so one record can be read without the
others although short records compress as if they were long. A payload that an earlier
archived response already has is stored as a revisit that names that response.

Archives are written by Spark's text writer, one row per file, and so reach any store that
Spark can write, with its commit protocol. The writer ends a row with a line feed; the last
bytes of an archive announce a skippable frame of one byte, which that line feed completes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, written
from tickframe.session import fresh_dir

# Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 1000
# Uncompressed record bytes after which an archive is closed.
ARCHIVE_BYTES = 16_000_000
DICTIONARY_BYTES = 64_000
LEVEL = 3
# Frame types of the Zstandard format: a dictionary for what follows, and padding.
DICTIONARY_FRAME = 0x184D2A5D
PADDING_FRAME = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOW = (1 << 64) - 1


def record_urn(page_id: int) -> str:
    """Record name that holds the page's id in its lower 64 bits."""
    return f"<urn:uuid:{uuid.UUID(int=(0x7069 << 64) | (page_id & _LOW))}>"


def page_of(urn: str) -> int:
    low = uuid.UUID(urn.strip("<>").rpartition(":")[2]).int & _LOW
    return low - (1 << 64) if low >> 63 else low


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and drops the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    uri = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """The bytes of one archive, up to the line feed that completes its last frame."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8, f=20)
    except zstandard.ZstdError:  # too few records to train on: the first ones serve as they are
        trained = zstandard.ZstdCompressionDict(b"".join(records[:8])[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
    dictionary = trained.as_bytes()
    return b"".join([
        struct.pack("<II", DICTIONARY_FRAME, len(dictionary)), dictionary,
        *map(compressor.compress, records), struct.pack("<II", PADDING_FRAME, 1)])


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame at ``at`` ends, from its block headers."""
    head = data[at: at + 18]
    checksum = zstandard.get_frame_parameters(head).has_checksum
    at += zstandard.frame_header_size(head)
    last = False
    while not last:
        header = int.from_bytes(data[at: at + 3], "little")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * checksum


def records_of(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an archive."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        kind, size = struct.unpack_from("<II", view, at)
        if kind >> 4 == PADDING_FRAME >> 4:
            if kind == DICTIONARY_FRAME:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[at + 8: at + 8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        end = _frame_end(view, at)
        head, _, rest = decompressor.decompress(view[at:end]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]
        at = end


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archives ``pages`` (page_id, url, html) in the new folder ``path``.

    A null html is an empty payload. Of pages with equal payloads of at least
    MIN_REVISIT_BYTES, the one with the largest ``page_id`` is stored in full. ``date`` is
    the capture time written to every record.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.when(
        F.octet_length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")))
    stored = written(
        full.where("digest is not null").groupBy(F.col("digest").alias("of"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    marked = full.join(stored, full["digest"] == stored["of"], "left").select(
        F.col("page_id").cast("long"), "url", "payload", F.when(F.col("original") != F.col("page_id"), F.col("original")).cast("long"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, body, refers_to in zip(*batch.columns):
                records.append(record(page_id.as_py(), url.as_py(), body.as_py(), refers_to.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(records)], pa.binary())], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([archive(records)], pa.binary())], ["archive"])

    archives = marked.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    The payload of a revisit is null; its size and digest are those of the full payload. A
    response whose payload does not match its digest raises an error.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for fields, block in records_of(data.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    refers_to = fields.get("WARC-Refers-To")
                    if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of record {fields['WARC-Record-ID']}")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                                 page_of(refers_to) if refers_to else None, length, digest, None if refers_to else payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                    "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists their records without payloads."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
