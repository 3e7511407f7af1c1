"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive begins with a skippable frame that holds the compression
dictionary, followed by one frame per record, so each record can be read by
itself. Archives are written by Spark's own file committer, to any store
that Spark reaches: each record is a row of bytes, and the separator that
the writer puts after every row is an empty skippable frame, which readers
pass over.

Pages with equal content are stored once. The page with the largest id is
the response; the others are revisits that refer to it and keep only the
headers. Small pages are always stored in full.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import new_work_path, read_table

# Pages shorter than this many bytes are always stored in full.
REVISIT_FROM = 1000
DICTIONARY_BYTES = 65_536
# Pages that the compression dictionary is made from at most.
DICTIONARY_PAGES = 400
LEVEL = 3
_SKIPPABLE = 0x184D2A50  # and the 15 numbers after it
_DICTIONARY = 0x184D2A5D
_EMPTY_FRAME = struct.pack("<II", _SKIPPABLE, 0)
_SLICE = 16_384
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def compression_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on a bounded sample of pages, or their plain text where they are too few."""
    chosen = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id")
    texts = [r.html.encode() for r in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(texts)[:DICTIONARY_BYTES] or b"<!DOCTYPE html>"


def _named(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, size: int, digest: str, payload: bytes | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record. Without a payload it is a revisit of ``refers_to``."""
    revisit = payload is None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_named(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_named(refers_to)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, root: str, date: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``root``, one per partition.

    A null page counts as empty. Equal pages are found by their digests, so
    no page content is moved for it; content moves once, by ``page_id``.
    ``date`` is the crawl time that the records state, as in ``2024-01-31T00:00:00Z``.
    """
    dictionary = compression_dictionary(pages)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest")
    )
    large = pages.where(F.col("size") >= REVISIT_FROM).select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = large.join(kept, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        frames = [struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary]
        for batch in batches:
            frames += [packer.compress(record(**row, date=date)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
            frames = []

    rows = pages.join(revisits, "page_id", "left").select(
        "page_id", "url", "size", "digest", F.when(F.col("refers_to").isNull(), F.encode("html", "utf-8")).alias("payload"), "refers_to"
    )
    frames = rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", _EMPTY_FRAME.decode("ascii")).text(root)


def records(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, each unpacked from its own frame."""
    view, at, unpacker = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if _SKIPPABLE <= magic < _SKIPPABLE + 16:
            if magic == _DICTIONARY and at == 0:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        if unpacker is None:
            raise ValueError("the archive doesn't begin with a dictionary")
        frame, out = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame of the archive is cut short")
            out.append(frame.decompress(view[at : at + _SLICE]))
            at += min(_SLICE, len(view) - at) - len(frame.unused_data)
        yield b"".join(out)


def parsed(content: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Identity, payload size and digest, type and reference of a record, after checking lengths and digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != "WARC/1.1" or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} has a wrong version or length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} isn't what its headers say")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return page("WARC-Record-ID"), size, digest, kind, page("WARC-Refers-To")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """All records of the archives below ``root``, checked; a damaged record fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for archive in batch.column("content"):
                rows = [parsed(r) for r in records(archive.as_py())]
                columns = list(zip(*rows, strict=True)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return spark.read.format("binaryFile").load(root).select("content").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to archives in the shared work folder and return what the archives hold."""
    root = new_work_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), root, date="2024-01-01T00:00:00Z")
    return read_archives(spark, root)
