"""WARC archives of web pages: a parallel writer and a reader that splits compressed files."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import run_folder, stored, table
from shelfwise.session import ship_package

MAGIC = b"\x1f\x8b\x08"  # a gzip member with the deflate method
LEAST_REVISIT = 100  # payloads below this many bytes are always stored
READ = 1 << 20
RECORD_FIELDS = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, payload binary"
)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file; a bare ``file:`` prefix counts as local."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", folder))


def record(page_id, url: str, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which has no payload.

    Both kinds hold the HTTP header of the page, so a revisit keeps the payload's length too.
    """
    urn = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {urn(page_id)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%')}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: {urn(refers_to)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) as WARC files under ``folder``; (path, bytes, records) for each file.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is written in full and the others revisit it.  Every task
    attempt writes a file of its own, and only the files of attempts that
    succeeded are listed, so lost or repeated tasks add no records.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    first = stored(
        rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    typed = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "size", "digest", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, size = f"{folder}/part-{uuid.uuid4().hex}.warc.gz", 0, 0
        system, place = _open(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        with system.open_output_stream(place, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    member = record(*(x.as_py() for x in row), date)
                    out.write(member)
                    n, size = n + 1, size + len(member)
        if n:
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [n]})

    return stored(typed.mapInArrow(write, "path string, bytes bigint, records bigint"), "archives")


class _Window:
    """Bytes of a file by position, read ahead in large pieces."""

    def __init__(self, file):
        self.file, self.size, self.base, self.data = file, file.size(), 0, b""

    def piece(self, at: int) -> memoryview:
        """What is at hand from ``at`` on; empty at the end of the file."""
        if not self.base <= at < self.base + len(self.data):
            self.file.seek(min(at, self.size))
            self.base, self.data = at, self.file.read(READ)
        return memoryview(self.data)[at - self.base:]


def _member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``at`` and the member's end; None if there is none."""
    unpack, out = zlib.decompressobj(31), bytearray()
    while not unpack.eof:
        piece = window.piece(at)
        if not len(piece):
            return None
        try:
            out += unpack.decompress(piece)
        except zlib.error:
            return None
        if len(out) >= 5 and not out.startswith(b"WARC/"):
            return None
        at += len(piece) - len(unpack.unused_data)
    return (bytes(out), at) if out.startswith(b"WARC/") else None


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip members start in [start, end), wherever they end.

    The range is searched for the gzip magic.  A candidate counts only if it
    unpacks to a WARC header, as the magic also occurs within compressed data.
    After a record the next is expected at once, else the search goes on.
    """
    window, at = _Window(file), start
    while at < end:
        piece = bytes(window.piece(at)[: end - at + len(MAGIC) - 1])
        if not piece:
            return
        found = piece.find(MAGIC)
        if found < 0:
            # A member that starts just before the end has its magic reach beyond it.
            if at + len(piece) >= min(end + len(MAGIC) - 1, window.size):
                return
            # The magic may lie across the border of two pieces.
            step = max(1, len(piece) - len(MAGIC) + 1)
            if len(piece) < len(MAGIC):
                window.data = b""
                step = 0 if at + len(MAGIC) <= window.size else len(piece)
            at += step
            continue
        at += found
        if at >= end:
            return
        if member := _member(window, at):
            yield member[0]
            at = member[1]
        else:
            at += 1


def parse(data: bytes) -> dict:
    """Fields of a record by ``RECORD_FIELDS``; size and digest of a response are taken from its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    page = lambda k: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, ""))) else None
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").rpartition(":")[2]
    if kind == "revisit":
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        payload, size = None, int(length[1]) if length else None
    else:
        size, said = len(payload), digest
        if (digest := hashlib.sha256(payload).hexdigest()) != said:
            raise ValueError(f"record {fields.get('warc-record-id')}: the payload does not match its digest")
    url = fields.get("warc-target-uri")
    return {
        "page_id": page("warc-record-id"), "url": None if url is None else unquote(url), "record_type": kind,
        "payload_bytes": size, "payload_digest": digest, "refers_to": page("warc-refers-to"), "payload": payload,
    }


def read_archives(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """The records of WARC files given as (path, bytes), with the columns of ``RECORD_FIELDS``.

    Every file is cut into ranges of ``split_bytes``, which are read by separate
    tasks, so one large file keeps many executors busy.  A record whose payload
    does not match its digest stops the job.
    """
    ship_package(files.sparkSession)
    ranges = files.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(split_bytes).cast("bigint")))
        .alias("start"),
    )
    names = [x.split(" ")[0] for x in RECORD_FIELDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = _open(path)
                rows, size = [], 0
                with system.open_input_file(place) as file:
                    for data in records_in(file, start, start + split_bytes):
                        rows.append(parse(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[x.split(" ")[1]]) for n, x in zip(names, RECORD_FIELDS.split(", "))])
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD_FIELDS)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives in ``folder`` and return the records read back, without payloads.

    A null page text is an empty payload.  Rows that repeat an id and a text
    are written in full each time.  A page without an id is never referred to.
    The job fails if not as many records are read as were written.
    """
    files = write_archives(pages, folder)
    found = stored(read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"), "archived-records")
    written, read = files.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0], found.count()
    if read != written:
        raise ValueError(f"{written} records were written to {folder}, but {read} were read")
    return found


def page_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All crawled pages, archived and read back from a folder of this run."""
    return archived_pages(table(spark, source_dir, "pages"), run_folder(spark, "warc"))
