"""Web archives (WARC 1.1): writing, normalising and reading them.

Some crawlers gzip a whole archive as one stream, which can only be read from
its start.  The normaliser inflates such a stream once, writes every record as a
gzip member of its own, and writes an index of offsets beside the archive.  Any
record can then be read by itself, and readers share out one archive.

Tasks write archives through pyarrow's file systems, which open the same URIs as
Spark.  A task that runs again writes new files; only those that a finished task
reports are used.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator
from hashlib import sha256
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace

CRAWL_DATE = "2025-01-01T00:00:00Z"
# A payload of fewer bytes is stored again instead of referred to.
LEAST_REFERRED = 100
ARCHIVE_BYTES = 64 << 20
RUN_RECORDS = 256  # neighbouring records that a reader fetches together

_PAGE = "urn:page:"


def _head(lines: list[tuple[str, str]], first: str) -> bytes:
    return (first + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n").encode("utf-8")


def build_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None
) -> bytes:
    """A response record, or a revisit without the payload if ``refers_to`` is given."""
    http = _head(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))],
        "HTTP/1.1 200 OK",
    )
    name = "" if page_id is None else page_id
    lines = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_PAGE}{name}>"),
        ("WARC-Target-URI", quote(url or f"{_PAGE}{name}", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Date", CRAWL_DATE),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines += [("WARC-Refers-To", f"<{_PAGE}{refers_to}>"), ("WARC-Profile", profile)]
        payload = b""
    lines.append(("Content-Length", str(len(http) + len(payload))))
    return _head(lines, "WARC/1.1") + http + payload + b"\r\n\r\n"


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """The raw bytes, header fields and block of each record of an inflated stream."""
    while True:
        first = stream.readline()
        while first in (b"\r\n", b"\n"):
            first = stream.readline()
        if not first:
            return
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {first[:40]!r}")
        raw = [first]
        while (line := stream.readline()).strip():
            raw.append(line)
        if not line:
            raise EOFError("the archive ends within a header")
        head = b"".join([*raw, line])
        fields = _fields(_Lines(raw[1:]))
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the archive ends within a record")
        yield head + block + b"\r\n\r\n", fields, block


class _Lines:
    """Header lines as a stream."""

    def __init__(self, lines: list[bytes]):
        self._lines = iter(lines)

    def readline(self) -> bytes:
        return next(self._lines, b"")


def _write_archives(folder: str):
    """One gzip stream for each ARCHIVE_BYTES of records; a row for each archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, written = f"crawl-{uuid4().hex}.warc.gz", 0
                    sink = files.open_output_stream(f"{root}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                record = build_record(
                    row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"]
                )
                out.write(record)
                written += len(record)
                if written >= ARCHIVE_BYTES:
                    out.close()
                    sink.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return run


_INDEX = "archive string, offset bigint, length bigint, record_id string"


def _normalise(source: str, target: str):
    """Rewrite archives record by record; a row for each record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(source)
        _, to = fs.FileSystem.from_uri(target)
        files.create_dir(to, recursive=True)
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield from _normalise_one(files, f"{root}/{archive}", to)

    return run


def _normalise_one(files: fs.FileSystem, path: str, folder: str) -> Iterator[pa.RecordBatch]:
    name = f"{uuid4().hex}.warc.gz"
    offset, rows = 0, []
    with (
        files.open_input_stream(path, compression=None) as packed,
        gzip.GzipFile(fileobj=packed) as inflated,
        files.open_output_stream(f"{folder}/{name}", compression=None) as out,
        files.open_output_stream(f"{folder}/{name}.index.jsonl", compression=None) as index,
    ):
        for raw, fields, _ in read_records(inflated):
            member = gzip.compress(raw, compresslevel=6, mtime=0)
            out.write(member)
            row = {
                "archive": name,
                "offset": offset,
                "length": len(member),
                "record_id": fields.get("warc-record-id"),
            }
            index.write(json.dumps(row).encode("utf-8") + b"\n")
            rows.append(row)
            offset += len(member)
            if len(rows) == 4096:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite gzip archives in the folder ``source`` with one member for each record.

    ``archives`` has the file names in the column archive.  An archive may be one
    gzip stream or many members.  Returns the index: for each record the new
    archive in ``target``, offset, length and record_id.  Each new archive also has
    its part of the index beside it as JSON lines.  Write the result before use:
    every evaluation writes new archives.  Damaged archives raise an error.
    """
    return archives.select("archive").mapInArrow(_normalise(source, target), _INDEX)


_READ = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint"
)


def _page(field: str | None) -> int | None:
    name = (field or "").strip("<>").removeprefix(_PAGE)
    return int(name) if name else None


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema(
            [
                ("page_id", pa.int64()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("record_type", pa.string()),
                ("refers_to", pa.int64()),
            ]
        )
        for batch in batches:
            for run_ in batch.to_pylist():
                rows = []
                with files.open_input_file(f"{root}/{run_['archive']}") as archive:
                    for offset, length in sorted(map(tuple, map(dict.values, run_["places"]))):
                        member = zlib.decompress(archive.read_at(length, offset), wbits=31)
                        (_, fields, block), *_ = read_records(BytesIO(member))
                        head, _, payload = block.partition(b"\r\n\r\n")
                        http = _fields(_Lines(head.split(b"\r\n")[1:]))
                        size = int(http["content-length"])
                        digest = fields["warc-payload-digest"].partition(":")[2]
                        if fields["warc-type"] == "response":
                            size, digest = len(payload), sha256(payload).hexdigest()
                        rows.append(
                            {
                                "page_id": _page(fields["warc-record-id"]),
                                "payload_bytes": size,
                                "payload_digest": digest,
                                "record_type": fields["warc-type"],
                                "refers_to": _page(fields.get("warc-refers-to")),
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of an index, read by its offset from the archives in ``folder``.

    Returns page_id, payload_bytes and payload_digest (those of the full payload,
    also for a revisit), record_type and refers_to.
    """
    run = F.floor(F.col("number") / RUN_RECORDS)
    numbered = index.withColumn("number", F.monotonically_increasing_id())
    runs = numbered.groupBy("archive", run.alias("run")).agg(
        F.collect_list(F.struct("offset", "length")).alias("places")
    )
    return runs.select("archive", "places").mapInArrow(_read(folder), _READ)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives, normalise these, and read every record back.

    Takes page_id, url and html (null: an empty payload).  Of the pages with equal
    payloads of at least LEAST_REFERRED bytes, the one with the smallest page_id is
    a response and the others are revisits of it; a row that repeats that page_id is
    a response too, and so is a page without an id.  Smaller payloads are all
    responses.  The result has the columns of ``read_archives``.
    """
    work = Workspace(pages.sparkSession, "warc")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = work.keep(
        records.where(F.octet_length("payload") >= LEAST_REFERRED)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page_id").alias("first"))
        .where("first is not null")
    )
    other = F.col("first") != F.col("page_id")
    typed = records.join(
        firsts, F.col("digest") == F.col("same"), "left"
    ).select("page_id", "url", "payload", "digest", F.when(other, F.col("first")).alias("refers_to"))
    crawl, tidy = f"{work.path}/crawl", f"{work.path}/archives"
    written = work.keep(typed.mapInArrow(_write_archives(crawl), "archive string"))
    # One archive can only be inflated by one task, so each gets its own.
    spread = written.repartition(max(1, written.count()), "archive")
    index = work.keep(normalise_archives(spread, crawl, tidy))
    return read_archives(index, tidy)
