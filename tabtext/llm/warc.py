"""Write web pages to WARC archives and read them back record by record.

Every record is a gzip member of its own. Of pages with equal payloads one is
stored as a response and the others as revisits that refer to it. The reader
goes through a file once: it inflates one member after another in small chunks,
takes as many bytes as Content-Length says, and checks the payload's digest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.llm.storage import create_file, open_file, run_folder, saved
from tabtext.llm.words import slices
from tabtext.sources.tables import read_table

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT = 100

#: A file is closed once it has this many bytes.
FILE_BYTES = 1 << 30

CHUNK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One record as read: its WARC fields, the HTTP fields, and size and SHA-256 of the stored payload."""

    fields: dict[str, str]
    http: dict[str, str]
    stored: int
    sha256: str


def _lines(first: str, fields: list[tuple[str, str]]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode("ascii")


def format_record(uri: str, record_id: str, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A compressed response, or a revisit without payload if ``refers_to`` names a response."""
    http = _lines("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))])
    body = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", quote(uri, safe="%/:?#[]@!$&'()*+,;=~")), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _PROFILE)]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(_lines("WARC/1.1", fields) + body + b"\r\n\r\n") + packer.flush()


def _members(source: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its inflated bytes in chunks."""
    rest = source.read(CHUNK)

    def member() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            rest = rest or source.read(CHUNK)
            out = inflate.decompress(rest, CHUNK)
            if not (rest or out or inflate.eof):
                raise ValueError("the file ends inside a record")
            rest = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
            yield out
        rest = rest or source.read(CHUNK)

    while rest:
        yield member()


def _head(held: bytearray, chunks: Iterator[bytes]) -> tuple[dict[str, str], int]:
    """Take a block of header lines off ``held``; returns the fields and the block's size."""
    while (end := held.find(b"\r\n\r\n")) < 0:
        more = next(chunks, None)
        if more is None:
            raise ValueError("a record ends inside its header")
        held += more
    lines = held[:end].decode("ascii").split("\r\n")
    del held[: end + 4]
    return dict(line.split(": ", 1) for line in lines[1:]), end + 4


def read_records(source: BinaryIO) -> Iterator[Record]:
    """All records of a file in order. Raises ValueError where framing or digest are wrong."""
    for chunks in _members(source):
        held = bytearray()
        fields, _ = _head(held, chunks)
        http, size = _head(held, chunks)
        left = stored = int(fields["Content-Length"]) - size
        digest = hashlib.sha256()
        while left > len(held):
            digest.update(held)
            left -= len(held)
            more = next(chunks, None)
            if more is None:
                raise ValueError("a record is shorter than its Content-Length")
            held = bytearray(more)
        digest.update(held[:left])
        if bytes(held[left:]) + b"".join(chunks) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        found = digest.hexdigest()
        if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha256:{found}":
            raise ValueError(f"wrong payload digest in {fields['WARC-Record-ID']}")
        yield Record(fields, http, stored, found)


def _with_responses(pages: DataFrame) -> DataFrame:
    """Add digest and, for revisits, the page they refer to. Of equal payloads the
    smallest page_id is the response; of rows that repeat it, one of them.

    Which payloads are shared is found from ids and digests alone and read back from
    storage, so that its size is known and a much repeated payload can be dealt to many tasks."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    of_page = rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest", "page_id").agg(F.count("*").alias("n"))
    least = F.min(F.struct(F.col("page_id").isNull().alias("none"), "page_id", F.col("n").alias("rows"))).alias("first")
    shared = of_page.groupBy("digest").agg(least, F.sum("n").alias("n")).where("n > 1")
    shared = saved(shared.select("digest", F.col("first.page_id").alias("response"), F.col("first.rows").alias("twins")), run_folder(pages.sparkSession, "warc"), "shared")
    joined = rows.join(shared, "digest", "left")
    own = F.col("page_id").eqNullSafe(F.col("response"))
    found = joined.withColumn("revisit", F.col("twins").isNotNull() & ~own)
    if shared.where("twins > 1").isEmpty():
        return found
    # Rows that repeat the id of their response: all but one revisit it.
    again = F.coalesce((F.col("twins") > 1) & own, F.lit(False))
    number = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
    return found.where(~again).unionByName(found.where(again).withColumn("revisit", number > 1))


def write_warc(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write one record per row to files in ``folder``; returns the manifest
    (``file``, ``records``). A null url or html counts as empty, a null page_id as the
    largest, and repeated rows are pages of their own."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        stream, address, written, records, files = None, "", 0, 0, 0

        def closed() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pydict({"file": [address], "records": [records]})

        for part in slices(batches, "payload"):
            for page, url, payload, digest, response, revisit in zip(*(c.to_pylist() for c in part.columns)):
                if stream is None:
                    stream, address = create_file(folder, f"pages-{task.partitionId():05d}-{files:03d}-{task.taskAttemptId()}.warc.gz")
                    written, records, files = 0, 0, files + 1
                data = format_record(url, f"urn:page:{page}", stamp, payload, digest, f"urn:page:{response}" if revisit else None)
                stream.write(data)
                written, records = written + len(data), records + 1
                if written >= FILE_BYTES:
                    yield closed()
                    stream = None
        if stream is not None:
            yield closed()

    rows = _with_responses(pages).select("page_id", "url", "payload", "digest", "response", "revisit")
    return rows.mapInArrow(run, "file string, records long")


def read_warc(manifest: DataFrame) -> DataFrame:
    """Read all files of a manifest: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. A revisit has size and digest of the payload it refers to."""

    def page(reference: str) -> int | None:
        number = reference.strip("<>").removeprefix("urn:page:")
        return None if number == "None" else int(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for address in batch.column("file").to_pylist():
                rows = []
                with open_file(address) as source:
                    for fields, http, *_ in read_records(source):
                        refers = fields.get("WARC-Refers-To")
                        rows.append((page(fields["WARC-Record-ID"]), int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                     fields["WARC-Type"], page(refers) if refers else None))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(parts, "file").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages in shared storage and return what reading the archives gives."""
    folder = run_folder(spark, "warc")
    return read_warc(saved(write_warc(read_table(spark, base, "pages"), f"{folder}/archive"), folder, "manifest"))
