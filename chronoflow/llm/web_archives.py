"""Web archives: WARC records in ZIP packages, written and read by Spark tasks.

A package stores, uncompressed, a WARC file whose records are compressed one by one, and an index with the place
of every record.  Readers find both in the ZIP directory and read records by byte range; nothing is unpacked.
A page whose content another page has already is written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.storage import stored
from chronoflow.llm.text import pieces
from chronoflow.llm.zip_reader import read_at, stored_members
from chronoflow.session import run_dir
from chronoflow.sources.tables import read_table

WARC, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A package is closed when its records take so many bytes.
PACKAGE_BYTES = 1 << 28
#: Neighbouring records are read together, up to so many bytes.
READ_BYTES = 1 << 22
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: File systems that tasks can write archives to.
FILE_SYSTEMS = ("file", "hdfs", "viewfs", "s3", "gs", "gcs", "abfs", "abfss")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response, or a revisit without the content if ``refers_to`` has it.

    Its HTTP header gives the length of the whole content in either case.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    header = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url:
        header["WARC-Target-URI"] = "".join(url.split())
    if refers_to is None:
        block += payload
    else:
        header |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in header.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and content of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda part: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in part.decode().split("\r\n")[1:])}
    header = fields(head)
    http, _, payload = rest[:int(header["content-length"])].partition(b"\r\n\r\n")
    return header, fields(http), payload


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write(folder: str):
    def run(batches):
        system, base = FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        records = ((*row.values(),) for piece in pieces(batches, "html") for row in piece.to_pylist())
        left = next(records, None)
        while left is not None:
            name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
            with system.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC, "w", force_zip64=True) as warc:
                    while left is not None and at < PACKAGE_BYTES:
                        page_id, url, html, refers_to = left
                        data = _gzip(warc_record(page_id, url, (html or "").encode(), refers_to))
                        warc.write(data)
                        index.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
                        at += len(data)
                        left = next(records, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [name], "records": pa.array([len(index)], pa.int64())})
    return run


def shared_folder(spark: SparkSession, folder: str) -> str:
    """``folder`` as tasks can open it by themselves: on the file system that Spark takes it to be on, under its common name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    scheme = path.toUri().getScheme()
    if scheme is None:
        folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
        scheme = folder.partition(":")[0]
    if scheme in ("s3a", "s3n"):
        return "s3" + folder[len(scheme):]
    if scheme not in FILE_SYSTEMS:
        raise ValueError(f"archives can't be written to {folder}: use a folder on one of {', '.join(FILE_SYSTEMS)} or s3a")
    return folder


def write_archives(pages: DataFrame, least_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record; returns the folder and its packages.

    Of pages with equal content of at least ``least_bytes`` bytes the one with the largest page_id is a
    response, the others revisit it; rows that repeat that page_id are responses, too.  A null html is empty.
    A task that runs again writes new packages, and only those of the run that counted are listed.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.encode(F.coalesce("html", F.lit("")), "utf-8")).alias("digest"))
    shared = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("first"), F.col("first")).alias("refers_to"))
    folder = shared_folder(pages.sparkSession, run_dir(pages.sparkSession, "archives"))
    return folder, stored(rows.mapInArrow(_write(folder), "package string, records bigint"), "packages")


def read_records(file, wanted=None) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Records of one package, read by range: all, or those of the page ids in ``wanted``."""
    members = stored_members(file)
    warc, place = members[WARC], members[INDEX]
    entries = [json.loads(x) for x in read_at(file, *place).splitlines()]
    entries = [(e["offset"], e["length"]) for e in entries if wanted is None or e["page"] in wanted]
    while entries:
        n, size = 1, entries[0][1]
        while n < len(entries) and entries[n][0] == entries[0][0] + size and size + entries[n][1] <= READ_BYTES:
            size += entries[n][1]
            n += 1
        data = read_at(file, warc.offset + entries[0][0], size)
        for offset, length in entries[:n]:
            begin = offset - entries[0][0]
            yield parse_record(zlib.decompress(data[begin:begin + length], 31))
        entries = entries[n:]


def _page(text: str | None) -> int | None:
    number = (text or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """All records of the packages, content included; a revisit has no html but the length and digest of the full content."""
    def run(batches):
        system, base = FileSystem.from_uri(folder)
        for package in (name for batch in batches for name in batch.column("package").to_pylist()):
            with system.open_input_file(f"{base}/{package}") as file:
                rows, size = [], 0
                for header, http, payload in read_records(file):
                    full = header["warc-type"] == "response"
                    digest = header["warc-payload-digest"].removeprefix("sha1:")
                    if full and payload_digest(payload) != digest:
                        raise ValueError(f"{package}: the content of {header['warc-record-id']} does not match its digest")
                    rows.append((_page(header["warc-record-id"]), header.get("warc-target-uri"), int(http["content-length"]), digest,
                                 header["warc-type"], _page(header.get("warc-refers-to")), payload.decode() if full else None))
                    size += len(payload)
                    if size > READ_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), RECORD)], schema=RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), RECORD)], schema=RECORD)

    spread = packages.select("package").repartition(max(1, min(packages.count(), 10_000)), "package")
    return spread.mapInArrow(run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
                                  "refers_to bigint, html string")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records that reading them back finds."""
    folder, packages = write_archives(read_table(spark, root, "pages"))
    return read_archives(packages, folder).drop("html", "url")
