"""Write web pages as WARC archives, index every record, and read records back by byte range.

Each task writes one archive, every record its own gzip member, and returns one
index row per record. The index is the list of what exists: a task that is run
again writes a new file under a new name, and only the rows of the successful
attempt are kept. Readers sort the index rows they want by file and offset and
fetch neighbouring records with one read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.store import scratch_folder, stored

# Payloads below this many bytes are always stored in full.
MIN_REVISIT_BYTES = 100
# Reads are joined over gaps up to this size, up to this length.
MAX_GAP, MAX_READ = 64 << 10, 8 << 20

_INDEX = ("page_id string, url string, record_type string, payload_digest string, "
          "file string, offset bigint, length bigint")
_RECORD = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload string")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = f"file://{path[5:]}"
    return fs.FileSystem.from_uri(path)


def make_record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit names its original and omits the payload."""
    block = _HTTP + (b"" if refers_to is not None else payload)
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(page_id)}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$&'()*+,/:;=?@[]~%"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{quote(refers_to)}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of one record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return header, rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")[2]


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    system, target = _file_system(folder)
    name, offset, stream = f"{uuid.uuid4().hex}.warc.gz", 0, None
    try:
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if stream is None:
                    system.create_dir(target, recursive=True)
                    stream = system.open_output_stream(f"{target}/{name}", compression=None)
                record = make_record(page_id or "", url, (html or "").encode(), digest, refers_to, date)
                stream.write(record)
                rows.append((page_id, url, "response" if refers_to is None else "revisit", digest,
                             f"{folder}/{name}", offset, len(record)))
                offset += len(record)
            if rows:
                fields = ("page_id", "url", "record_type", "payload_digest", "file", "offset", "length")
                yield pa.record_batch([pa.array(x, pa.int64() if i > 4 else pa.string()) for i, x in enumerate(zip(*rows))], fields)
    finally:
        if stream is not None:
            stream.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return the stored index.

    Of the pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` holds the payload, and the others refer to it. A null
    ``html`` is an empty payload, a null ``url`` leaves the address out, and
    rows repeated under the smallest id are all stored in full. Other columns
    are ignored. ``folder`` is a path or URI that all executors share.
    """
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    originals = (pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    rows = pages.join(originals, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", refers_to.cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(partial(_write, folder=folder, date=date), _INDEX), "warc-index")


def plan_reads(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Join sorted ``(offset, length)`` places into reads of neighbouring records."""
    read: list[tuple[int, int]] = []
    for offset, length in places:
        if read and (offset - sum(read[-1]) > MAX_GAP or offset + length - read[0][0] > MAX_READ):
            yield read
            read = []
        read.append((offset, length))
    if read:
        yield read


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(x, pa.int64() if x == "payload_bytes" else pa.string())
                        for x in (field.split()[0] for field in _RECORD.split(", ")) if payloads or x != "payload"])
    unquoted = lambda value: value and value[len("<urn:page:"):-1]
    for batch in batches:
        places = zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "page_id", "url")))
        for file, group in groupby(places, key=lambda place: place[0]):
            named = {(offset, length): (page_id, url) for _, offset, length, page_id, url in group}
            system, path = _file_system(file)
            with system.open_input_file(path) as source:
                for read in plan_reads(list(named)):
                    data, rows = source.read_at(sum(read[-1]) - read[0][0], read[0][0]), []
                    for offset, length in read:
                        at = offset - read[0][0]
                        header, payload = parse_record(data[at:at + length])
                        digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
                        if header["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record at {offset} in {file}")
                        page_id, url = named[offset, length]
                        rows.append((page_id, url, header["WARC-Type"], unquoted(header.get("WARC-Refers-To")), digest,
                                     int(header["X-Payload-Length"]), payload.decode())[:len(schema)])
                    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that the rows of ``index`` name, and check every stored payload's digest.

    A revisit's payload is empty; its digest and size are those of the page it
    refers to. ``payloads=False`` leaves the payload column out.
    """
    schema = _RECORD if payloads else _RECORD.removesuffix(", payload string")
    return (index.repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(partial(_read, payloads=payloads), schema))


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive all pages, read every record back, and list what the archives hold."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_records(write_archives(pages, scratch_folder(spark, "warc")), payloads=False)
    id_type = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(id_type), "url")
