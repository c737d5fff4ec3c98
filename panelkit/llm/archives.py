"""Web archives: WARC records in ZIP packages, written and read by Spark tasks.

Each task writes one package to the shared folder: ``archive/data.warc.gz``, in
which every record is a gzip member of its own, and ``indexes/index.jsonl``,
which has a record's offset and length. Both are stored, not compressed, in the
ZIP, so a reader fetches the directory, the index and then single records by
range. A retried task writes a new file; only the files of finished tasks are in
the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import zipfiles
from panelkit.operators.positions import materialize

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_ID = "urn:page:"
#: Records read before they are handed on.
_BATCH_BYTES = 16 << 20

_RECORD = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(lines: dict[str, str | int | None]) -> bytes:
    # A line break inside a value would start another header line.
    return "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}\r\n" for k, v in lines.items() if v is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to``, which has the HTTP
    header of the response but not its payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    block = http if revisit else http + payload
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Refers-To": f"<{_ID}{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record written by ``warc_record``, with its payload
    (null for a revisit)."""
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = _fields(head)
    http, payload = rest[: int(warc["content-length"])].split(b"\r\n\r\n", 1)
    revisit = warc["warc-type"] == "revisit"
    page = lambda v: int(v) if (v := v.strip("<>").removeprefix(_ID)) else None
    return {
        "page_id": page(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "refers_to": page(warc["warc-refers-to"]) if revisit else None,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_sha1(payload),
        "payload": None if revisit else payload,
    }


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode().split("\r\n")[1:])}


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", uri))


def _writer(folder: str, date: str) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _opened(folder)
        store.create_dir(top, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{top}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        data = gzip.compress(warc_record(page_id, url, (html or "").encode(), refers_to, date), 6, mtime=0)
                        records.write(data)
                        index.append(json.dumps({"page": page_id, "url": url, "offset": at, "length": len(data)}))
                        at += len(data)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

    return write


def read_package(uri: str) -> Iterator[dict]:
    """The records of one package, each fetched by its range."""
    store, path = _opened(uri)
    with store.open_input_file(path) as file:
        fetch = lambda offset, length: file.read_at(length, offset)
        found = zipfiles.members(fetch, file.size())
        start = zipfiles.data_start(fetch, found[RECORDS])
        index = fetch(zipfiles.data_start(fetch, found[INDEX]), found[INDEX].size)
        for line in index.splitlines():
            entry = json.loads(line)
            yield parse_record(gzip.decompress(fetch(start + entry["offset"], entry["length"])))


def _reader(columns: list[str], schema: pa.Schema) -> Callable:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows, held = [], 0
                for record in read_package(uri):
                    rows.append({c: record[c] for c in columns})
                    held += 200 + len(record["payload"] or b"") * ("payload" in columns)
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page with a larger id has too: page_id,
    digest and refers_to, that largest id. Payloads under ``min_bytes`` never
    refer to others."""
    signed = pages.select("page_id", _digest(), F.octet_length(_html()).alias("n")).where(F.col("n") >= min_bytes)
    # Partial aggregation leaves one row per task and payload, however often it occurs.
    last = signed.groupBy(F.col("digest").alias("d")).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n_pages"))
    last = last.where("n_pages > 1").drop("n_pages")
    return signed.join(last, F.col("digest") == F.col("d")).where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def _html():
    return F.coalesce("html", F.lit(""))


def _digest():
    return F.sha1(_html().cast("binary")).alias("digest")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into packages under ``folder``; returns the
    manifest (archive, records)."""
    known = revisits(pages, min_bytes).select(F.col("page_id").alias("p"), F.col("digest").alias("d"), "refers_to")
    rows = pages.select("page_id", "url", "html", _digest())
    rows = rows.join(known, (F.col("page_id") == F.col("p")) & (F.col("digest") == F.col("d")), "left")
    written = rows.select("page_id", "url", "html", "refers_to").mapInArrow(
        _writer(folder, date), "archive string, records long")
    return materialize(written)


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all packages in the manifest, a package per task at least."""
    kinds = _RECORD + ", payload binary" * with_payload
    kind = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kind[c.split()[1]]) for c in kinds.split(", ")])
    tasks = max(1, manifest.count())
    return manifest.select("archive").repartition(tasks).mapInArrow(_reader(schema.names, schema), kinds)


def page_archive(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive the pages under the shared folder and read them back.

    A null html is an empty payload, a null url has no header. Pages without an
    id are responses. Rows that repeat id and payload are responses both, if the
    id is the largest. No pages give no records."""
    base = pages.sparkSession.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before archiving pages")
    return read_archives(write_archives(pages, f"{base}/archives-{uuid.uuid4().hex}", min_bytes))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive has it: payload size and digest, and the page
    it revisits."""
    return page_archive(spark.read.parquet(f"{tables_dir}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
