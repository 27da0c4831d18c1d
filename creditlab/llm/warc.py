"""Web archives: writing pages as WARC records and reading selected records back.

Each record is a gzip member of its own, so it can be read alone from its byte range. Writing
returns an index first: file, offset, length, URL and payload digest of every record. A reader
selects index rows, sorts them by offset, and reads neighbouring records with one request.

Archives are written and read by executors through `pyarrow.fs`, so the folder may be any
storage that it can reach from every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.plans.workspace import run_dir, written

FILE_BYTES = 1 << 30
# Records are read in tasks of this many archive bytes; one request spans gaps of up to GAP.
READ_BYTES = 32 << 20
REQUEST_BYTES = 8 << 20
GAP = 64 << 10
LEVEL = 4
INDEX = "file string, offset long, length long, url string, digest string, id long"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, digest string, payload binary"
STAMP = "2024-01-01T00:00:00Z"


def as_uri(folder: str) -> str:
    """A folder as `pyarrow.fs` wants it; a bare path is a mounted one."""
    return folder if ":" in folder.split("/")[0] else f"file://{folder}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, named: str, refers_to: int | None, date: str = STAMP) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and names the record that has the
    payload; both kinds state the whole payload's length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    clean = "".join((url or "").split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {clean}')}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{named}", "Content-Type: application/http; msgtype=response"]
    if key is not None:
        head.append(f"X-Page-ID: {key}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-ID: {refers_to}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = raw.split(b"\r\n\r\n", 1)
    outer = fields(head)
    http, payload = rest[:int(outer["Content-Length"])].split(b"\r\n\r\n", 1)
    return outer, fields(http), payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least: int = 0, level: int = LEVEL, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of `pages` as a record under `folder` and return the index.

    Of records with equal payloads of at least `least` bytes, the one with the smallest id is a
    response and the others revisit it. Null pages have an empty payload. Rows with a null id are
    responses of their own; of rows with an equal id and payload, all are what the first is. A
    failed task leaves at most an archive that no index names.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    seen = written(rows.where(F.col("id").isNotNull() & (F.octet_length("html") >= least))
                   .select("id", F.unhex(F.sha1(F.encode("html", "UTF-8"))).alias("sha")), "payload-digests")
    first = seen.groupBy("sha").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    again = seen.join(first, "sha").where("id <> refers_to").groupBy("id").agg(F.min("refers_to").alias("refers_to"))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, at, index = None, "", 0, []
        for batch in batches:
            for key, url, html, refers_to in zip(batch["id"], batch["url"], batch["html"], batch["refers_to"]):
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = html.encode()
                named = digest(payload)
                key, refers_to = (None if pd.isna(x) else int(x) for x in (key, refers_to))
                member = gzip.compress(record(key, url, payload, named, refers_to), level, mtime=0)
                out.write(member)
                index.append((name, at, len(member), url, named, key))
                at += len(member)
                if at >= file_bytes:
                    out.close()
                    out = None
            if out is None or len(index) >= 100_000:
                yield frame(index)
                index = []
        if out is not None:
            out.close()
        yield frame(index)

    def frame(index: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(index, columns=["file", "offset", "length", "url", "digest", "id"]).astype({"id": "Int64"})

    return written(rows.join(again, "id", "left").select("id", "url", "html", "refers_to").mapInPandas(write, INDEX), "archive-index")


def read_records(selected: DataFrame, folder: str, keep_payload: bool = True, gap: int = GAP, request: int = REQUEST_BYTES) -> DataFrame:
    """The records that rows of an index select: id, url, record_type, refers_to, payload_bytes and
    digest (both of the whole payload) and the payload (empty for a revisit, null unless
    `keep_payload`). A damaged payload raises an error."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            for file, part in batch.groupby("file", sort=False):
                spans = sorted(zip(part["offset"].tolist(), part["length"].tolist()))
                with store.open_input_file(f"{path}/{file}") as source:
                    while spans:
                        start, end, many = spans[0][0], sum(spans[0]), 1
                        while many < len(spans) and spans[many][0] <= end + gap and sum(spans[many]) - start <= request:
                            end, many = max(end, sum(spans[many])), many + 1
                        source.seek(start)
                        data = source.read(end - start)
                        rows += [opened(data[at - start:at - start + size]) for at, size in spans[:many]]
                        spans = spans[many:]
            yield pd.DataFrame(rows, columns=["id", "url", "record_type", "refers_to", "payload_bytes", "digest", "payload"]).astype(
                {"id": "Int64", "refers_to": "Int64"})

    def opened(member: bytes) -> tuple:
        outer, http, payload = parsed(zlib.decompress(member, 31))
        named, size = outer["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
        kind = outer["WARC-Type"]
        if kind == "response":
            if digest(payload) != named:
                raise ValueError(f"damaged payload of {outer['WARC-Target-URI']}")
            size = len(payload)
        key, refers_to = (int(outer[k]) if k in outer else None for k in ("X-Page-ID", "X-Refers-To-Page-ID"))
        return key, outer["WARC-Target-URI"], kind, refers_to, size, named, payload if keep_payload else None

    near = F.floor(F.col("offset") / READ_BYTES).alias("part")
    # Index rows are tiny, what they name is not: the number of tasks follows the latter.
    tasks = max(1, (selected.agg(F.sum("length")).first()[0] or 0) // READ_BYTES * 2)
    return (selected.select("file", "offset", "length", near).repartition(tasks, "file", "part").sortWithinPartitions("file", "offset")
            .mapInPandas(read, RECORDS))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive `pages` in a new shared folder and describe every record as read back."""
    folder = as_uri(run_dir(pages.sparkSession, "archives"))
    index = write_archives(pages, folder)
    return read_records(index, folder, keep_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
