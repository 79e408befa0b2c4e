"""Write pages as WARC archives and read selected records back by byte range.

Writing returns an index first: path, offset, length, URL and payload digest of every
record. Reading takes any selection of index rows, sorts them by place, merges ranges
that lie close together into one read, and unpacks the records. Records are gzip members
of their own, as the format recommends, so each can be read alone.

Pages with equal payloads are stored once: the one with the smallest page_id is a
response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import open_folder, shared_folder, written

ARCHIVE_BYTES = 1 << 30  # an archive file ends with the record that reaches this size
READ_BYTES = 16 << 20  # one read covers at most about this much
TASK_BYTES = 32 << 20  # records that a task reads
GAP_BYTES = 256 << 10  # unwanted bytes worth reading over to save a read

INDEX = "path string, offset long, length long, page_id long, url string, digest string"


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One gzipped WARC record; headers without a value are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a gzipped record."""
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>"


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and return the index of the records.

    Payloads shorter than ``min_revisit_bytes`` are always stored in full. A null html is
    an empty payload. Repeated rows give a record each; rows that repeat the response's
    own page_id are responses too. A payload seen only under null ids has no revisits.
    A task that is run again writes new files, and the index names only the files of the
    run that counted.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    # Only payloads that occur more than once, so that this table stays small.
    first = written(pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")

    def write(batches):
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        out, name, size = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, payload, sha1, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                    info = record("warcinfo", {"WARC-Date": now, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                               "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    out.write(info)
                    size = len(info)
                digest = digest_text(bytes.fromhex(sha1))
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                revisit = first_id is not None and first_id != page_id
                data = record("revisit" if revisit else "response", {
                    "WARC-Date": now, "WARC-Record-ID": _record_id(page_id), "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Refers-To": _record_id(first_id) if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "Content-Type": "application/http; msgtype=response"}, http if revisit else http + payload)
                out.write(data)
                found.append((name, size, len(data), page_id, url, digest))
                size += len(data)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found) if found else [[]] * 6, (
                pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["path", "offset", "length", "page_id", "url", "digest"])
        if out is not None:
            out.close()

    index = pages.join(first, "sha1", "left").select("page_id", "url", "payload", "sha1", "first_id").mapInArrow(write, INDEX)
    return written(index, "archive-index").withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def merged_ranges(offsets: list[int], lengths: list[int]) -> list[tuple[int, int, list[int]]]:
    """(start, end, rows) of the reads that cover sorted ranges of one file."""
    reads: list[tuple[int, int, list[int]]] = []
    for row, (start, length) in enumerate(zip(offsets, lengths)):
        if reads and start - reads[-1][1] <= GAP_BYTES and start + length - reads[-1][0] <= READ_BYTES:
            first, end, rows = reads[-1]
            rows.append(row)
            reads[-1] = (first, max(end, start + length), rows)
        else:
            reads.append((start, start + length, [row]))
    return reads


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of the selected ``index`` rows.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and the payload
    (null for revisits, whose length and digest are those of the page they stand for).
    """

    def read(batches):
        for batch in batches:
            paths, offsets, lengths, ids = (c.to_pylist() for c in batch.columns)
            at = 0
            while at < len(paths):
                end = at
                while end < len(paths) and paths[end] == paths[at]:
                    end += 1
                folder, name = paths[at].rsplit("/", 1)
                files, path = open_folder(folder)
                with files.open_input_file(f"{path}/{name}") as source:
                    for start, stop, rows in merged_ranges(offsets[at:end], lengths[at:end]):
                        data = source.read_at(stop - start, start)
                        found = []
                        for row in rows:
                            begin = offsets[at + row] - start
                            headers, block = parse_record(data[begin:begin + lengths[at + row]])
                            http, payload = block.split(b"\r\n\r\n", 1)
                            size = int(http.rsplit(b"Content-Length: ", 1)[1])
                            refers = headers.get("WARC-Refers-To")
                            found.append((ids[at + row], size, headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                                          int(refers[len("<urn:page:"):-1]) if refers else None, None if refers else payload))
                        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), (
                            pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
                            names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                at = end

    # The rows are tiny but not the records behind them, so the number of tasks follows from the bytes to read.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    placed = index.select("path", "offset", "length", "page_id").repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return placed.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report each record as read back from the archives."""
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return read_records(index).drop("payload")
