"""Write pages to WARC archives and merge what is read back into one ordered index.

Each task writes one archive with a gzip member per record. A reader goes through
an archive and sorts its captures by URL key and time, which gives sorted runs.
The runs meet per range of keys and are merged with a loser tree, so that the
result is ordered as a whole: the history of every URL, in order of time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep
from tidemark.session import fresh_dir, read_table

#: Captures that are sorted in memory as one run.
RUN = 50_000
#: Captures that one task merges, on average, in a large index.
RANGE = 100_000
CAPTURE = pa.schema([
    ("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()),
    ("offset", pa.int64()), ("run", pa.string())])
CAPTURE_SQL = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long, archive string, offset long, run string")


def url_key(url: str | None) -> str:
    """Key that sorts a site's URLs together: host labels reversed, then path and query. Empty for null."""
    parts = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)", (url or "").lower())
    return f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}" if parts else (url or "").lower()


def record(row: dict) -> bytes:
    """One WARC record as a gzip member. A revisit has the HTTP headers of the response but not its payload."""
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%!#$&'()*+,/:;=?@[]~"),
        "WARC-Date": row["captured"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def members(file: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member, reading some of the file at a time."""
    offset, left = 0, b""
    while left or (left := file.read(1 << 20)):
        unzip, content, size = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            if not left and not (left := file.read(1 << 20)):
                raise ValueError(f"archive ends within the record at {offset}")
            content.append(unzip.decompress(left))
            size += len(left) - len(unzip.unused_data)
            left = unzip.unused_data
        yield offset, b"".join(content)
        offset += size


def parse_record(content: bytes) -> dict:
    """Fields of a record. A response whose payload does not match its digest is an error."""
    head, block = content.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    return {"url_key": url_key(headers.get("WARC-Target-URI")), "captured": headers["WARC-Date"], "page_id": number("WARC-Record-ID"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def order(capture: dict) -> tuple:
    return (capture["url_key"], capture["captured"], -1 << 63 if capture["page_id"] is None else capture["page_id"])


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each inner node holds the loser of its match, so that
    a new head plays only the matches on its way up."""
    heads = [iter(run) for run in runs]
    end = (1,)
    key_of = lambda item: end if item is None else (0, *order(item))
    items = [next(head, None) for head in heads]
    keys = [key_of(item) for item in items]
    n = len(runs)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if n > 1 else 0
    while n and items[best] is not None:
        yield items[best]
        items[best] = next(heads[best], None)
        keys[best] = key_of(items[best])
        node = (best + n) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def write_archives(pages: DataFrame, folder: str, captured: str, smallest_revisit: int) -> DataFrame:
    """Write all pages below ``folder``; returns the paths of the archives.

    Payloads are equal if their SHA-256 is. Each attempt of a task writes a file of
    its own, and only those of successful attempts are returned.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.lit(captured).alias("captured"), F.sha2(payload, 256).alias("same"))
    # Written first, the repeated payloads are a table of their own that a join can broadcast or split.
    first = keep(pages.select("page_id", F.sha2(payload, 256).alias("same"), F.length(payload).alias("size"))
                 .where(F.col("size") >= smallest_revisit).groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "payloads")
    marked = hashed.join(first, "same", "left").select(
        "page_id", "url", "html", "captured", F.expr("CASE WHEN first < page_id OR page_id IS NULL THEN first END").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, file = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for i in range(batch.num_rows):
                file = file or store.open_output_stream(f"{base}/{name}", compression=None)
                file.write(record({column: batch[column][i].as_py() for column in batch.schema.names}))
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return marked.mapInArrow(write, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Captures of all archives as sorted runs of up to ``RUN`` rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)

        def as_run(captures: list[dict], name: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([c | {"run": name} for c in sorted(captures, key=order)], CAPTURE)

        for name in (value.as_py() for batch in batches for value in batch["archive"]):
            captures, count = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                for offset, content in members(file):
                    captures.append(parse_record(content) | {"archive": name, "offset": offset})
                    if len(captures) == RUN:
                        yield as_run(captures, f"{name}-{count}")
                        captures, count = [], count + 1
            yield as_run(captures, f"{name}-{count}")

    return archives.mapInArrow(read, CAPTURE_SQL)


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs to captures ordered by URL key, time and page, over all partitions.

    A range holds consecutive keys; since time and page are part of the key, a URL
    with very many captures spreads over several ranges.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts.setdefault(row["run"], []).append(row)
        merged = merge_runs(list(parts.values()))
        while part := [row for _, row in zip(range(10_000), merged)]:
            yield pa.RecordBatch.from_pylist(part, CAPTURE)

    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE))
    return runs.repartitionByRange(ranges, "url_key", "captured", "page_id").mapInArrow(merge, CAPTURE_SQL).drop("run")


def archive_pages(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z", smallest_revisit: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC archives and return the index of what is read back.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes the one with
    the smallest page_id is a response and the others revisit it; rows that repeat
    this page_id are responses too, and a null page_id comes last. A null html is
    an empty payload, a null URL is left out of the record and sorts first. The
    archives stay in the shared folder; ``archive`` and ``offset`` say where.
    """
    spark = pages.sparkSession
    folder = fresh_dir(spark, "warc")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    archives = keep(write_archives(pages, folder, captured, smallest_revisit), "archives")
    # One archive per task; their number is that of the tasks that wrote them.
    runs = keep(read_archives(archives.repartition(max(1, archives.count())), folder), "runs")
    return merge_index(runs).withColumn("archive", F.concat(F.lit(folder + "/"), "archive"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload and record type of every page as its WARC record has them, in the order of the merged index."""
    return archive_pages(read_table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset")
