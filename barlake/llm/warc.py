"""Web archives (WARC 1.1): writing, reading back and a merged capture index.

Pages become response records. A page whose payload equals an earlier page's
becomes a revisit record that names it and holds only the HTTP headers. Each
archive file is read back as a run of index entries sorted by URL key and time;
runs are dealt into key ranges and each range is merged from its runs with a
loser tree, which gives the capture history of every URL in global order.

Defined results: a null page has an empty payload; payloads under
``REVISIT_BYTES`` are never revisits; pages that share the smallest page_id of
equal payloads are all responses; a null page_id or URL reads back as null; line
breaks in a URL are percent-encoded; no pages give no records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.text import read
from barlake.operators.symbols import bounded_broadcast
from barlake.session import checkpoint_root, work_dir

REVISIT_BYTES = 100
ARCHIVE_BYTES = 16 << 20
"""Size that archive files are planned for: one is read back as a whole."""

COPIED_PAYLOADS = 500_000
"""Payloads with copies (a digest and an id each, about 100 MB in all) up to which the list goes to the
pages; beyond it, pages are shuffled to meet the list."""

RECORD_END = "\r\n\r\n"
ENTRY = "url_key string, captured string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, offset long, length long"
KEYS = ("url_key", "captured", "page_id", "offset")


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _identity(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, copied_payloads: int = COPIED_PAYLOADS) -> None:
    """Write a record per page of ``page_id``, ``url``, ``html`` and, if there, ``captured_at``;
    pages without a capture time are dated now. Spark's text writer parts records by their end mark."""
    html = F.coalesce("html", F.lit(""))
    when = F.col("captured_at") if "captured_at" in pages.columns else F.current_timestamp()
    pages = pages.select("page_id", "url", html.alias("html"), when.alias("captured_at"), F.octet_length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest"))
    large = F.col("size") >= REVISIT_BYTES
    firsts = pages.filter(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    checkpoint_root(pages.sparkSession)
    joined = pages.join(bounded_broadcast(firsts.checkpoint(), copied_payloads), "digest", "left")
    revisit = large & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        _header("WARC-Record-ID", _identity(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, _identity(F.col("first")))),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
    )
    mean = pages.agg(F.avg("size")).first()[0] or 0.0
    writer = joined.select(record.alias("value")).write.option("lineSep", RECORD_END)
    writer.option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 600)))).text(path)


def url_key(url: str) -> str:
    """Host from the top domain down, then path and query, so a site's pages sort together."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + f"?{parts.query}" * bool(parts.query)


def records(archive: memoryview) -> Iterator[tuple[dict[str, str], memoryview, int, int]]:
    """Headers, content block, offset and length of each record of an archive."""
    at = 0
    while at < len(archive):
        end = at
        while True:  # headers are short: look for their end in growing pieces
            end = min(end + 2048, len(archive))
            head = bytes(archive[at:end]).partition(b"\r\n\r\n")
            if head[1]:
                break
            if end == len(archive):
                raise ValueError(f"record at {at} has no end of headers")
        lines = head[0].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = at + len(head[0]) + 4
        stop = begin + int(headers["Content-Length"])
        if not lines[0].startswith("WARC/") or bytes(archive[stop : stop + 4]) != b"\r\n\r\n":
            raise ValueError(f"record at {at} is damaged")
        yield headers, archive[begin:stop], at, stop + 4 - at
        at = stop + 4


def _number(identity: str | None) -> int | None:
    digits = (identity or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def entries(archive: memoryview, name: str) -> list[dict]:
    """The index entries of one archive, sorted: a run. Payloads are checked against their digests."""
    run = []
    for headers, block, offset, length in records(archive):
        http = bytes(block[:1024]).partition(b"\r\n\r\n")[0]
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if headers["WARC-Type"] == "response":
            payload = block[len(http) + 4 :]
            if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"payload at {offset} of {name} does not match its digest")
        url = headers.get("WARC-Target-URI")
        run.append({
            "url_key": url_key(url or ""), "captured": headers["WARC-Date"], "page_id": _number(headers["WARC-Record-ID"]), "url": url, "record_type": headers["WARC-Type"],
            "refers_to": _number(headers.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest, "archive": name, "offset": offset, "length": length,
        })
    return sorted(run, key=sort_key)


def sort_key(entry: dict) -> tuple:
    return entry["url_key"], entry["captured"], entry["page_id"] is not None, entry["page_id"] or 0, entry["offset"]


def merge(runs: list[Iterator[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each inner node holds the loser of
    the match played there, so a new entry replays one path to the top."""
    size = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [(entry is None, sort_key(entry) if entry else ()) for entry in heads]
    losers = [-1] * size

    def play(run: int) -> int:
        node = (run + size) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(size):
        winner = max(winner, play(run))
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = entry = next(runs[winner], None)
        keys[winner] = (entry is None, sort_key(entry) if entry else ())
        winner = play(winner)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The entries of all archives in a folder, in order of URL key, capture time and page."""

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                yield pa.RecordBatch.from_pylist(entries(memoryview(content.as_buffer()), name.as_py()), schema)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for entry in batch.to_pylist():
                runs.setdefault(entry["archive"], []).append(entry)
        merged = merge([iter(run) for run in runs.values()])
        while some := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_pylist(some, schema)

    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (field.split() for field in ENTRY.split(", "))])
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    order = [F.col(key).asc_nulls_first() for key in KEYS]
    ranges = archives.mapInArrow(read_runs, ENTRY).repartitionByRange(*order).sortWithinPartitions("archive", *order)
    return ranges.mapInArrow(merge_runs, ENTRY)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives in the shared work folder and return their capture index."""
    path = work_dir(spark, "archives")
    write_archives(read(spark, folder, "pages").select("page_id", "url", "html"), path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset", "length")
