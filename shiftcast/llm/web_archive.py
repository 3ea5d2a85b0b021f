"""Web pages in WARC files, and the history of every URL's captures from an index of those files.

Pages become ``response`` records, and pages with the same payload as an earlier one short ``revisit``
records. Spark's text writer puts the records into gzip files, each one compressed stream that unpacks
to a plain WARC file. Reading gives one sorted run of index rows per file. The runs are dealt by URL key
and time over tasks, and each task merges its parts of them with a loser tree.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shiftcast.llm.common import read_table, stored
from shiftcast.session import ship_package, work_path

#: Ends a header and, twice over, a record; also the text files' line separator.
GAP = "\r\n\r\n"
#: A record's id is this and the page's id.
URN = "<urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Index rows that one merge task holds, about 100 MB.
MERGED_ROWS = 200_000
URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^#]*)", re.S)
INDEX = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, file string, offset long, length long"
)
_KINDS = {"string": pa.string(), "long": pa.int64()}
_INDEX = pa.schema([(name, _KINDS[kind]) for name, kind in (column.split() for column in INDEX.split(", "))])


def url_key(url: str | None) -> str:
    """``com,example)/path?query``: the host from its last part on, so that sites sort together."""
    parts = URL.match((url or "").lower())
    if not parts:
        return (url or "").lower()
    return ",".join(reversed(parts[1].split("."))) + (parts[2] or "") + ")" + (parts[3] or "/")


def write_archive(pages: DataFrame, path: str, captured_at: Column | None = None, least_bytes: int = 100) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) into WARC files at ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the smallest ``page_id`` has the response
    and the others revisit it. A null html is an empty payload. Repeated rows get a record each, of the
    same type. Rows without an id are responses. Line ends in a URL are percent-encoded; a null URL has
    no header. ``captured_at`` is the time of capture, by default now. Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.octet_length(html).alias("n_bytes"),
        F.sha2(html, 256).alias("digest"), (F.current_timestamp() if captured_at is None else captured_at).alias("at"),
    )
    payloads = stored(pages.where((F.col("n_bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest"), "payloads")
    shared = payloads.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    shared = stored(shared.where("first < last").drop("last"), "shared-payloads")
    revisits = stored(payloads.join(shared, "digest").where("page_id > first").distinct(), "revisits")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n_bytes", F.lit(GAP))
    revisit = F.col("first").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    zulu = F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    urn = lambda page: F.concat(F.lit(URN), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    headers = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), zulu),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), urn(F.col("first")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    )
    record = F.concat(headers, F.lit(GAP), http, F.when(revisit, "").otherwise(F.col("html")))
    records = pages.join(revisits, ["page_id", "digest"], "left").select(record.alias("record"))
    records.write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``offset, length, headers, block`` of each record in one file, cut by its declared length.

    ``pieces`` are the file's parts between gaps; a payload may hold gaps of its own.
    """
    held, offset, headers, size = bytearray(), 0, None, 0
    for piece in pieces:
        held += piece
        held += GAP.encode()
        while True:
            if headers is None and (end := held.find(GAP.encode())) >= 0:
                lines = held[:end].decode().split("\r\n")[1:]
                headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
                start = end + len(GAP)
                size = start + int(headers.get("content-length", 0))
            if headers is None or len(held) < size + len(GAP):
                break
            yield offset, size + len(GAP), headers, bytes(held[start:size])
            del held[: size + len(GAP)]
            offset, headers = offset + size + len(GAP), None


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(URN).removesuffix(">")
    return int(number) if number else None


def _indexed(file: str, pieces: Iterator[bytes]) -> pa.RecordBatch:
    """One file's index rows in the order of URL key, time and page."""
    rows = []
    for offset, length, headers, block in _records(pieces):
        http, _, payload = block.partition(GAP.encode())
        sizes = [int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        if headers["warc-type"] == "response" and (len(payload), sha256(payload).hexdigest()) != (sizes[0], digest):
            raise ValueError(f"{file}: the record at {offset} does not match its digest")
        url = headers.get("warc-target-uri")
        rows.append((
            url_key(url), headers["warc-date"], _page(headers["warc-record-id"]), url, sizes[0], digest,
            headers["warc-type"], _page(headers.get("warc-refers-to")), file, offset, length,
        ))
    rows.sort(key=_order)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)


def _order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted run of index rows for every file; a task reads a file's parts in order."""
    columns = ((b["file"].to_pylist(), b["value"].cast(pa.binary()).to_pylist()) for b in batches)
    parts = (part for files, values in columns for part in zip(files, values))
    for file, group in groupby(parts, key=lambda part: part[0]):
        yield _indexed(file, (value for _, value in group))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An index row for every record of the WARC files at ``path``, sorted within each file.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits too;
    ``refers_to`` is the page that a revisit repeats; ``offset`` and ``length`` are the record's place
    in the unpacked file. A response that does not match its digest raises an error. Only one record
    is held at a time.
    """
    ship_package(spark)
    parts = spark.read.option("lineSep", GAP).text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    return parts.mapInArrow(_runs, INDEX)


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """All items of sorted ``runs`` in order.

    Runs play in a tree whose inner nodes keep the loser of their match, so the next item of the
    winning run meets only the losers on its way up.
    """
    size = len(runs)
    heads = [next(run, None) for run in runs]
    before = lambda a, b: heads[a] is not None and (heads[b] is None or heads[a] < heads[b])
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if before(b, a) else (a, b)
    best = winners[1] if size else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    keys = [_order(row) for row in zip(*(table[name].to_pylist() for name in ("url_key", "captured_at", "page_id")))]
    # Rows come run after run: a new one begins where the order falls back.
    starts = [i for i in range(len(keys)) if not i or keys[i] < keys[i - 1]] + [len(keys)]
    runs = [zip(keys[a:b], range(a, b)) for a, b in zip(starts, starts[1:])]
    yield from table.take([at for _, at in merge_runs(runs)]).combine_chunks().to_batches()


def capture_histories(index: DataFrame) -> DataFrame:
    """The rows of ``index`` in the order of URL key, time and page, over all its partitions.

    The index is stored and dealt in ranges of that order, so captures of one URL, however many, may
    fill several tasks; there are as many ranges as keep a task's rows in memory.
    """
    ship_package(index.sparkSession)
    runs = stored(index, "capture-runs")
    ranges = runs.count() // MERGED_ROWS + 1
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id")
    merged = dealt.mapInArrow(_merged, INDEX)
    return merged.withColumn("captured_at", F.to_timestamp("captured_at"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return every capture's record."""
    path = work_path(spark, "llm", f"archive-{uuid.uuid4().hex}")
    write_archive(read_table(spark, folder, "pages"), path)
    histories = capture_histories(read_archive(spark, path))
    return histories.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "url_key")
