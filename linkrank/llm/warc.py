"""WARC archives of web pages and a globally ordered index of their captures.

A page whose payload an earlier page already holds becomes a revisit record.
Archives are written as gzip text whose line separator is the blank line that
ends every WARC record, so any store that Spark writes to can hold them.  Their
captures are sorted by URL key and time within each archive; the sorted runs are
cut at common borders and each range is merged with a loser tree.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_path, stash
from linkrank.sources import read_table

#: Smaller payloads are stored each time.
MIN_REVISIT_BYTES = 100
#: Compressed archives end near this size, as one task reads an archive whole.
ARCHIVE_ROWS = 20_000
_END = b"\r\n\r\n"

CAPTURES = ("page_id bigint, url string, url_key string, captured_at string, archive string, "
            "payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def _header(value):
    """Column expression: a value that cannot end its header line."""
    return F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")


def _utc(time: str):
    """Column expression: a timestamp in UTC, whatever the session's time zone is."""
    clock = F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({time}))")
    return F.concat(F.replace(clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record per page (``page_id, url, payload, captured_at``) below ``path``.

    Among equal payloads of at least ``min_revisit_bytes``, the page with the
    smallest id holds it and the others refer to it.  A null payload is empty;
    a null URL or time is left out.  Pages without an id, and rows that repeat
    the id of the page that holds their payload, are stored whole.
    """
    body = F.coalesce("payload", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", body.alias("payload"),
                         F.octet_length(body).alias("bytes"), F.sha2(body, 256).alias("digest"))
    sums, _ = stash(pages.where(F.col("bytes") >= min_revisit_bytes).select("page_id", "digest"),
                    "digests")
    first = (sums.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    revisits = sums.join(first, "digest").where("page_id > first").select(
        "page_id", "digest", F.col("first").alias("refers_to")).distinct()
    pages = pages.join(revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name),
        F.concat(F.lit("WARC-Target-URI: "), _header("url")),
        F.concat(F.lit("WARC-Date: "), _utc("captured_at")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(again, F.concat(F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            "WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    (pages.select(F.concat(fields, F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_ROWS).text(path))


def url_key(url: str) -> str:
    """The URL with its host reversed, which puts the pages of a site together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url
    query = "?" + parts.query if parts.query else ""
    return f"{host}){parts.path or '/'}{query}".lower()


def archive_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of a gzip archive."""
    buffer, reader, at = bytearray(), zlib.decompressobj(31), 0

    def fill(until: int) -> bool:
        nonlocal reader, at
        while len(buffer) < until and at < len(data):
            piece = data[at:at + (1 << 16)]
            buffer.extend(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
            if reader.eof:
                reader = zlib.decompressobj(31)
        return len(buffer) >= until

    while fill(1):
        while (end := buffer.find(_END)) < 0 and fill(len(buffer) + 1):
            pass
        lines = buffer[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        fill(end + 8 + size)
        yield fields, bytes(buffer[end + 4:end + 4 + size])
        del buffer[:end + 8 + size]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; columns as in ``CAPTURES``.

    Each archive's captures come sorted by URL key, time and page.  Sizes and
    digests of stored payloads are those of the bytes read; a payload that differs
    from what its headers say ends the job.  A revisit has those of its headers.
    """
    number = re.compile(r"<urn:page:(-?\d+)>")

    def page(name: str | None) -> int | None:
        found = number.match(name or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                run = []
                for fields, block in archive_records(content.as_py()):
                    body = block.index(_END) + len(_END)
                    size = int(re.search(rb"Content-Length: (\d+)", block[:body])[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response":
                        payload = memoryview(block)[body:]
                        said, size, digest = (size, digest), len(payload), hashlib.sha256(payload).hexdigest()
                        if said != (size, digest):
                            raise ValueError(f"{name}: damaged payload in record {fields['WARC-Record-ID']}")
                    url = fields.get("WARC-Target-URI")
                    run.append({
                        "page_id": page(fields["WARC-Record-ID"]),
                        "url": url, "url_key": url_key(url or ""),
                        "captured_at": fields.get("WARC-Date"), "archive": name.rsplit("/", 1)[-1],
                        "payload_bytes": size, "payload_digest": digest,
                        "record_type": fields["WARC-Type"],
                        "refers_to": page(fields.get("WARC-Refers-To"))})
                run.sort(key=capture_order)
                for i in range(0, len(run), 10_000):
                    yield pa.RecordBatch.from_pylist(run[i:i + 10_000], _ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(read, CAPTURES)


_ARROW = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string())
                    for name, kind in (field.split() for field in CAPTURES.split(", "))])


def capture_order(row: dict) -> tuple:
    """By URL key, time and page; captures without a time or a page come first, as Spark sorts them."""
    page = row["page_id"]
    return row["url_key"], row["captured_at"] or "", page is not None, page or 0


def merge_runs(runs: list[list[dict]], key=capture_order) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: one comparison per level for every row."""
    k = len(runs)
    places = [0] * k

    def head(run: int) -> tuple:
        done = places[run] >= len(runs[run])
        return (True,) if done else (False, key(runs[run][places[run]]), run)

    heads = [head(i) for i in range(k)]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    champion = winners[1] if k > 1 else 0
    while k and not heads[champion][0]:
        yield runs[champion][places[champion]]
        places[champion] += 1
        heads[champion] = head(champion)
        node = (champion + k) // 2
        while node:
            if heads[losers[node]] < heads[champion]:
                losers[node], champion = champion, losers[node]
            node //= 2


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page, over all partitions.

    Every range of keys takes its part of each archive's sorted run and merges
    them.  Borders depend on the page too, so a URL with very many captures is
    split like any other range.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                runs.setdefault(row["archive"], []).append(row)
        for run in runs.values():
            run.sort(key=capture_order)  # one pass if the shuffle kept the order
        out = []
        for row in merge_runs(list(runs.values())):
            out.append(row)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, _ARROW)
                out = []
        yield pa.RecordBatch.from_pylist(out, _ARROW)

    return (captures.repartitionByRange("url_key", "captured_at", "page_id")
            .mapInArrow(merge, CAPTURES))


def capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and index the captures read back from the archives.

    Pages carry no fetch time; they are dated one second apart in id order.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.col("html").alias("payload"),
        F.timestamp_seconds("page_id").alias("captured_at"))
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    captures, _ = stash(read_captures(spark, path), "captures")
    return merged_index(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured_at", "archive")
