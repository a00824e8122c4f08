"""Web archives: WARC files written and read by Spark, and their merged capture index.

Pages are written as WARC/1.1 records, whole. Of large equal payloads only the latest
capture is stored as a response; the others become revisit records that refer to it.
Records are text with a fixed end, so Spark's text writer produces the archives, on any
file system it can write to. On reading, every archive gives one run of index entries,
sorted by URL key and time. The index is built by merging these runs with a loser tree,
each range of keys in a task of its own, which gives the capture history of every URL
in global order.

Null html is an empty payload and a null url leaves the record without a target. Rows
that repeat a page id and payload are both responses. Extra columns are not archived.
An empty table gives no records.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.common import cut_lineage
from audience_engine.session import work_path

RECORD_END = "\r\n\r\n"
RECORD_NAME = "urn:page:"
RECORDS_PER_FILE = 4000
ENTRY = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string, position long")


def _records(pages: DataFrame, captured_at: Column, least_shared: int) -> DataFrame:
    """One row per page with its whole record as text."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    large = sized.filter(F.col("size") >= least_shared)
    latest = large.groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("latest"), F.count("*").alias("n")) \
        .filter("n > 1")
    revisits = (large.join(latest, F.col("digest") == F.col("of")).filter("page_id < latest")
                .select(F.col("page_id").alias("revisit"), "of", "latest").distinct())
    lines = lambda *parts: F.concat_ws("\r\n", *parts)
    http = F.concat(lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=UTF-8"),
                          F.concat(F.lit("Content-Length: "), F.octet_length(payload))), F.lit("\r\n\r\n"))
    block = F.when(F.col("latest").isNull(), F.concat(http, payload)).otherwise(http)
    url = F.regexp_replace("url", r"[\r\n]", "")
    return (pages.select("page_id", "url", "html", captured_at.alias("at"), F.sha1(payload).alias("digest"))
            .join(revisits, (F.col("page_id") == F.col("revisit")) & (F.col("digest") == F.col("of")), "left")
            .select(F.concat(lines(
                F.lit("WARC/1.1"),
                F.concat(F.lit("WARC-Type: "), F.when(F.col("latest").isNull(), "response").otherwise("revisit")),
                F.concat(F.lit(f"WARC-Record-ID: <{RECORD_NAME}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
                F.concat(F.lit("WARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                F.concat(F.lit("WARC-Target-URI: "), url),
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
                F.when(F.col("latest").isNotNull(), lines(
                    F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    F.concat(F.lit(f"WARC-Refers-To: <{RECORD_NAME}"), F.col("latest"), F.lit(">")))),
                F.lit("Content-Type: application/http; msgtype=response"),
                F.concat(F.lit("Content-Length: "), F.octet_length(block))),
                F.lit("\r\n\r\n"), block).alias("record")))


def write_archives(pages: DataFrame, folder: str, captured_at: Column, least_shared: int = 1000) -> None:
    """Write every row of (page_id, url, html) to gzipped WARC files in ``folder``.

    Payloads of at least ``least_shared`` bytes are stored once, with the largest page_id.
    """
    (_records(pages, captured_at, least_shared).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def url_key(url: str) -> str:
    """A url in sorting order: host labels from the top domain on, then the rest, in lower case."""
    host, slash, rest = url.partition("://")[2].lower().partition("/")
    return ",".join(reversed(host.split("."))) + ")" + slash + rest


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:head_end].decode().split("\r\n")[1:])
        end = head_end + 4 + int(fields["Content-Length"])
        yield at, fields, archive[head_end + 4:end]
        at = end + len(RECORD_END)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix(f"<{RECORD_NAME}").rstrip(">")
    return int(number) if number else None


def index_entry(archive: str, at: int, fields: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record. A response's size and digest come from its payload,
    a revisit's from what it says of the payload it stands for."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size, digest = len(payload), sha1(payload).hexdigest()
    if fields["WARC-Type"] == "revisit":
        size = int(head.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (url_key(fields.get("WARC-Target-URI", "")), fields.get("WARC-Date", ""), _page(fields["WARC-Record-ID"]),
            fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), size, digest, archive, at)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2]


def _table(entries: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(entries, columns=[c.split(" ")[0] for c in ENTRY.split(", ")])
    return table.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in a folder, each archive's sorted by URL key and time."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                found = [index_entry(name, *r) for r in read_records(zlib.decompress(content, wbits=31))]
                yield _table(sorted(found, key=_order))

    # One archive per batch: a batch holds the files' bytes.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInPandas(entries, ENTRY)


class LoserTree:
    """Merges sorted runs. Each inner node keeps the run that lost there, so the next
    smallest entry costs one comparison on each level of the tree."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.k = len(runs)
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [0] * max(self.k, 1)
        winners = [0] * self.k + [*range(self.k)]
        for node in range(self.k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if self.k > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's next entry comes first; ended runs come last."""
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (_order(x), a) < (_order(y), b)

    def __iter__(self) -> Iterator[tuple]:
        while self.k and (entry := self.heads[self.winner]) is not None:
            yield entry
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + self.k) // 2
            while node:
                if self._before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merged_index(runs: DataFrame) -> DataFrame:
    """The entries of all runs in global order of URL key and time: partitions hold
    ranges of keys in order, and each merges its pieces of the runs."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[str, list[tuple]] = {}
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for entry in batch.itertuples(index=False, name=None):
                pieces.setdefault(entry[7], []).append(entry)
        for piece in pieces.values():
            piece.sort(key=_order)   # a shuffle may deliver a run's blocks in any order
        merged: list[tuple] = []
        for entry in LoserTree([*pieces.values()]):
            merged.append(entry)
            if len(merged) == 10_000:
                yield _table(merged)
                merged = []
        yield _table(merged)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInPandas(merge, ENTRY)


def archive_and_index(pages: DataFrame, captured_at: Column, least_shared: int = 1000) -> DataFrame:
    """Archive every page in a new folder under the shared work folder, read the archives
    back, and return their merged index."""
    spark = pages.sparkSession
    folder = work_path(spark, "archives", uuid.uuid4().hex)
    write_archives(pages, folder, captured_at, least_shared)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    runs = cut_lineage(read_runs(spark, folder))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    return merged_index(runs)
