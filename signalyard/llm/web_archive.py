"""Web pages as WARC 1.1 archives, and captures put together from their records.

A capture is a request, a response (or a revisit, if its payload is stored
already) and a metadata record.  The request and the metadata name the
response in WARC-Concurrent-To; readers join the three by it.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.tables import save, small
from signalyard.session import scratch_path
from signalyard.sources.tables import read_table

# A payload of fewer bytes is always stored.
LEAST_REVISIT = 100
PAGES_PER_FILE = 2_000
_BATCH = 1 << 23
_RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, uri string, "
           "payload_digest string, payload_bytes long, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: Column, headers: list[Column], block: Column) -> Column:
    """A record without the blank lines that end it.  Null headers are left out."""
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *headers,
                                F.concat(F.lit("Content-Length: "), F.octet_length(block))),
                    F.lit("\r\n\r\n"), block)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files below ``path``.

    Of pages with the same payload of 100 bytes or more, that with the
    smallest ``page_id`` is a response and the others revisit it.  Null html
    is an empty payload.  Line breaks in an address are written as %0A.
    """
    body = F.coalesce("html", F.lit(""))
    own = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "%0A").alias("url"), body.alias("html"),
        F.sha2(body.cast("binary"), 256).alias("digest"))
    first = (own.where((F.octet_length("html") >= LEAST_REVISIT) & F.col("page_id").isNotNull())
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    own = own.join(small(save(first.drop("n"), "repeated-payloads")), "digest", "left")

    def name(part: str, page: str = "page_id") -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"),
                        F.substring("digest", 1, 16), F.lit(f":{part}>"))

    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    date = _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    target = _header("WARC-Target-URI", F.col("url"))
    concurrent = _header("WARC-Concurrent-To", name("response"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                      F.octet_length("html"), F.lit("\r\n\r\n"))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        [_header("WARC-Record-ID", name("response")), date, target,
         _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
         F.when(revisit, F.concat(_header("WARC-Refers-To", name("response", "first_id")),
                                  F.lit(f"\r\nWARC-Profile: {_PROFILE}"))),
         F.lit("Content-Type: application/http; msgtype=response")],
        F.when(revisit, answer).otherwise(F.concat(answer, "html")))
    request = _record(
        F.lit("request"), [_header("WARC-Record-ID", name("request")), date, target, concurrent,
                           F.lit("Content-Type: application/http; msgtype=request")],
        F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record(
        F.lit("metadata"), [_header("WARC-Record-ID", name("metadata")), date, target, concurrent,
                            F.lit("Content-Type: application/warc-fields")],
        F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    # Two line breaks end a record, so a line of the text writer is a whole number of records.
    (own.select(F.concat_ws("\r\n\r\n", request, response, metadata).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", PAGES_PER_FILE)
     .option("compression", "gzip").text(path))


def _parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.partition(b":")
            headers[key.decode().lower()] = value.decode().strip()
        block = stream.read(int(headers["content-length"]))
        size = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            stated = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size, block = (int(stated[0]) if stated else len(payload)), payload
        yield (headers["warc-type"], headers["warc-record-id"], headers.get("warc-concurrent-to"),
               headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-payload-digest"),
               size, block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the compressed archives below ``path``."""
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    names = [x.split()[0] for x in _RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for i in range(batch.num_rows):
                rows, held = [], 0
                with gzip.open(io.BytesIO(batch.column(0)[i].as_buffer())) as stream:
                    for row in _parse(io.BufferedReader(stream, 1 << 20)):
                        rows.append(row)
                        held += len(row[-1]) + 500
                        if held > _BATCH:
                            yield emit(rows)
                            rows, held = [], 0
                if rows:
                    yield emit(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``response`` (or revisit), ``request`` and ``metadata`` records.

    A request or metadata record that is missing gives null; of several for
    one response any is taken.  Records that belong to no response are left out.
    """
    def side(kind: str) -> DataFrame:
        return (records.where(F.col("record_type") == kind).where("concurrent_to is not null")
                .select(F.col("concurrent_to").alias("record_id"),
                        F.struct("record_id", "uri", "payload").alias(kind)).dropDuplicates(["record_id"]))

    answers = records.where("record_type in ('response', 'revisit')")
    return (answers.select("record_id", F.struct(*answers.columns).alias("response"))
            .join(side("request"), "record_id", "left").join(side("metadata"), "record_id", "left")
            .select("response", "request", "metadata"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into archives and report what they hold, as read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    own = captures(read_records(spark, path))
    answer = F.col("response.record_type")
    stored = answer == "response"
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"pageId: (-?\d+)", 1)
    return own.select(
        F.when(page != "", page.cast("long")).alias("page_id"),
        F.when(stored, F.octet_length("response.payload").cast("long")).otherwise(F.col("response.payload_bytes"))
        .alias("payload_bytes"),
        F.when(stored, F.sha2("response.payload", 256)).otherwise(F.substring_index("response.payload_digest", ":", -1))
        .alias("payload_digest"),
        answer.alias("record_type"),
        F.when(~stored, F.regexp_extract("response.refers_to", r"page:(-?\d+)", 1).cast("long")).alias("refers_to"),
        F.col("response.uri").alias("url"))
