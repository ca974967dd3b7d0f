"""Web archives: writing captures as WARC records and assembling them again.

Each page becomes a transaction of three records: the response (or a revisit of an earlier
response with the same payload), the request and a metadata record; the latter two name the
first in WARC-Concurrent-To. Reading joins the records of a transaction through these
identifiers into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.columns import quoted
from playmart.session import new_scratch_dir

CRLF = "\r\n"
#: Payload bytes per archive file, on average; a file is read by one task.
FILE_BYTES = 8 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hexadecimal digits are four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(kind: str, page: Column) -> Column:
    """The same for the same page and kind, so that a repeated write gives the same archive."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat(F.lit(kind + ":"), page)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the two line ends that close it; null headers are left out."""
    lines = [F.concat(F.lit(k + ": "), v, F.lit(CRLF)) for k, v in [*headers, ("WARC-Date", F.lit(CAPTURED_AT)), ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.lit("WARC/1.1" + CRLF), *[F.coalesce(x, F.lit("")) for x in lines], F.lit(CRLF), block)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes every page to gzip-compressed archives below `path`, a new folder.

    A null payload is empty. Of pages with equal payloads, that with the largest id keeps it and
    the others become revisits. Ids must be unique; a null id counts as the id "".
    """
    spark = pages.sparkSession
    own = pages.select(F.col(quoted(page_id)).alias("page"), F.col(quoted(url)).cast("string").alias("url"),
                       F.coalesce(F.col(quoted(html)).cast("string"), F.lit("")).alias("payload"))
    scratch = new_scratch_dir(spark, "payloads")
    own.select("page", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")).write.parquet(f"{scratch}/digests")
    digests = spark.read.parquet(f"{scratch}/digests")
    shared = digests.groupBy("digest").agg(F.max("page").alias("refers"), F.count("*").alias("n")).where("n > 1")
    digests.join(shared, "digest").where(~F.col("page").eqNullSafe(F.col("refers"))).select("page", "refers").write.parquet(f"{scratch}/revisits")
    size = digests.agg(F.avg("bytes")).first()[0] or 0
    # Read from files, the revisits have a known size: Spark broadcasts them only if they are few.
    rows = own.join(spark.read.parquet(f"{scratch}/revisits"), "page", "left")
    page = F.coalesce(F.col("page").cast("string"), F.lit(""))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    revisit, nbytes = F.col("refers").isNotNull(), F.octet_length("payload").cast("string")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), nbytes, F.lit(CRLF + CRLF))
    capture = record_id("capture", page)
    response = record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", capture), ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, record_id("capture", F.col("refers").cast("string")))),
        ("Content-Type", F.lit("application/http; msgtype=response"))], F.when(revisit, head).otherwise(F.concat(head, "payload")))
    about = lambda kind, content, block: record([
        ("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id(kind, page)), ("WARC-Concurrent-To", capture),
        ("WARC-Target-URI", target), ("Content-Type", F.lit(content))], block)
    request = about("request", "application/http; msgtype=request", F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{CRLF}{CRLF}")))
    fields = F.concat(F.lit("page-id: "), page, F.lit(CRLF + "payload-bytes: "), nbytes, F.lit(CRLF),
                      F.coalesce(F.concat(F.lit("refers-to-page-id: "), F.col("refers").cast("string"), F.lit(CRLF)), F.lit("")))
    metadata = about("metadata", "application/warc-fields", fields)
    # The text writer closes each line with the two line ends that close a record.
    (rows.select(F.concat_ws(CRLF + CRLF, response, request, metadata).alias("value")).write
     .option("lineSep", CRLF + CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 1000)))).text(path))


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record; raises EOFError if one is cut off."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no record starts with {line[:40]!r}")
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes bigint, payload binary, fields string")


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives below `path`, compressed or not.

    The payload is the block without its HTTP header; length and digest are taken from it, but
    for revisits from the record's header. `fields` is the text of metadata records.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{gz,warc,txt}").load(path).select("content")
    names = [x.split()[0] for x in RECORD.split(", ")]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                raw = io.BytesIO(batch.column(0)[i].as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows = []
                for headers, block in parse(io.BufferedReader(stream, 1 << 20)):
                    kind, http = headers["warc-type"], "application/http" in headers.get("content-type", "")
                    payload = block.partition(b"\r\n\r\n")[2] if http else block
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((headers["warc-record-id"], kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"),
                                 digest, None if kind == "revisit" else len(payload), payload if with_payload else None, block.decode() if kind == "metadata" else None))
                    if len(rows) == 500:
                        yield to_batch(rows)
                        rows = []
                if rows:
                    yield to_batch(rows)

    types = [pa.string()] * 6 + [pa.int64(), pa.binary(), pa.string()]
    to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    return files.mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: `response` (also for revisits), `request` and `metadata`, each a record
    or null. Of repeated records one stays; a record that names no other is a capture's own."""
    own = F.struct(*[c for c in records.columns])
    of = lambda *kinds: F.max(F.when(F.col("record_type").isin(*kinds), own))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))


def metadata_field(name: str) -> Column:
    return F.nullif(F.regexp_extract("metadata.fields", f"(?m)^{name}: (.*?)\\r?$", 1), F.lit(""))
