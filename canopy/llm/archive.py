"""A content-addressed WARC archive: payloads stored once, record headers stored whole.

An archive is a folder with two tables. ``payloads`` holds each distinct
payload under its SHA-256; ``records`` holds every record's exact header
block and the digest of its payload. A join of the two gives back the
original records byte for byte. Payloads are checked against their digests
whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import scratch_path

#: Smaller payloads are written as full responses even if they repeat.
REVISIT_BYTES = 1000
CRLF = "\r\n"


def store(records: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write a new archive in ``path``.

    ``records`` has ``payload_sha256`` and the binary ``header``, and any other
    columns. ``payloads`` has the binary ``payload``, as often as it occurs.
    Copies of a payload meet first within each task, so a payload that fills
    much of the input is not sent around in full for every copy.
    """
    records.write.parquet(f"{path}/records")
    distinct = payloads.groupBy(F.sha2("payload", 256).alias("payload_sha256")).agg(F.first("payload").alias("payload"))
    distinct.write.parquet(f"{path}/payloads")


def _verified(spark: SparkSession, path: str) -> DataFrame:
    payloads = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("archive payload does not match its digest "), "payload_sha256")).cast("binary")
    return payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("payload_sha256"), F.col("payload")).otherwise(broken))


def restore(spark: SparkSession, path: str) -> DataFrame:
    """The archived rows with ``record``: header, payload and the closing blank lines, as they stand in a WARC file.

    A revisit has no payload of its own, so its record ends with its header.
    ``payload`` is what it refers to.
    """
    joined = spark.read.parquet(f"{path}/records").join(_verified(spark, path), "payload_sha256")
    revisit = F.contains(F.substring_index(F.decode("header", "UTF-8"), 2 * CRLF, 1), F.lit(f"{CRLF}WARC-Type: revisit{CRLF}"))
    return joined.withColumn("record", F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit((2 * CRLF).encode())))


def _record_id(page: Column, payload_sha256: Column) -> Column:
    """A UUID of the free-form version 8 that holds the page's id in its first 16 free digits, and then part of the digest."""
    page = F.lpad(F.hex(page), 16, "0")
    parts = [F.substring(page, 1, 8), F.substring(page, 9, 4), F.concat(F.lit("8"), F.substring(page, 13, 3)), F.concat(F.lit("8"), F.substring(page, 16, 1), F.substring(payload_sha256, 1, 2)), F.substring(payload_sha256, 3, 12)]
    return F.when(page.isNotNull(), F.concat(F.lit("<urn:uuid:"), F.lower(F.concat_ws("-", *parts)), F.lit(">")))


def _page_of(head: Column, field: str) -> Column:
    """The id of the page that a header field names by its record's UUID; null without the field."""
    digits = F.regexp_extract(head, rf"\r\n{field}: <urn:uuid:([0-9a-f]{{8}})-([0-9a-f]{{4}})-8([0-9a-f]{{3}})-8([0-9a-f])", 0)
    found = F.regexp_replace(F.regexp_extract(digits, r"uuid:(.*)", 1), r"^(.{8})-(.{4})-8(.{3})-8(.)$", "$1$2$3$4")
    # Ids below zero have their first bit set, so the halves are read apart.
    half = lambda at: F.conv(F.substring(found, at, 8), 16, 10).cast("long")
    return F.when(found != "", F.shiftleft(half(1), 32).bitwiseOR(half(9)))


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, DataFrame]:
    """WARC records of crawled pages (payload_sha256, header), and their payloads, as ``store`` takes them.

    Of equal payloads of at least ``REVISIT_BYTES``, the page with the largest
    id is the response and the others revisit it. Where several rows share
    that id, each of them is a response. A null page counts as empty. Kinds
    are decided on digests, so payloads are not moved for it.
    """
    payloads = pages.select("page_id", "url", F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    sha256 = F.sha2("payload", 256)
    named = payloads.select(F.col("page_id").cast("long"), F.col("url").cast("string"), sha256.alias("payload_sha256"), F.sha1("payload").alias("_sha1"), F.octet_length("payload").alias("_bytes"))
    newest = named.where(F.col("_bytes") >= REVISIT_BYTES).groupBy("payload_sha256").agg(F.max("page_id").alias("_newest"), F.count("*").alias("_copies"))
    typed = named.join(newest.where("_copies > 1").drop("_copies"), "payload_sha256", "left")
    revisit = F.col("_newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_newest"))
    http = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_sha256"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("_newest"), F.col("payload_sha256")))),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "_sha1")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.lit(len(http)) + F.when(revisit, 0).otherwise(F.col("_bytes"))).cast("string")),
    ]
    lines = F.concat_ws("", F.lit(f"WARC/1.1{CRLF}"), *[F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)) for name, value in fields], F.lit(CRLF + http))
    return typed.select("payload_sha256", F.encode(lines, "UTF-8").alias("header")), payloads.select("payload")


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archive ``pages``, rebuild every record, and report what it says: page, payload size and digest, and kind of record.

    Size and digest are those of the full payload, also for a revisit.
    """
    spark = pages.sparkSession
    path = path or scratch_path(spark, "archive")
    store(*page_records(pages), path)
    head = F.substring_index(F.col("record").cast("string"), 2 * CRLF, 1)
    read = restore(spark, path).select(head.alias("head"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    kind = F.regexp_extract("head", r"\r\nWARC-Type: (\w+)", 1)
    return read.select(_page_of(F.col("head"), "WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"), _page_of(F.col("head"), "WARC-Refers-To").alias("refers_to"))
