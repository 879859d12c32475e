"""WARC archives in which each payload is stored once.

Crawls fetch the same bytes again and again. Only headers are compared: they are grouped by payload digest, the capture with the
smallest id keeps its payload as a ``response`` record, and the others become ``revisit`` records that refer to it. All
records get fresh headers.

Spark's text writer and reader carry the archives, so they can lie in any store that Spark reaches, a lost task is simply
written again, and no task holds a whole archive. A WARC record ends with two line breaks, which serve as the line
separator on writing. On reading, the separator is the start of a record: version and archive id. That id is new for each
archive, so no payload can contain it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import let, read_table
from gridspark.session import new_run_dir

BREAK = "\r\n"
HTTP_HEAD = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32, as WARC headers have it."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    def digit(digits: Column, k: Column) -> Column:
        # Five hexadecimal digits are 20 bits, which make four digits of base 32.
        bits = F.conv(F.substring(digits, (k / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        value = F.floor(bits / F.pow(F.lit(32), 3 - k % 4)).cast("int") % 32
        return F.substring(alphabet, value + 1, F.lit(1))

    places = F.sequence(F.lit(0), F.lit(31))
    return let(F.sha1(payload), lambda digits: F.array_join(F.transform(places, lambda k: digit(digits, k)), ""))


def resolve_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``captures`` (``page_id``, ``url``, ``payload``) with digest, size, ``record_type`` and ``refers_to``.

    Of equal payloads of at least ``min_bytes``, the capture with the smallest ``page_id`` (then ``url``) is the response. Rows
    that agree in both are one capture landed twice and all stay responses. A null id counts as the smallest.
    """
    hashed = captures.select(
        "page_id",
        "url",
        F.coalesce("payload", F.lit("")).alias("payload"),
        base32_sha1(F.coalesce("payload", F.lit(""))).alias("payload_digest"),
        F.octet_length(F.coalesce("payload", F.lit(""))).cast("long").alias("payload_bytes"),
    )
    capture = F.struct("page_id", "url")
    copied = (
        hashed.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.min(capture).alias("first"), F.count(F.lit(1)).alias("captures"))
        .where(F.col("captures") > 1)
        .drop("captures")
    )
    revisit = F.col("first").isNotNull() & ~capture.eqNullSafe(F.col("first"))
    return hashed.join(
        copied, (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= min_bytes), "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first.page_id")).alias("refers_to"),
        F.when(revisit, F.col("first.url")).alias("refers_to_url"),
    )


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line; empty if the value is null. Line breaks in a value would end the header, so they become spaces."""
    clean = F.regexp_replace(value.cast("string"), "[\\r\\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(BREAK)), F.lit(""))


def _start(archive_id: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{BREAK}"


def write_archives(records: DataFrame, path: str, archive_id: str, compression: str = "gzip") -> None:
    """Write resolved records below ``path``, one archive per task."""
    revisit = F.col("record_type") == "revisit"
    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(_start(archive_id)),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        _line("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        _line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _line("X-Payload-Length", F.col("payload_bytes")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(body)),
        F.lit(BREAK),
        body,
    )
    records.select(record.alias("value")).write.option("lineSep", BREAK * 2).option("compression", compression).text(path)


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of archives: ``headers`` (a map) and ``payload`` (null for revisits)."""
    rows = spark.read.option("lineSep", _start(archive_id)).text(path).where(F.length("value") > 0)
    head_end = F.instr("value", BREAK * 2)
    rows = rows.select(
        F.substring("value", F.lit(1), head_end - 1).alias("head"),
        F.col("value").substr(head_end + 4, F.length("value")).alias("body"),
    )
    headers = F.map_from_entries(
        F.transform(
            F.split("head", BREAK),
            lambda line: F.struct(F.substring_index(line, ": ", 1), F.substring(line, F.instr(line, ": ") + 2, F.length(line))),
        )
    )
    payload_at = F.instr("body", BREAK * 2) + 4
    # The record's closing line breaks are not part of its payload.
    payload = F.substring(F.col("body"), payload_at, F.length("body") - payload_at - 3)
    rows = rows.select(headers.alias("headers"), payload.alias("payload"))
    return rows.withColumn("payload", F.when(F.col("headers")["WARC-Type"] == "response", F.col("payload")))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and return what they hold.

    Digest and size of a response are taken from the payload that was read, those of a revisit from its headers.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"))
    path, archive_id = new_run_dir(spark, "warc"), str(uuid.uuid4())
    write_archives(resolve_revisits(pages), path, archive_id)
    header = F.col("headers")
    capture = lambda name: F.regexp_extract(header[name], "<urn:capture:(-?[0-9]+)>", 1).try_cast("long")
    told = F.substring_index(header["WARC-Payload-Digest"], ":", -1)
    return read_archives(spark, path, archive_id).select(
        capture("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.octet_length("payload"), header["X-Payload-Length"]).cast("long").alias("payload_bytes"),
        F.coalesce(F.when(F.col("payload").isNotNull(), base32_sha1(F.col("payload"))), told).alias("payload_digest"),
        header["WARC-Type"].alias("record_type"),
        capture("WARC-Refers-To").alias("refers_to"),
    )
