"""A content-addressed WARC archive: each payload's bytes are stored once.

The archive is a folder with two tables. ``payloads`` holds every distinct
payload under its SHA-256; ``headers`` holds the exact header block of every
record and the digest of its payload. Reading joins them back into the original
records and checks the stored bytes against their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .corpus import read_corpus

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:record:"


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 SHA-1: eight groups of 20 bits become four letters each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * k + 1, 5), 16, 32), 4, "0")
              for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in it are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 0,
                  path: str | None = None) -> str:
    """Write one WARC record per row and return the archive's folder.

    A null payload is empty. Of the records with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest id is the response and the
    others are revisits of it; smaller payloads are all responses. Rows that
    repeat both id and payload are the same record and get the same type; a
    record without id is a response only if no record of its payload has one.
    A null URL leaves out its header line.
    """
    path = path or run_folder(pages.sparkSession, "warc")
    records = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    (records.groupBy("digest").agg(F.any_value("payload").alias("payload"))
     .write.mode("errorifexists").parquet(os.path.join(path, "payloads")))

    described = records.select("id", "url", "digest", F.octet_length("payload").alias("bytes"),
                               base32_sha1(F.col("payload")).alias("sha1"))
    first = described.groupBy(F.col("digest").alias("of")).agg(F.min("id").alias("response_id"))
    revisit = (~F.col("id").eqNullSafe(F.col("response_id"))) & (F.col("bytes") >= min_revisit_bytes)
    size = F.when(revisit, F.lit(len(HTTP_HEAD))).otherwise(F.col("bytes") + len(HTTP_HEAD))
    uri = lambda c: F.concat(F.lit(RECORD_ID), F.col(c).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", uri("id")),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", F.when(revisit, uri("response_id"))),
        _line("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", size), F.lit("\r\n" + HTTP_HEAD))
    (described.join(first, F.col("digest") == F.col("of"))
     .select("id", header.alias("header"), "digest")
     .write.mode("errorifexists").parquet(os.path.join(path, "headers")))
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records, one row each.

    ``record`` is the exact WARC record and ``payload`` the full payload, also
    of revisits. The other columns are read from the headers: ``id``,
    ``record_type``, ``payload_digest`` and ``refers_to``; ``payload_bytes`` is
    the payload's length. Reading fails if stored bytes do not match the digest
    they are filed under.
    """
    payloads = spark.read.parquet(os.path.join(path, "payloads"))
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = payloads.select("digest", checked.alias("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    records = spark.read.parquet(os.path.join(path, "headers")).select(
        "id", "header", "digest", field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        F.nullif(field("WARC-Refers-To", f"{RECORD_ID}([^>\r\n]*)>"), F.lit("")).alias("refers_to"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "digest").withColumn(
        "record", F.concat(F.encode("header", "UTF-8"), body, F.lit(END.encode())))


def export_warc(records: DataFrame, path: str) -> None:
    """Write ``record`` of each row into plain ``.warc`` text files of a new folder.

    Every record ends in two line breaks, which the text writer puts there as
    its separator; the bytes before them are written as they are.
    """
    body = F.expr(f"substring(record, 1, octet_length(record) - {len(END)})").cast("string")
    records.select(body.alias("value")).write.option("lineSep", END).text(path)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe its records."""
    pages = read_corpus(spark, data_dir, "pages")
    records = read_archive(spark, write_archive(pages))
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))
