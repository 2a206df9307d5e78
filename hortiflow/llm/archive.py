"""Content-addressed WARC archive: payloads stored once by SHA-256, record headers apart, records rebuilt by a join.

An archive is a folder with two Parquet tables: ``payloads`` (digest, payload) and
``headers`` (digest and the exact WARC and HTTP header bytes of each record). Of the
records with equal payloads, the one with the smallest id is a response and the others are
revisits that refer to it; payloads under ``smallest`` bytes are always responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"


def _line(name: str, *value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit(BREAK))


def _record_uri(number: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(":"), row.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", body: str = "html",
                  date: str = "1970-01-01T00:00:00Z", smallest: int = 100) -> None:
    """Write a WARC record for each row of ``pages`` into a new archive at ``folder``.

    Null bodies are empty payloads, null addresses and ids are left blank, and null ids come
    last in the choice of the response. Of repeated rows, one is the response. ``date`` is
    the capture time that the records state; other columns of ``pages`` are ignored.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", " ").alias("url"),
                        F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8").alias("payload"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"))
     .write.parquet(f"{folder}/payloads"))
    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first")
    size = F.col("size")
    revisit = (size >= smallest) & (F.col("row") != F.col("first.row"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}"), _line("Content-Type", "text/html; charset=utf-8"), _line("Content-Length", size.cast("string")), F.lit(BREAK))
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_uri(F.col("id"), F.col("row"))), _line("WARC-Date", date), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", "sha256:", F.col("digest")),
        F.when(revisit, F.concat(_line("WARC-Refers-To", _record_uri(F.col("first.id"), F.col("first.row"))),
                                 _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        _line("Content-Type", "application/http;msgtype=response"),
        _line("Content-Length", (F.octet_length("http") + F.when(revisit, 0).otherwise(size)).cast("string")), F.lit(BREAK), F.col("http"))
    (rows.select("id", "url", "row", "digest", F.octet_length("payload").cast("bigint").alias("size")).join(stored, "digest")
     .withColumn("http", http).select("digest", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: ``record`` (the exact bytes), ``header`` (text) and ``payload`` (also of revisits).

    Fails if a payload doesn't have the digest that it is stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))
    headers = spark.read.parquet(f"{folder}/headers").withColumn("text", F.decode("header", "UTF-8"))
    own = F.when(F.col("text").startswith(f"WARC/1.1{BREAK}WARC-Type: response"), F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "digest").select(F.concat("header", own, F.lit(b"\r\n\r\n")).alias("record"), F.col("text").alias("header"), "payload")


def parse_records(records: DataFrame) -> DataFrame:
    """Ids, payload size, digest, type and reference of records, as their headers state them; the digest is that of the payload."""
    field = lambda name, pattern: F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return records.select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]*):[0-9]+>").try_cast("bigint").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]*):[0-9]+>").try_cast("bigint").alias("refers_to"))
