r"""Web archives (WARC 1.1): writing pages as captures and assembling captures from records.

Archives are written and read with Spark's text source, so they can lie in any store that
Spark reaches and a failed task leaves no partial file. Every record names the archive's
warcinfo record in its first header field. That name is drawn anew for each archive, so no
page can hold it, and it serves as the separator by which records are read one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.session import materialize

END = "\r\n\r\n"
INFO = "WARC-Warcinfo-ID: "
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are always stored, even when they repeat.
LEAST_REVISIT_BYTES = 0
CAPTURE = "urn:x-capture:"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as digests stand in archives."""
    digest = F.sha1(payload)
    # Fifteen hexadecimal digits are twelve digits of base 32.
    parts = ((1, 15, 12), (16, 15, 12), (31, 10, 8))
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, at, n), 16, 32), out, "0") for at, n, out in parts))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(separator: str, kind: str | Column, name: Column, fields: list[Column], content_type: str, block: Column) -> Column:
    """A record up to its end; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <"), name, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), date),
        *fields,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.lit(separator), F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write three records per page to new compressed archives at ``path``.

    These are the request, a response or revisit, and metadata. Of pages with equal
    payloads, the one with the smallest id is a response and the others revisit it. A null
    payload is empty, a null URL is left out, and control characters in a URL are escaped.
    A page without an id is always a response. Rows that repeat an id and its payload are
    alike. Other columns are ignored; without pages the archive holds its warcinfo alone.
    """
    spark = pages.sparkSession
    info = f"urn:uuid:{uuid.uuid4()}"
    separator = f"WARC/1.1\r\n{INFO}<{info}>\r\n"
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    digests = pages.select("id", sha1_base32(F.col("payload")).alias("digest"), F.octet_length("payload").alias("n"))
    digests = materialize(digests.where(F.col("n") >= LEAST_REVISIT_BYTES), f"{path}-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(first, "digest").where("id != original").select("id", "original").distinct()
    pages = pages.join(revisits, "id", "left")

    name = F.concat(F.lit(CAPTURE), F.coalesce(F.url_encode(F.col("id").cast("string")), F.lit("")))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    target = F.concat(F.lit("WARC-Target-URI: "), uri)
    together = F.concat(F.lit("WARC-Concurrent-To: <"), name, F.lit(">"))
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END)
    )
    host = F.regexp_extract(F.coalesce(uri, F.lit("")), "://([^/?#]*)", 1)
    records = [
        _record(
            separator,
            F.when(revisit, "revisit").otherwise("response"),
            name,
            [
                target,
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.col("payload"))),
                F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
                F.concat(F.lit(f"WARC-Refers-To: <{CAPTURE}"), F.url_encode(F.col("original").cast("string")), F.lit(">")),
            ],
            "application/http; msgtype=response",
            F.when(revisit, http).otherwise(F.concat(http, "payload")),
        ),
        _record(
            separator,
            "request",
            F.concat(name, F.lit(":request")),
            [target, together],
            "application/http; msgtype=request",
            F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)),
        ),
        _record(
            separator,
            "metadata",
            F.concat(name, F.lit(":metadata")),
            [target, together],
            "application/warc-fields",
            F.concat(F.lit("payloadBytes: "), F.octet_length("payload"), F.lit("\r\n")),
        ),
    ]
    about = _record("WARC/1.1\r\n", "warcinfo", F.lit(info), [], "application/warc-fields", F.lit("format: WARC File Format 1.1\r\n"))
    lines = pages.select(F.concat_ws(END, *records).alias("value")).union(spark.range(1).select(about))
    lines.write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of an archive that ``write_archive`` wrote, its warcinfo aside.

    ``payload`` is what follows the HTTP header; a revisit has none. ``payload_bytes`` and
    ``payload_digest`` describe the full payload in either case. Reading fails on a record
    whose length or digest is not what its header says.
    """
    named = spark.read.text(path).where(F.col("value").startswith(INFO)).head()
    separator = f"WARC/1.1\r\n{named.value.strip() if named else INFO}\r\n"
    pieces = spark.read.option("lineSep", separator).text(path).where(F.col("value").startswith("WARC-Type: "))

    head = F.substring_index("value", END, 1)
    pieces = pieces.select(
        F.concat(head, F.lit("\r\n")).alias("head"), F.expr(r"substr(value, length(substring_index(value, '\r\n\r\n', 1)) + 5)").alias("rest")
    )
    block = F.expr("left(rest, length(rest) - 4)")

    def field(name: str, of: str = "head") -> Column:
        found = F.regexp_extract(of, rf"(?:^|\n){name}: <?(.*?)>?\r\n", 1)
        return F.when(found != "", found)

    records = pieces.select("head", block.alias("block")).select(
        field("WARC-Type").alias("record_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Concurrent-To").alias("concurrent_to"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        F.when(F.octet_length("block") == field("Content-Length").cast("long"), F.col("block"))
        .otherwise(F.raise_error(F.lit("a record is not as long as its header says")))
        .alias("block"),
    )
    header = F.substring_index("block", END, 1)
    records = records.withColumn("http", F.concat(header, F.lit("\r\n")))
    payload = F.when(F.col("record_type") == "response", F.expr(r"substr(block, length(substring_index(block, '\r\n\r\n', 1)) + 5)"))
    records = records.withColumn("payload", payload)
    digest = F.when(F.col("payload").isNull() | (sha1_base32(F.col("payload")) == F.col("stated_digest")), F.col("stated_digest"))
    return records.select(
        "record_type",
        "record_id",
        "concurrent_to",
        "refers_to",
        "url",
        "payload",
        F.coalesce(F.octet_length("payload").cast("long"), field("Content-Length", "http").cast("long")).alias("payload_bytes"),
        F.when(F.col("stated_digest").isNotNull(), F.coalesce(digest, F.raise_error(F.lit("a payload does not match its digest")))).alias(
            "payload_digest"
        ),
        F.when(F.col("payload").isNull(), F.col("block")).alias("block"),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` (or revisit), ``request`` and ``metadata`` as structs.

    Requests and metadata belong to the response that they name as concurrent. A capture
    without one of them has null there. If several name the same response, the one with
    the smallest record id counts. Records that name no response present are left out.
    """
    response = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"),
        F.struct("record_type", "record_id", "refers_to", "url", "payload", "payload_bytes", "payload_digest").alias("response"),
    )
    for kind in ("request", "metadata"):
        one = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        one = one.groupBy(F.col("concurrent_to").alias("capture")).agg(F.min(F.struct("record_id", "url", "block")).alias(kind))
        response = response.join(one, "capture", "left")
    return response.drop("capture")


def capture_id(record_id: str) -> Column:
    """The page id, as text, in the name of a response; null if the page had none."""
    name = F.url_decode(F.regexp_extract(record_id, f"^{CAPTURE}(.*)$", 1))
    return F.when(name != "", name)
