"""A content-addressed web archive.

Two tables make up an archive. ``payloads`` stores the bytes of every distinct
payload once, under their SHA-256. ``headers`` keeps the exact header block of
every record. Joining the two on the digest gives back each whole WARC record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, whole_text

RECORD_ID = "urn:page:"
LEAST_REVISIT_BYTES = 100


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value. A value can't break out of its line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")),
                      F.lit(""))


def _header(date: str) -> Column:
    revisit = F.col("refers_to").isNotNull()
    identity = F.concat(F.lit("<" + RECORD_ID), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", identity),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.concat(F.lit("<" + RECORD_ID), F.col("refers_to").cast("string"), F.lit(">"))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes"))),
        F.lit("\r\n"))


def write_archive(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, DataFrame]:
    """Archive ``pages`` (page_id, url, html); return the stored tables ``headers`` and ``payloads``.

    Of the pages whose payloads are equal and at least 100 bytes long, the one
    with the smallest ``page_id`` is the response and the others are revisits
    that refer to it. Shorter payloads are always responses. Null html is an
    empty payload. Rows that repeat the response's ``page_id`` are responses
    too. A null ``page_id`` comes after all others, so it is a response only if
    every copy lacks one. Other columns are ignored.
    """
    records = pages.select("page_id", F.col("url").cast("string").alias("url"),
                           F.encode(whole_text("html"), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Copies of a hot payload are combined before the shuffle, so none of them meet in one task.
    payloads = stored(records.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload")),
                      "warc-payloads")
    known = payloads.select("digest", "first_id", F.octet_length("payload").alias("n_bytes"))
    copy = (F.col("n_bytes") >= LEAST_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    headers = (records.select("page_id", "url", "digest").join(known, "digest")
               .withColumn("refers_to", F.when(copy, F.col("first_id")))
               .select("page_id", "digest", _header(date).alias("header")))
    return stored(headers, "warc-headers"), payloads.select("digest", "payload")


def read_archive(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rebuild every record: page_id, record_type, refers_to, header, payload and the whole ``record`` in WARC form.

    The digest of each payload is computed again; a payload that doesn't match
    its digest stops the job. A revisit's record has no block of its own, and
    its ``payload`` is that of the response.
    """
    def field(name: str, value: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))

    checked = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                  .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    kind = field("WARC-Type", "([a-z]+)")
    block = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(checked, "digest").select(
        field("WARC-Record-ID", f"<{RECORD_ID}(-?[0-9]+)>").cast("long").alias("page_id"),
        kind.alias("record_type"),
        field("WARC-Refers-To", f"<{RECORD_ID}(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("payload_digest"),
        "header", "payload", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))
