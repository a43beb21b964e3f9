"""A web archive that keeps every payload once.

Payloads are stored under their SHA-256, which is checked whenever they are
read. The exact headers of every record are stored apart from them, and the
records as they would stand in a WARC file come back by joining the two.
Of equal payloads only one record has it; the others say which one to look at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.common import written

#: Keys that the records of one payload are spread over.
SPREAD = 1024
#: An empty line ends a header, and two end a record.
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """``payloads`` (digest, payload), one row for each different payload; ``records`` (digest, part, head)."""

    payloads: DataFrame
    records: DataFrame


def _lines(*fields: tuple[str, str | Column]) -> Column:
    """Header lines; those whose value is null are left out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(CRLF)) for name, value in fields))


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def archive_pages(pages: DataFrame, revisit_from: int = 1000, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Archive every row of ``pages`` (page_id, url, html) as a record of its UTF-8 html.

    Of equal payloads with at least ``revisit_from`` bytes the record with the
    largest page_id is the response and the others are revisits of it; smaller
    ones are all responses. ``date`` is when the pages were fetched.

    A null html is an empty payload. A null url leaves out its header line, and
    line breaks in one are escaped. Rows with the same page_id and html are
    records of their own and of the same type. Null ids count as the smallest.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    seen = written(pages.select(
        pages["page_id"].cast("long").alias("page_id"), F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        F.octet_length(payload).cast("long").alias("n"), F.sha1(payload).alias("sha1"), F.sha2(payload, 256).alias("digest"),
    ).withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")), "captures")
    # Copies meet in two steps, so that a payload that many pages have is many keys.
    parts = seen.groupBy("digest", "part").agg(F.max("page_id").alias("latest"))
    latest = parts.select("digest", "part", F.max("latest").over(Window.partitionBy("digest")).alias("latest"))
    response = (F.col("n") < revisit_from) | F.col("page_id").eqNullSafe(F.col("latest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("n"))), F.lit(CRLF))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _lines(
            ("WARC-Type", F.when(response, "response").otherwise("revisit")), ("WARC-Record-ID", _name(F.col("page_id"))), ("WARC-Date", date),
            ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            ("WARC-Refers-To", F.when(~response, _name(F.col("latest")))), ("WARC-Profile", F.when(~response, PROFILE)),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", F.octet_length(http) + F.when(response, F.col("n")).otherwise(0)),
        ),
        F.lit(CRLF), http,
    )
    records = seen.join(latest, ["digest", "part"]).select("digest", "part", head.alias("head"))
    payloads = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).groupBy("digest").agg(F.any_value("payload").alias("payload"))
    return Archive(written(payloads, "payloads"), written(records, "records"))


def _field(name: str) -> Column:
    """The value of a line in the record's own header; null if there is none."""
    own = F.substring_index("head", CRLF * 2, 1)
    return F.nullif(F.regexp_extract(own, f"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def read_archive(archive: Archive) -> DataFrame:
    """All records: page_id, url, record_type, refers_to, payload_digest (SHA-1), payload_bytes, payload and record.

    ``payload`` is the full one for revisits too; ``record`` is the record as
    it stands in a WARC file, without the two empty lines after it. A payload
    whose bytes do not have the digest it is stored under fails the job.
    """
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = archive.payloads.select("digest", "payload", sound.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    placed = payloads.join(archive.records.select("digest", "part").distinct(), "digest")  # a payload goes where its records are
    page = lambda field: F.nullif(F.regexp_extract(_field(field), "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    kind = _field("WARC-Type")
    return archive.records.join(placed, ["digest", "part"]).select(
        page("WARC-Record-ID").alias("page_id"), _field("WARC-Target-URI").alias("url"), kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        "payload_digest", "payload_bytes", "payload",
        F.concat(F.col("head").cast("binary"), F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))).alias("record"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` of each row to gzip-compressed WARC files in a new folder, one file a partition."""
    records.select(F.col("record").cast("string")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
