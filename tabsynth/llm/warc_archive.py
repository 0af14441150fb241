"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest; the exact bytes of
each WARC record header are stored apart.  Joining the two on the digest gives
back every record as it would stand in a ``.warc`` file.  The digest of each
stored payload is computed again on reading, and a mismatch stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
#: Host part of the record ids, which are made from page ids and so stay the same from run to run.
_RECORD = "urn:record:page:"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_RECORD}"), page_id.cast("string"), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines in the given order, without those whose value is null."""
    return F.concat_ws("", F.lit("WARC/1.1" + _END), *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)) for name, value in fields], F.lit(_END))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z", revisit_from: int = 1000, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write ``pages`` as the tables ``payloads`` and ``headers`` below a new ``folder``.

    Of records with equal payloads of at least ``revisit_from`` bytes, that with
    the largest id is a ``response`` and the others are ``revisit`` records that
    refer to it; smaller payloads are always ``response``.  A null payload is
    empty; a null address leaves its header line out, and line breaks in an
    address are escaped.  Rows that share the largest id of a payload all are
    responses.  A row with a null id is a response without a record id.
    """
    payload = F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    facts = rows.select("page_id", "url", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("address"), F.unhex(F.sha1("payload")).alias("sha1"))
    owners = facts.groupBy("address").agg(F.max("page_id").alias("owner"))

    # Ids and digests alone are grouped; then the payloads of the chosen rows are fetched by id.
    key = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("key")
    chosen = owners.select(F.col("owner").alias("page_id"), "address").select(key, "address")
    addressed = rows.select(key, F.sha2("payload", 256).alias("address"), "payload")
    held = addressed.join(chosen, ["key", "address"], "left_semi").dropDuplicates(["key", "address"])
    held.select("address", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")

    refers = (F.col("size") >= revisit_from) & (F.col("page_id") < F.col("owner"))
    digest = F.concat(F.lit("sha1:"), F.hex("sha1"))
    header = _lines(
        ("WARC-Type", F.when(refers, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", digest),
        ("WARC-Refers-To", F.when(refers, _record_id(F.col("owner")))),
        ("WARC-Profile", F.when(refers, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.when(refers, F.lit(0)).otherwise(F.col("size"))),
    )
    facts.join(owners, "address").select("address", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract(F.decode("header", "UTF-8"), rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))


def _page(name: str) -> Column:
    return F.regexp_extract(_field(name), rf"^<{_RECORD}(-?\d+)>$", 1).cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of ``write_archive`` back.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (SHA-1 as lower-case hex), ``payload_bytes``, ``payload``
    (for revisits, too) and ``record``, the bytes of the WARC record: header,
    content block and two line ends.  A stored payload that doesn't match its
    address or a header's digest stops the job.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "address",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("address"), F.sha1("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))).alias("payload_digest"),
    )
    told = F.lower(F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", ""))
    revisit = _field("WARC-Type") == "revisit"
    return headers.join(payloads, "address").select(
        _page("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        _page("WARC-Refers-To").alias("refers_to"),
        F.when(F.col("payload_digest") == told, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a header names another payload"))).alias("payload_digest"),
        "payload_bytes",
        "payload",
        F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n")).alias("record"),
    )
