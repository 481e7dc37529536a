"""Read WARC archives, and write web pages as WARC records with payload deduplication."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.llm.documents import deduplicate_by_key, to_utf8_bytes
from zellige.llm.warc_source import COLUMN_TYPES, WarcSource
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize, scratch_scope

PAGE_ID_HEADER = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Return one row per record under `path` that matches `where`. Missing headers are null.

    Filters on the record type and other header `columns` are applied before payloads are decoded. Decoding is
    skipped if `columns` includes neither `payload` nor `http_head`. A directory with no archives returns no
    rows. A corrupt archive fails the job with an error naming the file.
    """
    register_warc(spark)
    schema = ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = spark.read.load(
        path, "warc", schema, partitionBytes=partition_bytes, pushFilters=True
    ).filter(where)
    # An observed metric blocks filter pushdown, so `where` is the only filter that reaches the source.
    return records.observe(f"warc-{uuid.uuid4().hex}", F.count("*").alias("records"))


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Append one record per page to the archives under `path`, with capture time `date` (default: now).

    The payload is the UTF-8 encoded `html`, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` becomes a response record, and
    the others become revisit records that refer to it and have no payload. The id goes in the `page-id` header.

    A null `url` omits the target URI. Rows with a null id are dropped, and rows are deduplicated by id, keeping
    the greatest HTML. Other columns are ignored. Empty input creates an empty directory.
    """
    spark = pages.sparkSession
    register_warc(spark)
    with scratch_scope(spark):
        deduped = deduplicate_by_key(
            pages.select("page_id", "url", to_utf8_bytes("html").alias("html")),
            "page_id",
            "html",
        )
        hashed = deduped.withColumn("digest", F.sha2("html", 256))
        digests = materialize(
            hashed.filter(F.length("html") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("pages")
        )
        duplicates = lookup_join(
            digests,
            materialize(digest_groups.filter("pages > 1")),
            ["digest"],
            how="inner",
        )
        revisits = materialize(
            duplicates.filter("page_id != first_id").select("page_id", "first_id")
        )
        records = _build_records(
            hashed.join(revisits, "page_id", "left"), date or datetime.now(UTC)
        )
        records.write.save(path, "warc", mode="append")


def _build_records(pages: DataFrame, date: datetime) -> DataFrame:
    is_revisit = F.col("first_id").isNotNull()
    headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _generate_record_id("page_id", date).alias("record_id"),
        F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.make_valid_utf8("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _generate_record_id("first_id", date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("html"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("html")).alias("payload"),
    )


def _generate_record_id(id_column: str, date: datetime) -> Column:
    """Derive a deterministic UUID from the page id, payload digest and date, so task retries write the same id."""
    hex_digest = F.md5(F.concat_ws(" ", id_column, "digest", F.lit(date.isoformat())))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
