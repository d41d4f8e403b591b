"""Decode raw storage event notifications (``notice_id``, ``published_at``, JSON ``payload``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    sha2,
    when,
)

from quayside.functions.objects import is_csv, object_uri
from quayside.functions.text import or_unknown
from quayside.functions.times import parse_iso_timestamp

WATCHED_BUCKET = "order-drop-example"
UPLOAD_FINISHED = "object.finalized"

PAYLOAD_SCHEMA = (
    "type string, time string,"
    " data struct<bucket: string, name: string, contentType: string, size: string>"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_notices(notices: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """Add the decoded ``event`` and a ``verdict`` on whether it reaches the loader, or why not."""
    data = col("event.data")
    verdict = (
        when(~_is_json_object(col("payload")), "unreadable")
        .when(~col("event.type").eqNullSafe(UPLOAD_FINISHED), "other_type")
        .when(data["bucket"].isNull() | data["name"].isNull(), "incomplete")
        .when(data["bucket"] != bucket, "other_bucket")
        .when(~is_csv(data["name"]), "not_csv")
        .otherwise("csv")
    )
    decoded = notices.withColumn(
        "event", from_json("payload", PAYLOAD_SCHEMA, STRICT_JSON)
    )
    # Explode a single-element array to block predicate pushdown, which would re-parse the payload.
    return decoded.withColumn("verdict", explode(array(verdict)))


def finished_uploads(notices: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """Return a typed row per finished-upload notice in ``bucket``, deduplicating redeliveries."""
    return extract_finished_uploads(decode_notices(notices, bucket))


def extract_finished_uploads(decoded: DataFrame) -> DataFrame:
    """Extract the ``finished_uploads`` rows from already decoded notices."""
    data = col("event.data")
    size = when(data["size"].rlike(r"\A\d++\z"), data["size"].try_cast("bigint"))
    return (
        decoded.filter(_is_loader_event())
        .select(
            "notice_id",
            object_uri(data["bucket"], data["name"]).alias("source_file"),
            or_unknown(data["contentType"]).alias("content_type"),
            size.alias("size_bytes"),
            parse_iso_timestamp(col("event.time")).alias("uploaded_at"),
            "published_at",
        )
        .distinct()
    )


def extract_object_names(notices: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """Extract the ``object_name`` from each distinct finished-upload notice in ``bucket``."""
    uploads = decode_notices(notices, bucket).filter(_is_loader_event())
    name = col("event.data.name").alias("object_name")
    return uploads.select("notice_id", "published_at", name).distinct()


def _is_loader_event() -> Column:
    return col("verdict").isin("csv", "not_csv")


def _is_json_object(payload: Column) -> Column:
    """Check whether the payload is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel element, which is parsed only if the payload is
    well-formed. The sentinel holds the payload's digest, so the payload itself cannot forge it.
    """
    digest = sha2(payload, 256)
    wrapped = concat(lit("["), payload, lit(',{"payload_end":"'), digest, lit('"}]'))
    elements = from_json(wrapped, "array<struct<payload_end: string>>", STRICT_JSON)
    has_sentinel = coalesce(get(elements, 1)["payload_end"] == digest, lit(False))
    return has_sentinel & payload.rlike(r"\A\s*\{")
