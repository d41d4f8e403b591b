"""Detect uploads with duplicate content and group related versions of an upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from quayside.operators.components import (
    build_shared_label_edges,
    with_component_aggregates,
    with_connected_components,
)
from quayside.operators.joins import join_lookup, semi_join
from quayside.operators.running import row_count, with_running_aggregates
from quayside.sources.csv_lines import filter_data_lines, line_content
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

# Number of chunks and hex digits per chunk used to sum digests: 180 bits in total.
DIGEST_PIECES = 3
PIECE_DIGITS = 15


def line_digest() -> Column:
    """Return a 192-bit digest of a line's full text."""
    return substring(unhex(sha2(line_content(), 256)), 1, 24)


def fingerprint(hex_digest: Column) -> Column:
    """Sum digests into a fingerprint. Unlike concatenation, this merges in any order on any task."""
    offsets = range(1, DIGEST_PIECES * PIECE_DIGITS, PIECE_DIGITS)
    chunks = [
        conv(substring(hex_digest, offset, PIECE_DIGITS), 16, 10) for offset in offsets
    ]
    return array(
        *(F.sum(chunk.cast("bigint").cast("decimal(28,0)")) for chunk in chunks)
    )


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Map each duplicate upload to the lowest upload id with the same sequence of data lines."""
    data_lines = filter_data_lines(lines)
    candidates = semi_join(
        data_lines,
        materialize_with_stats(_find_checksum_matches(data_lines)),
        ["upload_id"],
    )
    digests = candidates.select("upload_id", "line_no", line_digest().alias("digest"))
    indexed = with_running_aggregates(
        digests, ["upload_id"], ["line_no"], before={"place": row_count()}
    )
    positional_digest = sha2(
        concat("digest", col("place").cast("string").cast("binary")), 256
    )
    fingerprints = checkpoint(
        indexed.select("upload_id", positional_digest.alias("digest"))
        .groupBy("upload_id")
        .agg(
            count("*").alias("data_lines"), fingerprint(col("digest")).alias("content")
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min("upload_id").alias("original_upload_id")
    )
    return (
        join_lookup(fingerprints, originals, ["content"])
        .filter(col("upload_id") > col("original_upload_id"))
        .select("upload_id", "original_upload_id", "data_lines")
    )


def group_related_uploads(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Group arrived uploads linked by name or content; add the group id, size and latest upload."""
    uploads = arrivals.groupBy("upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    # An original missing from arrivals only connects its duplicates, which share a group anyway.
    edges = build_shared_label_edges(
        arrivals, "upload_id", ["bucket_name", "object_name"]
    ).union(find_duplicate_uploads(lines).select("original_upload_id", "upload_id"))
    return with_component_aggregates(
        with_connected_components(uploads, "upload_id", edges),
        family_id=F.min("upload_id"),
        family_size=count("*"),
        latest_upload_id=F.max(struct("uploaded_at", "upload_id"))["upload_id"],
    ).drop("uploaded_at")


def _find_checksum_matches(data_lines: DataFrame) -> DataFrame:
    """Find uploads that share a cheap checksum, so that only their lines need a shuffle."""
    checksum = F.sum(xxhash64(line_content()).cast("decimal(28,0)")).alias("checksum")
    checksums = checkpoint(data_lines.groupBy("upload_id").agg(checksum))
    duplicate_checksums = checksums.groupBy("checksum").count().filter(col("count") > 1)
    return join_lookup(
        checksums, duplicate_checksums, ["checksum"], "left_semi"
    ).select("upload_id")
