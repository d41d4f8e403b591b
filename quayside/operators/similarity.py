"""Find near-duplicate uploads with MinHash locality-sensitive hashing (LSH) of their line sets.

Sets that match on a whole MinHash band become candidates and are then compared exactly. Sharing a
few lines, however common, is not enough, so the candidate count scales with the true matches
rather than quadratically with the uploads. Identical sets are compared once, through a
representative, and are never missed.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.functions.numbers import ceil_div
from quayside.operators.joins import join_lookup
from quayside.operators.uploads import fingerprint, line_digest
from quayside.sources.csv_lines import filter_data_lines
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

# Uploads with identical line sets are paired in blocks of about this many on each side.
COPIES_PER_BLOCK = 1000
# For a pair exactly at the threshold: the minimum probability of matching on a given band, and
# the maximum probability of matching on none (the false negative rate).
BAND_AGREEMENT = 0.2
MISS_RATE = 1e-5


def find_similar_uploads(
    lines: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs ``upload_a`` < ``upload_b`` whose Jaccard ``similarity`` meets the threshold."""
    digests = filter_data_lines(lines).select("upload_id", line_digest().alias("line"))
    items = checkpoint(digests.distinct())
    members = materialize_with_stats(_with_representatives(items))
    representatives = members.for_join().filter(col("upload_id") == col("set_id"))
    shared_lines = checkpoint(
        _find_shared_lines(
            join_lookup(items, representatives, ["upload_id"]), threshold
        )
    )
    identical_pairs = members.rows.filter(col("upload_id") > col("set_id")).select(
        col("set_id").alias("a"), col("set_id").alias("b"), lit(1.0).alias("similarity")
    )
    similar_pairs = _verify_candidates(
        find_candidate_pairs(shared_lines, threshold), shared_lines, threshold
    )
    return _expand_to_upload_pairs(
        similar_pairs.unionByName(identical_pairs.distinct()), members.rows
    )


def find_candidate_pairs(set_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs ``a`` < ``b`` sharing an LSH band, from ``set_id``, ``size`` and ``line`` rows."""
    lsh_threshold = min(float(threshold), 0.9)
    band_width = max(1, int(math.log(BAND_AGREEMENT, lsh_threshold)))
    num_bands = math.ceil(math.log(MISS_RATE, 1 - lsh_threshold**band_width))
    minhashes = (
        F.min(xxhash64("line", "band", lit(seed))) for seed in range(band_width)
    )
    signatures = checkpoint(
        set_lines.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(xxhash64(*minhashes).alias("signature"))
        .drop("band")
    )
    sizes = [col("size_a"), col("size_b")]
    return (
        signatures.toDF("a", "size_a", "signature")
        .join(signatures.toDF("b", "size_b", "signature"), "signature")
        .filter(col("a") < col("b"))
        .filter(_meets_threshold(least(*sizes), threshold, greatest(*sizes)))
        .select("a", "b", sum(sizes).alias("sizes"))
        .distinct()
    )


def _meets_threshold(part: Column, threshold: Fraction, total: Column) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _with_representatives(items: DataFrame) -> DataFrame:
    """Return each upload's set ``size``, number of ``copies``, and their min id as ``set_id``."""
    fingerprints = checkpoint(
        items.groupBy("upload_id").agg(
            count("*").alias("size"), fingerprint(F.hex("line")).alias("content")
        )
    )
    representatives = fingerprints.groupBy("content").agg(
        F.min("upload_id").alias("set_id"), count("*").alias("copies")
    )
    return join_lookup(fingerprints, representatives, ["content"]).drop("content")


def _find_shared_lines(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return lines found in multiple sets, pruning sets with too few to meet the threshold."""
    duplicate_lines = items.groupBy("line").count().filter("count > 1")
    shared_lines = join_lookup(items, duplicate_lines, ["line"], "left_semi").select(
        "set_id", "size", "line"
    )
    counts = shared_lines.groupBy("set_id", "size").count()
    eligible_sets = counts.filter(
        _meets_threshold(col("count"), threshold, col("size"))
    ).select("set_id")
    return join_lookup(shared_lines, eligible_sets, ["set_id"], "left_semi")


def _verify_candidates(
    candidates: DataFrame, shared_lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    intersection_size = col("count")
    union_size = col("sizes") - col("count")
    return (
        candidates.join(shared_lines.select(col("set_id").alias("a"), "line"), "a")
        .join(shared_lines.select(col("set_id").alias("b"), "line"), ["b", "line"])
        .groupBy("a", "b", "sizes")
        .count()
        .filter(_meets_threshold(intersection_size, threshold, union_size))
        .select("a", "b", (intersection_size / union_size).alias("similarity"))
    )


def _expand_to_upload_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs to upload pairs, in blocks so that heavily duplicated sets span tasks."""
    num_blocks = ceil_div(col("copies"), COPIES_PER_BLOCK)
    block = pmod(xxhash64("upload_id"), num_blocks).alias("block")
    grouped = members.groupBy("set_id", block).agg(
        collect_list("upload_id").alias("uploads")
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_id, right_id = col("one"), col("other")
    return (
        set_pairs.join(grouped.toDF("a", "block_a", "uploads_a"), "a")
        .join(grouped.toDF("b", "block_b", "uploads_b"), "b")
        .repartition(num_partitions, "a", "b", "block_a", "block_b")
        .withColumn("one", explode("uploads_a"))
        .withColumn("other", explode("uploads_b"))
        .filter((col("a") != col("b")) | (left_id < right_id))
        .select(
            least(left_id, right_id).alias("upload_a"),
            greatest(left_id, right_id).alias("upload_b"),
            "similarity",
        )
    )
