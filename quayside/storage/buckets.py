"""Hash bucketing by key, so that small batches can prune the folders they read.

A folder's name identifies the keys it may contain: ``5_of_16`` holds those whose hash modulo 16
is 5. The bucket count doubles as the table grows. Existing folders remain valid under their
coarser labels and are split when they are next rewritten.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64

# Both bounds are powers of two. MAX_BUCKETS limits a table's folder count and thus listing cost.
MIN_BUCKETS = 16
MAX_BUCKETS = 8192
ROWS_PER_BUCKET = 2_000_000
MAX_FOLDERS_PER_BUCKET = 8

_LABEL = re.compile(r"=(\d+)_of_(\d+)\Z")


def compute_bucket_count(
    num_rows: int, rows_per_bucket: int | None = None, least: int | None = None
) -> int:
    """Return the power-of-two bucket count for a table with ``num_rows`` rows."""
    required_buckets = -(-num_rows // (rows_per_bucket or ROWS_PER_BUCKET))
    return min(
        MAX_BUCKETS, 1 << (max(required_buckets, least or MIN_BUCKETS) - 1).bit_length()
    )


def bucket_label(key: Sequence[str], count: int) -> Column:
    """Return each row's bucket label, such as ``5_of_16``."""
    return concat(_bucket_index(key, count).cast("string"), lit(f"_of_{count}"))


def prune_folders_by_keys(folders: Sequence[str], keys: DataFrame) -> list[str]:
    """Return the folders that may contain any of the keys. Unbucketed folders match every key."""
    labels = {folder: _parse_bucket_label(folder) for folder in folders}
    bucket_counts = {count for _, count in labels.values()}
    if bucket_counts <= {1}:
        return list(folders)
    key_buckets = (
        keys.select(_bucket_index(keys.columns, max(bucket_counts)))
        .distinct()
        .collect()
    )
    key_labels = {
        (bucket % count, count) for (bucket,) in key_buckets for count in bucket_counts
    }
    return [folder for folder, label in labels.items() if label in key_labels]


def find_folders_to_compact(folders: Iterable[str]) -> list[str]:
    """Return all but the first folder of each bucket fragmented by many small writes."""
    by_bucket = defaultdict(list)
    for folder in folders:
        by_bucket[_parse_bucket_label(folder)].append(folder)
    fragmented = (
        group for group in by_bucket.values() if len(group) >= MAX_FOLDERS_PER_BUCKET
    )
    return [folder for group in fragmented for folder in group[1:]]


def _bucket_index(key: Sequence[str], count: int) -> Column:
    return pmod(xxhash64(*(f"`{name}`" for name in key)), lit(count))


def _parse_bucket_label(folder: str) -> tuple[int, int]:
    match = _LABEL.search(folder)
    return (int(match[1]), int(match[2])) if match else (0, 1)
