"""Determine which loads of a backlog fail to merge.

A load is rejected if it has duplicates of a key that is in the table when it runs, since multiple
source rows would match one target row. A rejected load inserts no keys, which can let a later load
succeed, whose keys can cause a third to be rejected, and so on. Only keys duplicated within some
load matter, and there are usually few.

This dependency chain must be resolved sequentially. A single task does that for a bounded number
of (load, key) pairs. While there are more, joins resolve every load whose outcome is already
determined, regardless of size, and the task resolves the earliest of the rest. Neither step
approximates, so the result is exact.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.operators.joins import join_lookup, semi_join
from quayside.operators.running import with_running_aggregates, total
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

MAX_CLAIMS_PER_TASK = 500_000


def find_rejected_loads(load_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``turn`` of each rejected load.

    ``load_keys`` has one row per ``turn`` and key, with ``repeated`` set if the key is duplicated
    within that load. The target table is included as the earliest load, with no duplicates.
    """
    duplicate_keys = materialize_with_stats(load_keys.filter("repeated").select(*key))
    candidates = semi_join(load_keys, duplicate_keys, key)
    pending = materialize_with_stats(candidates.select("turn", *key, "repeated"))
    rejected = []
    while pending.count > MAX_CLAIMS_PER_TASK:
        unresolved = checkpoint(_find_unresolved_loads(pending.rows, key))
        accepted = join_lookup(pending.rows, unresolved, ["turn"], "left_anti")
        rejected.append(
            checkpoint(_find_conflicting_loads(pending.rows, accepted, key))
        )
        remaining = semi_join(pending.rows, unresolved.subtract(rejected[-1]), ["turn"])
        pending = materialize_with_stats(
            semi_join(remaining, remaining.filter("repeated"), key)
        )
    return reduce(
        DataFrame.union, rejected, _resolve_rejections_sequentially(pending.rows, key)
    )


def _find_conflicting_loads(
    load_keys: DataFrame, reference_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find loads with duplicates of a key that ``reference_keys`` has at an earlier ``turn``."""
    first_seen = reference_keys.groupBy(*key).agg(F.min("turn").alias("first_turn"))
    duplicates = join_lookup(load_keys.filter("repeated"), first_seen, key)
    return duplicates.filter(col("turn") > col("first_turn")).select("turn").distinct()


def _find_unresolved_loads(load_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find the loads that are not yet guaranteed to merge."""
    key_counts = load_keys.groupBy("turn").count()
    running_counts = with_running_aggregates(
        key_counts, [], ["turn"], before={"ahead": total(col("count"))}
    )
    exceeds_task_limit = col("ahead") + col("count") > MAX_CLAIMS_PER_TASK
    cutoff = running_counts.filter(exceeds_task_limit).agg(F.min("turn")).first()[0]
    early_rejections = _resolve_rejections_sequentially(
        checkpoint(load_keys.filter(col("turn") < cutoff)), key
    )
    return early_rejections.union(
        _find_conflicting_loads(load_keys.filter(col("turn") >= cutoff), load_keys, key)
    )


def _resolve_rejections_sequentially(
    load_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find rejected loads by replaying at most ``MAX_CLAIMS_PER_TASK`` rows in ``turn`` order."""

    def replay_loads(batches):
        existing_keys, rejected = set(), []
        rows = (row for batch in batches for row in batch.to_pylist())
        for turn, load_rows in groupby(rows, lambda row: row["turn"]):
            duplicate_flags = {
                tuple(row[name] for name in key): row["repeated"] for row in load_rows
            }
            if any(
                is_duplicate and value in existing_keys
                for value, is_duplicate in duplicate_flags.items()
            ):
                rejected.append(turn)
            else:
                existing_keys.update(duplicate_flags)
        yield pa.record_batch({"turn": pa.array(rejected, pa.int64())})

    return (
        load_keys.coalesce(1)
        .sortWithinPartitions("turn")
        .mapInArrow(replay_loads, "turn bigint")
    )
