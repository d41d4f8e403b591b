"""Upsert many loads in one batch, with the same result as merging them sequentially.

A load updates every target row that matches its keys and inserts its other rows, including
duplicates. If it has duplicates of a key already in the table at that point, the whole load is
rejected. A key's row count is therefore set by its first source, and its values by the last
accepted load. Both are aggregates, so the table is rewritten once for any number of loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.numbers import sum_where
from quayside.operators.joins import (
    join_lookup,
    anti_join,
    prefilter_by_keys,
    split_by_candidate_keys,
)
from quayside.operators.merge import get_retained_rows
from quayside.operators.places import PLACE, RowPositionSet
from quayside.operators.rejections import find_rejected_loads
from quayside.operators.running import with_running_aggregates, total
from quayside.session import run_in_parallel
from quayside.storage.checkpoints import (
    CheckpointFn,
    FrameLike,
    checkpoint,
    broadcast_if_small,
    is_broadcastable,
    materialize_with_stats,
)

# Sentinel sequence number for rows that were in the target before any load.
STORED = -(2**63)
# Rows that need more copies than this are replicated across several tasks.
MAX_COPIES_PER_TASK = 50_000


class Backlog:
    """Pending loads for a target table, identified and ordered by the sequence column ``turn``.

    The constructor determines which loads are rejected, reading only keys. If ``part`` names a
    column identifying the table part that stores each row, ``target`` is pruned to
    ``touched_parts``, the parts that contain an incoming key. Other parts need no rewrite.
    """

    def __init__(
        self,
        target: DataFrame,
        loads: DataFrame,
        key: Sequence[str],
        turn: str = "load_seq",
        part: str | None = None,
    ):
        self.target = target
        self.loads = loads
        self.key = list(key)
        self.turn = turn
        copies = count("*").alias("copies")
        max_copies = zeroifnull(F.max("copies"))
        source_counts = materialize_with_stats(
            loads.groupBy(*key, col(turn).alias("turn")).agg(copies), most=max_copies
        )
        part_col = (col(part) if part else lit("")).alias("_part")
        # ``source_counts`` has each key at most once per load, and the join splits skewed target keys.
        matched = join_lookup(
            target.select(*key, part_col),
            source_counts.for_join(*key),
            key,
            "left_semi",
        )
        target_counts = materialize_with_stats(
            matched.groupBy(*key, "_part").agg(copies),
            most=max_copies,
            parts=collect_set("_part"),
        )
        self.touched_parts: list[str] = sorted(target_counts.figures["parts"])
        if part:
            self.target = target.filter(col(part).isin(self.touched_parts)).drop(part)

        self._most_copies = max(
            source_counts.figures["most"], target_counts.figures["most"]
        )
        self._holdings = source_counts.rows.withColumn(
            "repeated", col("copies") > 1
        ).union(target_counts.rows.select(*key, lit(STORED), "copies", lit(False)))
        self._rejected: FrameLike = source_counts.rows.select("turn").filter("false")
        if source_counts.figures["most"] > 1:
            self._rejected = materialize_with_stats(
                find_rejected_loads(self._holdings, key)
            )
        self._lives = materialize_with_stats(self._key_lives())

    def rejected_loads(self) -> DataFrame:
        """Return the sequence number of each rejected load."""
        return broadcast_if_small(self._rejected, "turn").withColumnRenamed(
            "turn", self.turn
        )

    def accepted_rows(self) -> DataFrame:
        """Return the rows of all accepted loads."""
        return join_lookup(self.loads, self.rejected_loads(), [self.turn], "left_anti")

    def merged_table(self) -> DataFrame:
        """Return the table after merging all accepted loads."""
        return DataFrame.unionByName(*self.merged_parts())

    def merged_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return ``merged_table`` as two DataFrames, the second holding unshuffled target rows.

        Most keys occur only in the target or in a single load, so their rows need no join.
        """
        last_turn = col("last_turn")
        updated_key_stats = self._lives.rows.filter(col("first_turn") != last_turn)
        updated_keys = materialize_with_stats(
            updated_key_stats.select(*self.key, last_turn, "table_copies")
        )
        source_candidates, insert_only = split_by_candidate_keys(
            self.accepted_rows(), updated_keys, self.key
        )
        latest_rows = (
            join_lookup(source_candidates, updated_keys.for_join(), self.key, "left")
            .filter(last_turn.isNull() | (col(self.turn) == last_turn))
            .withColumn("_copies", coalesce("table_copies", lit(1)))
        )
        columns = self.target.columns
        replicated = _replicate_rows(latest_rows, self.key, self._most_copies)
        merged = insert_only.select(*columns).union(replicated.select(*columns))
        target_candidates, retained = split_by_candidate_keys(
            self.target, updated_keys, self.key
        )
        if not is_broadcastable(updated_keys, *self.key):
            merged = merged.unionByName(
                get_retained_rows(target_candidates, updated_keys, self.key)
            )
        return merged, retained

    def conflicts(self) -> DataFrame:
        """Return the sequence number and key of each duplicate that caused a load's rejection."""
        duplicate_keys = materialize_with_stats(self._holdings.filter("repeated"))
        key_stats, _ = split_by_candidate_keys(
            self._lives.rows, duplicate_keys, self.key
        )
        duplicates = join_lookup(duplicate_keys.rows, key_stats, self.key)
        conflicting = duplicates.filter(col("first_turn") < col("turn"))
        return conflicting.select(col("turn").alias(self.turn), *self.key)

    def outcomes(self) -> DataFrame:
        """Return ``status``, ``rows_staged``, ``rows_inserted`` and ``rows_updated`` per load."""
        turn = col("turn")
        first_turn = col("first_turn")
        counts = (
            join_lookup(
                self._holdings.filter(turn != STORED),
                self._lives.for_join(),
                self.key,
                "left",
            )
            .groupBy("turn")
            .agg(
                F.sum("copies").alias("rows_staged"),
                sum_where(turn == first_turn, "copies").alias("rows_inserted"),
                sum_where(turn > first_turn, "table_copies").alias("rows_matched"),
            )
        )
        is_merged = col("status").isNull()
        rejected = broadcast_if_small(self._rejected, "turn").withColumn(
            "status", lit("rejected")
        )
        return counts.join(rejected, "turn", "left").select(
            turn.alias(self.turn),
            coalesce("status", lit("merged")).alias("status"),
            "rows_staged",
            "rows_inserted",
            when(is_merged, col("rows_matched")).otherwise(0).alias("rows_updated"),
        )

    def inserts(self) -> DataFrame:
        """Return ``rows_inserted`` for each load that inserts rows. Cheaper than ``outcomes``."""
        return _count_inserts(self._lives.rows, self.turn)

    def _key_lives(self) -> DataFrame:
        """Return the first and last sequence number and row count per incoming key in the result."""
        target_copies = F.sum(when(col("turn") == STORED, col("copies")))
        return (
            anti_join(self._holdings, self._rejected, ["turn"])
            .groupBy(*self.key)
            .agg(
                F.min("turn").alias("first_turn"),
                F.max("turn").alias("last_turn"),
                coalesce(target_copies, min_by("copies", "turn")).alias("table_copies"),
            )
        )


class StoredBacklog:
    """A ``Backlog`` whose target and loads are file-backed and have row positions (``PLACE``).

    A single aggregation by key identifies the latest row and the row it overwrites. Both are then
    selected by position, so full rows never go through a join. Only keys that end up with several
    rows, usually few, are looked up by key. ``checkpoint_fn`` persists the aggregate, which has one
    row per incoming key, and the target keys that may match, which are used instead of the target
    until it is rewritten. ``target_row_count`` is the size of ``target``, if known.
    """

    def __init__(
        self,
        target: DataFrame,
        loads: DataFrame,
        key: Sequence[str],
        turn: str,
        part: str,
        checkpoint_fn: CheckpointFn = checkpoint,
        target_row_count: int | None = None,
    ):
        self.loads = loads
        self.key = list(key)
        self.turn = turn
        source_keys = loads.select(*key, col(turn).alias("turn"), *PLACE)
        source_counts = source_keys.groupBy(*key, "turn").agg(
            count("*").alias("copies")
        )
        self._repeats, target_candidates = run_in_parallel(
            loads.sparkSession,
            lambda: materialize_with_stats(source_counts.filter("copies > 1")),
            lambda: prefilter_by_keys(
                target.select(*key, *PLACE, part),
                source_keys,
                key,
                checkpoint_fn,
                target_row_count,
            ),
        )
        target_keys = target_candidates.select(*key, lit(STORED).alias("turn"), *PLACE)
        self._settle_rejections(source_keys, target_keys)
        accepted = anti_join(source_keys, self._rejected, ["turn"])
        self._lives = checkpoint_fn(self._key_lives(accepted.union(target_keys)))

        by_position = self._lives.filter("NOT by_key")
        by_key = self._lives.filter("by_key")
        by_key = by_key.select(*key, "first_turn", "last_turn", "table_copies")
        self._by_key = materialize_with_stats(
            by_key, most=zeroifnull(F.max("table_copies"))
        )
        overwritten = by_position.filter(col("first_turn") == STORED).select("lost.*")
        if self._by_key.count:
            matched = join_lookup(
                split_by_candidate_keys(target_keys, self._by_key, key)[0],
                self._by_key.for_join(),
                key,
            )
            overwritten = overwritten.union(
                matched.filter(col("last_turn") != STORED).select(*PLACE)
            )
        self._won, self._lost = run_in_parallel(
            loads.sparkSession,
            lambda: RowPositionSet(by_position.select("won.*")),
            lambda: RowPositionSet(overwritten),
        )
        self.touched_parts: list[str] = []
        if not self._lost.is_empty():
            parts = self._lost.split(target_candidates)[0].select(part).distinct()
            self.touched_parts = sorted(name for (name,) in parts.collect())
        self.target = target.filter(col(part).isin(self.touched_parts)).drop(part)

    def rejected_loads(self) -> DataFrame:
        """Return the sequence number of each rejected load."""
        return broadcast_if_small(self._rejected, "turn").withColumnRenamed(
            "turn", self.turn
        )

    def merged_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the new rows and the unshuffled target rows that replace ``touched_parts``."""
        columns = self.target.drop(*PLACE).columns
        upserts = self._winners().select(*columns)
        retained = self._lost.split(self.target)[1].select(*columns)
        if self._lost.is_broadcast():
            return upserts, retained
        return upserts.union(retained), retained.filter("false")

    def conflicts(self) -> DataFrame:
        """Return the sequence number and key of each duplicate that caused a load's rejection."""
        accepted_keys = anti_join(self._claims, self._rejected, ["turn"])
        first_seen = accepted_keys.groupBy(*self.key).agg(
            F.min("turn").alias("first_turn")
        )
        duplicates = join_lookup(self._repeats.rows, first_seen, self.key)
        conflicting = duplicates.filter(col("first_turn") < col("turn"))
        return conflicting.select(col("turn").alias(self.turn), *self.key)

    def inserts(self) -> DataFrame:
        """Return ``rows_inserted`` for each load that inserts rows."""
        return _count_inserts(self._lives, self.turn)

    def _settle_rejections(
        self, source_keys: DataFrame, target_keys: DataFrame
    ) -> None:
        group_cols = [*self.key, "turn"]
        self._claims = self._repeats.rows.select(*group_cols)
        self._rejected: FrameLike = source_keys.select("turn").filter("false")
        if self._repeats.count:
            candidates, _ = split_by_candidate_keys(
                source_keys.union(target_keys), self._repeats, self.key
            )
            is_duplicate = (count("*") > 1) & ~col("turn").eqNullSafe(STORED)
            self._claims = checkpoint(
                candidates.groupBy(*group_cols).agg(is_duplicate.alias("repeated"))
            )
            self._rejected = materialize_with_stats(
                find_rejected_loads(self._claims, self.key)
            )

    def _key_lives(self, key_rows: DataFrame) -> DataFrame:
        """Return each incoming key's sequence range, row count, and new and old row positions."""
        turn, by_key = col("turn"), col("by_key")
        key_stats = key_rows.groupBy(*self.key).agg(
            F.min(turn).alias("first_turn"),
            F.max(turn).alias("last_turn"),
            bool_or(turn.isNull()).alias("unordered"),
            count_if(turn == STORED).alias("stored_copies"),
            struct(*(max_by(name, turn).alias(name) for name in PLACE)).alias("won"),
            struct(
                *(F.max(when(turn == STORED, col(name))).alias(name) for name in PLACE)
            ).alias("lost"),
        )
        key_stats = key_stats.filter((col("last_turn") != STORED) | col("unordered"))
        duplicates = self._repeats.for_join().withColumnRenamed("turn", "first_turn")
        return (
            join_lookup(key_stats, duplicates, [*self.key, "first_turn"], "left")
            .withColumn("table_copies", greatest("stored_copies", "copies", lit(1)))
            .withColumn("by_key", (col("table_copies") > 1) | col("unordered"))
            .withColumns(
                {name: when(by_key, col(name)) for name in [*self.key, "last_turn"]}
            )
            .drop("unordered", "stored_copies", "copies")
        )

    def _winners(self) -> DataFrame:
        """Return the incoming rows that end up in the merged table.

        A single scan selects rows both by position and by key. If the key lookup needs a shuffle,
        it uses a separate scan to avoid shuffling the other rows.
        """
        by_position, _ = self._won.split(self.loads)
        if not self._by_key.count:
            return by_position
        accepted = join_lookup(
            self.loads, self.rejected_loads(), [self.turn], "left_anti"
        )
        if self._by_key.fits() and self._by_key.figures["most"] <= MAX_COPIES_PER_TASK:
            return self._winners_by_key(
                self._won.mark(accepted, "_won"), also=col("_won")
            )
        candidates, _ = split_by_candidate_keys(accepted, self._by_key, self.key)
        return by_position.union(self._winners_by_key(candidates, also=lit(False)))

    def _winners_by_key(self, df: DataFrame, also: Column) -> DataFrame:
        """Keep all rows of keys unique to one load; for other keys, replicate the last load's row.

        Rows whose key is not in the lookup are kept where ``also`` is true.
        """
        is_single_load = col("first_turn").eqNullSafe(col("last_turn"))
        is_latest = is_single_load | (col(self.turn) == col("last_turn"))
        latest_rows = (
            join_lookup(df, self._by_key.for_join(), self.key, "left")
            .filter(when(col("table_copies").isNull(), also).otherwise(is_latest))
            .withColumn(
                "_copies", when(is_single_load, 1).otherwise(col("table_copies"))
            )
        )
        return _replicate_rows(
            latest_rows, self.key, self._by_key.figures["most"]
        ).select(self.loads.columns)


def with_table_row_counts(
    outcomes: DataFrame, turn: str, initial_row_count: int
) -> DataFrame:
    """Add ``table_rows``, the table's row count after each load, based on ``rows_inserted``."""
    inserted = zeroifnull("rows_inserted")
    running_totals = with_running_aggregates(
        outcomes, [], [turn], before={"table_rows": total(inserted)}
    )
    return running_totals.withColumn(
        "table_rows", col("table_rows") + inserted + initial_row_count
    )


def _count_inserts(key_stats: DataFrame, turn: str) -> DataFrame:
    return (
        key_stats.filter(col("first_turn") != STORED)
        .groupBy(col("first_turn").alias(turn))
        .agg(F.sum("table_copies").alias("rows_inserted"))
    )


def _replicate_rows(df: DataFrame, key: Sequence[str], max_copies: int) -> DataFrame:
    """Repeat each row ``_copies`` times."""
    copies = col("_copies")
    if max_copies > MAX_COPIES_PER_TASK:
        chunk_size = lit(MAX_COPIES_PER_TASK)
        offsets = sequence(lit(0), copies - 1, chunk_size)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = (
            df.withColumn("_start", explode(offsets))
            .withColumn("_copies", least(copies - col("_start"), chunk_size))
            .repartition(num_partitions, *key, "_start")
        )
    return df.withColumn("_copy", explode(sequence(lit(1), copies)))
