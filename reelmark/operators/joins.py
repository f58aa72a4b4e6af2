"""Joins from a large, skewed fact table to a lookup table.

A lookup is broadcast only after its size has been checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Above that threshold, both sides are shuffled and the keys
that would overload a task are salted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from reelmark.operators.heavy_hitters import find_heavy_hitters
from reelmark.session import get_shuffle_partitions
from reelmark.sources.scratch import materialize

SALT_COLUMN = "_salt"

# Minimum share of the rows for a key to count as hot, which bounds the number of hot keys.
MIN_HOT_SHARE = 1e-4

# An iterative job checkpoints after this many joins to limit recomputation after executor loss.
JOINS_PER_CHECKPOINT = 5

BYTES_PER_FIELD = 8

# This much Parquet input holds a few hundred thousand ratings.
INPUT_BYTES_PER_TASK = 2 << 20
MAX_TASKS = 200_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a stored table, based on its files and selected columns."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a stored table is small enough to broadcast."""
    return estimate_size_in_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def repartition_for_aggregation(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``rows`` for an aggregation that has nearly as many groups as rows.

    A task holds all of its groups in memory, at many times their shuffled size. The partition count
    therefore scales with the size of the source tables, where Spark has statistics for them.
    """
    n_tasks = estimate_task_count(rows)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate a task count from the source tables of ``rows``, or None if one task is enough."""
    spark = rows.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size())
    )
    n_tasks = math.ceil(
        sum(size for size in sizes if size < unknown_size) / INPUT_BYTES_PER_TASK
    )
    return (
        max(min(n_tasks, MAX_TASKS), get_shuffle_partitions(spark))
        if n_tasks > 1
        else None
    )


@dataclass(frozen=True)
class HotKeys:
    """The number of salts for each hot key of a table, indexed by key hash."""

    keys: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def find(
        cls, facts: DataFrame, keys: Sequence[str], n_tasks: int | None = None
    ) -> Self:
        """Scan the key columns for keys that would fill over half of a shuffle partition.

        ``n_tasks`` is the number of shuffle partitions and defaults to the session's setting.
        """
        share = max(
            0.5 / (n_tasks or get_shuffle_partitions(facts.sparkSession)), MIN_HOT_SHARE
        )
        heavy_hitters = find_heavy_hitters(
            facts, F.xxhash64(*keys), share, share / 4
        ).collect()
        salts = {
            row.value: math.ceil(row.approx_rows / (share * row.total_rows))
            for row in heavy_hitters
        }
        return cls(
            keys, {key_hash: count for key_hash, count in salts.items() if count > 1}
        )

    @property
    def salted_keys(self) -> list[str]:
        """The columns to join or group by after `scatter` and `replicate`."""
        return [*self.keys, SALT_COLUMN] if self.salts else list(self.keys)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._salt_count() > 1

    def salt(self, row_hash: Column) -> Column:
        """Map ``row_hash`` to one of the salts for the row's key."""
        return F.pmod(row_hash, self._salt_count()).cast("int")

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row one of its key's salts.

        The hash includes the input partition id so that identical rows are distributed too. Unlike
        a random number, it is stable across task retries. Nested columns are excluded: they may be
        large, and maps cannot be hashed.
        """
        if not self.salts:
            return facts
        atomic_cols = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *atomic_cols)
        return facts.withColumn(SALT_COLUMN, self.salt(row_hash))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate every lookup row once for each salt of its key."""
        if not self.salts:
            return lookup
        return lookup.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
        )

    def _salt_count(self) -> Column:
        if not self.salts:
            return F.lit(1)
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        hashes = ", ".join(f"{value}L" for value in self.salts)
        counts = ", ".join(f"{value}L, {count}" for value, count in self.salts.items())
        return F.expr(f"if({key_hash} IN ({hashes}), map({counts})[{key_hash}], 1)")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a stored ``lookup``, broadcasting or salting to handle skewed keys.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``, and the join keys must have the same types
    on both sides. A lookup that is too large to broadcast costs an extra scan of the fact keys. If
    ``facts`` is expensive to compute, pass a stored table with the same keys as ``skew_of`` to
    scan instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _validate_join(facts, lookup, keys, how)
    if how in ("semi", "anti"):
        lookup = lookup.select(keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    return _salted_join(facts, lookup, keys, how, facts if skew_of is None else skew_of)


def partitioned_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, skew_of: DataFrame | None = None
) -> DataFrame:
    """Run an inner `lookup_join` in which each task sorts a bounded number of fact rows.

    As in `repartition_for_aggregation`, the task count scales with the input size, and so does the
    number of salts per hot key.
    """
    n_tasks = estimate_task_count(facts)
    if not n_tasks or fits_broadcast(lookup):
        return lookup_join(facts, lookup, key, skew_of=skew_of)
    _validate_join(facts, lookup, [key], "inner")
    hot_keys = HotKeys.find(facts if skew_of is None else skew_of, [key], n_tasks)
    sides = hot_keys.scatter(facts), hot_keys.replicate(lookup)
    left, right = (side.repartition(n_tasks, *hot_keys.salted_keys) for side in sides)
    return left.join(right, hot_keys.salted_keys).drop(SALT_COLUMN)


def shuffle_hash_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_of: DataFrame,
) -> DataFrame:
    """Join like `lookup_join`, for wide fact rows and a narrow lookup that grows with them.

    The lookup is never broadcast. Each task builds a hash table from its lookup partition and
    probes it with the fact rows, so that they are shuffled but not sorted.
    """
    _validate_join(facts, lookup, keys, how)
    return _salted_join(facts, lookup.hint("shuffle_hash"), keys, how, skew_of)


class RepeatedJoin:
    """Inner joins of the same stored fact table to a new lookup on each iteration of a job.

    The first lookup on a key determines the join strategy for that key, so later ones must not have
    more rows or columns, and all columns must be numeric. Small lookups are broadcast. For large
    ones the facts are salted, partitioned and sorted once and cached until the ``with`` block ends,
    so that each iteration shuffles only the lookup.
    """

    def __init__(self, facts: DataFrame) -> None:
        self._facts = facts
        self._broadcast_keys: set[str] = set()
        self._arranged: dict[str, tuple[HotKeys, DataFrame]] = {}
        self._joins_since_cut = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        for _, facts in self._arranged.values():
            facts.unpersist()

    def join(self, lookup: DataFrame, key: str) -> DataFrame:
        """Inner join the fact table to ``lookup`` on ``key``."""
        is_new_key = key not in self._broadcast_keys and key not in self._arranged
        if is_new_key or self._joins_since_cut == JOINS_PER_CHECKPOINT:
            lookup = materialize(lookup, "iteration")
            self._joins_since_cut = 0
        self._joins_since_cut += 1
        if is_new_key:
            self._choose_strategy(lookup, key)

        if key in self._arranged:
            hot_keys, facts = self._arranged[key]
            return facts.join(
                hot_keys.replicate(lookup).hint("merge"), hot_keys.salted_keys
            ).drop(SALT_COLUMN)
        # Prefer facts partitioned by another key: they pre-aggregate on that key before a shuffle.
        facts = next((facts for _, facts in self._arranged.values()), self._facts)
        return facts.drop(SALT_COLUMN).join(F.broadcast(lookup), key)

    def _choose_strategy(self, lookup: DataFrame, key: str) -> None:
        _validate_join(self._facts, lookup, [key], "inner")
        spark = lookup.sparkSession
        row_bytes = BYTES_PER_FIELD * (len(lookup.columns) + 1)
        if lookup.count() * row_bytes <= get_broadcast_threshold(spark):
            self._broadcast_keys.add(key)
            return
        hot_keys = HotKeys.find(self._facts, [key])
        salted = hot_keys.scatter(self._facts).repartition(
            get_shuffle_partitions(spark), *hot_keys.salted_keys
        )
        facts = salted.sortWithinPartitions(hot_keys.salted_keys).persist()
        self._arranged[key] = hot_keys, facts
        # Spark uses a cached DataFrame's partitioning only once the cache is materialized.
        facts.count()


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_of: DataFrame,
) -> DataFrame:
    hot_keys = HotKeys.find(skew_of, keys)
    return (
        hot_keys.scatter(facts)
        .join(hot_keys.replicate(lookup), hot_keys.salted_keys, how)
        .drop(SALT_COLUMN)
    )


def _validate_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> None:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted lookup cannot serve a {how!r} join")
    for key in keys:
        if facts.schema[key].dataType != lookup.schema[key].dataType:
            raise TypeError(
                f"{key} must have the same type on both sides, or its hashes differ"
            )
