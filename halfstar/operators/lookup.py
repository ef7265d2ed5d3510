"""Skew-aware joins between ratings and per-movie or per-user lookup tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions, get_task_count
from halfstar.sources.scratch import materialize_measured

# A key is hot if it has more rows than this and more than 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
# Maximum stored table size per shuffle partition that a task may hold in memory for a hash join.
HASH_JOIN_BYTES = 4 << 20

_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key``, plus the known hot keys of the rows it will be joined to.

    If ``null_safe`` is set, null is treated as a regular join key.
    """

    table: DataFrame
    key: str
    hot_keys: tuple = ()
    null_safe: bool = False

    def select(self, *columns: str) -> LookupTable:
        """Return a lookup with the key column and the given SQL expressions."""
        return self.with_table(self.table.selectExpr(self.key, *columns))

    def with_table(self, table: DataFrame) -> LookupTable:
        """Return a copy backed by another table with the same keys."""
        return replace(self, table=table)

    def hashed(self) -> LookupTable:
        """Hint a shuffle hash join to avoid sorting, if the table's partitions are small enough."""
        max_bytes = HASH_JOIN_BYTES * get_shuffle_partitions(self.table.sparkSession)
        if can_broadcast(self.table) or estimate_size_bytes(self.table) > max_bytes:
            return self
        return self.with_table(self.table.hint("shuffle_hash"))

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``rows``.

        Spark broadcasts the table if it is small enough. Otherwise both sides are shuffled and hot
        keys are salted, with their lookup rows replicated for each salt value. The salt comes from
        the source partition ID, which spreads even identical rows and is stable across task
        retries. Milder skew is left to adaptive query execution.
        """
        if not self.hot_keys or can_broadcast(self.table):
            return self._join(rows, self.table, [self.key], how)
        all_salts = F.explode(F.sequence(F.lit(0), self._lanes_of_key() - 1))
        replicated = self.table.withColumn(self._lane, all_salts)
        joined = self._join(
            self._in_lanes(rows), replicated, [self.key, self._lane], how
        )
        return joined.drop(self._lane)

    def gather(self, rows: DataFrame, n_rows: int, *salt_cols: str) -> DataFrame:
        """Repartition about ``n_rows`` rows by key and salt, keeping the task size bounded.

        Downstream joins and aggregations reuse this partitioning. If a hot key's rows may come from
        only a few partitions, pass ``salt_cols`` to hash additional columns into the salt.
        """
        keys = [self.key, self._lane] if self.hot_keys else [self.key]
        n_tasks = get_task_count(rows.sparkSession, n_rows)
        return self._in_lanes(rows, *salt_cols).repartition(n_tasks, *keys)

    def lay_out(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and sort within partitions, salting hot keys.

        Before a many-column aggregation, this shuffles narrow rows instead of wide partial sums.
        """
        keys = [self.key, self._lane] if self.hot_keys else [self.key]
        repartitioned = self._in_lanes(rows).repartition(
            get_shuffle_partitions(rows.sparkSession), *keys
        )
        return repartitioned.sortWithinPartitions(*keys)

    @contextmanager
    def partitioned(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Cache the result of :meth:`lay_out`, so aggregations and joins on the key skip a shuffle."""
        cached = self.lay_out(rows).persist()
        try:
            cached.count()
            yield cached
        finally:
            cached.unpersist()

    @property
    def _lane(self) -> str:
        return f"_lane_of_{self.key}"

    def _join(
        self, rows: DataFrame, table: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return (join_null_safe if self.null_safe else DataFrame.join)(
            rows, table, keys, how
        )

    def _lanes_of_key(self) -> Column:
        key = F.col(self.key)
        n_salts = 4 * get_shuffle_partitions(self.table.sparkSession)
        is_hot = key.isin(*self.hot_keys) | (
            key.isNull() & F.lit(None in self.hot_keys)
        )
        return F.when(is_hot, n_salts).otherwise(1)

    def _in_lanes(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        if not self.hot_keys or self._lane in rows.columns:
            return rows
        salt_source = (
            F.hash(F.spark_partition_id(), *salt_cols)
            if salt_cols
            else F.spark_partition_id()
        )
        return rows.withColumn(self._lane, F.pmod(salt_source, self._lanes_of_key()))


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of ``rows``."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for a table."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(table: DataFrame, size_factor: float = 1.0) -> bool:
    """Return whether Spark would broadcast the table if its rows were ``size_factor`` times as wide."""
    return size_factor * estimate_size_bytes(table) <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def prepare_lookup(
    rows: DataFrame, table: DataFrame, key: str, null_safe: bool = False
) -> LookupTable:
    """Build a lookup for joining to ``rows`` from a table that has no row counts.

    Hot key detection only runs if the table is too large for Spark to broadcast.
    """
    if can_broadcast(table):
        return LookupTable(table, key, (), null_safe)
    return keys_of(rows, key, null_safe).with_table(table)


def keys_of(rows: DataFrame, key: str, null_safe: bool = False) -> LookupTable:
    """Return a lookup of distinct keys. Hot keys only affect partitioning, so they are sampled."""
    keys = rows.select(key) if null_safe else rows.select(key).dropna()
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = keys.sample(fraction, seed=0).groupBy(key).count()
    hot_counts = counts.filter(f"count > {fraction * HOT_KEY_ROWS}").orderBy(
        F.desc("count")
    )
    hot_keys = tuple(row[key] for row in hot_counts.take(MAX_HOT_KEYS))
    return LookupTable(keys.distinct(), key, hot_keys, null_safe)


def find_hot_keys(
    totals: DataFrame, key: str, n_rows: int | None, largest: int | None
) -> tuple:
    """Return the hot keys of a table whose per-key row counts ``n`` sum to ``n_rows``.

    The table is only scanned if ``largest``, the maximum of ``n``, exceeds the hot key threshold.
    """
    threshold = max(HOT_KEY_ROWS, (n_rows or 0) // MAX_HOT_KEYS)
    if (largest or 0) <= threshold:
        return ()
    hot_rows = (
        totals.filter(f"n > {threshold}").select(key).orderBy(key).take(MAX_HOT_KEYS)
    )
    return tuple(row[key] for row in hot_rows)


def materialize_lookup(totals: DataFrame, key: str) -> LookupTable:
    """Materialize per-key totals and detect hot keys from their row count column ``n``."""
    return store_lookup_measured(totals, key)[0]


def store_lookup_measured(
    totals: DataFrame, key: str, **aggregates: str
) -> tuple[LookupTable, dict[str, Any]]:
    """Like :func:`materialize_lookup`, but also return ``n_rows`` and the given SQL ``aggregates``."""
    table, metrics = materialize_measured(
        totals,
        f"by-{key}",
        n_rows="coalesce(sum(n), 0)",
        largest="max(n)",
        **aggregates,
    )
    hot_keys = find_hot_keys(table, key, metrics["n_rows"], metrics["largest"])
    return LookupTable(table, key, hot_keys), metrics
