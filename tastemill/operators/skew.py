"""Hot key detection and skew-aware joins."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tastemill.functions.draws import hash_bucket
from tastemill.operators.blocks import estimate_num_tasks
from tastemill.session import get_resource_limits
from tastemill.workspace import cached, materialize_with_metrics


@dataclass(frozen=True)
class KeyCounts:
    """Row counts per key of a table.

    ``frame`` holds the key columns, ``n_rows`` and any extra aggregates. ``highest`` holds each aggregate's maximum.
    """

    frame: DataFrame
    n_keys: int
    n_rows: int
    highest: Mapping[str, int]

    def above(self, threshold: int) -> DataFrame | None:
        """Return the keys with more than ``threshold`` rows, or None. Fewer than ``n_rows / threshold`` can qualify."""
        return (
            self.frame.filter(F.col("n_rows") > threshold)
            if self.highest["n_rows"] > threshold
            else None
        )

    @property
    def fair_share(self) -> int:
        """Maximum rows per key in one task: half of an average shuffle partition, but at least ``hot_key_rows``."""
        limits = get_resource_limits(self.frame.sparkSession)
        return max(
            limits.hot_key_rows, self.n_rows // (2 * limits.shuffle_partitions), 1
        )

    def hot(self) -> DataFrame | None:
        """Return the keys exceeding ``fair_share``. At most two per shuffle partition, so safe to broadcast."""
        return self.above(self.fair_share)


def count_rows_per_key(
    df: DataFrame, *keys: str, **extra_aggregates: Column
) -> KeyCounts:
    """Count rows per key, computing any ``extra_aggregates`` in the same pass."""
    aggregates = {"n_rows": F.count("*"), **extra_aggregates}
    counts_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    max_exprs = {name: F.max(name) for name in aggregates}
    counts_df, metrics = materialize_with_metrics(
        counts_df, n_keys=F.count("*"), total=F.sum("n_rows"), **max_exprs
    )
    return KeyCounts(
        counts_df,
        metrics["n_keys"],
        metrics["total"] or 0,
        {name: metrics[name] or 0 for name in max_exprs},
    )


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame and its estimated in-memory size."""

    frame: DataFrame
    n_bytes: int

    @property
    def broadcastable(self) -> bool:
        return (
            self.n_bytes <= get_resource_limits(self.frame.sparkSession).broadcast_bytes
        )


def measure_table_size(df: DataFrame, *, stored: bool = False) -> SizedTable:
    """Estimate a table's in-memory size, materializing it unless it is already ``stored`` and cheap to re-read."""
    n_bytes = F.sum(_estimate_size_bytes(F.struct(*df.columns), df.schema))
    if stored:
        return SizedTable(df, df.agg(n_bytes).first()[0] or 0)
    materialized_df, metrics = materialize_with_metrics(df, n_bytes=n_bytes)
    return SizedTable(materialized_df, metrics["n_bytes"] or 0)


class SkewAwareJoiner:
    """Joins a possibly skewed fact table to any number of dimension tables with one row per key.

    Small dimension tables are broadcast. Otherwise, each hot key's fact rows are salted across several tasks and
    the matching dimension row is replicated to each. The salt is a hash of the whole fact row, so duplicate rows
    should be aggregated first. If ``scope`` is given, shuffled fact rows stay cached until it closes, so later
    joins shuffle only the dimension side. The dimension tables of ``n_joins`` joins share one broadcast limit.
    """

    def __init__(
        self,
        fact_df: DataFrame,
        *keys: str,
        scope: ExitStack | None = None,
        n_joins: int = 1
    ) -> None:
        self._facts = fact_df
        self._keys = list(keys)
        self._scope = scope
        self._n_joins = n_joins

    def join(self, dim_table: SizedTable, how: str = "left") -> DataFrame:
        """Join the fact table to ``dim_table``. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if SizedTable(dim_table.frame, self._n_joins * dim_table.n_bytes).broadcastable:
            return self._facts.join(F.broadcast(dim_table.frame), self._keys, how)
        replicated_df = self._salted(
            dim_table.frame,
            lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1)),
        )
        return self._salted_facts.join(replicated_df, self._salted_keys, how).drop(
            "_salt"
        )

    @cached_property
    def _sizes(self) -> KeyCounts:
        return count_rows_per_key(self._facts, *self._keys)

    @cached_property
    def _salts(self) -> DataFrame | None:
        hot_keys_df = self._sizes.hot()
        n_salts = F.ceil(4 * F.col("n_rows") / self._sizes.fair_share).cast("int")
        return (
            None
            if hot_keys_df is None
            else hot_keys_df.select(*self._keys, n_salts.alias("_salts"))
        )

    @property
    def _salted_keys(self) -> list[str]:
        return self._keys if self._salts is None else [*self._keys, "_salt"]

    @cached_property
    def _salted_facts(self) -> DataFrame:
        salted_df = self._salted(
            self._facts, lambda n_salts: hash_bucket(n_salts, *self._facts.columns)
        )
        if self._scope is None:
            return salted_df
        n_partitions = max(
            get_resource_limits(salted_df.sparkSession).shuffle_partitions,
            estimate_num_tasks(salted_df.sparkSession, self._sizes.n_rows),
        )
        repartitioned_df = salted_df.repartition(n_partitions, *self._salted_keys)
        return self._scope.enter_context(
            cached(repartitioned_df.sortWithinPartitions(*self._salted_keys))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if self._salts is None:
            return df
        joined_df = df.join(F.broadcast(self._salts), self._keys, "left")
        return joined_df.select(
            *df.columns, salt_fn(F.coalesce("_salts", F.lit(1))).alias("_salt")
        )


def skew_aware_join(
    fact_df: DataFrame, dim_table: DataFrame | SizedTable, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to a dimension table with one row per key, handling skew in the join keys."""
    return SkewAwareJoiner(fact_df, *keys).join(
        (
            dim_table
            if isinstance(dim_table, SizedTable)
            else measure_table_size(dim_table)
        ),
        how,
    )


def prefilter_by_keys(fact_df: DataFrame, key_table: SizedTable) -> DataFrame:
    """Drop fact rows whose key is not in ``key_table``, using a broadcast semi join to avoid a shuffle.

    This is only an optimization ahead of a join on the same key: if ``key_table`` is too large, no rows are dropped.
    """
    if not key_table.broadcastable:
        return fact_df
    return fact_df.join(
        F.broadcast(key_table.frame), key_table.frame.columns, "semi"
    ).select(*fact_df.columns)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of ``value`` in Spark's row format."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type.fields
            ),
            slot_bytes,
        )
    if not isinstance(data_type, ArrayType):
        return slot_bytes
    if isinstance(
        data_type.elementType, StringType | BinaryType | StructType | ArrayType
    ):
        content_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc
            + _estimate_size_bytes(element, data_type.elementType),
        )
    else:
        content_bytes = slot_bytes * F.array_size(value)
    return slot_bytes + F.coalesce(content_bytes, F.lit(0))
