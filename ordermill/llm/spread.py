"""Skew-resistant lookup joins and distributed prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import (
    SALT_BUCKETS_PER_PARTITION,
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    get_shuffle_partitions,
    skew_join,
)
from ordermill.storage.scratch import materialize


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table of any size with unique integer keys, salting hot keys in ``df``."""
    return skew_join(df, lookup, key, how, find_hot_keys(key, df))


def join_lookup_adaptive(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but count the narrow lookup table first and broadcast it if small."""
    lookup = materialize(lookup)
    return lookup_join(df, lookup, key, lookup.count(), how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``join_lookup``, but for join keys of any type. Assumes rows of ``df`` are distinct.

    Every row is salted, and each lookup row is replicated only for salts that occur with its key.
    """
    n_salts = F.lit(SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in ``sum_exprs``.

    Ties are broken arbitrarily. Rows are range-partitioned and summed within each partition, then
    joined to one row per partition that holds the totals of all preceding partitions.
    """
    n_partitions = get_shuffle_partitions(df)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_exprs = (
        "spark_partition_id() as _range",
        "monotonically_increasing_id() as _place",
    )
    indexed_df = materialize(
        sorted_df.selectExpr("*", *position_exprs).withColumns(dict(sum_exprs))
    )
    totals_df = indexed_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    offsets_df = totals_df.select(
        "_range",
        *(
            sum_preceding(name, Window.orderBy("_range")).alias(f"_{name}")
            for name in sum_exprs
        ),
    )
    partition_window = Window.partitionBy("_range").orderBy("_place")
    return (
        indexed_df.join(broadcast_if_small(offsets_df, n_partitions), "_range")
        .repartitionById(n_partitions, F.col("_range"))
        .select(
            *df.columns,
            *(
                (F.col(f"_{n}") + sum_preceding(n, partition_window)).alias(n)
                for n in sum_exprs
            ),
        )
    )
