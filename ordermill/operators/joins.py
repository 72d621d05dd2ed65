"""Joins that handle data skew on either side.

Hot keys are detected by sampling, which only affects how the work is partitioned. The results match
those of a regular join regardless of which keys the sample detects.
"""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ordermill.concurrency import get_concurrent_steps
from ordermill.storage.scratch import materialize

SAMPLED_ROWS_PER_PARTITION = 2_000

# Keys below these thresholds don't cause stragglers, however small the other partitions are.
MIN_HOT_KEY_ROWS = 2_000
MIN_HOT_KEY_PAIRS = 1_000_000

# Use more salt buckets than partitions, because hashing doesn't distribute the buckets evenly.
SALT_BUCKETS_PER_PARTITION = 8

# With this many fact rows, a task's hash tables and sort buffers fit in a few hundred MB.
ROWS_PER_TASK = 500_000

# Keeps a broadcast below about 200 MB, assuming narrow rows of a few ids or numbers.
MAX_BROADCAST_ROWS = 2_000_000

# A key range is split into at most about 2**KEY_RANGE_BITS subranges, few enough to broadcast.
KEY_RANGE_BITS = 20

WEIGHT_COLUMN = "weight"
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key, each mapped to its number of salt buckets.

    A value is listed under the side where it is more frequent. ``repeats_everywhere`` means that too
    many values are duplicated on both sides to list them all. ``row_count`` covers both sides.
    """

    left: Mapping[int, int] = field(default_factory=dict)
    right: Mapping[int, int] = field(default_factory=dict)
    repeats_everywhere: bool = False
    row_count: int = field(default=0, compare=False)

    @property
    def all(self) -> list[int]:
        return [*self.left, *self.right]


def find_hot_keys(
    key: str,
    left: DataFrame,
    right: DataFrame | None = None,
    row_count: int | None = None,
) -> HotKeys:
    """Find the values of ``key`` whose row or joined pair count exceeds half an average partition.

    At most two values per partition can have that many rows, so all of those are returned. The
    sample size scales with the number of partitions, not the number of rows.
    Pass the combined ``row_count`` of both sides, if known, to avoid a scan of each.
    """
    keys = left.selectExpr(key, "true as on_left")
    if right is not None:
        keys = keys.union(right.selectExpr(key, "false as on_left"))
    total_rows = keys.count() if row_count is None else row_count
    num_partitions = get_shuffle_partitions(left)
    if total_rows <= MIN_HOT_KEY_ROWS:
        return HotKeys(row_count=total_rows)
    fraction = min(SAMPLED_ROWS_PER_PARTITION * num_partitions / total_rows, 1.0)
    avg_rows = total_rows / num_partitions
    # Discount two sampled rows per key: they can occur by chance and extrapolate to millions of pairs.
    pairs_expr = (
        f"greatest(lefts - 2, 0) * greatest(rights - 2, 0) / {fraction**2}D as pairs"
    )
    max_hot_keys = 4 * num_partitions
    hot_key_stats = (
        keys.filter(f"{key} is not null")
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(
            F.expr("count_if(on_left) as lefts"),
            F.expr("count_if(not on_left) as rights"),
        )
        .selectExpr(
            key,
            "lefts >= rights on_left",
            f"(lefts + rights) / {fraction}D size",
            pairs_expr,
        )
        .filter(
            f"size > {max(avg_rows / 2, MIN_HOT_KEY_ROWS)} or pairs > {max(avg_rows / 2, MIN_HOT_KEY_PAIRS)}"
        )
        .orderBy(F.desc("size"))
        .take(max_hot_keys)
    )

    def get_bucket_count(row) -> int:
        return math.ceil(
            SALT_BUCKETS_PER_PARTITION
            * min((row.size + row.pairs) / avg_rows, num_partitions)
        )

    return HotKeys(
        left={row[key]: get_bucket_count(row) for row in hot_key_stats if row.on_left},
        right={
            row[key]: get_bucket_count(row) for row in hot_key_stats if not row.on_left
        },
        repeats_everywhere=len(hot_key_stats) == max_hot_keys,
        row_count=total_rows,
    )


def null_safe_isin(key: str, values: Collection[int]) -> Column:
    """Like ``isin`` for integers, but false for null, and built with one call to the JVM."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{key} is not null and {key} in ({literals})" if values else "false")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(
    rows: DataFrame,
    key: str,
    salted_keys: Mapping[int, int],
    replicated_keys: Mapping[int, int],
) -> DataFrame:
    """Assign each row of ``salted_keys`` to one salt bucket, and each of ``replicated_keys`` to all."""
    map_entries = ", ".join(
        f"{value:d}L, {count:d}"
        for value, count in {**salted_keys, **replicated_keys}.items()
    )
    num_buckets_expr = f"map({map_entries})[{key}]"
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # id spreads out exact duplicate rows.
    row_salt = F.pmod(
        F.hash(F.spark_partition_id(), *rows.columns), F.expr(num_buckets_expr)
    )
    salts = (
        F.when(
            null_safe_isin(key, replicated_keys),
            F.expr(f"sequence(0, {num_buckets_expr} - 1)"),
        )
        .when(null_safe_isin(key, salted_keys), F.array(row_salt))
        .otherwise(F.expr("array(0)"))
    )
    return rows.withColumn("_salts", salts).selectExpr(
        *rows.columns, f"explode(_salts) as {_SALT_COLUMN}"
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or outer join on an integer key, using a separate salted join for hot keys.

    All other rows join on the key alone, so they need no shuffle if they are bucketed by it.
    Pass ``hot`` when sampling the two sides would compute them twice. In an outer join, each hot
    key must then exist on the side it is listed under.
    """
    hot = find_hot_keys(key, left, right) if hot is None else hot
    if not hot.all:
        return left.join(right, key, how)
    is_hot = null_safe_isin(key, hot.all)
    non_hot_df = left.filter(~is_hot).join(right.filter(~is_hot), key, how)
    left = _add_salt(left.filter(is_hot), key, hot.left, hot.right).withColumn(
        "_left", F.lit(1)
    )
    right = _add_salt(right.filter(is_hot), key, hot.right, hot.left).withColumn(
        "_right", F.lit(1)
    )
    # Drop unmatched replicas: the original row has its matches in other salt buckets.
    is_unmatched_replica = (F.isnull("_right") & null_safe_isin(key, hot.right)) | (
        F.isnull("_left") & null_safe_isin(key, hot.left)
    )
    return non_hot_df.union(
        left.join(right, [key, _SALT_COLUMN], how)
        .filter(~is_unmatched_replica)
        .select(non_hot_df.columns)
    )


def _may_be_hot(key: str, hot: HotKeys) -> Column:
    return F.lit(True) if hot.repeats_everywhere else null_safe_isin(key, hot.all)


def _count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(rows.columns).agg(F.expr(f"count(*) as {name}"))


def _repartitioned_salted_join(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Salt and repartition a small, high-fan-out inner join that Spark would run in a single task."""
    num_partitions = get_shuffle_partitions(left)
    left = _add_salt(left, key, hot.left, hot.right).repartition(
        num_partitions, key, _SALT_COLUMN
    )
    right = _add_salt(right, key, hot.right, hot.left).repartition(
        num_partitions, key, _SALT_COLUMN
    )
    return left.join(right, [key, _SALT_COLUMN])


def weighted_join(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Run an inner join for aggregation, where each row represents ``weight`` identical pairs.

    A key duplicated on both sides yields quadratically many pairs. For hot keys these are counted
    rather than materialized, so select only the columns the aggregation needs on each side.
    """
    hot = find_hot_keys(key, left, right) if hot is None else hot
    if not hot.all:
        return left.join(right, key).withColumn(WEIGHT_COLUMN, F.expr("1L"))
    is_hot = _may_be_hot(key, hot)
    non_hot_df = weighted_join(
        left.filter(~is_hot), right.filter(~is_hot), key, HotKeys()
    )
    left_counts = _count_duplicates(left.filter(is_hot), "_lefts")
    right_counts = _count_duplicates(right.filter(is_hot), "_rights")
    hot_df = _repartitioned_salted_join(left_counts, right_counts, key, hot).withColumn(
        WEIGHT_COLUMN, F.expr("_lefts * _rights")
    )
    return non_hot_df.union(hot_df.select(non_hot_df.columns))


def pre_aggregated_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    uses: str,
    hot: HotKeys | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the columns of ``left`` with ``measures`` whose sums match those of a regular inner join.

    ``uses`` is the only column of ``left`` that the measures may reference. For a hot key they are
    summed once per value of that column, however many distinct rows share the value. The ``by``
    columns of ``right`` are also returned and act as additional grouping keys.
    """
    passthrough_cols = [*left.columns, *by]

    def with_measures(rows: DataFrame, exprs: Iterable[Column]) -> DataFrame:
        return rows.select(*passthrough_cols, *exprs).toDF(*passthrough_cols, *measures)

    hot = find_hot_keys(key, left, right) if hot is None else hot
    if not hot.all:
        return with_measures(left.join(right, key), measures.values())
    is_hot = _may_be_hot(key, hot)
    non_hot_df = with_measures(
        left.filter(~is_hot).join(right.filter(~is_hot), key), measures.values()
    )
    distinct_left = left.filter(is_hot).select(key, uses).distinct()
    partial_sums = (
        _repartitioned_salted_join(
            distinct_left, _count_duplicates(right.filter(is_hot), "_rights"), key, hot
        )
        .groupBy(F.col(key).alias("_key"), F.col(uses).alias("_case"), *by)
        .agg(
            *(
                F.sum(measure * F.col("_rights")).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    join_condition = F.expr(f"{key} = _key and {uses} <=> _case")
    hot_df = _count_duplicates(left.filter(is_hot), "_lefts").join(
        partial_sums, join_condition
    )
    return non_hot_df.union(
        with_measures(hot_df, (F.expr(f"{name} * _lefts") for name in measures))
    )


def split_hot_keys(
    rows: DataFrame, key: str, hot: HotKeys | None = None
) -> list[DataFrame]:
    """Split into non-hot rows, repartitioned once by ``key`` for downstream steps, and hot rows.

    The partition count scales with the row count to bound memory per task. Hot rows are not
    repartitioned, so the first aggregation can combine them on the map side.
    """
    hot = find_hot_keys(key, rows) if hot is None else hot
    is_hot = F.expr(key).isin(hot.all).eqNullSafe(True) if hot.all else F.lit(False)
    non_hot_df = rows.filter(~is_hot)
    num_partitions = math.ceil(hot.row_count / ROWS_PER_TASK)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        non_hot_df.repartition(max(num_partitions, cores), key)
        if num_partitions > 1
        else non_hot_df.repartition(key)
    )
    return [repartitioned, rows.filter(is_hot)]


def broadcast_if_small(
    rows: DataFrame, row_count: int | None = None, width: int = 1
) -> DataFrame:
    """Add a broadcast hint if the rows fit the limit, counting them unless an upper bound is given.

    Each row counts as ``width`` narrow rows. Above the limit the join shuffles, and adaptive
    query execution splits its skewed partitions.
    """
    row_count = rows.count() if row_count is None else row_count
    return F.broadcast(rows) if row_count * width <= MAX_BROADCAST_ROWS else rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_count: int,
    how: str = "left",
    width: int = 1,
) -> DataFrame:
    """Join a lookup of at most ``row_count`` uniquely keyed rows: broadcast if small, else salted.

    Each row counts as ``width`` narrow rows. Concurrent steps share the broadcast limit.
    """
    if row_count * width * get_concurrent_steps() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    # Without the hint Spark estimates from file size, so it could broadcast millions of ids.
    return skew_join(rows, lookup.hint("merge"), key, how, find_hot_keys(key, rows))


def build_key_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins rows to ``keys``, a batch that should be cheap to re-read.

    The key range is pushed down to the scan, which skips most files of a table with sequential ids.
    """
    key_count, min_key, max_key = keys.selectExpr(
        f"count({key})", f"min({key})", f"max({key})"
    ).first()

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        if not key_count:
            return rows.limit(0)
        in_range = rows.filter(f"{key} between {min_key:d}L and {max_key:d}L")
        distinct_keys = keys.select(key).distinct()
        return lookup_join(in_range, distinct_keys, key, key_count, "inner").select(
            rows.columns
        )

    return filter_by_keys


def semi_join_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return build_key_filter(keys, key)(rows)


def anti_join_keys(
    rows: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    key_count: int | None = None,
    readers: int = 1,
) -> DataFrame:
    """Anti-join a large table against ``keys`` without shuffling most of its rows.

    If there are too many keys to broadcast, the ranges covering their last column are broadcast
    instead. Only rows in those ranges are shuffled, excluding rows with hot keys.

    Each of the result's concurrent ``readers`` builds its own broadcasts, so they share the limit.
    With multiple readers, the shuffled part is materialized eagerly, once for all of them.
    """
    keys, key, range_col = keys.select(*key), list(key), key[-1]
    num_broadcasts = readers * get_concurrent_steps()
    key_count = num_broadcasts * (keys.count() if key_count is None else key_count)
    if key_count <= MAX_BROADCAST_ROWS or not isinstance(
        keys.schema[-1].dataType, IntegralType
    ):
        return rows.join(broadcast_if_small(keys, key_count), key, "left_anti").select(
            rows.columns
        )
    maybe_materialize = materialize if readers > 1 else lambda df: df
    min_key, max_key = (
        bound or 0 for bound in keys.select(F.min(range_col), F.max(range_col)).first()
    )
    range_bits = KEY_RANGE_BITS - (num_broadcasts - 1).bit_length()
    range_id = F.shiftright(
        range_col, max((max_key - min_key).bit_length() - range_bits, 0)
    )
    key_ranges = F.broadcast(
        maybe_materialize(keys.select(range_id.alias("_range")).distinct())
    )
    out_of_range, in_range = (
        rows.join(key_ranges, range_id == F.col("_range"), how)
        for how in ("anti", "semi")
    )
    is_hot = null_safe_isin(range_col, find_hot_keys(range_col, in_range).all)
    non_hot_df = in_range.filter(~is_hot).join(keys.hint("merge"), key, "left_anti")
    hot_df = in_range.filter(is_hot).join(
        F.broadcast(keys.filter(is_hot).distinct()), key, "left_anti"
    )
    return union_all([out_of_range, maybe_materialize(non_hot_df.union(hot_df))])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
