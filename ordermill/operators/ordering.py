"""Row numbering and lag/lead for groups that are too large for one task.

Each group is split into ordered blocks that are processed independently. A summary with one row per
block propagates row counts and boundary values across blocks.
"""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import (
    SALT_BUCKETS_PER_PARTITION,
    broadcast_if_small,
    get_shuffle_partitions,
)
from ordermill.storage.scratch import materialize

MAX_BLOCKS = 10_000


def with_sequential_ids(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int
) -> DataFrame:
    """Assign consecutive ids from ``start``, sorted by ``order_cols``, which must have no ties."""
    return with_row_index(
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols),
        output_col,
        start,
    )


def with_row_index(df: DataFrame, output_col: str, start: int) -> DataFrame:
    """Materialize the rows and number them from ``start`` in their current partition and row order."""
    position_exprs = (
        "spark_partition_id() as _block",
        "monotonically_increasing_id() as _place",
    )
    materialized = materialize(df.selectExpr("*", *position_exprs))
    block_stats = materialized.groupBy("_block").agg(
        F.expr("count(*) as size"), F.expr("min(_place) as first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_block")) - F.col("size")
    offsets = block_stats.select(
        "_block", (preceding_count - F.col("first")).alias("_shift")
    )
    joined = materialized.join(
        broadcast_if_small(offsets, get_shuffle_partitions(df)), "_block"
    )
    return joined.selectExpr(
        f"_place + _shift + {start:d}L as {output_col}", *df.columns
    )


def with_range_blocks(
    df: DataFrame, is_hot: Column, order_col: str, output_col: str
) -> DataFrame:
    """Add a block id that increases with ``order_col`` and splits hot rows into similar-sized blocks.

    The id is null for all other rows, so their keys are not split.
    """
    num_blocks = min(
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df), MAX_BLOCKS
    )
    discretizer = QuantileDiscretizer(
        numBuckets=num_blocks,
        relativeError=0.1 / num_blocks,
        inputCol=order_col,
        outputCol=output_col,
    )
    binned = discretizer.fit(df.filter(is_hot)).transform(df)
    return binned.withColumn(output_col, F.when(is_hot, F.col(output_col).cast("int")))


def with_lag_and_lead(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    block_col: str | None = None,
) -> DataFrame:
    """Add the row number (``position``), lag (``previous``) and lead (``following``) per key.

    Values must not be null. With ``block_col``, each window partition holds only one block of a key.
    """
    partition_cols = [key] if block_col is None else [key, block_col]
    row_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    windowed = df.withColumns(
        {
            "position": F.row_number().over(row_window).cast("bigint"),
            "previous": F.lag(value_col).over(row_window),
            "following": F.lead(value_col).over(row_window),
        }
    )
    if block_col is None:
        return windowed
    ordered_value = F.struct(order_col, F.col(value_col).alias("value"))
    block_window = Window.partitionBy(key).orderBy(block_col)
    block_boundaries = (
        df.filter(F.isnotnull(block_col))
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("size"),
            F.min(ordered_value).alias("head"),
            F.max(ordered_value).alias("tail"),
        )
        .select(
            *partition_cols,
            (F.sum("size").over(block_window) - F.col("size")).alias("_before"),
            F.lag("tail.value").over(block_window).alias("_previous"),
            F.lead("head.value").over(block_window).alias("_following"),
        )
    )
    joined = windowed.join(block_boundaries, partition_cols, "left").withColumns(
        {
            "position": F.expr("position + coalesce(_before, 0)"),
            "previous": F.coalesce("previous", "_previous"),
            "following": F.coalesce("following", "_following"),
        }
    )
    return joined.drop("_before", "_previous", "_following")
