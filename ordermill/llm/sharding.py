"""Shard documents by Hilbert curve clustering on several metadata columns.

The curve preserves locality, so each contiguous segment covers a narrow range of every column.
A filter on any of those columns can therefore skip most files.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.concurrency import map_concurrently
from ordermill.llm.spread import with_prefix_sums
from ordermill.operators.joins import broadcast_if_small
from ordermill.storage.scratch import materialize

DIMENSIONS = ("lang", "source", "n_chars")
BITS = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, which has one row per dimension.

    This follows Skilling, "Programming the Hilbert curve".
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    passthrough_cols: Sequence[str] = ("doc_id",),
    bits: int = BITS,
) -> DataFrame:
    """Split rows in Hilbert order into shards of equal byte size, to within the largest row.

    Each input row, including duplicates, produces a ``row`` struct of ``passthrough_cols``, its
    ``size`` (UTF-8 bytes of text plus 1), ``text_crc32``, ``curve_index``, ``shard``, and a
    zero-based ``slot`` within the shard. Null text counts as empty, and null metadata sorts first.
    Rows within a cell are ordered by checksum and then ``doc_id``, so even a heavily skewed cell
    can be split across shards.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "expected at least one shard, and 1 to 63 bits over all dimensions"
        )
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    df = materialize(
        docs.select(
            "doc_id",
            F.struct(*(f"`{name}`" for name in passthrough_cols)).alias("row"),
            (F.length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            *(
                F.col(name).alias(axis)
                for name, axis in zip(dimensions, axes, strict=True)
            ),
        )
    )
    total_bytes = df.agg(F.sum("size")).first()[0] or 1
    boundaries = map_concurrently(
        docs.sparkSession,
        lambda axis: _compute_cell_boundaries(df, axis, total_bytes, bits),
        axes,
    )
    for axis, axis_boundaries in zip(axes, boundaries, strict=True):
        df = _quantise(df, axis, axis_boundaries, bits)
    sorted_df = with_prefix_sums(
        _with_hilbert_index(df, axes, bits),
        ["curve_index", "text_crc32", "doc_id"],
        {"bytes_before": F.col("size"), "rows_before": F.lit(1)},
    )
    doubled_midpoint = "cast(2 * bytes_before + size as decimal(20))"
    sharded_df = sorted_df.withColumn(
        "shard", F.expr(f"int({doubled_midpoint} * {n_shards:d} div {2 * total_bytes})")
    )
    offsets_df = sharded_df.groupBy("shard").agg(F.min("rows_before").alias("first"))
    return sharded_df.join(
        broadcast_if_small(offsets_df, n_shards), "shard"
    ).selectExpr(
        "row",
        "size",
        "text_crc32",
        "curve_index",
        "shard",
        "rows_before - first as slot",
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, dimensions: Sequence[str] = DIMENSIONS
) -> None:
    """Write all columns as Parquet in Hilbert order, to new ``<path>/shard=<number>`` partitions.

    Large shards are written by multiple tasks. Any existing ``shard`` column is replaced.
    """
    passthrough_cols = [name for name in docs.columns if name != "shard"]
    sharded_df = assign_shards(docs, n_shards, dimensions, passthrough_cols)
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot").select(
        "shard", "row.*"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_cell_boundaries(
    df: DataFrame, axis: str, total_bytes: int, bits: int
) -> list:
    """Return lower bounds for cells of equal byte size, with None for cells past the last value.

    Each value is assigned by the midpoint of its byte range, so low-cardinality columns are still
    distributed across the axis.
    """
    sizes_df = df.groupBy(axis).agg(F.sum("size").alias("size"))
    cumulative_df = with_prefix_sums(sizes_df, [axis], {"before": F.col("size")})
    cell = F.expr(f"int((before + size / 2) / {total_bytes} * {1 << bits})")
    min_by_cell = dict(
        cumulative_df.filter(F.isnotnull(axis)).groupBy(cell).agg(F.min(axis)).collect()
    )
    boundaries = [None]
    for cell in reversed(range(1 << bits)):
        boundaries.append(min_by_cell.get(cell, boundaries[-1]))
    return boundaries[:0:-1]


def _quantise(df: DataFrame, axis: str, boundaries: list, bits: int) -> DataFrame:
    """Replace each ``axis`` value with the last cell starting at or below it, by binary search."""
    boundary_array = F.lit(boundaries).cast(
        f"array<{df.schema[axis].dataType.simpleString()}>"
    )
    df = df.withColumn("cell", F.lit(0))
    for bit in reversed(range(bits)):
        candidate = F.col("cell") + (1 << bit)
        cell = F.when(
            F.get(boundary_array, candidate) <= F.col(axis), candidate
        ).otherwise(F.col("cell"))
        df = df.withColumn("cell", cell)
    return df.withColumn(axis, F.col("cell")).drop("cell")


def _with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    def add_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.stack([batch[axis].to_numpy() for axis in axes])
            yield batch.drop_columns(axes).append_column(
                "curve_index", hilbert_index(cells, bits)
            )

    return df.mapInArrow(
        add_index, df.drop(*axes).selectExpr("*", "0L as curve_index").schema
    )
