"""Daily time series. Window functions run over one row per day, regardless of fact table size."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import WEIGHT_COLUMN


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date, output_col: str = "day"
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.expr("int(id)")).alias(output_col)
    )


def count_open_intervals(
    df: DataFrame,
    intervals: Mapping[str, tuple[Column, Column]],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the weighted count of open intervals for each ``day`` and named interval type.

    Intervals include their start day and exclude their end day. A null start means empty, and a null
    end means open-ended. Each row adds its weight at the start and subtracts it at the end, so the
    work per row doesn't grow with the length of the date range.
    """
    weight, deltas = F.col(WEIGHT_COLUMN), []
    for name, (start, end) in intervals.items():
        is_non_empty = start.isNotNull() & (end.isNull() | (end > start))
        for day, delta in ((start, weight), (end, -weight)):
            fields = {
                "kind": F.lit(name),
                "day": F.when(is_non_empty, day),
                "step": delta,
            }
            deltas.append(
                F.struct(*(value.alias(field) for field, value in fields.items()))
            )
    daily_deltas = (
        df.select(F.inline(F.array(*deltas)))
        .filter(F.col("day") <= F.lit(end_date))
        .groupBy(F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(
            *(
                F.expr(f"sum(if(kind = '{name}', step, 0)) as {name}")
                for name in intervals
            )
        )
    )
    running_window = Window.orderBy("day")
    running_totals = (
        F.sum(F.coalesce(name, F.lit(0))).over(running_window).alias(name)
        for name in intervals
    )
    days = generate_date_range(df.sparkSession, start_date, end_date)
    return days.join(daily_deltas, "day", "left").select("day", *running_totals)
