"""Additive model of dispatch delay: global mean + product effect + order day effect.

Each effect is the mean residual of the other terms, shrunk towards zero. Given the day effects,
the product effects take a single aggregation. Only the day effects are therefore solved for, using
the conjugate gradient method, and per-product data is never collected to the driver.
"""

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.days import SHIPMENT_DAY
from ordermill.plans.calendar import join_on_calendar_date
from ordermill.plans.pairs import filter_dated_orders, aggregate_pair_amounts
from ordermill.schemas import BIGINT, DATE, DOUBLE, struct_of
from ordermill.storage.scratch import (
    cached,
    collect_small,
    create_local_df,
    materialize,
)

# Negative delays and delays above this limit are treated as data entry errors.
MAX_DELAY_DAYS = 60
# Regularisation strength: the number of zero-valued pseudo-observations added to each effect.
SHRINKAGE = 10
TOLERANCE_DAYS = 2e-4
MAX_PASSES = 1_000

_DAY_EFFECTS_SCHEMA = struct_of(calendar_dt=DATE, observations=BIGINT, effect=DOUBLE)


def fit(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Estimate the ``effect``, in days, of each ``member`` of the ``product`` and ``day`` factors."""
    with cached(_aggregate_by_product_day(orders, shipments)) as product_days:
        totals = _sum_by_day(
            product_days,
            observations=F.col("observations"),
            delays=F.col("delays"),
            absorbed_delays=_absorbed_by_product("delays"),
            absorbed_ones=_absorbed_by_product("observations"),
        )
        days = totals["order_day"]
        counts = totals["observations"]
        mean = float(totals["delays"].sum() / max(counts.sum(), 1))

        def to_day_effects_df(effects: np.ndarray) -> DataFrame:
            return _build_day_effects_df(product_days, days, counts, effects)

        def with_day_effect(effects: np.ndarray) -> DataFrame:
            return join_on_calendar_date(
                product_days,
                to_day_effects_df(effects).drop("observations"),
                "order_day",
                "inner",
            )

        def matvec(effects: np.ndarray) -> np.ndarray:
            absorbed = _absorbed_by_product("observations * effect")
            daily_sums = _sum_by_day(with_day_effect(effects), absorbed=absorbed)
            return (counts + SHRINKAGE) * effects - daily_sums["absorbed"]

        rhs = (
            totals["delays"]
            - totals["absorbed_delays"]
            - mean * (counts - totals["absorbed_ones"])
        )
        effects = _solve_linear_system(matvec, rhs, counts + SHRINKAGE)
        residual_sum = F.sum(
            F.col("delays") - F.col("observations") * (F.col("effect") + mean)
        )
        product_effects = (
            with_day_effect(effects)
            .groupBy("product_id")
            .agg(
                F.sum("observations"),
                residual_sum / (F.sum("observations") + SHRINKAGE),
            )
        )
        return materialize(
            _format_effects(product_effects, "product", mean).union(
                _format_effects(to_day_effects_df(effects), "day", mean)
            )
        )


def _aggregate_by_product_day(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate delays by product and order day, then partition and sort by product.

    Skew is bounded because each product has at most one row per day.
    """
    dispatched = shipments.filter("shipment_date is not null")
    delay = F.datediff("shipment_day", "order_day")
    valid_flag = F.when(delay.between(0, MAX_DELAY_DAYS), 1)
    measures = {"pairs": valid_flag, "days": valid_flag * delay}
    return (
        aggregate_pair_amounts(
            filter_dated_orders(orders), dispatched, SHIPMENT_DAY, measures
        )
        .filter("pairs is not null")
        .groupBy("product_id", "order_day")
        .agg(F.expr("sum(pairs) as observations"), F.expr("sum(days) as delays"))
        .repartition("product_id")
        .sortWithinPartitions("product_id")
    )


def _absorbed_by_product(measure_sql: str) -> Column:
    """Return the part of a product-day measure that the product effect would absorb."""
    product_window = Window.partitionBy("product_id")
    effect = F.sum(F.expr(measure_sql)).over(product_window) / (
        F.sum("observations").over(product_window) + SHRINKAGE
    )
    return F.col("observations") * effect


def _sum_by_day(product_days: DataFrame, **measures: Column) -> dict[str, np.ndarray]:
    """Sum each measure by day and collect one array per column, sorted by ``order_day``."""
    daily_sums = (
        product_days.select(
            "order_day", *(measure.alias(name) for name, measure in measures.items())
        )
        .groupBy("order_day")
        .agg(*(F.expr(f"sum({name}) as {name}") for name in measures))
    )
    rows = sorted(collect_small(daily_sums), key=lambda row: row["order_day"])
    return {name: np.array([row[name] for row in rows]) for name in daily_sums.columns}


def _build_day_effects_df(
    product_days: DataFrame,
    days: Sequence[date],
    counts: np.ndarray,
    effects: np.ndarray,
) -> DataFrame:
    rows = zip(days, counts.tolist(), effects.tolist())
    records = [dict(zip(_DAY_EFFECTS_SCHEMA.names, row)) for row in rows]
    return create_local_df(product_days.sparkSession, records, _DAY_EFFECTS_SCHEMA)


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients with a diagonal preconditioner.

    Stops when every component of the preconditioned residual is within ``TOLERANCE_DAYS``.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = scaled_residual = residual / preconditioner
    for _ in range(MAX_PASSES):
        if np.abs(scaled_residual).max(initial=0) <= TOLERANCE_DAYS:
            return solution
        mapped_direction = matvec(direction)
        squared_norm = residual @ scaled_residual
        step = squared_norm / (direction @ mapped_direction)
        solution = solution + step * direction
        residual = residual - step * mapped_direction
        scaled_residual = residual / preconditioner
        direction = (
            scaled_residual + (residual @ scaled_residual) / squared_norm * direction
        )
    raise ArithmeticError(
        f"the delay effects haven't settled after {MAX_PASSES} passes"
    )


def _format_effects(effects: DataFrame, factor: str, mean: float) -> DataFrame:
    return effects.toDF("member", "observations", "effect").select(
        F.lit(factor).alias("factor"),
        F.col("member").cast("string"),
        "observations",
        F.lit(mean).alias("mean_delay"),
        "effect",
    )
