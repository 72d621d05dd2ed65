"""Empirical Bayes smoothing of each product's share of late shipments.

Products with fewer shipments are shrunk more strongly towards the overall share. The prior is a
beta distribution centred on that share, with its strength fitted by maximum likelihood.
"""

from math import lgamma

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.storage.scratch import collect_small, materialize

WEAKEST, STRONGEST = 1.0, 10_000.0

# A two-pass, coarse-to-fine grid search with this many points resolves the strength to 1.2%.
GRID_POINTS = 41
GRID_PASSES = 2


def smooth_late_shares(lateness: DataFrame) -> DataFrame:
    """Add the fitted prior and ``smoothed_share`` to the shipment counts of each product."""
    lateness = materialize(lateness)
    (overall_share,) = lateness.selectExpr(
        "sum(late_shipments) / sum(tt_shipments)"
    ).first()
    strength = (
        STRONGEST
        if overall_share in (None, 0, 1)
        else _fit_prior_strength(lateness, overall_share)
    )
    smoothed_sql = "(late_shipments + prior_strength * overall_share) / (tt_shipments + prior_strength)"
    return lateness.withColumns(
        {
            "overall_share": F.lit(overall_share).cast("double"),
            "prior_strength": F.lit(strength),
        }
    ).withColumn("smoothed_share", F.expr(smoothed_sql))


def _fit_prior_strength(lateness: DataFrame, prior_mean: float) -> float:
    outcome_counts = lateness.groupBy("tt_shipments", "late_shipments").agg(
        F.expr("count(*) as products")
    )
    low, high = WEAKEST, STRONGEST
    for _ in range(GRID_PASSES):
        grid = np.geomspace(low, high, GRID_POINTS).tolist()
        log_likelihoods = _log_likelihoods(outcome_counts, prior_mean, grid)
        best_index = max(
            range(GRID_POINTS), key=lambda index: log_likelihoods[grid[index]]
        )
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, GRID_POINTS - 1)]
    return grid[best_index]


def _log_likelihoods(
    outcome_counts: DataFrame, prior_mean: float, grid: list[float]
) -> dict[float, float]:
    """Compute the beta-binomial log-likelihood of each strength, up to a constant, in one pass."""
    strengths_sql = ", ".join(f"{strength!r}D" for strength in grid)
    posterior_log_beta = (
        f"{_log_gamma('late')} + {_log_gamma('early')} - {_log_gamma('total')}"
    )
    sums = (
        outcome_counts.selectExpr("*", f"explode(array({strengths_sql})) as strength")
        .selectExpr(
            "strength",
            "products",
            f"late_shipments + strength * {prior_mean!r}D as late",
            f"tt_shipments - late_shipments + strength * {1 - prior_mean!r}D as early",
            "tt_shipments + strength as total",
        )
        .groupBy("strength")
        .agg(
            F.expr("sum(products) as products"),
            F.expr(f"sum(products * ({posterior_log_beta})) as sum"),
        )
    )

    def log_beta(strength: float) -> float:
        return (
            lgamma(strength * prior_mean)
            + lgamma(strength * (1 - prior_mean))
            - lgamma(strength)
        )

    return {
        row["strength"]: row["sum"] - row["products"] * log_beta(row["strength"])
        for row in collect_small(sums)
    }


def _log_gamma(x: str) -> str:
    """Build SQL for log-gamma using Stirling's series, evaluated at x + 6 for ten-digit accuracy."""
    z = f"({x} + 6)"
    rising_factorial = " * ".join(f"({x} + {offset})" for offset in range(6))
    series = f"(1D / 12 - (1D / 360 - 1 / (1260 * {z} * {z})) / ({z} * {z})) / {z}"
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
