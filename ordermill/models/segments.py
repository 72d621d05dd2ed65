"""k-means over the products, with a result that doesn't depend on how they are partitioned.

MLlib's k-means seeds itself from a sample of each partition, so its groups change with the size of
the cluster, and some can end up empty. Here the seeds come from a coarse histogram of all products.
They are close enough that one or two exact passes over the products finish the job.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.storage.scratch import collect_small, materialize

FEATURES = ("mean_review", "late_share", "log_shipments")
_SCALED_FEATURES = [f"scaled_{feature}" for feature in FEATURES]

# The histogram has cells of a quarter standard deviation out to four, so at most 33^3 of them.
CELLS_PER_STDDEV = 4
MAX_CELL_INDEX = 16
INIT_TRIALS = 8
INIT_STEPS = 30

# The passes stop when one lowers the sum of squared distances by less than this share.
MIN_GAIN = 0.002
MAX_PASSES = 500


def segment_products(ratings: DataFrame, lateness: DataFrame, count: int) -> DataFrame:
    """The features and the ``segment`` of each product that has both a rating and a shipment."""
    products = materialize(
        ratings.join(lateness, "product_id").selectExpr(
            "product_id",
            "points / votes as mean_review",
            "late_shipments / tt_shipments as late_share",
            "ln(tt_shipments) as log_shipments",
        )
    )
    points = _standardise_features(products)
    centres = _refine_centres(points, _init_centres(points, count), count)
    return _assign_nearest_centre(points, centres).select(*products.columns, "segment")


def _standardise_features(products: DataFrame) -> DataFrame:
    moments = products.selectExpr(
        *(
            f"array(avg({f}), if(min({f}) < max({f}), stddev_pop({f}), null))"
            for f in FEATURES
        )
    ).first()
    return products.withColumns(
        {
            scaled: (F.col(feature) - mean) / deviation if deviation else F.lit(0.0)
            for scaled, feature, (mean, deviation) in zip(
                _SCALED_FEATURES, FEATURES, moments
            )
        }
    )


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the number of the nearest centre as ``segment``, and the squared ``distance`` to it."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_FEATURES, centre)
        )
        for centre in centres.tolist()
    )
    return points.withColumn("distances", F.expr(f"array({distances})")).selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances))) - 1 as segment",
        "array_min(distances) as distance",
    )


def _mean_and_size() -> list:
    mean = ", ".join(f"avg({name})" for name in _SCALED_FEATURES)
    return [F.expr(f"array({mean}) as mean"), F.expr("count(*) as size")]


def _init_centres(points: DataFrame, count: int) -> np.ndarray:
    """The best of several clusterings of the histogram's cells; fewer if there are fewer cells."""
    cell = ", ".join(
        f"least(greatest(round({x} * {CELLS_PER_STDDEV}), -{MAX_CELL_INDEX}), {MAX_CELL_INDEX})"
        for x in _SCALED_FEATURES
    )
    histogram = points.groupBy(F.expr(f"array({cell}) as cell")).agg(*_mean_and_size())
    cells = sorted(collect_small(histogram), key=lambda row: row["cell"])
    if not cells:
        return np.zeros((1, len(FEATURES)))
    means, sizes = (np.array([row[name] for row in cells]) for name in ("mean", "size"))
    random = np.random.default_rng(0)
    picks = min(count, len(cells))
    starts = [
        random.choice(means, picks, replace=False, p=sizes / sizes.sum())
        for _ in range(INIT_TRIALS)
    ]
    trials = [_cluster_cells(means, sizes, start) for start in starts]
    return min(trials, key=lambda trial: round(trial[0], 9))[1]


def _cluster_cells(means: np.ndarray, sizes: np.ndarray, centres: np.ndarray):
    """Move the centres to a local optimum. Returns the mean squared distance, and the centres."""
    for _ in range(INIT_STEPS):
        distances = np.square(means[:, None] - centres).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for number in np.unique(nearest):
            members = nearest == number
            centres[number] = np.average(means[members], axis=0, weights=sizes[members])
    return np.average(distances.min(axis=1), weights=sizes), centres


def _refine_centres(points: DataFrame, centres: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's passes. While a segment is unused, the worst-placed product starts a new one."""
    farthest = F.expr(
        f"max(struct(distance, array({', '.join(_SCALED_FEATURES)}) as point)) as farthest"
    )
    is_mixed = F.expr(
        " or ".join(f"min({x}) < max({x})" for x in _SCALED_FEATURES)
    ).alias("is_mixed")
    earlier_centres, earlier_cost = centres, np.inf
    for _ in range(MAX_PASSES):
        by_segment = _assign_nearest_centre(points, centres).groupBy("segment")
        found = collect_small(
            by_segment.agg(
                *_mean_and_size(), F.expr("sum(distance) as cost"), farthest, is_mixed
            )
        )
        means = [row["mean"] for row in found]
        cost = sum(row["cost"] for row in found)
        strays = [row["farthest"] for row in found if row["is_mixed"]]
        if not strays:
            return centres
        if cost >= (1 - MIN_GAIN) * earlier_cost:
            return earlier_centres
        if len(found) < count:
            means, cost = [*means, max(strays).point], np.inf
        earlier_centres = centres
        earlier_cost = cost
        centres = np.array(sorted(means))
    raise ArithmeticError(f"the segments haven't settled after {MAX_PASSES} passes")
