"""Incremental updates to the shipment report's counts from drops of order and shipment changes.

Orders and shipments are projected onto a common schema, ``ENTRY_SCHEMA``, so that one table can
hold the state of both and each drop can be committed atomically.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, weighted_join
from ordermill.operators.merge import latest_per_key
from ordermill.schemas import BIGINT, BOOLEAN, DATE, struct_of
from ordermill.settings import BusinessRules

# ``day`` is the order or dispatch date. ``counts`` flags dated orders and undelivered shipments.
ENTRY_SCHEMA = struct_of(
    is_order=BOOLEAN,
    id=BIGINT,
    order_id=BIGINT,
    day=DATE,
    counts=BOOLEAN,
    change_id=BIGINT,
)
ENTRY_KEY = ["is_order", "id"]


def to_timeline_entries(
    orders: DataFrame, shipments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert fact or change feed rows to timeline entries, passing through ``extra_columns``."""
    order_entries = orders.selectExpr(
        "true as is_order",
        "order_id as id",
        "order_id",
        "date(order_date) as day",
        "order_date is not null as counts",
        *extra_columns,
    )
    shipment_entries = shipments.selectExpr(
        "false",
        "shipment_id",
        "order_id",
        "date(shipment_date)",
        "delivery_date is null",
        *extra_columns,
    )
    return order_entries.union(shipment_entries)


def build_timeline(
    state: DataFrame, changes: DataFrame, change_count: int
) -> DataFrame:
    """Return every entry version that takes effect, valid from ``since`` to ``until``.

    For changes, ``since`` is the day they became known. It is null for entries in ``state``, and
    ``until`` is null for versions that are never superseded. The window functions process one row
    per key and day.
    """
    state = state.withColumn("since", F.expr("date(null)"))
    key_window = Window.partitionBy(ENTRY_KEY).orderBy("since")
    timeline = (
        latest_per_key(
            changes.select(state.columns), [*ENTRY_KEY, "since"], ["change_id"]
        )
        .union(state.filter("change_id is not null"))
        .withColumn("newest", F.max("change_id").over(key_window))
        .withColumn("newest_before", F.lag("newest").over(key_window))
        .filter("not newest <=> newest_before")
        .select(*state.columns, F.lead("since").over(key_window).alias("until"))
    )
    for entity_filter in ("is_order", "not is_order"):
        first_changes = (
            changes.filter(entity_filter)
            .groupBy("id")
            .agg(F.expr("min(since) as until"))
        )
        initial_versions = state.filter(f"{entity_filter} and change_id is null")
        timeline = timeline.unionByName(
            lookup_join(initial_versions, first_changes, "id", change_count)
        )
    return timeline


def compute_daily_count_deltas(timeline: DataFrame, rules: BusinessRules) -> DataFrame:
    """Compute the change (``step``) in the number of order-shipment pairs on each ``day``.

    ``timeline`` is the output of ``build_timeline``. Late pairs have a null ``due``. Undispatched
    pairs are grouped by ``due``, the day on which the report would count them as undelivered.
    """
    eligible_entries = timeline.filter("counts")
    pairs = weighted_join(
        eligible_entries.filter("is_order").selectExpr(
            "order_id",
            "day as order_day",
            "since as order_since",
            "until as order_until",
        ),
        eligible_entries.filter("not is_order").select(
            "order_id", "day", "since", "until"
        ),
        "order_id",
    )
    return (
        pairs.filter(
            f"day is null or datediff(day, order_day) >= {rules.late_after_days:d}"
        )
        .selectExpr(
            f"if(day is null, order_day + {rules.undelivered_after_days:d}, null) as due",
            "greatest(since, order_since) as since",
            "least(until, order_until) as until",
            "weight",
        )
        .filter("coalesce(since < until, true)")
        .selectExpr("due", "stack(2, since, weight, until, -weight) as (day, step)")
        .filter("day is not null")
        .groupBy("day", "due")
        .agg(F.expr("sum(step) as step"))
    )
