"""Sketches against exact answers, fits against their equations, predictions against baselines."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from ordermill.jobs import estimates
from tests.support import made_up
from tests.support.compare import assert_same_rows, connect
from tests.support.tables import calendar_day, order, shipment, write_tables

PAIRS_SQL = """
SELECT shipment_id, order_id, product_id,
       order_date::DATE AS order_day, shipment_date::DATE AS shipment_day,
       (shipment_day - order_day)::DOUBLE AS dispatch,
       (delivery_date::DATE - order_day)::DOUBLE AS delivery,
       (delivery_date::DATE - shipment_day)::DOUBLE AS transit,
       coalesce(delivery_date IS NULL AND dispatch >= 6, false) AS is_late
FROM fact_shipment_deliveries JOIN fact_orders USING (order_id)"""
ID_COLUMNS = ["shipment_id", "order_id", "product_id"]
SPLIT = datetime(2022, 1, 1)


@pytest.fixture(params=["medium_shop", "awkward_shop", "skewed_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(folder: str, sql: str) -> pd.DataFrame:
    return connect(folder).execute(sql).df()


def to_tuples(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return list(zip(*(frame[column].tolist() for column in columns)))


def roc_auc(scores: pd.Series, outcomes: pd.Series) -> float:
    hits = outcomes.sum()
    return (scores.rank()[outcomes].sum() - hits * (hits + 1) / 2) / (
        hits * (~outcomes).sum()
    )


def test_frequent_products_are_found_with_close_counts(spark, source):
    heavy = {1: 30_000, 2: 1_000, 3: 499}
    singles = 100_000 - sum(heavy.values())
    products = [
        *(p for p, count in heavy.items() for _ in range(count)),
        *range(10, 10 + singles),
    ]
    write_tables(source, fact_reviews=[(product, 5) for product in products])
    found = estimates.approx_most_reviewed_products(spark, source).collect()
    assert [(row.product_id, row.total_reviews) for row in found] == [
        (1, 100_000),
        (2, 100_000),
    ]
    assert all(abs(row.approx_reviews - heavy[row.product_id]) <= 250 for row in found)


def test_distinct_customers_are_within_five_percent(spark, shop):
    sql = """
    SELECT period, count(*) AS orders, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (day_of_the_week_num <= 5 AND NOT working_day)
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), year(order_date)::TEXT, 'all']) period
          FROM fact_orders WHERE order_date IS NOT NULL)
    LEFT JOIN dim_dates ON calendar_dt = order_date::DATE GROUP BY period"""
    truth = {
        period: figures for period, *figures in connect(shop).execute(sql).fetchall()
    }
    found = estimates.approx_distinct_customers(spark, shop).collect()
    assert sorted(row.period for row in found) == sorted(truth)
    for _, period, orders, *customers in found:
        assert orders == truth[period][0]
        assert customers == pytest.approx(truth[period][1:], rel=0.05, abs=2)


def test_lead_time_quantiles_equal_those_of_the_sorted_values(spark, shop):
    days = (
        run_reference_sql(shop, PAIRS_SQL)
        .melt("product_id", ["dispatch", "delivery"])
        .dropna()
    )
    expected = []
    for (product, stage), values in days.groupby(["product_id", "variable"])["value"]:
        quantiles = np.quantile(values, [0.5, 0.9, 0.99], method="inverted_cdf")
        expected.append((int(product), stage, len(values), *map(int, quantiles)))
    assert_same_rows(
        estimates.approx_lead_time_quantiles(spark, shop).collect(), expected
    )


def test_each_delay_effect_is_the_shrunk_mean_of_what_the_others_leave(spark, shop):
    seen = run_reference_sql(shop, PAIRS_SQL).query("0 <= dispatch <= 60")
    members = {
        "product": seen.product_id.astype(str),
        "day": seen.order_day.dt.strftime("%F"),
    }
    fitted = estimates.dispatch_delay_effects(spark, shop).toPandas()
    assert fitted.mean_delay.unique().tolist() == pytest.approx([seen.dispatch.mean()])
    by_factor = {
        factor: rows.set_index("member") for factor, rows in fitted.groupby("factor")
    }
    for factor, other in [("product", "day"), ("day", "product")]:
        rest = (
            seen.dispatch
            - seen.dispatch.mean()
            - members[other].map(by_factor[other].effect)
        )
        own = rest.groupby(members[factor])
        assert by_factor[factor].observations.to_dict() == own.size().to_dict()
        expected = (own.sum() / (own.size() + 10)).to_dict()
        assert by_factor[factor].effect.to_dict() == pytest.approx(expected, abs=0.001)


def test_the_prior_strength_is_as_likely_as_the_best_of_a_fine_grid(spark, shop):
    counts = (
        run_reference_sql(shop, PAIRS_SQL)
        .groupby("product_id")
        .is_late.agg(["size", "sum"])
        .reset_index()
    )
    products = to_tuples(counts, ["product_id", "size", "sum"])
    share = float(counts["sum"].sum() / counts["size"].sum())

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def likelihood(strength: float) -> float:
        a, b = strength * share, strength * (1 - share)
        return sum(
            log_beta(a + late, b + n - late) - log_beta(a, b) for _, n, late in products
        )

    found = estimates.smoothed_late_shares(spark, shop).collect()
    m = found[0].prior_strength
    best = max(np.geomspace(1, 10_000, 1_500), key=likelihood)
    assert (
        m == pytest.approx(best, rel=0.02) or likelihood(m) >= likelihood(best) - 0.01
    )
    expected = [
        (p, n, late, share, m, (late + m * share) / (n + m)) for p, n, late in products
    ]
    assert_same_rows(found, expected)


def test_every_newer_pair_gets_a_risk_and_a_transit_time(spark, shop):
    pairs = run_reference_sql(shop, PAIRS_SQL)
    risks = estimates.late_shipment_risk(spark, shop).toPandas()
    ordered = pairs[pairs.order_day >= SPLIT]
    assert_same_rows(
        to_tuples(risks, [*ID_COLUMNS, "is_late"]),
        to_tuples(ordered, [*ID_COLUMNS, "is_late"]),
    )
    assert risks.risk.between(0, 1).all()
    times = estimates.transit_time_estimate(spark, shop).toPandas()
    shipped = pairs[pairs.shipment_day >= SPLIT]
    shipped = shipped.assign(days=shipped.transit.where(shipped.transit.between(0, 60)))
    assert_same_rows(
        to_tuples(times, [*ID_COLUMNS, "actual_days"]),
        to_tuples(shipped, [*ID_COLUMNS, "days"]),
    )
    assert times.predicted_days.between(0, 60).all()


def test_risk_ranks_held_out_shipments_better_than_the_late_share(spark, medium_shop):
    past = run_reference_sql(medium_shop, PAIRS_SQL).query("order_day < @SPLIT")
    scored = estimates.late_shipment_risk(spark, medium_shop).toPandas()
    shares = scored.product_id.map(past.groupby("product_id").is_late.mean())
    baseline = roc_auc(shares.fillna(past.is_late.mean()), scored.is_late)
    assert roc_auc(scored.risk, scored.is_late) > baseline


def test_transit_times_of_held_out_parcels_beat_the_product_mean(spark, medium_shop):
    past = run_reference_sql(medium_shop, PAIRS_SQL).query(
        "shipment_day < @SPLIT and 0 <= transit <= 60"
    )
    scored = estimates.transit_time_estimate(spark, medium_shop).dropna().toPandas()
    means = scored.product_id.map(past.groupby("product_id").transit.mean())
    baseline = ((means.fillna(past.transit.mean()) - scored.actual_days) ** 2).mean()
    assert ((scored.predicted_days - scored.actual_days) ** 2).mean() < baseline


def test_lead_times_of_an_order_that_is_hot_in_both_facts_are_exact(spark, source):
    days = [f"{SPLIT + timedelta(offset):%F}" for offset in range(100)]
    write_tables(
        source,
        fact_orders=[order(1, days[0]), order(1, days[10], 2), order(1, days[20], 2)]
        * 1_000,
        fact_shipment_deliveries=[shipment(1, 1, day) for day in days] * 30,
    )
    usual = {"fact_orders": [order(2, days[5], 3)]}
    write_tables(
        source, **usual, fact_shipment_deliveries=[shipment(2, 2, days[4], days[9])]
    )
    assert sorted(estimates.approx_lead_time_quantiles(spark, source).collect()) == [
        (1, "dispatch", 3_000_000, 49, 89, 98),
        (2, "dispatch", 6_000_000, 34, 74, 87),
        (3, "delivery", 1, 4, 4, 4),
        (3, "dispatch", 1, -1, -1, -1),
    ]


def test_the_forecast_of_held_out_days_beats_the_weekday_mean(spark, medium_shop):
    sql = """
    SELECT calendar_dt, isodow(calendar_dt) AS weekday, count(order_id) AS orders
    FROM dim_dates LEFT JOIN fact_orders ON calendar_dt = order_date::DATE
    WHERE calendar_dt <= '2022-06-30' GROUP BY ALL ORDER BY ALL"""
    days = run_reference_sql(medium_shop, sql)
    past = days[days.calendar_dt < SPLIT]
    coming = days[days.calendar_dt >= SPLIT]
    found = (
        estimates.daily_order_forecast(spark, medium_shop)
        .orderBy("calendar_dt")
        .toPandas()
    )
    assert found.actual_orders.tolist() == coming.orders.tolist()
    baseline = (
        coming.weekday.map(past.groupby("weekday").orders.mean()) - coming.orders
    ).abs()
    assert (found.predicted_orders - found.actual_orders).abs().mean() < baseline.mean()


@pytest.mark.parametrize(
    "job, table, outcome",
    [
        (estimates.late_shipment_risk, "fact_shipment_deliveries", "is_late"),
        (estimates.transit_time_estimate, "fact_shipment_deliveries", "actual_days"),
        (estimates.daily_order_forecast, "fact_orders", "actual_orders"),
    ],
)
def test_predictions_ignore_what_happened_later(
    spark, awkward_shop, source, job, table, outcome
):
    tables = made_up.tables(rows=400)
    learnt = {
        order_id
        for order_id, _, day, *_ in tables["fact_orders"]
        if day and day < SPLIT
    }

    def delivered(shipment_id, order_id, shipped, arrived) -> tuple:
        is_scored = order_id not in learnt and shipped and shipped >= SPLIT
        return (
            shipment_id,
            order_id,
            shipped,
            shipped + timedelta(9) if is_scored else arrived,
        )

    altered = {
        "fact_orders": tables["fact_orders"] + [order(1, "2022-02-01")] * 500,
        "fact_shipment_deliveries": [
            delivered(*r) for r in tables["fact_shipment_deliveries"]
        ],
    }
    before = job(spark, awkward_shop)
    after = job(spark, write_tables(source, **tables | {table: altered[table]}))
    assert not after.select(outcome).exceptAll(before.select(outcome)).isEmpty()
    assert_same_rows(after.drop(outcome).collect(), before.drop(outcome).collect())


def test_predictions_exist_without_anything_to_learn_from(spark, source):
    write_tables(
        source,
        fact_orders=[order(1, "2022-02-01")],
        fact_shipment_deliveries=[shipment(1, 1, "2022-02-09")],
        dim_dates=[calendar_day("2022-02-01")],
    )
    assert 0 <= estimates.late_shipment_risk(spark, source).first().risk <= 1
    assert (
        0 <= estimates.transit_time_estimate(spark, source).first().predicted_days <= 60
    )
    assert estimates.daily_order_forecast(spark, source).first().predicted_orders == 0
    assert estimates.smoothed_late_shares(spark, source).collect() == [
        (1, 1, 1, 1, 10_000, 1)
    ]


@pytest.mark.parametrize("days, orders_per_day", [(1, 3), (400, 0), (400, 3)])
def test_a_constant_past_is_forecast_to_go_on(spark, source, days, orders_per_day):
    past = [f"{SPLIT - timedelta(back):%F}" for back in range(1, days + 1)]
    write_tables(
        source,
        fact_orders=[order(1, day) for day in past] * orders_per_day,
        dim_dates=[calendar_day(day) for day in [*past, "2022-02-01"]],
    )
    (row,) = estimates.daily_order_forecast(spark, source).collect()
    assert row.predicted_orders == pytest.approx(orders_per_day)


def test_segments_are_a_local_optimum_whatever_the_partitioning(spark, shop, configure):
    found = estimates.product_segments(spark, shop).orderBy("product_id").toPandas()
    features = found[["mean_review", "late_share", "log_shipments"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centres = points.groupby(found.segment).mean()
    assert centres.index.tolist() == [0, 1, 2, 3, 4]
    distances = np.square(points.to_numpy()[:, None] - centres.to_numpy()).sum(axis=2)
    assert (
        distances.min(axis=1).sum()
        >= 0.99 * distances[found.index, found.segment].sum()
    )
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    again = estimates.product_segments(spark, shop).orderBy("product_id").toPandas()
    assert again.segment.tolist() == found.segment.tolist()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_as_many_segments_are_used_as_there_are_different_products(
    spark, source, kinds
):
    parcels = {
        product: 500 + product % kinds if product % kinds else 1
        for product in range(10)
    }
    write_tables(
        source,
        fact_reviews=[(product, 5) for product in parcels],
        fact_orders=[order(product, "2022-01-01", product) for product in parcels],
        fact_shipment_deliveries=[
            shipment(1, p) for p in parcels for _ in range(parcels[p])
        ],
    )
    found = estimates.product_segments(spark, source).collect()
    assert len({row.segment for row in found}) == kinds
    assert len({(row.segment, row.log_shipments) for row in found}) == kinds


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_most_reviewed_products,
        estimates.approx_distinct_customers,
        estimates.approx_lead_time_quantiles,
        estimates.dispatch_delay_effects,
        estimates.smoothed_late_shares,
        estimates.late_shipment_risk,
        estimates.transit_time_estimate,
        estimates.daily_order_forecast,
        estimates.product_segments,
    ],
)
def test_empty_tables_give_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
