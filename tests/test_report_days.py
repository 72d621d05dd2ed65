"""Tests that multi-day reports match the reports computed separately for each day."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.plans.report_days import ReportDays
from ordermill.sources.tables import ShopTables
from ordermill.storage.scratch import create_local_df
from tests.support.tables import calendar_day, order, shipment

DAYS = EMPTY, DELIVERED, TIED, OVERTAKEN, UNPAIRED = tuple(
    date(2022, 9, d) for d in range(1, 6)
)

# Synthetic fact rows, each ending with its validity interval (drop_date, until).
ORDERS = [
    (*order(1, "2021-01-01", 6), DELIVERED, OVERTAKEN),
    (*order(1, "2021-01-01", 6), DELIVERED, OVERTAKEN),
    (*order(1, "2022-08-21", 6), OVERTAKEN, None),
    (*order(2, "2021-01-01", 5), TIED, None),
    (*order(3, None, 6), None, None),
    (*order(None, "2022-08-21", None), TIED, None),
]
REVIEWS = [
    (6, 4, DELIVERED, None),
    (5, 2, TIED, None),
    (None, 3, TIED, None),
    (6, 5, OVERTAKEN, None),
    (6, None, UNPAIRED, None),
    (7, 1, UNPAIRED, None),
]
SHIPMENTS = [
    (*shipment(1, 1, "2021-01-02", "2021-01-03"), DELIVERED, UNPAIRED),
    (*shipment(2, 2, "2021-01-09"), TIED, OVERTAKEN),
    (*shipment(2, 1, "2022-08-30"), OVERTAKEN, UNPAIRED),
    (*shipment(3, 1), TIED, UNPAIRED),
    (*shipment(3, 1), TIED, UNPAIRED),
    (*shipment(4, None), TIED, None),
]


@pytest.fixture(scope="module")
def history(spark) -> ShopTables:
    def make_df(spec, rows, **extra_columns):
        schema = StructType([*spec.schema, *schemas.struct_of(**extra_columns)])
        return create_local_df(
            spark, [dict(zip(schema.names, row)) for row in rows], schema
        )

    validity_columns = {"drop_date": schemas.DATE, "until": schemas.DATE}
    return ShopTables(
        make_df(schemas.FACT_ORDERS, ORDERS, **validity_columns),
        make_df(schemas.FACT_REVIEWS, REVIEWS, **validity_columns),
        make_df(schemas.FACT_SHIPMENTS, SHIPMENTS, **validity_columns),
        make_df(schemas.DIM_PRODUCTS, [(5, "Lamp"), (6, "Desk"), (6, None)]),
        make_df(
            schemas.DIM_DATES,
            [calendar_day("2021-01-01", False), calendar_day("2022-08-21")],
        ),
    )


def test_drops_before_first_report_day_share_validity_interval(history):
    report_days = ReportDays((OVERTAKEN, UNPAIRED))
    intervals = set(
        report_days.facts(history.reviews).select(report_days.span).collect()
    )
    assert intervals == {(OVERTAKEN, None), (UNPAIRED, None)}
