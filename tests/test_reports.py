"""Tests for the boundary conditions and storage of the three daily reports."""

from datetime import date
from pathlib import Path

import pytest

from ordermill.jobs import products, shipments
from ordermill.operators.constraints import ConstraintError
from ordermill.schemas import AGG_SHIPMENTS
from ordermill.settings import FIRST_INGESTION_DATE
from ordermill.storage.warehouse import Warehouse
from tests.support.tables import calendar_day, order, shipment

ONE_PRODUCT = {
    "fact_reviews": [(1, 5)],
    "fact_orders": [order(1, "2021-03-01")],
    "fact_shipment_deliveries": [shipment(1, 1)],
    "dim_products": [(1, "Lamp")],
    "dim_dates": [calendar_day("2021-03-01")],
}


def collect_catalog_report(spark, output: str, report_name: str) -> list:
    return sorted(spark.table(f"{Path(output).name}_analytics.{report_name}").collect())


def test_int32_count_overflow_fails_before_write(spark, output):
    row = dict(zip(AGG_SHIPMENTS.columns, (FIRST_INGESTION_DATE, 2**31, 0)))
    with pytest.raises(ConstraintError, match="tt_late_shipments"):
        Warehouse(spark, output).save_report(AGG_SHIPMENTS, [row])
    assert not any(Path(output).iterdir())
