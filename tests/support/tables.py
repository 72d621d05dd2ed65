"""Helpers for writing per-test input tables and landing files."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import (
    LANDING_LINES,
    ORDER_CHANGES,
    SHIPMENT_CHANGES,
    STORED_TABLES,
)

_SPECS = STORED_TABLES | {
    s.name: s for s in (LANDING_LINES, ORDER_CHANGES, SHIPMENT_CHANGES)
}

ORDER_HEADER = (
    "order_id,customer_id,order_date,product_id,unit_price,quantity,total_price"
)
REVIEW_HEADER = "product_id,review"
SHIPMENT_HEADER = "shipment_id,order_id,shipment_date,delivery_date"


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file to each named table in the folder. Each file is written atomically."""
    for name, rows in tables.items():
        spec, table_dir = _SPECS[name], folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        temp_path = part_path.with_name(f".{part_path.name}")
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), temp_path
        )
        temp_path.rename(part_path)
    return str(folder)


def write_files(
    folder: Path, files: Mapping[str, Iterable[str]], line_ending: str = "\n"
) -> str:
    """Write each list of lines to its path relative to the folder."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def parse_timestamp(value: str | None) -> datetime | None:
    return value and datetime.fromisoformat(value)


def order(
    order_id: int, placed: str | None, product_id: int = 1, quantity: int = 1
) -> tuple:
    return (
        order_id,
        100,
        parse_timestamp(placed),
        product_id,
        2.5,
        quantity,
        2.5 * quantity,
    )


def shipment(
    shipment_id: int,
    order_id: int,
    shipment_date: str | None = None,
    delivery_date: str | None = None,
) -> tuple:
    return (
        shipment_id,
        order_id,
        parse_timestamp(shipment_date),
        parse_timestamp(delivery_date),
    )


def change_row(change_id: int, drop_date: str, row: tuple) -> tuple:
    return change_id, date.fromisoformat(drop_date), *row


def calendar_day(day: str, working: bool | None = True) -> tuple:
    return date.fromisoformat(day), date.fromisoformat(day).isoweekday(), working
