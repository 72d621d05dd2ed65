"""Random e-commerce test tables. All data, including the deliberately corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ordermill.schemas import DATASETS

_NULL_MARKERS = ["", "NA", "NaN", "NULL", " NA ", "  "]
_EDGE_CASE_INTEGERS = [
    "+7",
    "4.5",
    "five",
    "٣",
    "1e3",
    "-0",
    "007",
    " 8 ",
    "\t9",
    "-",
    "null",
]
_EDGE_CASE_INTEGERS += [str(2**31), str(2**63 - 1), str(2**63), str(-(2**63))]
_EDGE_CASE_PRICES = [
    "1,299.00",
    "1.",
    ".5",
    "1e3",
    "Infinity",
    "-0.50",
    " 2.25",
    'say "hi"',
    "9" * 19,
]
_EDGE_CASE_DATES = [
    "2021-02-30",
    "2021-3-4",
    "01/02/2021",
    "2021-03-04T10:00:00",
    "2021-03-04 24:00:00",
]
_EDGE_CASE_DATES += [
    "2020-02-29",
    " 2021-03-04 23:59:59 ",
    "2021-03-04 10:00",
    "x" * 201,
    "é" * 200,
]
_PRODUCT_NAMES = [
    None,
    "",
    "Lamp",
    "lamp",
    "Lamp ",
    "Éclair tin",
    "🛒" * 50,
    "n" * 51,
    "～ mat",
    "😀 mug",
]

# Cluster generated dates around those the jobs depend on, to exercise ties and boundary cases.
_ANCHOR_DATES = [datetime(2021, 1, 1), datetime(2021, 12, 28), datetime(2022, 8, 23)]


class _DataGenerator(random.Random):
    def __init__(self, rows: int, hot: float):
        super().__init__(rows)
        self.rows, self.hot = rows, hot

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, cardinality: int, hot_key: int) -> int:
        return self.mostly(2**40 + self.randrange(cardinality), [hot_key], self.hot)

    def product(self) -> int:
        return self.mostly(self.key(25, -5), [2**63 - 1, -(2**63), 0], 0.03)

    def moment(self, order_id: int, delay_days: int = 0) -> datetime | None:
        day = _ANCHOR_DATES[order_id % 3] + timedelta(
            days=self.randint(-5, 5) + delay_days
        )
        edge_cases = [None, day + timedelta(hours=23, minutes=59), datetime(1970, 1, 1)]
        return self.mostly(day, [*edge_cases, datetime(2099, 12, 31)], 0.15)

    def order(self, hot_order: int = -1) -> tuple:
        order_id = self.key(self.rows, hot_order)
        quantity = self.mostly(2, [0, -1, 2**31 - 1])
        price = self.mostly(2.25, [None, float("nan"), float("inf"), 0.5])
        total = self.mostly(2.25 * quantity, [None, float("nan"), float("-inf"), 4.75])
        order_date = self.moment(order_id)
        return (
            order_id,
            self.key(60, -4),
            order_date,
            self.product(),
            price,
            quantity,
            total,
        )

    def shipment(self) -> tuple:
        order_id = self.key(self.rows + 20, -2)
        shipment_date = self.mostly(self.moment(order_id, 5), [None], 0.3)
        delivery_date = self.mostly(self.moment(order_id, 9), [None], 0.5)
        return self.key(self.rows, -3), order_id, shipment_date, delivery_date

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def changes(self, make_row) -> list[tuple]:
        days = [date(2022, 9, day) for day in (6, 7, 9)]
        return self.with_copies(
            [(n * 3, self.choice(days), *make_row()) for n in range(self.rows)]
        )

    def text(self, column: str, value: object) -> str:
        edge_cases = {"date": _EDGE_CASE_DATES, "price": _EDGE_CASE_PRICES}.get(
            column.split("_")[-1], _EDGE_CASE_INTEGERS
        )
        formatted = "" if value is None else str(value).removesuffix(" 00:00:00")
        return self.mostly(formatted, edge_cases + _NULL_MARKERS, 0.06)

    def line(self, fields: list[str]) -> str:
        def maybe_quote(field: str) -> str:
            if "," in field or '"' in field or self.random() < 0.1:
                return '"' + field.replace('"', '""') + '"'
            return field

        line = ",".join(map(maybe_quote, fields))
        misquoted = [f'"{line}', f'{line}"', f' "1",{line}']
        return self.mostly(
            line, ["", " ", f"{line},", line.partition(",")[2], *misquoted], 0.06
        )

    def file(self, columns: list[str], make_row) -> list[str]:
        extended_headers = [[*columns, extra] for extra in ("note", "", columns[0])]
        uppercase_header = [name.upper() for name in columns]
        header = self.mostly(
            columns,
            [columns[::-1], columns[1:], uppercase_header, *extended_headers],
            0.4,
        )
        rows = (
            dict(zip(columns, make_row()))
            for _ in range(self.mostly(self.rows // 8, [0]))
        )
        text_rows = (
            [self.text(name, row.get(name.lower())) for name in header] for row in rows
        )
        return [self.line(fields) for fields in (header, *text_rows)]

    def review(self) -> tuple:
        return self.product(), self.mostly(self.randint(1, 5), [0, 10, -1])

    def landing_lines(self) -> list[tuple]:
        row_factories = (self.order, self.review, self.shipment)
        return [
            (dataset.name, date(2022, 9, day), file_name, line_number, line)
            for dataset, make_row in zip(DATASETS, row_factories)
            for day in ((1, 4) if dataset.name == "reviews" else (1, 2, 4))
            for file_name in ("a.csv", "B.csv", "ü [1] 100%.csv", "_part+2.csv")
            for line_number, line in enumerate(
                self.file(dataset.fact.columns, make_row), start=1
            )
            if (line_number, day, file_name) != (1, 2, "B.csv")
        ]

    def staged(self, columns: list[str], row: tuple) -> tuple:
        def to_staging_value(column: str, value: object) -> object:
            if "date" in column or column == "review":
                return self.text(column, value)
            return Decimal("2.10") if "price" in column else value

        return tuple(
            self.mostly(to_staging_value(*field), [None], 0.03)
            for field in zip(columns, row)
        )

    def calendar(self) -> list[tuple]:
        days = (date(2020, 12, 1) + timedelta(days=offset) for offset in range(700))
        return [
            (
                day,
                day.isoweekday(),
                self.mostly(day.weekday() < 5, [None, False, False, True], 0.3),
            )
            for day in days
            if self.random() > 0.03
        ]


def tables(rows: int, hot: float = 0) -> dict[str, list[tuple]]:
    """Generate all input tables with about ``rows`` rows; ``hot`` is the fraction with hot keys.

    Orders and shipments use different hot order IDs, each with only a few matches in the other
    table, so that the join result stays small enough to enumerate.
    """
    generator = _DataGenerator(rows, hot)
    row_indices = range(rows)
    order_columns, review_columns, shipment_columns = (
        dataset.fact.columns for dataset in DATASETS
    )
    shipments = [generator.shipment() for _ in row_indices] + [
        (-9, -1, datetime(2022, 8, 30), None)
    ]
    hot_order = (-2, 1, datetime(2021, 12, 24), 0, 1.0, 1, 1.0)
    return {
        "fact_orders": [
            *generator.with_copies([generator.order() for _ in row_indices]),
            hot_order,
        ],
        "fact_reviews": [generator.review() for _ in row_indices],
        "fact_shipment_deliveries": generator.with_copies(shipments),
        "order_changes": generator.changes(lambda: generator.order(hot_order=-2)),
        "shipment_changes": generator.changes(generator.shipment),
        "dim_products": [
            (generator.product(), generator.choice(_PRODUCT_NAMES)) for _ in range(50)
        ],
        "dim_dates": generator.calendar(),
        "staging_orders": generator.with_copies(
            [generator.staged(order_columns, generator.order()) for _ in row_indices]
        ),
        "staging_reviews": [
            (n * 2, *generator.staged(review_columns, generator.review()))
            for n in row_indices
        ],
        "staging_shipment_deliveries": generator.with_copies(
            [
                generator.staged(shipment_columns, generator.shipment())
                for _ in row_indices
            ]
        ),
        "landing_lines": generator.landing_lines(),
    }
