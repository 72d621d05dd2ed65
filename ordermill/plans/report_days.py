"""Compute reports for multiple ingestion dates in a single pass over the fact tables.

Each fact row has a validity interval (span) from ``since`` (inclusive) to ``until`` (exclusive).
Rows are read, joined and grouped once, with one conditional sum per date.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.storage.scratch import collect_small


@dataclass(frozen=True)
class ReportDays:
    """The report dates in ascending order. Rows only need a validity interval for multiple dates."""

    dates: tuple[date, ...] = ()

    @classmethod
    def of(cls, days: "date | ReportDays") -> "ReportDays":
        return days if isinstance(days, cls) else cls((days,))

    @property
    def are_several(self) -> bool:
        return len(self.dates) > 1

    @property
    def span(self) -> list[str]:
        return ["since", "until"] if self.are_several else []

    @property
    def partner_span(self) -> list[str]:
        """Select expressions for the validity interval on the other side of a join; see ``overlap``."""
        return [f"{name} as partner_{name}" for name in self.span]

    @property
    def key(self) -> list[str]:
        """The key columns that identify a result row's report date."""
        return ["ingestion_date"] if self.are_several else []

    @property
    def ingestion_date(self) -> Column:
        return F.col("ingestion_date") if self.are_several else F.lit(self.dates[0])

    def facts(self, history: DataFrame) -> DataFrame:
        """Return the rows of ``LoadedFacts.history`` that are valid within the report date range.

        Validity intervals are clamped to that range, so a longer history adds no distinct intervals.
        """
        start_date = F.lit(self.dates[0])
        end_date = F.lit(self.dates[-1])
        until = F.col("until")
        df = history.filter(F.isnull("drop_date") | (F.col("drop_date") <= end_date))
        return df.filter(F.isnull(until) | (until > start_date)).withColumns(
            {
                "since": F.greatest("drop_date", start_date),
                "until": F.when(until <= end_date, until),
            }
        )

    def overlap(self, joined: DataFrame) -> DataFrame:
        """Set each joined row's validity interval to the intersection of both sides' intervals."""
        if not self.are_several:
            return joined
        since = F.greatest("since", "partner_since")
        until = F.least("until", "partner_until")
        intersected = joined.withColumns({"since": since, "until": until})
        return intersected.drop("partner_since", "partner_until")

    def on_each_day(self, df: DataFrame) -> DataFrame:
        """Explode each row to every ``ingestion_date`` on which it is valid. Aggregate the input first."""
        return (
            df.withColumn("ingestion_date", F.explode(F.lit(list(self.dates))))
            .filter(_valid_on_expr("ingestion_date"))
            .drop(*self.span)
        )

    def sums(
        self,
        df: DataFrame,
        build_sums: Callable[[str], list[Column]],
        weight: str = "1L",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate per ``by`` group and report date, including dates with no valid rows.

        ``build_sums`` receives a row's weight expression for a date: ``weight`` if valid, else 0.
        """
        grouped = df.groupBy(*by)
        if not self.are_several:
            return grouped.agg(*build_sums(weight))

        def build_day_struct(day: date) -> Column:
            is_valid = _valid_on_expr(f"date'{day}'")
            sums = build_sums(f"if({is_valid}, {weight}, 0)")
            return F.struct(F.lit(day).alias("ingestion_date"), *sums)

        aggregated = grouped.agg(
            F.array(*map(build_day_struct, self.dates)).alias("days")
        )
        return aggregated.select(*by, F.inline("days"))

    def totals(
        self,
        df: DataFrame,
        build_sums: Callable[[str], list[Column]],
        weight: str = "1L",
    ) -> DataFrame:
        """Return the ``sums`` over all rows, with one row per ``ingestion_date``."""
        sums = self.sums(df, build_sums, weight)
        metric_cols = [name for name in sums.columns if name not in self.key]
        return sums.select(self.ingestion_date.alias("ingestion_date"), *metric_cols)

    def having(self, df: DataFrame) -> list[date]:
        """Return the report dates on which at least one row is valid."""
        if not self.are_several:
            return [] if df.isEmpty() else list(self.dates)
        counts = self.totals(df, lambda weight: [F.expr(f"sum({weight}) as found")])
        return [row["ingestion_date"] for row in collect_small(counts) if row["found"]]


def _valid_on_expr(date_expr: str) -> str:
    return f"since <= {date_expr} and (until is null or {date_expr} < until)"


# For metrics on the current state of the fact tables, which aren't tied to an ingestion date.
UNDATED = ReportDays()
