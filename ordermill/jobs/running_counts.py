"""Incremental shipment report updates from daily change batches, avoiding a full fact join."""

from collections import Counter
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans import timelines
from ordermill.schemas import AGG_SHIPMENTS
from ordermill.settings import DEFAULT_RULES, BusinessRules
from ordermill.sources.tables import Inputs, Source
from ordermill.storage.scratch import collect_small, materialize
from ordermill.storage.table import Table
from ordermill.storage.warehouse import Warehouse


@dataclass(frozen=True)
class _Tally:
    """Running counts checkpointed with the state table. Dates are ISO strings.

    Attributes:
        day: the last reported date.
        drop_sizes: row count of each applied batch by drop date, used to detect late-arriving data.
        late: number of late order-shipment pairs.
        waiting: undispatched pair counts, keyed by the upcoming date they count as undelivered.
    """

    day: str = str(date.min)
    drop_sizes: dict[str, int] = field(default_factory=dict)
    late: int = 0
    waiting: dict[str, int] = field(default_factory=dict)

    def pending(self, drop_sizes: dict[str, int]) -> dict[str, int]:
        """Return the batches that are new or whose row count changed since they were applied."""
        return {
            day: size
            for day, size in drop_sizes.items()
            if self.drop_sizes.get(day) != size
        }

    def after(
        self, day: str, deltas: list[dict], drop_sizes: dict[str, int]
    ) -> "_Tally":
        """Return a checkpoint with the deltas for ``day`` applied and batches up to it recorded."""
        pair_counts = Counter({None: self.late, **self.waiting})
        pair_counts.update(
            {row["due"]: row["step"] for row in deltas if row["day"] == day}
        )
        late = pair_counts.pop(None)
        applied = {
            drop_date: size
            for drop_date, size in drop_sizes.items()
            if drop_date <= day
        }
        waiting = {
            due: count for due, count in pair_counts.items() if due >= day and count
        }
        return _Tally(day, self.drop_sizes | applied, late, waiting)

    def report_row(self) -> dict:
        return {
            "ingestion_date": date.fromisoformat(self.day),
            "tt_late_shipments": self.late,
            "tt_undelivered_items": self.waiting.get(self.day, 0),
        }


def incremental_agg_shipments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply each new batch of order and shipment changes, and upsert that day's shipment report.

    Only the first run joins the full fact tables. Later runs compute count deltas from the affected
    orders, which are looked up once for all pending batches. A batch's changes and counts are
    committed atomically, so no batch is applied twice. Returns the report table.

    On late-arriving data, such as when one feed lags the other, the state is rolled back to before
    the affected day and the reports are recomputed from there.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, output)
    state_name = (
        f"shipment_report_state_{rules.late_after_days}_{rules.undelivered_after_days}"
    )
    state = warehouse.table(state_name, timelines.ENTRY_SCHEMA)
    if not state.exists:
        _init_state_from_facts(state, inputs, rules)
    feeds = inputs.order_changes, inputs.shipment_changes
    feed = timelines.to_timeline_entries(*feeds, "change_id", "drop_date")
    checkpoint = _Tally(**state.progress)
    drop_sizes = _count_rows_per_drop(feed)
    if (
        first_day := min(checkpoint.pending(drop_sizes), default=checkpoint.day)
    ) < checkpoint.day:
        if not state.rewind(lambda progress: progress["day"] < first_day):
            _init_state_from_facts(state, inputs, rules)
        checkpoint = _Tally(**state.progress)
    if pending := checkpoint.pending(drop_sizes):
        versions = _affected_versions(state, feed, pending)
        deltas = _collect_count_deltas(versions, rules)
        checkpoints = []
        for day in sorted(pending):
            checkpoint = checkpoint.after(day, deltas, pending)
            checkpoints.append(checkpoint)
        # Write the reports first, because a batch committed to the state is not reprocessed.
        warehouse.save_report(
            AGG_SHIPMENTS, [ckpt.report_row() for ckpt in checkpoints]
        )
        for ckpt in checkpoints:
            updates = versions.filter(f"since = date'{ckpt.day}'").select(
                timelines.ENTRY_SCHEMA.names
            )
            state.upsert(updates, timelines.ENTRY_KEY, asdict(ckpt))
    return warehouse.table(AGG_SHIPMENTS.name, AGG_SHIPMENTS.schema).read()


def _init_state_from_facts(state: Table, inputs: Inputs, rules: BusinessRules) -> None:
    facts = timelines.to_timeline_entries(inputs.orders, inputs.shipments).filter(
        "counts"
    )
    initial = _Tally()
    versions = facts.selectExpr(
        "*", f"date'{initial.day}' as since", "date(null) as until"
    )
    state.replace(
        facts,
        asdict(initial.after(initial.day, _collect_count_deltas(versions, rules), {})),
    )


def _affected_versions(
    state: Table, feed: DataFrame, drop_sizes: dict[str, int]
) -> DataFrame:
    """Build the version history of orders that change, or that gain or lose a changed shipment.

    Partitions are sorted by ``since`` to speed up filtering by day.
    """
    changes = feed.filter(
        F.col("drop_date").isin([date.fromisoformat(day) for day in drop_sizes])
    )
    changes = changes.withColumnRenamed("drop_date", "since")
    old_shipments = state.read_keys(changes.filter("not is_order"), "id").filter(
        "not is_order"
    )
    order_ids = materialize(
        changes.select("order_id").union(old_shipments.select("order_id")).distinct()
    )
    affected_state = materialize(state.read_keys(order_ids, "order_id"))
    versions = timelines.build_timeline(
        affected_state, changes, change_count=sum(drop_sizes.values())
    )
    return materialize(versions.sortWithinPartitions("since"))


def _count_rows_per_drop(feed: DataFrame) -> dict[str, int]:
    row_counts = (
        feed.groupBy("drop_date")
        .count()
        .selectExpr("string(drop_date) as day", "count")
    )
    return {row["day"]: row["count"] for row in collect_small(row_counts)}


def _collect_count_deltas(versions: DataFrame, rules: BusinessRules) -> list[dict]:
    deltas = timelines.compute_daily_count_deltas(versions, rules)
    return collect_small(
        deltas.selectExpr("string(day) as day", "string(due) as due", "step")
    )
