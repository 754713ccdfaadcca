"""Monthly job that builds, stores, queues and audits one report for every active property.

Every current report is one row of `owner_reports`, with its `record` as JSON and its printable `document`.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.dates import month_of, month_start, report_month
from staylytics.functions.money import round_half_up
from staylytics.operators import (
    commentary,
    comparisons,
    documents,
    finance,
    kpis,
    reports,
)
from staylytics.operators.kpis import PROPERTY_MONTH_KEY
from staylytics.operators.merge import upsert_rows
from staylytics.operators.scope import get_active_properties
from staylytics.plans.kpi_tables import read_ledger
from staylytics.sources.exports import TableSource
from staylytics.sources.scratch import checkpoint, materialize
from staylytics.sources.threads import run_concurrently
from staylytics.sources.warehouse import Warehouse, repartition_by_period, read_between

OWNER_REPORTS = "owner_reports"
REPORT_EXPORTS = "report_exports"
REISSUED_OUTBOX = "outbox/reissued"
REISSUE_OUTCOMES = "report_outcomes/reissued"


@dataclass(frozen=True)
class ReportOptions:
    """Options for the monthly job, validated on construction before anything is read or written.

    In `test_mode` every report goes to `test_recipient`. With a `model`, commentary is requested
    during the run for the reports that have no usable reply in `commentary_replies`. `export_files`
    also writes each record to a separate JSON file.
    """

    as_of: date
    portal_url: str
    month_override: str | None = None
    test_mode: bool = False
    test_recipient: str | None = None
    model: commentary.TextModel | None = None
    export_files: bool = False

    def __post_init__(self) -> None:
        if self.test_mode and not self.test_recipient:
            raise ValueError("Test mode needs a test recipient")
        report_month(self.as_of, self.month_override)

    @property
    def month(self) -> date:
        return report_month(self.as_of, self.month_override)

    def table(self, prefix: str) -> str:
        """Return the month's output table name. Tables are per month so that reruns do not affect other months."""
        return f"{prefix}/{self.month:%Y-%m}"


def build_report_pack(
    tables: TableSource, options: ReportOptions, with_pnl: bool = True
) -> DataFrame:
    """Build the comparison pack for every active property, with its report outcome and recipient."""
    first_month, last_month = months = comparisons.trend_months(options.month)
    comparison_months = [
        month_start(options.month, offset)
        for offset in comparisons.PERIOD_MONTH_OFFSETS.values()
    ]
    properties = tables.read("rental_properties")
    ledger = checkpoint(kpis.compact_ledger(read_ledger(tables, months)))
    arrivals = read_between(
        tables,
        "reservations",
        first_month,
        month_start(last_month, 1) - timedelta(days=1),
    )
    pnl = None
    if with_pnl:
        is_comparison_month = F.col("month").isin(comparison_months)
        pnl = finance.compute_monthly_pnl(
            ledger.filter(is_comparison_month),
            tables.read("expenses").filter(is_comparison_month),
            properties,
        )
    pack = comparisons.build_comparison_pack(
        get_active_properties(properties).withColumn("month", F.lit(options.month)),
        kpis.monthly_kpis(ledger, tables.read("rental_units"), options.as_of),
        kpis.monthly_source_mix(ledger.filter(F.col("month") == options.month)),
        kpis.compute_alos(
            arrivals.filter(month_of("check_in").isin(comparison_months))
        ),
        pnl,
    )
    test_recipient = options.test_recipient if options.test_mode else None
    return reports.with_outcome(pack, F.col("this.kpis.room_revenue"), test_recipient)


def build_pack_with_commentary(
    tables: TableSource, options: ReportOptions
) -> DataFrame:
    """Build the report pack with commentary, checkpointed because every output of the job reads it."""
    pack = build_report_pack(tables, options)
    replies = tables.read("commentary_replies")
    if options.model is not None:
        pack = checkpoint(pack)
        missing_commentary = commentary.attach_commentary(
            reports.report_candidates(pack), replies
        ).filter("is_fallback")
        prompts = commentary.commentary_inputs(missing_commentary)
        replies = replies.unionByName(
            commentary.generate_commentary(prompts, options.model, datetime.now(UTC))
        )
    return checkpoint(commentary.attach_commentary(pack, replies))


def _build_report_rows(produced: DataFrame, portal_url: str) -> DataFrame:
    records = checkpoint(reports.owner_report(produced))
    record_json = F.to_json(F.struct(*records.columns)).alias("record")
    return records.select(
        *PROPERTY_MONTH_KEY,
        "report_key",
        record_json,
        documents.document(portal_url).alias("document"),
    )


def find_report(warehouse: Warehouse, report_key: str) -> DataFrame:
    """Look up the current report by the key in an outbox message or audit row, reading only its month partition."""
    month = date.fromisoformat(f"{report_key.rpartition('/')[2]}-01")
    return read_between(warehouse, OWNER_REPORTS, month, month).filter(
        F.col("report_key") == report_key
    )


def export_reports(
    warehouse: Warehouse, records: DataFrame, options: ReportOptions
) -> None:
    """Write each `owner_report` record to a JSON file by month and property, overwriting that month's export."""
    warehouse.publish_per_property(options.table(REPORT_EXPORTS), records, "json")


def audit_reports(
    warehouse: Warehouse, produced: DataFrame, portal_url: str
) -> DataFrame:
    """Upsert the produced reports into their month partitions of `monthly_reports`, and return the changes."""
    months = warehouse.periods_of("monthly_reports", produced)
    audit = warehouse.read("monthly_reports", months)
    changes = checkpoint(
        reports.build_audit_changes(audit, produced, portal_url, datetime.now(UTC))
    )
    merged = repartition_by_period(
        "monthly_reports", reports.upsert_report_audit(audit, changes)
    )
    warehouse.publish({"monthly_reports": merged}, periods={"monthly_reports": months})
    return changes


def _select_outcomes(
    pack: DataFrame, *leading_cols: str, **extra_metrics: Column
) -> DataFrame:
    metrics = {
        name: F.col(f"this.pnl.{name}")
        for name in ("gross_revenue", "net_profit_owner")
    } | extra_metrics
    metric_cols = (
        F.when(F.col("outcome") == "produced", value).alias(name)
        for name, value in metrics.items()
    )
    return pack.select(*PROPERTY_MONTH_KEY, *leading_cols, *metric_cols)


def run_monthly_reports(warehouse: Warehouse, options: ReportOptions) -> DataFrame:
    """Run the job, then publish and return one outcome per active property. A failed report does not block others."""
    pack = build_pack_with_commentary(warehouse, options)
    produced = reports.report_candidates(pack)

    def publish_outputs() -> None:
        tables = {
            OWNER_REPORTS: _build_report_rows(produced, options.portal_url),
            options.table("outbox"): reports.build_delivery_outbox(
                produced, options.portal_url
            ),
            options.table("report_outcomes"): _select_outcomes(
                pack, "outcome", "recipient", "report_key"
            ),
        }
        warehouse.publish(tables, periods={OWNER_REPORTS: [str(options.month)]})

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            publish_outputs,
            lambda: audit_reports(warehouse, produced, options.portal_url),
        )
        if options.export_files:
            export_reports(warehouse, reports.owner_report(produced), options)
    return warehouse.read(options.table("report_outcomes"))


def reissue_reports(warehouse: Warehouse, as_of: date, portal_url: str) -> DataFrame:
    """Backfill every past report that is missing or whose revenue has changed, using one plan for all months.

    Each report is stored, appended to `outbox/reissued` and audited under its own month; all others are left
    unchanged. Publishes and returns an outcome for each. A rerun picks up only failed or skipped reports.
    """
    properties = warehouse.read("rental_properties")
    ledger = materialize(kpis.compact_ledger(read_ledger(warehouse)))
    audit = warehouse.read("monthly_reports")
    report_states = reports.compute_report_restatements(
        kpis.aggregate_monthly_sales(ledger), audit, properties, as_of
    )
    outdated = report_states.filter(
        "state IN ('missing', 'restated') AND day(month) = 1"
    )
    pending_reports = materialize(
        outdated.select(*PROPERTY_MONTH_KEY, "state").distinct()
    )

    def filter_to_pending_properties(df: DataFrame) -> DataFrame:
        return df.join(pending_reports, "property_id", "left_semi")

    ledger = filter_to_pending_properties(ledger)
    pack = comparisons.build_comparison_pack(
        pending_reports.join(get_active_properties(properties), "property_id"),
        kpis.monthly_kpis(ledger, warehouse.read("rental_units"), as_of),
        kpis.monthly_source_mix(ledger),
        filter_to_pending_properties(kpis.compute_alos(warehouse.read("reservations"))),
        finance.compute_monthly_pnl(ledger, warehouse.read("expenses"), properties),
    )
    pack = reports.with_outcome(pack, F.col("this.kpis.room_revenue"))
    pack = checkpoint(
        commentary.attach_commentary(pack, warehouse.read("commentary_replies"))
    )
    outcomes = _select_outcomes(
        pack,
        *("state", "outcome", "report_key", "recipient"),
        mom_pct=round_half_up(comparisons.pct_change_from("prev", "room_revenue"), 1),
        yoy_pct=round_half_up(comparisons.pct_change_from("yoy", "room_revenue"), 1),
        trend_months=F.size("trend").cast("long"),
        is_fallback=F.col("is_fallback"),
    )

    produced = reports.report_candidates(pack)
    report_rows = _build_report_rows(produced, portal_url)
    months = warehouse.periods_of(OWNER_REPORTS, produced)
    if warehouse.has(OWNER_REPORTS):
        report_rows = upsert_rows(
            warehouse.read(OWNER_REPORTS, months), report_rows, ["report_key"]
        )
    with warehouse.transaction():
        warehouse.publish(
            replace={
                OWNER_REPORTS: repartition_by_period(OWNER_REPORTS, report_rows),
                REISSUE_OUTCOMES: outcomes,
            },
            append={
                REISSUED_OUTBOX: reports.build_delivery_outbox(produced, portal_url)
            },
            periods={OWNER_REPORTS: months},
        )
        audit_reports(warehouse, produced, portal_url)
    return warehouse.read(REISSUE_OUTCOMES)
