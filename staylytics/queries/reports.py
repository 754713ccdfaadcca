"""Queries that run the monthly owner report job or its individual steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.dates import report_month
from staylytics.operators import commentary, documents, kpis, reports
from staylytics.operators.merge import with_applied_action
from staylytics.operators.scope import get_active_properties
from staylytics.plans import monthly_report as job
from staylytics.queries.defaults import AS_OF, PORTAL_URL, create_scratch_warehouse
from staylytics.sources.exports import ExportSource, scan_tables
from staylytics.sources.scratch import checkpoint


def _load_report_candidates(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    reservations, properties = scan_tables(
        spark, data_dir, "reservations", "rental_properties"
    )
    month = report_month(as_of)
    sales = kpis.aggregate_monthly_sales(
        kpis.build_stay_ledger(reservations, (month, month))
    )
    return reports.report_candidates(
        reports.compute_report_outcomes(properties, sales, month)
    )


def _load_produced_reports(
    spark: SparkSession, data_dir: str, options: job.ReportOptions
) -> DataFrame:
    return reports.report_candidates(
        job.build_pack_with_commentary(ExportSource(spark, data_dir), options)
    )


def monthly_report_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the report job for last month and return the outcome for each active property."""
    return job.run_monthly_reports(
        create_scratch_warehouse(spark, data_dir), job.ReportOptions(as_of, PORTAL_URL)
    )


def monthly_report_test_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    month: str = "2024-12",
    recipient: str = "review@ops.example",
) -> DataFrame:
    """Run the report job in test mode for a past month, with every report addressed to `recipient`."""
    options = job.ReportOptions(
        as_of,
        PORTAL_URL,
        month_override=month,
        test_mode=True,
        test_recipient=recipient,
    )
    return job.run_monthly_reports(create_scratch_warehouse(spark, data_dir), options)


def reissue_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill missing or stale reports for all past months and return the outcome of each."""
    return job.reissue_reports(
        create_scratch_warehouse(spark, data_dir), as_of, PORTAL_URL
    )


def report_candidates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the properties eligible for last month's report, with the recipient and report key."""
    return _load_report_candidates(spark, data_dir, as_of).select(
        "property_id", "month", "recipient", "report_key"
    )


def owner_report(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Export last month's report records as JSON and return the formatted headline metrics."""
    options = job.ReportOptions(as_of, PORTAL_URL)
    records = checkpoint(
        reports.owner_report(_load_produced_reports(spark, data_dir, options))
    )
    job.export_reports(create_scratch_warehouse(spark, data_dir), records, options)
    return reports.select_report_headlines(records)


def owner_report_true_occupancy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the formatted headline metrics, showing an overbooked occupancy of 1.2 as 120.0% instead of 1.2%."""
    pack = _load_produced_reports(spark, data_dir, job.ReportOptions(as_of, PORTAL_URL))
    return reports.select_report_headlines(reports.owner_report(pack, is_ratio=True))


def export_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export last month's report records as JSON and summarize the exported contents."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    options = job.ReportOptions(as_of, PORTAL_URL)
    job.export_reports(
        warehouse,
        reports.owner_report(_load_produced_reports(spark, data_dir, options)),
        options,
    )
    return warehouse.read(options.table(job.REPORT_EXPORTS)).selectExpr(
        "property_id",
        "report_key",
        "size(statement) AS statement_lines",
        "size(revenue_series) AS trend_months",
        "size(sources) AS sources",
        "size(paragraphs) AS paragraphs",
    )


def render_report_documents(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Render and store last month's reports as printable HTML with cards, tables and charts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    options = job.ReportOptions(as_of, PORTAL_URL)
    records = checkpoint(
        reports.owner_report(_load_produced_reports(spark, data_dir, options))
    )
    table_name = options.table("report_documents")
    warehouse.publish({table_name: documents.render_documents(records, PORTAL_URL)})
    return warehouse.read(table_name)


def commentary_inputs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a text summary of each report's metrics as the prompt for a commentary service."""
    pack = job.build_report_pack(
        ExportSource(spark, data_dir),
        job.ReportOptions(as_of, PORTAL_URL),
        with_pnl=False,
    )
    return commentary.commentary_inputs(reports.report_candidates(pack)).drop("month")


def template_commentary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Render each report's metrics as three templated paragraphs, as a fallback when no LLM is available."""
    pack = job.build_report_pack(
        ExportSource(spark, data_dir),
        job.ReportOptions(as_of, PORTAL_URL),
        with_pnl=False,
    )
    return commentary.render_template_commentary(
        checkpoint(reports.report_candidates(pack))
    )


def attach_commentary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return last month's commentary paragraphs per active property, or a placeholder if there are none."""
    properties, replies = scan_tables(
        spark, data_dir, "rental_properties", "commentary_replies"
    )
    month = report_month(as_of)
    property_months = get_active_properties(properties).withColumn(
        "month", F.lit(month)
    )
    return commentary.explode_commentary_paragraphs(
        commentary.attach_commentary(
            property_months, replies.filter(F.col("month") == month)
        )
    )


def delivery_outbox(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish and return the outbox for last month's reports without sending any emails."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    table_name = job.ReportOptions(as_of, PORTAL_URL).table("outbox")
    warehouse.publish(
        {
            table_name: reports.build_delivery_outbox(
                _load_report_candidates(spark, data_dir, as_of), PORTAL_URL
            )
        }
    )
    return warehouse.read(table_name).drop("report_key")


def upsert_report_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert last month's reports into the audit table and return every audit row with its merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    options = job.ReportOptions(as_of, PORTAL_URL)
    changes = job.audit_reports(
        warehouse, _load_produced_reports(spark, data_dir, options), PORTAL_URL
    )
    return with_applied_action(
        warehouse.read("monthly_reports"), changes, kpis.PROPERTY_MONTH_KEY
    ).select(
        *kpis.PROPERTY_MONTH_KEY,
        "id",
        "action",
        "emailed_to",
        "ai_commentary",
        "kpis_snapshot",
        "pdf_url",
        "emailed_at"
    )


def report_restatements(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find past reports that are missing or whose revenue has changed since they were sent."""
    reservations, audit, properties = scan_tables(
        spark, data_dir, "reservations", "monthly_reports", "rental_properties"
    )
    return reports.compute_report_restatements(
        kpis.aggregate_monthly_sales(kpis.build_stay_ledger(reservations)),
        audit,
        properties,
        as_of,
    )
