"""Monthly owner report tables: eligibility, report content, email outbox and audit records."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.dates import month_start
from staylytics.functions.formatting import (
    DASH,
    currency_symbol,
    format_date,
    format_change,
    format_currency,
    format_pct,
    format_short,
    coalesce_text,
)
from staylytics.functions.json_values import as_text, parse_amount, with_json_values
from staylytics.functions.money import TOTAL_TYPE, round_half_up
from staylytics.functions.text import first_word, stable_id
from staylytics.operators.comparisons import (
    COMPARED_MEASURES,
    MEASURES_WITH_DIRECTION,
    pct_change_from,
    classify_change_direction,
)
from staylytics.operators.finance import build_statement_lines
from staylytics.operators.kpis import PROPERTY_MONTH_KEY
from staylytics.operators.merge import apply_upserts, with_upsert_action
from staylytics.operators.scope import (
    get_active_properties,
    filter_by_active_properties,
)

# Labels for the six KPI cards, in display order.
CARD_LABELS = {
    "room_revenue": "Revenue",
    "occupancy_rate": "Occupancy",
    "adr": "ADR",
    "revpar": "RevPAR",
    "bookings": "Bookings",
    "alos": "Avg Length of Stay",
}

EMAIL_SUBJECT = "%s — %s Owner Report"
EMAIL_BODY = """%s

Here are the %s results of %s; the full report is attached.

Current figures and earlier reports are always at %s

%s"""

_AUDIT_COLUMNS = (
    "pdf_url",
    "ai_commentary",
    "kpis_snapshot",
    "emailed_at",
    "emailed_to",
)


def with_outcome(
    property_months: DataFrame, revenue: Column, test_recipient: str | None = None
) -> DataFrame:
    """Add each report's `outcome`, plus `recipient` and `report_key` for produced reports.

    A report fails if the management fee percentage is null and is skipped if there is no revenue.
    If `test_recipient` is set, no reports are skipped and that address replaces the owner's.
    """
    should_skip = F.lit(False) if test_recipient else F.zeroifnull(revenue) == 0
    outcome = (
        F.when(F.isnull("mgmt_fee_pct"), "failed")
        .when(should_skip, "skipped")
        .otherwise("produced")
    )
    delivery_cols = {
        "recipient": F.lit(test_recipient) if test_recipient else F.col("owner_email"),
        "report_key": F.concat_ws(
            "/", "property_id", format_date("month", "month_key")
        ),
    }
    produced_cols = {
        name: F.when(F.expr("outcome = 'produced'"), value)
        for name, value in delivery_cols.items()
    }
    return property_months.withColumn("outcome", outcome).withColumns(produced_cols)


def compute_report_outcomes(
    properties: DataFrame,
    sales: DataFrame,
    month: date,
    test_recipient: str | None = None,
) -> DataFrame:
    """Apply `with_outcome` to each active property without building the report content."""
    revenue = sales.filter(F.col("month") == month).select(
        "property_id", "room_revenue"
    )
    property_months = (
        get_active_properties(properties)
        .join(revenue, "property_id", "left")
        .withColumn("month", F.lit(month))
    )
    return with_outcome(property_months, F.col("room_revenue"), test_recipient)


def report_candidates(outcomes: DataFrame) -> DataFrame:
    """Filter to properties whose report outcome is `produced`."""
    return outcomes.filter("outcome = 'produced'")


def format_metric(
    period: str, measure: str, places: int = 2, is_ratio: bool = False
) -> Column:
    """Format a KPI for one period of a report pack. Monetary measures require a currency `symbol` column."""
    if measure == "alos":
        return format_short(F.expr(f"nullif({period}.alos, 0)"))
    value = F.col(f"{period}.kpis.{measure}")
    if measure == "bookings":
        return value.cast("string")
    if measure == "occupancy_rate":
        return format_pct(value, is_ratio)
    return format_currency(value, F.col("symbol"), places)


def _build_kpi_card(measure: str, is_ratio: bool) -> Column:
    """Build a KPI card struct with MoM and YoY comparisons. Length of stay shows prior values instead of changes."""
    fields = [
        F.lit(CARD_LABELS[measure]).alias("label"),
        coalesce_text(format_metric("this", measure, 2, is_ratio)).alias("value"),
    ]
    for name, period in (("mom", "prev"), ("yoy", "yoy")):
        show_change = measure in COMPARED_MEASURES
        text = (
            format_change(pct_change_from(period, measure))
            if show_change
            else format_metric(period, measure)
        )
        direction = F.expr("string(NULL)")
        if measure in MEASURES_WITH_DIRECTION:
            direction = classify_change_direction(
                F.col(f"this.kpis.{measure}"), F.col(f"{period}.kpis.{measure}")
            )
        fields += [
            coalesce_text(text).alias(name),
            direction.alias(f"{name}_direction"),
        ]
    return F.struct(*fields)


def owner_report(report_pack: DataFrame, is_ratio: bool = False) -> DataFrame:
    """Build one display-ready record per report pack row. The input must include `report_key` and commentary.

    Set `is_ratio` to format occupancy above 100% correctly; see `format_pct`.
    """

    def with_formatted_amounts(items: Column | str, amount_field: str) -> Column:
        def add_text(item: Column) -> Column:
            return item.withField(
                "text",
                coalesce_text(format_currency(item[amount_field], F.col("symbol"))),
            )

        return F.transform(items, add_text)

    def build_trend_series(measure: str) -> Column:
        point_expr = f"struct(point.month_label AS label, double(zeroifnull(point.{measure})) AS value)"
        return F.expr(f"transform(trend, point -> {point_expr})")

    month_label = format_date("month", "month")
    statement = build_statement_lines(
        F.col("this.pnl"), F.col("mgmt_fee_pct"), "report"
    )
    return report_pack.withColumn("symbol", currency_symbol(F.col("currency"))).select(
        *PROPERTY_MONTH_KEY,
        "report_key",
        F.concat_ws(f" {DASH} ", "name", month_label).alias("title"),
        F.col("name").alias("property_name"),
        "location",
        month_label.alias("month_label"),
        F.array(*(_build_kpi_card(measure, is_ratio) for measure in CARD_LABELS)).alias(
            "cards"
        ),
        with_formatted_amounts(statement, "amount").alias("statement"),
        build_trend_series("room_revenue").alias("revenue_series"),
        build_trend_series("occupancy_pct").alias("occupancy_series"),
        with_formatted_amounts("sources", "revenue").alias("sources"),
        "paragraphs",
    )


def select_report_headlines(reports: DataFrame) -> DataFrame:
    """Flatten the formatted headline metrics from `owner_report` into top-level columns."""
    col_names = (
        "occupancy" if measure == "occupancy_rate" else measure
        for measure in CARD_LABELS
    )
    return reports.selectExpr(
        "property_id",
        "title",
        *(f"cards[{index}].value AS {name}" for index, name in enumerate(col_names)),
        "cards[0].mom AS revenue_mom",
        "cards[0].yoy AS revenue_yoy",
        "element_at(statement, -1).text AS net_profit_owner",
    )


def build_delivery_outbox(
    candidates: DataFrame, portal_url: str, sender: str = "Your property manager"
) -> DataFrame:
    """Build one email record per report for a mail service to deliver. No email is sent here."""
    month_label = format_date("month", "month")
    greeting = F.format_string(
        "Hi %s,", coalesce_text(first_word("owner_name"), "there")
    )
    return candidates.select(
        "property_id",
        "report_key",
        "recipient",
        F.format_string(EMAIL_SUBJECT, "name", month_label).alias("subject"),
        F.translate(F.format_string("%s %s.pdf", "name", month_label), " ", "_").alias(
            "attachment_name"
        ),
        greeting.alias("greeting"),
        F.format_string(
            EMAIL_BODY, greeting, month_label, "name", F.lit(portal_url), F.lit(sender)
        ).alias("body"),
    )


def build_audit_changes(
    audit: DataFrame, report_pack: DataFrame, portal_url: str, emailed_at: datetime
) -> DataFrame:
    """Build the audit row to upsert for each produced report, with a snapshot of the month's metrics as sent."""
    pnl = F.col("this.pnl").withField("mgmt_fee_pct", F.col("mgmt_fee_pct"))
    snapshot = F.struct("this.kpis", pnl.alias("pnl"), "this.alos")
    audit_rows = report_pack.select(
        stable_id("report", "report_key").alias("id"),
        *PROPERTY_MONTH_KEY,
        F.concat(F.lit(f"{portal_url}/reports/"), "report_key").alias("pdf_url"),
        F.col("commentary").alias("ai_commentary"),
        F.to_json(snapshot, {"ignoreNullFields": "false"}).alias("kpis_snapshot"),
        F.lit(emailed_at).alias("emailed_at"),
        F.col("recipient").alias("emailed_to"),
    )
    return with_upsert_action(audit_rows, audit, PROPERTY_MONTH_KEY)


def upsert_report_audit(audit: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `build_audit_changes` output into the audit table. A regenerated report updates its row but keeps its id."""
    return apply_upserts(audit, changes, PROPERTY_MONTH_KEY, _AUDIT_COLUMNS)


def compute_report_restatements(
    sales: DataFrame, audit: DataFrame, properties: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile each closed month's current revenue against its reported revenue, if any."""
    is_closed = F.col("month") < month_start(as_of)
    actuals = sales.filter(is_closed & (F.col("room_revenue") != 0)).select(
        *PROPERTY_MONTH_KEY, "room_revenue"
    )
    snapshots = with_json_values(
        audit.filter(is_closed), "kpis_snapshot", {"figure": "kpis.room_revenue"}
    )
    reported_revenue = parse_amount(as_text(F.col("figure")), TOTAL_TYPE)
    reported = snapshots.select(
        *PROPERTY_MONTH_KEY, "id", reported_revenue.alias("reported_revenue")
    )
    state = (
        F.when(F.isnull("id"), "missing")
        .when(F.isnull("reported_revenue"), "no_snapshot")
        .when(F.col("difference") == 0, "same")
        .otherwise("restated")
    )
    return (
        filter_by_active_properties(
            actuals.join(reported, PROPERTY_MONTH_KEY, "full"), properties
        )
        .withColumn("current_revenue", round_half_up(F.zeroifnull("room_revenue")))
        .withColumn(
            "difference", F.expr("current_revenue - reported_revenue").cast(TOTAL_TYPE)
        )
        .select(
            *PROPERTY_MONTH_KEY,
            "current_revenue",
            "reported_revenue",
            "difference",
            state.alias("state"),
        )
    )
