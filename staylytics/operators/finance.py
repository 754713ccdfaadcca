"""Profit and loss (P&L) per property and month.

Each month has two views. The owner *report* estimates OTA fees from standard commission rates
and charges cleaning and linen per booking. The *dashboard* shows only recorded amounts.
`compute_monthly_pnl` computes both in one pass; the statements are projections of its output.
"""

from datetime import date
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.channels import (
    COMMISSION_RATES,
    Rates,
    normalized_channel,
    commission_rate,
)
from staylytics.functions.dates import month_of
from staylytics.functions.formatting import format_short
from staylytics.functions.money import (
    TOTAL_TYPE,
    cast_intermediate,
    round_half_up,
    total,
)
from staylytics.functions.stays import has_nights
from staylytics.operators.kpis import (
    LEDGER_KEY,
    PROPERTY_MONTH_KEY,
    ledger_sum_exprs,
    build_stay_ledger,
)
from staylytics.operators.scope import with_property_id, filter_live_reservations
from staylytics.sources.schemas import EXPENSE_CATEGORIES

# Ordered line items and labels for each statement. %s is a placeholder for the fee percentage.
STATEMENT_LAYOUTS = {
    "report": {
        "gross_revenue": "Gross Revenue",
        "ota_fees": "OTA Fees",
        "cleaning": "Cleaning Wages",
        "linen": "Linen (weighted avg)",
        "maintenance": "Maintenance",
        "other_expenses": "Other",
        "mgmt_fee": "Management Fee (%s%%)",
        "net_profit_owner": "Net Profit for Owner",
    },
    "dashboard": {
        "gross_revenue": "Gross Revenue",
        "ota_fees": "OTA Fees",
        "cleaning": "Cleaning",
        "linen": "Linen",
        "maintenance": "Maintenance",
        "utilities": "Utilities",
        "other": "Other",
        "mgmt_fee": "Management Fee (%s%%)",
        "net_profit_owner": "Net Profit for Owner",
    },
}
_INCOME_LINES = ("gross_revenue", "net_profit_owner")


def aggregate_expenses_by_category(
    expenses: DataFrame, properties: DataFrame
) -> DataFrame:
    """Sum expenses by property, stored date and category.

    `reaches_pnl` is true only if the date is the first of a month and the property exists in `properties`.
    """
    totals = expenses.groupBy(*PROPERTY_MONTH_KEY, "category").agg(
        total("amount").alias("amount"), F.count("*").alias("entries")
    )
    flagged_totals = totals.join(
        properties.selectExpr("id AS property_id", "true AS known"),
        "property_id",
        "left",
    )
    return flagged_totals.withColumn(
        "reaches_pnl", F.expr("known IS NOT NULL AND day(month) = 1")
    ).drop("known")


def _sum_estimated_fees(rates: Rates) -> Column:
    """Sum estimated OTA fees across a month's sources. Each source's revenue is rounded to cents first."""
    return round_half_up(
        F.zeroifnull(
            F.sum(
                round_half_up(F.col("revenue"))
                * commission_rate(normalized_channel(), rates)
            )
        )
    )


def estimate_ota_fees(
    source_mix: DataFrame, rates: Rates = COMMISSION_RATES
) -> DataFrame:
    """Estimate OTA fees per property and month from standard commission rates."""
    return source_mix.groupBy(*PROPERTY_MONTH_KEY).agg(
        _sum_estimated_fees(rates).alias("ota_fees")
    )


def _turnover_cost_expr(category: str) -> Column:
    return F.expr(
        f"CAST(bookings * zeroifnull({category}_fee_per_turnover) AS {TOTAL_TYPE})"
    )


def compute_turnover_costs(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute cleaning and linen costs from the property's per-booking fees. A stay spanning two months is charged twice."""
    costs = (
        _turnover_cost_expr(category).alias(category)
        for category in ("cleaning", "linen")
    )
    return sales.join(with_property_id(properties), "property_id").select(
        *PROPERTY_MONTH_KEY, "bookings", *costs
    )


def _build_pnl_struct(ota_fees: Column, costs: dict[str, Column]) -> Column:
    """Build a P&L struct. The management fee and net profit are computed from unrounded revenue."""
    gross = F.col("gross")
    mgmt_fee = round_half_up(gross * F.col("mgmt_fee_pct") * Decimal("0.01"))
    total_costs = reduce(add, costs.values(), mgmt_fee).cast(TOTAL_TYPE)
    return F.struct(
        round_half_up(gross).alias("gross_revenue"),
        round_half_up(ota_fees).alias("ota_fees"),
        *(cost.cast(TOTAL_TYPE).alias(name) for name, cost in costs.items()),
        mgmt_fee.alias("mgmt_fee"),
        round_half_up(gross - ota_fees - total_costs).alias("net_profit_owner"),
    )


def compute_monthly_pnl(
    ledger: DataFrame,
    expenses: DataFrame,
    properties: DataFrame,
    rates: Rates = COMMISSION_RATES,
) -> DataFrame:
    """Compute the `report` and `dashboard` P&L structs for each property and month with sales or expenses.

    Expense-only months show a loss. If `mgmt_fee_pct` is null, the management fee and net profit are null.
    Expenses in unknown categories count as "other" in the report and are excluded from the dashboard.
    """
    source_totals = ledger.groupBy(*LEDGER_KEY).agg(*ledger_sum_exprs())
    monthly_sales = source_totals.groupBy(*PROPERTY_MONTH_KEY).agg(
        F.sum("bookings").alias("bookings"),
        cast_intermediate(F.sum("revenue")).alias("gross"),
        cast_intermediate(F.sum("ota_fees")).alias("recorded_fees"),
        _sum_estimated_fees(rates).alias("estimated_fees"),
    )
    monthly_expenses = (
        expenses.filter("day(month) = 1")
        .groupBy(*PROPERTY_MONTH_KEY)
        .agg(
            F.sum("amount").alias("all_expenses"),
            *(
                F.expr(f"sum(amount) FILTER (WHERE category = '{name}') AS {name}")
                for name in EXPENSE_CATEGORIES
            ),
        )
    )
    monthly_totals = monthly_sales.join(monthly_expenses, PROPERTY_MONTH_KEY, "full")
    amount_exprs = (
        f"zeroifnull({name}) AS {name}"
        for name in monthly_totals.columns
        if name not in PROPERTY_MONTH_KEY
    )
    report_costs = {
        "cleaning": _turnover_cost_expr("cleaning") + F.col("cleaning"),
        "linen": _turnover_cost_expr("linen") + F.col("linen"),
        "maintenance": F.col("maintenance"),
        "other_expenses": F.expr("all_expenses - cleaning - linen - maintenance"),
    }
    recorded_costs = {name: F.col(name) for name in EXPENSE_CATEGORIES}
    return (
        monthly_totals.selectExpr(*PROPERTY_MONTH_KEY, *amount_exprs)
        .join(with_property_id(properties), "property_id")
        .select(
            *PROPERTY_MONTH_KEY,
            "mgmt_fee_pct",
            _build_pnl_struct(F.col("estimated_fees"), report_costs).alias("report"),
            _build_pnl_struct(F.col("recorded_fees"), recorded_costs).alias(
                "dashboard"
            ),
        )
    )


def owner_pnl(monthly_pnl: DataFrame) -> DataFrame:
    """Select the owner report P&L as top-level columns."""
    return monthly_pnl.select(*PROPERTY_MONTH_KEY, "report.*")


def select_recorded_pnl(monthly_pnl: DataFrame) -> DataFrame:
    """Select the dashboard P&L as top-level columns."""
    return monthly_pnl.select(*PROPERTY_MONTH_KEY, "dashboard.*")


def build_zero_pnl(layout: str) -> Column:
    """Build the default P&L struct for a month with no sales or expenses. Requires a `mgmt_fee_pct` column."""
    zero = f"CAST(0 AS {TOTAL_TYPE})"
    fee_dependent_exprs = dict.fromkeys(
        ("mgmt_fee", "net_profit_owner"), f"if(mgmt_fee_pct IS NULL, NULL, {zero})"
    )
    return F.struct(
        *(
            F.expr(f"{fee_dependent_exprs.get(name, zero)} AS {name}")
            for name in STATEMENT_LAYOUTS[layout]
        )
    )


def get_pnl_for_month(
    monthly_pnl: DataFrame, properties: DataFrame, month: date
) -> DataFrame:
    """Return both P&Ls for each property in `month`, zero-filled where there are no sales or expenses."""
    filtered_pnl = monthly_pnl.filter(F.col("month") == month).select(
        "property_id", *STATEMENT_LAYOUTS
    )
    pnl_columns = (
        F.coalesce(layout, build_zero_pnl(layout)).alias(layout)
        for layout in STATEMENT_LAYOUTS
    )
    joined = with_property_id(properties).join(filtered_pnl, "property_id", "left")
    return joined.select(
        "property_id", F.lit(month).alias("month"), "mgmt_fee_pct", *pnl_columns
    )


def build_statement_lines(pnl: Column, fee_pct: Column, layout: str) -> Column:
    """Convert a P&L to a `(label, amount)` array with costs negated. The report layout omits "Other" when it is zero."""
    fee_text = format_short(fee_pct) if layout == "report" else fee_pct.cast("string")
    lines = []
    for name, label in STATEMENT_LAYOUTS[layout].items():
        text = F.format_string(label, fee_text) if name == "mgmt_fee" else F.lit(label)
        amount = pnl[name] if name in _INCOME_LINES else -pnl[name]
        line = F.struct(text.alias("label"), amount.alias("amount"))
        lines.append(F.when(amount != 0, line) if name == "other_expenses" else line)
    return F.array_compact(F.array(*lines))


def build_pnl_statement(monthly_pnl: DataFrame) -> DataFrame:
    """Explode both statements into numbered line items for properties with a non-null `mgmt_fee_pct`."""
    lines = (
        build_statement_lines(F.col(layout), F.col("mgmt_fee_pct"), layout)
        for layout in STATEMENT_LAYOUTS
    )
    statements = F.map_from_arrays(F.lit(list(STATEMENT_LAYOUTS)), F.array(*lines))
    return (
        monthly_pnl.filter("mgmt_fee_pct IS NOT NULL")
        .select(*PROPERTY_MONTH_KEY, F.explode(statements).alias("layout", "lines"))
        .select(
            *PROPERTY_MONTH_KEY,
            "layout",
            F.posexplode_outer("lines").alias("place", "line"),
        )
        .selectExpr(
            *PROPERTY_MONTH_KEY,
            "layout",
            "place + 1 AS line_no",
            "line.label",
            "line.amount",
        )
    )


def reconcile_pnl(monthly_pnl: DataFrame) -> DataFrame:
    """Break down the net profit variance between dashboard and report into three components and a rounding residual."""
    variance_formulas = {
        "report_net": "report.net_profit_owner",
        "dashboard_net": "dashboard.net_profit_owner",
        "gap": "dashboard_net - report_net",
        "fee_gap": "report.ota_fees - dashboard.ota_fees",
        "turnover_costs": "report.cleaning + report.linen - dashboard.cleaning - dashboard.linen",
        "unlisted_expenses": "report.other_expenses - dashboard.utilities - dashboard.other",
        "residual": "gap - fee_gap - turnover_costs - unlisted_expenses",
    }
    amount_exprs = (
        f"CAST({formula} AS {TOTAL_TYPE}) AS {name}"
        for name, formula in variance_formulas.items()
    )
    return monthly_pnl.filter("mgmt_fee_pct IS NOT NULL").selectExpr(
        *PROPERTY_MONTH_KEY, *amount_exprs
    )


def build_revenue_basis_bridge(reservations: DataFrame) -> DataFrame:
    """Reconcile monthly revenue from the check-in basis to the stay basis.

    stay_revenue = arrival_revenue - nightless_revenue - carried_out + carried_in
    """
    # Extend zero-night stays to one night solely so they get a ledger entry in their check-in month.
    stays = filter_live_reservations(reservations).withColumns(
        {
            "slept": has_nights(),
            "check_out": F.greatest("check_out", F.date_add("check_in", 1)),
        }
    )
    ledger = build_stay_ledger(stays).withColumn(
        "arrived", F.col("month") == month_of("check_in")
    )
    bridge_formulas = {
        "arrival_revenue": "sum(net_amount) FILTER (WHERE arrived)",
        "nightless_revenue": "sum(net_amount) FILTER (WHERE NOT slept)",
        "carried_out": "sum(net_amount - revenue) FILTER (WHERE arrived)",
        "carried_in": "sum(revenue) FILTER (WHERE NOT arrived)",
        "stay_revenue": "sum(revenue) FILTER (WHERE slept)",
    }
    agg_exprs = (
        round_half_up(F.zeroifnull(F.expr(formula))).alias(name)
        for name, formula in bridge_formulas.items()
    )
    return ledger.groupBy(*PROPERTY_MONTH_KEY).agg(*agg_exprs)
