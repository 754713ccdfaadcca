"""Month-over-month and year-over-year KPI comparisons and trends.

Months without sales have no KPI row, so periods are looked up by calendar month rather than with `lag`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.dates import month_start
from staylytics.functions.formatting import format_date, pct_change
from staylytics.functions.money import round_half_up, round_for_comparison
from staylytics.operators.finance import build_zero_pnl
from staylytics.operators.joins import union_by_name
from staylytics.operators.kpis import (
    KPI_MEASURES,
    PROPERTY_MONTH_KEY,
    MonthRange,
    rank_sources,
)
from staylytics.operators.scope import get_active_properties

# Offset of each period from the report month, in months.
PERIOD_MONTH_OFFSETS = {"this": 0, "prev": -1, "yoy": -12}
TREND_MONTHS = 13

# Measures reported with a percentage change; the first three also get a direction indicator.
COMPARED_MEASURES = ("room_revenue", "occupancy_rate", "adr", "revpar", "bookings")
MEASURES_WITH_DIRECTION = COMPARED_MEASURES[:3]


def trend_months(end_month: date, months_back: int = TREND_MONTHS) -> MonthRange:
    """Return the inclusive bounds of the `months_back` months ending with `end_month`."""
    return month_start(end_month, 1 - months_back), month_start(end_month)


def build_period_keys(properties: DataFrame, month: date) -> DataFrame:
    """Return `property_id`, `period` and `month` for the three comparison periods of each active property."""
    periods = (
        F.struct(
            F.lit(name).alias("period"),
            F.lit(month_start(month, offset)).alias("month"),
        )
        for name, offset in PERIOD_MONTH_OFFSETS.items()
    )
    return get_active_properties(properties).select(
        "property_id", F.inline(F.array(*periods))
    )


def lookup_monthly_kpis(kpis: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up the KPIs for each property and month in `keys`.

    Missing months are zero-filled, including capacity. Nulls in existing rows are preserved.
    """
    measures = (f"if(bookings IS NULL, 0, {name}) AS {name}" for name in KPI_MEASURES)
    return keys.join(kpis, PROPERTY_MONTH_KEY, "left").selectExpr(
        *keys.columns, *measures
    )


def build_kpi_comparison(
    properties: DataFrame, kpis: DataFrame, month: date
) -> DataFrame:
    """Build the KPI-only subset of `build_comparison_pack` for a single month."""
    period_metrics = F.struct("month", F.struct(*KPI_MEASURES).alias("kpis"))
    period_map = F.map_from_entries(
        F.collect_list(F.struct("period", period_metrics))
    ).alias("periods")
    period_exprs = (f"periods['{name}'] AS {name}" for name in PERIOD_MONTH_OFFSETS)
    period_kpis = lookup_monthly_kpis(kpis, build_period_keys(properties, month))
    return (
        period_kpis.groupBy("property_id")
        .agg(period_map)
        .selectExpr("property_id", *period_exprs)
    )


def _build_monthly_fact_maps(facts: dict[str, DataFrame]) -> DataFrame:
    """Return one row per property with a month-to-value map per fact. Map size is bounded by the number of months."""
    all_facts = union_by_name(
        df.select(*PROPERTY_MONTH_KEY, name) for name, df in facts.items()
    )
    entries = {
        name: F.collect_list(F.when(F.isnotnull(name), F.struct("month", name)))
        for name in facts
    }
    return all_facts.groupBy("property_id").agg(
        *(F.map_from_entries(entries[name]).alias(name) for name in facts)
    )


def _trend_point_columns(month: Column, kpis: Column) -> list[Column]:
    return [
        format_date(month, "short_month").alias("month_label"),
        round_half_up(kpis["room_revenue"]).alias("room_revenue"),
        round_half_up(kpis["occupancy_rate"] * 100, 1).alias("occupancy_pct"),
        round_half_up(kpis["adr"]).alias("adr"),
    ]


def build_comparison_pack(
    reports: DataFrame,
    kpis: DataFrame,
    source_mix: DataFrame,
    alos: DataFrame,
    monthly_pnl: DataFrame | None = None,
) -> DataFrame:
    """Enrich `reports`, which holds property columns and any `month`, with the data each report needs.

    Adds the structs `this`, `prev` and `yoy` (each with `month`, `kpis`, `alos` and, if `monthly_pnl` is
    provided, `pnl`), the month's ranked `sources`, and the 13-month `trend`.
    """
    ranked_sources = F.sort_array(
        F.collect_list(F.struct("position", "source", "revenue", "nights"))
    ).alias("sources")
    facts = {
        "kpis": kpis.withColumn("kpis", F.struct(*KPI_MEASURES)),
        "sources": rank_sources(source_mix)
        .groupBy(PROPERTY_MONTH_KEY)
        .agg(ranked_sources),
        "alos": alos,
    } | ({} if monthly_pnl is None else {"report": monthly_pnl})

    def build_period_struct(offset: int) -> Column:
        month = F.add_months("month", offset)
        month_facts = {name: F.try_element_at(name, month) for name in facts}
        month_kpis = month_facts["kpis"]
        measures = (
            F.when(month_kpis.isNull(), 0).otherwise(month_kpis[name]).alias(name)
            for name in KPI_MEASURES
        )
        pnl = (
            []
            if monthly_pnl is None
            else [
                F.coalesce(month_facts["report"], build_zero_pnl("report")).alias("pnl")
            ]
        )
        return F.struct(
            month.alias("month"),
            F.struct(*measures).alias("kpis"),
            *pnl,
            month_facts["alos"].alias("alos"),
        )

    first_month = F.add_months("month", 1 - TREND_MONTHS)
    months_with_sales = F.sort_array(
        F.filter(
            F.map_keys("kpis"), lambda month: month.between(first_month, F.col("month"))
        )
    )
    array_columns = {
        "sources": F.try_element_at("sources", F.col("month")),
        "trend": F.transform(
            months_with_sales,
            lambda month: F.struct(
                *_trend_point_columns(month, F.element_at("kpis", month))
            ),
        ),
    }
    new_columns = {
        name: build_period_struct(offset)
        for name, offset in PERIOD_MONTH_OFFSETS.items()
    }
    new_columns |= {
        name: F.coalesce(items, F.array()) for name, items in array_columns.items()
    }
    return (
        reports.join(_build_monthly_fact_maps(facts), "property_id", "left")
        .withColumns(new_columns)
        .drop("kpis", "alos", "report")
    )


def pct_change_from(period: str, measure: str) -> Column:
    """Return the unrounded percentage change in `measure` from an earlier `period` of a comparison pack."""
    return pct_change(F.col(f"this.kpis.{measure}"), F.col(f"{period}.kpis.{measure}"))


def classify_change_direction(current: Column, baseline: Column) -> Column:
    """Return `pos` if both values are non-null and non-zero and `current` is at least `baseline`, otherwise `neg`."""
    return F.when(
        (current != 0)
        & (baseline != 0)
        & (round_for_comparison(current - baseline) >= 0),
        "pos",
    ).otherwise("neg")


def compute_kpi_deltas(comparison_pack: DataFrame) -> DataFrame:
    """Compute MoM and YoY changes per property and measure. Occupancy change is relative, not in percentage points."""
    metric_values = F.array(
        *(
            F.struct(
                F.lit(measure).alias("metric"),
                *(
                    F.expr(
                        f"CAST({period}.kpis.{measure} AS decimal(37,19)) AS {period}_value"
                    )
                    for period in PERIOD_MONTH_OFFSETS
                ),
            )
            for measure in COMPARED_MEASURES
        )
    )
    current = F.col("this_value")
    baselines = {"mom": F.col("prev_value"), "yoy": F.col("yoy_value")}
    has_direction = F.col("metric").isin(*MEASURES_WITH_DIRECTION)
    changes = {
        f"{name}_pct": round_half_up(pct_change(current, baseline), 1)
        for name, baseline in baselines.items()
    }
    directions = {
        f"{name}_direction": F.when(
            has_direction, classify_change_direction(current, baseline)
        )
        for name, baseline in baselines.items()
    }
    return comparison_pack.select("property_id", F.inline(metric_values)).withColumns(
        changes | directions
    )


def build_revenue_trend(
    kpis: DataFrame, end_month: date, months_back: int = TREND_MONTHS
) -> DataFrame:
    """Build each property's rounded chart series through `end_month`. Months without sales are omitted."""
    recent_kpis = kpis.filter(
        F.isnotnull("property_id")
        & F.col("month").between(*trend_months(end_month, months_back))
    )
    return recent_kpis.select(
        *PROPERTY_MONTH_KEY,
        F.row_number()
        .over(Window.partitionBy("property_id").orderBy("month"))
        .alias("position"),
        *_trend_point_columns(F.col("month"), F.struct(*KPI_MEASURES)),
    )


def get_overview_month_range(as_of: date, until: date | None = None) -> MonthRange:
    """Return the dashboard month range, which starts a year before `as_of` and is open-ended unless `until` is set."""
    return trend_months(as_of)[0], month_start(until or date.max)


def build_overview_trend(
    kpis: DataFrame, as_of: date, until: date | None = None
) -> DataFrame:
    """Build each property's dashboard series from a year before `as_of`, flagging its last month with `is_latest`.

    Future months with bookings are included unless `until` excludes them.
    """
    recent_kpis = kpis.filter(
        F.isnotnull("property_id")
        & F.col("month").between(*get_overview_month_range(as_of, until))
    )
    is_latest = F.col("month") == F.max("month").over(Window.partitionBy("property_id"))
    return recent_kpis.select(
        *PROPERTY_MONTH_KEY, *COMPARED_MEASURES, is_latest.alias("is_latest")
    )


def get_latest_kpis(
    kpis: DataFrame, as_of: date, until: date | None = None
) -> DataFrame:
    """Return the latest `build_overview_trend` row for each property, replacing null occupancy with 0."""
    latest_kpis = (
        build_overview_trend(kpis, as_of, until).filter("is_latest").drop("is_latest")
    )
    return latest_kpis.withColumn("occupancy_rate", F.zeroifnull("occupancy_rate"))


def get_pivot_month_range(as_of: date) -> MonthRange:
    """Return the revenue matrix range: the month of `as_of` and the 13 preceding months."""
    return trend_months(as_of, TREND_MONTHS + 1)


def build_revenue_matrix(
    sales: DataFrame, properties: DataFrame, as_of: date
) -> DataFrame:
    """Build the month-by-property revenue matrix in long format, filling gaps with 0.

    Months and properties with no sales at all in the range are omitted.
    """
    property_names = properties.selectExpr("id AS property_id", "name AS property_name")
    recent_sales = sales.filter(
        F.col("month").between(*get_pivot_month_range(as_of))
    ).join(property_names, "property_id")
    months_with_sales = recent_sales.agg(F.collect_set("month")).scalar()
    return (
        recent_sales.groupBy("property_id", "property_name")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month, room_revenue))) AS revenues"
            )
        )
        .withColumn("months", months_with_sales)
        .withColumn("month", F.explode_outer("months"))
        .selectExpr(
            "month",
            "property_id",
            "property_name",
            "zeroifnull(revenues[month]) AS revenue",
        )
    )


def pivot_revenue_matrix(matrix: DataFrame, property_ids: list[str]) -> DataFrame:
    """Pivot `build_revenue_matrix` output to one column per given property ID, since names are not unique."""
    return (
        matrix.groupBy("month")
        .pivot("property_id", property_ids)
        .agg(F.zeroifnull(F.sum("revenue")))
        .fillna(0)
    )
