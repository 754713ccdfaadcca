"""Backfill after an outage by replaying the daily sync in order, as it would have run on each date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.dates import utc_date
from staylytics.operators import runs
from staylytics.plans.sync import PROCESSED_RESPONSES, daily_sync
from staylytics.sources.warehouse import Warehouse

SYNC_DAYS = "sync_days"


def _build_daily_sync_summary(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Summarize a daily sync from published tables only, so a restart right after the sync gives the same result."""
    run_ids = (
        warehouse.read(PROCESSED_RESPONSES)
        .filter(F.col("applied_on") == run_date)
        .select(runs.run_id().alias("id"))
    )
    kpis = warehouse.read("monthly_kpis")
    totals = {
        "unit_count": warehouse.read("rental_units").agg(F.count("*")),
        "reservation_count": runs.count_reservations(warehouse.read("reservations")),
        "room_nights_sold": kpis.selectExpr("zeroifnull(sum(room_nights_sold))"),
        "room_revenue": kpis.selectExpr("zeroifnull(double(sum(room_revenue)))"),
    }
    summary = (
        warehouse.read("sync_runs")
        .join(run_ids, "id", "left_semi")
        .select(
            F.lit(run_date).alias("run_date"),
            F.count("*").alias("batches"),
            F.expr("if(bool_or(status = 'failed'), 'failed', 'success') AS status"),
            F.expr("zeroifnull(sum(records_upserted)) AS records_upserted"),
        )
    )
    return summary.withColumns({name: total.scalar() for name, total in totals.items()})


def catch_up_sync(
    warehouse: Warehouse, responses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Backfill dates in the inclusive range that are missing from `sync_days`, and return its rows for that range.

    A batch's landing date is the UTC date of its last API call. Each daily sync applies the batches landed
    by its run date, using that date's check-in window. A day marked as failed does not block later days.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range of days ends on {end_date}, before it begins on {start_date}"
        )
    # Safe to collect to the driver: both results have only one entry per daily run.
    landing_dates = dict(
        runs.landed_runs(responses).select("batch", utc_date("finished_at")).collect()
    )
    processed_dates = (
        {
            run_date
            for [run_date] in warehouse.read(SYNC_DAYS).select("run_date").collect()
        }
        if warehouse.has(SYNC_DAYS)
        else ()
    )
    for run_date in (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        if run_date not in processed_dates:
            landed_batches = [
                batch
                for batch, landing_date in landing_dates.items()
                if landing_date <= run_date
            ]
            daily_sync(
                warehouse,
                responses.filter(F.col("batch").isin(landed_batches)),
                run_date,
            )
            warehouse.publish(
                append={SYNC_DAYS: _build_daily_sync_summary(warehouse, run_date)}
            )
    return warehouse.read(SYNC_DAYS).filter(
        F.col("run_date").between(start_date, end_date)
    )
