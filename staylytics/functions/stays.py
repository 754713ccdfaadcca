"""Column expressions for reservations. A stay spans check-in (inclusive) to check-out (exclusive)."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.dates import utc_date
from staylytics.functions.money import divide_money

# Revenue-generating statuses and the cancellation status. Matching is exact.
LIVE_STATUSES = ("confirmed", "checked_out")
CANCELLED_STATUS = "cancelled"


def is_live(status_col: str = "status") -> Column:
    return F.col(status_col).isin(*LIVE_STATUSES)


def is_cancelled() -> Column:
    return F.col("status").eqNullSafe(CANCELLED_STATUS)


def has_nights() -> Column:
    return F.expr("check_out > check_in")


def is_priced() -> Column:
    """Check whether the stay has a positive nightly rate."""
    return F.expr("net_amount > 0 AND check_out > check_in")


def stay_nights() -> Column:
    """Return the number of days from check-in to check-out, which may be zero or negative."""
    return F.datediff("check_out", "check_in")


def nightly_rate() -> Column:
    return divide_money(F.col("net_amount"), stay_nights())


def lead_days() -> Column:
    """Return the lead time in days from the UTC booking date to check-in."""
    return F.datediff("check_in", utc_date("booked_at"))


def overlaps_range(start_date: date, end_date: date) -> Column:
    """Check whether the stay has a night in the inclusive date range. Supports predicate pushdown."""
    return (
        (F.col("check_in") <= end_date)
        & (F.col("check_out") > start_date)
        & has_nights()
    )


def nights_within(start_date: date, end_date: date) -> Column:
    """Count the stay's nights from `start_date` to `end_date`, inclusive."""
    overlap_end = F.least("check_out", F.lit(end_date + timedelta(days=1)))
    return F.greatest(
        F.datediff(overlap_end, F.greatest("check_in", F.lit(start_date))), F.lit(0)
    )


def night_offsets(start_date: date, end_date: date) -> Column:
    """Return the in-range nights as day offsets from `start_date`. The stay must satisfy `overlaps_range`."""
    start_offset = F.greatest(F.datediff("check_in", F.lit(start_date)), F.lit(0))
    end_offset = F.least(
        F.datediff("check_out", F.lit(start_date)) - 1,
        F.lit((end_date - start_date).days),
    )
    return F.sequence(start_offset, end_offset)


def listed_units() -> Column:
    """Return a property's manually maintained unit count, defaulting to 1 when null or 0."""
    return F.expr("coalesce(nullif(total_units, 0), 1)")
