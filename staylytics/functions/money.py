"""Decimal arithmetic whose rounded results match exact rational arithmetic.

Prorated amounts such as 1/3 have no finite decimal form, but must still sum to the original, and
half-cent totals must round away from zero. Shares are therefore computed at scale 20, sums are
kept at scale 14, and values are rounded to scale 10 before the final rounding for display. Each step
absorbs the truncation error of the previous one, and results are independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
_INTERMEDIATE_TYPE = "decimal(32,14)"
_COMPARISON_SCALE = 10


def divide_money(amount: Column, days: Column) -> Column:
    """Return `amount / days` to 20 decimal places, or null if `days` is 0."""
    # Spark derives the scale of a quotient from the precision of the divisor.
    return F.try_divide(amount, days.cast("decimal(17,0)"))


def prorate(amount: Column, days: Column, total_days: Column) -> Column:
    """Prorate `amount` for `days` out of `total_days`."""
    share = divide_money(amount * days.cast("decimal(7,0)"), total_days)
    return F.when(days == total_days, amount).otherwise(share)


def cast_intermediate(value: Column) -> Column:
    """Cast a sum or mean of prorated amounts to a decimal type with headroom for further arithmetic."""
    return value.cast(_INTERMEDIATE_TYPE)


def round_for_comparison(value: Column) -> Column:
    """Round away truncation error so that `value` can be compared reliably."""
    return value.cast(f"decimal(38,{_COMPARISON_SCALE})")


def round_half_up(value: Column, places: int = 2, precision: int = 22) -> Column:
    """Round half away from zero after removing truncation error."""
    return round_for_comparison(value).cast(f"decimal({precision},{places})")


def total(amount: Column | str) -> Column:
    """Return the aggregate sum of monetary amounts at scale 2, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def cast_unrounded_to_double(df: DataFrame) -> DataFrame:
    """Cast high-scale intermediate decimals to double, for results that are only displayed or charted."""
    unrounded_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
        and field.dataType.scale >= _COMPARISON_SCALE
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in unrounded_cols})
