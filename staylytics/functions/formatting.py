"""Display formatting helpers. Nulls propagate so that the caller can choose the placeholder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.money import round_half_up, round_for_comparison

DASH = "—"

# Currencies not listed here are formatted without a symbol.
CURRENCY_SYMBOLS = {"GBP": "£", "USD": "$", "EUR": "€"}

# Date patterns: February 2025, Feb 25, 2025-02, Fri, Friday.
DATE_STYLES = {
    "month": "MMMM yyyy",
    "short_month": "MMM yy",
    "month_key": "yyyy-MM",
    "short_day": "EEE",
    "day": "EEEE",
}


def coalesce_text(text: Column | str, placeholder: str = DASH) -> Column:
    return F.coalesce(text, F.lit(placeholder))


def format_date(date_col: Column | str, style: str) -> Column:
    return F.date_format(date_col, DATE_STYLES[style])


def currency_symbol(code: Column) -> Column:
    symbols = F.create_map(
        *(F.lit(item) for pair in CURRENCY_SYMBOLS.items() for item in pair)
    )
    return coalesce_text(symbols[code], "")


def format_fixed(value: Column, places: int) -> Column:
    """Format a number with a fixed number of decimal places and no thousands separators."""
    return round_half_up(value, places).cast("string")


def format_short(value: Column) -> Column:
    """Format a decimal of scale 2, dropping at most one trailing zero: 20.0, 17.5, 12.25."""
    return F.regexp_replace(value.cast("string"), "0$", "")


def format_currency(amount: Column, symbol: Column, places: int = 2) -> Column:
    """Format an amount with thousands separators and the symbol before any minus sign: £-1,234.50."""
    return F.concat(symbol, F.format_number(round_half_up(amount, places), places))


def format_pct(value: Column, is_ratio: bool = False) -> Column:
    """Format a value as a percentage with one decimal place.

    Values outside ±1 are assumed to be percentages already, so an overbooked ratio of 1.2 becomes 1.2%.
    Set `is_ratio` to format it as 120.0%.
    """
    scaled = (
        value * 100
        if is_ratio
        else F.when(F.abs(value) <= 1, value * 100).otherwise(value)
    )
    return F.concat(format_fixed(scaled, 1), F.lit("%"))


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percentage change, or null if either value is null or `previous` is 0."""
    # Spark limits the quotient of two high-precision decimals to scale 6; doubles retain more digits.
    return round_for_comparison(
        F.try_divide((current - previous).cast("double") * 100, previous.cast("double"))
    )


def format_change(change: Column) -> Column:
    """Format a signed percentage with one decimal place. Negatives that round to zero keep their sign: -0.0%."""
    sign = F.when(change < 0, "-").otherwise("+")
    return F.concat(sign, format_fixed(F.abs(change), 1), F.lit("%"))


def rate_text(baseline: Column, target: Column, symbol: str = "€") -> Column:
    """Format a recommendation in whole units: '€100 → €120', '€100' if unchanged, or a dash if `target` is null."""
    baseline_text, target_text = (
        F.concat(F.lit(symbol), format_fixed(rate, 0)) for rate in (baseline, target)
    )
    change_text = F.concat_ws(" → ", baseline_text, target_text)
    return (
        F.when(target.isNull(), DASH)
        .when(target == baseline, baseline_text)
        .otherwise(change_text)
    )
