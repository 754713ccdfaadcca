"""Sales channel classification and online travel agency (OTA) commission rates."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.text import strip

Rates = Mapping[str, Decimal]

# Standard commission rate per OTA, and the flat rate used for quick estimates.
COMMISSION_RATES: Rates = {
    "booking.com": Decimal("0.15"),
    "expedia": Decimal("0.15"),
    "airbnb": Decimal("0.15"),
    "airbnb (api)": Decimal("0.15"),
    "agoda": Decimal("0.15"),
    "vrbo": Decimal("0.08"),
}
FLAT_COMMISSION = Decimal("0.15")

# OTAs whose fees count as revenue leakage in the portfolio's headline metrics.
LEAKAGE_SOURCES = ("booking.com", "expedia", "airbnb", "airbnb (api)", "agoda")

# Narrow (alerts, guest win-back) and broad (channel summary) definitions of a direct booking.
FRONT_DESK_SOURCES = ("direct", "walk-in")
DIRECT_SOURCES = ("direct", "walk-in", "phone", "email")


def source_or_direct() -> Column:
    """Return the raw booking source, defaulting to 'direct' when null."""
    return F.expr("coalesce(source, 'direct')")


def normalized_channel() -> Column:
    """Return the booking source, trimmed and lowercased."""
    return F.lower(strip(source_or_direct()))


def is_source_in(sources: Sequence[str]) -> Column:
    """Check whether the lowercased source is in `sources`. Whitespace is not trimmed."""
    return F.lower(source_or_direct()).isin(*sources)


def commission_rate(channel_name: Column, rates: Rates = COMMISSION_RATES) -> Column:
    """Look up a channel's commission rate, defaulting to 0 for channels not in `rates`."""
    rate_expr = F.lit(Decimal(0))
    for name, rate in rates.items():
        rate_expr = F.when(channel_name == name, rate).otherwise(rate_expr)
    return rate_expr
