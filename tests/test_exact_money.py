"""Compare rounded monetary amounts with exact rational arithmetic."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from staylytics.functions import formatting
from staylytics.queries import finance, kpis
from tests.builders import make_property, make_reservation, make_unit
from tests.compare import collect_by_key, values


def round_to_cents(value: Fraction) -> Decimal:
    magnitude = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude) / 100


def test_profit_matches_exact_fractions_on_half_cent_ties(spark, exports):
    rng = random.Random(7)
    fee_pcts = {f"p{i}": rng.choice(("15", "12.25", "30", "50")) for i in range(400)}
    stays, gross = [], defaultdict(Fraction)
    for property_id in list(fee_pcts) * 4:
        nights = rng.choice((2, 3, 6, 12))
        amount = Decimal(rng.randint(-500, 10 ** rng.choice((3, 11)))) / 100
        check_in = date(2025, 2, 1) - timedelta(days=rng.randint(1, nights - 1))
        stays.append(
            make_reservation(
                check_in,
                check_in + timedelta(days=nights),
                amount,
                property_id=property_id,
            )
        )
        for offset in range(nights):
            gross[property_id, (check_in + timedelta(days=offset)).replace(day=1)] += (
                Fraction(amount) / nights
            )
    assert sum((value * 100).denominator == 2 for value in gross.values()) > 50

    tables = exports(
        rental_properties=[
            make_property(name, mgmt_fee_pct=fee) for name, fee in fee_pcts.items()
        ],
        reservations=stays,
    )
    monthly_pnl = collect_by_key(
        finance.owner_pnl(spark, tables.location), "property_id", "month"
    )
    assert monthly_pnl.keys() == gross.keys()
    for key, row in monthly_pnl.items():
        fee = round_to_cents(gross[key] * Fraction(fee_pcts[key[0]]) / 100)
        expected = (
            round_to_cents(gross[key]),
            fee,
            round_to_cents(gross[key] - Fraction(fee)),
        )
        assert (
            row["gross_revenue"],
            row["mgmt_fee"],
            row["net_profit_owner"],
        ) == expected


def test_offsetting_prorated_revenue_sums_to_exactly_zero(spark, exports):
    prorated_stays = [
        make_reservation("2025-01-30", "2025-02-02", 100) for _ in range(3)
    ]
    tables = exports(
        reservations=[
            *prorated_stays,
            make_reservation("2025-02-10", "2025-02-11", -100),
        ]
    )
    assert values(kpis.monthly_kpis(spark, tables.location), "month", "room_revenue")[
        1
    ] == (date(2025, 2, 1), 0.0)


def test_stay_spanning_months_has_same_adr_in_each_month(spark, exports):
    tables = exports(
        rental_properties=[make_property()],
        rental_units=[make_unit("u1")],
        reservations=[make_reservation("2025-01-30", "2025-02-02", 100)],
    )
    adr = collect_by_key(kpis.kpi_deltas(spark, tables.location), "metric")["adr"]
    assert (
        adr["mom_pct"],
        adr["mom_direction"],
        adr["yoy_pct"],
        adr["yoy_direction"],
    ) == (0, "pos", None, "neg")


@pytest.mark.parametrize(
    ("format_value", "value", "expected"),
    [
        (
            lambda value: formatting.format_currency(
                value, formatting.currency_symbol(F.lit("GBP"))
            ),
            "-1234.495",
            "£-1,234.50",
        ),
        (
            lambda value: formatting.format_currency(
                value, formatting.currency_symbol(F.lit("gbp")), 0
            ),
            "2.5",
            "3",
        ),
        (formatting.format_pct, "1", "100.0%"),
        (formatting.format_pct, "1.2", "1.2%"),
        (lambda value: formatting.format_pct(value, is_ratio=True), "1.2", "120.0%"),
        (formatting.format_change, "-0.01", "-0.0%"),
        (formatting.format_change, "1234.55", "+1234.6%"),
        (
            lambda value: formatting.format_change(
                formatting.pct_change(F.lit(50), value)
            ),
            "-100",
            "-150.0%",
        ),
        (
            lambda value: formatting.format_change(
                formatting.pct_change(F.lit(50), value)
            ),
            "0",
            None,
        ),
        (formatting.format_short, "20.00", "20.0"),
        (formatting.format_short, "12.25", "12.25"),
    ],
)
def test_number_formatting(spark, format_value, value, expected):
    assert (
        spark.range(1).select(format_value(F.lit(Decimal(value)))).first()[0]
        == expected
    )
