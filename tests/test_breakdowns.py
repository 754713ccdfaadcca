"""Test revenue and booking breakdowns by location, channel, weekday and period against hand-computed values."""

from datetime import date
from decimal import Decimal

import pytest

from staylytics.queries import channels, finance, kpis, reports, revenue
from tests.builders import make_expense, make_property, make_reservation, make_unit
from tests.compare import values

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def answer(spark, exports):
    return lambda query, **tables: query(spark, exports(**tables).location)


def test_rollup_distinguishes_null_dimensions_from_subtotals(answer):
    rollup_df = answer(
        kpis.portfolio_rollup,
        rental_properties=[
            make_property("p1", location="Bath"),
            make_property("p2", active=False),
            make_property("p3", currency=None),
        ],
        rental_units=[make_unit("u1")],
        reservations=[
            make_reservation("2025-02-01", "2025-02-08", 280, property_id=property_id)
            for property_id in ("p1", "p2", "p3", "lost")
        ],
    )
    assert values(rollup_df.drop("month")) == [
        ("currency", None, None, 1, 7, 0, 280, 40, None, None),
        ("currency", "GBP", None, 2, 14, 28, 560, 40, 0.5, 20),
        ("location", None, None, 1, 7, 0, 280, 40, None, None),
        ("location", "GBP", None, 1, 7, 0, 280, 40, None, None),
        ("location", "GBP", "Bath", 1, 7, 28, 280, 40, 0.25, 10),
        ("portfolio", None, None, 3, 21, 28, 840, 40, 0.75, 30),
    ]


def test_top_sources_break_ties_by_name_and_sort_null_revenue_last(answer):
    amounts = {"a": None, "b": 5, "B": 5, "c": 9, "d": 0, "e": -1, "f": -1}
    stays = [
        make_reservation("2025-02-01", "2025-02-02", amount, source=source)
        for source, amount in amounts.items()
    ]
    assert values(
        answer(kpis.top_sources, reservations=stays), "position", "source"
    ) == list(enumerate("cBbde", 1))


def test_overview_trend_spans_one_year_ago_to_last_booked_month(answer):
    stays = [
        make_reservation(f"{month}-01", f"{month}-03", 62)
        for month in ("2024-02", "2024-03", "2025-04", "2025-09")
    ]
    overview_df = answer(
        kpis.overview_trend, rental_units=[make_unit("u1")], reservations=stays
    )
    assert values(
        overview_df, "month", "occupancy_rate", "adr", "revpar", "is_latest"
    ) == [
        (date(2024, 3, 1), 2 / 31, 31, 2, False),
        (date(2025, 4, 1), 2, 31, 62, False),
        (date(2025, 9, 1), None, 31, None, True),
    ]


def test_expenses_are_recognized_only_with_month_start_date_and_known_property(answer):
    expenses = [make_expense(FEBRUARY, "linen", amount) for amount in (10, 10, -3)]
    expenses += [
        make_expense(FEBRUARY, "Linen", 1),
        make_expense("2025-02-02", "linen", 2),
        make_expense(FEBRUARY, "linen", 4, None),
    ]
    assert values(
        answer(
            finance.expenses_by_category,
            rental_properties=[make_property(active=False)],
            expenses=expenses,
        )
    ) == [
        (None, FEBRUARY, "linen", 4, 1, False),
        ("p1", FEBRUARY, "Linen", 1, 1, True),
        ("p1", FEBRUARY, "linen", 17, 3, True),
        ("p1", date(2025, 2, 2), "linen", 2, 1, False),
    ]


def test_revenue_bridge_reconciles_check_in_basis_to_nightly_basis(answer):
    stays = [
        make_reservation("2025-01-30", "2025-02-02", 100),
        make_reservation("2025-01-31", "2025-01-31", 7),
    ]
    stays.append(make_reservation(FEBRUARY, "2025-02-02", 5))
    assert values(
        answer(finance.revenue_basis_bridge, reservations=stays).drop("property_id")
    ) == [
        (JANUARY, 107, 7, Decimal("33.33"), 0, Decimal("66.67")),
        (FEBRUARY, 5, 0, 0, Decimal("33.33"), Decimal("38.33")),
    ]


def test_report_restatements_cover_each_status(answer):
    reported_revenue = {
        "2024-09": "9",
        "2024-10": '"100.004"',
        "2024-11": "90",
        "2024-12": '"about 100"',
    }
    snapshot_template = '{"kpis": {"room_revenue": %s}}'
    monthly_reports = [
        {
            "id": month,
            "property_id": "p1",
            "month": f"{month}-01",
            "kpis_snapshot": snapshot_template % revenue_json,
        }
        for month, revenue_json in reported_revenue.items()
    ]
    stays = [
        make_reservation(f"{month}-01", f"{month}-02")
        for month in ("2024-10", "2024-11", "2024-12", "2025-01", "2025-03")
    ]
    restatements_df = answer(
        reports.report_restatements,
        rental_properties=[make_property()],
        reservations=stays,
        monthly_reports=monthly_reports,
    )
    assert [row[2:] for row in values(restatements_df)] == [
        (0, 9, -9, "restated"),
        (100, 100, 0, "same"),
        (100, 90, 10, "restated"),
        (100, None, None, "no_snapshot"),
        (100, None, None, "missing"),
    ]


def test_commission_variance_normalizes_ota_case_and_whitespace(answer):
    bookings = [
        ("Airbnb\t", 100, 15),
        (" airbnb", "10.10", None),
        ("airbnb", 0, 0),
        ("VRBO", 50, 5),
        ("phone", 90, 0),
    ]
    stays = [
        make_reservation(
            "2025-01-31", "2025-02-09", net, source=source, ota_commission=fee
        )
        for source, net, fee in bookings
    ]
    assert values(
        answer(channels.commission_gaps, reservations=stays).drop("property_id")
    ) == [
        (JANUARY, "airbnb", 3, 1, 15, Decimal("16.52"), Decimal("1.52")),
        (JANUARY, "vrbo", 1, 0, 5, 4, -1),
    ]


def test_source_metrics_include_all_statuses_and_match_cancelled_exactly(answer):
    stays = [
        make_reservation("2024-09-14", "2024-09-17", "0.01", status="cancelled"),
        make_reservation(
            "2025-09-14", "2025-09-13", "0.02", source="direct", status="canceled"
        ),
        make_reservation("2025-01-01", "2025-01-01", None, status=None),
        make_reservation("2025-01-01", "2025-01-02", None, source="Direct"),
        *(make_reservation(day, "2026-01-01") for day in ("2024-09-13", "2025-09-15")),
    ]
    assert values(answer(channels.source_quality, reservations=stays)) == [
        ("Direct", 2, 1, 0, 1, 0),
        ("direct", 1, 3, Decimal("0.02"), Decimal("0.67"), Decimal("33.3")),
    ]


def test_zero_night_and_null_amount_stays_count_as_bookings_but_are_excluded_from_rate(
    answer,
):
    sunday_bookings = [
        ("2025-03-11", 100),
        ("2025-03-10", 0),
        ("2025-03-08", 30),
        ("2025-03-09", 999),
        ("2025-03-10", None),
    ]
    stays = [make_reservation("2025-03-09", *booking) for booking in sunday_bookings]
    stays += [
        make_reservation("2025-03-14", "2025-03-14"),
        make_reservation("2025-03-15", "2025-03-16"),
    ]
    profile = values(answer(channels.dow_profile, reservations=stays))
    assert profile == [(0, "Sunday", 5, Decimal("6.67")), (5, "Friday", 1, 0)]


def test_ota_to_direct_conversion_counts_repeat_and_converted_guests(answer):
    # Guest names are synthetic. Each visit is a (day of January, booking source) pair.
    visits_by_guest = {
        "Ann": [(1, "airbnb"), (5, "Walk-in"), (9, None)],
        "Bob": [(1, "phone"), (5, "agoda")],
        "Cid": [(1, "vrbo"), (1, "direct")],
        "Dee": [(1, "direct"), (5, "airbnb")],
        " E ": [(1, "vrbo"), (5, "direct")],
    }
    stays = [
        make_reservation(date(2025, 1, day), FEBRUARY, guest_name=guest, source=source)
        for guest, visits in visits_by_guest.items()
        for day, source in visits
    ]
    assert values(answer(channels.ota_to_direct_conversion, reservations=stays)) == [
        (JANUARY, 3, 2, 1, 200)
    ]


def test_booking_pace_includes_only_bookings_before_each_cutoff(answer):
    stays = [
        make_reservation(
            "2025-02-01", "2025-02-03", 100, booked_at="2025-01-24 23:59:59"
        ),
        make_reservation(
            "2025-02-05", "2025-02-06", 30, booked_at="2025-01-25 00:00:00"
        ),
        make_reservation(
            "2025-02-05", "2025-02-09", 999, booked_at="2025-02-01 00:00:00"
        ),
        make_reservation(
            "2024-02-01", "2024-02-06", None, booked_at="2023-12-01 00:00:00"
        ),
    ]
    pace_df = (
        answer(revenue.booking_pace, reservations=stays)
        .filter("year(month) = 2025")
        .drop("property_id", "month")
    )
    assert values(pace_df) == [
        (0, 3, 130, 7, 5),
        (7, 2, 100, 7, 5),
        (30, 0, 0, 7, 5),
        (90, 0, 0, 7, 0),
    ]
