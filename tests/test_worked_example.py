"""Tests against hand-calculated results for two properties and nine stays, as of 10 March 2024."""

from datetime import date
from decimal import Decimal

import pytest

from staylytics.operators import comparisons, portfolio
from staylytics.operators.scope import filter_by_property
from staylytics.plans.monthly_report import ReportOptions, build_report_pack
from staylytics.queries import channels, finance, kpis, reports, revenue
from staylytics.sources.exports import ExportSource, scan_tables
from tests.builders import (
    make_expense,
    make_property,
    make_reservation,
    make_unit,
    write_tables,
)
from tests.compare import collect_by_key, records, values

AS_OF = date(2024, 3, 10)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    checked_out_fields = {"status": "checked_out", "ota_commission": 0}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        rental_properties=[
            make_property(
                "p1",
                name="Quay House",
                location="Bay",
                total_units=2,
                cleaning_fee_per_turnover=30,
                linen_fee_per_turnover=10,
            ),
            make_property("p2", currency="EUR", mgmt_fee_pct=15),
        ],
        rental_units=[make_unit("u1"), make_unit("u2"), make_unit("u3", active=False)],
        expenses=[
            make_expense(FEBRUARY, category, amount)
            for category, amount in {
                "cleaning": 15,
                "maintenance": 40,
                "utilities": 25,
                "other": 5,
            }.items()
        ],
        reservations=[
            make_reservation(
                "2024-01-30",
                "2024-02-02",
                300,
                source="booking.com",
                guest_name="Guest A",
                ota_commission=30,
            ),
            make_reservation(
                "2024-02-10",
                "2024-02-14",
                480,
                guest_name="Guest B",
                **checked_out_fields,
            ),
            make_reservation(
                "2024-02-28",
                "2024-03-02",
                100,
                source="vrbo",
                guest_name="Guest A",
                **checked_out_fields,
            ),
            make_reservation(
                "2024-02-15", "2024-02-17", 200, source="expedia", status="cancelled"
            ),
            make_reservation(
                "2024-02-20", "2024-02-20", 50, source="direct", guest_name="Guest B"
            ),
            make_reservation(
                "2023-02-05",
                "2023-02-07",
                160,
                source="booking.com",
                guest_name="Guest A",
                ota_commission=24,
            ),
            make_reservation(
                "2024-03-16", "2024-03-19", 330, source="airbnb", ota_commission=0
            ),
            make_reservation(
                "2024-03-01",
                "2024-03-03",
                200,
                source="agoda",
                property_id="p2",
                **checked_out_fields,
            ),
            make_reservation(
                "2024-04-05", "2024-04-08", 360, source="phone", ota_commission=0
            ),
        ],
    )


def parse_amounts(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


def test_monthly_kpis(spark, data_dir):
    rows = values(kpis.monthly_kpis(spark, data_dir, AS_OF))
    assert {(row[0], f"{row[1]:%Y-%m}"): row[2:] for row in rows} == {
        ("p1", "2023-02"): pytest.approx((1, 2, 56, 160, 24, 80, 2 / 56, 160 / 56)),
        ("p1", "2024-01"): pytest.approx((1, 2, 62, 200, 20, 100, 2 / 62, 200 / 62)),
        ("p1", "2024-02"): pytest.approx(
            (3, 7, 58, 1940 / 3, 10, 1940 / 21, 7 / 58, 1940 / 174)
        ),
        ("p1", "2024-03"): pytest.approx(
            (2, 4, 62, 1090 / 3, 0, 1090 / 12, 4 / 62, 1090 / 186)
        ),
        ("p1", "2024-04"): pytest.approx((1, 3, 2, 360, 0, 120, 1.5, 180)),
        ("p2", "2024-03"): (1, 2, 0, 200, 0, 100, None, None),
    }


def test_full_final_month_occupancy_uses_all_days_in_month(spark, data_dir):
    monthly_kpis = collect_by_key(
        kpis.monthly_kpis_full_final_month(spark, data_dir, AS_OF),
        "property_id",
        "month",
    )
    assert monthly_kpis["p1", date(2024, 4, 1)]["occupancy_rate"] == 3 / 60


def test_owner_and_recorded_pnl_reconcile(spark, data_dir):
    def get_february_amounts(query) -> list:
        return list(
            collect_by_key(query(spark, data_dir), "property_id", "month")[
                "p1", FEBRUARY
            ].values()
        )[2:]

    assert get_february_amounts(finance.owner_pnl) == parse_amounts(
        "646.67 20.33 105 30 40 30 129.33 292.01"
    )
    assert get_february_amounts(finance.recorded_pnl) == parse_amounts(
        "646.67 10 15 0 40 25 5 129.33 422.34"
    )
    assert get_february_amounts(finance.pnl_reconciliation) == parse_amounts(
        "292.01 422.34 130.33 10.33 120 0 0"
    )


def test_report_pack_includes_all_periods_sources_and_trend(spark, data_dir):
    packs = collect_by_key(
        build_report_pack(
            ExportSource(spark, data_dir),
            ReportOptions(AS_OF, "https://portal.example"),
        ),
        "property_id",
    )
    pack, empty_pack = packs["p1"], packs["p2"]
    assert [
        pack[period]["pnl"]["net_profit_owner"]
        for period in comparisons.PERIOD_MONTH_OFFSETS
    ] == parse_amounts("292.01 90 64")
    assert pack["this"]["alos"] == Decimal("2.33")
    assert [source["source"] for source in pack["sources"]] == [
        "direct",
        "booking.com",
        "vrbo",
    ]
    assert [point["month_label"] for point in pack["trend"]] == [
        "Feb 23",
        "Jan 24",
        "Feb 24",
    ]
    assert (
        empty_pack["sources"],
        empty_pack["trend"],
        empty_pack["this"]["alos"],
        empty_pack["outcome"],
    ) == ([], [], None, "skipped")
    assert (
        set(empty_pack["this"]["kpis"].values())
        == set(empty_pack["this"]["pnl"].values())
        == {0}
    )


def test_owner_report_formatting(spark, data_dir):
    assert values(reports.owner_report(spark, data_dir, AS_OF)) == [
        (
            "p1",
            "Quay House — February 2024",
            "£646.67",
            "12.1%",
            "£92.38",
            "£11.15",
            "3",
            "2.33",
            "+223.3%",
            "+304.2%",
            "£292.01",
        )
    ]


def test_commentary_digest(spark, data_dir):
    [row] = records(reports.commentary_inputs(spark, data_dir, AS_OF))
    assert row["digest"].split("\n") == [
        "Property: Quay House, Bay",
        "Month: February 2024",
        "",
        "Metric | This | Prev month (Δ) | Last year (Δ)",
        "Revenue | £647 | £200 (+223.3%) | £160 (+304.2%)",
        "Occupancy | 12.1% | 3.2% | 3.6%",
        "ADR | £92 | £100 | £80",
        "RevPAR | £11 | £3 | £3",
        "Bookings | 3 | 1 | 1",
        "ALOS nights | 2.33 | 3.0 | 2.0",
        "",
        "Source mix (revenue):",
        "  direct: £480",
        "  booking.com: £100",
        "  vrbo: £67",
        "",
        "Write the 3 paragraphs now.",
    ]


def test_headline_metrics(spark, data_dir):
    assert values(revenue.portfolio_headline(spark, data_dir, AS_OF)) == [
        ("all", 200, 1, 620, 30, 690),
        ("p1", 0, 0, 0, 0, 690),
        ("p2", 200, 1, 620, 30, 0),
    ]


def test_alerts(spark, data_dir):
    assert values(
        revenue.alert_feed(spark, data_dir, AS_OF), "property_id", "level", "message"
    ) == [
        ("p1", "red", "12 unsold nights in next 7 days (86% empty)"),
        ("p2", "amber", "Direct bookings only 0.0% of revenue — heavy OTA dependence"),
        ("p2", "red", "7 unsold nights in next 7 days (100% empty)"),
    ]
    assert values(
        revenue.unsold_alerts_exact_week(spark, data_dir, AS_OF),
        "property_id",
        "unsold",
    ) == [("p1", 13), ("p2", 7)]


def test_only_corrected_pricing_discounts_vacant_single_unit_property(spark, data_dir):
    def get_same_day_recommendation(query) -> dict:
        return collect_by_key(query(spark, data_dir, AS_OF), "property_id", "night")[
            "p2", AS_OF
        ]

    default = get_same_day_recommendation(revenue.pricing_recommendations)
    corrected = get_same_day_recommendation(revenue.pricing_recommendations_corrected)
    assert (default["bucket"], default["rate_text"]) == ("raise", "€100 → €120")
    assert (
        corrected["bucket"],
        corrected["target_rate"],
        corrected["advice_differs"],
    ) == ("drop", 83, True)


def test_repeat_guests(spark, data_dir):
    assert values(channels.repeat_ota_guests(spark, data_dir)) == [
        (1, "Guest A", "booking.com", 2, date(2024, 1, 30), 460, 69)
    ]


def test_filter_by_property_returns_only_matching_row(spark, data_dir):
    cards_df = portfolio.property_cards(
        *scan_tables(spark, data_dir, "reservations", "rental_properties"), AS_OF
    )
    assert records(filter_by_property(cards_df, "p2")) == [
        collect_by_key(filter_by_property(cards_df), "property_id")["p2"]
    ]


def test_wide_revenue_matrix(spark, data_dir):
    wide_df = comparisons.pivot_revenue_matrix(
        kpis.revenue_pivot(spark, data_dir, AS_OF), ["p2", "unknown"]
    )
    assert wide_df.columns == ["month", "p2", "unknown"]
    assert [row[1:] for row in values(wide_df)] == [(0, 0), (0, 0), (0, 0), (200, 0)]
