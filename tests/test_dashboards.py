"""Tests for the owner portal and manager dashboards on small, hand-checkable datasets. All users are synthetic."""

from datetime import date

import pytest

from staylytics.functions.dates import month_start
from staylytics.plans import dashboards
from staylytics.queries import portal, revenue
from tests.builders import TODAY, make_property, make_reservation, make_unit
from tests.compare import run_sql_file, values


def make_logins(*grants: tuple) -> dict:
    """Build a portal user and an access row for each (email, property_id, is_admin) tuple."""
    return {
        "portal_users": [
            {"id": f"login{i}", "email": grant[0]} for i, grant in enumerate(grants)
        ],
        "owner_access": [
            {"user_id": f"login{i}", "property_id": grant[1], "is_admin": grant[2]}
            for i, grant in enumerate(grants)
        ],
    }


def test_user_access_lists_each_active_property_once_per_email(spark, exports):
    grants = [
        ("a@x.example", "p1", None),
        ("a@x.example", "p1", False),
        ("a@x.example", "p2", True),
    ]
    grants += [
        ("A@x.example", "p1", None),
        ("A@x.example", "closed", True),
        (None, "p1", True),
    ]
    properties = [
        make_property("p1"),
        make_property("p2", name="Barn"),
        make_property("closed", active=False),
    ]
    seed = exports(rental_properties=properties, **make_logins(*grants))
    assert values(
        portal.user_access(spark, seed.location),
        "email",
        "position",
        "property_id",
        "is_admin",
    ) == [
        ("A@x.example", 1, "p1", False),
        ("a@x.example", 1, "p2", True),
        ("a@x.example", 2, "p1", True),
    ]


def test_property_settings_flag_missing_or_mismatched_unit_count(spark, exports):
    properties = [
        make_property("p1", name="Inn", total_units=1),
        make_property("p2", name="Inn", total_units=1),
        make_property("p3", name="Barn"),
    ]
    seed = exports(
        rental_properties=properties,
        rental_units=[make_unit("u1"), make_unit("u2", active=None)],
    )
    columns = ("position", "property_id", "active_units", "units_differ")
    settings = values(portal.property_settings(spark, seed.location), *columns)
    assert settings == [(1, "p3", 0, True), (2, "p1", 1, False), (3, "p2", 0, True)]


def test_reservation_list_includes_all_statuses_and_boundary_dates(spark, exports):
    check_ins = {
        "early": "2024-12-13",
        "first": "2024-12-14",
        "b": "2025-05-14",
        "a": "2025-05-14",
        "late": "2025-05-15",
    }
    stays = [
        make_reservation(day, "2025-05-13", id=name, status=None)
        for name, day in check_ins.items()
    ]
    data_dir = exports(
        reservations=[
            *stays,
            make_reservation("2025-01-01", "2025-01-02", property_id=None),
        ]
    ).location
    default_rows = values(
        portal.reservation_list(spark, data_dir), "position", "reservation_id", "nights"
    )
    assert default_rows == [(1, "a", -1), (2, "b", -1), (3, "first", 150)]
    filtered_df = portal.reservation_list(
        spark, data_dir, first=date(2025, 5, 15), last=date(2025, 6, 1)
    )
    assert values(filtered_df, "reservation_id") == [("late",)]


def test_report_history_limit_counts_reports_not_months(spark, exports):
    reports = [
        {
            "id": str(i),
            "property_id": "p1",
            "month": month_start(TODAY, -1 - 2 * i),
            "pdf_url": url,
        }
        for i, url in enumerate(("url", "", None) * 9)
    ]
    history = portal.report_history(spark, exports(monthly_reports=reports).location)
    rows = values(history, "position", "month_label", "available")
    assert rows[:3] == [
        (1, "February 2025", True),
        (2, "December 2024", False),
        (3, "October 2024", False),
    ]
    assert rows[-1] == (24, "April 2021", False)


def test_portal_zero_fills_empty_month_and_clears_rows_after_access_is_revoked(
    exports, open_warehouse
):
    seed = exports(
        rental_properties=[
            make_property("p1"),
            make_property("no fee", mgmt_fee_pct=None),
            make_property("unlinked"),
        ],
        reservations=[
            make_reservation("2025-02-01", "2025-02-02", property_id=name)
            for name in ("p1", "unlinked")
        ],
        **make_logins(("a@x.example", "p1", False), ("b@x.example", "no fee", False)),
    )
    warehouse = open_warehouse(seed)
    options = dashboards.PortalOptions(TODAY, month=date(2023, 7, 19))
    dashboards.publish_owner_portal(warehouse, options)
    statement = values(
        warehouse.read("dashboards/owner/pnl"),
        "property_id",
        "month",
        "line_no",
        "amount",
    )
    assert statement == [("p1", date(2023, 7, 1), line, 0) for line in range(1, 10)]
    assert values(warehouse.read("dashboards/owner/reservations"), "property_id") == [
        ("p1",)
    ]

    warehouse.publish(
        {"owner_access": seed.read("owner_access").filter("property_id != 'p1'")}
    )
    dashboards.publish_owner_portal(warehouse, options)
    assert all(
        warehouse.read(f"dashboards/owner/{tab}").isEmpty()
        for tab in ("overview", "reservations", "pnl")
    )


def test_pricing_buckets_are_ordered_by_night_then_property_name(spark, exports):
    seed = exports(
        rental_properties=[
            make_property("p1", name="Zoo", total_units=10),
            make_property("p2", name="Abbey", total_units=2),
        ],
        reservations=[
            make_reservation("2025-03-15", "2025-03-16", property_id="p2")
            for _ in range(2)
        ],
    )
    buckets = revenue.pricing_buckets(spark, seed.location)
    assert values(
        buckets.filter("position IN (1, bucket_size)").drop(
            "property_name", "rate_change"
        )
    ) == [
        ("drop", 1, 15, "p1", TODAY, "Fri", "1/10"),
        ("drop", 15, 15, "p1", date(2025, 3, 28), "Fri", "1/10"),
        ("raise", 1, 1, "p2", date(2025, 3, 15), "Sat", "2/2"),
        ("steady", 1, 106, "p2", TODAY, "Fri", "1/2"),
        ("steady", 106, 106, "p1", date(2025, 5, 13), "Tue", "1/10"),
    ]


def test_property_filter_applies_only_to_portfolio_and_pricing_pages(spark, exports):
    seed = exports(
        rental_properties=[make_property("p1"), make_property("p2")],
        reservations=[
            make_reservation("2025-03-01", "2025-03-02", 140),
            make_reservation("2025-03-01", "2025-03-02", 1000, property_id="p2"),
            *(
                make_reservation(day, "2024-03-20", 7, source="vrbo", property_id="p2")
                for day in ("2024-03-13", "2024-03-14")
            ),
        ],
    )
    dashboard_df = revenue.publish_revenue_dashboard(
        spark, seed.location, property_id="p1", horizon=14, look_back=365
    )
    assert dict(
        values(dashboard_df.filter("amount IS NOT NULL"), "item", "amount")
    ) == {
        **{
            "revenue_mtd": 140,
            "bookings_mtd": 1,
            "pace_forecast": 310,
            "ota_leakage": 0,
            "booked_next_90": 0,
        },
        **{"direct": 1140, "vrbo": 7},
    }
    section_counts = (
        dashboard_df.filter("amount IS NULL")
        .groupBy("section", "property_name")
        .count()
    )
    assert values(section_counts) == [
        ("alerts", "House p1", 1),
        ("pricing", "House p1", 15),
    ]


def test_rejects_out_of_range_options_and_inactive_properties(exports):
    for invalid_options in (
        {"horizon": 13},
        {"horizon": 91},
        {"look_back": 29},
        {"look_back": 366},
    ):
        with pytest.raises(ValueError, match="days"):
            dashboards.DashboardOptions(TODAY, **invalid_options)
    seed = exports(rental_properties=[make_property(active=False)])
    with pytest.raises(ValueError, match="not an active property"):
        dashboards.build_manager_pages(seed, dashboards.DashboardOptions(TODAY, "p1"))


def test_dashboard_sections_match_standalone_queries_on_sample_data(spark, sample_dir):
    def get_expected_rows(name: str, *columns: str) -> list[tuple]:
        return sorted(
            tuple(row[column] for column in columns)
            for row in run_sql_file(sample_dir, name)
        )

    def get_section_rows(section: str, *columns: str) -> list[tuple]:
        return values(
            dashboard_df.filter(f"section = '{section}'").selectExpr(*columns)
        )

    dashboard_df = revenue.publish_revenue_dashboard(
        spark, sample_dir, horizon=60, look_back=90
    )
    [headline] = [
        row
        for row in run_sql_file(sample_dir, "portfolio_headline")
        if row.pop("scope") == "all"
    ]
    alerts = get_expected_rows("alert_feed", "property_id", "kind", "level", "message")
    rates = get_expected_rows(
        "pricing_recommendations", "property_id", "night", "bucket", "rate_text"
    )
    assert dict(get_section_rows("headline", "item", "amount")) == headline
    assert get_section_rows("alerts", "property_id", "item", "tag", "detail") == alerts
    assert (
        get_section_rows("pricing", "property_id", "date(item)", "tag", "detail")
        == rates
    )
    assert get_section_rows("channels", "item", "amount") == get_expected_rows(
        "channel_mix", "source", "revenue"
    )
