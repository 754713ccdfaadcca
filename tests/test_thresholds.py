"""Boundary tests for business rule thresholds."""

from datetime import timedelta
from decimal import Decimal

from staylytics.queries import channels, revenue
from tests.builders import TODAY, make_property, make_reservation
from tests.compare import collect_by_key, values


def make_one_night_reservation(days_out: int, **columns) -> dict:
    return make_reservation(
        TODAY + timedelta(days=days_out),
        TODAY + timedelta(days=days_out + 1),
        **columns,
    )


def test_rate_change_at_each_pricing_tier_boundary(spark, exports):
    cases_by_days_out = {
        0: (19, "0.20"),
        1: (18, "0.12"),
        2: (17, "0.12"),
        3: (16, "0.07"),
        4: (14, "0.07"),
        5: (13, "0"),
        6: (7, "0"),
        7: (0, "-0.17"),
        8: (0, "-0.12"),
        9: (3, "-0.12"),
        10: (4, "-0.07"),
        14: (6, "-0.07"),
        15: (0, "0"),
    }
    stays = [
        make_one_night_reservation(days_out)
        for days_out, (count, _) in cases_by_days_out.items()
        for _ in range(count)
    ]
    tables = exports(
        rental_properties=[make_property(total_units=20)], reservations=stays
    )
    recommendations = collect_by_key(
        revenue.pricing_recommendations_corrected(spark, tables.location), "night"
    )
    assert len(recommendations) == 61
    for days_out, (count, expected_change) in cases_by_days_out.items():
        row = recommendations[TODAY + timedelta(days=days_out)]
        assert (row["booked"], row["rate_change"]) == (count, Decimal(expected_change))


def test_unsold_alert_levels_trigger_above_40_and_60_percent(spark, exports):
    sold_nights = {"a": 21, "b": 20, "c": 14, "d": 13}
    tables = exports(
        rental_properties=[
            make_property(property_id, total_units=5) for property_id in sold_nights
        ]
        + [make_property("negative", total_units=-1)],
        reservations=[
            make_one_night_reservation(0, property_id=property_id)
            for property_id, count in sold_nights.items()
            for _ in range(count)
        ],
    )
    alerts_df = revenue.unsold_alerts(spark, tables.location)
    assert values(alerts_df, "property_id", "level") == [
        ("b", "amber"),
        ("c", "amber"),
        ("d", "red"),
    ]


def test_direct_share_of_exactly_five_percent_raises_no_alert(spark, exports):
    direct_revenue = {"at": "5.00", "below": "4.99", "refunded": "-95.00"}
    tables = exports(
        rental_properties=[
            make_property(property_id) for property_id in direct_revenue
        ],
        reservations=[
            make_one_night_reservation(
                -30, property_id=property_id, net_amount=amount, source="Walk-In"
            )
            for property_id, amount in direct_revenue.items()
        ]
        + [
            make_one_night_reservation(
                0, property_id=property_id, net_amount=95, source="phone"
            )
            for property_id in direct_revenue
        ],
    )
    assert values(
        revenue.direct_share_alerts(spark, tables.location), "property_id"
    ) == [("below",)]


def test_lead_time_buckets(spark, exports):
    lead_times = (-1, 0, 7, 8, 30, 31, 90, 91)
    tables = exports(
        reservations=[
            make_one_night_reservation(
                0, booked_at=f"{TODAY - timedelta(days=lead_days)} 23:59:59"
            )
            for lead_days in lead_times
        ]
    )

    def get_bucket_counts(query) -> list[int]:
        return [
            bookings
            for _, bookings in values(
                query(spark, tables.location), "bucket", "bookings"
            )
        ]

    assert get_bucket_counts(channels.lead_time_distribution) == [1, 2, 2, 2, 1]
    assert get_bucket_counts(channels.lead_time_distribution_corrected) == [
        2,
        1,
        2,
        2,
        1,
    ]


def test_channel_mix_is_empty_when_total_revenue_is_zero(spark, exports):
    tables = exports(
        reservations=[
            make_one_night_reservation(0, net_amount=50, source="vrbo"),
            make_one_night_reservation(0, net_amount=-50),
        ]
    )
    assert values(channels.channel_mix(spark, tables.location)) == []
    assert values(channels.channel_summary(spark, tables.location)) == []
