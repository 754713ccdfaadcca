"""Tests for feed and sync monitoring against hand-computed results. Malformed response bodies are synthetic."""

from datetime import date

import pytest

from staylytics.queries import feed, streams
from tests.builders import (
    make_raw_booking,
    make_detail_response,
    utc_timestamp,
    page,
    make_property,
    make_response,
    make_reservation,
)
from tests.compare import values


@pytest.fixture
def answer(spark, exports):
    return lambda query, **tables: query(spark, exports(**tables).location)


def test_reconciles_listed_hotels_with_managed_properties(answer):
    listed = [
        ("x-p1", "Old"),
        ("x-p1", "House p1"),
        ("x-p2", 5),
        (77, "New"),
        (0, "No id"),
        ("", "No id"),
    ]
    hotels = page(
        1,
        *(
            {"propertyID": external_id, "propertyName": name}
            for external_id, name in listed
        ),
        endpoint="hotels"
    )
    managed = [make_property("p1"), make_property("p2"), make_property("p3")]
    states = answer(
        feed.read_hotel_pages, rental_properties=managed, pms_responses=[hotels]
    )
    assert values(states, "external_id", "listed_name", "state") == [
        ("77", "New", "unmanaged"),
        ("x-p1", "House p1", "matched"),
        ("x-p2", None, "renamed"),
        ("x-p3", None, "unlisted"),
    ]


def test_field_profile_reports_first_seen_batch_per_key_and_type(answer):
    first_page = page(1, {"checkIn": "1", "checkin": None}, {})
    second_page = page(2, {"checkIn": 1}, {"checkIn": "2"}, batch=2)
    assert values(
        answer(
            feed.feed_field_profile, pms_responses=[first_page, first_page, second_page]
        )
    ) == [
        (1, "checkIn", "string", 1, 0.5, 1),
        (1, "checkin", "null", 1, 0.5, 1),
        (2, "checkIn", "number", 1, 0.5, 2),
        (2, "checkIn", "string", 1, 0.5, 1),
    ]


def test_json_body_with_trailing_content_is_unreadable(answer):
    bodies = [
        '{"data":[]},"end"] junk',
        '{"data":[]}]',
        '{"data":[]},{}',
        ' {"data":[]} ',
    ]
    failed = answer(
        feed.failed_pages,
        pms_responses=[
            make_response(i, "rooms", body) for i, body in enumerate(bodies)
        ],
    )
    assert values(failed, "response_id", "reason") == [
        (i, "unreadable") for i in range(3)
    ]


def test_missing_calls_include_calls_with_no_response(answer):
    def make_numbered_page(page_number: int | None, *records: dict) -> dict:
        return page(100 + (page_number or 0), *records) | {"page": page_number}

    max_page = 2**31 - 1
    responses = [
        page(1, endpoint="rooms"),
        make_detail_response(2, "found", {}),
        make_response(3, "reservations", "<html>", page=3),
    ]
    responses += [
        make_numbered_page(None),
        make_numbered_page(
            2,
            make_raw_booking("found"),
            make_raw_booking("lost"),
            make_raw_booking("lost"),
        ),
        make_numbered_page(5),
    ]
    responses += [
        make_numbered_page(max_page, *[make_raw_booking("priced", total=1)] * 100)
    ]
    properties = [
        make_property("p1"),
        make_property("silent"),
        make_property("closed", active=False),
    ]
    assert values(
        answer(
            feed.missing_calls, rental_properties=properties, pms_responses=responses
        ).drop("batch")
    ) == [
        ("p1", "detail", None, None, "lost"),
        *(
            ("p1", "reservations", *page_range, None)
            for page_range in (
                (1, 1),
                (3, 4),
                (6, max_page - 1),
                (max_page + 1, max_page + 1),
            )
        ),
        ("silent", "reservations", 1, 1, None),
        ("silent", "rooms", None, None, None),
    ]


def test_cancellation_event_is_emitted_only_on_transition_from_active(answer):
    def make_cancelled_booking(external_id: str) -> dict:
        return make_raw_booking(external_id, status="cancelled")

    first_page = page(
        1,
        make_cancelled_booking("stored"),
        make_cancelled_booking("stored"),
        make_cancelled_booking("never live"),
        property_id="p2",
    )
    second_page = page(
        2,
        make_raw_booking("stored", total=40),
        make_cancelled_booking("stored"),
        batch=2,
    )
    events = answer(
        streams.stream_cancellations,
        rental_properties=[make_property("p1"), make_property("p2")],
        reservations=[
            make_reservation("2025-01-05", "2025-01-04", None, external_id="stored")
        ],
        pms_responses=[first_page, first_page, second_page],
    )
    assert values(events) == [
        (1, 0, 1, "stored", "p1", date(2025, 1, 5), 0, None),
        (2, 1, 2, "stored", "p1", date(2025, 2, 10), 2, 40),
    ]


def test_feed_health_counts_deduplicated_calls_per_hour(answer):
    error_response = make_response(
        2,
        "reservations",
        {"success": False, "data": [{}]},
        fetched_at="2025-03-10 03:59:59",
    )
    responses = [
        *[page(1, {}, {})] * 3,
        error_response,
        make_detail_response(3, "a", {}, fetched_at="2025-03-10 04:00:00"),
    ]
    assert values(answer(streams.stream_feed_health, pms_responses=responses)) == [
        (utc_timestamp("2025-03-10 03:00"), "reservations", 2, 2, 1, 0.5, 2),
        (utc_timestamp("2025-03-10 04:00"), "detail", 1, 0, 0, 0, 1),
    ]


def test_pickup_counts_each_booking_in_seven_sliding_windows(answer):
    stays = [
        make_reservation(
            "2025-05-01", "2025-05-04", 90, booked_at="2025-03-10 23:59:59"
        ),
        make_reservation(
            "2025-05-02", "2025-05-01", None, booked_at="2025-03-16 00:00:00"
        ),
        make_reservation(
            "2025-05-01",
            "2025-05-04",
            status="cancelled",
            booked_at="2025-03-10 00:00:00",
        ),
    ]
    expected = (
        [(day, 1, 3, 90) for day in range(4, 10)]
        + [(10, 2, 3, 90)]
        + [(day, 1, 0, 0) for day in range(11, 17)]
    )
    pickup = answer(streams.stream_booking_pickup, reservations=stays)
    assert (
        values(
            pickup.selectExpr("day(period_start)", "bookings", "room_nights", "revenue")
        )
        == expected
    )
