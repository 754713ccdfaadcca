"""Tests for parsing raw PMS responses. The payloads are synthetic, and many are intentionally malformed."""

import json
from datetime import date
from decimal import Decimal

import pytest

from staylytics.operators.normalize import build_booking_records
from staylytics.queries import feed as queries
from staylytics.sources.exports import scan_table
from staylytics.sources.feed import parse_responses
from tests.builders import (
    make_raw_booking,
    make_detail_response,
    utc_timestamp,
    page,
    make_response,
    write_tables,
)
from tests.compare import collect_by_key, records, run_sql_file, values

DETAIL = {"total": 70, "balanceDetailed": {"grandTotal": 75}}

# Each case is (field overrides for a valid booking, detail payload or None, expected output fields).
CASES = [
    (
        {"startDate": "", "checkIn": "2024-02-01", "checkin": "2024-02-09"},
        None,
        {"check_in": date(2024, 2, 1)},
    ),
    ({"endDate": None}, None, {"reason": "missing_date"}),
    (
        {"startDate": "2025-02-30", "checkIn": "2025-02-01"},
        None,
        {"reason": "bad_date"},
    ),
    ({"startDate": "2025-02-01\n"}, None, {"reason": "bad_date"}),
    ({"startDate": "2025-2-1"}, None, {"reason": "bad_date"}),
    ({"endDate": "2025-02-01"}, None, {"reason": None}),
    (
        {"reservationID": 0, "endDate": None, "status": "New"},
        None,
        {"reason": "missing_id", "sent_status": "New"},
    ),
    ({"reservationID": 1.5}, None, {"external_id": None}),
    ({"reservationID": True}, None, {"external_id": None}),
    ({"reservationID": "0"}, None, {"external_id": "0"}),
    ({"reservationID": 1200.0}, None, {"external_id": "1200"}),
    ({"reservationID": 1e17}, None, {"external_id": "100000000000000000"}),
    ({"grandTotal": 0, "total": 90}, None, {"gross_amount": 90, "net_amount": 90}),
    ({"grandTotal": "0", "total": 90}, DETAIL, {"gross_amount": 0, "net_amount": 0}),
    (
        {"totalRevenue": 80, "balance": 20},
        DETAIL,
        {"gross_amount": 80, "net_amount": 20},
    ),
    ({}, DETAIL, {"gross_amount": 75, "net_amount": 75}),
    ({"grandTotal": None}, DETAIL, {"gross_amount": 70, "net_amount": 70}),
    ({"balance": 9}, {"total": "0"}, {"net_amount": 0}),
    ({"balance": 9}, {"total": 0}, {"net_amount": 9}),
    ({"total": -1.005}, None, {"net_amount": Decimal("-1.01")}),
    ({"total": 2.5e-07}, None, {"net_amount": 0}),
    ({"total": "1e3", "balance": 5}, None, {"net_amount": None}),
    ({"total": " 12"}, None, {"net_amount": None}),
    ({"total": 10**10}, None, {"net_amount": None}),
    ({"total": True}, None, {"net_amount": None}),
    ({"commissions": [5]}, None, {"ota_commission": 0, "cleaning_fee_charged": 0}),
    ({"commissions": {"total": 5}}, None, {"ota_commission": 5}),
    (
        {"commissions": {"total": None}, "cleaningFee": None},
        None,
        {"ota_commission": None, "cleaning_fee_charged": None},
    ),
    (
        {"status": None},
        None,
        {
            "source": "direct",
            "status": "",
            "guest_name": " ",
            "net_amount": 0,
            "room_key": None,
        },
    ),
    (
        {"sourceName": "", "source": " AirBnB", "status": "CANCELLED"},
        None,
        {"source": " airbnb", "status": "cancelled"},
    ),
    ({"guestName": "false"}, None, {"guest_name": "false"}),
    (
        {"firstName": None, "lastName": "Lee", "currency": ""},
        None,
        {"guest_name": " Lee", "currency": ""},
    ),
    (
        {"roomID": 0, "assigned": [{"roomID": 7}, {"roomID": 8}]},
        None,
        {"room_key": "7"},
    ),
    ({"assigned": [{}, {"roomID": 8}]}, None, {"room_key": None}),
    ({"assigned": []}, None, {"room_key": None}),
    (
        {"dateCreated": "2025-01-05 10:00:00"},
        None,
        {"booked_at": utc_timestamp("2025-01-05 10:00")},
    ),
    (
        {"dateCreated": "2025-01-05T00:30+01:00"},
        None,
        {"booked_at": utc_timestamp("2025-01-04 23:30")},
    ),
    (
        {"bookedAt": "2025-01-05T10:00:00.25Z"},
        None,
        {"booked_at": utc_timestamp("2025-01-05 10:00:00.250")},
    ),
    (
        {"modifiedAt": "2025-01-05"},
        None,
        {"modified_at": utc_timestamp("2025-01-05 00:00")},
    ),
    (
        {"dateModified": "now", "modifiedAt": "2025-01-05 10:00:00"},
        None,
        {"modified_at": None},
    ),
]


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory) -> dict:
    bookings = [
        make_raw_booking(f"b{i}", **fields) for i, (fields, _, _) in enumerate(CASES)
    ]
    details = [
        make_detail_response(100 + i, f"b{i}", data)
        for i, (_, data, _) in enumerate(CASES)
        if data
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("feed"), pms_responses=[page(1, *bookings), *details]
    )
    return collect_by_key(
        build_booking_records(
            parse_responses(scan_table(spark, data_dir, "pms_responses"))
        ),
        "position",
    )


@pytest.mark.parametrize(
    "position", range(len(CASES)), ids=[json.dumps(fields) for fields, _, _ in CASES]
)
def test_normalizes_booking_fields(typed, position):
    expected = CASES[position][2]
    assert {name: typed[position][name] for name in expected} == expected


def test_raw_payload_includes_backfilled_totals(typed):
    position = CASES.index(({}, DETAIL, {"gross_amount": 75, "net_amount": 75}))
    assert json.loads(typed[position]["raw_payload"]) == make_raw_booking(
        f"b{position}", total=70, grandTotal=75
    )


def test_backfill_uses_latest_successful_detail_from_same_batch_and_property(
    spark, exports
):
    tables = exports(
        pms_responses=[
            page(1, make_raw_booking("a"), make_raw_booking("b")),
            make_detail_response(2, "a", {"total": 10}),
            make_detail_response(3, "a", {"total": 20}),
            make_response(
                4,
                "detail",
                {"success": False, "data": {"total": 30}},
                reservation_id="a",
            ),
            make_detail_response(5, "b", {"total": 40}, batch=2),
            make_detail_response(6, "b", {"total": 50}, property_id="p2"),
        ]
    )
    backfilled_df = queries.backfill_totals(spark, tables.location)
    assert values(backfilled_df, "external_id", "detail_found", "total") == [
        ("a", True, 20),
        ("b", False, None),
    ]


def test_classifies_failed_responses(spark, exports):
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        '"text"',
        '{"data":[{',
        "{} trailing",
        "{},{}",
        "{}]",
    ]
    error_bodies = [
        {"success": flag, "data": [make_raw_booking("a")]}
        for flag in (False, None, 0, 0.0, "", [], {})
    ]
    valid_bodies = [{"success": flag} for flag in (True, "0", "false", [0])] + [
        {"Success": False},
        " {}\n",
    ]
    responses = [
        make_response(i, "reservations", body)
        for i, body in enumerate(malformed_bodies + error_bodies + valid_bodies)
    ]
    tables = exports(pms_responses=responses * 2)
    reasons = ["unreadable"] * len(malformed_bodies) + ["refused"] * len(error_bodies)
    assert values(
        queries.failed_pages(spark, tables.location), "response_id", "reason"
    ) == list(enumerate(reasons))
    assert records(queries.read_reservation_pages(spark, tables.location)) == []


def test_keeps_last_duplicate_json_key_and_non_object_records(spark, exports):
    body = '{"data": [{"reservationID": 1, "reservationID": 2}, null, [1]]}'
    tables = exports(pms_responses=[make_response(1, "reservations", body)])
    records_df = queries.read_reservation_pages(spark, tables.location)
    assert values(records_df, "position", "external_id", "key_count", "record") == [
        (0, "2", 1, '{"reservationID":2}'),
        (1, None, 0, "null"),
        (2, None, 0, "[1]"),
    ]


def test_normalizes_rooms(spark, exports):
    rooms = (
        {"roomID": 7, "roomName": "", "roomTypeName": "Twin", "maxGuests": "04"},
        {"roomID": "", "roomTypeID": "t1", "maxGuests": 0, "maxOccupancy": 0},
        {"roomID": "0", "maxGuests": "-3", "maxOccupancy": 2},
        {"roomID": 0, "maxGuests": 2**31},
        "not an object",
    )
    tables = exports(pms_responses=[page(1, *rooms, endpoint="rooms")])
    normalized_df = queries.normalize_rooms(spark, tables.location)
    assert values(
        normalized_df,
        "position",
        "external_room_id",
        "name",
        "max_occupancy",
        "rejected",
    ) == [
        (0, "7", "Twin", 4, False),
        (1, "t1", "Unit", 0, False),
        (2, "0", "Unit", None, False),
        (3, None, "Unit", None, True),
        (4, None, "Unit", None, True),
    ]


@pytest.mark.parametrize(
    ("query", "endpoint"),
    [
        (queries.read_reservation_pages, "reservations"),
        (queries.read_room_pages, "rooms"),
    ],
)
def test_records_preserve_source_json_values(spark, sample_dir, query, endpoint):
    actual = collect_by_key(query(spark, sample_dir), "response_id", "position")
    expected_rows = [
        row
        for row in run_sql_file(sample_dir, "sent_records")
        if row["endpoint"] == endpoint
    ]
    assert len(actual) == len(expected_rows) > 0
    for expected in expected_rows:
        row, record = actual[expected["response_id"], expected["position"]], json.loads(
            expected["record"]
        )
        assert (json.loads(row.pop("record")), row.pop("key_count")) == (
            record,
            len(record),
        )
        assert row.items() <= expected.items()
