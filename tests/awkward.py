"""Generate a small random portfolio with many ties, nulls, boundary dates and conflicting feed records.

All data is synthetic, and the malformed response bodies are intentional.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.builders import (
    TODAY,
    make_detail_response,
    make_expense,
    page,
    make_property,
    make_response,
    make_reservation,
    make_unit,
)

_SOURCES = (
    "booking.com",
    "Booking.com ",
    "vrbo",
    "\tVRBO",
    "airbnb (api)",
    "direct",
    "Walk-In",
    "phone",
    "",
    None,
)
_STATUSES = (
    ("confirmed",) * 4
    + ("checked_out",) * 3
    + ("cancelled", "cancelled", "canceled", "Confirmed", None)
)
_GUESTS = (
    "Ann Lee",
    " Ann Lee ",
    "ann  lee",
    "Anne Lee",
    "Anne Lea",
    "Ann Lee\t",
    "Bo",
    "X",
    " ",
    "",
    "Zoë Ōta",
    None,
)
_BOUNDARY_DAY_OFFSETS = (
    -366,
    -365,
    -182,
    -181,
    -91,
    -90,
    -31,
    -30,
    -14,
    -13,
    -1,
    0,
    1,
    6,
    7,
    8,
    30,
    31,
    60,
    61,
    62,
    90,
    91,
    184,
    185,
    365,
    366,
)
_CATEGORIES = (
    "cleaning",
    "linen",
    "maintenance",
    "utilities",
    "other",
    "Other",
    "insurance",
)
_FALSY = (None, "", 0, 0.0, False, [], {})


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice
    property_ids = [f"p{i}" for i in range(12)]
    unit_ids = [f"u{i}" for i in range(24)]
    emails = ("a@portal.example", "A@portal.example", "b@portal.example", None)

    def random_property_id() -> str | None:
        return choice(["p0"] * 6 + property_ids[:-1] + ["ghost", None])

    def random_date() -> date:
        return TODAY + timedelta(
            days=choice(
                (
                    choice(_BOUNDARY_DAY_OFFSETS),
                    choice(range(-80, 40)),
                    choice(range(-430, -370)),
                    choice(range(-1200, 400)),
                )
            )
        )

    def random_month() -> date:
        return random_date().replace(day=choice((1, 1, 1, 15)))

    def random_amount() -> Decimal | None:
        return choice(
            (
                None,
                0,
                100,
                -100,
                Decimal("0.01"),
                Decimal("100.10"),
                *(Decimal(choice(range(99999))) / 100 for _ in range(6)),
            )
        )

    def random_stay_dates() -> tuple[date, date]:
        check_in = random_date()
        return check_in, check_in + timedelta(
            days=choice((-2, 0, 1, 1, 2, 2, 3, 3, 4, 6, 7, 8, 40, 95))
        )

    def random_reservation(index: int) -> dict:
        check_in, check_out = random_stay_dates()
        booked_on = check_in - timedelta(days=choice((-1, 0, 1, 7, 8, 30, 31, 90, 91)))
        return make_reservation(
            check_in,
            check_out,
            random_amount(),
            id=f"r{index}",
            external_id=str(index),
            property_id=random_property_id(),
            unit_id=choice([*unit_ids, "lost", None, None, None, None]),
            source=choice(_SOURCES),
            status=choice(_STATUSES),
            guest_name=choice(_GUESTS + (f"Guest {choice(range(150))}",) * 12),
            ota_commission=random_amount(),
            currency=choice(("GBP", None)),
            booked_at=choice((f"{booked_on} 00:00:00", f"{booked_on} 23:59:59", None)),
        )

    def random_fields(**candidates) -> dict:
        return {
            key: choice((*values, *values, choice(_FALSY)))
            for key, values in candidates.items()
            if choice((True, False))
        }

    def random_raw_booking() -> dict:
        check_in, check_out = map(str, random_stay_dates())
        reservation_id = choice(range(580, 620))
        room_id = choice((f"room-u{choice(range(30))}", choice(range(1, 4))))
        totals = (choice(range(500)), "0", "12.345", -7.5, "1,200.00", 10**11)
        record = {
            "reservationID": choice(
                (reservation_id, str(reservation_id)) * 8 + (0, "", None)
            ),
            choice(("checkIn", "checkin", "start_date")): choice(
                (check_in,) * 12 + ("2025-02-30", "1/2/2025", "")
            ),
            choice(("endDate", "checkOut", "departureDate")): check_out,
            "status": choice(_STATUSES),
        }
        timestamps = (
            "2025-03-10 01:00:00",
            "2025-03-09T02:30:00Z",
            "2025-03-09T03:29:59+01:00",
            "soon",
        )
        details = random_fields(
            sourceName=_SOURCES,
            guestName=_GUESTS,
            roomID=(room_id,),
            assigned=([{"roomID": room_id}],),
            balance=totals,
            commissions=({"total": choice(totals)}, {"total": None}, [5]),
            dateCreated=timestamps,
            dateModified=timestamps,
        )
        return (
            record
            | details
            | random_fields(grandTotal=totals, total=totals)
            | choice(({}, {}, {"firstName": "Ann", "cleaningFee": None}))
        )

    def random_raw_room() -> dict:
        return random_fields(
            roomID=(f"room-u{choice(range(30))}",),
            roomTypeID=(1, 2, "3"),
            roomName=("Loft", "Attic"),
            maxGuests=(2, "4", "many"),
        )

    def random_response(response_id: int) -> dict:
        metadata = {"batch": 1 + response_id % 3, "property_id": random_property_id()}
        error_body = {
            "success": choice(_FALSY),
            "message": choice(("Denied " * 90, "", 7)),
            "data": [random_raw_booking()],
        }
        totals = random_fields(
            total=(70, "70.005"),
            balanceDetailed=({"grandTotal": 75}, {"grandTotal": None}),
        )
        hotel = random_fields(
            propertyID=(f"x-{random_property_id()}", 12),
            propertyName=("House p0", "House p1"),
        )
        return choice(
            (
                *(
                    page(
                        response_id,
                        *(random_raw_booking() for _ in range(8)),
                        choice((None, 3, {})),
                        **metadata,
                    )
                    for _ in range(2)
                ),
                *(
                    make_detail_response(
                        response_id, str(choice(range(580, 620))), totals, **metadata
                    )
                    for _ in range(6)
                ),
                page(
                    response_id,
                    random_raw_room(),
                    random_raw_room(),
                    endpoint="rooms",
                    **metadata,
                ),
                page(response_id, hotel, endpoint="hotels", **metadata),
                make_response(
                    response_id,
                    choice(("reservations", "detail")),
                    choice((error_body, None, "", "[]", '{"data":[{', "{} {}")),
                    **metadata,
                ),
            )
        )

    responses = [random_response(i) for i in range(300)]
    snapshots = (
        '{"kpis":{"room_revenue":"100.005"}}',
        '{"kpis":{"room_revenue":0}}',
        '{"kpis":{"room_revenue":"n/a"}}',
        "{",
        None,
    )
    replies = (" One.\n\nTwo.\n\n\n\nThree.\t", "\n \t", "Plain.", None)
    return {
        "rental_properties": [
            make_property(
                property_id,
                name=choice(("House p0", "Twin", "Twin", "Élan & <Co> 100%")),
                location=choice(("Bay", "Hill", None)),
                owner_name=choice(("Ann Lee", "\tBo\tKim", " ", None)),
                currency=choice(("GBP", "USD", "EUR", "CHF", None)),
                mgmt_fee_pct=choice((20, 15, 17.5, 12.25, 0, None)),
                active=property_id == "p0" or choice((True,) * 6 + (False, None)),
                total_units=choice((None, 0, -1, 1, 5, 10, 20)),
                cleaning_fee_per_turnover=choice((None, 30.5)),
                linen_fee_per_turnover=choice((None, 9.99)),
            )
            for property_id in property_ids
        ],
        "rental_units": [
            make_unit(
                unit_id,
                random_property_id(),
                active=choice((True,) * 4 + (False, None)),
            )
            for unit_id in unit_ids
        ],
        "reservations": [random_reservation(i) for i in range(1, 600)],
        "pms_responses": responses + responses[::7],
        "expenses": [
            make_expense(
                random_month(),
                choice(_CATEGORIES),
                random_amount() or 0,
                random_property_id(),
            )
            for _ in range(200)
        ],
        "expense_entries": [
            {
                "entry_id": i,
                "property_id": random_property_id(),
                "month": choice((random_month(),) * 4 + (None,)),
                "category": choice((*_CATEGORIES, None)),
                "amount": random_amount(),
                "user_email": choice(emails),
                "submitted_at": "2025-03-12 09:00:00",
            }
            for i in range(120)
        ],
        "unit_availability": [
            {
                "unit_id": unit_id,
                "night": night,
                "is_available": choice((False, False, True)),
            }
            for unit_id, night in sorted(
                {(choice([*unit_ids, "lost"]), random_date()) for _ in range(400)}
            )
        ],
        "monthly_reports": [
            {
                "id": f"m{i}",
                "property_id": key[0],
                "month": key[1],
                "pdf_url": choice(("a.pdf", "", None)),
                "kpis_snapshot": choice(snapshots),
            }
            for i, key in enumerate(
                dict.fromkeys(
                    (random_property_id(), random_month()) for _ in range(300)
                )
            )
        ],
        "commentary_replies": [
            {
                "reply_id": i,
                "property_id": choice(property_ids),
                "month": choice(("2025-02-01", "2025-02-01", "2025-01-01")),
                "reply_text": choice(replies),
                "error_message": choice((None, None, "", "timeout")),
                "received_at": choice(("2025-03-01 06:00:00", "2025-03-01 07:00:00")),
            }
            for i in range(50)
        ],
        "sync_runs": [
            {
                "id": f"s{i}",
                "started_at": choice(
                    ("2025-03-08 03:00:00", "2025-03-09 03:00:00", None)
                ),
                "finished_at": choice(
                    ("2025-03-08 03:30:00", "2025-03-09 03:30:00", None)
                ),
                "status": choice(("success", "success", "failed", "running", None)),
            }
            for i in range(15)
        ],
        "portal_users": [
            {"id": f"login{i}", "email": choice(emails)} for i in range(30)
        ],
        "owner_access": [
            {
                "user_id": f"login{i}",
                "property_id": random_property_id(),
                "is_admin": choice((True, False, False, None)),
            }
            for i in range(3, 33)
        ],
    }
