"""Compare the unit inventory queries with brute-force, night-by-night calculations."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from staylytics.queries import inventory
from tests.builders import make_reservation, make_unit
from tests.compare import collect_by_key, values

START = date(2025, 1, 1)


def random_stays(count: int, days: int) -> list[dict]:
    rng = random.Random(count)

    def make_random_stay() -> dict:
        check_in = START + timedelta(days=rng.randrange(days))
        return make_reservation(
            check_in,
            check_in + timedelta(days=rng.choice((-1, 0, 1, 1, 2, 3, 20))),
            unit_id=rng.choice(("u1", "u1", "u2", "unknown", None)),
            status=rng.choice(("confirmed", "checked_out", "cancelled")),
            guest_name=rng.choice(("Ann", "ann", None)),
        )

    return [make_random_stay() for _ in range(count)]


def occupied_nights(stay: dict) -> set[date]:
    num_nights = (stay["check_out"] - stay["check_in"]).days * (
        stay["status"] != "cancelled"
    )
    return {stay["check_in"] + timedelta(days=offset) for offset in range(num_nights)}


def brute_force_overlaps(stays: list[dict]) -> list[tuple]:
    overlaps = []
    for first, second in combinations(stays, 2):
        if (
            first["unit_id"]
            and first["unit_id"] == second["unit_id"]
            and (shared_nights := occupied_nights(first) & occupied_nights(second))
        ):
            is_duplicate = all(
                first[column] and first[column] == second[column]
                for column in ("check_in", "check_out", "guest_name")
            )
            overlaps.append(
                (
                    first["id"],
                    second["id"],
                    first["unit_id"],
                    min(shared_nights),
                    len(shared_nights),
                    is_duplicate,
                )
            )
    return overlaps


def test_double_bookings_match_brute_force(spark, exports):
    stays = random_stays(300, days=60)
    assert values(
        inventory.double_bookings(spark, exports(reservations=stays).location)
    ) == brute_force_overlaps(stays)


def test_double_bookings_spread_skewed_key_across_partitions(spark, exports):
    stays = [
        make_reservation(
            START, START + timedelta(days=1), unit_id="u1", guest_name=None
        )
        for _ in range(400)
    ]
    pairs = inventory.double_bookings(spark, exports(reservations=stays).location)
    assert values(pairs) == brute_force_overlaps(stays)
    partition_sizes = [
        count for _, count in values(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_vacancy_gaps_match_brute_force(spark, exports):
    stays = random_stays(120, days=300)
    blocked = {START + timedelta(days=offset) for offset in range(0, 300, 3)}
    availability = [
        {"unit_id": "u1", "night": night, "is_available": False} for night in blocked
    ]
    availability += [
        {"unit_id": "u1", "night": night + timedelta(days=1), "is_available": True}
        for night in blocked
    ]
    occupied = sorted(
        set().union(*(occupied_nights(row) for row in stays if row["unit_id"] == "u1"))
    )
    gaps = [
        {left + timedelta(days=offset) for offset in range(1, (right - left).days)}
        for left, right in pairwise(occupied)
    ]
    units = [make_unit("u1"), make_unit("u2", active=None)]
    seed = exports(
        reservations=stays, rental_units=units, unit_availability=availability
    )
    expected = [
        ("u1", min(gap), "p1", len(gap), len(gap - blocked)) for gap in gaps if gap
    ]
    assert values(inventory.vacancy_gaps(spark, seed.location)) == expected != []


def test_blocked_nights_are_excluded_from_capacity_even_when_booked(spark, exports):
    days = [START + timedelta(days=offset) for offset in range(31 + 8)]
    blocks = [
        {"unit_id": unit_id, "night": day, "is_available": False}
        for day in days
        for unit_id in ("u1", "u2")
    ]
    seed = exports(
        rental_units=[make_unit("u1"), make_unit("u2", active=False)],
        reservations=[make_reservation("2025-02-01", "2025-02-06", 500)],
        unit_availability=blocks,
    )
    occupancy_by_month = collect_by_key(
        inventory.strict_occupancy(spark, seed.location).drop("property_id"), "month"
    )
    assert len(occupancy_by_month) == 38
    assert [
        tuple(occupancy_by_month[date(2025, month, 1)].values())[1:]
        for month in (1, 2, 4)
    ] == [
        (31, 31, 0, None, None),
        (28, 8, 5, 0.25, 25),
        (30, 0, 0, 0, 0),
    ]
