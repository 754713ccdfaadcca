"""Test that stay-to-unit assignment never double-books a unit or leaves an assignable stay unassigned."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylytics.operators.assignment import IntervalGroup, match_interval_groups
from staylytics.queries.inventory import assign_open_stays
from tests.awkward import make_edge_case_tables
from tests.builders import TODAY, make_reservation, make_unit
from tests.compare import collect_by_key, run_sql, run_sql_file


def assert_valid_and_maximal(
    stay_nights: dict, eligible_units: dict, assignments: dict
) -> None:
    """Assert that assignments use eligible units, do not overlap and are maximal. All dicts are keyed by stay ID."""
    booked_nights = defaultdict(set)
    for stay_id, unit_id in assignments.items():
        assert (
            unit_id in eligible_units[stay_id]
            and not booked_nights[unit_id] & stay_nights[stay_id]
        )
        booked_nights[unit_id] |= stay_nights[stay_id]
    for stay_id in stay_nights.keys() - assignments.keys():
        assert all(
            booked_nights[unit_id] & stay_nights[stay_id]
            for unit_id in eligible_units[stay_id]
        )


def check_assignment(spark, data_dir: str) -> tuple[int, int]:
    """Validate the query result against unit availability and return the assigned and unassigned stay counts."""
    unavailable_nights = defaultdict(set)
    stay_nights = {}
    property_by_stay = {}
    for block in run_sql(data_dir, "FROM unit_availability WHERE NOT is_available"):
        unavailable_nights[block["unit_id"]].add(block["night"].toordinal())
    for row in run_sql_file(data_dir, "live_stays"):
        nights = set(range(row["check_in"].toordinal(), row["check_out"].toordinal()))
        unavailable_nights[row["unit_id"]] |= nights
        if (
            nights
            and row["unit_id"] is None
            and row["property_id"] is not None
            and row["check_in"] >= TODAY
        ):
            stay_nights[row["id"]], property_by_stay[row["id"]] = (
                nights,
                row["property_id"],
            )
    units = run_sql(data_dir, "FROM rental_units WHERE active")
    eligible_units = {
        stay_id: {
            row["id"]
            for row in units
            if row["property_id"] == property_by_stay[stay_id]
            and not unavailable_nights[row["id"]] & nights
        }
        for stay_id, nights in stay_nights.items()
    }
    result = collect_by_key(assign_open_stays(spark, data_dir), "reservation_id")
    assert result.keys() == stay_nights.keys()
    assignments = {
        stay_id: row["assigned_unit_id"]
        for stay_id, row in result.items()
        if row["assigned_unit_id"]
    }
    assert_valid_and_maximal(stay_nights, eligible_units, assignments)
    return len(assignments), len(stay_nights) - len(assignments)


def test_assignment_is_valid_on_sample_portfolio(spark, sample_dir):
    assigned_count, _ = check_assignment(spark, sample_dir)
    assert assigned_count > 0


@pytest.mark.usefixtures("spread_out")
def test_assignment_is_valid_on_overbooked_property_with_edge_case_rows(spark, exports):
    rng = random.Random(6)
    tables = make_edge_case_tables(seed=3)
    arrivals = (TODAY + timedelta(days=rng.randint(0, 9)) for _ in range(400))
    tables["reservations"] += [
        make_reservation(day, day + timedelta(days=rng.randint(1, 3)), property_id="p0")
        for day in arrivals
    ]
    tables["rental_units"] += [make_unit(f"extra{i}", "p0") for i in range(50)]
    assigned_count, unassigned_count = check_assignment(
        spark, exports(**tables).location
    )
    assert assigned_count > 100 and unassigned_count > 20


def numbered(shapes: list[tuple[int, int, int]]) -> list[IntervalGroup]:
    groups, first_id = [], 1
    for start, length, size in shapes:
        groups.append(IntervalGroup(start, start + length, first_id, size))
        first_id += size
    return groups


def nights_by_number(groups: list[IntervalGroup]) -> dict[int, set[int]]:
    return {
        group.first + offset: set(range(group.start, group.end))
        for group in groups
        for offset in range(group.size)
    }


LOTS = st.lists(
    st.tuples(st.integers(0, 6), st.integers(1, 8), st.integers(1, 4)), max_size=10
).map(numbered)


@given(LOTS, LOTS)
def test_interval_group_matching_is_valid_and_maximal(stays, windows):
    pairs = [
        (first_stay + i, first_slot + i)
        for first_stay, first_slot, size in match_interval_groups(stays, windows)
        for i in range(size)
    ]
    stay_nights = nights_by_number(stays)
    free_nights = nights_by_number(windows)
    eligible_slots = {
        stay_id: {slot for slot in free_nights if nights <= free_nights[slot]}
        for stay_id, nights in stay_nights.items()
    }
    assert len(dict(pairs)) == len(pairs)
    assert_valid_and_maximal(stay_nights, eligible_slots, dict(pairs))
