"""Give coming stays that have no room a free unit of their property.

Placing stays is sequential within a property, but stays with the same dates are interchangeable,
and so are free windows with the same dates. Both are numbered and reduced to counted *lots*. The
task that plans a property sees only lots, whose number is bounded by the calendar and not by the
number of stays or units, and joins turn its plan back into individual assignments.
"""

import bisect
import heapq
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.stays import has_nights
from staylytics.functions.workers import make_self_contained
from staylytics.operators.inventory import get_blocked_nights, get_assigned_stays
from staylytics.operators.joins import join_skewed_to_summary
from staylytics.operators.ordering import with_row_number
from staylytics.operators.scope import (
    active_units,
    filter_by_check_in,
    filter_live_reservations,
)
from staylytics.sources.scratch import checkpoint

# A placement is expanded to one row per stay within a task, so long ones are cut into pieces.
_MAX_PLACEMENT_SIZE = 10_000


class IntervalGroup(NamedTuple):
    """Stays or windows that share their days and are numbered from `first` on."""

    start: int
    end: int
    first: int
    size: int


def match_interval_groups(
    stays: Iterable[IntervalGroup], windows: Iterable[IntervalGroup]
) -> Iterator[tuple[int, int, int]]:
    """Yield `(first stay, first window, size)` for runs of stays that go into runs of windows.

    Stays are placed in check-in order, each in the free window that ends soonest after it, which
    keeps long windows for long stays. A stay is left out only if every window it fits is occupied.
    """
    waiting = sorted(windows)
    free: list[IntervalGroup] = []
    for stay in sorted(stays):
        while waiting and waiting[0].start <= stay.start:
            bisect.insort(free, heapq.heappop(waiting), key=lambda lot: lot.end)
        tightest = bisect.bisect_left(free, stay.end, key=lambda lot: lot.end)
        placed = 0
        while placed < stay.size and tightest < len(free):
            window = free.pop(tightest)
            size = min(window.size, stay.size - placed, _MAX_PLACEMENT_SIZE)
            yield stay.first + placed, window.first, size
            placed += size
            heapq.heappush(waiting, window._replace(start=stay.end, size=size))
            if size < window.size:
                free.insert(
                    tightest,
                    window._replace(first=window.first + size, size=window.size - size),
                )


def _plan_properties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        placements = [
            {
                "property_id": row["property_id"],
                "stay": stay,
                "slot": slot,
                "size": size,
            }
            for row in batch.to_pylist()
            for stay, slot, size in match_interval_groups(
                *(
                    [IntervalGroup(**lot) for lot in row[side]]
                    for side in ("stays", "slots")
                )
            )
        ]
        if placements:
            yield pa.RecordBatch.from_pylist(placements)


def get_unassigned_stays(reservations: DataFrame, as_of: date) -> DataFrame:
    """Live stays of at least one night that begin on or after `as_of` and have no unit."""
    stays = filter_by_check_in(filter_live_reservations(reservations), as_of).filter(
        has_nights()
    )
    return stays.filter("unit_id IS NULL AND property_id IS NOT NULL").selectExpr(
        "id AS reservation_id", "property_id", "check_in", "check_out"
    )


def find_free_windows(
    reservations: DataFrame, units: DataFrame, availability: DataFrame, as_of: date
) -> DataFrame:
    """The spans `[free_from, free_until)` from `as_of` on in which an active unit is neither held nor blocked."""
    rentable = active_units(units)
    held = (
        get_assigned_stays(reservations)
        .filter(F.col("check_out") > as_of)
        .select("unit_id", "check_in", "check_out")
    )
    blocked = (
        get_blocked_nights(availability)
        .filter(F.col("night") >= as_of)
        .select("*", F.date_add("night", 1))
    )
    end_of_time = rentable.select("unit_id", F.lit(date.max), F.lit(date.max))
    obstacles = held.union(blocked).union(end_of_time)
    busy = obstacles.groupBy("unit_id", "check_in").agg(
        F.max("check_out").alias("check_out")
    )
    earlier = (
        Window.partitionBy("unit_id")
        .orderBy("check_in")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = busy.select(
        "unit_id",
        F.greatest(F.max("check_out").over(earlier), F.lit(as_of)).alias("free_from"),
        F.col("check_in").alias("free_until"),
    )
    return spans.filter("free_from < free_until").join(rentable, "unit_id")


def _collect_interval_groups(
    numbered: DataFrame, start: str, end: str, number: str
) -> DataFrame:
    """Each property's lots as one array, with at most one element per pair of dates."""
    days = (F.unix_date(start).alias("start"), F.unix_date(end).alias("end"))
    lots = numbered.groupBy("property_id", *days).agg(
        F.min(number).alias("first"), F.count("*").alias("size")
    )
    return lots.groupBy("property_id").agg(
        F.collect_list(F.struct(*IntervalGroup._fields)).alias(f"{number}s")
    )


def assign_stays_to_units(
    reservations: DataFrame, units: DataFrame, availability: DataFrame, as_of: date
) -> DataFrame:
    """Each open stay with its `assigned_unit_id`, null if no unit is free. Other stays never move."""
    within = ["property_id"]
    stays = with_row_number(
        get_unassigned_stays(reservations, as_of),
        ["check_in", "check_out", "reservation_id"],
        within,
        "stay",
    )
    demand = checkpoint(
        _collect_interval_groups(stays, "check_in", "check_out", "stay")
    )
    free = find_free_windows(
        reservations,
        join_skewed_to_summary(units, demand, within, "left_semi"),
        availability,
        as_of,
    )
    windows = with_row_number(
        free, ["free_from", "free_until", "unit_id"], within, "slot"
    )
    plan = demand.join(
        _collect_interval_groups(windows, "free_from", "free_until", "slot"), within
    ).mapInArrow(
        make_self_contained(_plan_properties),
        "property_id string, stay bigint, slot bigint, size bigint",
    )
    placements = (
        plan.repartition("property_id", "stay")
        .withColumn("step", F.expr("explode(sequence(0, size - 1))"))
        .selectExpr("property_id", "stay + step AS stay", "slot + step AS slot")
        .join(
            windows.selectExpr("property_id", "slot", "unit_id AS assigned_unit_id"),
            [*within, "slot"],
        )
    )
    return stays.join(placements, [*within, "stay"], "left").select(
        "reservation_id", "property_id", "check_in", "check_out", "assigned_unit_id"
    )
