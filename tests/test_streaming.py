"""Streaming tests covering incremental input, restarts and micro-batch replay."""

import random
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staylytics.functions.dates import shift_months
from staylytics.functions.money import cast_unrounded_to_double
from staylytics.sources.warehouse import Warehouse
from staylytics.streaming import cancellations, monitors, source_mix
from staylytics.streaming.sync import incremental_sync
from tests.awkward import make_edge_case_tables
from tests.builders import (
    TODAY,
    make_raw_booking,
    make_detail_response,
    append_rows,
    page,
    make_property,
    make_reservation,
)
from tests.compare import assert_same_rows, records, run_sql_file, values

TABLES = make_edge_case_tables(seed=2)


def split_responses_by_batch() -> list[list[dict]]:
    return [
        [row for row in TABLES["pms_responses"] if row["batch"] in batches]
        for batches in ((1,), (2, 3))
    ]


def shuffled_micro_batches(table: str) -> list[list[dict]]:
    rows = random.Random(5).sample(TABLES[table], len(TABLES[table]))
    return [rows[offset::3] for offset in range(3)]


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def fail_after_publish(warehouse: Warehouse, table: str) -> None:
    """Inject a failure after `table` is published but before Spark commits the micro-batch."""
    create_text = warehouse._manifests.create_text
    initial_folders = warehouse.folders(table)

    def create_text_then_fail(name: str, text: str) -> None:
        create_text(name, text)
        if warehouse.folders(table) != initial_folders:
            raise Stopped

    warehouse._manifests.create_text = create_text_then_fail


@pytest.fixture
def deliver(exports, open_warehouse):
    """Append each micro-batch and restart the stream. The last one is replayed after an injected failure."""

    def run(
        start_stream: Callable,
        source: str,
        micro_batches: list[list[dict]],
        output_table: str,
        tables: dict = TABLES,
    ) -> str:
        seed = exports(**tables | {source: []})
        for micro_batch in micro_batches:
            append_rows(seed.location, source, micro_batch)
            if micro_batch is micro_batches[-1]:
                warehouse = open_warehouse(seed)
                fail_after_publish(warehouse, output_table)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_stream(seed.stream(source), warehouse).awaitTermination()
            start_stream(seed.stream(source), open_warehouse(seed)).awaitTermination()
        return seed.location

    return run


def bind_as_of_date(start_stream: Callable) -> Callable:
    return lambda stream_df, warehouse: start_stream(stream_df, warehouse, TODAY)


@pytest.mark.parametrize(
    ("name", "start", "source", "table"),
    [
        (
            "stream_source_mix",
            bind_as_of_date(source_mix.stream_source_mix),
            "pms_responses",
            source_mix.SOURCE_MIX,
        ),
        (
            "stream_feed_health",
            monitors.stream_feed_health,
            "pms_responses",
            monitors.FEED_HEALTH,
        ),
        (
            "stream_forward_occupancy",
            bind_as_of_date(monitors.stream_forward_occupancy),
            "reservations",
            monitors.forward_occupancy_table_name(TODAY),
        ),
        (
            "stream_booking_pickup",
            monitors.stream_booking_pickup,
            "reservations",
            monitors.BOOKING_PICKUP,
        ),
    ],
)
def test_output_is_independent_of_arrival_order_and_restarts(
    deliver, open_warehouse, name, start, source, table
):
    data_dir = deliver(start, source, shuffled_micro_batches(source), table)
    assert_same_rows(
        records(cast_unrounded_to_double(open_warehouse().read(table))),
        run_sql_file(data_dir, name),
    )


def test_each_cancellation_is_emitted_once(deliver, open_warehouse):
    first_batch, later_batches = split_responses_by_batch()
    table = cancellations.CANCELLATIONS
    data_dir = deliver(
        bind_as_of_date(cancellations.stream_cancellations),
        "pms_responses",
        [first_batch, later_batches + first_batch],
        table,
    )
    events = records(open_warehouse().read(table))
    assert {event["batch"] for event in events} == {1, 2, 3}
    assert_same_rows(events, run_sql_file(data_dir, "stream_cancellations"))


def make_fixed_size_increment(batch_id: int, source: str) -> list[dict]:
    """Build a fixed-size input batch, dated one month after the previous batch."""
    batch_date = shift_months(date(2024, 4, 10), batch_id)
    stay_dates = {
        "startDate": str(batch_date),
        "endDate": str(batch_date + timedelta(days=2)),
    }
    if source == "reservations":
        return [
            make_reservation(*stay_dates.values(), booked_at=f"{batch_date} 12:00:00")
            for _ in range(3)
        ]
    bookings = [
        make_raw_booking(
            f"{batch_id}-{i // 2}",
            status=("confirmed", "cancelled")[i % 2],
            **stay_dates,
        )
        for i in range(5)
    ]
    return [
        page(batch_id, *bookings, batch=batch_id, fetched_at=f"{batch_date} 03:00:00")
    ]


@pytest.mark.parametrize(
    ("start", "source"),
    [
        (bind_as_of_date(source_mix.stream_source_mix), "pms_responses"),
        (bind_as_of_date(cancellations.stream_cancellations), "pms_responses"),
        (monitors.stream_feed_health, "pms_responses"),
        (monitors.stream_booking_pickup, "reservations"),
    ],
)
def test_equal_sized_micro_batches_write_equal_row_counts(
    exports, open_warehouse, start, source
):
    seed = exports(rental_properties=[make_property()])
    cumulative_rows = [0]
    for batch_id in range(4):
        append_rows(seed.location, source, make_fixed_size_increment(batch_id, source))
        start(seed.stream(source), open_warehouse(seed)).awaitTermination()
        files = Path(open_warehouse().location).rglob("*.parquet")
        cumulative_rows.append(sum(pq.read_metadata(path).num_rows for path in files))
    assert cumulative_rows[1] > 0 and cumulative_rows == [
        cumulative_rows[1] * count for count in range(5)
    ]


def test_replayed_batch_does_not_overwrite_newer_batch(exports, open_warehouse):
    old_page = page(1, make_raw_booking("a", total=10))
    new_page = page(2, make_raw_booking("a", total=20), batch=2)
    seed = exports(
        rental_properties=[make_property()], pms_responses=[old_page, new_page]
    )
    incremental_sync(
        seed.stream("pms_responses"), open_warehouse(seed), TODAY
    ).awaitTermination()
    manifests = sorted(Path(open_warehouse().location).glob("_manifests/*.json"))
    append_rows(seed.location, "pms_responses", [old_page])
    incremental_sync(
        seed.stream("pms_responses"), open_warehouse(seed), TODAY
    ).awaitTermination()
    assert values(open_warehouse().read("reservations"), "net_amount") == [(20,)]
    assert (
        sorted(Path(open_warehouse().location).glob("_manifests/*.json")) == manifests
    )


def test_late_detail_updates_revenue_and_late_first_version_updates_source(
    deliver, open_warehouse
):
    tables = {
        "rental_properties": [make_property()],
        "reservations": [
            make_reservation("2025-01-05", "2025-01-06", external_id="stored")
        ],
    }
    micro_batches = [
        [
            page(
                20,
                make_raw_booking("a", source="vrbo"),
                make_raw_booking("stored", status="cancelled"),
                batch=2,
            )
        ],
        [
            make_detail_response(21, "a", {"total": 90}, batch=2),
            make_detail_response(11, "a", {"total": 5}),
        ],
        [page(10, make_raw_booking("a", source="agoda"))],
    ]
    deliver(
        bind_as_of_date(source_mix.stream_source_mix),
        "pms_responses",
        micro_batches,
        source_mix.SOURCE_MIX,
        tables,
    )
    assert values(
        open_warehouse().read(source_mix.SOURCE_MIX), "source", "revenue", "nights"
    ) == [("agoda", 90, 2)]


def test_source_mix_restart_raises_if_reservations_changed(exports, open_warehouse):
    seed = exports(reservations=[make_reservation("2025-01-05", "2025-01-06")])
    warehouse = open_warehouse(seed)
    source_mix.stream_source_mix(
        seed.stream("pms_responses"), warehouse, TODAY
    ).awaitTermination()
    warehouse.publish({"reservations": seed.read("reservations").limit(0)})
    with pytest.raises(ValueError, match="reservations have changed"):
        source_mix.stream_source_mix(seed.stream("pms_responses"), warehouse, TODAY)


def test_forward_occupancy_includes_new_night_when_horizon_advances(
    exports, open_warehouse
):
    horizon_end = TODAY + timedelta(days=60)
    tomorrow = TODAY + timedelta(days=1)
    seed = exports(
        rental_properties=[make_property()],
        reservations=[make_reservation(horizon_end, horizon_end + timedelta(days=5))],
    )
    for as_of, expected_nights in ((TODAY, 1), (tomorrow, 2)):
        monitors.stream_forward_occupancy(
            seed.stream("reservations"), open_warehouse(seed), as_of
        ).awaitTermination()
        assert (
            open_warehouse().read(monitors.forward_occupancy_table_name(as_of)).count()
            == expected_nights
        )
