"""Tests for the sync job: merge rules, quarantine, run logging, idempotency and failure recovery."""

import json
from datetime import date

import pytest

from staylytics.operators import kpis
from staylytics.plans import sync as job
from staylytics.plans.kpi_tables import compute_control_totals, refresh_kpi_tables
from staylytics.plans.maintenance import create_warehouse
from staylytics.sources.exports import ExportSource
from staylytics.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    make_raw_booking,
    make_detail_response,
    append_rows,
    utc_timestamp,
    page,
    make_property,
    make_response,
    make_reservation,
    make_unit,
    write_tables,
)
from tests.compare import assert_same_rows, collect_by_key, records, values

PUBLISHED_TABLES = (
    "rental_units",
    "reservations",
    "unit_nights",
    "monthly_kpis",
    "monthly_source_mix",
    "sync_runs",
)
QUARANTINE_TABLES = (job.FAILED_PAGES, job.REJECTED_ROOMS, job.REJECTED_RESERVATIONS)


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory) -> ExportSource:
    rooms = ({"roomID": "room-u1", "roomName": "Renamed"}, {"roomName": "No id"})
    data_dir = write_tables(
        tmp_path_factory.mktemp("sync"),
        rental_properties=[
            make_property("p1"),
            make_property("p2"),
            make_property("closed", active=False),
        ],
        rental_units=[make_unit("u1", active=False, max_occupancy=4)],
        reservations=[
            make_reservation(
                "2025-01-10",
                "2025-01-12",
                id="stored",
                external_id="moved",
                source="vrbo",
            ),
            make_reservation(
                "2024-11-01", "2024-11-02", id="untouched", external_id="untouched"
            ),
        ],
        sync_runs=[
            {"id": "earlier", "finished_at": "2025-03-09 04:00:00", "status": "success"}
        ],
        pms_responses=[
            page(11, *rooms, endpoint="rooms", property_id="p2"),
            page(
                12,
                make_raw_booking(
                    "twice",
                    source="airbnb",
                    total=100,
                    roomID="new",
                    dateModified="2025-03-10 00:00:00",
                ),
                make_raw_booking(
                    "moved",
                    source="agoda",
                    total=300,
                    dateModified="2025-03-09 02:59:59",
                ),
                make_raw_booking("undated", endDate=""),
                make_raw_booking("too old", startDate="2024-03-13"),
            ),
            page(13, make_raw_booking("not managed"), property_id="closed"),
            page(
                21,
                make_raw_booking(
                    "twice",
                    source="expedia",
                    status="cancelled",
                    dateModified="2025-03-01 00:00:00",
                ),
                batch=2,
            ),
            page(
                22,
                make_raw_booking(
                    "roomed", total=80, roomID="new", dateModified="2025-03-09 03:00:00"
                ),
                batch=2,
            ),
            page(23, {"roomID": "new"}, endpoint="rooms", batch=2),
            make_response(
                24,
                "reservations",
                {"success": False, "message": "Slow down " * 60},
                batch=2,
            ),
        ],
    )
    return ExportSource(spark, data_dir)


@pytest.fixture(scope="module")
def synced(spark, seed, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("synced")), seed)
    job.daily_sync(warehouse, seed.read("pms_responses"), TODAY)
    return warehouse


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for name in PUBLISHED_TABLES + QUARANTINE_TABLES:
        assert_same_rows(
            *(
                records(warehouse.read(name).drop("synced_at"))
                for warehouse in (actual, expected)
            )
        )


def test_upsert_keeps_insert_only_columns_and_updates_others_from_latest_record(synced):
    reservations = collect_by_key(synced.read("reservations"), "external_id")
    assert reservations.keys() == {"twice", "moved", "roomed", "untouched"}
    deduplicated = reservations["twice"]
    rescheduled = reservations["moved"]
    assert (
        deduplicated["source"],
        deduplicated["status"],
        deduplicated["net_amount"],
    ) == ("airbnb", "cancelled", 0)
    assert json.loads(deduplicated["raw_payload"])["source"] == "expedia"
    assert (
        rescheduled["id"],
        rescheduled["source"],
        rescheduled["check_in"],
        rescheduled["nights"],
    ) == (
        "stored",
        "vrbo",
        date(2025, 2, 10),
        2,
    )
    assert (
        rescheduled["synced_at"] is not None
        and reservations["untouched"]["synced_at"] is None
    )


def test_unit_lookup_ignores_rooms_from_later_batches(synced):
    units = collect_by_key(synced.read("rental_units"), "external_room_id")
    reservations = collect_by_key(synced.read("reservations"), "external_id")
    assert (reservations["twice"]["unit_id"], reservations["roomed"]["unit_id"]) == (
        None,
        units["new"]["id"],
    )
    assert units["room-u1"] == make_unit(
        "u1", active=False, name="Renamed", max_occupancy=None
    )


def test_rescheduled_stay_is_removed_from_original_month(synced):
    assert values(
        synced.read("monthly_kpis"), "month", "room_revenue", "available_room_nights"
    ) == [
        (date(2024, 11, 1), 100, 30),
        (date(2025, 2, 1), 380, 28),
    ]
    assert (
        len(set(values(compute_control_totals(synced), "month", "nights", "revenue")))
        == 2
    )


def test_invalid_input_is_quarantined_with_raw_payload(synced):
    [failed_page], [rejected_room], [rejected_reservation] = (
        records(synced.read(name)) for name in QUARANTINE_TABLES
    )
    assert (failed_page["reason"], json.loads(failed_page["response"])["success"]) == (
        "refused",
        False,
    )
    assert (rejected_room["reason"], json.loads(rejected_room["raw_payload"])) == (
        "missing_id",
        {"roomName": "No id"},
    )
    assert (
        rejected_reservation["reason"],
        json.loads(rejected_reservation["raw_payload"])["reservationID"],
    ) == ("missing_date", "undated")


def test_each_batch_is_logged_as_a_run(synced):
    assert values(
        synced.read("sync_runs"),
        "started_at",
        "status",
        "records_upserted",
        "error_message",
    ) == [
        (None, "success", None, None),
        (utc_timestamp("2025-03-10 03:00"), "success", 2, None),
        (utc_timestamp("2025-03-11 03:00"), "failed", 2, "Slow down " * 50),
    ]


def test_sync_is_idempotent_after_failure_and_interruption(
    seed, synced, open_warehouse, monkeypatch
):
    def run_sync(error: BaseException | None = None) -> None:
        def raise_error(*_):
            raise error

        with monkeypatch.context() as patch:
            if error:
                patch.setattr(job.kpi_tables, "update_kpi_tables", raise_error)
            job.daily_sync(open_warehouse(seed), seed.read("pms_responses"), TODAY)

    def get_new_runs() -> list[tuple]:
        return values(
            open_warehouse().read("sync_runs").filter("id != 'earlier'"),
            "status",
            "error_message",
        )

    create_warehouse(open_warehouse(), seed)
    refresh_kpi_tables(open_warehouse(), TODAY)
    with pytest.raises(OSError):
        run_sync(OSError("disk full"))
    assert get_new_runs() == [("failed", "OSError: disk full")] * 2
    with pytest.raises(SystemExit):
        run_sync(SystemExit())
    assert get_new_runs() == [("running", None)] * 2
    for name in ("rental_units", "reservations"):
        assert_same_rows(records(open_warehouse().read(name)), records(seed.read(name)))
    assert values(open_warehouse().read("monthly_kpis"), "month") == [
        (date(2024, 11, 1),),
        (date(2025, 1, 1),),
    ]

    for _ in range(2):
        run_sync()
        assert_same_tables(open_warehouse(), synced)


def test_delta_sync_loads_records_modified_since_watermark(seed, open_warehouse):
    for expected_watermark in ("2025-03-09 03:00", "2025-03-10 02:00"):
        sync = job.delta_sync(open_warehouse(seed), seed.read("pms_responses"), TODAY)
        assert sync.modified_from == utc_timestamp(expected_watermark)
        assert values(
            open_warehouse().read("reservations"), "external_id", "status", "net_amount"
        ) == [
            ("moved", "confirmed", 100),
            ("roomed", "confirmed", 80),
            ("twice", "confirmed", 100),
            ("untouched", "confirmed", 100),
        ]


def test_only_successful_runs_advance_delta_watermark(synced):
    runs_df = synced.read("sync_runs")
    assert job.get_delta_watermark(runs_df, TODAY) == utc_timestamp("2025-03-10 02:00")
    assert job.get_delta_watermark(
        runs_df.filter("status = 'failed'"), TODAY
    ) == utc_timestamp("2025-03-07 00:00")


def test_history_adds_versions_across_syncs_without_duplicates_on_rerun(
    seed, open_warehouse
):
    responses_df = seed.read("pms_responses")
    job.daily_sync(
        open_warehouse(seed), responses_df.filter("batch = 1"), TODAY, keep_history=True
    )
    for _ in range(2):
        warehouse = open_warehouse(seed)
        job.record_history(warehouse, job.SyncPlan(warehouse, responses_df, TODAY))
        assert values(
            warehouse.read(job.HISTORY),
            "external_id",
            "version",
            "from_batch",
            "to_batch",
        ) == [
            ("moved", 1, None, 1),
            ("moved", 2, 1, None),
            ("roomed", 1, 2, None),
            ("twice", 1, 1, 2),
            ("twice", 2, 2, None),
        ]


def test_changed_booking_rewrites_only_old_and_new_month_partitions(
    exports, open_warehouse
):
    seed = exports(
        rental_properties=[make_property()],
        reservations=[
            make_reservation("2022-06-01", "2022-06-03"),
            make_reservation("2024-11-30", "2024-12-03"),
            make_reservation("2024-12-31", "2025-01-02", external_id="moved"),
            make_reservation("2025-01-20", "2025-01-21"),
            make_reservation("2025-05-01", "2025-05-02"),
        ],
        pms_responses=[page(1, make_raw_booking("moved", total=50))],
    )
    warehouse = open_warehouse(seed)
    rebuilt = open_warehouse(seed, name="rebuilt")
    create_warehouse(warehouse, seed)
    refresh_kpi_tables(warehouse, TODAY)
    initial_folders = {
        name: set(warehouse.folders(name)) for name in ("reservations", "unit_nights")
    }
    for target in (warehouse, rebuilt):
        job.daily_sync(target, seed.read("pms_responses"), TODAY)
    assert_same_tables(warehouse, rebuilt)
    changed_partitions = {
        name: {path[-10:-3] for path in paths ^ set(warehouse.folders(name))}
        for name, paths in initial_folders.items()
    }
    assert changed_partitions == {
        "reservations": {"2024-12", "2025-02"},
        "unit_nights": {"2024-12", "2025-01", "2025-02"},
    }


def test_late_response_is_merged_without_overwriting_newer_batch(
    exports, open_warehouse
):
    seed = exports(
        rental_properties=[make_property()],
        pms_responses=[
            page(10, {"roomID": "r", "roomName": "Old"}, endpoint="rooms"),
            page(
                11, make_raw_booking("unpriced"), make_raw_booking("dropped", total=70)
            ),
            page(20, {"roomID": "r", "roomName": "New"}, endpoint="rooms", batch=2),
            page(
                21, make_raw_booking("dropped", status="cancelled", total=70), batch=2
            ),
        ],
    )
    job.daily_sync(open_warehouse(seed), seed.read("pms_responses"), TODAY)
    initial_runs = records(open_warehouse().read("sync_runs"))
    append_rows(
        seed.location,
        "pms_responses",
        [
            make_detail_response(12, "unpriced", {"total": 500}),
            page(13, make_raw_booking("late", total=5)),
        ],
    )
    job.daily_sync(open_warehouse(seed), seed.read("pms_responses"), TODAY)
    warehouse = open_warehouse()
    assert values(
        warehouse.read("reservations"), "external_id", "status", "net_amount"
    ) == [
        ("dropped", "cancelled", 70),
        ("late", "confirmed", 5),
        ("unpriced", "confirmed", 500),
    ]
    assert values(warehouse.read("rental_units"), "name") == [("New",)]
    assert values(warehouse.read("monthly_kpis"), "room_revenue") == [(505,)]
    assert_same_rows(records(warehouse.read("sync_runs")), initial_runs)


def test_existing_rows_are_deduplicated_by_pms_id_keeping_lowest_id(
    exports, open_warehouse
):
    seed = exports(
        rental_properties=[make_property()],
        rental_units=[
            make_unit(unit_id, external_room_id="shared") for unit_id in ("u2", "u1")
        ],
        reservations=[
            make_reservation("2025-01-10", "2025-01-11", id="a", external_id="twice"),
            make_reservation("2024-06-10", "2024-06-11", id="b", external_id="twice"),
        ],
        pms_responses=[
            page(
                1,
                make_raw_booking("twice", total=30),
                make_raw_booking("new", total=5, roomID="shared"),
            )
        ],
    )
    warehouse = open_warehouse(seed)
    create_warehouse(warehouse, seed)
    refresh_kpi_tables(warehouse, TODAY)
    job.daily_sync(warehouse, seed.read("pms_responses"), TODAY)
    reservations = collect_by_key(warehouse.read("reservations"), "external_id")
    assert (
        reservations["twice"]["id"],
        reservations["twice"]["net_amount"],
        reservations["new"]["unit_id"],
    ) == ("a", 30, "u1")
    assert values(warehouse.read(job.SHADOWED_RESERVATIONS), "id", "reason") == [
        ("b", "repeated_external_id")
    ]
    assert values(warehouse.read("monthly_kpis"), "room_revenue") == [(35,)]


def test_stale_ledger_is_rebuilt_when_exports_change(exports, open_warehouse):
    seed = exports(reservations=[make_reservation("2025-02-01", "2025-02-02", 100)])
    refresh_kpi_tables(open_warehouse(seed), TODAY)
    append_rows(
        seed.location,
        "reservations",
        [make_reservation("2025-02-03", "2025-02-04", 50)],
    )
    job.daily_sync(open_warehouse(seed), seed.read("pms_responses"), TODAY)
    assert values(open_warehouse().read("monthly_kpis"), "room_revenue") == [(150,)]


def test_reversing_last_priced_stay_resets_revenue_to_null(exports):
    stays = [
        make_reservation("2025-01-30", "2025-02-02", 100, id="priced"),
        make_reservation("2025-02-05", "2025-02-06", None),
    ]
    reservations_df = exports(reservations=stays).read("reservations")
    ledger_df = kpis.compact_ledger(kpis.build_stay_ledger(reservations_df))
    restated_df = kpis.apply_ledger_changes(
        ledger_df,
        before=reservations_df.filter("id = 'priced'"),
        after=reservations_df.limit(0),
    )
    assert values(kpis.monthly_source_mix(restated_df)) == [
        ("p1", date(2025, 2, 1), "direct", None, 1)
    ]
