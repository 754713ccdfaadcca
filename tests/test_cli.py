"""Tests for the CLI commands and their exit codes."""

from datetime import date

import pytest

from staylytics.cli import main
from staylytics.plans import kpi_tables
from staylytics.queries.catalog import get_all_queries
from staylytics.sources import feed
from tests.builders import (
    make_raw_booking,
    make_detail_response,
    append_rows,
    page,
    make_property,
    make_response,
    make_reservation,
)
from tests.compare import records, values


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args: str, as_of: str = "2025-03-14") -> int:
        path_args = (
            "--input",
            str(tmp_path / "input"),
            "--output",
            str(tmp_path / "warehouse"),
        )
        return main([*args, *path_args, "--as-of", as_of])

    return run_command


def test_daily_jobs_run_end_to_end(run, exports, open_warehouse):
    # The portal user is synthetic.
    exports(
        rental_properties=[make_property()],
        portal_users=[{"id": "login", "email": "owner@portal.example"}],
        owner_access=[{"user_id": "login", "property_id": "p1"}],
        pms_responses=[page(1, make_raw_booking("a", total=500))],
    )
    for command in (
        "create-warehouse",
        "sync",
        "append-expenses",
        "check",
        "dashboards",
    ):
        assert run(command) == 0
    assert run("monthly-report", "--portal-url", "https://portal.example") == 0
    assert run("stream", "feed-health") == 0
    warehouse = open_warehouse()
    assert main(["superseded", warehouse.location]) == 0
    assert [
        main(["show-report", warehouse.location, key])
        for key in ("p1/2025-02", "p1/2025-01")
    ] == [0, 1]
    assert values(
        warehouse.read("dashboards/owner/summary"), "latest_month", "net_profit_owner"
    ) == [(date(2025, 2, 1), 400)]
    assert values(
        warehouse.read("dashboards/manager/channel_mix"), "source", "revenue"
    ) == [("direct", 500)]
    assert values(warehouse.read("outbox/2025-02"), "recipient") == [
        ("p1@owners.example",)
    ]
    assert values(warehouse.read("feed_health"), "responses", "records") == [(1, 1)]


def test_failures_return_nonzero_exit_code(run, exports, open_warehouse):
    seed = exports(
        rental_properties=[make_property(mgmt_fee_pct=None)],
        reservations=[make_reservation("2025-02-01", "2025-02-02", unit_id="lost")],
    )
    append_rows(
        seed.location, "pms_responses", [make_response(1, "rooms", {"success": False})]
    )
    assert (
        run("sync")
        == run("check")
        == run("monthly-report", "--portal-url", "https://portal.example")
        == 1
    )
    assert values(
        open_warehouse().read("report_outcomes/2025-02"), "property_id", "outcome"
    ) == [("p1", "failed")]


def test_delta_sync_handles_new_batches_idle_days_and_crash_recovery(
    run, exports, open_warehouse, monkeypatch
):
    def make_batch(batch: int, day: int, *bookings: dict) -> list[dict]:
        return [
            page(batch, *bookings, batch=batch, fetched_at=f"2025-03-{day} 03:00:00")
        ]

    def make_boundary_booking(check_in: str, modified: str, status: str) -> dict:
        dates = {
            "startDate": check_in,
            "endDate": "2024-03-22",
            "dateModified": modified,
        }
        return make_raw_booking("edge", total=200, status=status, **dates)

    def spy_parse(responses):
        parsed_batches.extend(
            sorted(batch for [batch] in responses.select("batch").collect())
        )
        return original_parse(responses)

    def raise_disk_full(*_):
        raise OSError("disk full")

    parsed_batches = []
    original_parse = feed.parsed_table
    monkeypatch.setattr(feed, "parsed_table", spy_parse)
    first_batch = make_batch(
        1, 12, make_boundary_booking("2024-03-20", "2025-03-11", "confirmed")
    )
    second_batch = make_batch(
        2, 13, make_boundary_booking("2024-03-15", "2025-03-12", "cancelled")
    )
    seed = exports(
        rental_properties=[make_property()], pms_responses=first_batch + second_batch
    )
    assert run("sync", "--delta") == 0
    completed_runs = records(open_warehouse().read("sync_runs"))

    assert run("sync", "--delta", as_of="2025-03-17") == 0
    changed_bookings = [
        make_raw_booking("due", total=50, dateModified="2025-03-14"),
        make_raw_booking("old", dateModified="2025-03-12"),
    ]
    append_rows(seed.location, "pms_responses", make_batch(3, 25, *changed_bookings))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(kpi_tables, "update_kpi_tables", raise_disk_full)
        run("sync", "--delta", as_of="2025-03-25")
    assert values(open_warehouse().read("sync_runs"), "status") == [
        ("failed",),
        *[("success",)] * 3,
    ]

    for _ in range(2):
        assert run("sync", "--delta", as_of="2025-03-25") == 0
        warehouse, sync_runs = open_warehouse(), open_warehouse().read("sync_runs")
        stored = values(warehouse.read("reservations"), "external_id", "status")
        assert stored == [("due", "confirmed"), ("edge", "cancelled")]
        assert values(warehouse.read("monthly_kpis"), "room_revenue") == [(50,)]
        upserts_by_day = values(
            sync_runs.filter("status = 'success'").selectExpr(
                "day(started_at)", "records_upserted"
            )
        )
        assert (
            upserts_by_day == [(12, 1), (13, 1), (17, 0), (25, 1)]
            and sync_runs.count() == 4
        )
        assert (
            all(row in records(sync_runs) for row in completed_runs)
            and sync_runs.dtypes == seed.read("sync_runs").dtypes
        )
    assert parsed_batches == [1, 2, 3, 3]


def test_catch_up_with_overlapping_ranges_runs_each_day_once(
    run, exports, open_warehouse
):
    future_booking = make_raw_booking(
        "a year ahead", startDate="2026-03-11", endDate="2026-03-13", total=80
    )
    failed_response = make_response(4, "rooms", {"success": False}, batch=3)
    exports(
        rental_properties=[make_property()],
        pms_responses=[
            page(1, future_booking),
            page(3, future_booking, batch=3),
            failed_response,
        ],
    )
    assert run("catch-up", "--from", "2025-03-10", "--to", "2025-03-11") == 0
    assert run("catch-up", "--from", "2025-03-10", as_of="2025-03-12") == 1
    assert values(open_warehouse().read("sync_days")) == [
        (date(2025, 3, 10), 1, "success", 0, 0, 0, 0, 0),
        (date(2025, 3, 11), 0, "success", 0, 0, 0, 0, 0),
        (date(2025, 3, 12), 1, "failed", 1, 0, 1, 2, 80),
    ]
    assert open_warehouse().read("sync_runs").count() == 3


def test_streams_keep_pages_and_their_details_together(run, exports, open_warehouse):
    seed = exports(
        rental_properties=[make_property()],
        pms_responses=[page(1, make_raw_booking("a"))],
    )
    append_rows(
        seed.location, "pms_responses", [make_detail_response(2, "a", {"total": 500})]
    )
    for name in ("sync", "cancellations"):
        with pytest.raises(SystemExit):
            run("stream", name, "--max-files", "1")
    assert run("stream", "source-mix", "--max-files", "1") == run("stream", "sync") == 0
    assert values(open_warehouse().read("live_source_mix"), "revenue") == [(500,)]
    assert values(open_warehouse().read("reservations"), "net_amount") == [(500,)]


def test_query_filters_by_property_and_rejects_unsupported_options(
    run, exports, spark, tmp_path
):
    exports(
        reservations=[
            make_reservation("2025-03-14", "2025-03-15", 140),
            make_reservation("2025-03-14", "2025-03-15", property_id="p2"),
        ]
    )
    for invalid_args in (
        ("dow_profile", "--property", "p1"),
        ("mtd_summary", "--horizon", "14"),
    ):
        with pytest.raises(SystemExit):
            run("query", *invalid_args)
    assert run("query", "mtd_summary", "--property", "p1") == 0
    assert values(spark.read.parquet(str(tmp_path / "warehouse"))) == [(140, 1)]


def test_runs_query_by_name(run, exports, spark, tmp_path):
    exports(
        rental_properties=[make_property("p1"), make_property("p2")],
        reservations=[make_reservation("2025-03-14", "2025-03-15", 140)],
    )
    assert run("query", "property_cards", "--property", "p1") == 0
    assert values(
        spark.read.parquet(str(tmp_path / "warehouse")), "property_id", "revenue_mtd"
    ) == [("p1", 140)]


def test_lists_every_query_with_a_description(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == get_all_queries().keys()
        and "None" not in descriptions.values()
    )
