"""Tests for warehouse creation, constraint checks, expense appends and offboarding."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylytics.plans import maintenance
from staylytics.plans.kpi_tables import refresh_kpi_tables
from staylytics.sources.schemas import STORED_TABLES
from tests.builders import (
    TODAY,
    make_expense,
    make_property,
    make_reservation,
    make_unit,
)
from tests.compare import values


def test_create_warehouse_rerun_preserves_existing_tables(exports, open_warehouse):
    seed = exports(
        rental_properties=[make_property("p1"), make_property("p2")],
        reservations=[make_reservation("2025-02-03", "2025-02-01")],
    )
    warehouse = open_warehouse()
    maintenance.create_warehouse(warehouse, seed)
    warehouse.publish(
        {"rental_properties": warehouse.read("rental_properties").filter("id = 'p2'")}
    )
    maintenance.create_warehouse(open_warehouse(), seed)
    assert all(map(open_warehouse().has, STORED_TABLES))
    assert values(open_warehouse().read("rental_properties"), "id") == [("p2",)]
    assert values(open_warehouse().read("reservations"), "nights") == [(-2,)]


def test_missing_required_column_aborts_entire_load(exports, open_warehouse):
    seed = exports()
    [part_file] = Path(seed.location).glob("expenses.parquet/*")
    pq.write_table(pa.table({"id": ["e1"], "category": ["other"]}), part_file)
    with pytest.raises(
        ValueError, match="expenses lacks required columns: month, amount"
    ):
        maintenance.create_warehouse(open_warehouse(), seed)
    assert not open_warehouse().has("reservations")


def test_check_constraints_reports_null_and_key_violations(exports):
    blocked_night = {"unit_id": "u1", "night": "2025-02-01", "is_available": False}
    tables = exports(
        rental_properties=[
            make_property("p1", name=None, owner_email=None),
            make_property("p2", external_id="x-p1"),
        ],
        rental_units=[make_unit("u1", property_id=None)],
        unit_availability=[blocked_night, blocked_night],
        monthly_reports=[{"id": f"m{i}", "month": "2025-02-01"} for i in range(2)],
    )
    assert values(maintenance.check_constraints(tables)) == [
        ("rental_properties", "p1", "external_id", "unique", "x-p1"),
        ("rental_properties", "p1", "name", "not_null", None),
        ("rental_properties", "p1", "owner_email", "not_null", None),
        ("rental_properties", "p2", "external_id", "unique", "x-p1"),
        (
            "unit_availability",
            "u1/2025-02-01",
            "unit_id/night",
            "primary_key",
            "u1/2025-02-01",
        ),
    ]


def test_append_expenses_is_idempotent(exports, open_warehouse):
    # These user accounts are synthetic.
    admin = "admin@portal.example"
    viewer = "viewer@portal.example"
    base_entry = {
        "property_id": "p1",
        "month": "2025-02-17",
        "category": "linen",
        "amount": 5,
        "note": "Towels",
    }
    seed = exports(
        rental_properties=[make_property()],
        portal_users=[{"id": email, "email": email} for email in (admin, viewer)],
        owner_access=[
            {"user_id": email, "property_id": "p1", "is_admin": email == admin}
            for email in (admin, viewer)
        ],
        expenses=[make_expense("2025-02-01", "linen", 1)],
        expense_entries=[
            base_entry
            | {
                "entry_id": entry_id,
                "user_email": email,
                "submitted_at": "2025-03-01 09:00:00",
            }
            for entry_id, email in enumerate((admin, admin, viewer))
        ],
    )
    for _ in range(2):
        warehouse = open_warehouse(seed)
        outcomes = maintenance.append_expenses(warehouse, seed.read("expense_entries"))
        assert values(outcomes, "outcome", "category_total") == [
            ("appended", 11),
            ("appended", 11),
            ("forbidden", None),
        ]
        assert (
            values(warehouse.read("expenses"), "created_by", "note", "month")[1:]
            == [(admin, "Towels", date(2025, 2, 1))] * 2
        )
        assert len(set(values(warehouse.read("expenses"), "id"))) == 3
        assert values(
            warehouse.read(maintenance.REJECTED_EXPENSE_ENTRIES), "entry_id", "outcome"
        ) == [(2, "forbidden")]


def test_offboarding_updates_kpis_and_is_idempotent(spark, exports, open_warehouse):
    seed = exports(
        rental_properties=[
            make_property("p1", active=None),
            make_property("closed", active=False),
        ],
        rental_units=[make_unit("u1"), make_unit("u2", "closed")],
        reservations=[
            make_reservation("2025-02-01", "2025-02-02", id="own", unit_id="u1"),
            make_reservation("2025-02-01", "2025-02-02", id="borrowed", unit_id="u2"),
            make_reservation(
                "2025-02-01",
                "2025-02-02",
                id="dangling",
                unit_id="ghost",
                property_id="ghost",
            ),
            make_reservation(
                "2025-02-01",
                "2025-02-02",
                id="gone",
                unit_id="u2",
                property_id="closed",
            ),
        ],
    )
    refresh_kpi_tables(open_warehouse(seed), TODAY)
    for _ in range(2):
        warehouse = open_warehouse(seed)
        maintenance.offboard(warehouse, TODAY)
        assert values(warehouse.read("reservations"), "id", "unit_id") == [
            ("borrowed", None),
            ("dangling", "ghost"),
            ("own", "u1"),
        ]
        assert values(warehouse.read("monthly_kpis"), "property_id") == [
            ("ghost",),
            ("p1",),
        ]
        assert warehouse.read(maintenance.REMOVAL_LOG).count() == 4

    ids_to_delete = spark.sql("VALUES 'u1', 'u1', 'ghost' t(id)")
    maintenance.offboard(
        warehouse, TODAY, property_ids=ids_to_delete, unit_ids=ids_to_delete
    )
    assert values(warehouse.read("reservations"), "id", "unit_id") == [
        ("borrowed", None),
        ("dangling", "ghost"),
        ("own", None),
    ]
