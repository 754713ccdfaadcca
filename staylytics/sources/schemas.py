"""Schemas for all input tables, including constraints that Parquet cannot enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from staylytics.functions.money import MONEY_TYPE

# Allowed values for an expense's category.
EXPENSE_CATEGORIES = ("cleaning", "linen", "maintenance", "utilities", "other")


@dataclass(frozen=True)
class TableSchema:
    """Columns and constraints of a table.

    `key` is the primary key and `unique` lists other unique keys. `key` and `not_null` columns are required.
    `references` maps a foreign key to the table whose `id` it references, and `allowed` maps a column to its
    permitted values. `defaults` apply only to columns that are missing from the input.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


TABLES = {
    "rental_properties": TableSchema(
        columns={
            "id": "string",
            "external_id": "string",
            "name": "string",
            "location": "string",
            "owner_name": "string",
            "owner_email": "string",
            "currency": "string",
            "mgmt_fee_pct": "decimal(5,2)",
            "active": "boolean",
            "created_at": "timestamp",
            "total_units": "int",
            "cleaning_fee_per_turnover": MONEY_TYPE,
            "linen_fee_per_turnover": MONEY_TYPE,
        },
        not_null=("external_id", "name", "owner_email"),
        unique=(("external_id",),),
        defaults={"currency": "GBP", "mgmt_fee_pct": 20, "active": True},
    ),
    "rental_units": TableSchema(
        columns={
            "id": "string",
            "property_id": "string",
            "external_room_id": "string",
            "name": "string",
            "max_occupancy": "int",
            "active": "boolean",
        },
        not_null=("external_room_id", "name"),
        unique=(("external_room_id",),),
        references={"property_id": "rental_properties"},
        defaults={"active": True},
    ),
    "reservations": TableSchema(
        columns={
            "id": "string",
            "external_id": "string",
            "property_id": "string",
            "unit_id": "string",
            "source": "string",
            "status": "string",
            "check_in": "date",
            "check_out": "date",
            "guest_name": "string",
            "gross_amount": MONEY_TYPE,
            "net_amount": MONEY_TYPE,
            "ota_commission": MONEY_TYPE,
            "cleaning_fee_charged": MONEY_TYPE,
            "currency": "string",
            "booked_at": "timestamp",
            "modified_at": "timestamp",
            "raw_payload": "string",
            "synced_at": "timestamp",
        },
        not_null=("external_id", "check_in", "check_out"),
        unique=(("external_id",),),
        references={"property_id": "rental_properties", "unit_id": "rental_units"},
        defaults={"ota_commission": 0, "cleaning_fee_charged": 0},
    ),
    "expenses": TableSchema(
        columns={
            "id": "string",
            "property_id": "string",
            "month": "date",
            "category": "string",
            "amount": MONEY_TYPE,
            "note": "string",
            "created_by": "string",
            "created_at": "timestamp",
        },
        not_null=("month", "category", "amount"),
        references={"property_id": "rental_properties"},
        allowed={"category": EXPENSE_CATEGORIES},
    ),
    "unit_availability": TableSchema(
        columns={"unit_id": "string", "night": "date", "is_available": "boolean"},
        key=("unit_id", "night"),
        not_null=("is_available",),
        references={"unit_id": "rental_units"},
    ),
    "monthly_reports": TableSchema(
        columns={
            "id": "string",
            "property_id": "string",
            "month": "date",
            "pdf_url": "string",
            "ai_commentary": "string",
            "kpis_snapshot": "string",
            "emailed_at": "timestamp",
            "emailed_to": "string",
        },
        not_null=("month",),
        unique=(("property_id", "month"),),
        references={"property_id": "rental_properties"},
    ),
    "sync_runs": TableSchema(
        columns={
            "id": "string",
            "started_at": "timestamp",
            "finished_at": "timestamp",
            "status": "string",
            "records_upserted": "int",
            "error_message": "string",
        },
        defaults={"status": "running", "records_upserted": 0},
    ),
    "owner_access": TableSchema(
        columns={
            "user_id": "string",
            "property_id": "string",
            "is_admin": "boolean",
            "created_at": "timestamp",
        },
        key=("user_id",),
        references={"property_id": "rental_properties", "user_id": "portal_users"},
        defaults={"is_admin": False},
    ),
    "portal_users": TableSchema(columns={"id": "string", "email": "string"}),
    "pms_responses": TableSchema(
        columns={
            "response_id": "bigint",
            "batch": "int",
            "endpoint": "string",
            "property_id": "string",
            "page": "int",
            "reservation_id": "string",
            "fetched_at": "timestamp",
            "response": "string",
        },
        key=("response_id",),
        not_null=("batch", "endpoint", "fetched_at"),
    ),
    "expense_entries": TableSchema(
        columns={
            "entry_id": "bigint",
            "property_id": "string",
            "month": "date",
            "category": "string",
            "amount": MONEY_TYPE,
            "note": "string",
            "user_email": "string",
            "submitted_at": "timestamp",
        },
        key=("entry_id",),
        not_null=("submitted_at",),
    ),
    "commentary_replies": TableSchema(
        columns={
            "reply_id": "bigint",
            "property_id": "string",
            "month": "date",
            "reply_text": "string",
            "error_message": "string",
            "received_at": "timestamp",
        },
        key=("reply_id",),
        not_null=("property_id", "month", "received_at"),
    ),
}

# Tables managed by the warehouse. The others are landed by external systems.
STORED_TABLES = (
    "rental_properties",
    "rental_units",
    "reservations",
    "expenses",
    "unit_availability",
    "monthly_reports",
    "sync_runs",
    "owner_access",
)
