"""Builders for small test input tables. All names, addresses and bookings are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylytics.sources.schemas import TABLES

TODAY = date(2025, 3, 14)

_TYPES = {
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp": (pa.timestamp("us", "UTC"), lambda value: utc_timestamp(str(value))),
    "decimal(12,2)": (pa.decimal128(12, 2), lambda value: Decimal(str(value))),
    "decimal(5,2)": (pa.decimal128(5, 2), lambda value: Decimal(str(value))),
}
_id_counter = itertools.count(1)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = TABLES[table].columns
    assert all(row.keys() <= schema.keys() for row in rows)
    columns = {}
    for name, data_type in schema.items():
        arrow_type, convert = _TYPES[data_type]
        columns[name] = pa.array(
            [None if row.get(name) is None else convert(row[name]) for row in rows],
            arrow_type,
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def append_rows(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    write_rows(
        Path(data_dir) / f"{table}.parquet" / f"part-{next(_id_counter):06}.parquet",
        table,
        rows,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table in TABLES:
        append_rows(data_dir, table, tables.pop(table, []))
    assert not tables
    return str(data_dir)


def make_property(property_id: str = "p1", **columns) -> dict:
    return {
        "id": property_id,
        "external_id": f"x-{property_id}",
        "name": f"House {property_id}",
        "owner_email": f"{property_id}@owners.example",
        "currency": "GBP",
        "mgmt_fee_pct": 20,
        "active": True,
    } | columns


def make_unit(unit_id: str, property_id: str | None = "p1", **columns) -> dict:
    return {
        "id": unit_id,
        "property_id": property_id,
        "external_room_id": f"room-{unit_id}",
        "name": unit_id,
        "active": True,
    } | columns


def make_reservation(check_in, check_out, net_amount=100, **columns) -> dict:
    reservation_id = columns.get("id", f"r{next(_id_counter):06}")
    return {
        "id": reservation_id,
        "external_id": f"x-{reservation_id}",
        "property_id": "p1",
        "status": "confirmed",
        "check_in": check_in,
        "check_out": check_out,
        "net_amount": net_amount,
    } | columns


def make_expense(month, category: str, amount, property_id: str | None = "p1") -> dict:
    return {
        "id": f"e{next(_id_counter)}",
        "property_id": property_id,
        "month": month,
        "category": category,
        "amount": amount,
    }


def make_response(
    response_id: int,
    endpoint: str,
    body,
    batch: int = 1,
    property_id: str | None = "p1",
    **columns,
) -> dict:
    """Build a landed response row. `body` is serialized to JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "batch": batch,
        "endpoint": endpoint,
        "property_id": property_id,
        "fetched_at": f"2025-03-{9 + batch:02} 03:00:00",
        "response": body if body is None or isinstance(body, str) else json.dumps(body),
    } | columns


def page(response_id: int, *records, endpoint: str = "reservations", **columns) -> dict:
    return make_response(
        response_id, endpoint, {"success": True, "data": records}, page=1, **columns
    )


def make_detail_response(
    response_id: int, reservation_id: str, data, **columns
) -> dict:
    return make_response(
        response_id, "detail", {"data": data}, reservation_id=reservation_id, **columns
    )


def make_raw_booking(external_id, **fields) -> dict:
    """A raw record for a confirmed two-night stay in February 2025."""
    return {
        "reservationID": external_id,
        "status": "confirmed",
        "startDate": "2025-02-10",
        "endDate": "2025-02-12",
    } | fields
