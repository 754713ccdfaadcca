"""Jobs that initialize and maintain the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame

from staylytics.operators import integrity, portal
from staylytics.plans.kpi_tables import LEDGER, refresh_kpi_tables
from staylytics.sources.exports import ExportSource, TableSource
from staylytics.sources.schemas import STORED_TABLES
from staylytics.sources.scratch import checkpoint
from staylytics.sources.warehouse import Warehouse

REJECTED_EXPENSE_ENTRIES = "quarantine/expense_entries"
REMOVAL_LOG = "removal_log"


def create_warehouse(warehouse: Warehouse, exports: ExportSource) -> None:
    """Load each stored table from its export, unless it is already published.

    Existing tables are never overwritten, so this is safe to run on a live warehouse.
    """
    missing_tables = [
        name for name in STORED_TABLES if not warehouse.is_published(name)
    ]
    warehouse.publish({name: exports.read_conformed(name) for name in missing_tables})


def check_constraints(tables: TableSource) -> DataFrame:
    """Return the constraint violations in the property tables and `portal_users`."""
    return integrity.constraint_violations(
        {
            name: tables.read(name)
            for name in (*integrity.PROPERTY_TABLES, "portal_users")
        }
    )


def append_expenses(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Append valid entries to `expenses`, quarantine the rest, and return a confirmation for each entry.

    Idempotent: entries appended by an earlier run are skipped.
    """
    accessible_properties = portal.get_accessible_properties(
        *map(warehouse.read, ("rental_properties", "owner_access", "portal_users"))
    )
    validated = checkpoint(
        portal.validate_expense_entries(entries, accessible_properties)
    )
    warehouse.publish(
        append={
            "expenses": warehouse.unseen(
                "expenses", portal.build_expense_rows(validated), ["id"]
            ),
            REJECTED_EXPENSE_ENTRIES: warehouse.unseen(
                REJECTED_EXPENSE_ENTRIES,
                validated.filter("outcome != 'appended'"),
                ["entry_id"],
            ),
        }
    )
    return portal.build_expense_confirmations(validated, warehouse.read("expenses"))


def offboard(
    warehouse: Warehouse,
    as_of: date,
    property_ids: DataFrame | None = None,
    unit_ids: DataFrame | None = None,
) -> None:
    """Cascade-delete properties and units, and record each deleted row in `removal_log`.

    Each id argument defaults to the inactive rows of its table. Published KPI tables are rebuilt
    in the same transaction.
    """
    tables = {name: warehouse.read(name) for name in integrity.PROPERTY_TABLES}
    marked_tables = integrity.cascade_delete(
        tables,
        (
            tables["rental_properties"].filter("NOT active")
            if property_ids is None
            else property_ids
        ),
        tables["rental_units"].filter("NOT active") if unit_ids is None else unit_ids,
    )
    with warehouse.transaction():
        warehouse.publish(
            replace=integrity.apply_cascade_deletes(marked_tables),
            append={REMOVAL_LOG: integrity.build_removal_log(marked_tables)},
        )
        if warehouse.has(LEDGER):
            refresh_kpi_tables(warehouse, as_of)
