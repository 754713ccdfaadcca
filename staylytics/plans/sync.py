"""Sync job that merges landed responses into units and reservations, then updates the KPI tables and run log.

Everything except the initial run log write is published in one transaction, so an interrupted sync
changes only the log. Each applied response is marked as processed, so the landing folder may keep growing:
later syncs skip the response bodies of fully processed batches and leave their log rows unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.operators import history, normalize, runs, upserts
from staylytics.operators.joins import (
    join_skewed_to_summary,
    build_bloom_filter,
    split_by_bloom_filter,
)
from staylytics.operators.merge import upsert_rows
from staylytics.plans import kpi_tables
from staylytics.session import small_splits
from staylytics.sources import feed
from staylytics.sources.scratch import COMPACT_CODEC, checkpoint, materialize
from staylytics.sources.threads import run_concurrently
from staylytics.sources.warehouse import Warehouse

PROCESSED_RESPONSES = "state/sync/receipts"
_RECEIVED_BOOKINGS = "state/sync/sent_bookings"
HISTORY = "reservation_history"
_HISTORY_PROCESSED_RESPONSES = f"state/{HISTORY}/receipts"

FAILED_PAGES = "quarantine/failed_pages"
REJECTED_ROOMS = "quarantine/rooms"
REJECTED_RESERVATIONS = "quarantine/reservations"
SHADOWED_RESERVATIONS = "quarantine/stored_reservations"
_QUARANTINE_KEYS = {
    SHADOWED_RESERVATIONS: ("id",),
    FAILED_PAGES: ("response_id",),
    REJECTED_ROOMS: ("response_id", "position"),
    REJECTED_RESERVATIONS: ("response_id", "position"),
}

# How far a delta sync looks back from the last successful run, or from `as_of` if there is none.
DELTA_OVERLAP = timedelta(hours=1)
INITIAL_DELTA_LOOKBACK = timedelta(days=7)


class SyncPlan:
    """The changes that a set of responses would make to the current stored tables.

    Each result is computed lazily, and materialized if several downstream steps read it.
    `reopened` lists the previously applied batches that have since received a late-arriving response.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        as_of: date,
        modified_from: datetime | None = None,
        reopened: Sequence[int] = (),
    ):
        self.as_of = as_of
        self.modified_from = modified_from
        self._warehouse = warehouse
        self._responses = responses
        self._reopened = list(reopened)

    @cached_property
    def properties(self) -> DataFrame:
        return self._warehouse.read("rental_properties")

    @cached_property
    def stored_units(self) -> DataFrame:
        return self._warehouse.read("rental_units")

    @cached_property
    def shadowed(self) -> DataFrame | None:
        """The ids of stored reservations that duplicate another's PMS id, or None once a sync has quarantined them."""
        if self._warehouse.is_published(SHADOWED_RESERVATIONS):
            return None
        return materialize(
            upserts.shadowed_reservations(self._warehouse.read("reservations"))
        )

    @cached_property
    def has_shadowed(self) -> bool:
        return self.shadowed is not None and not self.shadowed.isEmpty()

    def without_shadowed(self, reservations: DataFrame) -> DataFrame:
        if not self.has_shadowed:
            return reservations
        candidates, unmatched = split_by_bloom_filter(
            reservations, build_bloom_filter(self.shadowed, "id"), "id"
        )
        return unmatched.unionByName(candidates.join(self.shadowed, "id", "left_anti"))

    @cached_property
    def stored_reservations(self) -> DataFrame:
        return self.without_shadowed(self._warehouse.read("reservations"))

    @cached_property
    def parsed(self) -> DataFrame:
        return feed.parsed_table(self._responses)

    @cached_property
    def rooms(self) -> DataFrame:
        return normalize.normalize_rooms(feed.read_room_pages(self.parsed))

    @cached_property
    def records(self) -> DataFrame:
        return materialize(
            normalize.build_booking_records(self.parsed), compression=COMPACT_CODEC
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The records to apply, excluding bookings in reopened batches that a later batch has superseded."""
        accepted = upserts.accepted_records(
            self.records, self.properties, self.as_of, self.modified_from
        )
        if not self._reopened:
            return accepted
        received_bookings = self._warehouse.read(_RECEIVED_BOOKINGS).filter(
            F.col("batch") > min(self._reopened)
        )
        latest_batches = received_bookings.groupBy("external_id").agg(
            F.max("batch").alias("latest_batch")
        )
        is_superseded = F.col("batch").isin(self._reopened) & F.expr(
            "(latest_batch > batch) IS TRUE"
        )
        return (
            join_skewed_to_summary(accepted, latest_batches, ["external_id"], "left")
            .filter(~is_superseded)
            .drop("latest_batch")
        )

    @cached_property
    def _sieve(self) -> DataFrame:
        return materialize(build_bloom_filter(self.accepted, "external_id"))

    def sifted(self, reservations: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split reservations by Bloom filter into possible matches for accepted records and rows that need no join."""
        return split_by_bloom_filter(reservations, self._sieve, "external_id")

    @cached_property
    def unit_changes(self) -> DataFrame:
        """The unit changes to apply. Reopened batches are insert-only, so they cannot restore stale room names."""
        rooms = self.rooms
        if self._reopened:
            stored_room_ids = self.stored_units.selectExpr(
                "external_room_id AS stored_room"
            )
            is_stale = F.col("batch").isin(self._reopened) & F.expr(
                "external_room_id = stored_room"
            )
            rooms = rooms.join(stored_room_ids, is_stale, "left_anti")
        return checkpoint(
            upserts.unit_changes(self.stored_units, rooms, self.properties)
        )

    @cached_property
    def known_rooms(self) -> DataFrame:
        return materialize(upserts.known_rooms(self.stored_units, self.unit_changes))

    @cached_property
    def reservation_changes(self) -> DataFrame:
        """The reservation changes, materialized so that Spark knows their size and can broadcast a small change set."""
        candidates, _ = self.sifted(self.stored_reservations)
        changes = upserts.reservation_changes(
            candidates, self.accepted, self.known_rooms, synced_at=datetime.now(UTC)
        )
        return materialize(changes, compression=COMPACT_CODEC)

    @cached_property
    def overwritten(self) -> DataFrame:
        """The pre-update versions of the stored reservations that the sync changes."""
        candidates, _ = self.sifted(
            self.stored_reservations.select("id", "unit_id", *history.REVENUE_COLUMNS)
        )
        return materialize(
            history.of_bookings(candidates, self.reservation_changes),
            compression=COMPACT_CODEC,
        )

    @cached_property
    def landed_runs(self) -> DataFrame:
        return checkpoint(
            runs.landed_runs(
                self._responses.filter(~F.col("batch").isin(self._reopened))
            )
        )

    @cached_property
    def closed_runs(self) -> DataFrame:
        return checkpoint(
            runs.build_sync_run_log(
                self.landed_runs,
                self.accepted,
                feed.failed_pages(self.parsed),
                self.properties,
            )
        )

    def work_out(self) -> None:
        """Precompute the results needed to apply the sync, running independent steps concurrently."""
        spark = self._warehouse.spark
        run_concurrently(spark, lambda: self.parsed, lambda: self.stored_reservations)
        run_concurrently(spark, lambda: self.records, lambda: self.unit_changes)
        run_concurrently(
            spark, lambda: self.reservation_changes, lambda: self.closed_runs
        )


def plan_pending_sync(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: date,
    modified_from: datetime | None = None,
) -> SyncPlan | None:
    """Return a sync plan for the batches with unprocessed responses, or None if there are none."""
    processed_responses = (
        warehouse.read(PROCESSED_RESPONSES)
        if warehouse.has(PROCESSED_RESPONSES)
        else responses.limit(0)
    )
    applied_batches = processed_responses.select(
        "batch", F.lit(True).alias("is_reopened")
    ).distinct()
    pending_batches = (
        warehouse.unseen(PROCESSED_RESPONSES, responses, ["response_id"])
        .select("batch")
        .distinct()
    )
    # Collects only one row per pending daily run. Filtering on literal batch numbers lets the scan skip older files.
    is_reopened_by_batch = dict(
        pending_batches.join(applied_batches, "batch", "left").collect()
    )
    if not is_reopened_by_batch:
        return None
    reopened = [
        batch for batch, is_reopened in is_reopened_by_batch.items() if is_reopened
    ]
    return SyncPlan(
        warehouse,
        responses.filter(F.col("batch").isin(list(is_reopened_by_batch))),
        as_of,
        modified_from,
        reopened,
    )


def get_new_quarantine_rows(
    warehouse: Warehouse, rejects: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the rejected rows to append to each quarantine table, excluding those it already contains."""
    return {
        name: warehouse.unseen(name, df, _QUARANTINE_KEYS[name])
        for name, df in rejects.items()
    }


def merge_units(warehouse: Warehouse, sync: SyncPlan) -> None:
    """Publish the merged units, and quarantine the rooms that have no id."""
    merged = upserts.upsert_units(sync.stored_units, sync.unit_changes)
    rejects = {
        REJECTED_ROOMS: sync.rooms.filter("rejected").withColumn(
            "reason", F.lit("missing_id")
        )
    }
    warehouse.publish(
        replace={"rental_units": merged},
        append=get_new_quarantine_rows(warehouse, rejects),
    )


def merge_reservations(warehouse: Warehouse, sync: SyncPlan) -> None:
    """Publish the merged reservations, and quarantine failed responses and invalid records."""
    rejects = {
        FAILED_PAGES: feed.failed_pages(sync.parsed),
        REJECTED_RESERVATIONS: normalize.get_rejected_reservations(sync.records),
    }
    changes = sync.reservation_changes
    stored = sync.stored_reservations
    duplicate_dfs = []
    if sync.shadowed is not None:
        duplicate_dfs = [
            warehouse.read("reservations").join(sync.shadowed, "id", "left_semi")
        ]
        rejects[SHADOWED_RESERVATIONS] = duplicate_dfs[0].withColumn(
            "reason", F.lit("repeated_external_id")
        )
    months = None
    if warehouse.is_published("reservations"):
        affected_check_ins = (
            df.select("check_in") for df in (changes, sync.overwritten, *duplicate_dfs)
        )
        months = warehouse.periods_of(
            "reservations", reduce(DataFrame.union, affected_check_ins)
        )
        stored = sync.without_shadowed(warehouse.read("reservations", months))
    candidates, unchanged = sync.sifted(stored)
    with small_splits(warehouse.spark):
        warehouse.publish(
            replace={
                "reservations": unchanged.unionByName(
                    upserts.upsert_reservations(candidates, changes)
                )
            },
            append=get_new_quarantine_rows(warehouse, rejects),
            periods={"reservations": months},
        )


def record_history(warehouse: Warehouse, sync: SyncPlan) -> None:
    """Add the sync's booking versions to `reservation_history`. Each response is applied only once across runs."""
    accepted = warehouse.unseen(
        _HISTORY_PROCESSED_RESPONSES, sync.accepted, ["response_id"]
    )
    versions = history.booking_versions(sync.stored_reservations, accepted)
    if warehouse.has(HISTORY):
        stored_history = warehouse.read(HISTORY)
        history_updates = history.reservation_history(
            checkpoint(history.after_history(stored_history, versions))
        )
        history_rows = upsert_rows(stored_history, history_updates, ["external_id"])
    else:
        history_rows = history.reservation_history(checkpoint(versions))
    warehouse.publish(
        replace={HISTORY: history_rows},
        append={
            _HISTORY_PROCESSED_RESPONSES: accepted.select("response_id").distinct()
        },
    )


def _mark_responses_processed(warehouse: Warehouse, sync: SyncPlan) -> None:
    processed_responses = sync.parsed.select(
        "response_id", "batch", F.lit(sync.as_of).alias("applied_on")
    )
    warehouse.publish(
        append={
            PROCESSED_RESPONSES: processed_responses,
            _RECEIVED_BOOKINGS: sync.accepted.select("external_id", "batch"),
        }
    )


def _write_run_log(warehouse: Warehouse, run_updates: DataFrame) -> None:
    warehouse.publish(
        {"sync_runs": runs.upsert_runs(warehouse.read("sync_runs"), run_updates)}
    )


@contextmanager
def logged(warehouse: Warehouse, sync: SyncPlan) -> Iterator[None]:
    """Log the sync's runs as running, then commit their final status in the same transaction as the block's writes."""
    _write_run_log(warehouse, runs.mark_runs_running(sync.landed_runs))
    try:
        with warehouse.transaction():
            yield
            _write_run_log(warehouse, sync.closed_runs)
    except Exception as error:
        _write_run_log(
            warehouse,
            runs.mark_runs_aborted(
                sync.landed_runs, f"{type(error).__name__}: {error}"
            ),
        )
        raise


def apply_sync(
    warehouse: Warehouse, sync: SyncPlan, keep_history: bool = False
) -> None:
    """Merge units and reservations, mark the responses as processed, update the KPI tables and log the runs."""
    with logged(warehouse, sync):
        had_current_ledger = kpi_tables.has_current_ledger(warehouse)
        sync.work_out()
        write_steps = (merge_units, merge_reservations, _mark_responses_processed)
        run_concurrently(
            warehouse.spark, *(partial(step, warehouse, sync) for step in write_steps)
        )
        if had_current_ledger and not sync.has_shadowed:
            updated_reservations = upserts.upsert_reservations(
                sync.overwritten, sync.reservation_changes
            )
            kpi_tables.update_kpi_tables(
                warehouse,
                sync.as_of,
                sync.overwritten,
                materialize(updated_reservations),
            )
        else:
            kpi_tables.refresh_kpi_tables(warehouse, sync.as_of)
        if keep_history:
            record_history(warehouse, sync)


def _apply_noop_sync(warehouse: Warehouse, empty_plan: SyncPlan) -> None:
    """Advance the KPI calendar to `as_of`, and log a no-op run unless responses were already applied that day."""
    with warehouse.transaction():
        if warehouse.has(PROCESSED_RESPONSES) and kpi_tables.has_current_ledger(
            warehouse
        ):
            kpi_tables.publish_monthly_tables(warehouse, empty_plan.as_of)
        else:
            apply_sync(warehouse, empty_plan)
        if (
            warehouse.read(PROCESSED_RESPONSES)
            .filter(F.col("applied_on") == empty_plan.as_of)
            .isEmpty()
        ):
            _write_run_log(
                warehouse,
                checkpoint(runs.build_noop_run(warehouse.spark, empty_plan.as_of)),
            )


def daily_sync(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: date,
    modified_from: datetime | None = None,
    keep_history: bool = False,
) -> SyncPlan:
    """Apply all pending batches. Failed pages and invalid records are quarantined without stopping the sync."""
    if sync := plan_pending_sync(warehouse, responses, as_of, modified_from):
        apply_sync(warehouse, sync, keep_history)
    else:
        sync = SyncPlan(warehouse, responses.limit(0), as_of, modified_from)
        _apply_noop_sync(warehouse, sync)
    return sync


def get_delta_watermark(run_log: DataFrame, as_of: date) -> datetime:
    """Return the earliest modification time that a delta sync includes.

    Failed and no-op runs do not advance the watermark, since the changes from those days are still pending.
    """
    last_sync = runs.get_last_successful_sync(runs.exclude_noop_runs(run_log))
    last_success_micros = last_sync.select(F.unix_micros("last_success_at")).first()[0]
    if last_success_micros is None:
        return datetime.combine(as_of, time(), UTC) - INITIAL_DELTA_LOOKBACK
    return (
        datetime.fromtimestamp(0, UTC)
        + timedelta(microseconds=last_success_micros)
        - DELTA_OVERLAP
    )


def delta_sync(
    warehouse: Warehouse, responses: DataFrame, as_of: date, keep_history: bool = False
) -> SyncPlan:
    """Run `daily_sync` for only the bookings modified since the last successful run."""
    # Exclude pending batches so that a batch reopened by a late response does not advance its own watermark.
    pending_batches = (
        warehouse.unseen(PROCESSED_RESPONSES, responses, ["response_id"])
        .select("batch")
        .distinct()
    )
    other_runs = warehouse.read("sync_runs").join(
        pending_batches.select(runs.run_id().alias("id")), "id", "left_anti"
    )
    return daily_sync(
        warehouse,
        responses,
        as_of,
        get_delta_watermark(other_runs, as_of),
        keep_history,
    )
