"""Emit an event for each live booking that is cancelled in the feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylytics.operators import history
from staylytics.operators.merge import get_first_and_last_versions
from staylytics.operators.upserts import shadowed_reservations
from staylytics.plans.sync import SyncPlan
from staylytics.sources.feed import ARRIVAL_ORDER
from staylytics.sources.scratch import checkpoint, materialize
from staylytics.sources.warehouse import Warehouse
from staylytics.streaming.sinks import StreamState, build_key_range_filter, start_stream

CANCELLATIONS = "cancellation_events"


def stream_cancellations(
    responses: DataFrame, warehouse: Warehouse, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Append each cancellation to `cancellation_events` exactly once, with the lost nights and revenue.

    Feed batches must arrive complete and in ascending order. The stream state stores the first and
    last version of each booking per micro-batch, and all writes are append-only.
    The stored reservations must predate the responses, so do not run a sync on the same warehouse.
    """
    state = StreamState(warehouse, CANCELLATIONS)
    stored = warehouse.read("reservations")
    stored = stored.join(materialize(shadowed_reservations(stored)), "id", "left_anti")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sync_plan = SyncPlan(warehouse, state.unapplied(batch_df), as_of)
        new_versions = sync_plan.accepted.select(*history.VERSION_COLUMNS)
        in_key_range = build_key_range_filter(new_versions, "external_id")(
            "external_id"
        )
        prior_versions = history.of_bookings(
            state.read_or_empty("versions", like=new_versions).filter(in_key_range),
            new_versions,
        )
        versions = checkpoint(
            history.booking_versions(
                stored.filter(in_key_range), new_versions.unionByName(prior_versions)
            )
        )
        events = history.cancellations(versions).join(
            sync_plan.parsed, "response_id", "left_semi"
        )
        state_updates = {
            state.table("versions"): get_first_and_last_versions(
                new_versions, "external_id", ARRIVAL_ORDER
            )
        }
        warehouse.publish(
            append={CANCELLATIONS: events}
            | state_updates
            | state.receipts(sync_plan.parsed)
        )

    return start_stream(
        responses.filter("endpoint IN ('reservations', 'detail')"),
        warehouse,
        CANCELLATIONS,
        process_batch,
        every,
    )
