"""Monthly revenue by channel, updated incrementally from the response stream."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylytics.operators import history, kpis, normalize, upserts
from staylytics.operators.merge import get_first_and_last_versions
from staylytics.sources import feed
from staylytics.sources.scratch import checkpoint, materialize
from staylytics.sources.warehouse import Warehouse, repartition_by_period
from staylytics.streaming.sinks import StreamState, build_key_range_filter, start_stream

SOURCE_MIX = "live_source_mix"


def _build_priced_bookings(records: DataFrame, details: DataFrame) -> DataFrame:
    return normalize.parse_booking_fields(
        normalize.backfill_totals(records, feed.get_latest_details(details))
    )


def _read_prior_state(
    state: StreamState,
    state_name: str,
    like: DataFrame,
    booking_ids: DataFrame,
    in_key_range: Column,
) -> DataFrame:
    """Read the state that earlier micro-batches stored for `booking_ids`."""
    if not state.has(state_name):
        return like.limit(0)
    return checkpoint(
        state.read(state_name)
        .filter(in_key_range)
        .join(booking_ids, booking_ids.columns, "left_semi")
    )


def stream_source_mix(
    responses: DataFrame, warehouse: Warehouse, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Maintain `live_source_mix` so that it matches a batch sync of all responses received so far.

    Responses may arrive out of order. The stream state stores the first and last raw record of each booking
    and the detail responses, so a late-arriving detail can still backfill its booking's total. Each micro-batch
    recomputes only the affected bookings, retracting their old ledger entries and adding the new ones.
    It appends its records and details to the state and rewrites only the affected monthly partitions.
    The stored reservations are the stream's baseline and must not change after it starts.
    """
    if 0 < warehouse.version(SOURCE_MIX) < warehouse.version("reservations"):
        raise ValueError(
            "The reservations have changed under this stream; start it on a warehouse of its own"
        )
    state = StreamState(warehouse, SOURCE_MIX)
    stored, properties = warehouse.read("reservations"), warehouse.read(
        "rental_properties"
    )
    stored = stored.join(
        materialize(upserts.shadowed_reservations(stored)), "id", "left_anti"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed = feed.parsed_table(batch_df)
        pages = feed.read_reservation_pages(parsed).drop("page")
        details = feed.parse_detail_responses(parsed)
        accepted = upserts.accepted_records(
            _build_priced_bookings(pages, details), properties, as_of
        ).select(pages.columns)
        records = checkpoint(
            get_first_and_last_versions(accepted, "external_id", feed.ARRIVAL_ORDER)
        )

        booking_ids = materialize(
            records.select("external_id")
            .union(details.select("reservation_id"))
            .distinct()
        )
        in_key_range = build_key_range_filter(booking_ids, "external_id")
        prior_records = _read_prior_state(
            state, "records", records, booking_ids, in_key_range("external_id")
        )
        prior_details = _read_prior_state(
            state,
            "details",
            details,
            booking_ids.toDF("reservation_id"),
            in_key_range("reservation_id"),
        )
        stored_in_range = stored.filter(in_key_range("external_id")).select(
            *history.REVENUE_COLUMNS
        )
        baseline = materialize(history.of_bookings(stored_in_range, booking_ids))

        def compute_stays(
            booking_records: DataFrame, booking_details: DataFrame
        ) -> DataFrame:
            return checkpoint(
                history.current_stays(
                    history.as_versions(
                        baseline,
                        _build_priced_bookings(booking_records, booking_details),
                    )
                )
            )

        prior_stays = compute_stays(prior_records, prior_details)
        updated_stays = compute_stays(
            records.unionByName(prior_records), details.unionByName(prior_details)
        )
        affected_months = warehouse.periods_of(
            SOURCE_MIX, kpis.build_stay_ledger(prior_stays.union(updated_stays))
        )
        ledger = (
            state.read("ledger", affected_months)
            if state.has("ledger")
            else kpis.compact_ledger(kpis.build_stay_ledger(stored))
        )
        with warehouse.transaction():
            warehouse.publish(
                replace={
                    state.table("ledger"): repartition_by_period(
                        SOURCE_MIX,
                        kpis.apply_ledger_changes(ledger, prior_stays, updated_stays),
                    )
                },
                append={
                    state.table("records"): records,
                    state.table("details"): details,
                },
                periods={state.table("ledger"): affected_months},
            )
            source_mix = repartition_by_period(
                SOURCE_MIX,
                kpis.monthly_source_mix(state.read("ledger", affected_months)),
            )
            warehouse.publish(
                {SOURCE_MIX: source_mix}, periods={SOURCE_MIX: affected_months}
            )

    return start_stream(
        responses.filter("endpoint IN ('reservations', 'detail')"),
        warehouse,
        SOURCE_MIX,
        process_batch,
        every,
    )
