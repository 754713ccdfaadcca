"""Incremental sync over a stream of newly landed response files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylytics.plans.sync import apply_sync, plan_pending_sync
from staylytics.sources.warehouse import Warehouse
from staylytics.streaming.sinks import start_stream

_STREAM_NAME = "incremental_sync"


def incremental_sync(
    responses: DataFrame, warehouse: Warehouse, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Apply landed batches to the warehouse, with the same result as one `daily_sync` over all of them.

    Batches must land atomically and in ascending order. An updated reservation is retracted from its
    previous months in the KPI tables, and redelivered responses are skipped.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if sync_plan := plan_pending_sync(warehouse, batch_df, as_of):
            apply_sync(warehouse, sync_plan)

    return start_stream(responses, warehouse, _STREAM_NAME, process_batch, every)
