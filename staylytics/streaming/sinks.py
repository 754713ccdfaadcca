"""Streaming sinks and state tables backed by a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylytics.operators.merge import upsert_rows
from staylytics.sources.scratch import materialize
from staylytics.sources.warehouse import Periods, Warehouse, repartition_by_period


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID, checkpointing in the warehouse.

    The query stops after processing all available data unless `trigger_interval` is set, e.g. to '5 minutes'.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def upsert_aggregates(
    warehouse: Warehouse, name: str, key_columns: Sequence[str], updates: DataFrame
) -> None:
    """Upsert `updates` into table `name`, rewriting only the affected partitions."""
    if not warehouse.is_published(name):
        warehouse.publish({name: repartition_by_period(name, updates)})
        return
    # The merge reads the updates repeatedly, so materialize them to evaluate the stateful micro-batch only once.
    updates = materialize(updates, warehouse.spark)
    periods = warehouse.periods_of(name, updates)
    merged = upsert_rows(warehouse.read(name, periods), updates, key_columns)
    warehouse.publish(
        {name: repartition_by_period(name, merged)}, periods={name: periods}
    )


def start_aggregate(
    aggregates: DataFrame,
    warehouse: Warehouse,
    name: str,
    key_columns: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the results of a streaming aggregation into table `name`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_aggregates(warehouse, name, key_columns, batch_df)

    return start_stream(
        aggregates, warehouse, name, process_batch, trigger_interval, "update"
    )


def build_key_range_filter(df: DataFrame, key_column: str) -> Callable[[str], Column]:
    """Return a function that tests whether a column lies between a micro-batch's minimum and maximum key.

    The PMS assigns call and booking IDs in ascending order, so Parquet statistics let the scan skip most older files.
    """
    min_key, max_key = df.agg(F.min(key_column), F.max(key_column)).first()
    return lambda column: F.col(column).between(min_key, max_key)


class StreamState:
    """Warehouse tables that persist a stream's state across micro-batches."""

    def __init__(self, warehouse: Warehouse, stream_name: str):
        self._warehouse = warehouse
        self._stream = stream_name

    def table(self, state_name: str) -> str:
        return f"state/{self._stream}/{state_name}"

    def has(self, state_name: str) -> bool:
        return self._warehouse.is_published(self.table(state_name))

    def read(self, state_name: str, periods: Periods = None) -> DataFrame:
        return self._warehouse.read(self.table(state_name), periods)

    def read_or_empty(
        self, state_name: str, like: DataFrame, periods: Periods = None
    ) -> DataFrame:
        """Read a state table, or return an empty DataFrame with the schema of `like` if it does not exist yet."""
        return self.read(state_name, periods) if self.has(state_name) else like.limit(0)

    def unapplied(self, responses: DataFrame) -> DataFrame:
        """Return the responses not yet marked as processed in the `receipts` table."""
        if not self.has("receipts"):
            return responses
        processed_ids = self.read("receipts").filter(
            build_key_range_filter(responses, "response_id")("response_id")
        )
        return responses.join(processed_ids, "response_id", "left_anti")

    def receipts(self, parsed: DataFrame) -> dict[str, DataFrame]:
        """Return the response IDs to append in the same transaction as their output, for exactly-once processing."""
        return {self.table("receipts"): parsed.select("response_id")}
