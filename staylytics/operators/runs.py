"""Sync run logging. Each feed batch maps to one run, whose id is derived from the batch number."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.dates import utc_date
from staylytics.functions.text import stable_id
from staylytics.operators.merge import upsert_rows
from staylytics.operators.ordering import get_top_n_rows
from staylytics.operators.scope import filter_by_active_properties

MAX_ERROR_LENGTH = 500


def run_id() -> Column:
    return stable_id("sync_run", F.col("batch").cast("string"))


def landed_runs(responses: DataFrame) -> DataFrame:
    """Return one run per batch, spanning its earliest to latest `fetched_at`."""
    batch_times = responses.groupBy("batch").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"),
    )
    return batch_times.withColumn("id", run_id())


def mark_runs_running(runs: DataFrame) -> DataFrame:
    """Build log rows with status `running` for runs that have started."""
    return runs.selectExpr(
        "id",
        "batch",
        "started_at",
        "timestamp(NULL) AS finished_at",
        "'running' AS status",
        "0L AS records_upserted",
        "string(NULL) AS error_message",
    )


def _finalize_runs(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "id",
        "batch",
        "started_at",
        "finished_at",
        "if(error IS NULL, 'success', 'failed') AS status",
        "bigint(zeroifnull(records)) AS records_upserted",
        f"left(error, {MAX_ERROR_LENGTH}) AS error_message",
    )


def mark_runs_aborted(runs: DataFrame, error: str) -> DataFrame:
    """Build log rows for runs that wrote no records because the job itself failed."""
    return _finalize_runs(
        runs.withColumns({"records": F.lit(0), "error": F.lit(error)})
    )


def _noop_run_id() -> Column:
    return stable_id("idle_sync_run", utc_date("started_at").cast("string"))


def build_noop_run(spark: SparkSession, run_date: date) -> DataFrame:
    """Build the log row for a date on which the sync had no data to apply."""
    midnight = F.lit(datetime.combine(run_date, time(), UTC))
    run_cols = {"started_at": midnight, "finished_at": midnight, "records": F.lit(0)}
    null_cols = {"batch": F.expr("int(NULL)"), "error": F.expr("string(NULL)")}
    return _finalize_runs(
        spark.range(0, 1, numPartitions=1)
        .withColumns(run_cols | null_cols)
        .withColumn("id", _noop_run_id())
    )


def exclude_noop_runs(run_log: DataFrame) -> DataFrame:
    return run_log.filter(~F.col("id").eqNullSafe(_noop_run_id()))


def build_sync_run_log(
    runs: DataFrame, accepted: DataFrame, failures: DataFrame, properties: DataFrame
) -> DataFrame:
    """Finalize each run with its accepted record count (including duplicates) and its first error.

    A run fails only if a `rooms` or `reservations` page failed for an active property.
    """
    counts = accepted.groupBy("batch").agg(F.count("*").alias("records"))
    errors = (
        filter_by_active_properties(
            failures.filter("endpoint IN ('rooms', 'reservations')"), properties
        )
        .groupBy("batch")
        .agg(
            F.expr(
                "min_by(coalesce(nullif(message, ''), reason), response_id) AS error"
            )
        )
    )
    return _finalize_runs(
        runs.join(counts, "batch", "left").join(errors, "batch", "left")
    )


def upsert_runs(run_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Cast runs to the log's schema and upsert them by id."""
    return upsert_rows(
        run_log,
        runs.select(
            *(F.col(name).cast(data_type) for name, data_type in run_log.dtypes)
        ),
        ["id"],
    )


def get_last_successful_sync(run_log: DataFrame) -> DataFrame:
    """Return one row with the finish time of the latest successful run (null if there is none)."""
    return run_log.filter("status = 'success'").agg(
        F.max("finished_at").alias("last_success_at")
    )


def get_recent_sync_runs(run_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest runs of any status. Null start times sort first so they are not overlooked."""
    return get_top_n_rows(
        run_log, [F.desc_nulls_first("started_at"), "id"], limit
    ).withColumnRenamed("id", "run_id")


def count_reservations(reservations: DataFrame) -> DataFrame:
    return reservations.agg(F.count("*").alias("reservation_count"))


def get_sync_status(run_log: DataFrame, reservations: DataFrame) -> DataFrame:
    """The recent runs, each beside the last success and the number of stored reservations."""
    return get_recent_sync_runs(run_log).withColumns(
        {
            "last_success_at": get_last_successful_sync(run_log).scalar(),
            "reservation_count": count_reservations(reservations).scalar(),
        }
    )
