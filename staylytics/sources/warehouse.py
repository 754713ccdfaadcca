"""Versioned table storage for job output.

Plain Parquet cannot be updated in place, and overwriting a directory deletes it before the new data
is complete. Each write therefore goes to a new directory, and a small manifest tracks which ones are
current. A job that fails partway commits nothing, and readers still see the previous table versions.

    <location>/<table>/<write id>/[period=<first day>/]part-*.parquet
    <location>/_manifests/<version>.json

This module never deletes data. Only one job may write to a warehouse at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylytics.functions.dates import month_of, month_start, utc_date
from staylytics.session import MAX_PARTITION_BYTES
from staylytics.sources.exports import TableSource
from staylytics.sources.folders import Folder
from staylytics.sources.scratch import COMPACT_CODEC
from staylytics.sources.threads import run_concurrently


class PartitionSpec(NamedTuple):
    """Table partitioning, either by the month of a date `column` or by the UTC day of a timestamp.

    Rows within a file are sorted by the `together` columns so that repeated values compress well.
    """

    column: str
    by_day: bool = False
    together: tuple[str, ...] = ()

    def period(self) -> Column:
        period_start = utc_date(self.column) if self.by_day else month_of(self.column)
        return F.coalesce(period_start.cast("string"), F.lit("undated"))


# Tables with unbounded growth are partitioned so that jobs read and rewrite only the periods they need.
PARTITION_SPECS = {
    "reservations": PartitionSpec("check_in", together=("property_id",)),
    "unit_nights": PartitionSpec("night", together=("property_id", "reservation_id")),
    "monthly_reports": PartitionSpec("month"),
    "owner_reports": PartitionSpec("month"),
    "booking_pickup": PartitionSpec("period_start"),
    "live_source_mix": PartitionSpec("month"),
    "state/live_source_mix/ledger": PartitionSpec("month"),
    "feed_health": PartitionSpec("hour_start", by_day=True),
    "state/feed_health/calls": PartitionSpec("hour_start", by_day=True),
}
# Tiered compaction: every 8th append merges the previous 7, every 64th also merges the previous 7 merges, and so on.
_APPENDS_PER_MERGE = 8

# Partition values to select from a partitioned table, or None for the whole table.
Periods = Collection[str] | None


class Warehouse:
    """A snapshot of the published tables, taken when the warehouse is opened, plus this instance's own writes.

    Tables that have not been published yet are read from `seed`, so the first run of a job starts
    from the exports and later runs start from the job's own output.
    """

    def __init__(
        self, spark: SparkSession, location: str, seed: TableSource | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._seed = seed
        self._manifests = Folder(spark, f"{self.location}/_manifests")
        self._in_transaction = False
        self._state = {"version": 0, "tables": {}}
        for latest_manifest in self._manifests.names("[0-9]*.json", last=1):
            self._state = json.loads(self._manifests.read_text(latest_manifest))

    def is_published(self, name: str) -> bool:
        return name in self._state["tables"]

    def version(self, name: str) -> int:
        """Return the manifest version that last changed a table, or 0 if it has not been published."""
        return self._state["tables"][name]["version"] if self.is_published(name) else 0

    def has(self, name: str) -> bool:
        return self.is_published(name) or (
            self._seed is not None and self._seed.has(name)
        )

    def folders(self, name: str) -> list[str]:
        """Return the data directories of a published table, which external tools can read directly."""
        return [
            f"{self.location}/{folder}"
            for folder in self._state["tables"][name]["folders"]
        ]

    def superseded_folders(self) -> Iterator[str]:
        """Yield directories from earlier versions that are no longer referenced, excluding in-progress writes."""
        for name, metadata in self._state["tables"].items():
            for write_id in Folder(self.spark, f"{self.location}/{name}").names(
                "[0-9]*-*"
            ):
                if int(write_id.partition("-")[0]) <= self._state["version"]:
                    unreferenced = set(
                        self._data_folders(name, f"{name}/{write_id}")
                    ) - set(metadata["folders"])
                    yield from (
                        f"{self.location}/{folder}" for folder in sorted(unreferenced)
                    )

    def read(self, name: str, periods: Periods = None) -> DataFrame:
        return self._read_folders(
            name, lambda period: periods is None or period in periods
        )

    def read_between(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from the month of `start_date` through `end_date`, pruning all others."""
        return self._read_folders(
            name, lambda period: str(month_start(start_date)) <= period <= str(end_date)
        )

    def _read_folders(
        self, name: str, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        if not self.has(name):
            raise LookupError(
                f"There is no table {name} in {self.location} or its input"
            )
        if not self.is_published(name):
            return self._seed.read(name)
        folders = self.folders(name)
        if self._is_split(name):
            folders = [
                folder
                for folder in folders
                if partition_filter(_parse_partition_value(folder))
            ]
        metadata = self._state["tables"][name]
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            folders, metadata["format"], schema, recursiveFileLookup=True
        )

    def _is_split(self, name: str) -> bool:
        return (
            name in PARTITION_SPECS
            and self.is_published(name)
            and all("/period=" in path for path in self.folders(name))
        )

    def periods_of(self, name: str, changes: DataFrame) -> Periods:
        """Return the partitions affected by `changes`, or None if the table must be written in full."""
        if not self._is_split(name):
            return None
        return [
            period
            for [period] in changes.select(PARTITION_SPECS[name].period())
            .distinct()
            .collect()
        ]

    def unseen(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return rows whose key is not yet in the table. Appending only these makes reruns idempotent."""
        if not self.has(name):
            return df
        return df.join(self.read(name), list(key_columns), "left_anti").select(
            df.columns
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. Reads inside the block see its uncommitted writes.

        Within a transaction, different tables may be published from multiple threads.
        """
        if self._in_transaction:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            if self._state != previous_state:
                self._state["version"] += 1
                self._manifests.create_text(
                    f"{self._state['version']:010}.json", json.dumps(self._state)
                )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        periods: Mapping[str, Periods] | None = None,
    ) -> None:
        """Overwrite the tables in `replace` and append to those in `append`, running the writes concurrently.

        For a table in `periods`, only the listed partitions are overwritten, and its new rows must belong to them.
        """
        writes = {}
        for name, df in (replace or {}).items():
            replaced_periods, retained_folders = (periods or {}).get(name), []
            if replaced_periods is not None and self.is_published(name):
                retained_folders = [
                    path
                    for path in self._state["tables"][name]["folders"]
                    if _parse_partition_value(path) not in replaced_periods
                ]
            writes[name] = (df, retained_folders, 1)
        for name, df in (append or {}).items():
            writes[name] = self._appended(name, df)

        def write_table(name: str) -> None:
            df, existing_folders, append_count = writes[name]
            self._record(
                name,
                df,
                "parquet",
                existing_folders + self._write_parquet(name, df),
                append_count,
            )

        with self.transaction():
            run_concurrently(
                self.spark, *(partial(write_table, name) for name in writes)
            )

    def _appended(self, name: str, df: DataFrame) -> tuple[DataFrame, list[str], int]:
        """Return (rows to write, directories to retain, append count). Compaction keeps directory growth logarithmic."""
        if not self.is_published(name):
            return self.read(name).unionByName(df) if self.has(name) else df, [], 1
        metadata = self._state["tables"][name]
        append_count = metadata.get("appends", 1) + 1
        retained_count = len(metadata["folders"])
        merge_interval = _APPENDS_PER_MERGE
        while append_count % merge_interval == 0:
            retained_count = max(retained_count - _APPENDS_PER_MERGE + 1, 0)
            merge_interval = merge_interval * _APPENDS_PER_MERGE
        if folders_to_compact := self.folders(name)[retained_count:]:
            existing = self.spark.read.schema(
                StructType.fromJson(metadata["schema"])
            ).parquet(*folders_to_compact)
            df = df.unionByName(existing)
        return df, metadata["folders"][:retained_count], append_count

    def publish_per_property(self, name: str, df: DataFrame, file_format: str) -> None:
        """Overwrite a table, partitioning by property so that each property's data can be delivered separately."""
        folder = self._fresh_folder(name)
        # Opening files is the main cost, so repartition across all cores even if the files are small.
        repartitioned = df.repartition(
            self.spark.sparkContext.defaultParallelism, "property_id"
        )
        writer = repartitioned.withColumn(
            "property", F.col("property_id")
        ).write.partitionBy("property")
        # The v2 committer's per-task commits are safe because readers cannot see the directory until it is published.
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        with self.transaction():
            writer.format(file_format).save(f"{self.location}/{folder}")
            self._record(name, df, file_format, [folder])

    def _fresh_folder(self, name: str) -> str:
        return f"{name}/{self._state['version'] + 1}-{uuid.uuid4().hex[:12]}"

    def _write_parquet(self, name: str, df: DataFrame) -> list[str]:
        folder = self._fresh_folder(name)
        if spec := PARTITION_SPECS.get(name):
            with_period = df.withColumn("period", spec.period())
            writer = with_period.sortWithinPartitions(
                "period", *spec.together, spec.column
            ).write.partitionBy("period")
        else:
            writer = df.write
        # Limit the row group size because readers can split a file only at row group boundaries.
        writer.option("parquet.block.size", MAX_PARTITION_BYTES).parquet(
            f"{self.location}/{folder}", compression=COMPACT_CODEC
        )
        return self._data_folders(name, folder)

    def _data_folders(self, name: str, folder: str) -> list[str]:
        if name not in PARTITION_SPECS:
            return [folder]
        return [
            f"{folder}/{period}"
            for period in Folder(self.spark, f"{self.location}/{folder}").names("*=*")
        ]

    def _record(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        folders: list[str],
        append_count: int = 1,
    ) -> None:
        self._state["tables"][name] = {
            "version": self._state["version"] + 1,
            "folders": folders,
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "appends": append_count,
        }


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def repartition_by_period(name: str, df: DataFrame) -> DataFrame:
    """Rebalance a summary table by period to avoid writing many small files per partition."""
    if name not in PARTITION_SPECS:
        return df
    return (
        df.withColumn("period", PARTITION_SPECS[name].period())
        .hint("rebalance", "period")
        .drop("period")
    )


def read_between(
    source: TableSource, name: str, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Read a month-partitioned table from any source, filtered to an inclusive date range."""
    df = (
        source.read_between(name, start_date, end_date)
        if isinstance(source, Warehouse)
        else source.read(name)
    )
    return df.filter(F.col(PARTITION_SPECS[name].column).between(start_date, end_date))
