"""Tests for shuffle and sort behavior when only a small fraction of stored stays change."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from staylytics.operators import joins
from staylytics.plans.catch_up import catch_up_sync
from staylytics.plans.kpi_tables import LEDGER, refresh_kpi_tables
from staylytics.sources.warehouse import Warehouse
from tests.builders import (
    TODAY,
    make_raw_booking,
    page,
    make_property,
    make_reservation,
)
from tests.compare import assert_same_rows, records, values

NUM_STAYS = 400
SMALL_ROW_LIMIT = NUM_STAYS // 10


@pytest.fixture
def seed(exports):
    """Seed one stay per property. Batch 1 reschedules a stay; batch 2 reprices it and adds a stay and a room."""
    recently_modified = {"dateModified": "2025-03-09 00:00:00"}
    return exports(
        rental_properties=[make_property("p1"), make_property("p2")],
        reservations=[
            make_reservation(
                "2025-02-01", "2025-02-03", id=f"s{i}", property_id=f"p{i}"
            )
            for i in range(NUM_STAYS)
        ],
        pms_responses=[
            page(
                1,
                make_raw_booking(
                    "x-s1", total=30, startDate="2025-01-30", **recently_modified
                ),
            ),
            page(
                2,
                make_raw_booking("x-s1", total=50, **recently_modified),
                make_raw_booking("new", total=7, **recently_modified),
                batch=2,
            ),
            page(3, {"roomID": "attic"}, endpoint="rooms", property_id="p2", batch=2),
        ],
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each warehouse table."""
    dfs_by_table = {}
    original_write = Warehouse._write_parquet

    def spy_write(warehouse, name, rows):
        dfs_by_table[name] = rows
        return original_write(warehouse, name, rows)

    monkeypatch.setattr(Warehouse, "_write_parquet", spy_write)
    return dfs_by_table


@pytest.fixture
def shuffled(configure):
    """Return a function that executes a DataFrame with AQE and auto-broadcast disabled and sums a shuffle metric."""

    def sum_exchange_metric(node, metric: str) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_exchange_metric(node.children().apply(i), metric)
            for i in range(node.children().size())
        )

    def measure_shuffle(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
        configure(
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_exchange_metric(
            replanned_df._jdf.queryExecution().executedPlan(), metric
        )

    return measure_shuffle


@pytest.mark.parametrize(
    ("chosen", "used"), [("1g", str(32 * 2**20)), ("16MB", "16MB")]
)
def test_unit_nights_write_caps_partition_size_and_sorts_by_reservation(
    spark, exports, open_warehouse, configure, monkeypatch, chosen, used
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    conf_by_table = {}
    original_write = Warehouse._write_parquet

    def spy_write(warehouse, name, rows):
        conf_by_table[name] = spark.conf.get(conf_key)
        return original_write(warehouse, name, rows)

    monkeypatch.setattr(Warehouse, "_write_parquet", spy_write)
    configure({conf_key: chosen})
    warehouse = open_warehouse(
        exports(
            reservations=[
                make_reservation("2025-02-01", "2025-02-03", id=name) for name in "ab"
            ]
        )
    )
    refresh_kpi_tables(warehouse, TODAY)
    assert (conf_by_table["unit_nights"], spark.conf.get(conf_key)) == (used, chosen)
    [parquet_file] = map(
        pq.ParquetFile, Path(*warehouse.folders("unit_nights")).glob("*.parquet")
    )
    assert parquet_file.read()["reservation_id"].to_pylist() == ["a", "a", "b", "b"]
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("id", "string(nullif(id % 1000, 0)) AS key")
    bloom_filter = joins.build_bloom_filter(df.filter("id < 30"), "key")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in joins.split_by_bloom_filter(df, bloom_filter, "key")
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000)) and all(
        row_id % 1000 >= 30 for row_id in unmatched_ids
    )
    assert bloom_filter.count() <= words and (words == 1 or len(candidate_ids) == 60)


def test_incremental_update_shuffles_only_changes_and_matches_full_refresh(
    seed, open_warehouse, written, shuffled
):
    warehouse = open_warehouse(seed)
    catch_up_sync(
        warehouse, seed.read("pms_responses"), date(2025, 3, 10), date(2025, 3, 11)
    )
    incremental_writes = {
        name: written[name]
        for name in ("unit_nights", LEDGER, "monthly_kpis", "monthly_source_mix")
    }
    incremental_tables = {name: warehouse.read(name) for name in incremental_writes}
    refresh_kpi_tables(warehouse, date(2025, 3, 11))
    for name, df in incremental_writes.items():
        assert incremental_tables[name].dtypes == warehouse.read(name).dtypes
        assert_same_rows(
            records(incremental_tables[name]), records(warehouse.read(name))
        )
        # Each property-month row in monthly_kpis is shuffled once to join with the current unit count.
        assert shuffled(df) < SMALL_ROW_LIMIT + (
            NUM_STAYS if name == "monthly_kpis" else 0
        ), name
