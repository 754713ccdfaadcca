"""Tests for source readers, warehouse publishing and checkpoint directories."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylytics.sources.database import JdbcSource
from staylytics.sources.exports import FORMAT_OPTIONS, ExportSource, conform_table
from staylytics.sources.scratch import get_checkpoint_dir
from staylytics.sources.warehouse import read_between
from tests.builders import make_property, make_reservation, write_rows
from tests.compare import assert_same_rows, records, values


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_rows_round_trip_in_every_format(spark, exports, tmp_path, file_format):
    special_char_name = 'Ann "A." Lee,\nZoë'
    stays = [
        make_reservation(
            "2025-02-01",
            "2025-02-03",
            "10.05",
            guest_name=special_char_name,
            booked_at="2025-01-01 23:30:00",
        )
    ]
    original = exports(reservations=stays).read("reservations")
    writer = (
        original.drop("nights")
        .write.format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
    )
    writer.save(str(tmp_path / f"reservations.{file_format}"))
    source = ExportSource(spark, str(tmp_path), file_format)
    assert_same_rows(records(source.read("reservations")), records(original))
    assert values(source.read_conformed("reservations"), "guest_name", "nights") == [
        (special_char_name, 2)
    ]


def test_single_file_table_can_be_streamed(spark, tmp_path):
    write_rows(
        tmp_path / "rental_properties.parquet",
        "rental_properties",
        [make_property("p1"), make_property("p2")],
    )
    streamed_ids = []
    writer = (
        ExportSource(spark, str(tmp_path))
        .stream("rental_properties")
        .writeStream.trigger(availableNow=True)
    )
    writer.foreachBatch(
        lambda batch, _: streamed_ids.extend(values(batch, "id"))
    ).start().awaitTermination()
    assert streamed_ids == [("p1",), ("p2",)]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.sql(
        "SELECT 1 id, 'x' external_id, 'House' name, 'o@owners.example' owner_email, NULL currency, 0 extra"
    )
    [row] = records(conform_table(df, "rental_properties"))
    assert (
        row["id"],
        row["currency"],
        row["mgmt_fee_pct"],
        row["active"],
        row["location"],
    ) == (
        "1",
        None,
        20,
        True,
        None,
    )
    assert "extra" not in row
    with pytest.raises(ValueError, match="owner_email"):
        conform_table(df.drop("owner_email"), "rental_properties")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_read_conformed_merges_schemas_across_files(spark, tmp_path, file_format):
    required_columns = "'x' external_id, 'House' name, 'o@owners.example' owner_email"
    for columns in ("'a' id, 'EUR' currency", "'b' id, false active"):
        writer = (
            spark.sql(f"SELECT {required_columns}, {columns}")
            .write.format(file_format)
            .mode("append")
        )
        writer.save(str(tmp_path / f"rental_properties.{file_format}"))
    properties = ExportSource(spark, str(tmp_path), file_format).read_conformed(
        "rental_properties"
    )
    actual = values(properties, "id", "currency", "active", "mgmt_fee_pct")
    assert actual == [("a", "EUR", None, 20), ("b", None, False, 20)]


def test_external_session_gets_tuning_defaults_only_for_unset_configs(spark):
    skew_join_conf = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    state_store_conf = "spark.sql.streaming.stateStore.providerClass"
    external_session = spark.newSession()
    external_session.conf.set(skew_join_conf, "false")
    external_session.conf.unset(state_store_conf)
    ExportSource(external_session, "anywhere")
    assert external_session.conf.get(
        skew_join_conf
    ) == "false" and "RocksDB" in external_session.conf.get(state_store_conf)


@pytest.mark.parametrize("connections", [1, 2, 5])
def test_jdbc_partition_predicates_cover_each_row_exactly_once(spark, connections):
    logins = spark.range(200).selectExpr("if(id > 0, md5(string(id)), NULL) AS id")
    partition_sizes = []

    def mock_jdbc(url, table, predicates, properties):
        """Simulate a JDBC read by evaluating each partition predicate in Spark."""
        partition_sizes.extend(
            logins.filter(predicate).count() for predicate in predicates
        )
        return logins.filter(" OR ".join(predicates))

    session = SimpleNamespace(read=SimpleNamespace(jdbc=mock_jdbc))
    users = JdbcSource(
        session, "jdbc:none", {"portal_users": "logins"}, connections=connections
    ).read("portal_users")
    assert (
        users.columns,
        users.count(),
        sum(partition_sizes),
        len(partition_sizes),
    ) == (["id", "email"], 200, 200, connections)
    assert min(partition_sizes) > 100 / connections


def test_table_falls_back_to_seed_until_published(exports, open_warehouse):
    seed = exports(rental_properties=[make_property("p1")])
    warehouse = open_warehouse(seed)
    for new_id in ("p2", "p3"):
        warehouse.publish(
            append={
                "rental_properties": seed.read("rental_properties").withColumn(
                    "id", F.lit(new_id)
                )
            }
        )
    assert values(open_warehouse().read("rental_properties"), "id") == [
        ("p1",),
        ("p2",),
        ("p3",),
    ]
    assert values(seed.read("rental_properties"), "id") == [("p1",)]
    with pytest.raises(LookupError):
        warehouse.read("no_such_table")


def test_failed_transaction_rolls_back(spark, open_warehouse):
    warehouse = open_warehouse()
    warehouse.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException), warehouse.transaction():
        warehouse.publish({"a": spark.range(5)})
        assert warehouse.read("a").count() == 5
        warehouse.publish({"b": spark.range(5).selectExpr("10 div (id - 3) AS id")})
    for reader in (warehouse, open_warehouse()):
        assert values(reader.read("a")) == values(reader.read("b")) == [(0,)]


def test_superseded_folders_exclude_current_and_uncommitted_data(
    exports, open_warehouse
):
    stays = [
        make_reservation("2023-05-01", "2023-05-02"),
        make_reservation("2025-05-01", "2025-05-02"),
    ]
    df = exports(reservations=stays).read("reservations")
    warehouse = open_warehouse()
    warehouse.publish({"reservations": df, "copy": df})
    [old_copy], [_, old_2025] = warehouse.folders("copy"), warehouse.folders(
        "reservations"
    )
    recent_df = df.filter("year(check_in) = 2025")
    warehouse.publish(
        {"reservations": recent_df, "copy": df},
        periods={"reservations": ["2025-05-01"]},
    )
    with warehouse.transaction():
        warehouse.publish({"copy": df})
        assert sorted(open_warehouse().superseded_folders()) == [old_copy, old_2025]


def test_read_between_prunes_month_partitions(exports, open_warehouse):
    check_in_dates = (
        "2024-12-31",
        "2025-01-09",
        "2025-01-10",
        "2025-02-01",
        "2025-02-02",
        "2025-03-01",
    )
    seed = exports(
        reservations=[
            make_reservation(check_in, "2025-04-01") for check_in in check_in_dates
        ]
    )
    warehouse = open_warehouse()
    warehouse.publish({"reservations": seed.read("reservations")})
    for source in (seed, warehouse):
        filtered_df = read_between(
            source, "reservations", date(2025, 1, 10), date(2025, 2, 1)
        )
        assert values(filtered_df, "check_in") == [
            (date(2025, 1, 10),),
            (date(2025, 2, 1),),
        ]
    assert {path.split("/")[-2] for path in filtered_df.inputFiles()} == {
        "period=2025-01-01",
        "period=2025-02-01",
    }


def test_appends_are_compacted_to_limit_folder_count(
    spark, open_warehouse, monkeypatch
):
    monkeypatch.setattr("staylytics.sources.warehouse._APPENDS_PER_MERGE", 3)
    folder_counts = []
    for i in range(10):
        open_warehouse().publish(append={"log": spark.range(i, i + 1, numPartitions=1)})
        folder_counts.append(len(open_warehouse().folders("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert values(open_warehouse().read("log")) == [(i,) for i in range(10)]


def test_publish_from_stale_writer_is_rejected(spark, open_warehouse):
    first_writer = open_warehouse()
    stale_writer = open_warehouse()
    first_writer.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"a": spark.range(2)})
    assert open_warehouse().read("a").count() == 1


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))
