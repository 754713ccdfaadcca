"""Tests for query execution: scan pushdown, shuffle counts and consistent results across Spark settings."""

import re

import pytest

from staylytics.operators.joins import join_skewed_to_summary
from staylytics.operators.scope import filter_by_property
from staylytics.queries import feed, kpis, revenue
from staylytics.queries.catalog import get_all_queries, has_sql
from tests.builders import append_rows
from tests.compare import assert_same_rows, records, run_sql_file
from tests.plan_checks import assert_scalable, physical_plan


@pytest.fixture
def scans(configure):
    """Return a function that lists the pushed filters and column names for each scan of a table in a plan."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def find_scans(df, table: str) -> list[tuple[str, set[str]]]:
        matches = re.findall(
            rf"{table}\.parquet.*PushedFilters: (.*), ReadSchema: (.*)",
            physical_plan(df),
        )
        return [
            (filters, set(re.findall(r"(\w+):", schema))) for filters, schema in matches
        ]

    return find_scans


def test_monthly_kpis_scan_six_columns_once_and_aggregate_before_shuffle(
    spark, sample_dir, scans
):
    df = kpis.monthly_kpis(spark, sample_dir)
    [(filters, columns)] = scans(df, "reservations")
    assert "In(status" in filters
    assert columns == {
        "property_id",
        "status",
        "check_in",
        "check_out",
        "net_amount",
        "ota_commission",
    }
    plan = physical_plan(df)
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan))
        == plan.count("hashpartitioning")
        == 2
    )


def test_revenue_trend_pushes_down_date_and_property_filters(spark, sample_dir, scans):
    [(filters, _)] = scans(
        filter_by_property(kpis.revenue_trend(spark, sample_dir), "p1"), "reservations"
    )
    for expected_filter in (
        "LessThanOrEqual(check_in,2025-02-28)",
        "GreaterThan(check_out,2024-02-01)",
        "EqualTo(property_id,p1)",
    ):
        assert expected_filter in filters


def test_portfolio_headline_scans_date_range_once(spark, sample_dir, scans):
    [(filters, _)] = scans(
        revenue.portfolio_headline(spark, sample_dir), "reservations"
    )
    assert (
        "GreaterThanOrEqual(check_in,2025-03-01)" in filters
        and "LessThanOrEqual(check_in,2025-06-12)" in filters
    )


def test_filters_do_not_duplicate_response_parsing(spark, sample_dir, scans):
    df = feed.sync_window(spark, sample_dir)
    endpoints = [
        re.search(r"EqualTo\(endpoint,(\w+)\)", filters)[1]
        for filters, _ in scans(df, "pms_responses")
    ]
    assert sorted(endpoints) == ["detail", "reservations"]
    assert physical_plan(df).count("parseJson") == 2


@pytest.mark.parametrize(
    "name",
    [
        "mtd_summary",
        "pace_forecast",
        "ota_leakage_mtd",
        "booked_ahead",
        "portfolio_headline",
    ],
)
def test_portfolio_queries_push_down_property_filter(spark, sample_dir, scans, name):
    [(filters, _)] = scans(
        get_all_queries()[name](spark, sample_dir, property_id="p1"), "reservations"
    )
    assert "EqualTo(property_id,p1)" in filters


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if not has_sql(name)]
)
def test_queries_without_sql_have_scalable_plans_and_handle_empty_tables(
    spark, sample_dir, exports, plans, name
):
    result = get_all_queries()[name](spark, sample_dir)
    assert_scalable([*plans, physical_plan(result)])
    assert not result.isEmpty()
    empty_input_result = records(get_all_queries()[name](spark, exports().location))
    # The dashboard returns its five headline metrics even for empty input.
    assert [row["amount"] for row in empty_input_result] == [0] * (
        5 if name == "publish_revenue_dashboard" else 0
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("commentary_inputs", "rental_units reservations"),
        ("stream_cancellations", "pms_responses reservations"),
    ],
)
def test_query_requires_only_its_own_input_tables(spark, tmp_path, name, tables):
    for table in ("rental_properties", *tables.split()):
        append_rows(tmp_path, table, [])
    assert records(get_all_queries()[name](spark, str(tmp_path))) == []


@pytest.mark.usefixtures("spread_out")
def test_join_skewed_to_summary_splits_skewed_partition(spark, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings})
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    summary = df.groupBy("key").count()
    plain_join = df.join(summary, "key")
    skew_join = join_skewed_to_summary(df, summary, ["key"])
    assert sorted(plain_join.collect()) == sorted(skew_join.collect())
    assert "skew=true" in physical_plan(skew_join) and "skew=true" not in physical_plan(
        plain_join
    )


@pytest.mark.parametrize("name", ["cascade_delete"])
def test_small_change_set_does_not_shuffle_stored_reservations(
    spark, sample_dir, plans, name
):
    get_all_queries()[name](spark, sample_dir)
    [rewrite_plan] = [
        plan for plan in plans if re.search(r"Sort \[period.*check_in", plan)
    ]
    assert "hashpartitioning" not in rewrite_plan


def test_assert_scalable_rejects_cross_join_and_unpartitioned_window(spark):
    df = spark.range(10)
    for unscalable_df in (
        df.crossJoin(df),
        df.selectExpr("rank() OVER (ORDER BY -id)"),
    ):
        with pytest.raises(AssertionError):
            assert_scalable([physical_plan(unscalable_df)])


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "name",
    [
        "booking_pace",
        "pricing_buckets",
        "stream_feed_health",
        "stream_booking_pickup",
    ],
)
def test_results_are_independent_of_time_zone_and_partitioning(
    spark, sample_dir, configure, name
):
    configure({"spark.sql.session.timeZone": "Australia/Adelaide"})
    assert_same_rows(
        records(get_all_queries()[name](spark, sample_dir)),
        run_sql_file(sample_dir, name),
    )
