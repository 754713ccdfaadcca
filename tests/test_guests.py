"""Compare guest name clustering with brute force, and approximate aggregates with exact ones. Names are synthetic."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from staylytics.operators import guests
from staylytics.operators.components import connected_components
from staylytics.queries import channels as queries
from tests.builders import make_reservation
from tests.compare import collect_by_key, records, run_sql_file, values


def is_one_deletion_apart(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_clusters(names: list[str]) -> list[tuple]:
    stay_counts = Counter(
        key
        for name in names
        if len(key := re.sub("[ \t\n]+", " ", name.lower()).strip(" ")) >= 2
    )
    clusters = {key: {key} for key in stay_counts}
    for shorter, longer in itertools.combinations(sorted(stay_counts, key=len), 2):
        if len(shorter) >= 6 and is_one_deletion_apart(shorter, longer):
            merged = clusters[shorter] | clusters[longer]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            key,
            stay_counts[key],
            min(members),
            len(members),
            sum(stay_counts[member] for member in members),
        )
        for key, members in clusters.items()
    ]


def test_name_clusters_match_brute_force(spark, exports):
    rng = random.Random(3)
    edge_case_names = [
        "ANNA  Lee",
        " anna\tlee\n",
        "anna le",
        "annal",
        "annale",
        "anna ele",
        "Zoë Ōta",
        "zoe ōta",
        "X",
        " ",
        "",
        "Bo",
    ]
    long_names = ["q" * 400 + suffix for suffix in ("a", "b", "", "cc")]
    names = {
        "p1": edge_case_names
        + long_names
        + ["".join(rng.choices("ab😀", k=rng.randint(5, 8))) for _ in range(300)],
        "p2": ["anna lea"]
        + ["".join(rng.choices("ab", k=rng.randint(5, 12))) for _ in range(300)],
    }
    stays = [
        make_reservation("2025-02-01", "2025-02-02", property_id=key, guest_name=name)
        for key in names
        for name in names[key]
    ]
    excluded_stays = [
        make_reservation(
            "2025-02-01", "2025-02-02", guest_name="anna lee", **{column: None}
        )
        for column in ("property_id", "status")
    ]
    expected = sorted(
        (key, *row) for key in names for row in brute_force_clusters(names[key])
    )
    assert max(row[4] for row in expected) > 20
    assert (
        values(
            queries.guest_name_clusters(
                spark, exports(reservations=stays + excluded_stays).location
            )
        )
        == expected
    )


def test_clusters_very_long_names_without_materializing_deletion_variants(
    spark, exports
):
    long_name = "".join(random.Random(6).choices("ab", k=150_000))
    names = [
        long_name,
        long_name + "z",
        long_name[:70_000] + "z" + long_name[70_001:],
        "zz" + long_name,
    ]
    stays = [
        make_reservation("2025-02-01", "2025-02-02", guest_name=name) for name in names
    ]
    clusters = queries.guest_name_clusters(spark, exports(reservations=stays).location)
    assert values(clusters, "name_key", "cluster_names") == sorted(
        zip(names, (3, 3, 3, 1))
    )


def test_long_randomly_ordered_chain_forms_one_connected_component(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges_sql = ", ".join(
        f"('g', {max(pair)}, {min(pair)})" for pair in itertools.pairwise(chain)
    )
    roots = connected_components(
        spark.sql(f"VALUES {edges_sql} t(graph, node, parent)"), "graph"
    )
    assert values(roots, "node", "root") == [(node, 0) for node in range(1, 300)]


@pytest.mark.usefixtures("spread_out")
def test_approx_distinct_guests_is_within_tolerance_for_every_grouping_set(
    spark, sample_dir
):
    names = defaultdict(list)
    for row in run_sql_file(sample_dir, "guest_stays"):
        if row["property_id"] is not None:
            for key in itertools.product(
                (row["property_id"], None), (row["check_in"].year, None)
            ):
                names[key].append(row["guest"])
    estimates = collect_by_key(
        queries.approx_distinct_guests(spark, sample_dir), "property_id", "stay_year"
    )
    assert estimates.keys() == names.keys()
    for key, row in estimates.items():
        assert (row["stays"], row["guests"]) == (
            len(names[key]),
            pytest.approx(len(set(names[key])), rel=0.03),
        )


@pytest.mark.usefixtures("spread_out")
def test_finds_frequent_guests_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'Hot Desk' WHEN id % 3 = 1 THEN 'Desk ' || int(sqrt(id)) ELSE 'Guest ' || id END"
    reservations = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "'confirmed' AS status", f"{name_expr} AS guest_name"
    )
    exact_counts = dict(values(reservations.groupBy("guest_name").count()))
    estimates = collect_by_key(guests.approx_frequent_guests(reservations), "guest")
    assert {
        guest for guest, stays in exact_counts.items() if stays >= 240
    } <= estimates.keys() and len(estimates) > 100
    for guest, row in estimates.items():
        assert (
            120 <= exact_counts[guest] <= row["stays"] <= exact_counts[guest] + 60
            and row["total_stays"] == 240_000
        )


@pytest.mark.usefixtures("spread_out")
def test_frequent_guests_is_empty_for_empty_input(spark, exports):
    assert records(queries.approx_frequent_guests(spark, exports().location)) == []


def test_approx_percentiles_are_within_one_percent_rank_error(spark, sample_dir):
    samples = defaultdict(list)
    for row in run_sql_file(sample_dir, "live_stays"):
        group = (
            row["currency"],
            "direct" if row["source"] is None else row["source"],
            row["check_in"].year,
        )
        if (row["net_amount"] or 0) > 0 and row["nights"] > 0:
            samples["nightly_rate", *group].append(
                float(row["net_amount"]) / row["nights"]
            )
        if row["booked_at"] is not None:
            samples["lead_days", *group].append(
                (row["check_in"] - row["booked_at"].date()).days
            )
    estimates = collect_by_key(
        queries.approx_rate_percentiles(spark, sample_dir),
        "metric",
        "currency",
        "source",
        "stay_year",
    )
    assert estimates.keys() == samples.keys()
    for key, row in estimates.items():
        sorted_samples = sorted(samples[key])
        count = len(sorted_samples)
        assert row["stays"] == count
        for percentile in (10, 50, 90, 99):
            min_rank = max((percentile - 1) * count // 100, 1)
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert (
                sorted_samples[min_rank - 1]
                <= row[f"p{percentile}"]
                <= sorted_samples[max_rank - 1]
            )
