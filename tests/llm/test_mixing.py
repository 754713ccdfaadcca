import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylytics.llm import queries
from staylytics.llm.mixing import mix_sources, plan_mix, assign_schedules_round_robin
from tests.compare import records, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    read_sample_documents,
)
from tests.plan_checks import assert_scalable, physical_plan


def make_schedules(spark, weights: dict):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def reference_capped_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds `max_epochs` times its size."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sample_mix_meets_capped_allocation_targets(spark, sample_dir, plans):
    sizes, sampled_sizes = Counter(), Counter()
    for doc in read_sample_documents(sample_dir):
        sizes[doc["source"]] += len(doc["text"].split())
    targets = reference_capped_allocation(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    result = queries.curriculum_mix(spark, sample_dir)
    for row in records(result):
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.05)
    assert_no_python_udfs([*plans, physical_plan(result)])
    assert_scalable(plans)


def test_mix_follows_schedules_regardless_of_partitioning(spark):
    rng = random.Random(1)
    weights = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 6.0], None: [1.0]}
    rows = [
        (doc_id, "word " * rng.randint(1, 9), rng.choice(list(weights)))
        for doc_id in range(1500)
    ]
    mixed_rows = records(
        mix_sources(make_documents(spark, rows), make_schedules(spark, weights), 1.5, 3)
    )
    assert [row["position"] for row in mixed_rows] == sorted(
        row["position"] for row in mixed_rows
    )
    words_per_weight = 1.5 * sum(len(text) // 5 for _, text, _ in rows) / 4.5
    for source, schedule in weights.items():
        for progress in (0.1, 0.5, 0.7, 1.0):
            cumulative_weight = (
                np.interp(
                    np.linspace(0, progress, 9999),
                    np.linspace(0, 1, len(schedule)),
                    schedule,
                ).mean()
                * progress
            )
            sampled_texts = [
                row["text"]
                for row in mixed_rows
                if row["source"] == source and row["position"] <= progress
            ]
            assert len("".join(sampled_texts).split()) == pytest.approx(
                words_per_weight * cumulative_weight, abs=10
            )
    assert (
        records(
            mix_sources(
                make_documents(spark, rows[::-1], 1),
                make_schedules(spark, weights),
                1.5,
                3,
            )
        )
        == mixed_rows
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(1, "", source) for source in (None, "😀", "￿", "a", "B", "")]
    )
    assigned_weights = dict(
        values(
            assign_schedules_round_robin(docs, [[5], [2], [1], [0]]).selectExpr(
                "source", "weights[0]"
            )
        )
    )
    assert assigned_weights == {"": 5, "B": 2, "a": 1, "￿": 0, "😀": 5, None: 2}


def test_handles_nulls_duplicate_rows_long_text_and_missing_schedule(spark):
    rows = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, "", "empty"),
        (3, "c", "x"),
        (3, "c", "x"),
        (4, "d e", "unlisted"),
    ]
    docs = make_documents(spark, [*rows, (5, "w " * 300_000, "x")]).withColumns(
        {"size": F.lit(-1), "origin": F.lit("mine")}
    )
    plan = plan_mix(
        docs, make_schedules(spark, {"x": [1.0], "empty": [1.0], "absent": [9.0]}), 5, 2
    )
    assert values(plan, "doc_id", "taken") == [
        (None, 4),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
        (4, 0),
        (5, 600_000),
    ]
