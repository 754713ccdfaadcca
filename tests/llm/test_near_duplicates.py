import random

import pytest
from pyspark.sql import functions as F

from staylytics.llm import linking, queries
from staylytics.llm.equivalent_sql import NEAR_DUPLICATE_GROUPS_SQL
from staylytics.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows, records, values
from tests.llm.corpus import (
    brute_force_components,
    make_documents,
    apply_random_edits,
    random_text,
    run_sql,
    shingle_set,
)
from tests.plan_checks import assert_scalable


def test_near_dedup_matches_all_pairs_reference_sql(spark, sample_dir, plans):
    assert_same_rows(
        records(queries.near_dedup(spark, sample_dir)),
        run_sql(sample_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )
    assert_scalable(plans)


@pytest.mark.parametrize("crowd", [3, 4096])
def test_components_match_brute_force_for_stars_chains_shared_passages_and_edge_cases(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(linking, "_CROWD_MEMBERS", crowd)
    monkeypatch.setattr(linking, "_TILE_MEMBERS", 8)
    rng = random.Random(1)
    original = random_text(rng, 100)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    numbers = [str(number) for number in range(24)]
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(200)),
        *chain,
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(8, 30))}" for _ in range(60)]
    texts += [" ".join(numbers), " ".join(numbers[:19]), " ".join(numbers[6:])]
    texts += [
        None,
        None,
        "",
        " \t",
        "Two Words",
        "two\nwords",
        "É a",
        "é a",
        "a a a a a",
        "a " * 9,
        "a a a a",
    ]
    rng.shuffle(texts)
    shingles = {
        doc_id: shingle_set((text or "").encode().lower().split(), 5)
        for doc_id, text in enumerate(texts)
    }
    expected = [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in brute_force_components(shingles, 75).items()
    ]
    assert (
        values(near_duplicate_groups(make_documents(spark, enumerate(texts))))
        == expected
    )


def test_clusters_templated_pages_without_all_pairs_comparison(
    spark, monkeypatch, plans
):
    monkeypatch.setattr(linking, "_CROWD_MEMBERS", 20)
    original_mixed_members = linking._mixed_members
    max_non_main_counts = []

    def mixed_members_spy(*tables):
        members = original_mixed_members(*tables)
        bucket_counts = members.filter("root != main").groupBy("bucket").count()
        max_non_main_counts.append(bucket_counts.agg(F.max("count")).first()[0] or 0)
        return members

    monkeypatch.setattr(linking, "_mixed_members", mixed_members_spy)
    rng = random.Random(3)
    template = random_text(rng, 124)
    texts = [f"{template} {random_text(rng, rng.randint(15, 45))}" for _ in range(600)]
    expected = brute_force_components(
        {doc_id: shingle_set(text.split(), 5) for doc_id, text in enumerate(texts)}, 75
    )
    groups = near_duplicate_groups(make_documents(spark, enumerate(texts)))
    assert dict(values(groups, "doc_id", "component_id")) == expected
    assert 300 < len(set(expected.values())) < 500
    before_pruning, after_pruning = max_non_main_counts
    assert before_pruning > 100 and after_pruning <= 20
    assert_scalable(plans)


def test_keeps_one_row_per_component_with_null_ids_duplicate_rows_and_column_collisions(
    spark,
):
    rng = random.Random(2)
    long_text = random_text(rng, 100_000)
    duplicate_text = random_text(rng, 50)
    unique_text = random_text(rng, 50)
    rows = [
        (None, long_text),
        (9, long_text + " end"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text.upper().replace("É", "é")),
    ]
    rows += [(None, unique_text), (7, None), (7, None), (8, "")]
    docs = make_documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("digest", "row", "kept")}
    )
    expected = [
        (None, unique_text),
        (4, duplicate_text),
        (7, None),
        (7, None),
        (8, ""),
        (9, long_text + " end"),
    ]
    assert values(drop_near_duplicates(docs)) == [
        (*row, None, "mine", "mine", "mine") for row in expected
    ]
