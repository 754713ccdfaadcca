from hashlib import sha256

from pyspark.sql import functions as F

from staylytics.llm import queries
from staylytics.llm.equivalent_sql import EXACT_DUPLICATE_GROUPS_SQL
from staylytics.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
)
from tests.compare import assert_same_rows, records, values
from tests.llm.corpus import assert_no_python_udfs, make_documents, run_sql
from tests.plan_checks import assert_scalable, physical_plan

SKEWED_ROWS = [
    (i, "hot" if i % 3 == 0 else "warm" if i % 5 == 0 else f"rare {i // 4}")
    for i in range(600)
]


def test_exact_dedup_matches_reference_sql(spark, sample_dir, plans):
    result = queries.exact_dedup(spark, sample_dir)
    assert_same_rows(records(result), run_sql(sample_dir, EXACT_DUPLICATE_GROUPS_SQL))
    assert_no_python_udfs([*plans, physical_plan(result)])
    assert_scalable([*plans, physical_plan(result)])


def test_heavy_hitters_include_only_verified_frequent_digests(spark):
    digests = make_documents(spark, SKEWED_ROWS).selectExpr(
        "doc_id", "text AS text_sha256"
    )
    assert values(find_heavy_hitters(digests, support=0.1)) == [
        ("hot", 597, 200),
        ("warm", 595, 80),
    ]


def test_deduplicates_skewed_and_non_skewed_keys_consistently(spark, spread_out):
    ids_by_text = {
        text: [doc_id for doc_id, other_text in SKEWED_ROWS if other_text == text]
        for _, text in SKEWED_ROWS
    }
    expected = [
        (
            doc_id,
            ids_by_text[text][-1],
            len(ids_by_text[text]),
            doc_id == ids_by_text[text][-1],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in SKEWED_ROWS
    ]
    docs = make_documents(spark, SKEWED_ROWS)
    assert values(exact_duplicate_groups(docs, support=0.1)) == expected
    assert values(drop_exact_duplicates(docs, support=0.1), "doc_id") == sorted(
        (doc_ids[-1],) for doc_ids in ids_by_text.values()
    )


def test_handles_nulls_duplicate_rows_long_texts_column_collisions_and_empty_input(
    spark,
):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (None, "b"),
        (3, "b"),
        (5, long_text),
        (6, long_text + " "),
    ]
    docs = make_documents(spark, rows + [(4, "twin")] * 8).withColumns(
        {"kept": F.lit("mine"), "text_sha256": F.lit(0)}
    )
    expected = [
        (None, "a"),
        (2, ""),
        (3, "b"),
        (4, "twin"),
        (5, long_text),
        (6, long_text + " "),
    ]
    assert values(drop_exact_duplicates(docs, support=0.3)) == [
        (*row, None, "mine", 0) for row in expected
    ]
    group_sizes = values(
        exact_duplicate_groups(docs).filter("kept"), "keep_id", "group_size"
    )
    assert group_sizes == [(None, 2), (2, 2), (3, 2), (4, 8), (5, 1), (6, 1)]
    assert exact_duplicate_groups(docs.limit(0)).count() == 0
