import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staylytics.llm import queries
from staylytics.llm.quality import assess_quality, clean_documents
from tests.compare import collect_by_key, records, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    random_text,
    read_sample_documents,
)
from tests.plan_checks import physical_plan


def reference_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "é",
        " ",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "x " * 200_000,
        random_text(rng, 50_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    for row in records(assess_quality(make_documents(spark, enumerate(texts)))):
        assert reference_metrics(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_removes_failing_lines_and_leaves_others_unchanged(spark):
    body = random_text(random.Random(2), 120)
    lines = [
        "Home | News | Sport | Contact",
        body,
        "",
        "We use cookies to improve this site.",
        "BUY!! NOW!! CHEAP!!",
    ]
    lines += [
        "a heading without an end",
        "Read more »",
        'She said "it costs $5 | a bargain."',
        "All rights reserved.",
    ]
    [row] = records(assess_quality(make_documents(spark, [(1, "\n".join(lines))])))
    rule_by_line = {line["line_no"]: line["rule"] for line in row["removed_lines"]}
    assert rule_by_line == {
        0: "navigation",
        3: "boilerplate",
        4: "punctuation",
        5: "punctuation",
        6: "navigation",
    }
    assert row["clean_text"] == "\n".join([body, "", *lines[-2:]]) and row["kept"]


def test_rejects_document_when_over_40_percent_is_removed(spark):
    body = random_text(random.Random(3), 100)[:599] + "."
    docs = make_documents(
        spark, [(1, body + "\n" + "x" * 399), (2, body + "\n" + "x" * 400)]
    )
    assert values(assess_quality(docs), "doc_id", "base_failed", "kept") == [
        (1, False, True),
        (2, False, False),
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    body = random_text(random.Random(4), 60)
    docs = make_documents(
        spark, [(1, body + "\nMenu"), (1, body + "\nMenu"), (None, body), (2, None)]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "row", "found", "a.b", "N_WORDS")}
    )
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "doc_id", "text", "kept") == [
        (None, body, "mine"),
        (1, body, "mine"),
        (1, body, "mine"),
    ]
    assert values(assess_quality(docs), "n_words", "row") == [
        (0, "mine"),
        (60, "mine"),
        (61, "mine"),
        (61, "mine"),
    ]
    assert clean_documents(docs.limit(0)).count() == 0


def test_sample_matches_reference_metrics_and_quality_labels(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert_no_python_udfs([physical_plan(result_df)])
    assert "Exchange" not in physical_plan(result_df)
    rows = collect_by_key(result_df, "doc_id")
    for doc in read_sample_documents(sample_dir):
        assert reference_metrics(doc["text"]).items() <= rows[doc["doc_id"]].items()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [(label["quality"], rows[label["doc_id"]]) for label in labels]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labelled_rows
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
