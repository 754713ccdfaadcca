import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylytics.llm import licence_model, queries
from staylytics.llm.licence_texts import generate_labelled_paragraphs
from staylytics.llm.licences import family_probabilities, scan_licences
from tests.compare import collect_by_key, records, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    random_text,
    read_sample_documents,
)
from tests.plan_checks import physical_plan

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return licence_model.train_default_model(spark)


def reference_probabilities(text: str, model) -> np.ndarray:
    words = re.findall(r"[^\W_]+", text.lower())
    ngrams = {*words, *map(" ".join, zip(words, words[1:]))}
    exp_logits = np.exp(
        np.sum(
            [
                model.bias,
                *(model.weights[ngram] for ngram in ngrams if ngram in model.weights),
            ],
            axis=0,
        )
    )
    return exp_logits / exp_logits.sum()


def test_held_out_predictions_match_reference_and_are_accurate_and_calibrated(
    spark, model
):
    examples = generate_labelled_paragraphs(per_template=10, seed=1)
    docs = make_documents(
        spark,
        [(doc_id, text, family) for doc_id, (text, family) in enumerate(examples)],
    )
    probabilities = family_probabilities(
        licence_model.licence_words(F.col("text")), model
    )
    rows = records(docs.withColumn("chances", probabilities))
    for row in rows:
        assert row["chances"] == pytest.approx(
            reference_probabilities(row["text"], model)
        )
    assert (
        np.mean(
            [model.families[np.argmax(row["chances"])] == row["source"] for row in rows]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [(row["chances"][0] - (row["source"] == "unknown")) ** 2 for row in rows]
        )
        < 0.01
    )


def test_classifies_unseen_wordings(spark, model):
    filler = random_text(random.Random(1), 200)
    expected = {
        "# This library is made available\n# under the GNU Lesser General\n# Public Licence, version 2.1.": [
            "lgpl"
        ],
        "Photos may be shared under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
        f"{filler}\nIt is offered under the MIT licence.\n\n© Example. ALL RIGHTS RESERVED": [
            "mit",
            "proprietary",
        ],
        "Anglers need a license under the new by-laws, the public was told.": [],
        "Licensed under the Example Community License, Version 7.": [],
        "Er kam mit der Bahn und mit dem Bus.": [],
    }
    assert (
        dict(
            values(
                scan_licences(make_documents(spark, enumerate(expected)), model),
                "text",
                "licences",
            )
        )
        == expected
    )


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    [row] = records(
        scan_licences(
            make_documents(spark, [(1, "Hello.\nGNU Affero General, AGPL or so.")]),
            model,
        )
    )
    [finding] = row["findings"]
    assert (
        finding["paragraph"],
        finding["family"],
        finding["confirmed"],
        row["licences"],
    ) == (1, "agpl", False, [])


def test_handles_nulls_long_texts_duplicate_rows_column_collisions_and_empty_input(
    spark, model
):
    notice = "Released under the MIT License."
    long_text = random_text(random.Random(2), 100_000) + "\n" * 100_000 + notice
    docs = make_documents(
        spark,
        [(None, notice), (1, None), (2, ""), (3, notice), (3, notice), (4, long_text)],
    )
    docs = docs.withColumns({"licences": F.lit(0), "row": F.lit(7)})
    actual = values(scan_licences(docs, model), "doc_id", "licences", "row")
    assert actual == [
        (None, ["mit"], 7),
        (1, [], 7),
        (2, [], 7),
        (3, ["mit"], 7),
        (3, ["mit"], 7),
        (4, ["mit"], 7),
    ]
    assert scan_licences(docs.limit(0), model).count() == 0


def test_sample_licences_match_substring_search(spark, sample_dir):
    result = queries.licence_scan(spark, sample_dir)
    assert_no_python_udfs([physical_plan(result)])
    assert "Exchange" not in physical_plan(result)
    rows = collect_by_key(result, "doc_id")
    for doc in read_sample_documents(sample_dir):
        expected = sorted(
            family for notice, family in NOTICES.items() if notice in doc["text"]
        )
        assert rows[doc["doc_id"]]["licences"] == ",".join(expected)
