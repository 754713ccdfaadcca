"""All names, addresses, numbers and keys in this file are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylytics.llm import pii, queries, semi_crf
from staylytics.llm.pii_examples import generate_synthetic_examples
from staylytics.llm.pii_patterns import Span, pattern_spans
from staylytics.llm.pii_segments import MAX_ENTITY_TOKENS, segments
from staylytics.llm.semi_crf import SpanModel, entity_probabilities
from tests.compare import collect_by_key, values
from tests.llm.corpus import make_documents, read_sample_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn = sum(
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "0",
        "1.",
        "25",
        "256",
        "4242 ",
        "0000",
        "-",
        " ",
        "+1",
        "(",
        "é",
        "٣",
        "b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5000)] + [
        "4242 4242 4242 4242",
        "a@b.c_d@e.f",
    ]
    assert [list(pattern_spans(text)) for text in texts] == list(
        map(plain_spans, texts)
    )
    assert {kind for text in texts for kind, _, _ in plain_spans(text)} == set(PATTERNS)


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_probabilities_match_brute_force(seed):
    text = "go 12-3 to 4 x"
    rng = np.random.default_rng(seed)
    candidates = list(segments(text))
    feature_names = sorted(
        {name for segment in candidates for name in segment.features}
    )
    weights = rng.normal(0, 0.4, (len(feature_names) + 1, 2))
    transitions = rng.normal(0, 1, (3, 2))
    model = SpanModel(
        ["one", "two"],
        {name: row for row, name in enumerate(feature_names, 1)},
        weights,
        transitions,
    )
    feature_rows = model.feature_rows(candidates)

    def enumerate_labellings(position: int, state: int):
        if position == 7:
            yield 0.0, []
            return
        yield from enumerate_labellings(position + 1, -1)
        for index, segment in enumerate(candidates):
            for kind in range(2 * (segment.first == position)):
                step_score = (
                    weights[feature_rows[index], kind].sum() + transitions[state, kind]
                )
                for score, rest in enumerate_labellings(segment.stop, kind):
                    yield step_score + score, [(index, state, kind), *rest]

    labellings = list(enumerate_labellings(0, -1))
    best_spans = {
        (model.kinds[kind], candidates[index].start, candidates[index].end)
        for index, _, kind in max(labellings)[1]
    }
    assert set(model.tag(text)) == best_spans
    expected = np.zeros((len(candidates), 3, 2))
    normalizer = sum(np.exp(score) for score, _ in labellings)
    for score, entities in labellings:
        for entity in entities:
            expected[entity] += np.exp(score) / normalizer
    bounds = np.array([(0, segment.first, segment.stop) for segment in candidates])
    assert entity_probabilities(model, bounds, feature_rows) == pytest.approx(expected)


def test_built_in_model_predicts_exact_spans_on_held_out_examples():
    model = pii.built_in_model()
    examples = generate_synthetic_examples(600, seed=1)
    predicted = {
        (i, span) for i, (text, _) in enumerate(examples) for span in model.tag(text)
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_masks_pii_missed_by_patterns_and_preserves_other_numbers(spark):
    non_pii_text = (
        "It cost $1,200.50 on 2024-03-01, see page 12 and Figure 3 of version 2.0."
    )
    text = "😀 Dear Anna Schmidt, call (415) 555-0134 or mail bob at example dot org or a@example.org today."
    docs = make_documents(
        spark,
        [
            (1, text),
            (2, non_pii_text),
            (3, None),
            (4, "She lives at 12 Baker Street, SSN 078-05-1120."),
        ],
    )
    assert dict(values(pii.mask_personal_data(docs), "doc_id", "text")) == {
        1: "😀 Dear [NAME], call [PHONE] or mail [EMAIL] or [EMAIL] today.",
        2: non_pii_text,
        3: None,
        4: "She lives at [ADDRESS], SSN [SSN].",
    }


def test_segments_cover_all_token_ranges_up_to_max_length():
    actual = [segment[:2] for segment in segments("just plain words ,\n" * 5)]
    expected = [
        (first, stop)
        for first in range(20)
        for stop in range(first + 1, 21)
        if stop - first <= MAX_ENTITY_TOKENS
    ]
    assert sorted(actual) == expected


def test_masks_entities_without_digit_at_sign_or_title(spark):
    filler = "and so it went on " * 50
    expected = {
        "Please call Anna Schmidt": "Please call [NAME]",
        "Hi Anna Schmidt,": "Hi [NAME],",
        "Hello Zoltan Kovacs, welcome": "Hello [NAME], welcome",
        "Regards,\r\nAnna Schmidt": "Regards,\r\n[NAME]",
        "bob [AT] example [DOT] org": "[EMAIL]",
        "bob [at] example.org": "[EMAIL]",
        f"{filler}until Maria Keller left {filler}": f"{filler}until [NAME] left {filler}",
    }
    masked_df = pii.mask_personal_data(make_documents(spark, enumerate(expected)))
    assert values(masked_df, "doc_id", "text") == list(enumerate(expected.values()))


@pytest.mark.parametrize("seed", range(8))
def test_pruning_and_chunking_preserve_optimal_labelling(monkeypatch, seed):
    monkeypatch.setattr(semi_crf, "_BLOCK_CHARS", 300)
    monkeypatch.setattr(semi_crf, "_SLICE_TOKENS", 7)
    texts, rng = [
        text for text, _ in generate_synthetic_examples(12, seed)
    ], np.random.default_rng(seed)
    texts += ["", " \n", "\0 × ٣ 😀", "\r\n".join(texts)]
    feature_names = sorted(
        {
            name
            for text in texts[::2]
            for segment in segments(text)
            for name in segment.features
        }
    )
    weights = rng.normal(-0.05 * seed, 0.5, (len(feature_names) + 1, 2))
    transitions = rng.normal(0, 1, (3, 2))
    model = SpanModel(
        ["one", "two"],
        {name: row for row, name in enumerate(feature_names, 1)},
        weights,
        transitions,
    )
    for text, predicted_spans in zip(texts, model.tag_all(texts), strict=True):
        best_scores = {0: np.array([-np.inf, -np.inf, 0])}
        predicted_score = 0
        kind_by_stop = {}
        for segment in segments(text):
            step_scores = (
                weights[model.feature_rows([segment])[0]].sum(axis=0) + transitions
            )
            state_scores = best_scores.setdefault(
                segment.stop,
                np.array([-np.inf, -np.inf, best_scores[segment.stop - 1].max()]),
            )
            state_scores[:2] = np.maximum(
                state_scores[:2],
                (best_scores[segment.first][:, None] + step_scores).max(axis=0),
            )
            for kind, name in enumerate(model.kinds):
                if (name, segment.start, segment.end) in predicted_spans:
                    predicted_score += step_scores[
                        kind_by_stop.get(segment.first, -1), kind
                    ]
                    kind_by_stop[segment.stop] = kind
        assert predicted_score == pytest.approx(best_scores[max(best_scores)].max())


def test_model_learns_multiline_entities_of_ordinary_words():
    examples = [
        (f"{word} blue\nheron flies", [Span("alias", 4, 14)])
        for word in ("the", "one", "our", "his") * 20
    ]
    assert list(semi_crf.fit(examples).tag("any blue\nheron flies")) == [
        ("alias", 4, 14)
    ]


def test_trains_model_on_labelled_dataframe(spark):
    rows = [
        (f"badge B-{i} opens door {i}", [("badge", 6, 11)]) for i in range(100, 200)
    ] + [(None, None)]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    assert list(
        pii.train_model(labelled_df, max_examples=80).tag("badge B-777 opens door 555")
    ) == [("badge", 6, 11)]


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(spark):
    long_text = "a" * 500_000 + " @ " + "7" * 500_000 + " and 10.0.0.1"
    rows = [
        (None, "a@b.org"),
        (1, None),
        (2, ""),
        (3, "10.0.0.1"),
        (3, "10.0.0.1"),
        (4, long_text),
    ]
    docs = make_documents(spark, rows).withColumn("spans", F.lit("mine"))
    span_starts_df = pii.find_personal_data(docs).selectExpr(
        "doc_id", "filter(spans, span -> span.by_pattern).start"
    )
    assert values(span_starts_df) == [
        (None, [0]),
        (1, []),
        (2, []),
        (3, [0]),
        (3, [0]),
        (4, [len(long_text) - 8]),
    ]
    assert values(pii.find_personal_data(docs.limit(0))) == []


def test_sample_includes_all_pattern_matches_and_no_spans_for_clean_text(
    spark, sample_dir
):
    rows = collect_by_key(queries.personal_data(spark, sample_dir), "doc_id")
    for doc in read_sample_documents(sample_dir):
        row, spans = rows[doc["doc_id"]], sorted(
            plain_spans(doc["text"]), key=lambda span: span[1]
        )
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", doc["text"]) or not row["spans"]
