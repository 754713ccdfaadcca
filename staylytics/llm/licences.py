"""Licence detection: a classifier predicts each paragraph's licence family, and template matching confirms it.

The model is embedded as a bounded-size literal in a single per-document expression, so scanning needs no joins,
shuffles or Python on the executors.
"""

import zlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.columns import (
    nested_literal,
    let,
    pushdown_barrier,
    text_or_empty,
    unpack_row,
    pack_row,
)
from staylytics.llm.licence_model import LicenceModel, licence_words, word_pairs
from staylytics.llm.licence_texts import TEMPLATES, UNKNOWN, Template

# Matches a blank line or a line break after a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)\s*+"
_NUM_HASH_BUCKETS = 4096


def _build_ngram_lookup(grams: Iterable[str]) -> Callable[[Column], Column]:
    """Return a function that maps an n-gram to its index in `grams`, or null if it is absent.

    Spark map lookups are linear scans, so entries are bucketed into many small maps by CRC32, which can be
    computed in both Python and Spark.
    """
    buckets = [{} for _ in range(_NUM_HASH_BUCKETS)]
    for feature_id, gram in enumerate(grams):
        buckets[zlib.crc32(gram.encode()) % _NUM_HASH_BUCKETS][gram] = feature_id
    hash_table = nested_literal(buckets, "array<map<string, int>>")
    return lambda gram: F.try_element_at(
        F.get(hash_table, (F.crc32(gram) % _NUM_HASH_BUCKETS).cast("int")), gram
    )


def family_probabilities(words: Column, model: LicenceModel) -> Column:
    """Return the calibrated probability of each model family, given a paragraph's `licence_words`."""
    # Add every bigram's words to the vocabulary so a bigram only needs a lookup when both words were found.
    features = {
        word: [0.0] * len(model.bias) for gram in model.weights for word in gram.split()
    } | model.weights
    lookup_id = _build_ngram_lookup(features)
    weights = nested_literal(list(features.values()), "array<array<double>>")

    def add_bigram_ids(word_ids: Column) -> Column:
        known_positions = F.filter(
            F.sequence(F.lit(0), F.size(words)),
            lambda i: F.get(word_ids, i).isNotNull(),
        )

        def feature_ids_at(i: Column) -> Column:
            bigram = F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))
            return F.array(
                F.get(word_ids, i),
                F.when(F.get(word_ids, i + 1).isNotNull(), lookup_id(bigram)),
            )

        return F.filter(
            F.array_distinct(F.flatten(F.transform(known_positions, feature_ids_at))),
            lambda x: x.isNotNull(),
        )

    scores = F.aggregate(
        let(F.transform(words, lookup_id), add_bigram_ids),
        nested_literal(model.bias, "array<double>"),
        lambda acc, feature_id: F.zip_with(
            acc, F.get(weights, feature_id), lambda score, weight: score + weight
        ),
    )
    return let(scores, _softmax)


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(
                exp_scores, lambda value: value / denominator
            ),
        )

    return let(
        let(
            F.array_max(scores),
            lambda max_score: F.transform(
                scores, lambda score: F.exp(score - max_score)
            ),
        ),
        normalize,
    )


def _best_template(
    words: Column, family: Column, templates: Sequence[Template]
) -> Column:
    """Return the template of `family` with the highest fraction of its bigrams present in the paragraph."""
    all_templates = nested_literal(
        [template._asdict() for template in templates],
        "array<struct<family string, text string>>",
    )

    def score_template(template: Column, bigrams: Column) -> Column:
        def containment(expected: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(bigrams, expected)), F.size(expected)
            )

        template_bigrams = F.array_distinct(
            let(licence_words(template["text"]), word_pairs)
        )
        return F.struct(
            let(template_bigrams, containment).alias("similarity"),
            template["text"].alias("template"),
        )

    candidates = F.filter(all_templates, lambda template: template["family"] == family)
    return let(
        word_pairs(words),
        lambda bigrams: F.array_max(
            F.transform(candidates, lambda template: score_template(template, bigrams))
        ),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add `findings`, with one entry per paragraph not classified as unknown, and the confirmed `licences`.

    Each finding contains the `paragraph` number, `family`, `probability`, the family's closest `template`, its
    `similarity`, and a `confirmed` flag set when that is at least `min_similarity`. `licences` is the sorted list
    of distinct confirmed families. Probability ties resolve to the unknown class first, then alphabetically.

    Null or empty text has no findings, and long texts are not truncated. Rows are processed independently, so ids
    may be null or duplicated. Empty input produces empty output. Output columns overwrite existing columns with
    the same names.
    """
    families = nested_literal(model.families, "array<string>")

    def classify(paragraph: Column, index: Column) -> Column:
        def build_prediction(probs: Column) -> Column:
            family = F.element_at(
                families, F.array_position(probs, F.array_max(probs)).cast("int")
            )
            fields = {
                "paragraph": index,
                "family": family,
                "probability": F.array_max(probs),
                "text": paragraph,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return let(
            let(
                licence_words(paragraph),
                lambda words: family_probabilities(words, model),
            ),
            build_prediction,
        )

    def confirm(prediction: Column) -> Column:
        def build_finding(match: Column) -> Column:
            is_confirmed = F.coalesce(
                match["similarity"] >= min_similarity, F.lit(False)
            ).alias("confirmed")
            fields = (
                prediction[name].alias(name)
                for name in ("paragraph", "family", "probability")
            )
            return F.struct(
                *fields,
                *(match[name].alias(name) for name in ("template", "similarity")),
                is_confirmed
            )

        match = let(
            licence_words(prediction["text"]),
            lambda words: _best_template(words, prediction["family"], templates),
        )
        return let(match, build_finding)

    predictions = F.transform(F.split(text_or_empty(), _PARAGRAPH_BREAK), classify)
    findings = F.transform(
        F.filter(predictions, lambda prediction: prediction["family"] != UNKNOWN),
        confirm,
    )
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    scanned = docs.select(pack_row(), pushdown_barrier(findings).alias("findings"))
    return unpack_row(
        scanned,
        findings=F.col("findings"),
        licences=F.sort_array(F.array_distinct(confirmed_families)),
    )
