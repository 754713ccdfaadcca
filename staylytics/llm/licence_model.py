"""Training for the licence paragraph classifier, a sparse multinomial logistic regression on word n-grams."""

from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm.columns import nested_literal, let
from staylytics.llm.licence_texts import UNKNOWN, generate_labelled_paragraphs

MAX_EXAMPLES = 5000
MAX_FEATURES = 2000

_HOLDOUT_INTERVAL = 4
_TRAINING_STEPS = 250
_L1_PENALTY = 5e-5


@dataclass(frozen=True)
class LicenceModel:
    """Trained classifier parameters.

    `families` starts with the unknown class. `bias` and each n-gram's `weights` hold one value per family.
    """

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]


def licence_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, normalizing "licence" to "license"."""
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit(r"[\p{L}\p{N}]+"),
        0,
    )


def word_pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
    )


def ngrams(text: Column) -> Column:
    """Return the distinct unigrams and bigrams in `text`."""
    return let(
        licence_words(text), lambda words: F.array_union(words, word_pairs(words))
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias by accelerated proximal gradient descent. The L1 penalty zeroes most n-gram weights."""
    means = features.mean(axis=0)
    inputs = np.column_stack([features - means, np.ones(len(features), np.float32)])
    eigenvector = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):
        eigenvector = inputs.T @ (inputs @ (eigenvector / np.linalg.norm(eigenvector)))
    step_size = 2 * len(inputs) / np.linalg.norm(eigenvector)

    weights = lookahead = np.zeros((inputs.shape[1], labels.shape[1]), np.float32)
    for step in range(_TRAINING_STEPS):
        updated = lookahead - step_size * inputs.T @ (
            _softmax(inputs @ lookahead) - labels
        ) / len(inputs)
        updated[:-1] = np.sign(updated[:-1]) * np.maximum(
            np.abs(updated[:-1]) - step_size * _L1_PENALTY, 0
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], weights[-1] - means @ weights[:-1]


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the score scale and unknown-class shift that minimize log loss on the holdout set.

    As in Platt scaling, labels are smoothed by one pseudo-observation to avoid overconfidence on separable data.
    """
    smoothed_labels = (labels * len(labels) + 1 / labels.shape[1]) / (len(labels) + 1)
    unknown_one_hot = np.eye(labels.shape[1])[0]
    param_grid = product(
        np.geomspace(0.5, 3, 12),
        (shift * unknown_one_hot for shift in np.linspace(-3, 3, 13)),
    )
    return min(
        param_grid,
        key=lambda params: -(
            smoothed_labels * np.log(_softmax(scores * params[0] + params[1]) + 1e-12)
        ).sum(),
    )


def train_model(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> LicenceModel:
    """Fit and calibrate a model on paragraphs with `text` and `family` ("unknown" for ordinary prose).

    At most `max_examples` rows, sampled by hash, are collected to the driver, and a quarter are held out for
    calibration. The vocabulary is the `MAX_FEATURES` most common n-grams. Rows with a null `text` or `family`
    are skipped.
    """
    sample = (
        labelled.dropna(subset=["text", "family"])
        .orderBy(F.xxhash64("text"), "family")
        .limit(max_examples)
    )
    rows = sample.select(ngrams(F.col("text")), "family").collect()
    if len(rows) < _HOLDOUT_INTERVAL:
        raise ValueError("Too few labelled paragraphs to train on")
    families = [UNKNOWN, *sorted({family for _, family in rows} - {UNKNOWN})]
    top_ngrams = Counter(gram for grams, _ in rows for gram in grams).most_common(
        MAX_FEATURES
    )
    vocabulary = {gram: i for i, (gram, _) in enumerate(top_ngrams)}
    features = np.zeros((len(rows), len(vocabulary)), np.float32)
    for row_index, (grams, _) in enumerate(rows):
        features[
            row_index, [vocabulary[gram] for gram in grams if gram in vocabulary]
        ] = 1
    labels = np.eye(len(families), dtype=np.float32)[
        [families.index(family) for _, family in rows]
    ]

    holdout_mask = np.arange(len(rows)) % _HOLDOUT_INTERVAL == 0
    weights, bias = _fit(features[~holdout_mask], labels[~holdout_mask])
    scale, shift = _calibrate(
        features[holdout_mask] @ weights + bias, labels[holdout_mask]
    )
    nonzero_weights = {
        gram: (scale * weights[i]).round(3).tolist()
        for gram, i in vocabulary.items()
        if weights[i].any()
    }
    return LicenceModel(
        families, (scale * bias + shift).round(3).tolist(), nonzero_weights
    )


def train_default_model(spark: SparkSession) -> LicenceModel:
    """Train a model for common software and content licences on synthetic variations of their templates."""
    paragraphs = [
        {"text": text, "family": family}
        for text, family in generate_labelled_paragraphs()
    ]
    rows = F.inline(
        nested_literal(paragraphs, "array<struct<text string, family string>>")
    )
    return train_model(spark.range(1).select(rows))
