"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over all segments of a text.

A labelling splits a passage into entities of bounded length and single outside tokens. Its score is the sum of
its entities' feature weights and one transition weight per entity, conditioned on the previous state.
Outside tokens score zero. Decoding prunes a segment only if the weights guarantee that any labelling would
score higher with outside tokens in its place, so the result matches an exhaustive search.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, repeat

import numpy as np

from staylytics.llm.pii_patterns import Span
from staylytics.llm.pii_segments import (
    MAX_ENTITY_TOKENS,
    PADDING,
    Coded,
    Segment,
    Tokens,
    content_features,
)

# There is one state per entity kind, and the outside state comes last.
_OUTSIDE = -1
_BATCH_PASSAGES = 50
_LEARNING_RATE = 0.5
# Texts are tokenised in batches of about this size. Score bounds are computed in slices that fit the CPU cache.
_BLOCK_CHARS = 1_500_000
_SLICE_TOKENS = 16_384
# Bounds are summed in float32. This fraction of the largest weight comfortably exceeds the rounding error.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SpanModel:
    """CRF parameters. `weights` has a row per feature (row 0 if unknown); `transitions` a row per previous state."""

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @cached_property
    def highest_weights(self) -> dict[str, np.ndarray]:
        """The maximum weight per feature family and entity kind, including unknown feature values."""
        families = {}
        family_ids = [
            families.setdefault(name.partition("=")[0], len(families))
            for name in self.features
        ]
        max_weights = np.tile(self.weights[0], (len(families), 1))
        np.maximum.at(
            max_weights, family_ids, self.weights[list(self.features.values())]
        )
        return dict(zip(families, max_weights))

    def feature_rows(self, candidates: Iterable[Segment]) -> np.ndarray:
        return np.array(
            [
                [self.features.get(name, 0) for name in segment.features]
                for segment in candidates
            ]
        )

    def tag(self, text: str) -> Iterator[Span]:
        """Return the entities in the highest-scoring labelling of a text."""
        return iter(next(self.tag_all([text])))

    def tag_all(self, texts: Iterable[str]) -> Iterator[list[Span]]:
        """Yield the entities of each text in order. Much faster than tagging short texts individually."""
        upper_bound = _ScoreUpperBound(self)
        for batch in _batch_texts(texts):
            entities = [[] for _ in batch]
            for text_idx, group in groupby(
                upper_bound.contenders(Tokens(batch)), lambda candidate: candidate[0]
            ):
                entities[text_idx] = self._viterbi(
                    sorted((entry[1:] for entry in group), key=lambda e: e[0].stop)
                )
            yield from entities

    def _viterbi(
        self, scored_segments: Iterable[tuple[Segment, np.ndarray]]
    ) -> list[Span]:
        """Jointly decode entity boundaries and kinds. A path is a linked list of entities in reverse order."""
        n_kinds = len(self.kinds)
        unreachable = np.full(n_kinds, -np.inf), [None] * n_kinds
        # `best_by_stop` holds the best path per kind at each stop; `best_prefixes` the best overall up to each stop.
        stops = []
        best_by_stop = {}
        best_prefixes = [(0.0, None)]
        for stop, group in groupby(scored_segments, lambda entry: entry[0].stop):
            scores = unreachable[0].copy()
            paths = unreachable[1].copy()
            for segment, emissions in group:
                outside_score, outside_path = best_prefixes[
                    bisect_left(stops, segment.first)
                ]
                adjacent_scores, adjacent_paths = best_by_stop.get(
                    segment.first, unreachable
                )
                incoming = (
                    np.append(adjacent_scores, outside_score)[:, None]
                    + self.transitions
                )
                totals = incoming.max(axis=0) + emissions
                backptrs = incoming.argmax(axis=0)
                for kind in np.flatnonzero(totals > scores):
                    entity = Span(self.kinds[kind], segment.start, segment.end)
                    scores[kind], paths[kind] = totals[kind], (
                        entity,
                        [*adjacent_paths, outside_path][backptrs[kind]],
                    )
            stops.append(stop)
            best_by_stop[stop] = scores, paths
            best_prefixes.append(
                max(
                    best_prefixes[-1],
                    (scores.max(), paths[scores.argmax()]),
                    key=lambda e: e[0],
                )
            )

        entities, path = [], best_prefixes[-1][1]
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]


class _ScoreUpperBound:
    """Upper bound on a segment's contribution to any labelling's score, derived from the model weights alone."""

    def __init__(self, model: SpanModel):
        self._model = model
        self._weights = model.weights.astype(np.float32)
        # An entity adds its own transition weight and changes that of an entity immediately after it.
        max_next_gain = (
            (model.transitions[:_OUTSIDE] - model.transitions[_OUTSIDE])
            .max(axis=1)
            .clip(min=0)
        )
        max_abs_weight = max(
            np.abs(model.weights).max(), np.abs(model.transitions).max()
        )
        self._allowance = (
            model.transitions.max(axis=0)
            + max_next_gain
            + _ROUNDING_TOLERANCE * max_abs_weight
        )
        # Bounds are computed lazily and cached by (length, traits). Row 0 is for runs that cross a text boundary.
        self._places = np.zeros((MAX_ENTITY_TOKENS + 1, 2 * PADDING), np.int32)
        self._places[:, :PADDING] = -1
        self._ceilings = np.full((1, len(model.kinds)), -np.inf, np.float32)

    def _rows(self, names: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self._model.features.get, names, repeat(0)), np.int32)

    def _ceiling(self, length: int, traits: int) -> np.ndarray:
        weights, (shared_features, families) = self._model.weights, content_features(
            length, traits
        )
        family_bound = sum(
            self._model.highest_weights.get(family, weights[0]) for family in families
        )
        return (
            weights[self._rows(shared_features)].sum(axis=0)
            + family_bound
            + self._allowance
        )

    def _content(self, length: int, traits: np.ndarray) -> np.ndarray:
        cache_rows = self._places[length]
        if len(uncached := np.unique(traits[cache_rows[traits] < 0])):
            cache_rows[uncached] = len(self._ceilings) + np.arange(len(uncached))
            upper_bounds = np.array(
                [self._ceiling(length, mask) for mask in uncached.tolist()], np.float32
            )
            self._ceilings = np.concatenate([self._ceilings, upper_bounds])
        return self._ceilings.take(cache_rows[traits], axis=0)

    def contenders(self, tokens: Tokens) -> Iterator[tuple[int, Segment, np.ndarray]]:
        """Yield (text index, segment, scores per kind) for each segment that survives pruning, in text order."""

        def lookup_rows(features: list[Coded]) -> list[np.ndarray]:
            return [self._rows(names)[codes] for codes, names in features]

        opening_rows = lookup_rows(tokens.opening)
        closing_rows = lookup_rows(tokens.closing)
        for start in range(0, len(tokens), _SLICE_TOKENS):
            stop, candidates = start + _SLICE_TOKENS, []
            opening = sum(
                self._weights.take(rows[start:stop], axis=0) for rows in opening_rows
            )
            closing = sum(
                self._weights.take(rows[start : stop + MAX_ENTITY_TOKENS], axis=0)
                for rows in closing_rows
            )
            for length, traits in tokens.runs(start, stop):
                upper_bounds = self._content(length, traits)
                upper_bounds += opening[: len(traits)]
                upper_bounds += closing[length - 1 :][: len(traits)]
                offsets = np.unique(
                    np.flatnonzero(upper_bounds > 0) // len(self._model.kinds)
                )
                candidates += zip(
                    (start + offsets).tolist(), repeat(length), traits[offsets].tolist()
                )
            for first, length, traits in sorted(candidates):
                text_idx = bisect_right(tokens.text_starts, first) - 1
                segment = tokens.segment(text_idx, first, length, traits)
                scores = self._model.weights[self._rows(segment.features)].sum(axis=0)
                if (scores + self._allowance).max() > 0:
                    yield text_idx, segment._replace(features=[]), scores


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text) + 1
        if n_chars >= _BLOCK_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def entity_probabilities(
    model: SpanModel, bounds: np.ndarray, feature_rows: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each (candidate, previous state, kind) using forward-backward.

    `bounds` holds each candidate's passage, first token and stop index, and `feature_rows` its feature indices.
    """
    passage, first, stop = bounds.T
    emissions = sum(model.weights.take(column, axis=0) for column in feature_rows.T)
    length = stop.max()
    forward = np.full((passage.max() + 1, length + 1, len(model.kinds) + 1), -np.inf)
    backward = np.zeros_like(forward)
    incoming = np.zeros_like(forward[:, :, :_OUTSIDE])
    forward[:, 0, _OUTSIDE] = 0
    for pos in range(1, length + 1):
        incoming[:, pos - 1] = _log_sum_exp(
            forward[:, pos - 1, :, None] + model.transitions, axis=1
        )
        forward[:, pos, _OUTSIDE] = _log_sum_exp(forward[:, pos - 1], axis=1)
        ending = np.flatnonzero(stop == pos)
        prefix_scores = incoming[passage[ending], first[ending]] + emissions[ending]
        np.logaddexp.at(forward[:, pos, :_OUTSIDE], passage[ending], prefix_scores)
    for pos in range(length - 1, -1, -1):
        starting = np.flatnonzero(first == pos)
        outgoing = np.full_like(incoming[:, 0], -np.inf)
        suffix_scores = (
            emissions[starting] + backward[passage[starting], stop[starting], :_OUTSIDE]
        )
        np.logaddexp.at(outgoing, passage[starting], suffix_scores)
        entity_scores = np.logaddexp.reduce(
            outgoing[:, None] + model.transitions, axis=2
        )
        backward[:, pos] = np.logaddexp(
            backward[:, pos + 1, _OUTSIDE, None], entity_scores
        )
    prev_state_probs = np.exp(
        forward[:, :-1, :, None] + model.transitions - incoming[:, :-1, None]
    )
    path_scores = (
        incoming[passage, first] + emissions + backward[passage, stop, :_OUTSIDE]
    )
    return (
        prev_state_probs[passage, first]
        * np.exp(path_scores - backward[passage, 0, _OUTSIDE, None])[:, None]
    )


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis=axis)) + max_values.squeeze(axis)


def _labelled_passages(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: list[str]
) -> Iterator[tuple]:
    """Yield each text's candidate segments and the (segment index, previous state, kind) of its gold entities."""
    tokens = Tokens([text for text, _ in examples])
    for text_idx, (_, spans) in enumerate(examples):
        gold_kinds = {(span.start, span.end): kinds.index(span.kind) for span in spans}
        candidates = tokens.segments(text_idx)
        labels = []
        kind_by_stop = {}
        for index, segment in enumerate(candidates):
            if (kind := gold_kinds.get((segment.start, segment.end))) is not None:
                labels.append((index, kind_by_stop.get(segment.first, _OUTSIDE), kind))
                kind_by_stop[segment.stop] = kind
        if candidates:
            yield candidates, labels


def fit(
    examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 4, seed: int = 0
) -> SpanModel:
    """Maximise the conditional likelihood of the labelled spans with AdaGrad. The result is reproducible."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    if not kinds:
        raise ValueError("The examples hold no labelled span")
    labelled = list(_labelled_passages(examples, kinds))
    counts = Counter(
        name
        for candidates, _ in labelled
        for segment in candidates
        for name in segment.features
    )
    features = {
        name: row
        for row, name in enumerate(
            (name for name, count in counts.items() if count > 1), 1
        )
    }
    parameters = np.zeros((len(features) + 1, len(kinds))), np.zeros(
        (len(kinds) + 1, len(kinds))
    )
    model = SpanModel(kinds, features, *parameters)
    encoded = [
        ([seg[:2] for seg in segments], model.feature_rows(segments), labels)
        for segments, labels in labelled
    ]

    accumulators = [np.full_like(parameter, 0.01) for parameter in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(encoded))
        for start in range(0, len(order), _BATCH_PASSAGES):
            batch = [encoded[index] for index in order[start : start + _BATCH_PASSAGES]]
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, _compute_gradients(model, batch)
            ):
                accumulator += gradient**2
                parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: SpanModel, batch: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients (expected minus observed counts) for the feature weights and the transitions."""
    bounds = np.array(
        [
            (passage, *span)
            for passage, (spans, _, _) in enumerate(batch)
            for span in spans
        ]
    )
    rows = np.concatenate([feature_rows for _, feature_rows, _ in batch])
    residuals = entity_probabilities(model, bounds, rows)
    offset = 0
    for spans, _, labels in batch:
        for index, state, kind in labels:
            residuals[offset + index, state, kind] -= 1
        offset += len(spans)
    per_feature = np.repeat(residuals.sum(axis=1), rows.shape[1], axis=0)
    weight_grad = np.stack(
        [
            np.bincount(rows.ravel(), column, len(model.weights))
            for column in per_feature.T
        ],
        axis=1,
    )
    weight_grad[0] = 0
    return weight_grad, residuals.sum(axis=0)
