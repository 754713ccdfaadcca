"""PII detection and masking using regex patterns, plus a trained span model for entities they miss."""

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.workers import make_self_contained
from staylytics.llm import semi_crf
from staylytics.llm.columns import text_or_empty
from staylytics.llm.pii_examples import generate_synthetic_examples
from staylytics.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from staylytics.llm.pii_segments import segments
from staylytics.llm.semi_crf import SpanModel

TRAINING_EXAMPLES = 3000

_SPANS_TYPE = "array<struct<kind string, start int, end int, by_pattern boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


@cache
def built_in_model() -> SpanModel:
    """Train and cache the default model for names, addresses, secrets, account numbers and obfuscated contacts."""
    return semi_crf.fit(generate_synthetic_examples(TRAINING_EXAMPLES))


def train_model(
    labelled_docs: DataFrame, max_examples: int = TRAINING_EXAMPLES
) -> SpanModel:
    """Fit a model to rows of `text` and `spans` (each with `kind`, `start` and `end`).

    At most `max_examples` rows, sampled by hash, are collected to the driver. Rows with null text are skipped.
    """
    sample = (
        labelled_docs.filter("text IS NOT NULL")
        .select("text", "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    rows = sample.collect()
    return semi_crf.fit(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or []])
            for text, spans in rows
        ]
    )


def _tag_texts(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[str | None, list[Span]]]:
    return zip(
        (text.as_py() for text in texts),
        model.tag_all(text.as_py() or "" for text in texts),
    )


def _combine_spans(text: str, entities: list[Span]) -> list[tuple[str, int, int, bool]]:
    """Return all pattern matches, plus any model entities they do not fully cover."""
    spans, covered = [], bytearray(len(text))
    for span in pattern_spans(text):
        spans.append((*span, True))
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    spans += [
        (*span, False) for span in entities if 0 in covered[span.start : span.end]
    ]
    kind_rank = {kind: index for index, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        spans,
        key=lambda span: (span[1], kind_rank.get(span[0], len(kind_rank)), span[2]),
    )


def _mask_text(text: str, entities: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in _combine_spans(text, entities):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _make_arrow_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    for helper in (pattern_spans, segments, SpanModel):
        make_self_contained(helper)
    return F.arrow_udf(make_self_contained(function), result_type)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `spans` column of detected PII, sorted by start and kind.

    Each span has `kind`, `start` and `end` (in code points), and `by_pattern`. Pattern matches are always
    kept; the model only adds spans. Null and empty texts have no spans, and long texts are not truncated.
    Rows are scanned independently without a shuffle, so ids may be null or duplicated. Empty input
    produces empty output. An existing `spans` column is overwritten.
    """
    model = model or built_in_model()

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _combine_spans(text, entities)
                for text, entities in _tag_texts(texts, model)
            ],
            _ARROW_SPANS_TYPE,
        )

    return docs.withColumn(
        "spans", _make_arrow_udf(detect_spans, _SPANS_TYPE)(text_or_empty())
    )


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span detected by `find_personal_data` with its kind in brackets, e.g. `[EMAIL]`.

    Overlapping spans are merged. Null texts stay null.
    """
    model = model or built_in_model()

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _mask_text(text, entities)
                for text, entities in _tag_texts(texts, model)
            ],
            pa.string(),
        )

    return docs.withColumn("text", _make_arrow_udf(mask_texts, "string")("text"))
