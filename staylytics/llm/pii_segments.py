"""Enumeration and feature extraction for candidate segments of up to `MAX_ENTITY_TOKENS` tokens.

Features are named `family=value`. Most depend only on a segment's first token, its last token, or its length and
trait bitmask, so their lookup can be vectorised. For the rest, length and traits determine at least the family.
"""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staylytics.llm.pii_patterns import extract_digits, is_ipv4, passes_luhn

MAX_ENTITY_TOKENS = 15

# A token is a sequence of word characters, or any other single non-whitespace character.
_SPACE, _NEWLINE, _WORD, _OTHER = range(4)
# Number of empty tokens appended to each text, matching the widest feature context window.
_PADDING_TOKENS = 3
_SHAPES = (
    (re.compile(r"[^\W\dA-ZÀ-Þ_]+"), "a"),
    (re.compile(r"[A-ZÀ-Þ]+"), "A"),
    (re.compile(r"\d"), "9"),
)
_PLAIN_WORD = re.compile(r"([A-ZÀ-Þ])?[a-zß-öø-ÿ]+")
_MIXED_SHAPE = re.compile(r"[aA9_]{12,}")
_DIGIT_RUN = re.compile("9+")
_TITLES = {
    "mr",
    "mrs",
    "ms",
    "mme",
    "dr",
    "dear",
    "prof",
    "herr",
    "frau",
    "sr",
    "sra",
    "name",
    "regards",
}

# A segment's traits are the bitwise OR of its tokens' flags. `PADDING` marks segments that extend outside a text.
_MARKER_BITS = {
    marker: 1 << bit
    for bit, marker in enumerate(("@", "at", "dot", ":", "-", "/", ",", "(", ")", "="))
}
_NUMBER, _CAPITAL, _LOWER, _PERIOD, _SYMBOL, _LINE_BREAK, PADDING = (
    1 << len(_MARKER_BITS) + bit for bit in range(7)
)
_CUE_MASK = _NUMBER | _MARKER_BITS["@"] | _MARKER_BITS["dot"]


class Segment(NamedTuple):
    """A candidate segment covering tokens `[first, stop)` and characters `[start, end)`."""

    first: int
    stop: int
    start: int
    end: int
    features: list[str]


class Coded(NamedTuple):
    """Dictionary-encoded per-token values. `codes` indexes `values`, so each distinct value is processed once."""

    codes: np.ndarray
    values: np.ndarray

    def map(self, function: Callable[[str], str]) -> "Coded":
        mapped = _dictionary_encode(list(map(function, self.values)))
        return Coded(mapped.codes.take(self.codes), mapped.values)

    def numbers(self, function: Callable[[str], int]) -> np.ndarray:
        return np.fromiter(map(function, self.values), np.int64, len(self.values)).take(
            self.codes
        )

    def shifted(self, offset: int) -> "Coded":
        """Return the value `offset` positions ahead of each token, wrapping around at the ends."""
        return Coded(np.roll(self.codes, -offset), self.values)

    def replaced(self, mask: np.ndarray, value: str) -> "Coded":
        return Coded(
            np.where(mask, len(self.values), self.codes), np.append(self.values, value)
        )


def _dictionary_encode(strings: list[str]) -> Coded:
    encoded = pa.array(strings, pa.large_string()).dictionary_encode()
    return Coded(
        encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)
    )


def _encode_feature(family: str, *parts: Coded) -> Coded:
    if len(parts) == 1:
        return Coded(parts[0].codes, f"{family}=" + parts[0].values)
    sizes = [len(part.values) for part in parts]
    encoded = pa.array(
        np.ravel_multi_index([part.codes for part in parts], sizes)
    ).dictionary_encode()
    values = (
        part.values[codes]
        for part, codes in zip(
            parts, np.unravel_index(encoded.dictionary.to_numpy(), sizes)
        )
    )
    return Coded(
        encoded.indices.to_numpy(),
        f"{family}=" + np.array(list(map("|".join, zip(*values))), object),
    )


def _token_shape(token: str) -> str:
    """Return the word shape: digits map to 9, letter sequences to a or A, and long mixed alphanumerics to x."""
    if match := _PLAIN_WORD.fullmatch(token):
        return "Aa" if match[1] else "a"
    for pattern, symbol in _SHAPES:
        token = pattern.sub(symbol, token)
    return (
        "x"
        if _MIXED_SHAPE.fullmatch(token) and not token[1:].isdecimal()
        else token[:40]
    )


def _traits(shape: str) -> int:
    if "9" in shape or shape == "x":
        return _NUMBER
    if shape.isalpha():
        return _CAPITAL if shape[0] == "A" else _LOWER
    return {"": PADDING, ".": _PERIOD}.get(shape, _SYMBOL)


def _char_class(char: str) -> int:
    if char.isspace():
        return _NEWLINE if char in "\r\n" else _SPACE
    return _WORD if char.isalnum() or char == "_" else _OTHER


def _tokenise(
    joined_text: str, padding: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Coded, Coded]:
    """Return each token's start, end, text and preceding whitespace. Spaces at `padding` become empty tokens."""
    chars = np.frombuffer(joined_text.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.bincount(chars)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = [
        _char_class(chr(char)) for char in np.flatnonzero(counts)
    ]
    classes = class_lookup.take(chars)
    classes[padding] = _OTHER
    in_token = classes >= _WORD
    continues = (classes == _WORD) & np.roll(classes == _WORD, 1)
    starts = np.flatnonzero(in_token & ~continues)
    ends = np.flatnonzero(in_token & ~np.roll(continues, -1)) + 1

    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts)) * 4),
        pa.py_buffer(chars[in_token]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    vocab_bytes = "\n".encode("utf-32-le").join(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    words = np.array(
        vocab_bytes.decode("utf-32-le", "surrogatepass").replace(" ", "").split("\n"),
        object,
    )

    # Treat text boundaries as line breaks.
    gaps = (starts > np.roll(ends, 1)).astype(np.int8)
    is_padding = chars[starts] == ord(" ")
    gaps[np.searchsorted(starts, np.flatnonzero(classes == _NEWLINE))] = gaps[
        is_padding | np.roll(is_padding, 1)
    ] = 2
    return (
        starts,
        ends,
        Coded(encoded.indices.to_numpy(), words),
        Coded(gaps, np.array(["", " ", "\n"], object)),
    )


def content_features(length: int, traits: int) -> tuple[list[str], list[str]]:
    """Return the features shared by all segments with this length and traits, and the families that vary."""
    shared_features = [
        "bias=",
        f"tokens={length}",
        f"marks={traits % _NUMBER}",
        f"holds={traits // _NUMBER}",
        f"cue={bool(traits & _CUE_MASK)}",
        f"broken={bool(traits & _LINE_BREAK)}",
    ]
    shape_families = [f"shape/{length}/{traits}", f"outline/{length}/{traits}"]
    numeric_families = ["digits", "checksum", "ipv4"]
    if traits & _NUMBER:
        return shared_features, shape_families + numeric_families
    return (
        shared_features + [f"no {family}=" for family in numeric_families],
        shape_families,
    )


class Tokens:
    """Concatenated tokens of a batch of texts, with segment-start (`opening`) and segment-end (`closing`) features."""

    def __init__(self, texts: Sequence[str]):
        self._offsets = np.cumsum([0, *(len(text) + _PADDING_TOKENS for text in texts)])
        padding = self._offsets[1:, None] - 1 - np.arange(_PADDING_TOKENS)
        self._starts, self._ends, words, gaps = _tokenise(
            (" " * _PADDING_TOKENS).join([*texts, ""]), padding
        )
        self.texts, self.text_starts = (
            texts,
            np.searchsorted(self._starts, self._offsets[:-1]).tolist(),
        )
        shapes = words.map(_token_shape)
        is_word = words.numbers(str.isalpha) > 0
        self._shapes, self._gaps = shapes, gaps
        has_gap = gaps.numbers(len) > 0
        starts_line = gaps.numbers(lambda gap: gap == "\n") > 0

        # Normalise words to lower case and all other tokens to their shape.
        vocab = np.array([*map(str.lower, words.values), *shapes.values], object)
        normalised = Coded(
            np.where(is_word, words.codes, len(words.values) + shapes.codes), vocab
        )
        marker_bits = normalised.numbers(lambda token: _MARKER_BITS.get(token, 0))
        self._traits = np.where(marker_bits, marker_bits, shapes.numbers(_traits))
        self._later_traits = self._traits | _LINE_BREAK * starts_line

        prev_word = normalised.replaced(np.ones_like(is_word), "")
        for lag in (3, 2, 1):
            np.copyto(
                prev_word.codes,
                np.roll(normalised.codes, lag),
                where=np.roll(is_word, lag),
            )
        prefix = shapes.map(lambda shape: shape[:2])
        initial = shapes.map(lambda shape: shape[:1])
        prev_prefix = prefix.shifted(-1).replaced(starts_line, "")
        next_prefix = prefix.replaced(starts_line, "").shifted(1)
        # Only use context beyond a neighbouring token if no whitespace separates that token from the segment.
        far_left = (
            _encode_feature("far", initial.shifted(-1), gaps)
            .shifted(-1)
            .replaced(has_gap, "")
        )
        far_right = (
            _encode_feature("far", gaps, initial)
            .shifted(1)
            .replaced(has_gap, "")
            .shifted(1)
        )
        left = _encode_feature("left", prev_prefix, gaps, prefix)
        right = _encode_feature("right", prefix, gaps.shifted(1), next_prefix)
        self.opening = [
            _encode_feature("first", normalised),
            left,
            _encode_feature("wide", left, far_left),
            _encode_feature("lead", prev_word, initial),
            _encode_feature(
                "titled",
                Coded(
                    prev_word.numbers(_TITLES.__contains__),
                    np.array(["no", "yes"], object),
                ),
                initial,
            ),
        ]
        self.closing = [
            _encode_feature("last", normalised),
            right,
            _encode_feature("wide", right, far_right),
        ]

    def __len__(self) -> int:
        return len(self._traits)

    def runs(self, first: int, stop: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each segment length with the traits of the segments of that length starting in `[first, stop)`."""
        traits = self._traits[first:stop]
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            yield length, traits
            next_traits = self._later_traits[first + length : stop + length]
            traits = traits[: len(next_traits)] | next_traits

    def segment(self, text_index: int, first: int, length: int, traits: int) -> Segment:
        """Build a segment with all its features, using offsets relative to its own text."""
        last = first + length - 1
        offset = self._offsets[text_index]
        start = int(self._starts[first] - offset)
        end = int(self._ends[last] - offset)
        shapes, gaps = (
            part.values[part.codes[first : last + 1]].tolist()
            for part in (self._shapes, self._gaps)
        )
        shape = shapes[0] + "".join(map(str.__add__, gaps[1:], shapes[1:]))
        short_shape = _DIGIT_RUN.sub("9", shape)
        values = [shape, short_shape]
        if traits & _NUMBER:
            text = self.texts[text_index][start:end]
            digits = extract_digits(text)
            has_letters = "a" in short_shape.lower()
            values += [
                (min(len(digits), 24), has_letters),
                14 <= len(digits) <= 19
                and not has_letters
                and ("right" if passes_luhn(digits) else "wrong"),
                short_shape == "9.9.9.9" and ("right" if is_ipv4(text) else "wrong"),
            ]
        features, families = content_features(length, traits)
        features += [
            f"{family}={value}" for family, value in zip(families, values, strict=True)
        ]
        features += [names[codes[first]] for codes, names in self.opening]
        features += [names[codes[last]] for codes, names in self.closing]
        first -= self.text_starts[text_index]
        return Segment(
            first, first + length, start, end, list(map(sys.intern, features))
        )

    def segments(self, text_index: int) -> list[Segment]:
        """Return all candidate segments of one text, sorted by end position."""
        first, stop = [*self.text_starts[text_index : text_index + 2], len(self)][:2]
        candidates = (
            self.segment(text_index, position, length, segment_traits)
            for length, traits in self.runs(first, stop)
            for position, segment_traits in enumerate(traits.tolist(), first)
            if not segment_traits & PADDING
        )
        return sorted(candidates, key=lambda segment: segment.stop)


def segments(text: str) -> list[Segment]:
    """Return all segments of up to `MAX_ENTITY_TOKENS` tokens, regardless of content, sorted by end position."""
    return Tokens([text]).segments(0)
