"""Token counting that skips byte-pair merges wherever a lookup is verified to give the same result.

Vocabulary membership is not sufficient, because the merge order may split a string into different tokens.
Each vocabulary entry is therefore encoded once before the job, and used for lookups only if it encodes to itself.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from staylytics.functions.workers import make_self_contained
from staylytics.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# Normalizers and pre-tokenizer pattern for end-of-word BPE. Neither operates across whitespace boundaries.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Fast path: Latin letters and trailing punctuation, which pre-tokenize to the lowercased letters and the punctuation.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[!#$%&*,.:;?|]*)$"
_SLICE_BYTES = 4 << 20
_REMEMBERED = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and an id lookup for the pre-tokens verified to encode to a single token."""

    definition: str
    whole_tokens: dict[str, int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load an end-of-word BPE tokenizer, by default from `$TOKENIZER_DIR`, and build its single-token lookup.

    The result is serialized with the tasks, so executors do not need a copy of the file.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    splitters = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    suffix = config["model"].get("end_of_word_suffix")
    splits_words = splitters[0].get("pattern") == {"Regex": _PRE_TOKENIZER_PATTERN}
    if not (
        suffix
        and splits_words
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
    ):
        raise ValueError(
            "Expected a lower-casing BPE tokenizer with word ends, which drops white space"
        )

    model = Tokenizer.from_str(definition).model
    whole_tokens = {}
    for token, token_id in config["model"]["vocab"].items():
        pre_token = token.removesuffix(suffix)
        if [merged.id for merged in model.tokenize(pre_token)] == [token_id]:
            whole_tokens[pre_token] = token_id
    return Vocabulary(definition, whole_tokens)


class Encoder:
    """Encodes a task's texts in size-bounded slices, tokenizing each distinct word once per slice."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._merge = self.tokenizer.model.tokenize
        self._whole = {
            pre_token: _pack_ids([token_id])
            for pre_token, token_id in vocabulary.whole_tokens.items()
        }
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.large_binary())
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content: _pack_ids([token_id])
            for token_id, token in added_tokens.items()
        }
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        )
        to_byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_level = [to_byte_level(chr(code))[0][0] for code in range(256)]

    def _pre_token_ids(self, pre_token: str) -> bytes:
        return self._whole.get(pre_token) or _pack_ids(
            [token.id for token in self._merge(pre_token)]
        )

    def _latin_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode a batch of pre-tokens. The task caches the first ones it sees, which cover the frequent ones."""
        indices = pc.index_in(pre_tokens, self._seen)
        misses = pre_tokens.filter(indices.is_null()).dictionary_encode()
        new_ids = [
            self._pre_token_ids(
                text if text.isascii() else text.translate(self._byte_level)
            )
            for text in misses.dictionary.to_numpy(zero_copy_only=False)
        ]
        indices = pc.replace_with_mask(
            indices.cast("int64"),
            indices.is_null(),
            pc.add(misses.indices, len(self._seen)),
        )
        known_ids = pa.concat_arrays(
            [self._seen_ids, pa.array(new_ids, pa.large_binary())]
        )
        self._seen = pa.concat_arrays([self._seen, misses.dictionary])[:_REMEMBERED]
        self._seen_ids = known_ids[:_REMEMBERED]
        return known_ids.take(indices)

    def _any_word_ids(self, word: str) -> bytes:
        """Encode a word in any script using the tokenizer's own normalizer and pre-tokenizer."""
        ids = []
        for part in self._around_special.split(word):
            if part in self._special:
                ids.append(self._special[part])
            else:
                splits = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                    self.tokenizer.normalizer.normalize_str(part)
                )
                ids.extend(self._pre_token_ids(pre_token) for pre_token, _ in splits)
        return b"".join(ids)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(words, _PLAIN_WORD)
        letters, punctuation = (part.fill_null("") for part in parts.flatten())
        ids = self._latin_ids(pa.concat_arrays([pc.utf8_lower(letters), punctuation]))
        plain_ids = pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], pa.scalar(b"", ids.type)
        )
        fallback_ids = [
            self._any_word_ids(word)
            for word in words.filter(parts.is_null()).to_pylist()
        ]
        return pc.replace_with_mask(
            plain_ids, parts.is_null(), pa.array(fallback_ids, ids.type)
        )

    def _slices(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (token ids per distinct word, dictionary index per word, word offset per text) for each slice."""
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            words = pc.ascii_split_whitespace(texts[start:end].cast(pa.string()))
            encoded = words.flatten().dictionary_encode()
            yield self._word_ids(
                encoded.dictionary
            ), encoded.indices.to_numpy(), words.offsets.to_numpy()

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text without materializing its id sequence."""
        counts = [
            np.diff(_token_starts(*encoded_slice))
            for encoded_slice in self._slices(texts)
        ]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        for ids, word_indices, word_offsets in self._slices(texts):
            starts = _token_starts(ids, word_indices, word_offsets)
            flat_ids = np.frombuffer(
                ids.take(word_indices).buffers()[2] or b"", ID_TYPE, starts[-1]
            )
            yield from np.split(flat_ids, starts[1:-1])


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _token_starts(
    ids: pa.Array, word_indices: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    lengths = pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
    return np.concatenate([[0], np.cumsum(lengths[word_indices])])[word_offsets]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, which exactly matches the tokenizer library's count without added tokens.

    A special token's string within a text counts as that token. Null text is treated as empty, and long texts
    are not truncated. Rows are processed independently without a shuffle, so ids may be null or duplicated, and
    empty input gives empty output. Both output columns overwrite existing columns of the same name.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(vocabulary)
            yield encoder.count(texts)

    text = text_or_empty()
    n_tokens = F.arrow_udf(make_self_contained(count), "long")(text)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens}
    )
