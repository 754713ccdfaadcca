import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylytics.llm import queries, tokens
from tests.compare import values
from tests.llm.corpus import make_documents, read_sample_documents

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "it's",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "ΟΔΟΣ",
    "İ",
    "é",
    "ß.",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.Encoder(vocabulary)


@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@settings(max_examples=200, deadline=None, database=None)
def test_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    text_array = pa.array(texts, pa.string())
    assert [ids.tolist() for ids in encoder.encode(text_array)] == list(
        map(library_ids, texts)
    )
    assert encoder.count(text_array).to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_latin_characters_match_reference_with_small_slices_and_cache(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 64)
    monkeypatch.setattr(tokens, "_REMEMBERED", 10)
    texts = [f"{char} the{char} {char}Of, a{char}." for char in map(chr, range(0x250))]
    assert [
        ids.tolist() for ids in tokens.Encoder(vocabulary).encode(pa.array(texts))
    ] == list(map(library_ids, texts))


def test_whole_token_lookup_excludes_entries_unreachable_by_merges(
    vocabulary, tmp_path
):
    definition = json.loads(vocabulary.definition)
    entries = ["a", "b", "c</w>", "ab", "bc</w>", "abc</w>"]
    merges = [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]]
    definition["model"] |= {
        "vocab": {entry: token_id for token_id, entry in enumerate(entries)},
        "merges": merges,
    }
    (tmp_path / "tiny.json").write_text(json.dumps(definition | {"added_tokens": []}))
    tiny_vocabulary = tokens.load_vocabulary(str(tmp_path / "tiny.json"))
    assert tiny_vocabulary.whole_tokens == {"c": 2, "bc": 4}
    assert tokens.Encoder(tiny_vocabulary).count(
        pa.array(["abc", "bc"])
    ).to_pylist() == [2, 1]

    (tmp_path / "other.json").write_text(json.dumps(definition | {"normalizer": None}))
    with pytest.raises(ValueError, match="word ends"):
        tokens.load_vocabulary(str(tmp_path / "other.json"))


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(
    spark, vocabulary
):
    rows = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "the end"),
        (3, "the end"),
        (4, "the " * 1_500_000),
    ]
    docs = make_documents(spark, rows).withColumn("n_tokens", F.lit("mine"))
    counts = values(
        tokens.count_tokens(docs, vocabulary), "doc_id", "n_bytes", "n_tokens"
    )
    assert counts == [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 7, 2),
        (3, 7, 2),
        (4, 6_000_000, 1_500_000),
    ]
    assert values(tokens.count_tokens(docs.limit(0), vocabulary)) == []


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir, library_ids):
    docs = read_sample_documents(sample_dir)
    lengths = [
        (doc["doc_id"], len(doc["text"].encode()), len(library_ids(doc["text"])))
        for doc in docs
    ]
    assert values(queries.token_counts(spark, sample_dir)) == sorted(
        (*row, row[2] > 2048) for row in lengths
    )
