import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylytics.llm import queries
from staylytics.llm.packing import PackingConfig, find_optimal_cuts, pack_documents
from tests.compare import records, values
from tests.llm.corpus import make_documents, random_text, read_sample_documents


def sort_and_validate_pieces(pieces_df, sequence_length: int) -> list[dict]:
    """Return pieces sorted by sequence and offset, asserting that no sequence has gaps or overflows."""
    pieces = sorted(
        records(pieces_df), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    token_counts = Counter()
    for piece in pieces:
        assert (
            piece["offset"] == token_counts[piece["sequence_id"]]
            and piece["length"] > 0
        )
        token_counts[piece["sequence_id"]] += piece["length"]
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= sequence_length
    )
    return pieces


def token_stream(pieces: list[dict]) -> list[int]:
    return np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
@settings(deadline=None, database=None)
def test_monotonic_queue_matches_quadratic_dp_optimum(steps):
    boundaries = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = [0, *(cost for _, cost in steps)]
    min_costs = {0: 0}
    for end, penalty in zip(boundaries[1:], penalties[1:]):
        min_costs[end] = penalty + min(
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        )
    cuts = find_optimal_cuts(boundaries, penalties, 10)
    costs = [
        10 - (end - start) + penalties[boundaries.index(end)]
        for start, end in zip(cuts, cuts[1:])
    ]
    assert (cuts[0], cuts[-1], sum(costs)) == (
        0,
        boundaries[-1],
        min_costs[boundaries[-1]],
    ) and max(np.diff(cuts)) <= 10


def test_cuts_prefer_document_then_sentence_boundaries(spark, vocabulary):
    docs = make_documents(spark, [(1, "a a a a a."), (2, "a. a a a. a a a a a.")], 1)
    pieces_df = pack_documents(
        docs, vocabulary, PackingConfig(sequence_length=10, sentence_penalty=2)
    )
    assert values(pieces_df, "sequence_id", "doc_id", "start", "length") == [
        (0, 1, 0, 7),
        (1, 2, 0, 6),
        (2, 2, 6, 7),
    ]


def test_packing_preserves_tokens_and_order_for_edge_case_rows(
    spark, vocabulary, library_ids, spread_out
):
    rng = random.Random(1)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twin."),
        (3, "twin."),
        (4, "endless " * 30_000),
    ]
    rows += [(doc_id, random_text(rng, rng.randint(1, 60))) for doc_id in range(5, 80)]
    docs = make_documents(spark, rows[::-1]).withColumns(
        {"split": F.lit("mine"), "offset": F.lit("mine")}
    )
    config = PackingConfig(sequence_length=128, run_length=1000)
    pieces = sort_and_validate_pieces(
        pack_documents(docs, vocabulary, config, order=["doc_id"]), 128
    )
    assert token_stream(pieces) == [
        token for _, text in rows for token in (*library_ids(text), 1)
    ]
    doc_lengths = [
        (piece["doc_id"], piece["doc_tokens"])
        for piece in pieces
        if piece["start"] == 0
    ]
    assert doc_lengths == [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text in rows
    ]


def test_preserves_file_order_when_larger_files_are_read_first(
    spark, vocabulary, tmp_path
):
    rng = random.Random(2)
    for part, doc_ids in enumerate([range(2), range(2, 60), range(60, 70)]):
        table = pa.table(
            {"doc_id": doc_ids, "text": [random_text(rng, 30) for _ in doc_ids]}
        )
        pq.write_table(table, tmp_path / f"part-{part}.parquet")
    pieces = sort_and_validate_pieces(
        pack_documents(spark.read.parquet(str(tmp_path)), vocabulary), 2048
    )
    assert [piece["doc_id"] for piece in pieces if piece["start"] == 0] == list(
        range(70)
    )


def test_sample_is_packed_losslessly_with_low_padding(spark, sample_dir, library_ids):
    token_ids_by_doc = {
        doc["doc_id"]: [*library_ids(doc["text"]), 1]
        for doc in read_sample_documents(sample_dir)
    }
    pieces = sort_and_validate_pieces(queries.sequence_packing(spark, sample_dir), 2048)
    packed_counts = Counter()
    for piece in pieces:
        token_ids, start = token_ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert list(packed_counts.items()) == [
        (doc_id, len(token_ids)) for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert packed_counts.total() > 0.98 * 2048 * (pieces[-1]["sequence_id"] + 1)
