"""Order-preserving packing of documents into training sequences.

Cutting the token stream has no penalty at a document boundary, a small one at a sentence boundary, and a
large one inside a very long sentence. Dynamic programming picks the cuts that minimise padding plus penalties.
Padding is linear in a window's start, so the best start is a sliding-window minimum, which a
monotonic queue provides in constant time.

Each task packs the file splits it reads in runs of bounded length, so no text is shuffled. The trade-off
is at most one partially filled sequence per run.
"""

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.workers import make_self_contained
from staylytics.llm.columns import text_or_empty
from staylytics.llm.staging import stage, with_prefix_sums
from staylytics.llm.tokens import ID_TYPE, Encoder, Vocabulary

_SENTENCE_END_TOKEN = re.compile(r"""[.!?]["')\]]*</w>$""")
_PIECES_SCHEMA = "split string, doc_id long, start long, length long, ids binary, doc_tokens long, sequence long, offset long"


@dataclass(frozen=True)
class PackingConfig:
    """Packing parameters. Lengths are in tokens. A penalty is the number of padding tokens a cut is equivalent to."""

    sequence_length: int = 2048
    end_of_document: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 96
    run_length: int = 2_000_000

    @property
    def longest_sentence(self) -> int:
        """Sentence length limit, in tokens. Longer sentences may also be cut at each multiple of it."""
        return max(1, self.sequence_length // 32)


def find_optimal_cuts(
    boundaries: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost subset of `boundaries`, including both ends, spaced at most `max_length` apart.

    A window from a to b costs `max_length - (b - a)` plus the penalty at b. Adjacent boundaries must
    be within `max_length`. Ties are broken by the latest start, so earlier windows are filled first.
    """
    backpointers = [0] * len(boundaries)
    # Monotonic queue of candidate starts as (cumulative cost + position, position, index), increasing in all three.
    starts = deque([(boundaries[0], boundaries[0], 0)])
    for index in range(1, len(boundaries)):
        position = boundaries[index]
        while position - starts[0][1] > max_length:
            starts.popleft()
        min_key, _, backpointers[index] = starts[0]
        key = min_key + max_length + penalties[index]
        while starts and starts[-1][0] >= key:
            starts.pop()
        starts.append((key, position, index))

    path = [len(boundaries) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return [boundaries[index] for index in reversed(path)]


def _choose_cuts(
    sentence_ends: np.ndarray, doc_bounds: np.ndarray, config: PackingConfig
) -> np.ndarray:
    natural_bounds = np.sort(np.concatenate([sentence_ends, doc_bounds]))
    extra_counts = (np.diff(natural_bounds) - 1) // config.longest_sentence
    steps = (
        np.arange(extra_counts.sum())
        - np.repeat(np.cumsum(extra_counts) - extra_counts, extra_counts)
        + 1
    )
    mid_sentence_bounds = (
        np.repeat(natural_bounds[:-1], extra_counts) + steps * config.longest_sentence
    )

    boundaries = np.sort(np.concatenate([natural_bounds, mid_sentence_bounds]))
    penalties = np.full(len(boundaries), config.sentence_penalty)
    penalties[np.searchsorted(boundaries, mid_sentence_bounds)] = (
        config.mid_sentence_penalty
    )
    penalties[np.searchsorted(boundaries, doc_bounds)] = 0
    return np.array(
        find_optimal_cuts(
            boundaries.tolist(), penalties.tolist(), config.sequence_length
        )
    )


def _pack_run(
    run: list[tuple], ends_sentence: np.ndarray, config: PackingConfig
) -> dict[str, Sequence]:
    """Pack a run of (split, doc_id, ids) tuples and return its pieces, with sequences numbered from 0."""
    splits, doc_ids, documents = zip(*run)
    end_marker = np.array([config.end_of_document], ID_TYPE)
    stream = np.concatenate([part for ids in documents for part in (ids, end_marker)])
    doc_bounds = np.cumsum([0, *(len(ids) + 1 for ids in documents)])
    is_sentence_end = ends_sentence[stream]
    # Keep the end marker attached to the document's last sentence.
    is_sentence_end[doc_bounds[1:] - 1] = is_sentence_end[doc_bounds[1:] - 2] = False
    cuts = _choose_cuts(np.flatnonzero(is_sentence_end) + 1, doc_bounds, config)

    piece_bounds = np.union1d(cuts, doc_bounds)
    doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_bounds[:-1], "right") - 1
    return {
        "split": pa.repeat(splits[0], len(doc_indices)),
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
        "start": piece_bounds[:-1] - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "ids": pa.array(
            [piece.tobytes() for piece in np.split(stream, piece_bounds[1:-1])],
            pa.binary(),
        ),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "sequence": sequence_indices,
        "offset": piece_bounds[:-1] - cuts[sequence_indices],
    }


def _iter_runs(documents: Iterator[tuple], run_length: int) -> Iterator[list[tuple]]:
    run, token_count = [], 0
    for document in documents:
        run.append(document)
        token_count += len(document[-1]) + 1
        if token_count >= run_length:
            yield run
            run, token_count = [], 0
    if run:
        yield run


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    vocab = encoder.tokenizer.get_vocab()
    ends_sentence = np.zeros(max(config.end_of_document, *vocab.values()) + 1, bool)
    ends_sentence[
        [
            token_id
            for token, token_id in vocab.items()
            if _SENTENCE_END_TOKEN.search(token)
        ]
    ] = True
    documents = chain.from_iterable(
        zip(
            batch["split"].to_pylist(),
            batch["doc_id"].to_pylist(),
            encoder.encode(batch["text"]),
        )
        for batch in batches
    )
    sequence_counts = Counter()
    for split, split_docs in groupby(documents, itemgetter(0)):
        for run in _iter_runs(split_docs, config.run_length):
            pieces = _pack_run(run, ends_sentence, config)
            pieces["sequence"] += sequence_counts[split]
            sequence_counts[split] = pieces["sequence"][-1] + 1
            yield pa.record_batch(pieces)


def _split_name(docs: DataFrame) -> Column:
    """Build a key that identifies each row's input split and sorts in row order.

    Spark reads the largest files first, so partition order does not match row order for file-based tables.
    """
    partition = F.format_string("%010d", F.spark_partition_id())
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return partition
    return F.format_string(
        "%s %019d %s", metadata["file_path"], metadata["file_block_start"], partition
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Pack documents into training sequences, returning one row per document piece.

    The output columns are `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.
    Each document is encoded as its token ids followed by `end_of_document`; `ids` stores a piece's tokens as
    little-endian 32-bit integers. Sequences are numbered from 0 and filled contiguously from offset 0.
    Documents are sorted by `order` if given, and otherwise stay in storage order: by file name, then by row.

    A null or empty text produces only the end marker, and a long text spans as many sequences as needed.
    Every row is packed, even with a null or duplicate id; ties in `order` are broken by id and text hash.
    Other columns are ignored, and empty input produces empty output.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from _pack_partition(
                chain([first_batch], batches), Encoder(vocabulary), config
            )

    if order:
        docs = stage(
            docs.orderBy(*order, "doc_id", F.xxhash64("text")).select("doc_id", "text")
        )
    make_self_contained(Encoder)
    rows = docs.select(
        _split_name(docs).alias("split"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    pieces = stage(rows.mapInArrow(make_self_contained(pack_batches), _PIECES_SCHEMA))

    sequence_counts = pieces.groupBy("split").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    split_offsets = stage(
        with_prefix_sums(sequence_counts, ["split"], earlier=F.col("sequences"))
    )
    sequence_id = (F.col("earlier") + F.col("sequence")).alias("sequence_id")
    with_offsets = pieces.join(split_offsets, "split")
    return with_offsets.select(
        "doc_id", "start", "length", "ids", "doc_tokens", sequence_id, "offset"
    )
