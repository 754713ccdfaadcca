"""Near-duplicate detection using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the MinHash signatures from a different offset. A text's candidate match is the neighbour
with the longest common prefix in any tree, so the search depth adapts: dense buckets use long prefixes,
and sparse ones fall back to `min_depth`. Each text is also compared with the most central text in its
buckets, which catches copies that are closer to their original than to each other. Remaining pairs that could
merge two components within a bucket are checked afterwards. Every edge is verified on the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staylytics.functions.workers import make_self_contained
from staylytics.llm.columns import text_or_empty, unpack_row, pack_row
from staylytics.llm.linking import (
    PARITY_COLUMNS,
    PARITY_BITS,
    SimilaritySpec,
    find_connected_components,
    may_be_similar,
    filter_shared_buckets,
)
from staylytics.llm.staging import stage
from staylytics.operators.joins import join_skewed_to_summary

# Number of signature values in a tree label after its bucket prefix, stored as one byte each.
_DEEPER_LEVELS = 8
# A sketch stores four bits of each MinHash value, packed sixteen values per long.
_SKETCH_BITS = 4
_VALUES_PER_WORD = 16
_SKETCH_MISS_CHANCE = 1e-6
_SHINGLES_AT_ONCE = 1024
_GOLDEN_RATIO_64 = np.uint64(0x9E37_79B9_7F4A_7C15)
_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "regions": pa.list_(pa.int64()),
        "tails": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH parameters. By default, 1 in 50,000 pairs at similarity 0.75 share no bucket; at 0.8, 1 in 8 million."""

    shingle_words: int = 5
    similarity_percent: int = 75
    trees: int = 40
    min_depth: int = 5
    seed: int = 0

    @property
    def values(self) -> int:
        return self.trees * self.min_depth


def _hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row. The hash depends on column order."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state = (state ^ column) * _GOLDEN_RATIO_64
        state ^= state >> 32
    return state


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct word shingles of a UTF-8 text as sorted 64-bit hashes.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    shingles = np.sort(
        _hash_rows(
            [word_hashes[i : len(word_hashes) - width + 1 + i] for i in range(width)]
        )
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _compute_signatures(texts: pa.Array, forest: LSHForestConfig) -> pa.Array:
    """Compute each text's shingle count, per-tree buckets (`regions`), label suffixes (`tails`) and sketch."""
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            2**32, size=forest.values, dtype=np.uint32
        )
        | 1
    )
    shingle_counts = np.zeros(len(texts), np.int64)
    minhashes = np.full((len(texts), forest.values), 2**32 - 1, np.uint32)
    for row, text in enumerate(texts):
        shingles = shingle_set(text.as_py(), forest.shingle_words).astype(np.uint32)
        shingle_counts[row] = len(shingles)
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            permuted = shingles[start : start + _SHINGLES_AT_ONCE, None] * multipliers
            np.minimum(minhashes[row], permuted.min(axis=0), out=minhashes[row])

    def hashes_at(depth: int) -> np.ndarray:
        return minhashes[
            :, (np.arange(forest.trees) * forest.min_depth + depth) % forest.values
        ].ravel()

    tree_ids = np.tile(np.arange(forest.trees, dtype=np.uint64), len(texts))
    buckets = _hash_rows([tree_ids, *map(hashes_at, range(forest.min_depth))])
    # The last byte of a little-endian long is the most significant, so store the deepest level first.
    tails = np.stack(
        [
            hashes_at(forest.min_depth + depth).astype(np.uint8)
            for depth in range(_DEEPER_LEVELS)
        ][::-1],
        1,
    )
    nibbles = np.pad(
        minhashes.astype(np.uint8) >> _SKETCH_BITS,
        [(0, 0), (0, -forest.values % _VALUES_PER_WORD)],
    )
    sketches = nibbles[:, ::2] << _SKETCH_BITS | nibbles[:, 1::2]
    list_arrays = [
        _to_int64_list_array(part, len(texts)) for part in (buckets, tails, sketches)
    ]
    return pa.StructArray.from_arrays(
        [shingle_counts, *list_arrays], fields=list(_SIGNATURE_TYPE)
    )


def _to_int64_list_array(values: np.ndarray, num_rows: int) -> pa.Array:
    longs = values.ravel().view("<i8")
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * (len(longs) // max(num_rows, 1)), longs
    )


def _prefix_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each sorted entry with its predecessor in the bucket, with their tails' common prefix length as `depth`."""
    carryover = []
    for batch in batches:
        entries = pa.Table.from_batches([*carryover, batch])
        bucket, tail, node = (
            entries[name].to_numpy() for name in ("bucket", "tail", "node")
        )
        adjacent = np.flatnonzero(bucket[1:] == bucket[:-1])
        differences = (
            (tail[adjacent] ^ tail[adjacent + 1])
            .astype(">i8")
            .view(np.uint8)
            .reshape(-1, _DEEPER_LEVELS)
        )
        depth = np.cumprod(differences == 0, axis=1).sum(axis=1)
        yield pa.record_batch(
            {"node": node[adjacent + 1], "partner": node[adjacent], "depth": depth}
        )
        carryover = [batch[-1:]]


def _find_likely_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its longest-prefix neighbour in any tree and the most frequent hub of its buckets."""
    # Range partitioning can split a large bucket. Pairs that span partitions are checked with the remaining pairs.
    sorted_members = members.select("bucket", "tail", "node").orderBy(
        "bucket", "tail", "node"
    )
    neighbours = sorted_members.mapInArrow(
        make_self_contained(_prefix_neighbours), "node long, partner long, depth long"
    )
    prefix_pairs = neighbours.groupBy("node").agg(
        F.max_by("partner", "depth").alias("partner")
    )

    # Bucket size approximates centrality: a text with more of its group's common hashes falls in larger buckets.
    with_centrality = members.withColumn(
        "centrality", F.sum("crowd").over(Window.partitionBy("node"))
    )
    hubs = with_centrality.groupBy("bucket").agg(
        F.max_by("node", "centrality").alias("hub")
    )
    hub_pairs = join_skewed_to_summary(
        members.select("bucket", "node"), hubs, ["bucket"]
    ).filter("node != hub")
    return prefix_pairs.unionByName(
        hub_pairs.groupBy("node").agg(F.mode("hub").alias("partner"))
    )


def _add_signatures(nodes: DataFrame, forest: LSHForestConfig) -> DataFrame:
    def compute_parity(texts: pa.Array) -> pa.Array:
        bitmaps = np.zeros((len(texts), PARITY_BITS // 8), np.uint8)
        for row, text in enumerate(texts):
            bits = (
                shingle_set(text.as_py(), forest.shingle_words) % PARITY_BITS
            ).astype(np.int64)
            bitmaps[row] = np.packbits(np.bincount(bits, minlength=PARITY_BITS) & 1)
        return _to_int64_list_array(bitmaps, len(texts))

    with_parity = nodes.withColumn(
        "parity",
        F.arrow_udf(make_self_contained(compute_parity), "array<long>")("text"),
    )
    parity_columns = {
        name: F.get("parity", index) for index, name in enumerate(PARITY_COLUMNS)
    }
    return with_parity.withColumns(parity_columns).drop("text", "parity")


def _sketches_agree(forest: LSHForestConfig) -> Column:
    """Build a filter on the MinHash mismatch count, to prune pairs of long texts whose bitmaps are saturated."""

    def count_mismatches(word_index: int) -> Column:
        bits = F.get("one.sketch", word_index).bitwiseXOR(
            F.get("other.sketch", word_index)
        )
        for shift in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(0x1111_1111_1111_1111))

    p_match = forest.similarity_percent / 100
    num_hashes = forest.values
    pmf = [
        math.comb(num_hashes, n) * (1 - p_match) ** n * p_match ** (num_hashes - n)
        for n in range(num_hashes + 1)
    ]
    max_mismatches = next(
        count
        for count in range(num_hashes + 1)
        if sum(pmf[count + 1 :]) <= _SKETCH_MISS_CHANCE
    )
    return (
        reduce(
            add, map(count_mismatches, range(math.ceil(num_hashes / _VALUES_PER_WORD)))
        )
        <= max_mismatches
    )


def _verify_pairs(pairs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    def is_similar(texts: pa.Array, partner_texts: pa.Array) -> pa.Array:
        results, cached_text, partner_set = [], None, None
        for text, partner_text in zip(texts, partner_texts):
            if partner_text != cached_text:
                cached_text = partner_text
                partner_set = shingle_set(partner_text.as_py(), forest.shingle_words)
            node_set = shingle_set(text.as_py(), forest.shingle_words)
            overlap = len(np.intersect1d(node_set, partner_set, assume_unique=True))
            results.append(
                100 * overlap
                >= forest.similarity_percent
                * (len(node_set) + len(partner_set) - overlap)
            )
        return pa.array(results, pa.bool_())

    return pairs.filter(
        F.arrow_udf(make_self_contained(is_similar), "boolean")("text", "partner_text")
    )


def _build_similarity_spec(forest: LSHForestConfig) -> SimilaritySpec:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_set(text.as_py(), forest.shingle_words).view(np.int64)
            for text in texts
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return SimilaritySpec(
        percent=forest.similarity_percent,
        shingles=F.arrow_udf(make_self_contained(compute_shingles), "array<long>")(
            "text"
        ),
        describe=partial(_add_signatures, forest=forest),
        screen=may_be_similar(forest.similarity_percent) & _sketches_agree(forest),
        confirm=partial(_verify_pairs, forest=forest),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 224)).alias("digest")


def _assign_components(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return `doc_id`, `digest`, `n_shingles`, `component_id` and the `kept` flag for each input row."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return _compute_signatures(texts, forest)

    text = text_or_empty().cast("binary").alias("text")
    signature_udf = F.arrow_udf(
        make_self_contained(compute_signatures),
        "n_shingles long, regions array<long>, tails array<long>, sketch array<long>",
    )
    # Materialise the rows so the generated ids are stable. Identical texts are represented by their lowest `serial`.
    rows = docs.select("doc_id", _digest(), signature_udf(text).alias("signature"))
    rows = stage(
        rows.select(
            "doc_id",
            "digest",
            "signature.*",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    distinct_texts = stage(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("serial").alias("node"))
    )
    signatures = rows.withColumnRenamed("serial", "node").join(
        distinct_texts, "node", "left_semi"
    )

    entries = signatures.select(
        "node", F.inline(F.arrays_zip("regions", "tails")).alias("bucket", "tail")
    )
    members = stage(filter_shared_buckets(entries))
    candidates = rows.selectExpr(
        "serial AS node", "digest", "n_shingles", "sketch"
    ).join(members.select("node").distinct(), "node")
    nodes = docs.select(_digest(), text).join(candidates.hint("shuffle_hash"), "digest")
    nodes = stage(nodes.drop("digest").dropDuplicates(["node"]))
    roots = find_connected_components(
        members, nodes, _find_likely_pairs(members), _build_similarity_spec(forest)
    )

    digest_roots = distinct_texts.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    rows = rows.select("doc_id", "digest", "n_shingles", "serial").join(
        digest_roots, "digest", "left"
    )
    rank = F.struct(
        F.isnull("doc_id").alias("is_unnamed"), "doc_id", "digest", "serial"
    )
    rows = rows.withColumns({"root": F.coalesce("root", "serial"), "rank": rank})
    return join_skewed_to_summary(
        rows, rows.groupBy("root").agg(F.min("rank").alias("best")), ["root"]
    ).select(
        *("doc_id", "digest", "n_shingles"),
        F.col("best.doc_id").alias("component_id"),
        (F.col("serial") == F.col("best.serial")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are compared as sets of word shingles after ASCII lower-casing. Two texts are linked if their Jaccard
    similarity is at least `similarity_percent`. `component_id` is the smallest id in the connected component.

    Null and blank texts have no shingles and are never linked. Long texts are not truncated. Null ids sort
    last. Exactly one row per component is kept, even if several share the smallest id. Other columns
    are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, forest).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all columns unchanged."""
    join_key = F.struct("doc_id", "digest").alias("identity")
    counts = (F.count_if("kept").alias("kept"), F.count("*").alias("copies"))
    duplicate_keys = stage(
        _assign_components(docs, forest)
        .groupBy(join_key)
        .agg(*counts)
        .filter("kept < copies")
    )
    rows = docs.select(pack_row(), "doc_id", _digest()).select("row", join_key)
    deduped = rows.join(duplicate_keys, "identity", "left_anti")
    # Rows with the same id and text share a join key, so the anti join drops them all. Restore one per kept key.
    kept_keys = duplicate_keys.filter("kept > 0")
    if not kept_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(kept_keys, "identity", "left_semi").dropDuplicates(["identity"])
        )
    return unpack_row(deduped)
