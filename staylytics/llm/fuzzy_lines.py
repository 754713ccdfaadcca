"""Corpus-wide near-duplicate line removal using only built-in Spark functions.

Exact duplicates are collapsed first. Each distinct line then gets a MinHash signature over its character
shingles, and LSH banding groups candidates into buckets. Candidate pairs are verified by exact Jaccard
similarity and clustered with union-find, and one line is kept per connected component.
"""

import random
import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.columns import (
    let,
    pushdown_barrier,
    text_or_empty,
    unpack_row,
    pack_row,
)
from staylytics.llm.linking import (
    PARITY_COLUMNS,
    SimilaritySpec,
    find_connected_components,
    may_be_similar,
    filter_shared_buckets,
)
from staylytics.llm.staging import stage
from staylytics.operators.joins import (
    join_skewed_to_summary,
    build_bloom_filter,
    split_by_bloom_filter,
)

_CHAR_BYTES = 4
# Compiling an 80-column aggregate takes the JVM a minute and up to 1 GB of off-heap memory.
_BINS_PER_ROW = 20
# Every shingle looks up a row of bins. By default, Spark's fast hash map holds only 2^16 such rows per task.
_SIGNATURE_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18"}
# Lines are keyed by two 64-bit hashes because a single hash would collide across hundreds of billions of lines.
_LINE_KEY = ["key", "second_key"]


@dataclass(frozen=True)
class LineMatchingConfig:
    """MinHash LSH settings. The defaults' expected false negative rate is 3e-5 at similarity 0.8 and 1e-9 at 0.9."""

    shingle_chars: int = 8
    similarity_percent: int = 80
    bands: int = 20
    band_values: int = 4
    seed: int = 0

    @property
    def values(self) -> int:
        return self.bands * self.band_values


def _encode_fixed_width(line: Column | str) -> Column:
    """Encode a line as UTF-32 so shingles can be sliced by byte offset without scanning from the start."""
    return F.encode(line, "UTF-32")


def _last_shingle_start(chars: Column, matching: LineMatchingConfig) -> Column:
    return F.greatest(
        F.length(chars) - matching.shingle_chars * _CHAR_BYTES + 1, F.lit(1)
    )


def _shingle_hash(chars: Column, start: Column, matching: LineMatchingConfig) -> Column:
    return F.xxhash64(F.substring(chars, start, matching.shingle_chars * _CHAR_BYTES))


def _compute_bin_minima(lines: DataFrame, matching: LineMatchingConfig) -> DataFrame:
    """Return the key, `copies` and `minima` of each distinct line.

    Uses one-permutation hashing (Li, Owen and Zhang, 2012): each shingle hashes to one bin, and each bin keeps
    its minimum hash. Deduplication leaves lines partitioned by key, so shingles are aggregated without another
    shuffle. A line's bins are split into chunks, and each shingle updates only the chunk containing its bin.
    """
    chars = F.col("chars")
    chunk_starts = range(0, matching.values, _BINS_PER_ROW)
    shingles = (
        lines.groupBy(*_LINE_KEY)
        .agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))
        .withColumn("chars", _encode_fixed_width("text"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(1), _last_shingle_start(chars, matching), F.lit(_CHAR_BYTES)
                )
            ),
        )
        .withColumn("hash", _shingle_hash(chars, F.col("start"), matching))
        .withColumn("bin", F.expr(f"int((hash >>> 32) * {matching.values} >> 32)"))
        .withColumn("slot", F.col("bin") % _BINS_PER_ROW)
        .withColumn("first_bin", F.col("bin") - F.col("slot"))
    )
    chunk = F.array(
        *(
            F.expr(f"min(hash) FILTER (WHERE slot = {slot})")
            for slot in range(_BINS_PER_ROW)
        )
    ).alias("part")
    chunks = shingles.groupBy(*_LINE_KEY, "copies", "first_bin").agg(chunk)
    # A short line may leave every bin of a chunk empty.
    empty_chunk = F.array_repeat(F.lit(None).cast("long"), _BINS_PER_ROW)
    ordered_chunks = (
        F.nvl(
            F.expr(f"any_value(part) FILTER (WHERE first_bin = {start})"), empty_chunk
        )
        for start in chunk_starts
    )
    return chunks.groupBy(*_LINE_KEY, "copies").agg(
        F.concat(*ordered_chunks).alias("minima")
    )


def _lsh_buckets(matching: LineMatchingConfig) -> Column:
    """Hash each band of `minima` to an LSH bucket.

    Each empty bin is filled by probing the others in its own fixed random order, which keeps its collision
    probability equal to the similarity (Shrivastava, "Optimal Densification", 2017).
    """
    rng = random.Random(matching.seed)

    def first_non_null_sql(probe_order: list[int]) -> str:
        bins_sql = f"CAST(array({', '.join(map(str, probe_order))}) AS array<int>)"
        return (
            f"minima[get(filter({bins_sql}, lender -> minima[lender] IS NOT NULL), 0)]"
        )

    def densify_bin(bin_no: int) -> Column:
        probe_order = [bin_no, *rng.sample(range(matching.values), matching.values)]
        # The first few probes almost always succeed, and direct indexing is much cheaper than filtering an array.
        direct_lookups = ", ".join(f"minima[{probe}]" for probe in probe_order[:5])
        # filter() scans its entire array, so try a short one first.
        return F.expr(
            f"coalesce({direct_lookups}, {first_non_null_sql(probe_order[5:17])}, {first_non_null_sql(probe_order[17:])})"
        )

    signature = list(map(densify_bin, range(matching.values)))
    return F.array(
        *(
            F.xxhash64(F.lit(band), *signature[band :: matching.bands])
            for band in range(matching.bands)
        )
    )


def _shingles(text_col: str, matching: LineMatchingConfig) -> Column:
    def hash_shingles(chars: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(chars, matching), F.lit(_CHAR_BYTES)
        )
        return F.transform(starts, lambda start: _shingle_hash(chars, start, matching))

    return let(_encode_fixed_width(text_col), hash_shingles)


def _add_signatures(nodes: DataFrame, matching: LineMatchingConfig) -> DataFrame:
    # The array functions do not support codegen, so explode a precomputed column to keep codegen for the aggregate.
    shingle_sets = nodes.select(
        "node", F.array_distinct(_shingles("text", matching)).alias("shingles")
    )
    shingles = shingle_sets.select(
        "node", F.explode_outer("shingles").alias("shingle")
    ).fillna({"shingle": 0})
    bits = shingles.selectExpr(
        "node",
        f"(shingle >> 6) & {len(PARITY_COLUMNS) - 1} AS word",
        "1L << int(shingle & 63) AS bit",
    )
    parity_aggs = (
        F.expr(f"bit_xor(bit) FILTER (WHERE word = {word}) AS {name}")
        for word, name in enumerate(PARITY_COLUMNS)
    )
    signatures = bits.groupBy("node").agg(
        F.count("*").alias("n_shingles"), *parity_aggs
    )
    return nodes.drop("text").join(signatures, "node")


def _verify_pairs(pairs: DataFrame, matching: LineMatchingConfig) -> DataFrame:
    pair_shingles = F.struct(
        *(_shingles(name, matching).alias(name) for name in ("text", "partner_text"))
    )
    shingle_cols = ("shingles.text", "shingles.partner_text")
    is_similar = 100 * F.size(F.array_intersect(*shingle_cols)).cast("long") >= (
        matching.similarity_percent * F.size(F.array_union(*shingle_cols)).cast("long")
    )
    return pairs.select(
        "node", "partner", pushdown_barrier(pair_shingles).alias("shingles")
    ).filter(is_similar)


def _build_similarity_spec(matching: LineMatchingConfig) -> SimilaritySpec:
    return SimilaritySpec(
        percent=matching.similarity_percent,
        shingles=F.array_distinct(_shingles("text", matching)),
        describe=partial(_add_signatures, matching=matching),
        screen=may_be_similar(matching.similarity_percent),
        confirm=partial(_verify_pairs, matching=matching),
    )


def _find_likely_pairs(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each line with its most frequent hub, provided it is the hub of at least two of the line's buckets.

    A bucket's hub is its most duplicated line, which is usually the original.
    """
    members_with_counts = members.join(nodes.select("node", "copies"), "node")
    hubs = members_with_counts.groupBy("bucket").agg(
        F.max_by("node", "copies").alias("hub")
    )
    collision_counts = (
        join_skewed_to_summary(members, hubs, ["bucket"])
        .filter("node != hub")
        .groupBy("node", "hub")
        .count()
    )
    return (
        collision_counts.filter("count > 1")
        .groupBy("node")
        .agg(F.max_by("hub", "count").alias("partner"))
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    fields = (
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("mark"),
    )
    return F.struct(*fields).alias("document")


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(_document_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = lines.select(
        "document", F.posexplode_outer("lines").alias("line_no", "text")
    )
    keys = {name: F.xxhash64(F.lit(name), "text") for name in _LINE_KEY}
    return lines.filter(F.ltrim("text", F.lit(string.whitespace)) != "").withColumns(
        keys
    )


def find_duplicate_lines(
    docs: DataFrame, matching: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Return the `document` and `line_no` of each duplicate line, with the retained line's location in `first`."""
    lines = _explode_lines(docs)
    # Staging materializes the nondeterministic node ids so they stay stable.
    signature_cols = {
        "buckets": _lsh_buckets(matching),
        "node": F.monotonically_increasing_id(),
    }
    signatures = stage(
        _compute_bin_minima(lines, matching).withColumns(signature_cols).drop("minima"),
        _SIGNATURE_CONF,
    )
    members = stage(
        filter_shared_buckets(
            signatures.select("node", F.explode("buckets").alias("bucket"))
        )
    )

    candidate_nodes = members.select("node", F.lit(True).alias("is_suspect")).distinct()
    candidate_keys = stage(
        signatures.drop("buckets")
        .join(candidate_nodes, "node", "left")
        .filter("is_suspect OR copies > 1")
    )
    # The Bloom filter avoids shuffling the text of most non-candidate lines a second time.
    prefiltered, _ = split_by_bloom_filter(
        lines, build_bloom_filter(candidate_keys, "key"), "key"
    )
    occurrences = prefiltered.join(candidate_keys.hint("shuffle_hash"), _LINE_KEY)
    occurrences = stage(
        occurrences.select(
            "document", "line_no", "node", F.expr("if(is_suspect, text, null) AS text")
        )
    )
    nodes = stage(
        occurrences.filter("text IS NOT NULL")
        .groupBy("node", "text")
        .agg(F.count("*").alias("copies"))
    )
    roots = find_connected_components(
        members,
        nodes.drop("copies"),
        _find_likely_pairs(members, nodes),
        _build_similarity_spec(matching),
    )

    locations = occurrences.join(roots, "node", "left").select(
        F.coalesce("root", "node").alias("root"),
        F.struct("document", "line_no").alias("place"),
    )
    first_locations = locations.groupBy("root").agg(F.min("place").alias("first"))
    return (
        join_skewed_to_summary(locations, first_locations, ["root"])
        .filter("place != first")
        .select("place.*", "first")
    )


def drop_near_duplicate_lines(
    docs: DataFrame, matching: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Remove near-duplicate lines from each row's `text` and list their line numbers in `removed_lines`.

    Each line is represented by its set of character shingles; a line shorter than the shingle size is a single
    shingle. Two lines are linked if their Jaccard similarity is at least `similarity_percent`. The first line
    of each connected component is kept, ordered by id and then line number, both within and across documents.
    Blank lines are always kept.

    Null text stays null, and long texts and lines are not truncated. Null ids sort last. Rows with the same id
    and text are treated as one document and get the same result. Empty input produces empty output. Output
    columns overwrite existing columns with the same names.
    """
    removals = (
        find_duplicate_lines(docs, matching)
        .groupBy("document")
        .agg(F.collect_set("line_no").alias("removed"))
    )
    rows = docs.select(pack_row(), _document_key()).join(
        stage(removals).hint("shuffle_hash"), "document", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")
        )
        return F.concat_ws(
            "\n", F.transform(retained_line_nos, lambda line_no: F.get(lines, line_no))
        )

    text = F.col("row.text")
    return unpack_row(
        rows,
        text=F.when(F.isnull("removed"), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        removed_lines=F.sort_array(F.coalesce("removed", F.array().cast("array<int>"))),
    )
