"""Exact deduplication that handles heavy hitters before the shuffle to avoid data skew.

A Misra-Gries summary finds all potentially frequent digests. These are counted exactly and the id to keep for
each is broadcast, so duplicates of frequent texts are resolved map-side. The remaining rows are shuffled
by digest, and no digest among them accounts for more than a `support` fraction of the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.llm.columns import text_or_empty, unpack_row, pack_row
from staylytics.llm.staging import stage

# The minimum support that `freqItems` accepts, which corresponds to 10,000 counters.
DEFAULT_SUPPORT = 1e-4
# Per-partition summaries are merged in a single task, so cap their number and let each cover more rows.
_MAX_SUMMARIES = 1024


def _digest() -> Column:
    return F.sha2(text_or_empty(), 256).alias("text_sha256")


def find_heavy_hitters(
    digests_df: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return `keep_id` and `group_size` for each duplicated `text_sha256` whose share of rows exceeds `support`.

    `freqItems` is Spark's Misra-Gries summary. It uses 1 / `support` counters, which bounds the size of both
    the broadcast and the result. It has no false negatives, and the exact count removes false positives.
    """
    summary_df = digests_df.coalesce(_MAX_SUMMARIES).freqItems(["text_sha256"], support)
    candidates_df = stage(
        summary_df.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    )
    counts_df = (
        digests_df.join(F.broadcast(candidates_df), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return stage(
        counts_df.filter(F.col("group_size") > max(1, support * digests_df.count()))
    )


def _split_heavy_hitter_duplicates(
    df: DataFrame, heavy_hitters_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into known heavy-hitter duplicates and the remaining rows that still need a shuffle."""
    joined_df = df.join(F.broadcast(heavy_hitters_df), "text_sha256", "left")
    is_duplicate = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    return joined_df.filter(is_duplicate), joined_df.filter(~is_duplicate)


def _is_first_in_group() -> Column:
    return (
        F.row_number().over(
            Window.partitionBy("text_sha256").orderBy(F.desc_nulls_last("doc_id"))
        )
        == 1
    )


def exact_duplicate_groups(
    docs: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts match only if identical, regardless of length; null text is treated as empty. Each group keeps the
    row with the largest id, with null ids ranked last. Exactly one row per group is kept, even when several
    share that id. Other columns are ignored, and empty input yields empty output. Texts are read once and
    never shuffled.
    """
    digests_df = stage(docs.select("doc_id", _digest()))
    duplicates_df, remaining_df = _split_heavy_hitter_duplicates(
        digests_df, find_heavy_hitters(digests_df, support)
    )
    digest_window = Window.partitionBy("text_sha256")
    ranked_df = remaining_df.withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.coalesce("group_size", F.count("*").over(digest_window)),
            "kept": _is_first_in_group(),
        }
    )
    flagged_df = ranked_df.unionByName(duplicates_df.withColumn("kept", F.lit(False)))
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, support: float = DEFAULT_SUPPORT
) -> DataFrame:
    """Deduplicate documents using the same rules as `exact_duplicate_groups`, preserving all input columns."""
    heavy_hitters_df = find_heavy_hitters(
        stage(docs.select("doc_id", _digest())), support
    )
    _, remaining_df = _split_heavy_hitter_duplicates(
        docs.select(pack_row(), "doc_id", _digest()), heavy_hitters_df
    )
    return unpack_row(
        remaining_df.withColumn("kept", _is_first_in_group()).filter("kept")
    )
