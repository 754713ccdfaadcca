"""Join and union helpers for skewed data, where one key can account for a third of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PARTITIONS = 2**31 - 1
# Maximum 64-bit words (one per row) in a Bloom filter, so it can be broadcast regardless of key count.
_SIEVE_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by name, filling missing columns with nulls. Aggregating the result replaces outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_skewed_to_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate on the join key would reuse its own shuffle and prevent that. The `coalesce` only
    hides the partitioning from the planner, at the cost of one shuffle of the small side.
    """
    return df.join(summary.coalesce(_MAX_PARTITIONS), list(key), how)


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a row's `key`."""
    hash_sql = f"xxhash64({', '.join(key)})"
    bit_exprs = (
        f"(1L << int(({hash_sql} >> {58 - 6 * bit}) & 63))"
        for bit in range(_BLOOM_BITS_PER_KEY)
    )
    return F.pmod(F.expr(hash_sql), _SIEVE_WORDS), F.expr(" | ".join(bit_exprs))


def build_bloom_filter(df: DataFrame, *key: str) -> DataFrame:
    """Build a Bloom filter over `key` as a bounded-size DataFrame for `split_by_bloom_filter`."""
    word_index, mask = _bloom_word_and_mask(key)
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on `key`, without a shuffle.

    Only possible matches need an exact join. A fuller filter gives more false positives, but no false negatives.
    Equal keys of the same type, including nulls, fall on the same side of the split in every table.
    """
    word_index, mask = _bloom_word_and_mask(key)
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)
