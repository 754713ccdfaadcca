"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples, preserving their order."""
    table = pa.Table.from_pylist(
        [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def read_sample_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a single line of `n_words` random words, in sentences of about ten words."""
    return " ".join(
        random_word(rng) + "." * (i == n_words - 1 or rng.random() < 0.1)
        for i in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_word(rng)
    return " ".join(words)


def brute_force_components(sets: dict[Hashable, set], threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component.

    Compares all pairs and links those with a Jaccard similarity of at least `threshold_pct` percent.
    """
    parent = {key: key for key in sets}

    def find_root(key: Hashable) -> Hashable:
        while parent[key] != key:
            key = parent[key]
        return key

    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((find_root(left), find_root(right)))
            parent[high] = low
    return {key: find_root(key) for key in sets}


def shingle_set(items: Sequence, width: int, key_func: Callable = tuple) -> set:
    """Return the distinct shingles of `width` items. Shorter input yields one shingle, and empty input yields none."""
    return {
        key_func(items[i : i + width])
        for i in range(max(len(items) - width + 1, min(len(items), 1)))
    }


def assert_no_python_udfs(plans: Iterable[str]) -> None:
    for plan in plans:
        assert not any(
            operator in plan for operator in ("EvalPython", "InPandas", "InArrow")
        ), plan
