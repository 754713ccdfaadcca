"""Upserts as DataFrame transformations. If target rows share a key, each of them is updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_versions(
    versions: DataFrame,
    key: str,
    order_by: Sequence[str],
    first_columns: Sequence[str],
    last_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key: `first_columns` of its earliest version, `last_columns` of its latest, and a count.

    Nulls are not skipped. Map-side partial aggregation means a hot key shuffles only one row
    per task, regardless of how many versions it has.
    """
    sort_key = F.struct(*order_by)
    deduplicated = versions.groupBy(key).agg(
        F.min_by(F.struct(*first_columns), sort_key).alias("first"),
        F.max_by(F.struct(*last_columns), sort_key).alias("last"),
        F.count("*").alias("records"),
    )
    return deduplicated.select(key, "first.*", "last.*", "records")


def get_first_and_last_versions(
    versions: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest and latest version of each key, which is all a later `deduplicate_versions` needs."""
    row = F.struct(*versions.columns)
    sort_key = F.struct(*order_by)
    first_and_last = F.array(
        F.min_by(row, sort_key),
        F.when(F.min(sort_key) != F.max(sort_key), F.max_by(row, sort_key)),
    )
    return (
        versions.groupBy(key)
        .agg(F.array_compact(first_and_last).alias("ends"))
        .select(F.inline("ends"))
    )


def with_upsert_action(
    incoming: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Mark each incoming row as an `insert` or an `update`. Only the key columns of `target` are read."""
    existing_keys = target.select(*key).distinct().withColumn("action", F.lit("update"))
    return incoming.join(existing_keys, list(key), "left").fillna({"action": "insert"})


def apply_upserts(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Apply `changes` from `with_upsert_action` to `target` and return the merged table.

    An update sets only `update_columns`; an insert supplies every column. Uses a left join and a
    union instead of a full outer join, which could not broadcast a small set of changes.
    """
    updates = changes.filter("action = 'update'").select(
        *key, F.struct(*update_columns).alias("_new")
    )
    select_exprs = [
        (
            f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
            if name in update_columns
            else name
        )
        for name in target.columns
    ]
    updated_target = target.join(updates, list(key), "left").selectExpr(*select_exprs)
    return updated_target.unionByName(
        changes.filter("action = 'insert'").select(target.columns)
    )


def with_applied_action(
    merged: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Mark each row of a merged table with the action applied by `changes`: `insert`, `update` or `keep`."""
    return merged.join(changes.select(*key, "action"), list(key), "left").fillna(
        {"action": "keep"}
    )


def upsert_rows(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `incoming` into `target`, replacing matched rows in full."""
    return (
        target.join(incoming, list(key), "left_anti")
        .select(target.columns)
        .unionByName(incoming)
    )
