"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` reuses it inside array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive select expression in a generator so predicate pushdown cannot duplicate it."""
    return F.explode(F.array(value))


def nested_literal(value: list, schema: str) -> Column:
    """Convert a nested Python list to a literal column in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the `row` struct. Each of `result_cols` replaces the column of the same name or is appended."""
    field_names = df.schema["row"].dataType.names
    unpacked_cols = [
        result_cols.get(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    used_names = {name.lower() for name in field_names}
    return df.select(
        *unpacked_cols,
        *(
            col.alias(name)
            for name, col in result_cols.items()
            if name not in used_names
        )
    )
