"""Helpers for cleaning free text and generating deterministic ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; U+3000 is the highest such code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace. Spark's `trim` leaves tabs and newlines."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_word(text: Column | str) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return F.regexp_substr(text, F.lit(f"[^{WHITE_SPACE}]+"))


def stable_id(namespace: str, *key_cols: Column | str) -> Column:
    """Hash a natural key into a UUID-formatted surrogate key that is stable across retries and reruns."""
    digest = F.sha2(F.concat_ws("/", F.lit(namespace), *key_cols), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
