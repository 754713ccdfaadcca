"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

All logic uses row-level column expressions, so there is no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.columns import (
    WORD_PATTERN,
    let,
    pushdown_barrier,
    text_or_empty,
    unpack_row,
    pack_row,
    split_words,
)

# Common web boilerplate. Copyright and licence notices are excluded because the licence scan needs them.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Link and button labels, treated as navigation when they make up the entire line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]|[:;]\s*$"""
_MARK_RUN = r"[#*$%&!?~^=]{2,}"
_MENU_SEPARATOR = r"[|•·›]| [>/] "
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_mark_runs_per_word: float = 0.3
    max_separators_per_word: float = 0.2
    max_boilerplate_words: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a line fails, or null. Lines without words always pass."""

    def evaluate_rules(n_words: Column) -> Column:
        def exceeds_density(pattern: str, max_per_word: float) -> Column:
            return F.regexp_count(line, F.lit(pattern)) > F.greatest(
                n_words * max_per_word, F.lit(1)
            )

        is_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
        has_phrase = line.rlike(rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b")
        is_short = n_words <= rules.max_boilerplate_words
        return (
            F.when(n_words == 0, None)
            .when(
                exceeds_density(_MENU_SEPARATOR, rules.max_separators_per_word)
                | (is_short & is_label),
                "navigation",
            )
            .when(is_short & has_phrase, "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END)
                | exceeds_density(_MARK_RUN, rules.max_mark_runs_per_word),
                "punctuation",
            )
        )

    return let(F.regexp_count(line, F.lit(WORD_PATTERN)), evaluate_rules)


def _filter_duplicate_entries(entries: Column, key) -> Column:
    """Return the entries whose `key` occurs more than once, by sorting and comparing neighbours."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(F.get(ordered, i - 1)))
            | (key(entry) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(entries), keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram, in O(n log n) time.

    Integers are cheap to sort, so trigrams are first sorted by hash, with their position in the low bits.
    Only trigrams with matching hashes are then compared as strings, which makes the count exact.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [F.get(tokens, pos + offset) for offset in range(3)]

    def decode_entry(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("window"), pos.alias("at")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda pos: F.shiftleft(F.xxhash64(*trigram_at(pos)), _POSITION_BITS).bitwiseOR(
            pos.cast("long")
        ),
    )
    candidates = _filter_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, decode_entry), lambda entry: entry["window"]
    )
    positions = F.flatten(
        F.transform(
            duplicates, lambda entry: F.array(*(entry["at"] + i for i in range(3)))
        )
    )
    return F.when(F.size(tokens) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(tokens: Column) -> Column:
        lines_with_words = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_metrics)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def build_result(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        return F.struct(
            F.concat_ws("\n", passed["line"]).alias("clean_text"),
            failed.alias("removed_lines"),
        )

    checked_lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("line_no"),
            _first_failed_rule(line, rules).alias("rule"),
            line.alias("line"),
        ),
    )
    return let(checked_lines, build_result)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and a `kept` flag to each row.

    A line is removed as `navigation` if it is a menu or a button, as `boilerplate` if it is short and contains
    a boilerplate phrase, and for `punctuation` if it has no sentence terminator or too many runs such as "!!"
    or "###". `clean_text` holds the remaining lines unchanged, `removed_lines` holds each removed line with
    the rule it failed, and `lost_share` is the fraction of characters removed.

    Metrics are computed on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that
    contain a word and duplicate an earlier line) and `n_repeat_words`. `base_failed` flags text that is too
    short or too repetitive, regardless of the line rules. A document is kept unless `base_failed` is true or
    `lost_share` exceeds its threshold.

    Null text is treated as empty and rejected as too short. Long texts are not truncated. Rows are evaluated
    independently, so ids may be null or duplicated, and empty input gives empty output. Output columns
    overwrite existing columns of the same name.
    """
    text = text_or_empty()
    assessment = F.struct(
        _quality_metrics(text).alias("measures"),
        _clean_lines(text, rules).alias("cleaning"),
    )
    assessed = docs.select(
        pack_row(),
        F.length(text).alias("length"),
        pushdown_barrier(assessment).alias("found"),
    )
    assessed = assessed.select("row", "length", "found.measures.*", "found.cleaning.*")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    lost_share = (F.col("length") - F.length("clean_text")) / F.greatest(
        "length", F.lit(1)
    )
    return unpack_row(
        assessed,
        **{name: F.col(name) for name in assessed.drop("row", "length").columns},
        lost_share=lost_share,
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns and the cleaned `text`."""
    assessed = assess_quality(docs.select(pack_row(), "text"), rules)
    return unpack_row(assessed.filter("kept"), text=F.col("clean_text"))
