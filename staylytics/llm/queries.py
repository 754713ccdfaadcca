"""Predefined corpus queries. Each takes a SparkSession and a data directory, and reads the full `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm import (
    exact_duplicates,
    fuzzy_lines,
    licence_model,
    licences,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    tokens,
)

CONTEXT_LENGTH = 2048
# Source weights at the start, middle and end of training, with means of 5, 2 and 1: high-weight sources
# decay, medium-weight sources peak half-way, and low-weight sources ramp up towards the end.
CURRICULUM = ((7.0, 5.0, 3.0), (1.5, 2.5, 1.5), (0.25, 0.75, 2.25))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count allocated to each document in a mix of 150% of the corpus, ordered by first use."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        docs,
        mixing.assign_schedules_round_robin(docs, CURRICULUM),
        MIX_BUDGET,
        MAX_EPOCHS,
    )
    position_cols = {
        "first_position": F.array_min("positions"),
        "last_position": F.array_max("positions"),
    }
    return (
        plan.withColumns(position_cols)
        .drop("positions")
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and its predicted and confirmed licence paragraph counts."""
    scanned = licences.scan_licences(
        read_documents(spark, data_dir), licence_model.train_default_model(spark)
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scanned.select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        F.size("findings").cast("long").alias("n_predicted"),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        F.array_max(confirmed["probability"]).alias("probability"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counted = tokens.count_tokens(
        read_documents(spark, data_dir), tokens.load_vocabulary()
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal statistics and `kept` flag."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group, in which the largest id is the one to keep."""
    return exact_duplicates.exact_duplicate_groups(read_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate component, in which the smallest id is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, data_dir))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that are near-duplicates of an earlier line in the corpus."""
    cleaned = fuzzy_lines.drop_near_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into context-length sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        docs, tokens.load_vocabulary(), packing.PackingConfig(CONTEXT_LENGTH)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece when the corpus is packed in storage order."""
    return packed_pieces(read_documents(spark, data_dir)).drop("ids")
