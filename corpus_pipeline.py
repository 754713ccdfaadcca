"""Pipeline from raw documents to packed training sequences: clean, deduplicate (exact and near), mix and pack.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last
preserve their input columns. Nulls, empty and long texts, duplicate rows and empty tables are handled as
documented by each operator, and extra columns pass through unchanged regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm import exact_duplicates, mixing, near_duplicates, quality, queries
from staylytics.llm.columns import unpack_row, pack_row
from staylytics.llm.staging import stage


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or lose too much text."""
    cleaned_df = quality.clean_documents(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each connected component."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per time the curriculum samples it, in training order."""
    wrapped_df = docs.select(pack_row(), "doc_id", "source", "text")
    schedules = mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    return unpack_row(
        mixing.mix_sources(
            wrapped_df, schedules, queries.MIX_BUDGET, queries.MAX_EPOCHS
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents, in stored order, into training sequence segments with their token ids."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_rules", clean),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_transform) = STAGES
    for _, transform in intermediate_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)
