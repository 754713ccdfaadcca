import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import records
from tests.llm.corpus import make_documents, apply_random_edits, random_text


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, library_ids):
    rng = random.Random(1)
    texts = [random_text(rng, 120) for _ in range(40)]
    rows = [(i, text, ("a", "b", "c", None)[i % 4]) for i, text in enumerate(texts)]
    rows += [
        (50, None, "a"),
        (51, "", None),
        (52, "spam " * 99, "a"),
        (53, texts[0].replace(" ", " | "), "a"),
    ]
    rows += [
        (60, texts[1] + "\nRead more", "b"),
        rows[2],
        (70, apply_random_edits(rng, texts[3], 1), "c"),
    ]
    rows += [(None, random_text(rng, 20_000), "a")]
    extra_columns = {
        name: F.lit("mine") for name in ("kept", "position", "row", "identity", "ids")
    }
    docs = make_documents(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long")} | extra_columns
    )

    outputs, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = records(
            docs.orderBy("_metadata.file_name", "_metadata.row_index")
        )
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(40), 60, 2, 70, None])
    assert id_counts["exact_dedup"] == id_counts["quality_rules"] - Counter([1, 2])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([70])
    assert (
        set(id_counts["source_mixing"]) <= set(id_counts["near_dedup"])
        and max(id_counts["source_mixing"].values()) == 2
    )
    mixed = outputs["source_mixing"]
    assert all(
        row["n_chars"] == len(row["text"])
        and {row[name] for name in extra_columns} == {"mine"}
        for row in mixed
    )
    segments = sorted(
        outputs["packing"],
        key=lambda segment: (segment["sequence_id"], segment["offset"]),
    )
    assert [segment["doc_id"] for segment in segments if segment["start"] == 0] == [
        row["doc_id"] for row in mixed
    ]
    assert sum(segment["length"] for segment in segments) == sum(
        len(library_ids(row["text"])) + 1 for row in mixed
    )


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    segments = corpus_pipeline.run(spark, str(tmp_path))
    assert segments.count() == 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        segments.columns
    )
