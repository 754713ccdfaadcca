import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from staylytics.llm import fuzzy_lines, linking, queries, staging
from staylytics.llm.fuzzy_lines import LineMatchingConfig, drop_near_duplicate_lines
from tests.compare import collect_by_key, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    brute_force_components,
    make_documents,
    apply_random_edits,
    random_text,
    read_sample_documents,
    shingle_set,
)
from tests.plan_checks import assert_scalable, physical_plan


def reference_dedup(texts: dict[int, str]) -> dict[int, str]:
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    roots = brute_force_components(
        {
            line_key: shingle_set(line, 8, str)
            for line_key, line in lines.items()
            if line.strip()
        },
        80,
    )
    retained_lines = [
        (line_key[0], line)
        for line_key, line in lines.items()
        if roots.get(line_key, line_key) == line_key
    ]
    return {
        doc_id: "\n".join(
            line for line_doc_id, line in retained_lines if line_doc_id == doc_id
        )
        for doc_id in texts
    }


@pytest.mark.parametrize("crowd", [0, 4096])
def test_line_dedup_matches_brute_force(spark, monkeypatch, plans, crowd):
    monkeypatch.setattr(linking, "_CROWD_MEMBERS", crowd)
    rng = random.Random(1)
    originals = [random_text(rng, rng.randint(25, 60)) for _ in range(12)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 3))
        for line in originals
        for _ in range(12)
    ]
    lines += [originals[0]] * 60 + [
        "",
        "",
        " ",
        "Ok.",
        "Ok.",
        "Ok!",
        "😀" * 9,
        "😀" * 12,
        "日本語" + originals[1],
    ]
    rng.shuffle(lines)
    texts = {i: "\n".join(lines[i::40]) for i in range(40)}
    assert dict(
        values(
            drop_near_duplicate_lines(make_documents(spark, texts.items())),
            "doc_id",
            "text",
        )
    ) == reference_dedup(texts)
    assert_no_python_udfs(plans)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = random.Random(3)
    rows = []
    expected_ids = set()
    for doc_id in range(2000):
        line = random_text(rng, rng.choice((4, 10, 60)))
        variant = line + random_text(rng, 30)[: (len(line) - 7) // 4 + doc_id % 2]
        rows.append((doc_id, f"{line}\n{variant}"))
        if 100 * len(shingle_set(line, 8, str)) >= 80 * len(
            shingle_set(variant, 8, str)
        ):
            expected_ids.add(doc_id)
    detected_ids = {
        doc_id
        for [doc_id] in values(
            drop_near_duplicate_lines(make_documents(spark, rows)).filter(
                "size(removed_lines) > 0"
            ),
            "doc_id",
        )
    }
    assert (
        detected_ids <= expected_ids
        and len(detected_ids) >= 0.999 * len(expected_ids) > 900
    )


def test_handles_nulls_long_lines_duplicate_rows_and_column_collisions(spark):
    long_line = random_text(random.Random(2), 60_000)
    rows = [
        (None, "shared line\nown"),
        (1, None),
        (2, ""),
        (3, f"{long_line}\nshared line\n{long_line} more"),
    ]
    docs = make_documents(spark, rows + [(4, "twin\ntwin")] * 2)
    docs = docs.withColumns({"removed": F.lit(1), "removed_lines": F.lit(2)})
    assert values(
        drop_near_duplicate_lines(docs), "doc_id", "text", "removed", "removed_lines"
    ) == [
        (None, "own", 1, [0]),
        (1, None, 1, []),
        (2, "", 1, []),
        (3, f"{long_line}\nshared line", 1, [2]),
        *[(4, "twin", 1, [1])] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicate_lines(make_documents(spark, [])).count() == 0


def test_sample_output_has_no_duplicate_lines(spark, sample_dir, plans):
    result = queries.fuzzy_line_dedup(spark, sample_dir)
    assert_no_python_udfs([*plans, physical_plan(result)])
    assert_scalable(plans)
    rows = collect_by_key(result, "doc_id")
    docs = read_sample_documents(sample_dir)
    output_lines = [
        line for row in rows.values() for line in row["text"].split("\n") if line
    ]
    input_lines = {line for doc in docs for line in doc["text"].split("\n")}
    assert (
        len(rows) == len(docs)
        and len(output_lines) == len(set(output_lines))
        and set(output_lines) < input_lines
    )
    assert len(output_lines) > 0.9 * len(input_lines)


def test_single_character_edit_needs_at_least_79_characters_to_match(spark):
    lines = [
        "".join(chr(0x4E00 + 100 * length + i) for i in range(length))
        for length in (78, 79)
    ]
    rows = [(len(line), f"{line}\n{line[:40]}x{line[41:]}") for line in lines]
    assert values(
        drop_near_duplicate_lines(make_documents(spark, rows)),
        "doc_id",
        "removed_lines",
    ) == [(78, []), (79, [1])]


def test_long_signature_keeps_aggregates_narrow_for_codegen(spark, plans, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    line = random_text(random.Random(4), 60)
    deduplicated = drop_near_duplicate_lines(
        make_documents(spark, [(1, f"{line}\n{line} more")]),
        LineMatchingConfig(bands=22),
    )
    assert values(deduplicated, "text") == [(line,)]
    assert (
        max(
            aggregate.count("min(")
            for plan in plans
            for aggregate in re.findall("HashAggregate.*", plan)
        )
        <= 32
    )


@pytest.mark.parametrize("bands", [2, 20])
def test_bin_minima_match_reference_including_sparse_signatures(spark, bands):
    config = LineMatchingConfig(bands=bands)
    rng = random.Random(5)
    lines = [
        "a",
        "😀" * 9,
        *(random_text(rng, n_words) for n_words in (2, 3, 5, 20, 300)),
    ]

    def reference_minima(line: str) -> list[int | None]:
        bins = [[] for _ in range(config.values)]
        for shingle in shingle_set(line, 8, str):
            digest = xxhash.xxh64_digest(shingle.encode("utf-32-be"), seed=42)
            bins[int.from_bytes(digest[:4]) * config.values >> 32].append(
                int.from_bytes(digest, signed=True)
            )
        return [min(hashes, default=None) for hashes in bins]

    signatures = fuzzy_lines._compute_bin_minima(
        fuzzy_lines._explode_lines(make_documents(spark, enumerate(lines))), config
    )
    rows = signatures.select(
        "minima", fuzzy_lines._lsh_buckets(config).alias("buckets")
    ).collect()
    assert {tuple(row.minima[: config.values]) for row in rows} == {
        tuple(reference_minima(line)) for line in lines
    }
    assert len({bucket for row in rows for bucket in row.buckets}) == bands * len(lines)


def test_signature_computation_explodes_shingles_only_once(spark):
    lines = fuzzy_lines._explode_lines(make_documents(spark, [(1, "a line of text")]))
    signatures = fuzzy_lines._compute_bin_minima(lines, LineMatchingConfig())
    assert (
        physical_plan(signatures).count("Generate ")
        == physical_plan(lines).count("Generate ") + 1
    )


def test_unique_lines_are_excluded_from_duplicate_lookup_join(spark, monkeypatch):
    rng = random.Random(6)
    joined_texts = []
    dataframe_cls = type(spark.range(0))
    docs = make_documents(
        spark,
        [(doc_id, random_text(rng, 30)) for doc_id in range(300)]
        + [(300, "twin\ntwin")],
    )

    def join_spy(df, other, on=None, how=None, original_join=dataframe_cls.join):
        if isinstance(on, list) and on == fuzzy_lines._LINE_KEY:
            joined_texts.extend(values(df, "text"))
        return original_join(df, other, on, how)

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    assert values(fuzzy_lines.find_duplicate_lines(docs), "line_no") == [(1,)]
    assert joined_texts == [("twin",)] * 2


def test_signature_staging_restores_session_conf(spark):
    original_conf = {name: spark.conf.get(name) for name in fuzzy_lines._SIGNATURE_CONF}
    staging.stage(spark.range(1), fuzzy_lines._SIGNATURE_CONF)
    assert (
        {name: spark.conf.get(name) for name in original_conf}
        == original_conf
        != fuzzy_lines._SIGNATURE_CONF
    )
