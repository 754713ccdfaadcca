"""Curriculum-based source mixing with weights that change during training.

A schedule gives a source's weight at evenly spaced knots from the start of training (0) to the end (1), with
linear interpolation between them. Its integral determines how many words the source supplies. Its cumulative
integral is the source's cumulative demand, whose inverse maps each word to a position in training.

Planning uses only ids and sizes. Large sources are spread across range partitions like any other rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.columns import (
    WORD_PATTERN,
    nested_literal,
    let,
    text_or_empty,
    unpack_row,
    pack_row,
)
from staylytics.llm.staging import stage, with_prefix_sums
from staylytics.operators.joins import join_skewed_to_summary


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _seeded_row_key(seed: int) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts in a reproducible random order."""
    return F.struct(
        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"), "doc_id"
    ).alias("identity")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources in `docs`, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    ranked = with_prefix_sums(sources, ["is_null", "source"], rank=F.lit(1))
    index = (F.col("rank") % len(schedules)).cast("int")
    return ranked.select(
        "source",
        F.get(nested_literal(list(schedules), "array<array<double>>"), index).alias(
            "weights"
        ),
    )


def _cumulative_integral(weights: Column) -> Column:
    """Integrate a schedule up to each knot using the trapezoidal rule, which is exact for piecewise linear curves."""
    num_segments = F.size(weights) - 1

    def append_area(areas: Column, knot: Column) -> Column:
        segment_area = (F.get(weights, knot - 1) + F.get(weights, knot)) / (
            2 * num_segments
        )
        return F.array_append(areas, F.element_at(areas, -1) + segment_area)

    return F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), append_area
    )


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the training position at which a source's cumulative demand reaches `fraction` of its total."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(weights) - 1
    demand = fraction * F.col("weight")

    def solve_in_segment(segment: Column) -> Column:
        start = F.get(weights, segment)
        slope = F.get(weights, segment + 1) - F.get(weights, segment)
        residual = (demand - F.get(areas, segment)) * num_segments
        # Solve start * x + slope * x^2 / 2 = residual, using a form that also holds when the slope is 0.
        root = F.try_divide(
            2 * residual,
            start
            + F.sqrt(F.greatest(start * start + 2 * slope * residual, F.lit(0.0))),
        )
        return (segment + F.coalesce(root, F.lit(0.0))) / num_segments

    return let(
        F.size(
            F.filter(F.slice(areas, 2, num_segments - 1), lambda area: area < demand)
        ),
        solve_in_segment,
    )


def _build_demand_curves(schedules: DataFrame) -> DataFrame:
    raw_weights = F.col("weights").cast("array<double>")
    is_valid = F.forall(
        raw_weights,
        lambda weight: weight.isNotNull() & (weight >= 0) & (weight < float("inf")),
    )
    weights = (
        F.when(
            ~is_valid | (F.size(raw_weights) == 0),
            F.raise_error("A schedule needs finite weights of 0 or more"),
        )
        .when(F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights))
        .otherwise(raw_weights)
    )
    curves = schedules.groupBy(_source_join_key()).agg(F.max(weights).alias("weights"))
    return curves.withColumn("areas", _cumulative_integral(F.col("weights")))


def _allocate_budget(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's supply (water-filling).

    Sources are exhausted in order of supply / weight. For each source, assuming all earlier ones are exhausted
    gives a candidate level in words per unit of remaining weight. The actual level is the largest candidate.
    """
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(_build_demand_curves(schedules), "origin", "left")
        .withColumn("weight", F.coalesce(F.element_at("areas", -1), F.lit(0.0)))
        .withColumn("supply", F.col("source_size") * max_epochs)
        .withColumn(
            "dry_at", F.coalesce(F.try_divide("supply", "weight"), F.lit(float("inf")))
        )
    )
    sources = stage(
        with_prefix_sums(
            sources,
            ["dry_at", "origin"],
            supplied=F.col("supply"),
            weighed=F.col("weight"),
        )
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    candidate_level = F.try_divide(
        budget * (total_size or 0) - F.col("supplied"),
        (total_weight or 0) - F.col("weighed"),
    )
    level = sources.filter("weight > 0").agg(F.max(candidate_level)).first()[0] or 0.0
    target = F.least(F.col("supply").cast("double"), level * F.col("weight"))
    return sources.select(
        "origin", "source_size", "weights", "areas", "weight", target.alias("target")
    )


def _build_mix_plan(
    docs: DataFrame, schedules: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its number of `copies` and its `positions`, one per epoch."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.groupBy(_source_join_key(), _seeded_row_key(seed), size).agg(
        F.count("*").alias("copies")
    )
    doc_sizes = stage(doc_sizes.withColumn("words", F.col("size") * F.col("copies")))

    doc_offsets = stage(
        with_prefix_sums(doc_sizes, ["identity"], ["origin"], before=F.col("words"))
        .join(_allocate_budget(doc_sizes, schedules, budget, max_epochs), "origin")
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        # Words still needed by the source's final, partial epoch when it reaches this row.
        .withColumn("lacking", F.expr("target - epochs * source_size - before"))
    )
    with_gap_fillers = join_skewed_to_summary(
        doc_offsets, _find_gap_fillers(doc_offsets), ["origin"], "left"
    )

    words = F.col("words")
    remaining = F.col("lacking")
    epochs = F.col("epochs")
    full_epoch_midpoints = F.transform(
        F.array_repeat(F.col("before") + words / 2, epochs.cast("int")),
        lambda midpoint, epoch: midpoint + epoch * F.col("source_size"),
    )
    partial_epoch_midpoint = F.when(
        remaining >= words, F.col("target") - remaining + words / 2
    ).when(F.col("identity") == F.col("closer"), F.col("target") - F.col("gap") / 2)
    midpoints = F.filter(
        F.array_append(full_epoch_midpoints, partial_epoch_midpoint),
        lambda midpoint: midpoint.isNotNull() & (words > 0),
    )
    return with_gap_fillers.withColumn(
        "positions",
        F.transform(
            midpoints,
            lambda midpoint: _inverse_cumulative_demand(midpoint / F.col("target")),
        ),
    )


def _find_gap_fillers(doc_offsets: DataFrame) -> DataFrame:
    """For each source, find the `gap` left by its partial epoch and the remaining row closest to it in size."""
    gaps = doc_offsets.filter("lacking > 0 AND lacking < words").select(
        "origin", F.col("lacking").alias("gap")
    )
    size_error = F.abs(F.col("words") - F.col("gap"))
    candidates = (
        doc_offsets.filter("lacking < words")
        .join(gaps, "origin")
        .filter(size_error < F.col("gap"))
    )
    best_fit = F.min(F.struct(size_error.alias("misfit"), "identity"))["identity"]
    return candidates.groupBy("origin").agg(
        best_fit.alias("closer"), F.max("gap").alias("gap")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the per-row sampling plan: `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `positions`.

    `schedules` has columns `source` and `weights`; a single weight is a constant schedule. Sizes are word counts.
    A total of `budget` times the corpus size is allocated to sources in proportion to their schedule integrals,
    capped at `max_epochs` epochs per source. Whole documents are sampled in an order determined by `seed`, so a
    source misses its `target` by at most half a document. `positions` holds the row's training position, from
    0 to 1, for each epoch it appears in. The result does not depend on partitioning.

    A null source is treated as its own source, and sources without a schedule contribute nothing. Null or empty
    text has size 0 and is never sampled. Ids may be null or duplicated; rows with the same id, source and text
    are all counted and sampled together. Other columns are ignored. Empty input produces empty output.
    """
    plan = _build_mix_plan(docs, schedules, budget, max_epochs, seed)
    per_row = docs.select(_seeded_row_key(seed)).join(plan, "identity")
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return per_row.select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        "positions",
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the training stream for `plan_mix`: each row once per sampled epoch, globally sorted by `position`.

    `epoch` is zero-based. Both `epoch` and `position` overwrite existing columns with the same names. Ties are
    broken by the seeded random order.
    """
    plan = _build_mix_plan(docs, schedules, budget, max_epochs, seed)
    epoch_positions = stage(
        plan.select("identity", F.posexplode("positions").alias("epoch", "position"))
    )
    stream = (
        docs.select(pack_row(), _seeded_row_key(seed))
        .join(epoch_positions, "identity")
        .orderBy("position", "identity")
    )
    return unpack_row(stream, epoch=F.col("epoch"), position=F.col("position"))
