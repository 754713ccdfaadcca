"""Guest analytics. Guests are identified only by name; a few, such as crew desks, are hot keys across properties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.channels import (
    FLAT_COMMISSION,
    FRONT_DESK_SOURCES,
    is_source_in,
)
from staylytics.functions.dates import month_of
from staylytics.functions.money import round_half_up, total
from staylytics.operators.components import connected_components
from staylytics.operators.joins import join_skewed_to_summary
from staylytics.operators.ordering import get_top_n_rows
from staylytics.operators.scope import filter_live_reservations
from staylytics.sources.scratch import checkpoint, materialize

# Shorter names produce too many false matches at edit distance 1.
MIN_LINKED_NAME_LENGTH = 6

_SKETCH_MERGE_GROUPS = 256


def guest_stays(reservations: DataFrame) -> DataFrame:
    """Return live stays with the trimmed name as `guest`, keeping only names longer than one character."""
    return (
        filter_live_reservations(reservations)
        .withColumn("guest", F.trim("guest_name"))
        .filter("length(guest) > 1")
    )


def find_repeat_ota_guests(reservations: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top repeat guests by stays through a single indirect source, with the estimated commission paid."""
    stays = guest_stays(reservations).filter(~is_source_in(FRONT_DESK_SOURCES))
    guest_stats = stays.groupBy("guest", "source").agg(
        F.count("*").alias("stays"),
        F.max("check_in").alias("last_stay"),
        total("net_amount").alias("total_spent"),
    )
    repeat_guests = get_top_n_rows(
        guest_stats.filter("stays >= 2"),
        [F.desc("stays"), F.desc("last_stay"), "guest", "source"],
        limit,
    )
    return repeat_guests.withColumn(
        "fee_paid", round_half_up(F.col("total_spent") * FLAT_COMMISSION)
    )


def compute_ota_to_direct_conversion(reservations: DataFrame) -> DataFrame:
    """Count indirectly acquired guests by first-stay month, including how many returned and later booked direct."""
    stays = guest_stays(reservations).withColumn(
        "direct", is_source_in(FRONT_DESK_SOURCES)
    )
    daily_stats = stays.groupBy("guest", "check_in").agg(
        F.expr("min_by(direct, id) AS began_direct"),
        F.expr("bool_or(direct) AS any_direct"),
        F.expr("zeroifnull(sum(net_amount) FILTER (WHERE direct)) AS direct_revenue"),
    )
    guest_stats = daily_stats.groupBy("guest").agg(
        F.expr("min(check_in) AS first_stay"),
        F.expr("min_by(began_direct, check_in) AS began_direct"),
        F.expr("max(check_in) AS last_stay"),
        F.expr("max(check_in) FILTER (WHERE any_direct) AS last_direct_stay"),
        F.expr(
            "sum(direct_revenue) - min_by(direct_revenue, check_in) AS later_direct_revenue"
        ),
    )
    cohorts = guest_stats.filter("NOT began_direct").groupBy(
        month_of("first_stay").alias("cohort_month")
    )
    return cohorts.agg(
        F.count("*").alias("guests"),
        F.expr("count_if(last_stay > first_stay) AS returned"),
        F.expr("count_if(last_direct_stay > first_stay) AS converted"),
        total("later_direct_revenue").alias("direct_revenue"),
    )


def approx_distinct_guests(reservations: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct guests per property and year. A null key marks the total across that dimension.

    Stays are scanned once into HyperLogLog sketches, which are merged to compute the totals. At 14 bits
    the standard error is under 1%.
    """
    stays = guest_stays(reservations).filter("property_id IS NOT NULL")
    sketches = stays.groupBy("property_id", F.year("check_in").alias("stay_year")).agg(
        F.count("*").alias("stays"),
        F.hll_sketch_agg("guest", sketch_bits).alias("sketch"),
    )
    return sketches.cube("property_id", "stay_year").agg(
        F.sum("stays").alias("stays"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("guests"),
    )


def approx_frequent_guests(
    reservations: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every guest with at least `min_share` of all stays, and none below half that share.

    Each task maintains a fixed-size frequent-items sketch, which avoids shuffling the names. Counts
    may be overestimated by up to `min_share / 4` of all stays, but are never underestimated.
    """
    max_items_tracked = round(11 / min_share)
    top_k = round(2 / min_share)
    # Spark fails if a task has no sketch to combine. Add a null placeholder row so the input is never
    # empty, and repartition the few merge-group sketches into a single partition before combining them.
    placeholder_row = reservations.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "string(NULL) AS guest"
    )
    names = guest_stays(reservations).select("guest").union(placeholder_row)
    sketches = (
        names.withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("guest").alias("stays"),
            F.expr(f"approx_top_k_accumulate(guest, {max_items_tracked}) AS sketch"),
        )
        .repartition(1)
    )
    merged_sketch = sketches.selectExpr(
        "sum(stays) AS total_stays",
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
    )
    frequent_guests = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (guest, stays)",
        "total_stays",
    )
    return frequent_guests.filter(
        F.isnotnull("guest")
        & (F.col("stays") >= F.col("total_stays") * (0.8 * min_share))
    )


def count_stays_by_normalized_name(reservations: DataFrame) -> DataFrame:
    """Count `stays` per property and guest name, normalizing case and whitespace but preserving accents."""
    name_key = F.trim(F.regexp_replace(F.lower("guest_name"), "[ \t\n]+", " "))
    stays = filter_live_reservations(reservations).filter(
        "property_id IS NOT NULL AND guest_name IS NOT NULL"
    )
    stay_counts = stays.groupBy("property_id", name_key.alias("name_key")).agg(
        F.count("*").alias("stays")
    )
    return stay_counts.filter("length(name_key) >= 2")


def _filter_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Keep rows whose `digest` occurs more than once. Grouping by hash is much cheaper than grouping by text."""
    duplicate_hashes = materialize(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return df.join(duplicate_hashes, "digest", "left_semi").drop("digest")


def _find_fuzzy_match_candidates(names: DataFrame) -> DataFrame:
    """Find names that may be at edit distance 1 from another name in the same property, with no false negatives.

    A single edit affects only one third of the shorter name, so both names share the prefix and suffix
    around that segment. This requires six hashed blocking keys per name, regardless of its length.
    """
    hash_exprs = (
        f"""xxhash64(property_id, {shorter_len}, {segment}, left(name_key, int({shorter_len} * {segment} / 3)),
                     right(name_key, {shorter_len} - int({shorter_len} * {segment + 1} / 3)))"""
        for shorter_len in ("letters", "(letters - 1)")
        for segment in range(3)
    )
    blocking_keys = (
        names.withColumn("letters", F.length("name_key"))
        .filter(F.col("letters") >= MIN_LINKED_NAME_LENGTH)
        .selectExpr(
            "property_id",
            "name_key",
            f"explode(array({', '.join(hash_exprs)})) AS digest",
        )
    )
    # Materialize so the nondeterministic `serial` IDs stay stable across reads.
    return materialize(
        _filter_duplicate_hashes(blocking_keys)
        .distinct()
        .withColumn("serial", F.monotonically_increasing_id())
    )


def _build_prefix_suffix_hashes(candidates: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around each position in a name, both with and without the character there.

    Characters are hashed with their offset from the start or end and combined with a cumulative
    XOR, so no substrings are built and the work scales linearly with name length.
    """
    # Append a sentinel so that an insertion at the end of the name also has a position.
    chars = candidates.select(
        "property_id",
        "serial",
        F.posexplode(F.split(F.concat("name_key", F.lit("$")), "")).alias(
            "place", "letter"
        ),
    )
    name_window = Window.partitionBy("serial").orderBy("place")
    cumulative_window = name_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_from_end = F.max("place").over(full_window) - F.col("place")
    char_hashes = chars.withColumns(
        {
            "early": F.xxhash64("place", "letter"),
            "late": F.xxhash64(offset_from_end, "letter"),
        }
    )
    prefix_hash = F.bit_xor("early").over(cumulative_window).bitwiseXOR(F.col("early"))
    suffix_hash = (
        F.bit_xor("late")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("late").over(cumulative_window))
    )
    return char_hashes.withColumns(
        {"before": prefix_hash, "after": suffix_hash}
    ).selectExpr(
        "serial",
        "explode(array(xxhash64(property_id, before, after), xxhash64(property_id, before, after ^ late))) AS digest",
        "place",
    )


def build_fuzzy_match_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting all names at edit distance 1 within a property, without pairwise comparison.

    Names with the same prefix and suffix around a position differ by one substitution or insertion. Each such
    group is linked to a single hub name, which yields the same connected components as linking every pair.
    """
    candidates = _find_fuzzy_match_candidates(names)
    # Each prefix/suffix group is bounded by the alphabet size, regardless of the table size.
    hub = F.min("serial").over(Window.partitionBy("digest", "place")).alias("hub")
    hash_matches = (
        _build_prefix_suffix_hashes(candidates)
        .select("serial", "place", hub)
        .filter("serial != hub")
    )
    return (
        hash_matches.groupBy("serial", "hub")
        .agg(F.min("place").alias("place"))
        .join(candidates, "serial")
        .join(
            candidates.selectExpr(
                "property_id", "serial AS hub", "name_key AS hub_key"
            ),
            ["property_id", "hub"],
        )
        .withColumn(
            "rest", F.expr("greatest(length(name_key), length(hub_key)) - place - 1")
        )
        .filter(
            "left(name_key, place) = left(hub_key, place) AND right(name_key, rest) = right(hub_key, rest)"
        )
        .selectExpr(
            "property_id",
            "greatest(name_key, hub_key) AS node",
            "least(name_key, hub_key) AS parent",
        )
    )


def cluster_guest_names(reservations: DataFrame) -> DataFrame:
    """Cluster guest names within each property that are transitively connected by single-character edits."""
    name_cols = ["property_id", "name_key"]
    cluster_cols = ["property_id", "cluster_key"]
    stay_counts = checkpoint(count_stays_by_normalized_name(reservations))
    components = connected_components(
        build_fuzzy_match_edges(stay_counts), "property_id"
    ).toDF(*name_cols, "cluster_key")
    cluster_members = components.union(
        components.select(*cluster_cols, "cluster_key").distinct()
    ).join(stay_counts, name_cols)
    cluster_sizes = cluster_members.groupBy(cluster_cols).agg(
        F.count("*").alias("names"), F.sum("stays").alias("all_stays")
    )
    return stay_counts.join(
        join_skewed_to_summary(
            cluster_members.drop("stays"), cluster_sizes, cluster_cols
        ),
        name_cols,
        "left",
    ).selectExpr(
        *name_cols,
        "stays",
        "coalesce(cluster_key, name_key) AS cluster_key",
        "coalesce(names, 1) AS cluster_names",
        "coalesce(all_stays, stays) AS cluster_stays",
    )
