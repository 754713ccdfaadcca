"""Build connected components from MinHash buckets without materializing every pair in a bucket.

A few likely pairs per node are verified first, which connects most of a near-duplicate cluster in time linear
in its size. The remaining search covers only pairs that could still merge two components, so no necessary edge
is lost and bucket sizes are not capped. It applies a bitmap filter in the join condition, so only pairs that
pass the filter are materialized.

Pages that share a template but are not near duplicates produce oversized buckets with many components. These
buckets are pruned first, in linear time, by counting each text's shingles that occur in no other component.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.staging import stage
from staylytics.llm.union_find import find_roots
from staylytics.operators.joins import join_skewed_to_summary, union_by_name

# Each distinct shingle flips one bit in a text's parity bitmap. The 64-bit words are stored as
# separate columns, which a join reads many times faster than array elements.
PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]
PARITY_BITS = 64 * len(PARITY_COLUMNS)
_TILE_MEMBERS = 512
# Above this many members outside a bucket's largest component, counting shingles is cheaper than comparing pairs.
_CROWD_MEMBERS = 4096


class SimilaritySpec(NamedTuple):
    """Defines how an operator compares texts.

    Two texts are linked if the Jaccard similarity of their distinct `shingles` is at least `percent`.
    `describe` replaces each node's `text` with the features used by `screen`, a prefilter on pairs aliased
    as `one` and `other`. `confirm` verifies pairs using their `text` and `partner_text`.
    """

    percent: int
    shingles: Column
    describe: Callable[[DataFrame], DataFrame]
    screen: Column
    confirm: Callable[[DataFrame], DataFrame]


def may_be_similar(percent: int) -> Column:
    """Check from `n_shingles` and parity bitmaps whether `one` and `other` can reach `percent` Jaccard similarity.

    Shared shingles cancel out under XOR, so the Hamming distance is a lower bound on the number of differing
    shingles (Sandes, Teodoro and Melo, "Bitmap Filter", 2017). The filter has no false negatives.
    """
    hamming_distance = F.expr(
        " + ".join(f"bit_count(one.{word} ^ other.{word})" for word in PARITY_COLUMNS)
    )
    sizes = F.col("one.n_shingles"), F.col("other.n_shingles")
    threshold = (100 - percent) * (sizes[0] + sizes[1])
    lower_bounds = (F.abs(sizes[0] - sizes[1]), hamming_distance)
    return reduce(
        and_, ((100 + percent) * bound <= threshold for bound in lower_bounds)
    )


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose `bucket` has more than one entry, adding the bucket size as `crowd`."""
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("crowd"))
    return join_skewed_to_summary(
        entries, bucket_sizes.filter("crowd > 1").hint("shuffle_hash"), ["bucket"]
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "greatest(node, partner) AS node", "least(node, partner) AS partner"
    )
    return ordered.filter("node != partner").distinct()


def _join_pair_texts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `text` and `partner_text`. Partners are joined last because hub nodes can heavily skew that key."""
    partners = nodes.selectExpr("node AS partner", "text AS partner_text")
    return pairs.join(nodes.select("node", "text"), "node").join(partners, "partner")


def _mixed_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row includes the member's `root` and the bucket's largest component (`main`) and tile count (`tiles`).
    """
    with_roots = members.select("bucket", "node", "slack").join(roots, "node", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    bucket_stats = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", "count").alias("main"),
            F.ceil(F.sum("count") / _TILE_MEMBERS).alias("tiles"),
            (F.sum("count") - F.max("count") > _CROWD_MEMBERS).alias("is_crowd"),
            F.count("*").alias("components"),
        )
    )
    return stage(
        join_skewed_to_summary(
            with_roots,
            bucket_stats.filter("components > 1").drop("components"),
            ["bucket"],
        )
    )


def _compute_slack(nodes: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Compute `slack` per `node`. Two nodes in different components can match only if their slack sums to 0 or more.

    A similar pair may differ in at most (100 - percent) / (100 + percent) of its shingles. Slack is a text's share
    of that mismatch budget, minus the guaranteed mismatches from shingles that occur in no other component.
    """
    shingle_sets = stage(
        nodes.select("node", "root", similarity.shingles.alias("shingles"))
    )
    shingles = shingle_sets.select(
        "node", "root", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("root") == F.max("root")).alias("is_own")
    )
    slack = (100 - similarity.percent) * F.count("*") - (
        100 + similarity.percent
    ) * F.count_if("is_own")
    # Force a sort-merge join: the planner cannot estimate the exploded row count and might otherwise broadcast.
    return (
        join_skewed_to_summary(shingles, shingle_stats.hint("merge"), ["shingle"])
        .groupBy("node")
        .agg(slack.alias("slack"))
    )


def _filter_members_by_slack(
    oversized_members: DataFrame, nodes: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Keep members with enough slack to match their bucket's `hub`, the member with the highest slack."""
    node_slack = _compute_slack(
        nodes.join(oversized_members.select("node", "root").distinct(), "node"),
        similarity,
    )
    with_slack = stage(
        oversized_members.select("bucket", "node", "root").join(node_slack, "node")
    )
    hubs = with_slack.groupBy("bucket").agg(
        F.max(F.struct("slack", "node", "root")).alias("hub")
    )
    return stage(
        join_skewed_to_summary(with_slack, hubs, ["bucket"]).filter(
            "slack + hub.slack >= 0"
        )
    )


def _find_candidate_pairs(
    members: DataFrame, nodes: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Return pairs from `_mixed_members` that share a bucket, are in different components and pass the prefilter.

    Pairs within a bucket's largest component are skipped, as are pairs of other members that both have negative
    slack. Large buckets are salted into tiles, and members outside the largest component are replicated to every
    tile to distribute comparisons across the cluster. Each pair is emitted only from its lowest shared bucket.
    """
    memberships = members.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))
    features = stage(similarity.describe(nodes.join(memberships, "node")))
    # Bitmap words with no shingles default to 0. Non-nullable columns also generate far less code per comparison.
    with_features = members.join(
        features.withColumns(
            {word: F.coalesce(word, F.lit(0)) for word in PARITY_COLUMNS}
        ),
        "node",
    )
    salted = with_features.filter("root = main OR slack >= 0").withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles")
    )
    replicated = with_features.filter("root != main").withColumn(
        "tile", F.explode(F.expr("sequence(0L, tiles - 1)"))
    )
    is_same_tile = F.expr("one.bucket = other.bucket AND one.tile = other.tile")
    should_compare = F.expr(
        "one.root != other.root AND (other.root = other.main OR one.slack < 0 OR one.root < other.root)"
    )
    is_lowest_shared_bucket = F.expr(
        "one.bucket = array_min(array_intersect(one.buckets, other.buckets))"
    )
    # Nest the conditions so Spark evaluates the cheap ones first.
    is_candidate = F.when(
        should_compare, F.when(similarity.screen, is_lowest_shared_bucket)
    )
    candidates = replicated.alias("one").join(
        salted.alias("other"), is_same_tile & is_candidate
    )
    return candidates.selectExpr(
        "greatest(one.node, other.node) AS node",
        "least(one.node, other.node) AS partner",
    )


def find_connected_components(
    members: DataFrame,
    nodes: DataFrame,
    likely_pairs: DataFrame,
    similarity: SimilaritySpec,
) -> DataFrame:
    """Return each linked `node` with its component `root`. Equivalent to verifying every pair in each bucket.

    `members` has columns `bucket` and `node`; `nodes` has `node` and `text`; `likely_pairs` has the `node` and
    `partner` pairs to verify first.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return similarity.confirm(_join_pair_texts(pairs, nodes)).select(
            "node", "partner"
        )

    def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        return find_roots(
            verify_pairs(pairs).unionByName(roots.withColumnRenamed("root", "partner"))
        )

    roots = find_roots(verify_pairs(_deduplicate_pairs(likely_pairs)))
    # Slack is only computed when pruning oversized buckets. Elsewhere it defaults to 0, which prunes nothing.
    mixed = _mixed_members(members.withColumn("slack", F.lit(0)), roots)
    oversized_bucket_nodes = mixed.filter("is_crowd").select("node")
    if not oversized_bucket_nodes.isEmpty():
        # Texts in an oversized bucket also collide in many smaller buckets, so prune those too.
        buckets_to_prune = stage(
            mixed.join(oversized_bucket_nodes, "node", "left_semi")
            .select("bucket")
            .distinct()
        )
        eligible_members = _filter_members_by_slack(
            mixed.join(buckets_to_prune, "bucket"), nodes, similarity
        )
        hub_pairs = eligible_members.filter("root != hub.root").selectExpr(
            "node", "hub.node AS partner"
        )
        roots = merge_components(roots, _deduplicate_pairs(hub_pairs))
        mixed = _mixed_members(
            union_by_name(
                [mixed.join(buckets_to_prune, "bucket", "left_anti"), eligible_members]
            ),
            roots,
        )
    return merge_components(roots, _find_candidate_pairs(mixed, nodes, similarity))
