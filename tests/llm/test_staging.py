import random
from collections import Counter

from pyspark.sql import functions as F

from staylytics.llm.staging import with_prefix_sums
from staylytics.llm.union_find import find_roots
from tests.compare import values


def test_prefix_sums_handle_group_spanning_partitions(spark, spread_out):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randrange(9))
        for position in range(500)
    ]
    running_totals, expected = Counter(), {}
    for group, position, amount in rows:
        expected[position] = running_totals[group]
        running_totals[group] += amount
    df = spark.createDataFrame(rows, "kind string, at int, amount long")
    assert (
        dict(
            values(
                with_prefix_sums(df, ["at"], ["kind"], before=F.col("amount")),
                "at",
                "before",
            )
        )
        == expected
    )


def test_union_find_resolves_long_chain_and_star_with_high_id_hub(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        values(
            find_roots(
                spark.createDataFrame(edges + edges[:3], "node long, partner long")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
