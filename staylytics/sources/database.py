"""Read input tables directly from a SQL database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from staylytics.sources.exports import conform_table
from staylytics.sources.schemas import TABLES


def uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build predicates that partition random UUIDs evenly. Every value, including null, matches exactly one."""
    bounds = [
        f"'{i * 16**8 // num_partitions:08x}-0000-0000-0000-000000000000'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    bounded_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *bounded_predicates,
        f"{column} >= {bounds[-1]}",
    ]


@dataclass(frozen=True)
class JdbcSource:
    """JDBC alternative to `ExportSource` for seeding a warehouse. The JDBC driver must be on the classpath.

    `relations` maps each table name to a database table, or to a parenthesized, aliased subquery that
    renames its columns. UUID-keyed tables are read over `connections` parallel connections, one per key range.
    """

    spark: SparkSession
    url: str
    relations: Mapping[str, str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def has(self, name: str) -> bool:
        return name in self.relations

    def read(self, name: str) -> DataFrame:
        table = TABLES[name]
        partition_column = table.key[0]
        predicates = uuid_range_predicates(
            partition_column,
            self.connections if table.columns[partition_column] == "string" else 1,
        )
        df = self.spark.read.jdbc(
            self.url,
            self.relations[name],
            predicates=predicates,
            properties=dict(self.properties),
        )
        return conform_table(df, name)
