"""Constraint validation, column profiling and cascading deletes for file-based tables."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from staylytics.operators.joins import join_skewed_to_summary
from staylytics.sources.schemas import TABLES
from staylytics.sources.scratch import materialize

TablesByName = Mapping[str, DataFrame]

# Tables whose rows belong to a property or to one of its units.
PROPERTY_TABLES = (
    "rental_properties",
    "rental_units",
    "reservations",
    "expenses",
    "unit_availability",
    "monthly_reports",
    "owner_access",
)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _concat_key_sql(columns: Iterable[str]) -> str:
    return f"concat_ws('/', {', '.join(columns)})"


def _find_table_violations(name: str, tables: TablesByName) -> Iterator[DataFrame]:
    table, df = TABLES[name], tables[name]

    def format_violations(
        invalid_df: DataFrame, column_sql: str, rule: str, value_sql: str
    ) -> DataFrame:
        return invalid_df.selectExpr(
            f"'{name}' AS table_name",
            f"{_concat_key_sql(table.key)} AS row_key",
            f"{column_sql} AS column_name",
            f"'{rule}' AS rule",
            f"string({value_sql}) AS bad_value",
        )

    null_columns_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in table.required
    )
    incomplete = df.filter(
        " OR ".join(f"{column} IS NULL" for column in table.required)
    )
    yield format_violations(
        incomplete,
        f"explode(array_compact(array({null_columns_sql})))",
        "not_null",
        "NULL",
    )

    for key in (table.key, *table.unique):
        duplicate_keys = df.dropna(subset=key).groupBy(*key).count().filter("count > 1")
        invalid_df = (
            duplicate_keys
            if key == table.key
            else join_skewed_to_summary(df, duplicate_keys, key, "left_semi")
        )
        yield format_violations(
            invalid_df,
            f"'{'/'.join(key)}'",
            "primary_key" if key == table.key else "unique",
            _concat_key_sql(key),
        )

    for column, parent in table.references.items():
        if parent in tables:
            parent_keys = tables[parent].selectExpr(f"id AS {column}")
            orphans = df.filter(F.isnotnull(column)).join(
                parent_keys, column, "left_anti"
            )
            yield format_violations(orphans, f"'{column}'", "foreign_key", column)

    for column, values in table.allowed.items():
        yield format_violations(
            df.filter(~F.col(column).isin(*values)), f"'{column}'", "category", column
        )


def constraint_violations(tables: TablesByName) -> DataFrame:
    """Return one row for each stored row and column that violates a schema constraint.

    As in SQL, nulls do not violate unique or foreign key constraints. A foreign key is checked only
    if the referenced table is in `tables`.
    """
    return _union_all(
        violations
        for name in tables
        for violations in _find_table_violations(name, tables)
    )


def _lossless_string_sql(field: StructField) -> str:
    """Return SQL that casts a column to string. Timestamps use epoch microseconds to avoid DST ambiguity."""
    value_sql = (
        f"unix_micros({field.name})"
        if isinstance(field.dataType, TimestampType)
        else field.name
    )
    return f"string({value_sql})"


def profile_columns(tables: TablesByName) -> DataFrame:
    """Compute exact row, null and distinct counts for each column, scanning each table once."""
    columns = [(name, column) for name, df in tables.items() for column in df.columns]

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        cells = df.selectExpr(
            f"posexplode(array({', '.join(map(_lossless_string_sql, df.schema))})) AS (place, value)"
        )
        return cells.selectExpr(
            f"{columns.index((name, df.columns[0]))} + place AS column_no", "value"
        )

    frequencies = (
        _union_all(unpivot_table(name, df) for name, df in tables.items())
        .groupBy("column_no", "value")
        .count()
    )
    counts = frequencies.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        F.count("value").alias("distinct_count"),
    )
    values_sql = ", ".join(
        f"({index}, '{name}', '{column}')"
        for index, (name, column) in enumerate(columns)
    )
    column_lookup = counts.sparkSession.sql(
        f"VALUES {values_sql} AS columns(column_no, table_name, column_name)"
    )
    return column_lookup.join(counts, "column_no", "left").drop("column_no").fillna(0)


def cascade_delete(
    tables: TablesByName, property_ids: DataFrame, unit_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the `PROPERTY_TABLES` with an `action` on each row affected by deleting the given properties and units.

    Deleting a property cascades to all of its rows. Deleting a unit cascades to its availability and marks
    its remaining reservations `unit_cleared`. Both id DataFrames have an `id` column; unknown ids are ignored.
    """

    def flag_matches(
        df: DataFrame, join_key: str, ids: DataFrame, flag_column: str
    ) -> DataFrame:
        flags = ids.selectExpr(f"id AS {join_key}", f"true AS {flag_column}")
        return df.join(flags, join_key, "left")

    def select_with_action(name: str, df: DataFrame, action: Column) -> DataFrame:
        return df.select(*tables[name].columns, action.alias("action"))

    properties = flag_matches(
        tables["rental_properties"], "id", property_ids.select("id").distinct(), "gone"
    )
    deleted_property_ids = materialize(properties.filter("gone").select("id"))
    child_tables = {
        name: flag_matches(tables[name], "property_id", deleted_property_ids, "gone")
        for name in PROPERTY_TABLES
        if "property_id" in TABLES[name].references
    }
    units = flag_matches(
        child_tables["rental_units"], "id", unit_ids.select("id").distinct(), "retired"
    )
    units = units.withColumn("gone", F.expr("gone OR retired"))
    deleted_unit_ids = materialize(units.filter("gone").select("id"))
    flagged_tables = child_tables | {
        "rental_properties": properties,
        "rental_units": units,
        "reservations": flag_matches(
            child_tables["reservations"], "unit_id", deleted_unit_ids, "unit_gone"
        ),
        "unit_availability": flag_matches(
            tables["unit_availability"], "unit_id", deleted_unit_ids, "gone"
        ),
    }
    delete_action = F.when(F.col("gone"), "deleted")
    actions = {"reservations": delete_action.when(F.col("unit_gone"), "unit_cleared")}
    return {
        name: select_with_action(
            name, flagged_tables[name], actions.get(name, delete_action)
        )
        for name in PROPERTY_TABLES
    }


def apply_cascade_deletes(marked_tables: TablesByName) -> dict[str, DataFrame]:
    """Apply the actions from `cascade_delete` and return the resulting tables."""
    remaining = {
        name: df.filter("action IS DISTINCT FROM 'deleted'")
        for name, df in marked_tables.items()
    }
    remaining["reservations"] = remaining["reservations"].withColumn(
        "unit_id", F.expr("if(action IS NULL, unit_id, NULL)")
    )
    return {name: df.drop("action") for name, df in remaining.items()}


def build_removal_log(marked_tables: TablesByName) -> DataFrame:
    """Return the table, key and action of each row that `cascade_delete` marked for deletion or update."""
    return _union_all(
        df.filter("action IS NOT NULL").selectExpr(
            f"'{name}' AS table_name",
            f"{_concat_key_sql(TABLES[name].key)} AS row_key",
            "action",
        )
        for name, df in marked_tables.items()
    )
