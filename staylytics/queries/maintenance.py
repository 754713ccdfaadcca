"""Queries that initialize, validate and clean up the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators import integrity
from staylytics.plans import maintenance
from staylytics.queries.defaults import AS_OF, create_scratch_warehouse
from staylytics.sources.exports import ExportSource
from staylytics.sources.schemas import STORED_TABLES


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight stored tables from their exports and return a profile of every written column."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    maintenance.create_warehouse(warehouse, ExportSource(spark, data_dir))
    return integrity.profile_columns(
        {name: warehouse.read(name) for name in STORED_TABLES}
    )


def conform_table(
    spark: SparkSession, data_dir: str, name: str = "reservations"
) -> DataFrame:
    """Conform an export to the warehouse schema by casting types, filling defaults and deriving nights."""
    return ExportSource(spark, data_dir).read_conformed(name)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate not-null, unique key, foreign key or allowed-category constraints."""
    return maintenance.check_constraints(ExportSource(spark, data_dir))


def cascade_delete(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Delete inactive properties and units, cascade to dependent rows, and return the log of affected rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    maintenance.offboard(warehouse, as_of)
    return warehouse.read(maintenance.REMOVAL_LOG)
