"""Defaults shared by the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from staylytics.sources.exports import ExportSource
from staylytics.sources.scratch import new_scratch_path
from staylytics.sources.warehouse import Warehouse

# A fixed date keeps results reproducible. Every date-dependent query accepts `as_of`.
AS_OF = date(2025, 3, 14)
PORTAL_URL = "https://portal.example"


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a new scratch warehouse seeded from the exports in `data_dir`."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), seed=ExportSource(spark, data_dir)
    )
