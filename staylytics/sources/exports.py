"""Read input tables from a directory where each table is a file or subdirectory named `<table>.<format>`."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.stays import stay_nights
from staylytics.session import apply_scale_defaults
from staylytics.sources.folders import Folder
from staylytics.sources.schemas import TABLES

# Reader options for each supported file format. The CSV dialect matches SQL database dumps.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}


class TableSource(Protocol):
    """Interface for reading tables by name, implemented by export directories and warehouses."""

    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ExportSource:
    """A read-only directory of exported tables."""

    spark: SparkSession
    location: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        apply_scale_defaults(self.spark)

    def has(self, name: str) -> bool:
        return name in TABLES and Folder(self.spark, self.location).holds(
            self._file_name(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self._load(self.spark.read.schema(TABLES[name].ddl), self._file_name(name))
        return with_derived_columns(df, name)

    def read_conformed(self, name: str) -> DataFrame:
        """Read a table that may have missing columns, then validate and fill them with `conform_table`.

        A column found in any file counts as present and is null for the other files. CSV files must share one header.
        """
        declared_types = TABLES[name].columns
        source_columns = self._load(
            self.spark.read.option("mergeSchema", True), self._file_name(name)
        ).columns
        schema = ", ".join(
            f"`{column}` {declared_types.get(column, 'string')}"
            for column in source_columns
        )
        return conform_table(
            self._load(self.spark.read.schema(schema), self._file_name(name)), name
        )

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema, oldest files first."""
        reader = self.spark.readStream.schema(TABLES[name].ddl)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A plain path must be a directory, so use a glob to also match single-file tables.
        return self._load(reader, f"{{{self._file_name(name)}}}")

    def _file_name(self, name: str) -> str:
        return f"{name}.{self.file_format}"

    def _load(self, reader, file_name: str) -> DataFrame:
        reader = reader.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(f"{self.location}/{file_name}")


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table from `location` with its declared schema."""
    return ExportSource(spark, location).read(name)


def scan_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, location, name) for name in names]


def with_derived_columns(df: DataFrame, name: str) -> DataFrame:
    """Add a table's derived columns, currently only `nights` for reservations."""
    return df.withColumn("nights", stay_nights()) if name == "reservations" else df


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Conform a DataFrame from any source, such as a JDBC read, to a table's declared schema.

    A missing required column raises ValueError. Other missing columns are filled with their default, or null.
    Nulls in existing columns are preserved.
    """
    schema = TABLES[name]
    source_columns = set(df.columns)
    missing = [column for column in schema.required if column not in source_columns]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")

    def column_or_default(column: str):
        return (
            F.col(column)
            if column in source_columns
            else F.lit(schema.defaults.get(column))
        )

    typed_columns = (
        column_or_default(column).cast(data_type).alias(column)
        for column, data_type in schema.columns.items()
    )
    return with_derived_columns(df.select(*typed_columns), name)
