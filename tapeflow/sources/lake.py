"""Lake tables: one Parquet dataset per table, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeflow.schemas import LAKE_SCHEMAS


class MissingDataError(RuntimeError):
    """A job found no input rows where it needs some."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read lake table `name` (a Parquet file or folder) under `data_dir`.

    The declared schema is applied so that column types never depend on the files. Columns that only split the
    table into folders are left out.
    """
    schema = LAKE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when a required input is empty (an O(1) probe, not a count)."""
    if df.isEmpty():
        raise MissingDataError(f"no {what} found")
    return df


def read_log_kind(spark: SparkSession, folder: str, table: str, kind: str) -> DataFrame:
    """All converted logs of one kind in a flat folder (`*__<kind>.parquet`) as one table.

    Each log file is its own Parquet file; reading them together is a union of
    the files, with the declared schema of `table`. Finding none is an error.
    """
    rows = spark.read.schema(LAKE_SCHEMAS[table]).option("pathGlobFilter", f"*__{kind}.parquet").parquet(folder)
    return require_rows(rows, f"{kind} logs in {folder}")
