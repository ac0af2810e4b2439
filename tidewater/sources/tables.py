"""Readers for the raw input tables of a lake folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_snapshot_range(spark: SparkSession, data_dir: str, after: str, until: str) -> DataFrame:
    """Snapshot rows with ``after < partition_date <= until``, through the declared schema.

    The bounds compare as ISO date text.  An empty range is an error.  The
    range predicate is pushed to the Parquet scan (and prunes directories
    when the snapshot is laid out by ``partition_date``), and only the
    declared leaves of the nested columns are read.
    """
    if until <= after:
        raise ValueError(f"empty snapshot range: until {until!r} is not after {after!r}")
    return (spark.read.schema(schemas.SNAPSHOT).parquet(table_path(data_dir, "work_snapshot"))
            .where((F.col("partition_date") > F.lit(after)) & (F.col("partition_date") <= F.lit(until))))


def read_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deleted_works").select("work_id", "deleted_date")


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes").select("country_name", "country_code")


def read_reporting_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "reporting_exits")
            .select("country_code", F.col("last_reporting_year").cast("long"), "reason"))
