"""Readers for the text formats the raw inputs arrive in: CSV lists and seeds.

Every reader passes a declared schema; none infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.operators.quality import null_counts, repeated_keys
from tidewater.sources.store import TableStore, now_stamp

TOMBSTONES = schemas.struct(("work_id", schemas.S), ("deleted_date", schemas.S))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV (plain or gzip) through a declared schema; a malformed row fails the read.

    Doubled quotes escape quotes and quoted fields may span lines.  An empty
    field is empty text, not NULL: these lists have no missing values.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("lineSep", "\n").option("nullValue", "\u0001")
            .option("mode", "FAILFAST").csv(path))


def read_tombstones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cumulative deletion list, (work_id, deleted_date) as ISO text."""
    return read_csv(spark, path, TOMBSTONES)


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup seed with declared column types."""
    return read_csv(spark, path, schema)


def import_deletion_list(store: TableStore, path: str) -> DataFrame:
    """Replace the lake's copy of the deletion list with the published CSV, and return it as stored."""
    store.write("deleted_works", read_tombstones_csv(store.spark, path), "import", None, now_stamp())
    return store.read("deleted_works", TOMBSTONES)


def load_seeds(store: TableStore, country_codes: str, reporting_exits: str) -> DataFrame:
    """The records of both seed files, with the ``seed`` that each is from.

    Country names and codes that are missing or repeated would drop or double
    rows in later lookups; they are written to the store's ``seed_problems``.
    """
    codes = read_seed_csv(store.spark, country_codes, schemas.COUNTRY_CODES)
    exits = read_seed_csv(store.spark, reporting_exits, schemas.REPORTING_EXITS)
    store.write("seed_problems", seed_problems(codes), "check", None, now_stamp())
    return (codes.withColumn("seed", F.lit("country_codes"))
            .unionByName(exits.withColumn("seed", F.lit("reporting_exits")), allowMissingColumns=True)
            .select("seed", "country_code", "country_name", "last_reporting_year", "reason"))


def seed_problems(codes: DataFrame) -> DataFrame:
    """``column_name``, ``value`` and ``rows`` of country names and codes that are null or repeated."""
    columns = ["country_name", "country_code"]
    out = null_counts(codes, columns, "").select("column_name", F.lit(None).cast("string").alias("value"),
                                                 F.col("null_rows").alias("rows"))
    for c in columns:
        out = out.unionByName(repeated_keys(codes, [c], "").select(
            F.lit(c).alias("column_name"), F.col("key_value").alias("value"), F.col("occurrences").alias("rows")))
    return out
