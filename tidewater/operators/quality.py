"""Generic data checks.  Each returns its violating rows; no rows means a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, key: list[str], model: str) -> DataFrame:
    """Key values that occur more than once; keys with a NULL part are skipped.

    Grouped on the key columns themselves (partial aggregation map-side);
    the parts are joined with '|' only for the report.
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                    "occurrences"))


def null_counts(df: DataFrame, columns: list[str], model: str) -> DataFrame:
    """Columns with NULLs and how many, from one aggregate pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns
    ])).alias("_c")).select("_c.*")
    return (stacked.where(F.col("null_rows") > 0)
            .select(F.lit(model).alias("model"), "column_name", "null_rows"))


def unaccepted_values(df: DataFrame, column: str, accepted: list[str], model: str) -> DataFrame:
    """Values outside ``accepted`` (exact, case-sensitive) and how many rows hold each; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    "value", "rows"))


def out_of_range(df: DataFrame, column: str, low: float, high: float, model: str) -> DataFrame:
    """Values outside ``[low, high]`` and how many rows hold each; NULL passes."""
    v = F.col(column).cast("double")
    return (df.where(v.isNotNull() & ~v.between(low, high))
            .groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    "value", "rows"))


def contract_problems(spark: SparkSession, df: DataFrame, contract: list[tuple[str, str]],
                      required: list[str], product: str) -> DataFrame:
    """Missing, extra and mistyped columns (from the schema alone) and NULLs in required columns."""
    schema = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = dict(contract)
    problems = [(c, "missing") for c in declared if c not in schema]
    problems += [(c, "extra") for c in schema if c not in declared]
    problems += [(c, "type") for c, t in declared.items() if c in schema and schema[c] != t]
    listed = spark.createDataFrame(
        [(product, c, p) for c, p in problems],
        T.StructType([T.StructField("product", T.StringType()),
                      T.StructField("column_name", T.StringType()),
                      T.StructField("problem", T.StringType())]))
    checkable = [c for c in required if c in schema]
    if not checkable:
        return listed
    nulls = (null_counts(df, checkable, product)
             .select(F.col("model").alias("product"), "column_name", F.lit("nulls").alias("problem")))
    return listed.unionByName(nulls)
