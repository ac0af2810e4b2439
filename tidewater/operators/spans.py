"""Runs of consecutive integers (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The dash between the ends of a run: an en dash (U+2013).
RUN_DASH = "–"


def year_spans(df: DataFrame, group: list[str], year: str) -> DataFrame:
    """Per group, its years as runs of consecutive years: '2018, 2023–2024'.

    Years of one run share ``year - row_number()``, so a window numbers
    the years, a grouped min/max closes each run, and the runs are joined
    in order.  Only the (few) runs of a group are collected, never its rows.
    """
    years = df.select(*group, F.col(year).cast("long").alias("_y")).distinct()
    order = Window.partitionBy(*group).orderBy("_y")
    runs = (years.withColumn("_island", F.col("_y") - F.row_number().over(order))
            .groupBy(*group, "_island").agg(F.min("_y").alias("_from"), F.max("_y").alias("_to")))
    text = F.when(F.col("_from") == F.col("_to"), F.col("_from").cast("string")).otherwise(
        F.concat(F.col("_from").cast("string"), F.lit(RUN_DASH), F.col("_to").cast("string")))
    return (runs.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_from"), text.alias("t")))).alias("_r"))
            .select(*group, F.array_join(F.transform("_r", lambda r: r["t"]), ", ").alias("spans")))
