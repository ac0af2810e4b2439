"""Scheduled runs over small lakes built for the test from the smallest tables."""

import os
import tempfile

from pyspark.sql import functions as F

from tidewater import jobs

TABLES = ["work_snapshot", "api_records", "deleted_works", "air_release_rows", "release_folders",
          "country_codes", "reporting_exits", "run_limits", "pipeline_runs", "table_writes",
          "lineage_nodes", "lineage_edges"]


def lake_with_clean_newest_release(spark, tiny):
    """A copy of the tables whose newest release (18) is version 17 with one value revised."""
    folder = tempfile.mkdtemp(prefix="tw-lake-")
    for t in TABLES:
        df = spark.read.parquet(f"{tiny}/{t}.parquet")
        if t == "air_release_rows":
            keep = df.where(F.col("release_version") < 18)
            v18 = keep.where(F.col("release_version") == 17).withColumn("release_version", F.lit(18))
            first = v18.select("FacilityInspireId").orderBy("FacilityInspireId").first()[0]
            v18 = v18.withColumn("Releases", F.when(F.col("FacilityInspireId") == first, F.lit("123.5"))
                                 .otherwise(F.col("Releases")))
            df = keep.unionByName(v18)
        df.write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def test_weekly_release_run_applies_a_clean_release(spark, tiny):
    lake = lake_with_clean_newest_release(spark, tiny)
    steps = {r.step: (r.outcome, r.detail) for r in jobs.weekly_release_refresh(spark, lake).collect()}
    assert steps["find release"][0] == "due"
    assert steps["apply release"] == ("applied", "version 18")
    assert steps["build products"][0] in ("published", "stopped")


def test_weekly_release_run_rejects_a_broken_release(spark, tiny):
    steps = {r.step: (r.outcome, r.detail) for r in jobs.weekly_release_refresh(spark, tiny).collect()}
    assert steps["find release"][0] == "due"
    assert steps["validate release"][0] == "rejected" and "apply release" not in steps


def test_weekly_snapshot_run_loads_its_own_works_only(spark, tiny):
    kept = spark.conf.get("spark.tidewater.namespace")
    spark.conf.set("spark.tidewater.namespace", f"{kept}-weekly")
    steps = {r.step: r.outcome for r in jobs.weekly_snapshot_refresh(spark, tiny).collect()}
    others = jobs.store_for(spark, tiny, "works").entries()
    spark.conf.set("spark.tidewater.namespace", kept)
    assert steps["load snapshot"] == "loaded" and "build products" in steps and not others
