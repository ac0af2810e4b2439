"""Loads continue from the stored state when a lake gets new data."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater import jobs, schemas
from tidewater.plans import release_loads as rl
from tidewater.plans import works_loads as wl

RAW = "release_version int, " + ", ".join(f"{c} string" for c in schemas.RAW_RELEASE_COLUMNS)


def feed_rows(day, works):
    return [(day, json.dumps({"id": i, "title": day, "updated_date": f"{day}T00:00:00"})) for i in works]


def release_rows(version, kilos, **odd):
    base = dict(TargetRelease="AIR", FacilityInspireId="f", reportingYear="2020", Pollutant="CO", Releases=kilos,
                countryName="Germany", EPRTR_SectorCode="4", EPRTR_SectorName="s", EPRTRAnnexIMainActivity="a",
                confidentialityReason="")
    return (version, *[(base | odd).get(c, "") for c in schemas.RAW_RELEASE_COLUMNS])


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_new_parts_alone_are_loaded(spark, tiny, scheme):
    lake = scheme + tempfile.mkdtemp(prefix="tw-growing-")
    snapshot = spark.read.parquet(f"{tiny}/work_snapshot.parquet")
    days = [r[0] for r in snapshot.select("partition_date").distinct().orderBy("partition_date").collect()]
    early, late = days[len(days) // 2], days[-1]

    def add(table, df):
        df.write.mode("append").parquet(f"{lake}/{table}.parquet")

    add("work_snapshot", snapshot.where(F.col("partition_date") <= early))
    # A deletion counts for the loads that start before it, so only later ones act alike in one load and in two.
    add("deleted_works", spark.read.parquet(f"{tiny}/deleted_works.parquet").where(F.col("deleted_date") > early))
    add("api_records", spark.createDataFrame(feed_rows("2026-09-30", ["N1", "N2"]), "fetch_date string, record string"))
    add("air_release_rows", spark.createDataFrame([release_rows(2, "5")], RAW))
    first = {r.id for r in jobs.works(spark, lake, until=early).collect()}
    assert {"N1", "N2"} <= first and jobs.air_release_history(spark, lake).count() == 1
    steps = len(jobs._full_store(spark, lake).entries(wl.WORKS))

    add("work_snapshot", snapshot.where(F.col("partition_date") > early))
    add("api_records", spark.createDataFrame(feed_rows("2026-10-01", ["N2", "N3"]), "fetch_date string, record string"))
    add("air_release_rows", spark.createDataFrame(
        [release_rows(3, "6"), release_rows(4, "7", reportingYear="99999999999")], RAW))
    # Column by column what a load into empty tables gives, but for the time of loading.
    columns = [c for c in schemas.WORKS.names if c != "loaded_at"]
    grown = jobs.works(spark, lake, until=late).select(columns)
    assert [(e.step, e.watermark) for e in jobs._full_store(spark, lake).entries(wl.WORKS)[steps:]] == [
        ("snapshot", late), ("feed", "2026-10-01")]
    kept = spark.conf.get("spark.tidewater.namespace")
    spark.conf.set("spark.tidewater.namespace", f"{kept}-scratch")
    scratch = jobs.works(spark, lake, until=late).select(columns)
    spark.conf.set("spark.tidewater.namespace", kept)
    assert grown.exceptAll(scratch).count() == 0 and scratch.exceptAll(grown).count() == 0
    # Version 3 closes version 2's row; version 4 has a year out of range and is rejected.
    history = jobs.air_release_history(spark, lake).orderBy("valid_from_version").collect()
    assert [(r.releases_kg, r.valid_from_version, r.valid_to_version) for r in history] == [(5.0, 2, 3), (6.0, 3, None)]
    assert [r.problem for r in jobs.validate_release_rows(spark, lake).collect()] == ["bad year"]


def test_landing_writes_one_file_per_version(spark):
    raw = spark.createDataFrame([release_rows(v, str(k), FacilityInspireId=f"f{k}") for v in (1, 2) for k in range(50)], RAW)
    lake = tempfile.mkdtemp(prefix="tw-landing-")
    raw.repartition(6).write.parquet(f"{lake}/air_release_rows.parquet")
    landed = jobs.land_air_release(spark, lake)
    files = landed.select(F.input_file_name().alias("f"), rl.VERSION).distinct().collect()
    assert landed.count() == 100 and len(files) == 2 and all(r.f.endswith(".csv.gz") for r in files)
    with pytest.raises(ValueError, match="TargetRelease"):
        raw.drop("TargetRelease").write.parquet(f"{lake}/no/air_release_rows.parquet")
        jobs.validate_release_rows(spark, f"{lake}/no")
