"""Physical-plan properties: pruning reaches the scan, and no Python runs per row."""

import contextlib
import io

import pytest

from tidewater import jobs
from tidewater.plans.research import flatten_snapshot
from tidewater.sources.tables import scan_snapshot_range


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_scan_prunes_partitions_and_leaves(spark, tiny):
    text = plan_text(flatten_snapshot(scan_snapshot_range(spark, tiny, "2026-03-31", "2026-09-23")))
    assert "GreaterThan(partition_date,2026-03-31)" in text
    assert "LessThanOrEqual(partition_date,2026-09-23)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "subfield:struct<id:string>" in read
    for unread in [",field:struct", ",domain:struct", "display_name:string,score:double"]:
        assert unread not in read


@pytest.mark.parametrize("name", ["works_by_country_year", "topic_trends", "chemical_sector_by_country_year",
                                  "reporting_coverage", "air_release_revisions", "research_vs_emissions",
                                  "land_feed_records", "validate_release_rows", "run_health",
                                  "product_catalog", "headline_findings"])
def test_no_python_in_job_plans(spark, tiny, name):
    text = plan_text(getattr(jobs, name)(spark, tiny))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert python_node not in text


def test_feed_day_merge_does_not_shuffle_works(spark, tiny):
    from pyspark.sql import functions as F

    from tidewater import schemas
    from tidewater.plans import works_loads as wl
    from tidewater.plans.research import type_feed
    from tidewater.operators.dedup import latest_per_key
    from tidewater.operators.merge import merge_upsert
    from tidewater.sources.store import now_stamp, stamp_literal
    store = jobs._full_store(spark, tiny)
    jobs.works(spark, tiny)
    landed = wl.read_landing(spark, store.latest("landing").path)
    day = type_feed(landed.where(F.col("fetch_date") == "2026-10-06"))
    changes = latest_per_key(day.drop("fetch_date"), "id", "updated_date")
    text = plan_text(merge_upsert(store.read("works", schemas.WORKS), changes, stamp_literal(now_stamp()), 10))
    assert "Exchange hashpartitioning" not in text and "BroadcastHashJoin" in text
