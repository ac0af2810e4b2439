"""Jobs that catch up, rebuild and watch the lake, against small rows with known results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewater import jobs, schemas
from tidewater.plans import ops, research
from tidewater.plans import release_loads as rl
from tidewater.plans import sustainability as sus
from tidewater.sources import files
from tidewater.sources.store import TableStore

START = dt.datetime(2026, 1, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def raw_release(spark, rows):
    """Raw rows of air releases from (version, facility, kilos) and other raw columns by name."""
    base = dict(TargetRelease="AIR", reportingYear="2020", Pollutant=sus.CO2, countryName="Norway",
                EPRTR_SectorCode="4", EPRTR_SectorName="two\nlines", city="Hidden", facilityName="Hidden")
    made = [(v, *[(base | {"FacilityInspireId": f, "Releases": kg} | odd).get(c, "") for c in schemas.RAW_RELEASE_COLUMNS])
            for v, f, kg, odd in rows]
    return spark.createDataFrame(made, "release_version int, " + ", ".join(f"{c} string" for c in schemas.RAW_RELEASE_COLUMNS))


def test_incidents_of_a_pipeline(spark):
    rows = [("p", "r1", "SUCCEEDED", 0), ("p", "r2", "FAILED", 1), ("p", "r3", "RUNNING", 2), ("p", "r4", "ABORTED", 3),
            ("p", "r5", "SUCCEEDED", 4), ("p", "r6", "SUCCEEDED", 5), ("p", "r8", "SUCCEEDED", 6), ("p", "r7", "TIMED_OUT", 6),
            ("q", "s1", "TIMED_OUT", 0), ("x", "t1", "RUNNING", 0)]
    runs = spark.createDataFrame([(p, r, s, at(h)) for p, r, s, h in rows],
                                 "pipeline string, run_name string, status string, started_at timestamp_ntz")
    got = {tuple(r) for r in ops.run_incidents(runs).collect()}
    assert got == {("p", "r2", at(1), 2, "r5", at(4)), ("p", "r7", at(6), 1, "r8", at(6)), ("q", "s1", at(0), 1, None, None)}


def test_products_overtaken_by_their_inputs(spark):
    # old <- late <- end; a and b read each other and are up to date; source never gets built.
    kinds = {"late": "model", "old": "source", "end": "model", "a": "model", "b": "model", "new": "model"}
    nodes = spark.createDataFrame([(n, n, k, True) for n, k in kinds.items()] + [("mid", "mid", "model", False)],
                                  "node_id string, name string, kind string, is_product boolean")
    edges = spark.createDataFrame([("late", "mid"), ("mid", "old"), ("mid", "old"), ("end", "late"), ("a", "b"), ("b", "a"),
                                   ("a", "gone")], "child_id string, parent_id string")
    writes = spark.createDataFrame([("late", at(1)), ("old", at(2)), ("end", at(9)), ("a", at(3)), ("b", at(3))],
                                   "name string, written_at timestamp_ntz")
    got = {r.node_id: tuple(r)[2:] for r in ops.products_to_rebuild(nodes, edges, writes).collect()}
    assert got == {"late": (at(1), ["old"], []), "end": (at(9), [], ["late"]), "new": (None, [], [])}


def test_countries_that_share_works(spark):
    works = spark.createDataFrame([(2020, ["NO", "DE", "NO", None]), (2020, ["DE", "SE", "NO"]), (2020, ["DE"]), (2021, []),
                                   (2021, None)], "publication_year int, country_codes array<string>")
    got = {tuple(r) for r in research.country_partnerships(works).collect()}
    assert got == {(2020, "DE", "NO", 2, 3, 2), (2020, "DE", "SE", 1, 3, 1), (2020, "NO", "SE", 1, 2, 1)}


def test_feed_windows(spark):
    day = dt.date(2026, 1, 1)
    works = spark.createDataFrame([(at(23), day), (at(0), dt.date(2026, 5, 1)), (at(49), day), (None, day), (at(0), None)],
                                  "created_date timestamp_ntz, publication_date date")
    got = [tuple(r) for r in research.feed_window_options(works).orderBy("window_days").collect()]
    assert got == [(0, 2, 2, pytest.approx(2 / 3)), (2, 1, 3, 1.0)]


def test_landing_files_and_restated_co2(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-landing-") + "/store")
    raw = raw_release(spark, [
        (1, "f", "1000", {}), (1, "f", "1000", {}), (1, "g", "2000", {}), (1, "h", "", {}),
        (2, "f", "1500", {}), (2, "g", "2000", {}), (2, "i", "1", {"countryName": "Nowhere"}),
        (3, "f", "1", {"TargetRelease": "WATER"}),
        (4, "f", "many", {})])
    history = rl.load_history(spark, store, raw, f"{store.root}/landing")
    versions = dict(rl.landed_versions(store))
    assert list(versions) == [1, 2, 3]  # version 4 has a bad number
    counts = rl.landed_counts(spark, versions[1], list(versions))
    assert {tuple(r) for r in counts.collect()} == {(1, 3), (2, 3), (3, 0)}
    names = spark.read.text(versions[1], wholetext=True, recursiveFileLookup=True)
    assert names.count() == 3 and names.where(F.col("value").contains("Hidden")).isEmpty()
    codes = spark.createDataFrame([("Norway", "NO")], "country_name string, country_code string")
    got = {tuple(r) for r in sus.co2_by_release(history, list(versions), codes).collect()}
    assert got == {(1, "NO", 2020, 3.0, None, 3), (2, "NO", 2020, 3.5, 3.0, 2), (2, None, 2020, 0.001, None, 1),
                   (3, "NO", 2020, None, 3.5, 2), (3, None, 2020, None, 0.001, 1)}


def test_catching_up_and_rebuilding(spark, tiny):
    grown = jobs.catch_up_works(spark, tiny)
    store = jobs.store_for(spark, tiny, "works-catch-up")
    steps = [(e.step, e.watermark) for e in store.entries("works")]
    assert len(steps) == len(set(steps)) and steps[0] == ("snapshot", jobs.EARLY_PARTITION)
    jobs.catch_up_works(spark, tiny)
    assert len(store.entries("works")) == len(steps)  # a third run finds nothing to load
    changes = {r.change: r["count"] for r in jobs.rebuild_works(spark, tiny).groupBy("change").count().collect()}
    rebuilt = jobs.store_for(spark, tiny, "works-rebuild").read("works", schemas.WORKS)
    assert grown.count() + changes.get("added", 0) - changes.get("dropped", 0) == rebuilt.count()
    assert rebuilt.drop("loaded_at").exceptAll(jobs.works(spark, tiny).drop("loaded_at")).isEmpty()


def test_seed_problems(spark):
    codes = spark.createDataFrame([("A", "a"), ("A", "b"), (None, "b"), ("C", "NA")], "country_name string, country_code string")
    got = {tuple(r) for r in files.seed_problems(codes).collect()}
    assert got == {("country_name", None, 1), ("country_name", "A", 2), ("country_code", "b", 2)}
