import datetime as dt

from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.scd2 import apply_release, as_of, invariants, revisions
from tidewater.plans import sustainability as sus
from tidewater.plans.release_loads import current_counts



def stamp():
    return F.lit("2026-10-06 12:00:00").cast("timestamp_ntz")
KEY, TRACKED = schemas.RELEASE_KEY, schemas.RELEASE_TRACKED


def release(spark, rows):
    full = [(f, y, p, "Germany", "4", "Chemical", "4(a)(viii)", kg, None) for f, y, p, kg in rows]
    return spark.createDataFrame(full, schemas.RELEASE)


def empty_history(spark):
    return spark.createDataFrame([], schemas.HISTORY)


# Two made-up releases: one value restated, one first withheld and then given, one row dropped, one added.
V3 = [("P-07", 2021, "NH3", 310.0), ("P-07", 2022, "NH3", 295.0), ("Q-11", 2022, "SOX", None),
      ("R-20", 2021, "CO", 81.5), ("R-20", 2022, "CO", 80.0)]
V5 = [("P-07", 2021, "NH3", 312.5), ("P-07", 2022, "NH3", 295.0), ("Q-11", 2022, "SOX", 14.0),
      ("R-20", 2022, "CO", 80.0), ("S-02", 2022, "NH3", None)]


def build(spark):
    h = apply_release(empty_history(spark), release(spark, V3), 3, stamp(), KEY, TRACKED)
    return apply_release(h, release(spark, V5), 5, stamp(), KEY, TRACKED)


def test_history_of_two_releases(spark):
    got = {(r.facility_id, r.reporting_year, r.releases_kg, r.valid_from_version, r.valid_to_version)
           for r in build(spark).collect()}
    assert got == {
        ("P-07", 2021, 310.0, 3, 5), ("P-07", 2021, 312.5, 5, None), ("P-07", 2022, 295.0, 3, None),
        ("Q-11", 2022, None, 3, 5), ("Q-11", 2022, 14.0, 5, None),
        ("R-20", 2021, 81.5, 3, 5), ("R-20", 2022, 80.0, 3, None), ("S-02", 2022, None, 5, None)}


def test_reapplying_a_release_changes_nothing(spark):
    h = build(spark)
    again = apply_release(h, release(spark, V5), 5, stamp(), KEY, TRACKED)
    cols = KEY + TRACKED + ["valid_from_version", "valid_to_version"]
    assert set(map(tuple, again.select(cols).collect())) == set(map(tuple, h.select(cols).collect()))


def test_a_change_of_activity_alone_opens_a_version(spark):
    h = apply_release(empty_history(spark), release(spark, [("F1", 2024, "CO2", 1.0)]), 1, stamp(), KEY, TRACKED)
    changed = spark.createDataFrame([("F1", 2024, "CO2", "Germany", "4", "Chemical", "4(a)(i)", 1.0, None)],
                                    schemas.RELEASE)
    h2 = apply_release(h, changed, 2, stamp(), KEY, TRACKED)
    assert h2.count() == 2 and h2.where("valid_to_version = 2").count() == 1


def test_as_of_law_and_returning_key(spark):
    h = build(spark)
    for version, rows in [(3, V3), (4, V3), (5, V5)]:
        got = {(r.facility_id, r.reporting_year, r.pollutant, r.releases_kg) for r in as_of(h, version).collect()}
        assert got == set(rows)
    back = apply_release(h, release(spark, V3), 8, stamp(), KEY, TRACKED)
    dropped = back.where("facility_id = 'R-20' and reporting_year = 2021").orderBy("valid_from_version").collect()
    assert [(r.valid_from_version, r.valid_to_version) for r in dropped] == [(3, 5), (8, None)]
    rev = {(r.facility_id, r.reporting_year, r.from_version): r.change_type
           for r in revisions(back, KEY, "releases_kg").collect()}
    assert rev[("R-20", 2021, 3)] == "withdrawn"


def test_revisions(spark):
    rows = {(r.facility_id, r.reporting_year): (r.change_type, r.previous_releases_kg, r.revised_releases_kg)
            for r in sus.air_release_revisions(build(spark)).collect()}
    assert rows == {("P-07", 2021): ("revised", 310.0, 312.5), ("Q-11", 2022): ("revised", None, 14.0),
                    ("R-20", 2021): ("withdrawn", 81.5, None)}


def test_invariants_and_current_counts(spark):
    h = build(spark)
    assert invariants(h, KEY).count() == 0
    broken = h.unionByName(h.where("valid_to_version is null and facility_id = 'S-02'"))
    broken = broken.unionByName(h.where("facility_id = 'R-20' and reporting_year = 2021")
                                .withColumn("valid_to_version", F.lit(3)))
    problems = sorted((r.facility_id, r.problem) for r in invariants(broken, KEY).collect())
    assert problems == [("R-20", "empty or reversed range"), ("S-02", "two current rows")]
    landed = release(spark, V3).withColumn("release_version", F.lit(3)).unionByName(
        release(spark, V5).withColumn("release_version", F.lit(5)))
    got = {r.release_version: (r.release_rows, r.current_rows, r.passed)
           for r in current_counts(h, landed).collect()}
    assert got == {3: (5, 5, True), 5: (5, 5, True)}


def test_release_loads_refuse_older_and_skip_applied(spark):
    import tempfile

    import pytest

    from tidewater.plans.release_loads import history_version, load_release
    from tidewater.sources.store import TableStore
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-store-"))
    assert load_release(store, release(spark, V3), 3) is not None
    assert load_release(store, release(spark, V5), 5) is not None
    assert load_release(store, release(spark, V5), 5) is None
    with pytest.raises(ValueError, match="older"):
        load_release(store, release(spark, V3), 3)
    assert history_version(store) == 5 and len(store.entries("air_releases")) == 2
    spans = ["facility_id", "reporting_year", "valid_from_version", "valid_to_version"]
    assert set(store.read("air_releases", schemas.HISTORY).select(spans).collect()) == set(build(spark).select(spans).collect())
