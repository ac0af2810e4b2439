import pytest
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans import sustainability as sus


def raw(spark, rows):
    """Raw release rows; facility names and places are made up for the test."""
    full = []
    for version, country, fid, kg, target, name in rows:
        values = dict.fromkeys(schemas.RAW_RELEASE_COLUMNS, "")
        values.update(countryName=country, reportingYear=" 2024 ", EPRTR_SectorCode="4",
                      EPRTR_SectorName="Chemical", EPRTRAnnexIMainActivity="4(a)(viii)",
                      FacilityInspireId=fid, facilityName=name, city="Sometown", TargetRelease=target,
                      Pollutant="CO2", Releases=kg)
        full.append((version, *[values[c] for c in schemas.RAW_RELEASE_COLUMNS]))
    cols = ", ".join(["release_version int"] + [f"{c} string" for c in schemas.RAW_RELEASE_COLUMNS])
    return spark.createDataFrame(full, cols)


def test_landing_cleans_and_collapses_repeats(spark):
    df = raw(spark, [(1, "Germany", "DE.F1", "1250.5", "AIR", "Plant A"),
                     (1, "Ireland", "\tIE.F2 ", "2e4", "AIR", "Plant B"),
                     (1, "Poland", "PL.F3", "  ", "AIR", "Plant C"),
                     (1, "Poland", "PL.F3", "", "AIR", "Plant C renamed"),
                     (1, "Poland", "PL.F3", "5", "WATER", "Plant C")])
    got = sorted((r.facility_id, r.releases_kg) for r in sus.land_air_release(df).collect())
    assert got == [("DE.F1", 1250.5), ("IE.F2", 20000.0), ("PL.F3", None)]
    assert "facility_name" not in sus.land_air_release(df).columns


def test_conflicting_key_rejects_the_version(spark):
    df = raw(spark, [(1, "Poland", "PL.F3", "", "AIR", "x"), (1, "Poland", "PL.F3", "5", "AIR", "x"),
                     (2, "Poland", "PL.F3", "5", "AIR", "x")])
    conflicts = sus.release_key_conflicts(df).collect()
    assert [(r.release_version, r.distinct_rows) for r in conflicts] == [(1, 2)]
    assert [r.release_version for r in sus.land_air_release(df).collect()] == [2]


def test_validation_lists_bad_rows(spark):
    df = raw(spark, [(3, "Germany", " ", "1", "AIR", "x"), (3, "Germany", "DE.F9", "12,5", "AIR", "x"),
                     (3, "Germany", "DE.F8", "7", "AIR", "x")])
    df = df.unionByName(raw(spark, [(3, "Germany", "DE.F7", "1", "AIR", "x")])
                        .withColumn("reportingYear", F.lit("20x4")))
    got = sorted((r.facility_id, r.problem) for r in sus.validate_release_rows(df).collect())
    assert got == [("", "blank key"), ("DE.F7", "bad year"), ("DE.F9", "bad number")]
    assert sus.land_air_release(df).count() == 0


def test_missing_source_column_fails(spark):
    df = spark.createDataFrame([("Germany", "1")], "countryName string, Releases string")
    with pytest.raises(ValueError, match="lacks source columns"):
        sus.land_air_release(df)
