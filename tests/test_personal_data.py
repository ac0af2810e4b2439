"""All names and places here are made up for the test."""

import json

from tidewater.operators.leaks import find_values
from tidewater.plans import personal_data


def test_values_are_found_in_texts_and_lists(spark):
    people = [{"author": {"id": "A1", "display_name": " Ada Quill ", "orcid": None}, "raw_author_name": "",
               "raw_affiliation_strings": ["Dept. of Tides", None], "institutions": [{"display_name": "Tide Lab"}]},
              {"author": None, "raw_author_name": "A. Quill", "raw_affiliation_strings": None, "institutions": None}]
    records = spark.createDataFrame([("d", json.dumps({"authorships": people})), ("d", "{}"), ("d", None)],
                                    "fetch_date string, record string")
    wanted = personal_data.feed_values(records)
    stored = spark.createDataFrame([
        (1, "Ada Quill ", ["Tide Lab", "Dept. of Tides", "Tide Lab "]), (2, "Ada Quill", None), (3, "ada quill", ["A1"]),
        (4, "", [None, ""]), (5, None, []), (6, "Ada Quill", ["Dept. of Tides"])], "n int, `a.title` string, names array<string>")
    got = {tuple(r) for r in find_values({"t": stored, "u": stored.limit(0)}, wanted).collect()}
    assert got == {("t", "a.title", "author.display_name", 3), ("t", "names", "institutions.display_name", 1),
                   ("t", "names", "raw_affiliation_strings", 2), ("t", "names", "author.id", 1)}


def test_files_are_searched_with_columns_nobody_declared(spark, tmp_path):
    rows = spark.createDataFrame([(7, "W1", "10.5", "Brine Works")], "release_version int, facility_id string, releases_kg string, "
                                 "name string")
    rows.write.partitionBy("release_version").option("header", True).csv(str(tmp_path / "air"))
    raw = spark.createDataFrame([("Brine Works", "Saltby", "10.5", None)],
                                "facilityName string, city string, Longitude string, Latitude string")
    found = find_values({"air": personal_data.release_files(spark, str(tmp_path / "air"))}, personal_data.release_values(raw))
    assert [tuple(r) for r in found.collect()] == [("air", "name", "facilityName", 1)]
