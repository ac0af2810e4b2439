"""Overlapping history rows, disagreeing sources and deletions undone by a reload."""

import random

from tidewater.operators.scd2 import overlaps
from tidewater.plans.release_loads import current_counts, read_all_landing, write_landing
from tidewater.plans.research import compare_sources
from tidewater.plans.works_loads import returned_deletions
from tidewater import schemas


def test_overlaps_match_a_count_version_by_version(spark):
    draw = random.Random(1)
    rows = {(f"k{draw.randint(0, 60)}", draw.randint(1, 9), draw.choice([None, *range(1, 12)]), draw.randint(0, 1))
            for _ in range(250)}
    history = spark.createDataFrame([(*r, stamp) for r in rows for stamp in (1, 2)],
                                    "k string, valid_from_version int, valid_to_version int, v int, loaded_at int")
    want = set()
    for key in {r[0] for r in rows}:
        valid = {v: sum(k == key and a <= v < (99 if b is None else b) for k, a, b, _ in rows) for v in range(13)}
        start = None
        for v in range(13):
            if valid[v] > 1 and start is None:
                start = v
            if start is not None and (valid[v] < 2 or v == 12):
                most = max(valid[x] for x in range(start, v + 1))
                want.add((key, start, v if valid[v] < 2 else None, most))
                start = None
    got = [tuple(r) for r in overlaps(history, ["k"]).collect()]
    assert len(got) == len(want) and set(got) == want


def test_sources_compared(spark):
    schema = "id string, title string, sdg_ids array<string>, updated_date int, source string, in_scope boolean"
    snapshot = spark.createDataFrame([
        ("a", "x", [], 2, "s", True), ("a", "y", None, 2, "s", True), ("a", "z", ["1"], 1, "s", True),
        ("b", None, ["1"], None, "s", False), ("c", "t", ["1"], 1, "s", True), ("only", "t", None, 1, "s", True)], schema)
    feed = spark.createDataFrame([
        ("a", "y", ["1"], 1, "f", True), ("b", "t", ["1"], 1, "f", True), ("c", None, None, 1, "f", True)], schema)
    got = {tuple(r) for r in compare_sources(snapshot, feed).collect()}
    assert got == {("title", 3, 1, 1, 1), ("sdg_ids", 3, 1, 1, 0)}
    assert {tuple(r)[1:] for r in compare_sources(snapshot, feed.limit(0)).collect()} == {(0, 0, 0, 0)}


def test_deletions_that_return(spark):
    changes = spark.createDataFrame([("a", True), ("a", True), ("b", True), ("c", False), ("d", True)], "id string, in_scope boolean")
    gone = spark.createDataFrame([("a", "2026-01-01"), ("a", "2026-05-01"), ("b", "2026-01-01"), ("c", "2026-05-01")],
                                 "work_id string, deleted_date string")
    works = spark.createDataFrame([("b",), ("d",)], "id string")
    assert {tuple(r) for r in returned_deletions(changes, gone, works).collect()} == {
        ("a", "2026-05-01", True), ("b", "2026-01-01", False)}


def test_control_characters_survive_landing(spark, tmp_path):
    values = {"sector_code": "\x07bell", "facility_id": "f\x1f"}
    row = (1, *[values.get(f.name, 1 if f.dataType.typeName() in ("integer", "long") else None) for f in schemas.RELEASE])
    landed = spark.createDataFrame([row], schemas.struct(("release_version", schemas.I), *schemas.RELEASE_FIELDS))
    write_landing(landed, str(tmp_path / "landing"))
    assert read_all_landing(spark, str(tmp_path / "landing")).collect() == landed.collect()


def test_empty_release_is_counted(spark):
    history = spark.createDataFrame([("f", 1, None)], "k string, valid_from_version int, valid_to_version int")
    landed = spark.createDataFrame([(1,)], "release_version int")
    assert [tuple(r) for r in current_counts(history, landed, [1, 2]).orderBy("release_version").collect()] == [
        (1, 1, 1, True), (2, 0, 1, False)]
