import datetime as dt

from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.dedup import latest_per_key, work_tiebreak
from tidewater.operators.merge import (apply_tombstones, merge_newer_wins,
                                       merge_newer_wins_broadcast, scope_or_known)

T0 = dt.datetime(2026, 1, 1)
OLD, NEW = dt.datetime(2026, 3, 1), dt.datetime(2026, 5, 1)


def stamp():
    return F.lit("2026-10-06 12:00:00").cast("timestamp_ntz")


def works_row(id_, updated, title="stored", loaded=T0):
    row = {c: None for c in schemas.WORKS.names}
    row.update(id=id_, updated_date=updated, title=title, source="snapshot", loaded_at=loaded)
    return row


def change_row(id_, updated, in_scope, title="change"):
    row = {c: None for c in schemas.CHANGES.names}
    row.update(id=id_, updated_date=updated, title=title, source="snapshot", in_scope=in_scope)
    return row


def test_merge_truth_table(spark):
    stored = spark.createDataFrame([
        works_row("leaver_older", NEW), works_row("newer", OLD), works_row("equal", NEW),
        works_row("older", NEW), works_row("null_change", NEW), works_row("null_stored", None),
        works_row("untouched", OLD),
    ], schemas.WORKS)
    changes = spark.createDataFrame([
        change_row("leaver_older", OLD, False), change_row("newer", NEW, True),
        change_row("equal", NEW, True), change_row("older", OLD, True),
        change_row("null_change", None, True), change_row("null_stored", NEW, True),
        change_row("insert_null", None, True), change_row("ignored", NEW, False),
    ], schemas.CHANGES)
    plans = [merge_newer_wins(stored, changes, stamp()),
             merge_newer_wins_broadcast(stored, changes, stamp())]
    results = [{r.id: r for r in p.collect()} for p in plans]
    assert results[0] == results[1]
    got = results[0]
    assert set(got) == {"newer", "equal", "older", "null_change", "null_stored", "untouched",
                        "insert_null"}
    assert got["newer"].title == "change" and got["newer"].loaded_at == dt.datetime(2026, 10, 6, 12)
    for kept in ["equal", "older", "null_change", "null_stored", "untouched"]:
        assert got[kept].title == "stored" and got[kept].loaded_at == T0
    assert got["insert_null"].title == "change"


def test_newest_change_per_id_with_null_lowest(spark):
    changes = spark.createDataFrame([
        change_row("a", OLD, True, "old"), change_row("a", NEW, True, "new"),
        change_row("a", None, True, "null"), change_row("b", None, True, "only"),
        change_row("c", NEW, True, "dup"), change_row("c", NEW, True, "dup"),
    ], schemas.CHANGES)
    got = {r.id: r.title for r in latest_per_key(changes, "id", "updated_date", work_tiebreak()).collect()}
    assert got == {"a": "new", "b": "only", "c": "dup"}


def test_scope_or_known_keeps_leavers_and_repeats(spark):
    stored = spark.createDataFrame([works_row("known", OLD)], schemas.WORKS)
    changes = spark.createDataFrame([
        change_row("known", NEW, False), change_row("new_in", NEW, True),
        change_row("new_in", NEW, True), change_row("new_out", NEW, False),
    ], schemas.CHANGES)
    for rows in (1, None, 10_000_000):
        got = sorted(r.id for r in scope_or_known(changes, stored.select("id"), stored_rows=rows).collect())
        assert got == ["known", "new_in", "new_in"]
    assert sorted(r.id for r in scope_or_known(changes, stored.select("id"), stored_rows=0).collect()) \
        == ["new_in", "new_in"]


def test_tombstones_after_watermark_only(spark):
    stored = spark.createDataFrame([works_row(i, OLD) for i in ["a", "b", "c"]], schemas.WORKS)
    tombs = spark.createDataFrame([("a", "2026-07-01"), ("a", "2026-07-01"), ("b", "2026-06-30"),
                                   ("zz", "2026-09-01")], "work_id string, deleted_date string")
    got = sorted(r.id for r in apply_tombstones(stored, tombs, "2026-06-30").collect())
    assert got == ["b", "c"]


def test_ordered_merge_equals_sequential_merges(spark):
    from tidewater.operators.merge import merge_newer_wins_in_order
    d1, d2, d3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    stored = spark.createDataFrame([works_row("s_null", None), works_row("s_old", d1),
                                    works_row("s_new", d3)], schemas.WORKS)
    days = {
        "2026-10-01": [change_row("s_null", d3, True, "a"), change_row("s_old", d2, True, "b"),
                       change_row("ins_null", None, True, "c"), change_row("ins", d1, True, "d"),
                       change_row("tie", d2, True, "e1")],
        "2026-10-02": [change_row("s_old", d2, True, "f"), change_row("ins_null", d3, True, "g"),
                       change_row("ins", d2, True, "h"), change_row("ins", None, True, "h0"),
                       change_row("s_new", d2, True, "i"), change_row("tie", d2, True, "e2")],
        "2026-10-03": [change_row("s_old", d3, True, "j"), change_row("ins", d2, True, "k")],
    }
    expected = stored
    for day in sorted(days):
        day_changes = latest_per_key(spark.createDataFrame(days[day], schemas.CHANGES), "id",
                                     "updated_date", work_tiebreak())
        expected = merge_newer_wins(expected, day_changes, stamp())
    rows = [(day, *[r[c] for c in schemas.CHANGES.names]) for day, rs in days.items() for r in rs]
    changes = spark.createDataFrame(
        rows, schemas.struct(("fetch_date", schemas.S), *[(f.name, f.dataType) for f in schemas.CHANGES.fields]))
    got = merge_newer_wins_in_order(stored, changes.drop("in_scope"), "fetch_date", stamp(), work_tiebreak())
    assert sorted((r.id, r.title, r.updated_date) for r in got.collect()) == \
        sorted((r.id, r.title, r.updated_date) for r in expected.collect())
