"""Loads over the smallest lake folder, checked against a plain-Python replay of the rules."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidewater import jobs, schemas
from tidewater.plans import works_loads as wl
from tidewater.sources import export
from tidewater.sources.tables import scan_snapshot_range

SCOPE = "subfields/2507"


def _utc(text):
    if not text:
        return None
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _newest(rows):
    """Per id the greatest updated_date, NULL lowest (ties keep the date only)."""
    best = {}
    for r in rows:
        cur = best.get(r["id"], "absent")
        if cur == "absent" or (r["updated_date"] is not None
                               and (cur is None or r["updated_date"] > cur)):
            best[r["id"]] = r["updated_date"]
    return best


def replay_works(folder, until="2026-09-23"):
    snap = pq.read_table(os.path.join(folder, "work_snapshot.parquet")).to_pylist()
    rows = []
    for r in snap:
        if not ("2000-01-01" < r["partition_date"] <= until):
            continue
        topic = r["primary_topic"] or {}
        sub = topic.get("subfield") or {}
        if sub.get("id") == SCOPE:
            rows.append(r)
    table = {i: (u, "snapshot") for i, u in _newest(rows).items()}
    for t in pq.read_table(os.path.join(folder, "deleted_works.parquet")).to_pylist():
        if t["deleted_date"] > "2000-01-01":
            table.pop(t["work_id"], None)
    feed = pq.read_table(os.path.join(folder, "api_records.parquet")).to_pylist()
    for day in sorted({f["fetch_date"] for f in feed}):
        changes = [{"id": json.loads(f["record"])["id"],
                    "updated_date": _utc(json.loads(f["record"]).get("updated_date"))}
                   for f in feed if f["fetch_date"] == day]
        for i, u in _newest(changes).items():
            if i not in table:
                table[i] = (u, "api")
            elif u is not None and table[i][0] is not None and u > table[i][0]:
                table[i] = (u, "api")
    return table


@pytest.fixture(scope="module")
def works_rows(spark, tiny):
    return {r.id: r for r in jobs.works(spark, tiny).collect()}


def test_full_load_matches_replay(works_rows, tiny):
    expected = replay_works(tiny)
    assert set(works_rows) == set(expected)
    for i, (updated, source) in expected.items():
        assert (works_rows[i].updated_date, works_rows[i].source) == (updated, source), i


def test_odd_tables_load_matches_replay(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    got = {r.id: (r.updated_date, r.source) for r in jobs.works(spark, odd).collect()}
    assert got == replay_works(odd)


def test_snapshot_load_reruns_do_nothing(spark, tiny):
    store = jobs._full_store(spark, tiny)
    jobs.works(spark, tiny)
    before = len(store.entries())
    assert wl.load_snapshot(spark, tiny, store, jobs.SNAPSHOT_RELEASE) is None
    jobs.works(spark, tiny)
    assert len(store.entries()) == before


def test_feed_day_rerun_changes_nothing(spark, tiny):
    first = sorted(map(tuple, jobs.load_feed_day(spark, tiny).collect()))
    again = sorted(map(tuple, jobs.load_feed_day(spark, tiny).collect()))
    assert first == again


def test_stream_equals_batch(spark, tiny, works_rows):
    cols = [c for c in schemas.WORKS.names if c != "loaded_at"]
    streamed = {r.id: tuple(r[c] for c in cols) for r in jobs.stream_feed_into_works(spark, tiny).collect()}
    assert streamed == {i: tuple(r[c] for c in cols) for i, r in works_rows.items()}


def test_incremental_load_and_apply_deletions(spark, tiny, works_rows):
    inc = jobs.load_snapshot_incremental(spark, tiny).collect()
    assert len({r.id for r in inc}) == len(inc)
    assert all(r.source == "snapshot" for r in inc)
    kept = {r.id for r in jobs.apply_deletions(spark, tiny).collect()}
    deleted = {t["work_id"] for t in pq.read_table(os.path.join(tiny, "deleted_works.parquet")).to_pylist()
               if t["deleted_date"] > jobs.DELETIONS_AFTER}
    assert kept == set(works_rows) - deleted


def test_empty_range_is_refused(spark, tiny):
    with pytest.raises(ValueError, match="empty snapshot range"):
        scan_snapshot_range(spark, tiny, "2026-09-23", "2026-09-23")


def test_compaction_keeps_every_row(spark, tiny, works_rows):
    cols = schemas.WORKS.names
    compacted = sorted(tuple(r[c] for c in cols) for r in jobs.compact_works_files(spark, tiny).collect())
    assert compacted == sorted(tuple(r[c] for c in cols) for r in jobs.works(spark, tiny).collect())


def test_sample_is_reproducible_and_sorted(spark, tiny):
    first = [r.id for r in jobs.export_works_sample(spark, tiny).collect()]
    assert first == sorted(first) and len(first) == len(set(first))
    from tidewater.sources.export import seeded_sample
    again = [r.id for r in seeded_sample(jobs.works(spark, tiny), "id", jobs.SAMPLE_SEED, 3000).collect()]
    assert sorted(again) == first


def test_load_changes_add_up(spark, tiny, works_rows):
    rows = sorted(jobs.works_load_changes(spark, tiny).collect(), key=lambda r: r.load_seq)
    assert rows[0].step == "snapshot" and rows[0].inserted == rows[0].rows
    for before, after in zip(rows, rows[1:]):
        assert after.rows == before.rows + after.inserted - after.deleted
        assert after.deleted == 0 and after.step == "feed"
    assert rows[-1].rows == len(works_rows)


def test_compaction_shuffles_nothing(spark):
    folder = tempfile.mkdtemp(prefix="tw-compact-")
    spark.range(1000).repartition(8).write.parquet(f"{folder}/small")
    spark.sparkContext.setJobGroup("compaction", "one stage reads and writes")
    export.compact(spark, [f"{folder}/small"], f"{folder}/large", "id long")
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    assert sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("compaction")) == 1
    large = spark.read.parquet(f"{folder}/large")
    assert len(large.inputFiles()) == 1 and sorted(r.id for r in large.collect()) == list(range(1000))
