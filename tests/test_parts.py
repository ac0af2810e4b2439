"""A works table in parts: loads write only what their changes touch."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.plans import works_loads as wl
from tidewater.plans.research import land_feed_records
from tidewater.sources import store as stores

EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)


def works(spark, ids, updated, loaded_at):
    """Works that have only an id and a version."""
    rows = [tuple({"id": f"W{i}", "updated_date": updated, "loaded_at": loaded_at}.get(f.name) for f in schemas.WORKS)
            for i in ids]
    return spark.createDataFrame(rows, schemas.WORKS)


def test_untouched_parts_keep_their_files(spark, monkeypatch):
    monkeypatch.setattr(stores, "PART_ROWS", 50)
    store = stores.TableStore(spark, tempfile.mkdtemp(prefix="tw-parts-"))
    store.write_parts(wl.WORKS, works(spark, range(1000), EARLY, EARLY), "id", stores.parts_for(1000), "snapshot", None, EARLY)
    before = store.latest(wl.WORKS)
    assert len(before.parts) == 20 and before.rows == 1000 == sum(p.rows for p in before.parts)
    records = [("2026-01-02", '{"id": "W5", "updated_date": "2026-01-02T00:00:00"}'),  # newer
               ("2026-01-02", '{"id": "W6", "updated_date": "2025-01-02T00:00:00"}'),  # older
               ("2026-01-02", '{"id": "W2000", "updated_date": "2025-01-02T00:00:00"}')]  # new
    landed = land_feed_records(spark.createDataFrame(records, "fetch_date string, record string"))
    wl.load_feed_day(spark, store, landed, "2026-01-02", LATE)
    after = store.latest(wl.WORKS)
    moved = [i for i, (a, b) in enumerate(zip(before.parts, after.parts)) if a != b]
    ids = spark.createDataFrame([("W5",), ("W6",), ("W2000",)], "id string")
    assert moved == sorted({r[0] for r in ids.select(stores.part_of("id", 20)).collect()}) and len(moved) <= 3
    rows = {r.id: (r.updated_date, r.loaded_at) for r in store.read(wl.WORKS, schemas.WORKS).collect()}
    assert len(rows) == after.rows == 1001
    assert rows["W5"] == (LATE, LATE) and rows["W6"] == (EARLY, EARLY)
    assert rows["W2000"] == (dt.datetime(2025, 1, 2), LATE)
    assert store.read_entry(before, schemas.WORKS).where(F.col("loaded_at") == F.lit(LATE)).count() == 0


def test_many_parts_give_the_same_table(spark, tiny, monkeypatch):
    """Snapshot and feed days over a table in many parts, against one in a single part."""
    tables = []
    for part_rows in (100, 1_000_000):
        monkeypatch.setattr(stores, "PART_ROWS", part_rows)
        store = stores.TableStore(spark, tempfile.mkdtemp(prefix="tw-parts-"))
        table = wl.load_works_full(spark, tiny, store, "2026-09-23", f"{store.root}/landing", fetched_until="2026-09-26")
        tables.append(sorted(map(repr, table.drop("loaded_at").collect())))
    assert tables[0] == tables[1] and tables[0]


def test_due_days_are_one_write(spark, tiny):
    """Days merged together give the table, log and changes of days merged one by one."""
    until = "2026-09-28"
    together, single = (stores.TableStore(spark, tempfile.mkdtemp(prefix="tw-days-")) for _ in range(2))
    wl.load_works_full(spark, tiny, together, "2026-09-23", f"{together.root}/landing", fetched_until=until)
    for day in [d for d, _, _ in wl.landed_days(together)]:
        wl.load_works_full(spark, tiny, single, "2026-09-23", f"{single.root}/landing", fetched_until=day)
    feed = [e for e in together.entries(wl.WORKS) if e.step == "feed"]
    assert len(feed) > 2 and len({e.path for e in feed}) == 1
    assert len({e.path for e in single.entries(wl.WORKS) if e.step == "feed"}) == len(feed)
    tables, changes = ([sorted(map(repr, read(s).drop("loaded_at", "load_seq").collect())) for s in (together, single)]
                       for read in (lambda s: s.read(wl.WORKS, schemas.WORKS), wl.load_changes))
    assert tables[0] == tables[1] and changes[0] == changes[1]
    recorded = [sorted(map(repr, wl.record_feed_changes(s).drop("loaded_at").collect())) for s in (together, single)]
    assert recorded[0] == recorded[1] and recorded[0]


def test_merge_gets_only_works_that_may_change(spark):
    store = stores.TableStore(spark, tempfile.mkdtemp(prefix="tw-parts-"))
    store.write_parts(wl.WORKS, works(spark, range(1000), EARLY, EARLY), "id", 1, "snapshot", None, EARLY)
    changes, merged = works(spark, [5, 2000], LATE, LATE), []

    def merge(stored):
        merged.extend(r.id for r in stored.collect())
        return changes

    wl.write_changes(store, changes, merge, "feed", "2026-01-02", LATE)
    rows = {r.id: r.updated_date for r in store.read(wl.WORKS, schemas.WORKS).collect()}
    assert merged == ["W5"] and len(rows) == store.latest(wl.WORKS).rows == 1001
    assert rows["W5"] == rows["W2000"] == LATE and rows["W6"] == EARLY
