"""Loads that keep the works table current: snapshot ranges and daily feed days.

Each load is one logical plan and one write of the table's next state,
followed by a load-log row.  The watermark moves with that row, so a load
that stops half-way leaves the previous state and watermark in force.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.operators.dedup import latest_per_key, work_tiebreak
from tidewater.operators.merge import (BROADCAST_CHANGE_ROWS, BROADCAST_KEY_ROWS, apply_tombstones,
                                       merge_newer_wins_in_order, merge_upsert, scope_or_known, versions_in_order)
from tidewater.plans.research import SCOPE_SUBFIELD, flatten_snapshot, land_feed_records, type_feed
from tidewater.sources.store import TableStore, fresh_path, now_stamp, parts_for, stamp_literal
from tidewater.sources.tables import read_table, read_tombstones, scan_snapshot_range

WORKS = "works"
INITIAL_WATERMARK = "2000-01-01"


def snapshot_watermark(store: TableStore) -> str | None:
    done = [e for e in store.entries(WORKS) if e.step == "snapshot"]
    return done[-1].watermark if done else None


def snapshot_changes(spark: SparkSession, data_dir: str, after: str, until: str,
                     stored: DataFrame, stored_rows: int,
                     scope_subfield: str = SCOPE_SUBFIELD) -> DataFrame:
    """Changes of the snapshot range that are in scope or already stored, newest per id."""
    flat = flatten_snapshot(scan_snapshot_range(spark, data_dir, after, until), scope_subfield)
    selected = scope_or_known(flat, stored.select("id"), stored_rows=stored_rows)
    return latest_per_key(selected, "id", "updated_date", work_tiebreak())


def staged(changes: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a change set in the shared checkpoint folder and count it."""
    kept = changes.checkpoint()
    return kept, kept.count()


def snapshot_next_state(spark: SparkSession, data_dir: str, stored: DataFrame,
                        stored_rows: int, after: str, until: str, loaded_at: dt.datetime,
                        apply_deletions: bool = True,
                        scope_subfield: str = SCOPE_SUBFIELD) -> tuple[DataFrame, int]:
    """The works table after merging the snapshot range, then (optionally) the tombstones, and its most rows.

    About how many works the range holds decides the merge plan; that count reads
    few columns.  A small change set is materialised first (a staging step,
    checkpointed to the shared folder), as its merge reads it several times.
    Nothing has to be merged into an empty table.
    """
    changes = snapshot_changes(spark, data_dir, after, until, stored, stored_rows, scope_subfield)
    ranged = flatten_snapshot(scan_snapshot_range(spark, data_dir, after, until), scope_subfield)
    rows = (ranged if stored_rows else ranged.where("in_scope")).agg(F.approx_count_distinct("id")).collect()[0][0]
    if not stored_rows:
        merged = changes.withColumn("loaded_at", stamp_literal(loaded_at)).select(*stored.columns)
    else:
        if rows <= BROADCAST_CHANGE_ROWS:
            changes, rows = staged(changes)
        merged = merge_upsert(stored, changes, stamp_literal(loaded_at), rows)
    if apply_deletions:
        merged = apply_tombstones(merged, read_tombstones(spark, data_dir), after)
    return merged, stored_rows + rows


def load_snapshot(spark: SparkSession, data_dir: str, store: TableStore, until: str,
                  after: str | None = None, loaded_at: dt.datetime | None = None,
                  apply_deletions: bool = True) -> str | None:
    """Load snapshot partitions in (watermark, until] into the store's works table.

    ``after`` defaults to the stored watermark (or 2000-01-01 when there is
    none).  Nothing is read when ``until`` is not past the watermark, so a
    rerun after a finished load does no data work.  Returns the written path.
    """
    watermark = snapshot_watermark(store)
    if after is None:
        after = watermark or INITIAL_WATERMARK
    if watermark is not None and until <= watermark:
        return None
    loaded_at = loaded_at or now_stamp()
    entry = store.latest(WORKS)
    stored = store.read(WORKS, schemas.WORKS)
    state, most_rows = snapshot_next_state(spark, data_dir, stored, entry.rows if entry else 0,
                                after, until, loaded_at, apply_deletions)
    # A snapshot may touch every part, so the table is written whole, in as many parts as it now needs.
    return store.write_parts(WORKS, state, "id", parts_for(most_rows), "snapshot", until, loaded_at)


def land_feed(spark: SparkSession, api_records: DataFrame, landing_dir: str,
              fetch_date: str | None = None) -> None:
    """Write landing JSON lines under a new landing root, one folder per fetch date.

    With ``fetch_date`` only that day is written, and written even with zero
    rows, so a refetch that found nothing still yields the day's (empty)
    landing.  Without it every day in ``api_records`` is written in one job.
    The root must be new: a day is replaced by landing it under a fresh
    root that the load log then points at, never by deleting files.
    """
    landed = land_feed_records(api_records)
    if fetch_date is not None:
        day = landed.where(F.col("fetch_date") == F.lit(fetch_date)).drop("fetch_date")
        # One file for the day, written by one task; scan and parsing stay parallel.
        (day.repartition(1).write.mode("errorifexists").option("ignoreNullFields", "false")
         .json(f"{landing_dir}/fetch_date={fetch_date}"))
        return
    (landed.write.mode("errorifexists").option("ignoreNullFields", "false")
     .partitionBy("fetch_date").json(landing_dir))


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed feed rows with their fetch_date, through the declared landing schema."""
    schema = schemas.struct(*schemas.LANDING_FIELDS, ("fetch_date", schemas.S))
    return (spark.read.schema(schema).option("basePath", landing_dir).json(landing_dir)
            .select("fetch_date", *schemas.LANDING_COLUMNS))


def load_feed_day(spark: SparkSession, store: TableStore, landed: DataFrame, fetch_date: str,
                  loaded_at: dt.datetime | None = None, day_rows: int | None = None) -> str | None:
    """Merge one fetch date of landed feed rows into the store's works table.

    Only the parts of the table that the day's works belong to are read and
    written.  ``day_rows``, the landed row count of the day, bounds the change set;
    without it the changes are staged and counted first.  A day with no rows is skipped, and so is a rerun of the day that was
    loaded last; no tombstones apply and no watermark moves.
    """
    last = store.latest(WORKS)
    if last is not None and last.step == "feed" and last.watermark == fetch_date:
        return None
    day = type_feed(landed.where(F.col("fetch_date") == F.lit(fetch_date)))
    if day_rows == 0 or (day_rows is None and day.isEmpty()):
        return None
    loaded_at = loaded_at or now_stamp()
    changes = latest_per_key(day.drop("fetch_date"), "id", "updated_date", work_tiebreak())
    if day_rows is None:
        changes, day_rows = staged(changes)
    return write_changes(store, changes, lambda stored: merge_upsert(stored, changes, stamp_literal(loaded_at), day_rows),
                         "feed", fetch_date, loaded_at)


def landed_changes(spark: SparkSession, days: list[tuple[str, int, str]]) -> DataFrame:
    """Typed changes of landed days, given as (fetch date, rows, landing folder), with their fetch date."""
    folders = {folder: [day for day, _, at in days if at == folder] for _, _, folder in days}
    return type_feed(reduce(DataFrame.unionByName, [
        read_landing(spark, folder).where(F.col("fetch_date").isin(dates)) for folder, dates in folders.items()]))


def load_feed_days(spark: SparkSession, store: TableStore, days: list[tuple[str, int, str]]) -> None:
    """Merge landed days, as ``landed_days`` lists them, into the store's works table in date order.

    Several days are one plan and one write, as each may touch every part of the
    table; a row of the log records each day.
    """
    days = [d for d in days if d[1]]
    if len(days) == 1:
        day, rows, folder = days[0]
        load_feed_day(spark, store, read_landing(spark, folder), day, day_rows=rows)
    elif days:
        loaded_at, changes = now_stamp(), landed_changes(spark, days)
        write_changes(store, changes, lambda stored: merge_newer_wins_in_order(
            stored, changes, "fetch_date", stamp_literal(loaded_at), work_tiebreak()), "feed", [d[0] for d in days], loaded_at)


def write_changes(store: TableStore, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], step: str,
                  watermark: str | list[str] | None, loaded_at: dt.datetime) -> str:
    """Commit the works table after ``merge``, which reads and writes only the parts that hold ids of ``changes``.

    Of these parts, ``merge`` gets and returns the works that may be changed.
    The others are copied without a shuffle, unless the changes are too many to
    send their keys to every task.
    """
    entry = store.latest(WORKS)
    touched = store.touched_parts(entry, changes, "id")
    if touched is None:
        return store.write_parts(WORKS, merge(store.read(WORKS, schemas.WORKS)), "id", parts_for(entry.rows if entry else 0),
                                 step, watermark, loaded_at)
    stored, others = store.read_entry(entry, schemas.WORKS, touched), None
    if changes.count() <= BROADCAST_KEY_ROWS:
        # Hashes are a few bytes each; a work that shares one by chance is merged without a change.
        keys = F.broadcast(changes.select(F.xxhash64("id").alias("_key")).distinct())
        same_key = F.xxhash64(stored["id"]) == keys["_key"]
        stored, others = stored.join(keys, same_key, "left_semi"), stored.join(keys, same_key, "left_anti")
    return store.write_parts(WORKS, merge(stored), "id", len(entry.parts), step, watermark, loaded_at, entry, touched, others)


def feed_days(landed: DataFrame) -> list[str]:
    """Distinct fetch dates in ascending order (one small row per day)."""
    return [day for day, _ in feed_day_counts(landed)]


def feed_day_counts(landed: DataFrame) -> list[tuple[str, int]]:
    """(fetch date, landed rows) in ascending date order (one small row per day)."""
    return [(r.fetch_date, int(r["count"])) for r in landed.groupBy("fetch_date").count()
            .orderBy("fetch_date").collect()]


def land_new_days(spark: SparkSession, api_records: DataFrame, store: TableStore, landing_base: str) -> None:
    """Land the fetch dates that no earlier landing of this store holds, in one job, and log them with their rows."""
    known = {day for day, _, _ in landed_days(store)}
    days = [d for d in feed_days(api_records) if d not in known]
    if not days:
        return
    landing_dir = fresh_path(landing_base)
    land_feed(spark, api_records.where(F.col("fetch_date").isin(days)), landing_dir)
    counts = feed_day_counts(read_landing(spark, landing_dir))
    store.append_log("landing", "land", ",".join(f"{d}={n}" for d, n in counts), landing_dir,
                     sum(n for _, n in counts), now_stamp())


def landed_days(store: TableStore) -> list[tuple[str, int, str]]:
    """(fetch date, rows, landing folder) of every landed day, in date order."""
    return sorted((day, int(rows), entry.path) for entry in store.entries("landing")
                  for day, rows in (x.split("=") for x in (entry.watermark or "").split(",") if x))


def load_works_full(spark: SparkSession, data_dir: str, store: TableStore,
                    until: str, landing_base: str, fetched_until: str | None = None) -> DataFrame:
    """Bring works up to date: snapshot partitions up to ``until``, then every feed day in date order.

    ``fetched_until`` leaves later fetch dates for another run.

    What is due follows from comparing the inputs' partitions and fetch dates
    with the load log on every run.  So an empty store gets a full load, a store
    behind new data gets the new parts only, and a run after a stop resumes at
    the first step without a log row.
    """
    load_snapshot(spark, data_dir, store, until)
    feed = read_table(spark, data_dir, "api_records")
    if fetched_until is not None:
        feed = feed.where(F.col("fetch_date") <= fetched_until)
    land_new_days(spark, feed, store, landing_base)
    done = {e.watermark for e in store.entries(WORKS) if e.step == "feed"}
    load_feed_days(spark, store, [d for d in landed_days(store) if d[0] not in done])
    return store.read(WORKS, schemas.WORKS)


LOAD_CHANGES = T.StructType([
    T.StructField("load_seq", T.IntegerType()), T.StructField("step", T.StringType()),
    T.StructField("watermark", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in ("inserted", "replaced", "deleted", "kept", "rows")]])


def load_changes(store: TableStore) -> DataFrame:
    """What each committed works load changed: inserted, replaced, deleted and kept rows.

    A feed day's counts come from its recorded changes.  A snapshot load is
    compared with the state before it by id (a full outer join on the key and
    the load stamp); a replaced row is one whose stamp moved, since only a
    replacement stamps a row anew.
    """
    spark = store.spark
    by_day = {r.fetch_date: r for r in record_feed_changes(store).groupBy("fetch_date").agg(
        F.count_if(F.col("sign") > 0).alias("new"), F.count_if(F.col("sign") < 0).alias("old")).collect()}
    loads, previous, rows = [], spark.createDataFrame([], "id string, loaded_at timestamp_ntz"), 0
    for entry in store.entries(WORKS):
        current = store.read_entry(entry, schemas.WORKS).select("id", "loaded_at")
        if entry.step == "feed":
            new, old = by_day[entry.watermark][1:] if entry.watermark in by_day else (0, 0)
            counts = (new - old, old, 0, rows - old)
        else:
            pair = previous.withColumnRenamed("loaded_at", "_before").join(
                current.withColumnRenamed("loaded_at", "_after"), "id", "full")
            before, after = F.col("_before").isNotNull(), F.col("_after").isNotNull()
            same = F.col("_after").eqNullSafe(F.col("_before"))
            counts = tuple(pair.agg(F.count_if(after & ~before), F.count_if(after & before & ~same),
                                    F.count_if(before & ~after), F.count_if(after & before & same)).collect()[0])
        rows = counts[0] + counts[1] + counts[3]
        loads.append((entry.seq, entry.step, entry.watermark, entry.loaded_at, *counts, rows))
        previous = current
    return spark.createDataFrame(loads, LOAD_CHANGES)


def replace_works(store: TableStore, rebuilt: TableStore) -> None:
    """Put a rebuilt works table, with its watermark and landed days, in the place of the store's own.

    The rebuilt table is complete by then, and its whole log is taken over in one
    commit; a stop before that leaves the old table in use.
    """
    store.commit([(*e[:6], e.parts) for e in rebuilt.entries()])


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Works that only one of two tables has, or that have another ``updated_date`` in each."""
    sides = [table.select("id", F.col("updated_date").alias(f"{name}_updated_date"), F.lit(True).alias(name))
             for name, table in (("old", old), ("new", new))]
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped")
              .when(~F.col("old_updated_date").eqNullSafe(F.col("new_updated_date")), "changed"))
    return (sides[0].join(sides[1], "id", "full").withColumn("change", change).where("change is not null")
            .select("id", "change", "old_updated_date", "new_updated_date"))


def returned_deletions(changes: DataFrame, tombstones: DataFrame, works: DataFrame) -> DataFrame:
    """Deleted works that a later snapshot brings in again, and whether the works table after that load lacks them."""
    back = changes.where("in_scope").select("id").distinct()
    listed = tombstones.groupBy(F.col("work_id").alias("id")).agg(F.max("deleted_date").alias("last_deleted_date"))
    return (back.join(listed, "id").join(works.select("id", F.lit(False).alias("removed")), "id", "left")
            .select("id", "last_deleted_date", F.coalesce("removed", F.lit(True)).alias("removed")))


CHANGES = "feed_changes"


def record_feed_changes(store: TableStore) -> DataFrame:
    """The works that each feed day inserted or replaced, as they were before (``sign`` -1) and after it (1).

    Only days that no earlier call has recorded are worked out.  The days that
    one write merged are worked out together, from the state before it and
    their landed rows.
    """
    spark = store.spark
    known = {e.watermark for e in store.entries(CHANGES)}
    landed = {d[0]: d for d in landed_days(store)}
    before = None
    for _, write in groupby(store.entries(WORKS), key=lambda e: e.path):
        write = list(write)
        days = [e.watermark for e in write if e.step == "feed" and e.watermark not in known]
        if days:
            changes = landed_changes(spark, [landed[d] for d in days])
            stored = store.read_entry(before, schemas.WORKS) if before else spark.createDataFrame([], schemas.WORKS)
            versions = versions_in_order(stored.join(changes.select("id"), "id", "left_semi"), changes, "fetch_date",
                                         stamp_literal(write[0].loaded_at), work_tiebreak())
            came = F.struct(F.lit(1).alias("sign"), F.col("_from").alias("fetch_date"))
            went = F.struct(F.lit(-1).alias("sign"), F.col("_until").alias("fetch_date"))
            moves = versions.select(*schemas.WORKS.names, F.inline(F.array(came, went))).where("fetch_date <> ''")
            path = fresh_path(f"{store.root}/{CHANGES}/feed")
            moves.write.mode("errorifexists").option("compression", "zstd").parquet(path)
            store.commit([(CHANGES, "feed", day, path, -1, write[0].loaded_at) for day in days])
        before = write[-1]
    schema = T.StructType([*schemas.WORKS, T.StructField("sign", T.IntegerType()), T.StructField("fetch_date", T.StringType())])
    folders = sorted({e.path for e in store.entries(CHANGES)})
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
