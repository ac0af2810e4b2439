"""Upsert by key with newer-wins, scope leavers and tombstones.

The works table is kept current with these three joins.  Each returns the
next state of the table rather than changing it in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stored id sets up to this many rows (about 40 bytes each as a hashed
# relation, so under 100 MB) are broadcast to filter the changes before any
# shuffle; larger ones are joined by a shuffle on the key.
BROADCAST_KEY_ROWS = 2_000_000


def scope_or_known(changes: DataFrame, stored_keys: DataFrame, key: str = "id",
                   flag: str = "in_scope", stored_rows: int | None = None) -> DataFrame:
    """Changes that are in scope, or whose key is already stored (so leavers reach the merge).

    ``stored_rows`` is the known size of ``stored_keys`` (from the load log).
    When it is under ``BROADCAST_KEY_ROWS`` the key set is broadcast and the
    filter runs map-side in the scan stage; otherwise Spark shuffles both
    sides on the key, which the newest-per-key step then reuses.  With no
    stored rows the filter is on scope alone and reaches the Parquet scan.
    """
    if stored_rows == 0:
        return changes.where(F.col(flag))
    known = stored_keys.select(F.col(key)).withColumn("_known", F.lit(True))
    if stored_rows is not None and stored_rows <= BROADCAST_KEY_ROWS:
        known = F.broadcast(known)
    return (changes.join(known, key, "left")
            .where(F.col(flag) | F.col("_known").isNotNull())
            .drop("_known")
            .select(*changes.columns))


def merge_newer_wins(stored: DataFrame, changes: DataFrame, loaded_at: Column,
                     key: str = "id", version: str = "updated_date",
                     flag: str = "in_scope", stamp: str = "loaded_at") -> DataFrame:
    """Three-way upsert of at most one change per key into ``stored``.

    Per key: stored and the change is out of scope -> delete, whatever its
    date; stored, in scope and strictly newer -> the change's columns with a
    new stamp; stored otherwise (equal, older, or a NULL version on either
    side) -> the stored row and its stamp; not stored and in scope -> insert;
    not stored and out of scope -> ignore.  One full outer join on the key.
    """
    value_cols = [c for c in stored.columns if c not in (key, stamp)]
    s = stored.select(key, F.struct(*value_cols, stamp).alias("_s"))
    c = changes.select(key, F.struct(*value_cols, flag).alias("_c"))
    joined = s.join(c, key, "full")
    has_s, has_c = F.col("_s").isNotNull(), F.col("_c").isNotNull()
    scoped = F.coalesce(F.col("_c")[flag], F.lit(False))
    newer = F.coalesce(F.col("_c")[version] > F.col("_s")[version], F.lit(False))
    take_change = (~has_s & scoped) | (has_s & has_c & scoped & newer)
    keep_stored = has_s & (~has_c | (scoped & ~newer))
    out = F.when(take_change,
                 F.struct(*[F.col("_c")[n].alias(n) for n in value_cols], loaded_at.alias(stamp))
                 ).when(keep_stored, F.col("_s"))
    return (joined.select(key, out.alias("_r")).where(F.col("_r").isNotNull())
            .select(key, *[F.col("_r")[n].alias(n) for n in value_cols + [stamp]]))


def apply_tombstones(stored: DataFrame, tombstones: DataFrame, after: str, key: str = "id",
                     tomb_key: str = "work_id", tomb_date: str = "deleted_date") -> DataFrame:
    """Remove stored keys listed with a deletion date after ``after`` (ISO text, no upper bound)."""
    gone = (tombstones.where(F.col(tomb_date) > F.lit(after))
            .select(F.col(tomb_key).alias(key)))
    return stored.join(gone, key, "left_anti")


def versions_in_order(stored: DataFrame, changes: DataFrame, order: str,
                      loaded_at: Column, tiebreak: list[Column] | None = None,
                      key: str = "id", version: str = "updated_date",
                      stamp: str = "loaded_at") -> DataFrame:
    """Every row that a key has in turn while in-scope change batches are merged in ascending ``order``.

    ``_from`` is the batch that brought the row ('' for a stored one) and
    ``_until`` the batch that replaced it, null for the row that stays.  Per
    key the sequence is the stored row and each batch's newest change.  A row
    replaces the one before it only when its version is strictly newer, so
    nothing replaces a NULL version.  All windows share one partitioning and
    order, so this is one shuffle and one sort.
    """
    from tidewater.operators.dedup import latest_per_key
    value_cols = [c for c in stored.columns if c not in (key, stamp)]
    newest = latest_per_key(changes, [key, order], version, tiebreak)
    rows = (stored.select(key, *value_cols, stamp, F.lit("").alias("_from"))
            .unionByName(newest.select(key, *value_cols, loaded_at.alias(stamp),
                                       F.col(order).cast("string").alias("_from"))))
    in_turn = Window.partitionBy(key).orderBy("_from")
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"_turn": F.row_number().over(in_turn), "_newest": F.max(version).over(earlier),
                             "_fixed": F.first(F.col(version).isNull()).over(so_far)})
    took_effect = (F.col("_turn") == 1) | (~F.col("_fixed") & (F.col(version) > F.col("_newest")))
    return (rows.where(took_effect).withColumn("_until", F.lead("_from").over(in_turn))
            .select(key, *value_cols, stamp, "_from", "_until"))


def merge_newer_wins_in_order(stored: DataFrame, changes: DataFrame, order: str,
                              loaded_at: Column, tiebreak: list[Column] | None = None, **names) -> DataFrame:
    """Apply in-scope change batches in ascending ``order`` as successive newer-wins merges.

    Equal to running ``merge_newer_wins`` once per batch value, in order,
    but as one plan.
    """
    return (versions_in_order(stored, changes, order, loaded_at, tiebreak, **names)
            .where("_until is null").drop("_from", "_until"))


# Change sets up to this many rows (a works row is about half a kilobyte, so
# about 100 MB) are merged with broadcast joins, so the stored table is
# scanned in place and never shuffled; larger ones use the full outer join.
BROADCAST_CHANGE_ROWS = 200_000


def merge_newer_wins_broadcast(stored: DataFrame, changes: DataFrame, loaded_at: Column,
                               key: str = "id", version: str = "updated_date",
                               flag: str = "in_scope", stamp: str = "loaded_at") -> DataFrame:
    """``merge_newer_wins`` for a change set known to be small.

    The stored table meets the broadcast changes in one map-side left join
    (update, delete or keep per row); the keys it holds are found by a
    second, key-only map-side semi join, and the remaining in-scope changes
    are the inserts.  Neither step shuffles the stored table.
    """
    value_cols = [c for c in stored.columns if c not in (key, stamp)]
    c = F.broadcast(changes.select(key, F.struct(*value_cols, flag).alias("_c")))
    joined = stored.join(c, key, "left")
    has_c = F.col("_c").isNotNull()
    scoped = F.coalesce(F.col("_c")[flag], F.lit(False))
    newer = F.coalesce(F.col("_c")[version] > F.col(version), F.lit(False))
    kept = (joined.where(~has_c | scoped).select(
        key, *[F.when(has_c & newer, F.col("_c")[n]).otherwise(F.col(n)).alias(n) for n in value_cols],
        F.when(has_c & newer, loaded_at).otherwise(F.col(stamp)).alias(stamp)))
    present = stored.select(key).join(F.broadcast(changes.select(key)), key, "left_semi")
    inserts = (changes.where(F.col(flag)).join(F.broadcast(present), key, "left_anti")
               .select(key, *value_cols, loaded_at.alias(stamp)))
    return kept.unionByName(inserts)


def merge_upsert(stored: DataFrame, changes: DataFrame, loaded_at: Column,
                 change_rows: int | None, **names) -> DataFrame:
    """Newer-wins merge, choosing the broadcast plan when the change count proves it small."""
    if change_rows is not None and change_rows <= BROADCAST_CHANGE_ROWS:
        return merge_newer_wins_broadcast(stored, changes, loaded_at, **names)
    return merge_newer_wins(stored, changes, loaded_at, **names)
