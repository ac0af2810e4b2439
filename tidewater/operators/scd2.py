"""SCD Type 2 history over full releases numbered by an integer version.

A history row is valid in ``[valid_from, valid_to)``; a NULL end means
current.  Each release is complete: a key it does not carry is closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FROM, TO, STAMP = "valid_from_version", "valid_to_version", "loaded_at"


def _same(a: Column, b: Column, tracked: list[str]) -> Column:
    """Null-safe equality of every tracked column of two structs."""
    cond = F.lit(True)
    for c in tracked:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def apply_release(history: DataFrame, release: DataFrame, version: int, loaded_at: Column,
                  key: list[str], tracked: list[str]) -> DataFrame:
    """The history after applying one full release as ``version``.

    Current rows whose key the release lacks, or whose tracked values it
    changed (NULL equals NULL), are closed at ``version``; release rows with
    no current row left are opened from ``version``.  Closed rows pass
    through untouched.  One full outer join of the current rows with the
    release; reapplying the same release changes nothing.
    """
    cols = key + tracked
    closed = history.where(F.col(TO).isNotNull())
    current = history.where(F.col(TO).isNull())
    cur = current.select(*key, F.struct(*tracked, FROM, STAMP).alias("_c"))
    new = release.select(*key, F.struct(*tracked).alias("_n"))
    joined = cur.join(new, key, "full")
    c, n = F.col("_c"), F.col("_n")
    v = F.lit(version).cast("int")
    unchanged = c.isNotNull() & n.isNotNull() & _same(c, n, tracked)

    def row(src: Column, start: Column, end: Column, stamp: Column) -> Column:
        return F.struct(*[F.col(k) for k in key], *[src[t].alias(t) for t in tracked],
                        start.alias(FROM), end.alias(TO), stamp.alias(STAMP))

    null_int = F.lit(None).cast("int")
    kept = row(c, c[FROM], null_int, c[STAMP])
    ended = row(c, c[FROM], v, c[STAMP])
    opened = row(n, v, null_int, loaded_at)
    out = (F.when(unchanged, F.array(kept))
           .when(c.isNotNull() & n.isNotNull(), F.array(ended, opened))
           .when(c.isNotNull(), F.array(ended))
           .otherwise(F.array(opened)))
    applied = joined.select(F.explode(out).alias("_r")).select("_r.*")
    return closed.select(*cols, FROM, TO, STAMP).unionByName(applied)


def as_of(history: DataFrame, version: int) -> DataFrame:
    """Rows valid in ``version``: it equals that release's rows."""
    return history.where((F.col(FROM) <= F.lit(version))
                         & (F.col(TO).isNull() | (F.col(TO) > F.lit(version))))


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col(TO).isNull())


def revisions(history: DataFrame, key: list[str], value: str) -> DataFrame:
    """Each closed row with the row of its key that starts where it ends: revised, else withdrawn.

    The pairing is an equi-join on key and version, so a key that returns
    in a later version stays withdrawn.
    """
    old = history.where(F.col(TO).isNotNull()).select(
        *key, F.col(FROM).alias("from_version"), F.col(TO).alias("revised_in_version"),
        F.col(value).alias("previous_value"))
    nxt = history.select(*key, F.col(FROM).alias("revised_in_version"),
                         F.col(value).alias("revised_value"), F.lit(True).alias("_next"))
    return (old.join(nxt, key + ["revised_in_version"], "left")
            .withColumn("change_type", F.when(F.col("_next"), F.lit("revised"))
                        .otherwise(F.lit("withdrawn")))
            .drop("_next"))


def invariants(history: DataFrame, key: list[str]) -> DataFrame:
    """Keys with two current rows, and rows with an empty or reversed range."""
    two_current = (history.where(F.col(TO).isNull()).groupBy(*key).count()
                   .where(F.col("count") > 1)
                   .select(*key, F.lit("two current rows").alias("problem")))
    bad_range = (history.where(F.col(TO).isNotNull() & (F.col(TO) <= F.col(FROM)))
                 .select(*key, F.lit("empty or reversed range").alias("problem")))
    return two_current.unionByName(bad_range)


def overlaps(history: DataFrame, key: list[str]) -> DataFrame:
    """Unbroken runs of versions in which several rows of a key are valid, with the most valid at once.

    Each row opens at its start and closes at its end; running sums over these
    events tell how many are open.  Ranges that only touch don't overlap, empty
    and reversed ones are never valid, and rows equal in all but their stamp count
    once.  ``overlap_to_version`` is null where a run has no end.
    """
    rows = history.drop(STAMP).distinct().where(F.col(TO).isNull() | (F.col(TO) > F.col(FROM)))
    events = rows.select(*key, F.explode(F.array(
        F.struct(F.col(FROM).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(TO).alias("at"), F.lit(-1).alias("change")))).alias("e")).select(*key, "e.*")
    by_version = Window.partitionBy(*key).orderBy("at")
    upto = by_version.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (events.where("at is not null").groupBy(*key, "at").agg(F.sum("change").alias("change"))
             .withColumns({"open": F.sum("change").over(upto), "next": F.lead("at").over(by_version)}))
    # Versions without an overlap number the runs between them.
    runs = steps.withColumn("run", F.sum((F.col("open") < 2).cast("int")).over(upto)).where("open > 1")
    return runs.groupBy(*key, "run").agg(
        F.min("at").alias("overlap_from_version"), F.max_by("next", "at").alias("overlap_to_version"),
        F.max("open").alias("most_rows")).drop("run")
