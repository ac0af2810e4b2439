"""Loads that keep the air-release SCD2 history: landing files and one release per load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.scd2 import FROM, TO, apply_release
from tidewater.plans.sustainability import accepted_versions, clean_release_rows
from tidewater.sources.store import TableStore, fresh_path, now_stamp, stamp_literal

HISTORY = "air_releases"
VERSION = "release_version"


class ReleaseCheckFailed(RuntimeError):
    pass


def land_releases(raw: DataFrame, landing_dir: str) -> dict[int, int]:
    """Land every accepted version of the raw releases, cleaned and without repeats; returns their row counts.

    A rejected version gets no file.  One without a row released to air gets a
    file with only the header, as it states that nothing is left.
    """
    accepted = accepted_versions(raw)
    # The cleaned rows are checkpointed, as they are written and then counted.
    rows = clean_release_rows(raw.where(F.col(VERSION).isin(accepted))).distinct().checkpoint()
    counts = write_landing(rows, landing_dir)
    for version in accepted:
        if version not in counts:
            counts[version] = 0
            (raw.sparkSession.createDataFrame([], schemas.RELEASE).write.option("header", True)
             .option("compression", "gzip").csv(f"{landing_dir}/{VERSION}={version}"))
    return counts


def landed_counts(spark: SparkSession, landing_dir: str, versions: list[int]) -> DataFrame:
    """How many records the landing file of each version holds, as read back."""
    counts = read_all_landing(spark, landing_dir).groupBy(VERSION).agg(F.count(F.lit(1)).alias("rows"))
    return (spark.createDataFrame([(v,) for v in versions], f"{VERSION} int").join(counts, VERSION, "left")
            .select(VERSION, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def write_landing(landed: DataFrame, landing_dir: str) -> dict[int, int]:
    """One headed gzip CSV file per version under a new folder; returns the row count per version.

    Only the nine landing columns are written.  Quotes are escaped by
    doubling so that text with commas, quotes or line breaks reads back
    whole.
    """
    (landed.select(VERSION, *schemas.RELEASE_COLUMNS).repartition(VERSION).write.mode("errorifexists")
     .option("header", True)
     .option("compression", "gzip").option("escape", '"')
     # Cleaning has stripped white space; what else CSV writers take for it, such as control characters, stays.
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy(VERSION).csv(landing_dir))
    counts = landed.groupBy(VERSION).count().collect()
    return {int(r[VERSION]): int(r["count"]) for r in counts}


def read_all_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed version, with its release_version from the folder name."""
    schema = schemas.struct((VERSION, schemas.I), *schemas.RELEASE_FIELDS)
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST").option("basePath", landing_dir)
            .csv(landing_dir).select(VERSION, *schemas.RELEASE_COLUMNS))


def read_landing(spark: SparkSession, landing_dir: str, version: int) -> DataFrame:
    """One version's landing CSV, typed by the declared schema; a malformed row fails the read."""
    return (spark.read.schema(schemas.RELEASE).option("header", True).option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST")
            .csv(f"{landing_dir}/{VERSION}={version}"))


def history_version(store: TableStore) -> int | None:
    mark = store.watermark(HISTORY)
    return int(mark) if mark is not None else None


def load_release(store: TableStore, release: DataFrame, version: int,
                 loaded_at: dt.datetime | None = None) -> str | None:
    """Apply one full release to the stored history and commit it with its version.

    A version equal to the stored one is already applied; a lower one is
    refused.  After the write, the number of current rows must equal the
    release's row count, or the load fails uncommitted.
    """
    stored = history_version(store)
    if stored is not None and version < stored:
        raise ValueError(f"release {version} is older than the stored history ({stored})")
    if stored is not None and version == stored:
        return None
    loaded_at = loaded_at or now_stamp()
    current_count = Observation(f"current_{version}")
    history = apply_release(store.read(HISTORY, schemas.HISTORY), release, version,
                            stamp_literal(loaded_at), schemas.RELEASE_KEY, schemas.RELEASE_TRACKED)
    out = history.observe(current_count, F.count_if(F.col(TO).isNull()).alias("rows"))

    def check() -> None:
        want, got = release.count(), current_count.get.get("rows", 0)
        if want != got:
            raise ReleaseCheckFailed(f"release {version}: {got} current rows, {want} in the release")

    return store.write(HISTORY, out, "release", str(version), loaded_at, check=check)


def land_new_releases(spark: SparkSession, store: TableStore, raw: DataFrame, landing_base: str) -> None:
    """Validate and land the release versions that this store has not seen, and log which were accepted."""
    seen = {v for e in store.entries("seen_releases") for v in e.watermark.split(",")}
    new = sorted(str(r[0]) for r in raw.select(VERSION).distinct().collect() if str(r[0]) not in seen)
    if not new:
        return
    landing_dir = fresh_path(landing_base)
    counts = land_releases(raw.where(F.col(VERSION).cast("string").isin(new)), landing_dir)
    store.append_log("landing", "land", ",".join(map(str, sorted(counts))), landing_dir, sum(counts.values()), now_stamp())
    store.append_log("seen_releases", "validate", ",".join(new), landing_dir, len(new), now_stamp())


def landed_versions(store: TableStore) -> list[tuple[int, str]]:
    """Every accepted version that this store has landed, ascending, with its landing folder."""
    return sorted((int(v), e.path) for e in store.entries("landing") for v in (e.watermark or "").split(",") if v)


def landed_releases(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every release row that this store has landed."""
    landed = spark.createDataFrame([], schemas.struct((VERSION, schemas.I), *schemas.RELEASE_FIELDS))
    for entry in store.entries("landing"):
        if entry.rows:
            landed = landed.unionByName(read_all_landing(spark, entry.path))
    return landed


def load_history(spark: SparkSession, store: TableStore, raw: DataFrame, landing_base: str) -> DataFrame:
    """Apply every accepted version above the stored one, in ascending order.

    ``raw`` holds the source's releases.  Versions are compared with the log on
    every run, so only new ones are cleaned, landed and applied.
    """
    land_new_releases(spark, store, raw, landing_base)
    for version, folder in landed_versions(store):
        stored = history_version(store)
        if stored is None or version > stored:
            load_release(store, read_landing(spark, folder, version), version)
    return store.read(HISTORY, schemas.HISTORY)


def current_counts(history: DataFrame, landed: DataFrame, accepted: list[int] | None = None) -> DataFrame:
    """Per accepted version: its release rows against the history rows current right after it.

    ``accepted`` also names versions that landed without rows, which must leave no
    row current.

    Rows current at v are those opened at or before v minus those closed at
    or before v: two small grouped counts and running sums over the
    versions, with no expansion of history rows.
    """
    release_rows = landed.groupBy(VERSION).agg(F.count(F.lit(1)).alias("release_rows"))
    if accepted:
        versions = history.sparkSession.createDataFrame([(v,) for v in accepted], f"{VERSION} int")
        release_rows = versions.join(release_rows, VERSION, "left").fillna(0, ["release_rows"])
    opened = history.groupBy(F.col(FROM).alias(VERSION)).agg(F.count(F.lit(1)).alias("_opened"))
    ended = (history.where(F.col(TO).isNotNull()).groupBy(F.col(TO).alias(VERSION))
             .agg(F.count(F.lit(1)).alias("_ended")))
    events = (opened.join(ended, VERSION, "full").unionByName(
        release_rows.select(VERSION, F.lit(None).cast("long").alias("_opened"),
                            F.lit(None).cast("long").alias("_ended")))
        .groupBy(VERSION).agg(F.sum("_opened").alias("_opened"), F.sum("_ended").alias("_ended")))
    upto = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        VERSION, (F.sum(F.coalesce("_opened", F.lit(0))).over(upto)
                  - F.sum(F.coalesce("_ended", F.lit(0))).over(upto)).alias("current_rows"))
    return (release_rows.join(running, VERSION, "left")
            .select(F.col(VERSION).cast("int").alias(VERSION), "release_rows",
                    F.col("current_rows").cast("long").alias("current_rows"),
                    (F.col("release_rows") == F.col("current_rows")).alias("passed")))
