"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a lake folder holding the raw tables as ``<name>.parquet``.
Jobs that need a loaded table (works, or the air-release history) run the
loads into a store under the session's shared folder, keyed by the inputs,
and read the committed result; a second job on the same inputs finds the
loads already logged and does no load work.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import leaks
from tidewater.operators.dedup import latest_per_key, work_tiebreak
from tidewater.operators import merge as merge_ops
from tidewater.operators.scd2 import as_of, current_rows
from tidewater.plans import checks, ops
from tidewater.plans import personal_data
from tidewater.plans import refresh
from tidewater.plans import release_loads as rl
from tidewater.plans import report
from tidewater.plans import research
from tidewater.plans import sustainability as sus
from tidewater.plans import works_loads as wl
from tidewater.plans.products import Models
from tidewater.session import shared_root
from tidewater.sources import export
from tidewater.streaming import feed_stream
from tidewater.sources.store import TableStore, fresh_path, now_stamp, stamp_literal
from tidewater.sources.tables import (read_country_codes,
                                      read_reporting_exits, read_table, read_tombstones,
                                      scan_snapshot_range)

# The day the lake is evaluated at, and the snapshot release it holds.
AS_OF = dt.date(2026, 10, 6)
SNAPSHOT_RELEASE = "2026-09-23"
# The earlier snapshot boundary used by the two-step incremental load.
FIRST_LOAD_UNTIL = "2026-03-31"
# Deletions recorded after this day are applied by the deletions job.
DELETIONS_AFTER = "2026-06-30"
# The feed day merged by the single-day feed job.
FEED_DAY = "2026-10-06"

def store_for(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """The store of one load chain over one lake folder, under the shared checkpoint folder.

    The setting ``spark.tidewater.namespace`` names a set of tables that stays:
    every run continues from what earlier runs have loaded.  Without it each
    Spark application starts from empty tables of its own.
    """
    namespace = spark.conf.get("spark.tidewater.namespace", "") or spark.sparkContext.applicationId
    key = hashlib.sha1(f"{namespace}|{name}|{data_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_root(spark)}/tidewater/{name}-{key}")


# ----------------------------------------------------------------- works loads


def _full_store(spark: SparkSession, data_dir: str) -> TableStore:
    return store_for(spark, data_dir, "works")


def _snapshot_entry(spark: SparkSession, data_dir: str):
    """The committed snapshot load (2000-01-01, release] of the full works chain."""
    store = _full_store(spark, data_dir)
    if wl.snapshot_watermark(store) is None:
        wl.load_snapshot(spark, data_dir, store, SNAPSHOT_RELEASE, after=wl.INITIAL_WATERMARK)
    return store, [e for e in store.entries(wl.WORKS) if e.step == "snapshot"][0]


def load_snapshot_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot partitions (2000-01-01, release] loaded into an empty works table."""
    store, entry = _snapshot_entry(spark, data_dir)
    return store.read_entry(entry, schemas.WORKS)


def works(spark: SparkSession, data_dir: str, until: str = SNAPSHOT_RELEASE) -> DataFrame:
    """The current works table: snapshot partitions up to ``until``, then every feed day in date order."""
    store = _full_store(spark, data_dir)
    return wl.load_works_full(spark, data_dir, store, until,
                              landing_base=f"{store.root}/landing")


load_works_full = works


def load_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed day merged into the snapshot-loaded works table."""
    full, entry = _snapshot_entry(spark, data_dir)
    store = store_for(spark, data_dir, "feed-day")
    if not store.entries(wl.WORKS):
        store.adopt(wl.WORKS, entry)
    if not store.entries("landing"):
        landing = fresh_path(f"{store.root}/landing")
        wl.land_feed(spark, read_table(spark, data_dir, "api_records"), landing, FEED_DAY)
        store.append_log("landing", "land", FEED_DAY, landing, 0, now_stamp())
    wl.load_feed_day(spark, store, wl.read_landing(spark, store.latest("landing").path), FEED_DAY)
    return store.read(wl.WORKS, schemas.WORKS)


def _incremental_store(spark: SparkSession, data_dir: str, second: bool) -> TableStore:
    store = store_for(spark, data_dir, "works-incremental")
    if wl.snapshot_watermark(store) is None:
        wl.load_snapshot(spark, data_dir, store, FIRST_LOAD_UNTIL, after=wl.INITIAL_WATERMARK)
    if second:
        wl.load_snapshot(spark, data_dir, store, SNAPSHOT_RELEASE)
    return store


def _first_load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    store = _incremental_store(spark, data_dir, second=False)
    first = [e for e in store.entries(wl.WORKS) if e.step == "snapshot"][0]
    return store.read_entry(first, schemas.WORKS), first.rows


def load_snapshot_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive snapshot loads; the second deletes leavers and applies newer versions."""
    store = _incremental_store(spark, data_dir, second=True)
    return store.read(wl.WORKS, schemas.WORKS)


def _second_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.flatten_snapshot(
        scan_snapshot_range(spark, data_dir, FIRST_LOAD_UNTIL, SNAPSHOT_RELEASE))


def scope_or_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the second range that are in scope or already stored, before dedup."""
    stored, rows = _first_load(spark, data_dir)
    return merge_ops.scope_or_known(_second_range(spark, data_dir), stored.select("id"), stored_rows=rows)


def merge_newer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of the second range's newest change per id into the first load; no tombstones."""
    stored, _ = _first_load(spark, data_dir)
    changes = latest_per_key(_second_range(spark, data_dir), "id", "updated_date", work_tiebreak())
    return merge_ops.merge_newer_wins(stored, changes, stamp_literal(now_stamp()))


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The works table without ids deleted after the deletions watermark."""
    return merge_ops.apply_tombstones(works(spark, data_dir), read_tombstones(spark, data_dir),
                            DELETIONS_AFTER)


# What the first of the two runs of ``catch_up_works`` finds in the lake.
EARLY_PARTITION, EARLY_FETCH = "2026-06-30", "2026-09-30"


def catch_up_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """A works table loaded in two runs; the second loads only the partitions and feed days that came since."""
    store = store_for(spark, data_dir, "works-catch-up")
    landing = f"{store.root}/landing"
    wl.load_works_full(spark, data_dir, store, EARLY_PARTITION, landing, fetched_until=EARLY_FETCH)
    newest = read_table(spark, data_dir, "work_snapshot").agg(F.max("partition_date")).collect()[0][0]
    return wl.load_works_full(spark, data_dir, store, newest or EARLY_PARTITION, landing)


def rebuild_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load works again from scratch, put the result in the place of the grown table, and list what that changes."""
    old = catch_up_works(spark, data_dir)
    store = store_for(spark, data_dir, "works-rebuild")
    store.adopt(wl.WORKS, store_for(spark, data_dir, "works-catch-up").latest(wl.WORKS))
    rebuilt = TableStore(spark, fresh_path(f"{store.root}/rebuilt"))
    new = wl.load_works_full(spark, data_dir, rebuilt, SNAPSHOT_RELEASE, f"{rebuilt.root}/landing")
    wl.replace_works(store, rebuilt)
    return wl.version_changes(old, new)


# --------------------------------------------------------------- works inflows


def flatten_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row as a change-set row: topic, open-access and SDG leaves, institution
    lists, in-scope flag."""
    snapshot = spark.read.schema(schemas.SNAPSHOT).parquet(f"{data_dir}/work_snapshot.parquet")
    return research.flatten_snapshot(snapshot)


def nested_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot row's institution ids and country codes, first-seen order, no NULLs or repeats."""
    snapshot = spark.read.schema(schemas.SNAPSHOT).parquet(f"{data_dir}/work_snapshot.parquet")
    return research.nested_institutions(snapshot)


def compare_work_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where snapshot and daily feed disagree about the same works, column by column."""
    return research.compare_sources(flatten_snapshot(spark, data_dir), type_feed(spark, data_dir))


def deletions_on_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted works that the second snapshot load brings back, and whether it removes them again."""
    return wl.returned_deletions(_second_range(spark, data_dir), read_tombstones(spark, data_dir),
                                 load_snapshot_incremental(spark, data_dir))


def latest_change_per_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot change per work id (a NULL updated_date ranks lowest)."""
    return latest_per_key(flatten_snapshot(spark, data_dir), "id", "updated_date", work_tiebreak())


def land_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed: one folder of JSON lines per fetch date, with 21 flat columns and no personal field.

    Returns the landed rows.
    """
    landing = fresh_path(f"{store_for(spark, data_dir, 'feed-landing').root}/landing")
    wl.land_feed(spark, read_table(spark, data_dir, "api_records"), landing)
    return wl.read_landing(spark, landing)


def type_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed rows typed into the change-set shape, source 'api', all in scope."""
    return research.type_feed(research.land_feed_records(read_table(spark, data_dir, "api_records")))


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works published from 30 days before the as-of date on, future dates and xpac included."""
    return research.recent_window(works(spark, data_dir), AS_OF)


def feed_window_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many works a feed window of each length would catch."""
    return research.feed_window_options(works(spark, data_dir))


# ------------------------------------------------------------ research products


def stage_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works renamed for the products, flags defaulted, SDG and date flags derived; no row dropped."""
    return research.stage_works(works(spark, data_dir), AS_OF)


def countable_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works that count in products: not retracted, not xpac, with a year not past the as-of year."""
    return research.countable_works(stage_works(spark, data_dir))


def work_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per countable work and country code it names."""
    return research.work_countries(countable_works(spark, data_dir))


def works_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product: works, open-access and SDG counts and shares, citations and mean FWCI per country and year."""
    return research.works_by_country_year(work_countries(spark, data_dir))


def figures_changed_by_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed day changed in the works and open-access works per country and year."""
    works(spark, data_dir)
    store, snapshot = _snapshot_entry(spark, data_dir)
    return research.figures_changed(store.read_entry(snapshot, schemas.WORKS), wl.record_feed_changes(store), AS_OF)


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product: works per topic and year and the topic's share of that year's works with a topic."""
    return research.topic_trends(countable_works(spark, data_dir))


def country_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works shared by each pair of countries per year, beside each country's own output."""
    return research.country_partnerships(countable_works(spark, data_dir))


# ------------------------------------------------------------ air releases

# The past release the as-of reconstruction returns.
AS_OF_RELEASE = 16


def _raw_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_release_rows")


def validate_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put raw air rows that make their release version fail into quarantine, and return them.

    They have a blank key, a bad year or a bad number.
    """
    raw = _raw_releases(spark, data_dir)
    sus.require_columns(raw)
    folder = fresh_path(f"{store_for(spark, data_dir, 'release-quarantine').root}/rows")
    sus.validate_release_rows(raw).write.parquet(folder)
    return spark.read.parquet(folder)


def release_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying two different cleaned rows within one release version."""
    return sus.release_key_conflicts(_raw_releases(spark, data_dir))


def land_air_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted release version as one gzip CSV file, cleaned, repeats collapsed; returns the rows."""
    landing = fresh_path(f"{store_for(spark, data_dir, 'release-landing').root}/landing")
    rl.land_releases(_raw_releases(spark, data_dir), landing)
    return rl.read_all_landing(spark, landing)


def land_air_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every accepted release version and count the records of its landing file.

    The log points at the newest landing, which replaces the files of an earlier one.
    """
    store = store_for(spark, data_dir, "release-landing-counts")
    landing = fresh_path(f"{store.root}/landing")
    counts = rl.land_releases(_raw_releases(spark, data_dir), landing)
    store.append_log("landing", "land", ",".join(map(str, sorted(counts))), landing, sum(counts.values()), now_stamp())
    return rl.landed_counts(spark, landing, sorted(counts))


def air_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SCD2 history after every accepted release, applied in version order."""
    store = store_for(spark, data_dir, "air-releases")
    return rl.load_history(spark, store, _raw_releases(spark, data_dir),
                           f"{store.root}/landing")


load_air_release_history = air_release_history


def release_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release rows of a past version, rebuilt from the SCD2 history."""
    return as_of(air_release_history(spark, data_dir), AS_OF_RELEASE).select(*schemas.RELEASE_COLUMNS)


def stage_air_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current release rows with ISO country code, tonnes and chemical/polymer flags."""
    return sus.stage_air_releases(air_release_history(spark, data_dir),
                                  read_country_codes(spark, data_dir))


def chemical_sector_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product: chemical-sector facilities, CO2 and polymer NMVOC tonnes and withheld values per
    country and year."""
    return sus.chemical_sector_by_country_year(stage_air_releases(spark, data_dir))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product: country-by-year grid of reporting facilities with a reported / not yet / left /
    missing status."""
    return sus.reporting_coverage(stage_air_releases(spark, data_dir),
                                  read_reporting_exits(spark, data_dir))


def air_release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product: each closed history row with what replaced it, revised or withdrawn."""
    return sus.air_release_revisions(air_release_history(spark, data_dir))


def co2_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemical-sector CO2 per country and year as each release stated it, to show restatements."""
    history = air_release_history(spark, data_dir)
    versions = [v for v, _ in rl.landed_versions(store_for(spark, data_dir, "air-releases"))]
    return sus.co2_by_release(history, versions, read_country_codes(spark, data_dir))


def research_vs_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product: chemical-sector country-years beside their polymer research output and shares."""
    return sus.research_vs_emissions(chemical_sector_by_country_year(spark, data_dir),
                                     works_by_country_year(spark, data_dir))


# ------------------------------------------------------------- product build

def models(spark: SparkSession, data_dir: str, loaded_works: DataFrame | None = None) -> Models:
    """Every model of the product build over the two loaded tables; a run may bring its own works table."""
    history = air_release_history(spark, data_dir)
    releases = store_for(spark, data_dir, "air-releases")
    return Models(works=works(spark, data_dir) if loaded_works is None else loaded_works, history=history,
                  landed_releases=rl.landed_releases(spark, releases),
                  country_codes=read_country_codes(spark, data_dir),
                  reporting_exits=read_reporting_exits(spark, data_dir), as_of=AS_OF,
                  accepted_releases=[v for v, _ in rl.landed_versions(releases)])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values in every model that declares a unique key."""
    return checks.check_unique_keys(models(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in every column a model requires to be filled."""
    return checks.check_not_null(models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed lists (works source, revision type, coverage status)."""
    return checks.check_accepted_values(models(spark, data_dir))


def check_within_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product values outside their inclusive bounds."""
    return checks.check_within_range(models(spark, data_dir))


def check_product_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra, mistyped and NULL-holding required columns of each product."""
    return checks.check_product_contracts(spark, models(spark, data_dir))


def check_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years where topic trends do not count every countable work with a topic once."""
    return checks.check_topic_reconcile(models(spark, data_dir))


def check_history_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release keys with two current rows, and history rows with an empty or reversed range."""
    return checks.check_history_invariants(models(spark, data_dir))


def check_current_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted version, release rows against history rows current right after it."""
    return checks.check_current_count(models(spark, data_dir))


def warn_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning: works dated in a year beyond the as-of year."""
    return checks.warn_future_years(models(spark, data_dir))


def warn_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning: coverage cells where a reporting country reported nothing."""
    return checks.warn_reporting_gaps(models(spark, data_dir))


def check_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal values of the raw sources that are found in landing files or loaded tables; none if all is well."""
    root = store_for(spark, data_dir, "personal-data-check").root
    records, releases = read_table(spark, data_dir, "api_records"), _raw_releases(spark, data_dir)
    feed, air = fresh_path(f"{root}/feed"), fresh_path(f"{root}/air")
    wl.land_feed(spark, records, feed)
    rl.land_releases(releases, air)
    research_hits = leaks.find_values({"land_feed_records": personal_data.feed_files(spark, feed),
                                       "works": works(spark, data_dir)}, personal_data.feed_values(records))
    release_hits = leaks.find_values({"land_air_release": personal_data.release_files(spark, air),
                                      "history": air_release_history(spark, data_dir)}, personal_data.release_values(releases))
    return research_hits.union(release_hits).select("model", "column_name", "personal_field", "rows")


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check's violation count; models read by several checks are computed once."""
    m = models(spark, data_dir)
    m.materialize(["stage_works", "countable_works", "stage_air_releases",
                   "works_by_country_year", "topic_trends", "reporting_coverage"])
    return checks.check_summary(spark, m)


# ------------------------------------------------------------------ report

# The last complete year before the as-of date, and the year ten years before it.
LAST_YEAR = AS_OF.year - 1
BASE_YEAR = LAST_YEAR - report.SHIFT_YEARS


def works_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-xpac works in total, in the last complete year and ten years before it."""
    return report.works_overview(works(spark, data_dir), LAST_YEAR, BASE_YEAR)


def release_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest release version and reporting year in the history."""
    return report.release_overview(air_release_history(spark, data_dir))


def open_access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly open-access share for the seed's countries and for all, 2010 to the last complete year."""
    return report.open_access_trend(works_by_country_year(spark, data_dir),
                                    read_country_codes(spark, data_dir), LAST_YEAR)


def emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly chemical and polymer CO2, polymer facilities and reporting countries."""
    return report.emissions_by_year(chemical_sector_by_country_year(spark, data_dir))


def like_for_like_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemical CO2 in 2019 against the latest year over countries with a value in both."""
    return report.like_for_like_co2(chemical_sector_by_country_year(spark, data_dir))


def topic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's share now against ten years earlier, small topics dropped, biggest gain first."""
    return report.topic_shift(topic_trends(spark, data_dir), BASE_YEAR, LAST_YEAR)


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four headline values, each left out when its input is missing."""
    return report.headline_findings(works_overview(spark, data_dir),
                                    open_access_trend(spark, data_dir),
                                    topic_shift(spark, data_dir),
                                    like_for_like_co2(spark, data_dir), LAST_YEAR)


def year_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's missing and left coverage years as runs of consecutive years."""
    return report.year_spans(reporting_coverage(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country with a gap, its missing spans and its spans after leaving, by name."""
    return report.coverage_gaps(year_spans(spark, data_dir), read_country_codes(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight seed countries with most works last year, with their yearly series."""
    return report.top_countries(works_by_country_year(spark, data_dir),
                                read_country_codes(spark, data_dir), LAST_YEAR)


def latest_year_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research-versus-emissions rows of the latest year, most works first, plot flag."""
    return report.latest_year_slice(research_vs_emissions(spark, data_dir))


def coverage_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage grid with seed country names, by name and year."""
    return report.coverage_named(reporting_coverage(spark, data_dir),
                                 read_country_codes(spark, data_dir))


# --------------------------------------------------------------- operations

# The moment the run log and the product build are evaluated at.
NOW = dt.datetime(2026, 10, 6, 12, 0, 0)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest run of each watched pipeline prefix, classed never run, failed, stale or healthy."""
    return ops.run_health(read_table(spark, data_dir, "run_limits"),
                          read_table(spark, data_dir, "pipeline_runs"), NOW)


def freshness_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each data product's last write against its freshness target."""
    return ops.freshness_sla(read_table(spark, data_dir, "lineage_nodes"),
                             read_table(spark, data_dir, "table_writes"), NOW)


def nearest_upstream_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each data product, the first products upstream on every lineage path."""
    return ops.nearest_upstream_products(read_table(spark, data_dir, "lineage_nodes"),
                                         read_table(spark, data_dir, "lineage_edges"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per data product: owner, target, tests, parents, upstream products, columns."""
    return ops.product_catalog(read_table(spark, data_dir, "lineage_nodes"),
                               read_table(spark, data_dir, "lineage_edges"))


def products_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data products that something they are built from has overtaken."""
    return ops.products_to_rebuild(read_table(spark, data_dir, "lineage_nodes"),
                                   read_table(spark, data_dir, "lineage_edges"),
                                   read_table(spark, data_dir, "table_writes"))


def run_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each pipeline began to fail, how often it failed and which run ended it."""
    return ops.run_incidents(read_table(spark, data_dir, "pipeline_runs"))


def find_latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's newest release folder by version."""
    return ops.find_latest_release(read_table(spark, data_dir, "release_folders"))


def plan_pending_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each source's newest release is above its recorded watermark."""
    snapshot = spark.read.schema(schemas.SNAPSHOT).parquet(f"{data_dir}/work_snapshot.parquet")
    return ops.plan_pending_releases(snapshot.select("partition_date"),
                                     read_table(spark, data_dir, "release_folders"),
                                     read_table(spark, data_dir, "table_writes"))


# ------------------------------------------------------ exports and upkeep

# The seed of the reproducible works sample, and its size.
SAMPLE_SEED = "tidewater-sample"
SAMPLE_ROWS = 3000


def export_works_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of works, stamped with the export time, in one file sorted by id."""
    store = store_for(spark, data_dir, "works-sample")
    stamp = now_stamp()
    sample = export.seeded_sample(works(spark, data_dir), "id", SAMPLE_SEED, SAMPLE_ROWS)
    sample = sample.withColumn("loaded_at", stamp_literal(stamp))
    path = export.write_single_sorted(sample, fresh_path(f"{store.root}/sample"), ["id"])
    store.append_log("sample", "export", SAMPLE_SEED, path, -1, stamp)
    return spark.read.schema(schemas.WORKS).parquet(path)


def export_sector_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current chemical-sector release rows in one file sorted by key."""
    store = store_for(spark, data_dir, "sector-slice")
    rows = (current_rows(air_release_history(spark, data_dir))
            .where(F.col("sector_code") == F.lit(sus.CHEMICAL_SECTOR))
            .select(*schemas.RELEASE_COLUMNS))
    path = export.write_single_sorted(rows, fresh_path(f"{store.root}/slice"), schemas.RELEASE_KEY)
    store.append_log("slice", "export", None, path, -1, now_stamp())
    return spark.read.schema(schemas.RELEASE).parquet(path)


def compact_works_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The works table rewritten as few large files, rows unchanged, in a new location."""
    full = _full_store(spark, data_dir)
    works(spark, data_dir)
    source = full.latest(wl.WORKS)
    store = store_for(spark, data_dir, "works-compact")
    done = store.latest(wl.WORKS)
    if done is None or done.watermark != source.path:
        stamp = now_stamp()
        target = export.compact(spark, full.folders(source), f"{store.root}/works/compact-{stamp:%Y%m%dT%H%M%S%f}",
                                schemas.WORKS)
        store.append_log(wl.WORKS, "compact", source.path, target, source.rows, stamp)
    return store.read(wl.WORKS, schemas.WORKS)


def stream_feed_into_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot-loaded works table with every landed feed day streamed into it."""
    _, entry = _snapshot_entry(spark, data_dir)
    store = store_for(spark, data_dir, "works-stream")
    if not store.entries(wl.WORKS):
        store.adopt(wl.WORKS, entry)
    if not store.entries("landing"):
        landing = fresh_path(f"{store.root}/landing")
        api = read_table(spark, data_dir, "api_records")
        feed_stream.land_days_in_order(spark, api, landing, wl.feed_days(api))
        store.append_log("landing", "land", None, landing, 0, now_stamp())
    landing = store.latest("landing").path
    feed_stream.stream_feed(spark, store, landing, f"{landing}-stream-checkpoint")
    return store.read(wl.WORKS, schemas.WORKS)


# ------------------------------------------------------- builds and runs


def _build(spark: SparkSession, data_dir: str, m: Models, name: str) -> DataFrame:
    store = store_for(spark, data_dir, name)
    return refresh.build_products(spark, m, store)


def build_data_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six products from the two loaded tables; publish only when the checks pass."""
    return _build(spark, data_dir, models(spark, data_dir), "products")


def archive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two loaded tables and the six products to an archive, and list what it holds.

    The setting ``spark.tidewater.archive`` names a folder outside the lake; a new
    archive takes the place of the one before in that folder's log.
    """
    place = spark.conf.get("spark.tidewater.archive", "")
    store = TableStore(spark, place) if place else store_for(spark, data_dir, "archive")
    folder = fresh_path(f"{store.root}/archive")
    contents = refresh.archive_products(spark, models(spark, data_dir), folder)
    store.append_log("archive", "export", None, folder, -1, now_stamp())
    return contents


def report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report figure in one run: one row per figure with its rows as JSON.

    The products the figures share are computed once and checkpointed.
    """
    m = models(spark, data_dir)
    m.materialize(["works_by_country_year", "topic_trends", "chemical_sector_by_country_year",
                   "reporting_coverage", "research_vs_emissions"])
    codes = m.country_codes
    overview = report.works_overview(m.works, LAST_YEAR, BASE_YEAR)
    oa = report.open_access_trend(m["works_by_country_year"], codes, LAST_YEAR)
    shift = report.topic_shift(m["topic_trends"], BASE_YEAR, LAST_YEAR)
    lfl = report.like_for_like_co2(m["chemical_sector_by_country_year"])
    figures = {
        "works_overview": overview,
        "release_overview": report.release_overview(m.history),
        "open_access_trend": oa,
        "topic_shift": shift,
        "top_countries": report.top_countries(m["works_by_country_year"], codes, LAST_YEAR),
        "coverage": report.coverage_named(m["reporting_coverage"], codes),
        "coverage_gaps": report.coverage_gaps(report.year_spans(m["reporting_coverage"]), codes),
        "emissions_by_year": report.emissions_by_year(m["chemical_sector_by_country_year"]),
        "like_for_like_co2": lfl,
        "latest_year_slice": report.latest_year_slice(m["research_vs_emissions"]),
        "headline_findings": report.headline_findings(overview, oa, shift, lfl, LAST_YEAR),
    }
    parts = []
    for name, df in figures.items():
        row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.to_json(F.collect_list(row)).alias("content"))
                     .select(F.lit(name).alias("figure"), "rows", "content"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily run: land the newest fetch date, merge it into works, rebuild and check the products."""
    days = wl.feed_days(read_table(spark, data_dir, "api_records"))
    day = days[-1] if days else FEED_DAY
    store = store_for(spark, data_dir, "daily-run")
    if not store.entries(wl.WORKS):
        # The run finds the table as the days before left it.
        store.adopt(wl.WORKS, _snapshot_entry(spark, data_dir)[1])
        if len(days) > 1:
            wl.load_works_full(spark, data_dir, store, SNAPSHOT_RELEASE, f"{store.root}/earlier", fetched_until=days[-2])
    steps = []
    landing = fresh_path(f"{store.root}/landing")
    wl.land_feed(spark, read_table(spark, data_dir, "api_records"), landing, day)
    steps.append(("land feed", "landed", day))
    path = wl.load_feed_day(spark, store, wl.read_landing(spark, landing), day)
    steps.append(("merge feed day", "merged" if path else "nothing new", day))
    m = models(spark, data_dir, store.read(wl.WORKS, schemas.WORKS))
    steps.append(refresh.build_outcome(_build(spark, data_dir, m, "daily-products")))
    return refresh.run_report(spark, steps)


def weekly_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly run: when a newer snapshot release is due, load it and its deletions, then rebuild.

    The run starts from the works table of the earlier snapshot boundary.
    """
    _incremental_store(spark, data_dir, second=False)
    first = store_for(spark, data_dir, "works-incremental")
    store = store_for(spark, data_dir, "weekly-snapshot-run")
    if not store.entries(wl.WORKS):
        store.adopt(wl.WORKS, [e for e in first.entries(wl.WORKS) if e.step == "snapshot"][0])
    release = (spark.read.schema(schemas.SNAPSHOT).parquet(f"{data_dir}/work_snapshot.parquet")
               .agg(F.max("partition_date")).collect()[0][0])
    mark = wl.snapshot_watermark(store)
    steps = [("check release", "due" if release and (mark is None or release > mark) else "not due",
              f"release {release}, watermark {mark}")]
    if release and (mark is None or release > mark):
        wl.load_snapshot(spark, data_dir, store, release)
        steps.append(("load snapshot", "loaded", f"({mark}, {release}]"))
    m = models(spark, data_dir, store.read(wl.WORKS, schemas.WORKS))
    steps.append(refresh.build_outcome(_build(spark, data_dir, m, "weekly-snapshot-products")))
    return refresh.run_report(spark, steps)


def weekly_release_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly run: find the newest release, land and validate it, apply it when due, then rebuild.

    The run's history holds the accepted versions below the newest listed one,
    as it stood before this week's release.
    """
    latest = find_latest_release(spark, data_dir).where(
        F.col("dataset") == F.lit(ops.RELEASE_DATASET)).collect()
    store = store_for(spark, data_dir, "weekly-release-run")
    newest = int(latest[0].version) if latest else None
    if not store.entries(rl.HISTORY):
        # The history loads commit one state per version, so the state before
        # this week's release is the newest committed one below it.
        air_release_history(spark, data_dir)
        full = store_for(spark, data_dir, "air-releases")
        prior = [e for e in full.entries(rl.HISTORY)
                 if newest is None or int(e.watermark) < newest]
        if prior:
            store.adopt(rl.HISTORY, prior[-1])
    history = store.read(rl.HISTORY, schemas.HISTORY)
    stored = rl.history_version(store)
    steps = []
    if newest is None:
        steps.append(("find release", "none", ops.RELEASE_DATASET))
    else:
        due = stored is None or newest > stored
        steps.append(("find release", "due" if due else "not due",
                      f"{latest[0].name}; stored version {stored}"))
        if due:
            raw = _raw_releases(spark, data_dir).where(F.col(sus.VERSION) == F.lit(newest))
            sus.require_columns(raw)
            reasons = sorted({r.reason for r in sus.rejected_versions(raw).collect()})
            if not reasons and raw.isEmpty():
                reasons = ["no rows for the version"]
            if reasons:
                steps.append(("validate release", "rejected", f"version {newest}: " + ", ".join(reasons)))
            else:
                landing = fresh_path(f"{store.root}/weekly-landing")
                counts = rl.write_landing(sus.land_air_release(raw), landing)
                steps.append(("land release", "landed", f"version {newest}: {counts.get(newest, 0)} rows"))
                rl.load_release(store, rl.read_landing(spark, landing, newest), newest)
                steps.append(("apply release", "applied", f"version {newest}"))
                history = store.read(rl.HISTORY, schemas.HISTORY)
    m = models(spark, data_dir)
    m.history = history
    steps.append(refresh.build_outcome(_build(spark, data_dir, m, "weekly-release-products")))
    return refresh.run_report(spark, steps)


def release_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected release version with every reason found, for the landing report."""
    return sus.rejected_versions(_raw_releases(spark, data_dir))


def works_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed load of the works table: rows inserted, replaced, deleted and kept."""
    works(spark, data_dir)
    return wl.load_changes(_full_store(spark, data_dir))
