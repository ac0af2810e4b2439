"""Operational analytics over run, write and lineage logs, and release discovery.

These run over log and edge tables of any size: no per-row Python, no
driver-side loops over rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import squeeze_ws
from tidewater.operators.graph import nearest_marked_ancestors
from tidewater.operators.running import placed, with_running_totals
from tidewater.session import shared_root

FAILED_STATUSES = ["FAILED", "TIMED_OUT", "ABORTED"]
# A release folder: first year, last year, version and revision.
RELEASE_FOLDER = r"^eea_t_ied-eprtr_p_(\d{4})-(\d{4})_v(\d{2,3})_r(\d{2})$"
# The dataset that carries the air-release register.
RELEASE_DATASET = "industrial_emissions"
# Catalogue order of domains and kinds; other domains follow.
DOMAIN_ORDER = ["research", "sustainability", "shared"]
KIND_ORDER = ["source", "model"]


def _ts(moment: dt.datetime):
    return F.lit(moment.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def run_health(limits: DataFrame, runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Newest run of each watched prefix, classed never run, failed, stale or healthy.

    Runs are first reduced to the newest per pipeline (partial aggregation,
    so a hot pipeline costs one row per map task).  Each pipeline name then
    lists its own prefixes and meets the limits in an equi-join, so no
    prefix-by-run comparison is made.  Ties on start time go to the
    greatest run name.
    """
    run = F.struct("started_at", "run_name", "status", "error")
    newest = runs.groupBy("pipeline").agg(F.max(run).alias("_r"))
    prefixes = newest.select(
        "pipeline", "_r",
        F.explode(F.transform(F.sequence(F.lit(0), F.length("pipeline")),
                              lambda n: F.substring(F.col("pipeline"), 1, n))).alias("prefix")
    ).distinct()
    matched = prefixes.join(limits.select("prefix"), "prefix", "inner")
    per_prefix = matched.groupBy("prefix").agg(
        F.max(F.struct(F.col("_r.started_at"), F.col("_r.run_name"), F.col("pipeline"),
                       F.col("_r.status"), F.col("_r.error"))).alias("_n"))
    joined = limits.join(per_prefix, "prefix", "left")
    n = F.col("_n")
    age_hours = F.timestamp_diff("MICROSECOND", n["started_at"], _ts(now)) / F.lit(3_600_000_000.0)
    health = (F.when(n.isNull(), F.lit("never run"))
              .when(n["status"].isin(FAILED_STATUSES), F.lit("failed"))
              .when((n["status"] != F.lit("RUNNING")) & (age_hours > F.col("max_hours")),
                    F.lit("stale"))
              .otherwise(F.lit("healthy")))
    return joined.select("prefix", n["pipeline"].alias("pipeline"), n["run_name"].alias("run_name"),
                         n["status"].alias("status"), n["started_at"].alias("started_at"),
                         n["error"].alias("error"), health.alias("health"))


def products_of(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.coalesce(F.col("is_product"), F.lit(False)))


def freshness_sla(nodes: DataFrame, writes: DataFrame, built_at: dt.datetime) -> DataFrame:
    """Age of each product's last write against its target: on time, late, no target, unknown."""
    last = writes.groupBy("name").agg(F.max("written_at").alias("last_written_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("last_written_at"), _ts(built_at)) \
        / F.lit(3_600_000_000.0)
    state = (F.when(F.col("last_written_at").isNull(), F.lit("unknown"))
             .when(F.col("sla_hours").isNull(), F.lit("no target"))
             .when(F.col("age_hours") <= F.col("sla_hours"), F.lit("on time"))
             .otherwise(F.lit("late")))
    return (products_of(nodes).select("name", "kind", "sla_hours")
            .join(last, "name", "left")
            .withColumn("age_hours", age)
            .select("name", "kind", "sla_hours", "last_written_at", "age_hours",
                    state.alias("state")))


def nearest_upstream_products(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each product, the first products upstream on every lineage path (sorted names)."""
    shared_root(nodes.sparkSession)
    products = products_of(nodes).select("node_id", "name")
    found = nearest_marked_ancestors(edges, nodes.withColumn("is_marked", F.col("is_product")),
                                     products.select("node_id"))
    names = found.groupBy("start_id").agg(F.array_sort(F.collect_set("name")).alias("upstream_products"))
    return (products.join(names, products["node_id"] == names["start_id"], "left")
            .select("node_id", "name",
                    F.coalesce(F.col("upstream_products"), F.array().cast("array<string>"))
                    .alias("upstream_products")))


def _order_of(col: str, values: list[str]):
    expr = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        expr = F.when(F.col(col) == F.lit(v), F.lit(i)).otherwise(expr)
    return expr


def product_catalog(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One catalogue row per product: owner, target, tests, parents, upstream products, columns.

    Ranks are counted over ranges of the catalogue's order, so no task holds all of it.
    """
    products = products_of(nodes).where(F.col("kind").isin("model", "source"))
    links = edges.select("child_id", "parent_id").distinct()
    tests = (links.join(nodes.where(F.col("kind") == "test").select(F.col("node_id").alias("child_id")),
                        "child_id", "inner")
             .groupBy(F.col("parent_id").alias("node_id")).agg(F.count_distinct("child_id").alias("tests")))
    parents = (links.join(nodes.select(F.col("node_id").alias("parent_id"),
                                       F.col("name").alias("parent_name")), "parent_id", "inner")
               .groupBy(F.col("child_id").alias("node_id"))
               .agg(F.array_sort(F.collect_set("parent_name")).alias("built_from")))
    upstream = nearest_upstream_products(nodes, edges).select("node_id", "upstream_products")
    squeezed_cols = F.transform("columns", lambda c: F.struct(
        c["name"].alias("name"), c["type"].alias("type"),
        squeeze_ws(c["description"]).alias("description")))
    rows = (products.join(tests, "node_id", "left").join(parents, "node_id", "left")
            .join(upstream, "node_id", "left"))
    order = [_order_of("domain", DOMAIN_ORDER), F.col("domain"), _order_of("kind", KIND_ORDER), F.col("name")]
    ranked = with_running_totals(placed(rows, order, rows.columns), [], {"rank": F.lit(1)})
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "name", "kind", "domain", "owner", "sla_hours",
        "contract", F.coalesce(squeeze_ws(F.col("description")), F.lit("")).alias("description"),
        F.coalesce(F.col("tests"), F.lit(0)).cast("long").alias("tests"),
        F.coalesce(F.col("built_from"), F.array().cast("array<string>")).alias("built_from"),
        F.coalesce(F.col("upstream_products"), F.array().cast("array<string>"))
         .alias("upstream_products"),
        squeezed_cols.alias("columns"))


def find_latest_release(folders: DataFrame) -> DataFrame:
    """Each dataset's release folder with the highest version; other names are ignored."""
    parsed = folders.where(F.col("name").rlike(RELEASE_FOLDER)).select(
        "dataset", "name",
        *[F.regexp_extract("name", RELEASE_FOLDER, i).cast("int").alias(n)
          for i, n in [(1, "first_year"), (2, "last_year"), (3, "version"), (4, "revision")]])
    best = parsed.groupBy("dataset").agg(
        F.max(F.struct("version", "revision", "name", "first_year", "last_year")).alias("_b"))
    return best.select("dataset", F.col("_b.name").alias("name"),
                       F.col("_b.first_year").alias("first_year"),
                       F.col("_b.last_year").alias("last_year"), F.col("_b.version").alias("version"))


def plan_pending_releases(snapshot: DataFrame, folders: DataFrame, writes: DataFrame,
                          dataset: str = RELEASE_DATASET) -> DataFrame:
    """Per source, whether its newest release is strictly above the recorded watermark (or none is)."""
    works_mark = (writes.where((F.col("name") == "works") & F.col("watermark").isNotNull())
                  .select(F.max("watermark")).scalar())
    works = snapshot.agg(F.max("partition_date").alias("release")).select(
        F.lit("works").alias("source"), "release", works_mark.alias("watermark"))
    air_mark = (writes.where((F.col("name") == "air_releases") & F.col("watermark").isNotNull())
                .select(F.max(F.col("watermark").cast("long"))).scalar())
    air = (find_latest_release(folders).where(F.col("dataset") == dataset)
           .agg(F.max("version").alias("_v"))
           .select(F.lit("air_releases").alias("source"), F.col("_v").cast("string").alias("release"),
                   air_mark.cast("string").alias("watermark"), F.col("_v").alias("_rv"),
                   air_mark.alias("_wv")))
    due_works = F.col("release").isNotNull() & (F.col("watermark").isNull()
                                                | (F.col("release") > F.col("watermark")))
    due_air = F.col("_rv").isNotNull() & (F.col("_wv").isNull() | (F.col("_rv") > F.col("_wv")))
    return (works.select("source", "release", "watermark", due_works.alias("due"))
            .unionByName(air.select("source", "release", "watermark", due_air.alias("due"))))


def run_incidents(runs: DataFrame) -> DataFrame:
    """Stretches of failed runs per pipeline, each with the successful run that ended it.

    A run belongs with the successes before it: the failures since the last
    success and the success that follows them share that number.  Successes are
    counted range by range, so a pipeline with most of all runs is many tasks' work.
    """
    failed, done = F.col("status").isin(FAILED_STATUSES), F.col("status") == "SUCCEEDED"
    run = F.struct("started_at", "run_name")
    key = F.coalesce(F.concat(F.lit("="), "pipeline"), F.lit(""))  # a missing name is a name of its own
    rows = placed(runs.where(failed | done).select(key.alias("_key"), "pipeline", "run_name", "started_at", "status"),
                  ["_key", "started_at", "run_name"], ["_key", "pipeline", "run_name", "started_at", "status"])
    return (with_running_totals(rows, ["_key"], {"_done": done.cast("long")})
            .groupBy("pipeline", (F.col("_done") - done.cast("long")).alias("_stretch"))
            .agg(F.min(F.when(failed, run)).alias("_first"), F.count_if(failed).alias("failed_runs"),
                 F.max(F.when(done, run)).alias("_end"))
            .where("failed_runs > 0")
            .select("pipeline", F.col("_first.run_name").alias("first_run"), F.col("_first.started_at").alias("opened_at"),
                    "failed_runs", F.col("_end.run_name").alias("closed_by"), F.col("_end.started_at").alias("closed_at")))


def products_to_rebuild(nodes: DataFrame, edges: DataFrame, writes: DataFrame) -> DataFrame:
    """Built products that are out of date: never written, older than an input, or built from one that is due.

    Starting from the products due by themselves, each round adds the models
    that read those of the round before.  So a cycle alone makes nothing due, and
    the rounds are as many as the longest chain of products.
    """
    last = writes.groupBy("name").agg(F.max("written_at").alias("last_written_at"))
    models = (nearest_upstream_products(nodes, edges)
              .join(products_of(nodes).where(F.col("kind") == "model").select("node_id"), "node_id")
              .join(last, "name", "left").checkpoint())
    inputs = (models.select("node_id", "name", "last_written_at", F.explode("upstream_products").alias("input"))
              .join(last.select(F.col("name").alias("input"), F.col("last_written_at").alias("input_written_at")),
                    "input", "left").checkpoint())
    newer = (inputs.where(F.col("input_written_at") > F.col("last_written_at"))
             .groupBy("node_id").agg(F.array_sort(F.collect_set("input")).alias("newer_inputs")))
    models = models.join(newer, "node_id", "left").checkpoint()
    found = due = (models.where(F.col("last_written_at").isNull() | F.col("newer_inputs").isNotNull())
                   .select("node_id", "name").checkpoint())
    while not found.isEmpty():
        found = (inputs.join(found.select(F.col("name").alias("input")), "input", "left_semi")
                 .select("node_id", "name").distinct().join(due, "node_id", "left_anti").checkpoint())
        due = due.unionByName(found).checkpoint()
    due_inputs = (inputs.join(due.select(F.col("name").alias("input")), "input", "left_semi")
                  .groupBy("node_id").agg(F.array_sort(F.collect_set("input")).alias("due_inputs")))
    none = F.array().cast("array<string>")
    return (models.join(due.select("node_id"), "node_id", "left_semi").join(due_inputs, "node_id", "left")
            .select("node_id", "name", "last_written_at", F.coalesce("newer_inputs", none).alias("newer_inputs"),
                    F.coalesce("due_inputs", none).alias("due_inputs")))
