"""The product build and the scheduled runs that chain loads and builds.

A build writes every product to a staging folder, runs the data checks on
the written products, and publishes (commits to the load log) only when no
error-level check failed.  Warnings never stop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans import checks
from tidewater.plans.products import PRODUCTS, Models
from tidewater.sources.store import TableStore, now_stamp

BUILD_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("published", T.BooleanType()),
    T.StructField("path", T.StringType()),
    T.StructField("stopped_by", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
])

RUN_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("detail", T.StringType()),
])


def build_products(spark: SparkSession, m: Models, store: TableStore) -> DataFrame:
    """Write the six products in dependency order, check them, publish when the checks allow."""
    stamp = now_stamp()
    written: dict[str, tuple[str, int]] = {}
    for name in PRODUCTS:
        path = f"{store.root}/products/{name}/{stamp:%Y%m%dT%H%M%S%f}"
        counter = Observation(f"{name}_{stamp:%H%M%S%f}")
        m[name].observe(counter, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        written[name] = (path, int(counter.get.get("rows", 0)))
        # Later models and the checks read the written product, not its plan.
        m.cache[name] = spark.read.parquet(path)
    summary = checks.check_summary(spark, m).collect()
    failed = [r.check_name for r in summary if r.severity == "error" and not r.passed]
    stopped_by = ", ".join(failed) if failed else None
    if not failed:
        store.commit([(name, "build", None, path, rows, stamp) for name, (path, rows) in written.items()])
    rows = [(name, rows, not failed, path if not failed else None, stopped_by)
            for name, (path, rows) in written.items()]
    return spark.createDataFrame(rows, BUILD_SCHEMA)


def archive_products(spark: SparkSession, m: Models, folder: str) -> DataFrame:
    """Write the two loaded tables and the six products to a new folder, whatever the checks find.

    Each is a folder of plain Parquet files that needs nothing else to be read.
    The list of what the archive holds is counted from these files and written
    last, so an archive without ``contents`` is one that was not finished.
    """
    loaded = {"works": m.works, "air_releases": m.history}
    contents = []
    for name in [*loaded, *PRODUCTS]:
        path = f"{folder}/{name}"
        (loaded[name] if name in loaded else m[name]).write.parquet(path)
        held = spark.read.parquet(path)
        contents.append((name, held.count(), held.columns))
        if name not in loaded:
            m.cache[name] = held  # products built from this one read its files
    spark.createDataFrame(contents, ARCHIVE_SCHEMA).coalesce(1).write.parquet(f"{folder}/contents")
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{folder}/contents")


def run_report(spark: SparkSession, steps: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(steps, RUN_SCHEMA)


def build_outcome(build: DataFrame) -> tuple[str, str, str]:
    rows = build.collect()
    published = sum(1 for r in rows if r.published)
    if published == len(rows):
        return ("build products", "published", f"{published} products")
    return ("build products", "stopped", f"error-level checks failed: {rows[0].stopped_by}")
