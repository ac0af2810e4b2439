"""The data checks of the product build, and their summary.

Error-level checks stop a build; the two warnings never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import quality as q
from tidewater.operators.scd2 import invariants
from tidewater.plans.products import PRODUCT_CONTRACTS, REQUIRED, UNIQUE_KEYS, Models
from tidewater.plans.release_loads import current_counts

ACCEPTED = [
    ("works", "source", ["snapshot", "api"]),
    ("air_release_revisions", "change_type", ["revised", "withdrawn"]),
    ("reporting_coverage", "status", ["reported", "missing", "left", "not yet reporting"]),
]

RANGES = [
    ("works_by_country_year", "works", 1, 10_000_000),
    ("works_by_country_year", "open_access_share", 0, 1),
    ("works_by_country_year", "sdg_tagged_share", 0, 1),
    ("topic_trends", "share_of_year", 0, 1),
    ("chemical_sector_by_country_year", "chemical_facilities", 1, 100_000),
    ("chemical_sector_by_country_year", "chemical_co2_tonnes", 0, 1_000_000_000),
]

WARNINGS = {"warn_future_years", "warn_reporting_gaps"}


def check_unique_keys(m: Models) -> DataFrame:
    return q.union_all([q.repeated_keys(m.model(name), key, name)
                        for name, key in UNIQUE_KEYS.items()])


def check_not_null(m: Models) -> DataFrame:
    return q.union_all([q.null_counts(m.model(name), cols, name)
                        for name, cols in REQUIRED.items()])


def check_accepted_values(m: Models) -> DataFrame:
    return q.union_all([q.unaccepted_values(m.model(name), col, values, name)
                        for name, col, values in ACCEPTED])


def check_within_range(m: Models) -> DataFrame:
    return q.union_all([q.out_of_range(m.model(name), col, lo, hi, name)
                        for name, col, lo, hi in RANGES])


def check_product_contracts(spark: SparkSession, m: Models) -> DataFrame:
    return q.union_all([q.contract_problems(spark, m.model(name), contract,
                                            REQUIRED.get(name, []), name)
                        for name, contract in PRODUCT_CONTRACTS.items()])


def check_topic_reconcile(m: Models) -> DataFrame:
    """Years where topic trends do not count every countable work with a topic exactly once."""
    a = (m["topic_trends"].groupBy("publication_year")
         .agg(F.sum("works").cast("long").alias("trend_works")))
    b = (m["countable_works"].where(F.col("topic_id").isNotNull())
         .groupBy(F.col("publication_year").cast("long").alias("publication_year"))
         .agg(F.count(F.lit(1)).alias("countable_works")))
    return (a.join(b, "publication_year", "full")
            .where(~F.col("trend_works").eqNullSafe(F.col("countable_works")))
            .select("publication_year", "trend_works", "countable_works"))


def check_history_invariants(m: Models) -> DataFrame:
    return invariants(m.history, schemas.RELEASE_KEY)


def check_current_count(m: Models) -> DataFrame:
    return current_counts(m.history, m.landed_releases, m.accepted_releases)


def warn_future_years(m: Models) -> DataFrame:
    return (m["stage_works"].where(F.col("is_beyond_current_year"))
            .select("work_id", "publication_year", "publication_date"))


def warn_reporting_gaps(m: Models) -> DataFrame:
    return (m["reporting_coverage"].where(F.col("status") == F.lit("missing"))
            .select("country_code", "reporting_year", "facilities"))


def all_checks(spark: SparkSession, m: Models) -> dict[str, DataFrame]:
    return {
        "check_unique_keys": check_unique_keys(m),
        "check_not_null": check_not_null(m),
        "check_accepted_values": check_accepted_values(m),
        "check_within_range": check_within_range(m),
        "check_product_contracts": check_product_contracts(spark, m),
        "check_topic_reconcile": check_topic_reconcile(m),
        "check_history_invariants": check_history_invariants(m),
        "check_current_count": check_current_count(m),
        "warn_future_years": warn_future_years(m),
        "warn_reporting_gaps": warn_reporting_gaps(m),
    }


def check_summary(spark: SparkSession, m: Models) -> DataFrame:
    """One row per check: severity, violations and whether it passed.

    All checks run as one union of grouped counts, so a single job reads
    each model for them.
    """
    rows = []
    for name, df in all_checks(spark, m).items():
        if name == "check_current_count":
            violations = F.count_if(~F.col("passed"))
        else:
            violations = F.count(F.lit(1))
        severity = "warn" if name in WARNINGS else "error"
        rows.append(df.agg(violations.alias("violations")).select(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
            F.col("violations").cast("long").alias("violations"),
            (F.col("violations") == 0).alias("passed")))
    return q.union_all(rows)


class BuildStopped(RuntimeError):
    pass


def enforce(summary_rows: list) -> None:
    """Stop the build when an error-level check failed; warnings pass through."""
    failed = [r.check_name for r in summary_rows if r.severity == "error" and not r.passed]
    if failed:
        raise BuildStopped("error-level checks failed: " + ", ".join(failed))
