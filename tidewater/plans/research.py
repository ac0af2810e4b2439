"""Scholarly works: flattening both inflows into one change set, and the research products.

Inflows are the nested snapshot (one row per record, partitioned by the day
it last changed) and the daily feed (one raw JSON record per row).  Both
become the same change-set shape; the works table is kept current from it,
and the products are computed from the works table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.arrays import array_count, nested_distinct
from tidewater.functions.numbers import exact_mean4, share4

# The research subfield the lake keeps (Polymers and Plastics).
SCOPE_SUBFIELD = "subfields/2507"
# Days before the as-of date that the feed re-reads to catch late changes.
RECENT_DAYS = 30


def in_scope(subfield_id: Column, scope_subfield: str = SCOPE_SUBFIELD) -> Column:
    """Null-safe scope test: false when any level of the path is NULL."""
    return F.coalesce(subfield_id == F.lit(scope_subfield), F.lit(False))


def flatten_snapshot(snapshot: DataFrame, scope_subfield: str = SCOPE_SUBFIELD) -> DataFrame:
    """Nested snapshot records to change-set rows, one per input row."""
    topic = F.col("primary_topic")
    return snapshot.select(
        "id", "doi", "title", "publication_date", "publication_year", "type", "language",
        "is_retracted",
        F.coalesce(F.col("is_xpac"), F.lit(False)).alias("is_xpac"),
        topic["id"].alias("topic_id"),
        topic["display_name"].alias("topic_name"),
        topic["score"].cast("double").alias("topic_score"),
        F.transform("sustainable_development_goals", lambda g: g["id"]).alias("sdg_ids"),
        F.col("open_access")["is_oa"].alias("is_oa"),
        F.col("open_access")["oa_status"].alias("oa_status"),
        "cited_by_count", "fwci",
        nested_distinct(F.col("authorships"), "id").alias("institution_ids"),
        nested_distinct(F.col("authorships"), "country_code").alias("country_codes"),
        F.col("created_date").cast("timestamp_ntz").alias("created_date"),
        F.col("updated_date").cast("timestamp_ntz").alias("updated_date"),
        F.lit("snapshot").alias("source"),
        in_scope(topic["subfield"]["id"], scope_subfield).alias("in_scope"),
    )


def nested_institutions(snapshot: DataFrame) -> DataFrame:
    """Each work's institution ids and country codes, first-seen order, no NULLs or repeats."""
    return snapshot.select(
        "id", F.col("updated_date").cast("timestamp_ntz").alias("updated_date"),
        nested_distinct(F.col("authorships"), "id").alias("institution_ids"),
        nested_distinct(F.col("authorships"), "country_code").alias("country_codes"),
    )


def iso_micros(text: Column) -> Column:
    """ISO date or timestamp text as naive-UTC 'YYYY-MM-DDTHH:MM:SS.ffffff'.

    A date-only value gets midnight; an explicit offset is converted to UTC;
    text that is not a timestamp gives NULL.
    """
    said = utc_timestamp(text).cast("string")  # date_format would go through the session's time zone
    return F.concat(F.substring(said, 1, 10), F.lit("T"), F.substring(said, 12, 8), F.lit("."),
                    F.rpad(F.substring(said, 21, 6), 6, "0"))


def utc_timestamp(text: Column) -> Column:
    """ISO text as TIMESTAMP_NTZ in UTC, whatever the session time zone."""
    has_offset = text.rlike(r"[T ]\d{1,2}:.*(Z|[+-]\d{2}(:?\d{2})?)$")
    micros = F.unix_micros(text.try_cast("timestamp"))
    with_offset = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return F.when(has_offset, with_offset).otherwise(text.try_cast("timestamp_ntz"))


def land_feed_records(api_records: DataFrame) -> DataFrame:
    """Raw feed records to the 21 flat landing columns, one row per record.

    Records are parsed with an allow-list schema, so personal fields (author
    names, ORCIDs, raw names and affiliations, institution names) are never
    read.  A record without ``id`` fails the job.
    """
    w = F.from_json(F.col("record"), schemas.FEED_RECORD)
    parsed = api_records.select("fetch_date", w.alias("w"))
    work = F.col("w")
    empty = F.array().cast("array<string>")
    return parsed.select(
        "fetch_date",
        F.when(work["id"].isNull(), F.raise_error(F.lit("feed record without id")))
         .otherwise(work["id"]).alias("id"),
        work["doi"].alias("doi"), work["title"].alias("title"),
        work["publication_date"].alias("publication_date"),
        work["publication_year"].alias("publication_year"),
        work["type"].alias("type"), work["language"].alias("language"),
        work["is_retracted"].alias("is_retracted"), work["is_xpac"].alias("is_xpac"),
        work["primary_topic"]["id"].alias("topic_id"),
        work["primary_topic"]["display_name"].alias("topic_name"),
        work["primary_topic"]["score"].alias("topic_score"),
        F.coalesce(F.transform(work["sustainable_development_goals"], lambda g: g["id"]),
                   empty).alias("sdg_ids"),
        work["open_access"]["is_oa"].alias("is_oa"),
        work["open_access"]["oa_status"].alias("oa_status"),
        work["cited_by_count"].alias("cited_by_count"), work["fwci"].alias("fwci"),
        nested_distinct(work["authorships"], "id", drop_empty=True,
                        empty_when_null=True).alias("institution_ids"),
        nested_distinct(work["authorships"], "country_code", drop_empty=True,
                        empty_when_null=True).alias("country_codes"),
        iso_micros(work["created_date"]).alias("created_date"),
        iso_micros(work["updated_date"]).alias("updated_date"),
    )


def type_feed(landed: DataFrame) -> DataFrame:
    """Landing rows to change-set rows: typed dates, source 'api', all in scope."""
    cols = [F.col("fetch_date")] if "fetch_date" in landed.columns else []
    return landed.select(
        *cols, "id", "doi", "title",
        F.col("publication_date").try_cast("date").alias("publication_date"),
        "publication_year", "type", "language", "is_retracted",
        F.coalesce(F.col("is_xpac"), F.lit(False)).alias("is_xpac"),
        "topic_id", "topic_name", F.col("topic_score").cast("double").alias("topic_score"),
        "sdg_ids", "is_oa", "oa_status", "cited_by_count", "fwci",
        "institution_ids", "country_codes",
        utc_timestamp(F.col("created_date")).alias("created_date"),
        utc_timestamp(F.col("updated_date")).alias("updated_date"),
        F.lit("api").alias("source"), F.lit(True).alias("in_scope"),
    )


def recent_window(works: DataFrame, as_of: dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Works published on or after ``as_of - days``; no upper bound, xpac kept."""
    start = as_of - dt.timedelta(days=days)
    return (works.where(F.col("publication_date") >= F.lit(start))
            .select("id", "publication_date", "updated_date", "source"))


def compare_sources(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """How often the newest rows of two change sets agree about the works that both have, column by column.

    A work may have several newest rows on a side; its values agree if any two
    do, with null equal to null.  One row per compared column, even without a
    shared work.
    """
    columns = [c for c in snapshot.columns if c not in ("id", "updated_date", "source", "in_scope")]

    def newest(rows: DataFrame, side: str) -> DataFrame:
        rank = F.rank().over(Window.partitionBy("id").orderBy(F.col("updated_date").desc_nulls_last()))
        return rows.withColumn("_rank", rank).where("_rank = 1").groupBy("id").agg(*[
            F.struct(F.collect_set(c).alias("values"), F.bool_or(F.col(c).isNull()).alias("null")).alias(f"{side}_{c}")
            for c in columns])

    both = newest(snapshot, "s").join(newest(feed, "f"), "id")

    def counts(c: str) -> Column:
        s, f = F.col(f"s_{c}"), F.col(f"f_{c}")
        same = (s["null"] & f["null"]) | F.arrays_overlap(s["values"], f["values"])
        return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("works"), F.count_if(same).alias("same_works"),
                        F.count_if((F.size(f["values"]) == 0) & ~s["null"]).alias("missing_in_feed"),
                        F.count_if((F.size(s["values"]) == 0) & ~f["null"]).alias("missing_in_snapshot"))
    return both.agg(F.array(*[counts(c) for c in columns]).alias("rows")).select(F.inline("rows"))


# ---------------------------------------------------------------- products


def stage_works(works: DataFrame, as_of: dt.date) -> DataFrame:
    """Renamed works with defaulted flags and derived date flags; no row dropped."""
    return works.select(
        F.col("id").alias("work_id"), "doi", "title", "publication_date", "publication_year",
        F.col("type").alias("work_type"), "language",
        F.coalesce("is_retracted", F.lit(False)).alias("is_retracted"),
        F.coalesce("is_xpac", F.lit(False)).alias("is_xpac"),
        "topic_id", "topic_name", "topic_score",
        F.coalesce("is_oa", F.lit(False)).alias("is_open_access"), "oa_status",
        F.coalesce("cited_by_count", F.lit(0)).alias("cited_by_count"), "fwci",
        "sdg_ids", (array_count(F.col("sdg_ids")) > 0).alias("has_sdg"),
        "country_codes", "institution_ids",
        F.coalesce(F.col("publication_date") > F.lit(as_of), F.lit(False)).alias("is_future_dated"),
        F.coalesce(F.col("publication_year") > F.lit(as_of.year), F.lit(False))
         .alias("is_beyond_current_year"),
        "updated_date", "source",
    )


def countable_rows() -> Column:
    """Whether a staged work counts in products."""
    return (~F.col("is_retracted") & ~F.col("is_xpac") & ~F.col("is_beyond_current_year")
            & F.col("publication_year").isNotNull())


def countable_works(staged: DataFrame) -> DataFrame:
    """Works that count in products: not retracted, not xpac, with a year not beyond the as-of year."""
    return (staged.where(countable_rows())
            .select("work_id", "publication_year", "topic_id", "topic_name", "is_open_access",
                    "has_sdg", "cited_by_count", "fwci", "country_codes"))


def work_countries(countable: DataFrame) -> DataFrame:
    """One row per work and country code; an empty or NULL array gives no row."""
    return countable.select(
        "work_id", F.explode("country_codes").alias("country_code"), "publication_year",
        "is_open_access", "has_sdg", "cited_by_count", "fwci")


def works_by_country_year(countries: DataFrame) -> DataFrame:
    """Works, open-access and SDG counts and shares, citations and mean FWCI per country and year."""
    grouped = countries.groupBy("country_code", "publication_year").agg(
        F.count(F.lit(1)).alias("works"),
        F.count_if(F.col("is_open_access")).alias("open_access_works"),
        F.count_if(F.col("has_sdg")).alias("sdg_tagged_works"),
        F.sum("cited_by_count").cast("long").alias("citations"),
        exact_mean4(F.col("fwci")).alias("mean_fwci"),
    )
    return grouped.select(
        "country_code", F.col("publication_year").cast("long").alias("publication_year"),
        "works", "open_access_works",
        share4(F.col("open_access_works"), F.col("works")).alias("open_access_share"),
        "sdg_tagged_works",
        share4(F.col("sdg_tagged_works"), F.col("works")).alias("sdg_tagged_share"),
        "citations", "mean_fwci",
    )


def figures_changed(start: DataFrame, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Works and open-access works per country and year before and after each feed day that changed them.

    The works of the first load are counted once.  Every day then takes away the
    old versions of its works and adds the new ones, so the cost of a day follows
    its changes, not the table.
    """
    def counts(works: DataFrame, day: Column, sign: Column) -> DataFrame:
        # Staging keeps no other columns, so day and sign travel in one that the products don't read.
        tagged = works.withColumn("doi", F.struct(day.alias("day"), sign.alias("sign")))
        staged = stage_works(tagged, as_of)
        countable = staged.where(countable_rows()).select("doi.*", "publication_year", "is_open_access",
                                                          F.explode("country_codes").alias("country_code"))
        return countable.groupBy("day", "country_code", F.col("publication_year").cast("long").alias("publication_year")).agg(
            F.sum("sign").alias("works"), F.sum(F.when(F.col("is_open_access"), F.col("sign")).otherwise(0)).alias("open_access"))

    moved = counts(start, F.lit(""), F.lit(1)).union(counts(changes, F.col("fetch_date"), F.col("sign")))
    upto = (Window.partitionBy("country_code", "publication_year").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = {f"{n}_after": F.sum(n).over(upto) for n in ("works", "open_access")}
    return (moved.withColumns(after).where("day <> '' and (works <> 0 or open_access <> 0)").select(
        F.col("day").alias("fetch_date"), "country_code", "publication_year",
        (F.col("works_after") - F.col("works")).alias("works_before"), "works_after",
        (F.col("open_access_after") - F.col("open_access")).alias("open_access_before"), "open_access_after"))


def topic_trends(countable: DataFrame) -> DataFrame:
    """Works per topic and year, and the topic's share of that year's works with a topic."""
    per_topic = (countable.where(F.col("topic_id").isNotNull())
                 .groupBy("topic_id", "publication_year")
                 .agg(F.max("topic_name").alias("topic_name"), F.count(F.lit(1)).alias("works")))
    # The year total is a window over the small aggregate, not a second pass over works.
    year_total = F.sum("works").over(Window.partitionBy("publication_year"))
    return per_topic.select(
        "topic_id", "topic_name", F.col("publication_year").cast("long").alias("publication_year"),
        "works", share4(F.col("works"), year_total).alias("share_of_year"))


def country_partnerships(countable: DataFrame) -> DataFrame:
    """Works that two countries share, per year and pair, beside all works of either country.

    Pairs are made within each work's own short list of countries, and counted
    before any shuffle.
    """
    codes = countable.select(F.col("publication_year").cast("long").alias("publication_year"),
                             F.array_sort(F.array_distinct(F.array_compact("country_codes"))).alias("codes"))
    pairs = F.flatten(F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("country_a"), b.alias("country_b")))))
    shared = (codes.select("publication_year", F.explode(pairs).alias("_p"))
              .groupBy("publication_year", "_p.country_a", "_p.country_b").agg(F.count(F.lit(1)).alias("shared_works")))
    own = (codes.select("publication_year", F.explode("codes").alias("country"))
           .groupBy("publication_year", "country").agg(F.count(F.lit(1)).alias("works")))
    for side in ("a", "b"):
        shared = shared.join(own.select("publication_year", F.col("country").alias(f"country_{side}"),
                                        F.col("works").alias(f"works_{side}")), ["publication_year", f"country_{side}"])
    return shared.select("publication_year", "country_a", "country_b", "shared_works", "works_a", "works_b")


def feed_window_options(works: DataFrame) -> DataFrame:
    """For each delay between a work's publication and its record: how many works a feed window that long catches.

    A work recorded on or before its publication day has no delay.
    """
    delay = F.greatest(F.datediff(F.col("created_date").cast("date"), "publication_date"), F.lit(0))
    counts = (works.where(F.col("created_date").isNotNull() & F.col("publication_date").isNotNull())
              .groupBy(delay.alias("window_days")).agg(F.count(F.lit(1)).alias("works")))
    # One row per day of delay is left, few enough for windows over all of them.
    upto = Window.orderBy("window_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("caught_works", F.sum("works").over(upto))
            .withColumn("caught_share", F.col("caught_works") / F.sum("works").over(Window.partitionBy())))
