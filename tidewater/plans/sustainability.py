"""Industrial air releases: landing of full releases, SCD2 history and the emissions products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.numbers import is_integer, is_number
from tidewater.functions.text import clean_text, strip_ws
from tidewater.operators.scd2 import revisions

# Codes and names that the emissions products filter on.
CHEMICAL_SECTOR = "4"
POLYMER_ACTIVITY = "4(a)(viii)"
CO2 = "Carbon dioxide (CO2)"
NMVOC = "Non-methane volatile organic compounds (NMVOC)"
AIR = "AIR"

KEY = schemas.RELEASE_KEY
VERSION = "release_version"


def require_columns(raw: DataFrame, columns: list[str] = schemas.RAW_RELEASE_COLUMNS) -> None:
    """Fail the load when a source column is missing from the release."""
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"release lacks source columns: {', '.join(missing)}")


def air_rows(raw: DataFrame) -> DataFrame:
    """Rows released to air; the target is compared untrimmed.  Without the column all rows stay."""
    if "TargetRelease" not in raw.columns:
        return raw
    return raw.where(F.col("TargetRelease") == F.lit(AIR))


def parsed_year(text: F.Column) -> F.Column:
    """A year as an integer; NULL if the text is none or out of range, which rejects its version."""
    return F.when(is_integer(text), text.try_cast("int"))


def validate_release_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that make their version fail: blank key, non-integer year, unparsable quantity."""
    rows = air_rows(raw).select(
        VERSION,
        F.coalesce(strip_ws("FacilityInspireId"), F.lit("")).alias("facility_id"),
        F.coalesce(strip_ws("reportingYear"), F.lit("")).alias("reporting_year"),
        F.coalesce(strip_ws("Pollutant"), F.lit("")).alias("pollutant"),
        F.coalesce(strip_ws("Releases"), F.lit("")).alias("releases"),
    )
    blank_key = ((F.col("facility_id") == "") | (F.col("reporting_year") == "")
                 | (F.col("pollutant") == ""))
    problem = (F.when(blank_key, F.lit("blank key"))
               .when(parsed_year(F.col("reporting_year")).isNull(), F.lit("bad year"))
               .when((F.col("releases") != "") & ~is_number(F.col("releases")), F.lit("bad number")))
    return rows.withColumn("problem", problem).where(F.col("problem").isNotNull())


def _cleaned_with_flag(raw: DataFrame) -> DataFrame:
    kg_text = F.coalesce(strip_ws("Releases"), F.lit(""))
    cols = [F.col(VERSION)]
    for raw_name, name in schemas.RELEASE_RENAMES.items():
        value = clean_text(raw_name)
        if name == "reporting_year":
            value = parsed_year(value)
        elif name == "releases_kg":
            value = F.when(is_number(value), value.try_cast("double"))
        cols.append(value.alias(name))
    ok_number = (kg_text == F.lit("")) | is_number(kg_text)
    cols.append(ok_number.alias("_ok_number"))
    rows = air_rows(raw).select(*cols)
    valid = (F.col("facility_id").isNotNull() & F.col("reporting_year").isNotNull()
             & F.col("pollutant").isNotNull() & F.col("_ok_number"))
    return rows.select(VERSION, *schemas.RELEASE_COLUMNS, valid.alias("_valid"))


def clean_release_rows(raw: DataFrame) -> DataFrame:
    """Air rows renamed to the nine landing columns, stripped, blanks as NULL, typed.

    Only the allow-listed columns survive, so facility names, cities and
    coordinates never reach a landing file.  Numbers that do not parse
    become NULL here; ``validate_release_rows`` lists their rows.
    """
    return _cleaned_with_flag(raw).drop("_valid")


def valid_release_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows that ``validate_release_rows`` does not list."""
    return _cleaned_with_flag(raw).where(F.col("_valid")).drop("_valid")


def release_key_conflicts(raw: DataFrame) -> DataFrame:
    """Keys with more than one distinct cleaned row within a version (invalid rows left out)."""
    return (valid_release_rows(raw).distinct()
            .groupBy(VERSION, *KEY).agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") > 1))


def rejected_versions(raw: DataFrame) -> DataFrame:
    """Versions rejected whole, with the reasons found (one row per version and reason)."""
    bad_rows = validate_release_rows(raw).select(VERSION, F.col("problem").alias("reason"))
    conflicts = release_key_conflicts(raw).select(VERSION, F.lit("conflicting key").alias("reason"))
    return bad_rows.unionByName(conflicts).distinct()


def accepted_versions(raw: DataFrame) -> list[int]:
    """Release versions without a reason for rejection, ascending."""
    require_columns(raw)
    found = raw.select(VERSION).distinct().join(rejected_versions(raw), VERSION, "left_anti").collect()
    return sorted(int(r[0]) for r in found)


def land_air_release(raw: DataFrame) -> DataFrame:
    """Landing rows of every accepted version: cleaned, word-for-word repeats collapsed."""
    require_columns(raw)
    rejected = rejected_versions(raw).select(VERSION).distinct()
    return (clean_release_rows(raw).join(rejected, VERSION, "left_anti").distinct())


# ---------------------------------------------------------------- products


def stage_air_releases(history: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Current rows with their ISO code, tonnes, and chemical-sector and polymer flags.

    The code lookup is a left join to the country seed, a fixed list of
    names, so it is broadcast.  An unknown name keeps a NULL code.
    """
    codes = F.broadcast(country_codes.select("country_name", "country_code"))
    current = history.where(F.col("valid_to_version").isNull())
    return current.join(codes, "country_name", "left").select(
        "facility_id", "reporting_year", "pollutant", "country_code", "country_name",
        "sector_code", "annex_activity", "releases_kg",
        (F.col("releases_kg") / F.lit(1000.0)).alias("releases_tonnes"),
        F.col("confidentiality_reason"),
        F.coalesce(F.col("sector_code") == F.lit(CHEMICAL_SECTOR), F.lit(False))
         .alias("is_chemical_industry"),
        F.coalesce(F.col("annex_activity") == F.lit(POLYMER_ACTIVITY), F.lit(False))
         .alias("is_polymer_production"),
        "valid_from_version",
    )


def chemical_sector_by_country_year(staged: DataFrame) -> DataFrame:
    """Chemical-sector facilities, CO2 and polymer NMVOC tonnes, and withheld values per country and year.

    Aggregated in two steps, first per facility and then per country and
    year, so the two distinct counts need no row expansion and a country
    holding a large share of rows is reduced map-side before its shuffle.
    A sum with no value stays NULL.
    """
    tonnes, polymer, pollutant = F.col("releases_tonnes"), F.col("is_polymer_production"), F.col("pollutant")
    per_facility = (staged.where(F.col("is_chemical_industry"))
                    .groupBy("country_code", "reporting_year", "facility_id")
                    .agg(F.max(polymer).alias("polymer"),
                         F.sum(F.when(pollutant == F.lit(CO2), tonnes)).alias("co2"),
                         F.sum(F.when(polymer & (pollutant == F.lit(CO2)), tonnes)).alias("polymer_co2"),
                         F.sum(F.when(polymer & (pollutant == F.lit(NMVOC)), tonnes)).alias("nmvoc"),
                         F.count_if(F.col("releases_kg").isNull()).alias("confidential")))
    return (per_facility.groupBy("country_code", "reporting_year")
            .agg(F.count(F.lit(1)).alias("chemical_facilities"),
                 F.count_if(F.col("polymer")).alias("polymer_facilities"),
                 F.sum("co2").alias("chemical_co2_tonnes"),
                 F.sum("polymer_co2").alias("polymer_co2_tonnes"),
                 F.sum("nmvoc").alias("polymer_nmvoc_tonnes"),
                 F.sum("confidential").cast("long").alias("confidential_values"))
            .select("country_code", F.col("reporting_year").cast("long").alias("reporting_year"),
                    "chemical_facilities", "polymer_facilities", "chemical_co2_tonnes",
                    "polymer_co2_tonnes", "polymer_nmvoc_tonnes", "confidential_values"))


def reporting_coverage(staged: DataFrame, exits: DataFrame) -> DataFrame:
    """Country by year grid of distinct facilities, each cell reported, not yet reporting, left or missing.

    Years are those observed anywhere.  The year list is one small scalar
    (the distinct calendar years) that each country row expands, so the
    grid is built without a cross join; the cells are a grouped count.
    """
    rows = staged.where(F.col("country_code").isNotNull())
    cells = (rows.groupBy("country_code", "reporting_year")
             .agg(F.count_distinct("facility_id").alias("facilities")))
    years = cells.select(F.array_sort(F.collect_set("reporting_year"))).scalar()
    countries = cells.groupBy("country_code").agg(F.min("reporting_year").alias("first_year"))
    grid = countries.select("country_code", "first_year", F.explode(years).alias("reporting_year"))
    last = exits.select("country_code", F.col("last_reporting_year").cast("long").alias("last_year"))
    status = (F.when(F.col("facilities").isNotNull(), F.lit("reported"))
              .when(F.col("reporting_year") < F.col("first_year"), F.lit("not yet reporting"))
              .when(F.col("reporting_year") > F.col("last_year"), F.lit("left"))
              .otherwise(F.lit("missing")))
    return (grid.join(cells, ["country_code", "reporting_year"], "left")
            .join(F.broadcast(last), "country_code", "left")
            .select("country_code", F.col("reporting_year").cast("long").alias("reporting_year"),
                    F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities"),
                    status.alias("status")))


def air_release_revisions(history: DataFrame) -> DataFrame:
    """Closed history rows with what replaced them: revised with old and new kg, or withdrawn."""
    r = revisions(history, KEY, "releases_kg")
    return r.select(
        "facility_id", F.col("reporting_year").cast("long").alias("reporting_year"), "pollutant",
        F.col("from_version").cast("long").alias("from_version"),
        F.col("revised_in_version").cast("long").alias("revised_in_version"),
        F.col("previous_value").alias("previous_releases_kg"),
        F.col("revised_value").alias("revised_releases_kg"), "change_type")


def research_vs_emissions(emissions: DataFrame, research: DataFrame) -> DataFrame:
    """Chemical-sector country-years beside their polymer research output and shares.

    Both inputs are products (one row per country and year), so the join is
    between two small aggregates, never the raw tables.
    """
    w = research.select("country_code", F.col("publication_year").alias("reporting_year"),
                        F.col("works").alias("_works"), "sdg_tagged_share", "open_access_share")
    return (emissions.join(w, ["country_code", "reporting_year"], "left")
            .select("country_code", F.col("reporting_year").alias("year"),
                    F.coalesce(F.col("_works"), F.lit(0)).cast("long").alias("polymer_works"),
                    "sdg_tagged_share", "open_access_share", "polymer_facilities",
                    "polymer_co2_tonnes", "chemical_facilities", "chemical_co2_tonnes"))


def co2_by_release(history: DataFrame, versions: list[int], country_codes: DataFrame) -> DataFrame:
    """Chemical-sector CO2 per country and year as each release states it, beside the release before.

    ``versions`` are the accepted releases.  A history row counts in each release
    that it is valid in, and in the one after that as the earlier figure.
    ``changed_values`` counts facilities that came, went or changed their value.
    """
    def valid(version: int | None) -> F.Column:
        if version is None:
            return F.lit(False)
        return (F.col("valid_from_version") <= version) & (
            F.col("valid_to_version").isNull() | (F.col("valid_to_version") > version))

    versions = sorted(versions) or [0]  # without a release the history is empty, and so is the result
    places = F.array(*[F.struct(F.lit(v).cast("long").alias("release_version"), valid(v).alias("now"),
                                valid(before).alias("before")) for v, before in zip(versions, [None, *versions])])
    stated = (history.where((F.col("sector_code") == CHEMICAL_SECTOR) & (F.col("pollutant") == CO2))
              .join(F.broadcast(country_codes.select("country_name", "country_code")), "country_name", "left")
              .select("country_code", F.col("reporting_year").cast("long").alias("reporting_year"), "facility_id",
                      "releases_kg", F.inline(places)).where(F.col("now") | F.col("before")))
    group = ["release_version", "country_code", "reporting_year"]
    facilities = stated.groupBy(*group, "facility_id").agg(
        F.max(F.when(F.col("now"), F.col("releases_kg"))).alias("kg"),
        F.max(F.when(F.col("before"), F.col("releases_kg"))).alias("kg_before"),
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
    changed = (F.col("now") != F.col("before")) | ~F.col("kg").eqNullSafe(F.col("kg_before"))
    return facilities.groupBy(*group).agg(
        (F.sum("kg") / 1000).alias("co2_tonnes"), (F.sum("kg_before") / 1000).alias("previous_tonnes"),
        F.count_if(changed).alias("changed_values"))
