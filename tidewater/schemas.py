"""Declared schemas of the loaded tables, the change set and the landing files.

Schemas are fixed and declared, never inferred: a reader passes them so that
only the declared leaves are read, and a missing column fails the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()
STRINGS = T.ArrayType(S)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns shared by the works table and the change set, in table order.
WORK_FIELDS = [
    ("id", S), ("doi", S), ("title", S), ("publication_date", T.DateType()),
    ("publication_year", I), ("type", S), ("language", S), ("is_retracted", B),
    ("is_xpac", B), ("topic_id", S), ("topic_name", S), ("topic_score", D),
    ("sdg_ids", STRINGS), ("is_oa", B), ("oa_status", S), ("cited_by_count", I),
    ("fwci", D), ("institution_ids", STRINGS), ("country_codes", STRINGS),
    ("created_date", TS), ("updated_date", TS), ("source", S),
]
WORK_COLUMNS = [n for n, _ in WORK_FIELDS]
WORKS = struct(*WORK_FIELDS, ("loaded_at", TS))
CHANGES = struct(*WORK_FIELDS, ("in_scope", B))

# The nested snapshot as declared for reading: only these leaves are scanned.
SNAPSHOT = struct(
    ("id", S), ("doi", S), ("title", S), ("publication_date", T.DateType()),
    ("publication_year", I), ("type", S), ("language", S), ("is_retracted", B),
    ("is_xpac", B),
    ("primary_topic", struct(("id", S), ("display_name", S), ("score", T.FloatType()),
                             ("subfield", struct(("id", S), ("display_name", S))))),
    ("sustainable_development_goals", T.ArrayType(struct(("id", S)))),
    ("open_access", struct(("is_oa", B), ("oa_status", S))),
    ("cited_by_count", I), ("fwci", D),
    ("authorships", T.ArrayType(struct(
        ("institutions", T.ArrayType(struct(("id", S), ("country_code", S))))))),
    ("created_date", TS), ("updated_date", TS), ("partition_date", S),
)

# Allow-list of the fields a raw feed record is parsed with.  Author names,
# ORCIDs, raw affiliation strings and institution names are not listed, so
# they are never parsed, let alone written.
FEED_RECORD = struct(
    ("id", S), ("doi", S), ("title", S), ("publication_date", S),
    ("publication_year", I), ("type", S), ("language", S), ("is_retracted", B),
    ("is_xpac", B),
    ("primary_topic", struct(("id", S), ("display_name", S), ("score", D))),
    ("sustainable_development_goals", T.ArrayType(struct(("id", S)))),
    ("open_access", struct(("is_oa", B), ("oa_status", S))),
    ("cited_by_count", I), ("fwci", D),
    ("authorships", T.ArrayType(struct(
        ("institutions", T.ArrayType(struct(("id", S), ("country_code", S))))))),
    ("created_date", S), ("updated_date", S),
)

# The 21 flat landing columns of one feed record (dates as ISO text).
LANDING_FIELDS = [
    ("id", S), ("doi", S), ("title", S), ("publication_date", S),
    ("publication_year", I), ("type", S), ("language", S), ("is_retracted", B),
    ("is_xpac", B), ("topic_id", S), ("topic_name", S), ("topic_score", D),
    ("sdg_ids", STRINGS), ("is_oa", B), ("oa_status", S), ("cited_by_count", I),
    ("fwci", D), ("institution_ids", STRINGS), ("country_codes", STRINGS),
    ("created_date", S), ("updated_date", S),
]
LANDING = struct(*LANDING_FIELDS)
LANDING_COLUMNS = [n for n, _ in LANDING_FIELDS]

# Raw air-release header, in file order; all values are text.
RAW_RELEASE_COLUMNS = [
    "PublicationDate", "countryName", "reportingYear", "EPRTR_SectorCode",
    "EPRTR_SectorName", "EPRTRAnnexIMainActivity", "FacilityInspireId", "facilityName",
    "city", "Longitude", "Latitude", "addressConfidentialityReason", "TargetRelease",
    "Pollutant", "Releases", "confidentialityReason",
]

# Raw column -> landing column, for the nine columns that are kept.
RELEASE_RENAMES = {
    "FacilityInspireId": "facility_id",
    "reportingYear": "reporting_year",
    "Pollutant": "pollutant",
    "countryName": "country_name",
    "EPRTR_SectorCode": "sector_code",
    "EPRTR_SectorName": "sector_name",
    "EPRTRAnnexIMainActivity": "annex_activity",
    "Releases": "releases_kg",
    "confidentialityReason": "confidentiality_reason",
}

RELEASE_KEY = ["facility_id", "reporting_year", "pollutant"]
RELEASE_TRACKED = ["country_name", "sector_code", "sector_name", "annex_activity",
                   "releases_kg", "confidentiality_reason"]
RELEASE_FIELDS = [
    ("facility_id", S), ("reporting_year", I), ("pollutant", S), ("country_name", S),
    ("sector_code", S), ("sector_name", S), ("annex_activity", S), ("releases_kg", D),
    ("confidentiality_reason", S),
]
RELEASE_COLUMNS = [n for n, _ in RELEASE_FIELDS]
RELEASE = struct(*RELEASE_FIELDS)
HISTORY = struct(*RELEASE_FIELDS, ("valid_from_version", I), ("valid_to_version", I),
                 ("loaded_at", TS))

COUNTRY_CODES = struct(("country_name", S), ("country_code", S))
REPORTING_EXITS = struct(("country_code", S), ("last_reporting_year", L), ("reason", S))
