"""Personal values of the raw sources, and the search for them in what the loads keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.schemas import S, STRINGS, struct

AUTHORSHIPS = struct(("authorships", T.ArrayType(struct(
    ("author", struct(("id", S), ("display_name", S), ("orcid", S))), ("raw_author_name", S),
    ("raw_affiliation_strings", STRINGS), ("institutions", T.ArrayType(struct(("display_name", S))))))))
RELEASE_FIELDS = ["facilityName", "city", "Longitude", "Latitude"]


def _values(fields: dict[str, Column]) -> Column:
    """Rows of (personal_field, value) from lists of values by field."""
    def named(name: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast(STRINGS)),
                           lambda v: F.struct(F.lit(name).alias("personal_field"), v.alias("value")))
    return F.inline(F.flatten(F.array(*[named(*field) for field in fields.items()])))


def feed_values(api_records: DataFrame) -> DataFrame:
    """Every value of the personal fields of the raw feed records: authors, affiliations, institution names."""
    people = api_records.select(F.explode(F.from_json("record", AUTHORSHIPS)["authorships"]).alias("p"))
    return people.select(_values({
        "author.id": F.array("p.author.id"), "author.display_name": F.array("p.author.display_name"),
        "author.orcid": F.array("p.author.orcid"), "raw_author_name": F.array("p.raw_author_name"),
        "raw_affiliation_strings": F.col("p.raw_affiliation_strings"),
        "institutions.display_name": F.col("p.institutions.display_name")})).distinct()


def release_values(raw: DataFrame) -> DataFrame:
    """Every value of the personal fields of the raw air releases: a facility's name and place."""
    return raw.select(_values({c: F.array(F.col(c).cast("string")) for c in RELEASE_FIELDS})).distinct()


def _undeclared_or_text(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """Without the columns that are declared as other than text, which files of text can't tell."""
    other = {f.name for f in declared if f.dataType not in (S, STRINGS)}
    return rows.select(*[f"`{c}`" for c in rows.columns if c not in other])


def feed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed feed with every column that its files have, declared or not."""
    return _undeclared_or_text(spark.read.option("basePath", landing_dir).json(landing_dir), schemas.LANDING)


def release_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed air releases with every column that their files have, declared or not."""
    return _undeclared_or_text(spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                               .option("basePath", landing_dir).csv(landing_dir), schemas.RELEASE)
