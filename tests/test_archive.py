import datetime as dt

from tidewater import schemas
from tidewater.plans.products import PRODUCTS, Models
from tidewater.plans.refresh import archive_products


def test_an_archive_holds_every_product_whole(spark, tmp_path):
    """Texts with odd white space, nulls and empty lists come back, and so do tables without rows."""
    work = dict.fromkeys(schemas.WORKS.names) | {
        "id": "W1", "title": "　tide \n\"pool\"\t", "publication_year": 2020, "publication_date": dt.date(2020, 1, 2),
        "country_codes": ["DE", "FR"], "sdg_ids": [], "topic_id": "T1", "topic_name": "", "is_xpac": False, "source": "api"}
    works = spark.createDataFrame([tuple(work.values()), tuple((work | {"id": "W2", "country_codes": None}).values())], schemas.WORKS)
    none = spark.createDataFrame([], schemas.HISTORY)
    m = Models(works=works, history=none, landed_releases=none, country_codes=spark.createDataFrame([], schemas.COUNTRY_CODES),
               reporting_exits=spark.createDataFrame([], schemas.REPORTING_EXITS), as_of=dt.date(2026, 10, 6))
    folder = str(tmp_path / "archive")
    contents = {r["product"]: r for r in archive_products(spark, m, folder).collect()}
    assert list(contents) == ["works", "air_releases", *PRODUCTS]
    assert contents["works_by_country_year"].rows == 2 and contents["air_releases"].rows == 0
    assert contents["air_releases"].column_names == schemas.HISTORY.names
    held = spark.read.parquet(f"{folder}/works")
    assert held.schema == works.schema and sorted(held.collect()) == sorted(works.collect())
    assert spark.read.parquet(f"{folder}/reporting_coverage").schema["status"].dataType == schemas.S
