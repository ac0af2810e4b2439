"""Each data check finds the faults planted for it, and a build without faults is published."""

import datetime as dt

from tidewater import schemas
from tidewater.operators import quality as q
from tidewater.plans.products import PRODUCTS, Models
from tidewater.plans.refresh import build_products
from tidewater.sources.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_faults_are_counted(spark):
    df = spark.createDataFrame([
        ("a", 1, "open", 0.0), ("a", 1, "Open", 1.0), ("a", 2, None, 1.5), ("b", None, "shut", -0.5), ("b", None, "shut", None),
        (None, 1, "shut", 1.5), ("c", 3, "open", float("nan"))], "k string, n int, state string, share double")
    assert rows(q.repeated_keys(df, ["k", "n"], "m")) == [("m", "a|1", 2)]
    assert rows(q.null_counts(df, ["k", "n", "share"], "m")) == [("m", "k", 1), ("m", "n", 2), ("m", "share", 1)]
    assert rows(q.unaccepted_values(df, "state", ["open", "Open"], "m")) == [("m", "state", "shut", 3)]
    found = {str(r.value): r["rows"] for r in q.out_of_range(df, "share", 0, 1, "m").collect()}
    assert found == {"1.5": 2, "-0.5": 1, "nan": 1}
    contract = [("k", "string"), ("n", "bigint"), ("state", "string"), ("gone", "date")]
    assert rows(q.contract_problems(spark, df, contract, ["k", "state", "gone"], "p")) == [
        ("p", "gone", "missing"), ("p", "k", "nulls"), ("p", "n", "type"), ("p", "share", "extra"), ("p", "state", "nulls")]


def test_a_clean_build_is_published_and_a_fault_stops_it(spark, tmp_path):
    def models(updated):
        work = dict.fromkeys(schemas.WORKS.names) | {
            "id": "W1", "publication_year": 2020, "country_codes": ["DE"], "topic_id": "T1", "is_xpac": False, "source": "api",
            "updated_date": updated}
        none = spark.createDataFrame([], schemas.HISTORY)
        return Models(works=spark.createDataFrame([tuple(work.values())], schemas.WORKS), history=none,
                      landed_releases=spark.createDataFrame([], schemas.struct(("release_version", schemas.I), *schemas.RELEASE_FIELDS)),
                      country_codes=spark.createDataFrame([], schemas.COUNTRY_CODES),
                      reporting_exits=spark.createDataFrame([], schemas.REPORTING_EXITS), as_of=dt.date(2026, 10, 6))
    store = TableStore(spark, str(tmp_path / "store"))
    stopped = build_products(spark, models(None), store).collect()
    assert {r.stopped_by for r in stopped} == {"check_not_null"} and not store.entries()
    built = {r["product"]: r for r in build_products(spark, models(dt.datetime(2026, 1, 1)), store).collect()}
    assert list(built) == PRODUCTS and all(r.published for r in built.values())
    assert built["works_by_country_year"]["rows"] == 1 and len(store.entries()) == len(PRODUCTS)
