from tidewater.operators.spans import year_spans

WBCY = ("country_code string, publication_year bigint, works bigint, open_access_works bigint")
CODES = [("Germany", "DE"), ("France", "FR"), ("Netherlands", "NL"), ("Czechia", "CZ"),
         ("United Kingdom", "GB")]


def codes(spark):
    return spark.createDataFrame(CODES, "country_name string, country_code string")


def chemical(spark, rows):
    return spark.createDataFrame(rows, "country_code string, reporting_year bigint, "
                                       "chemical_co2_tonnes double")


def test_single_year_run(spark):
    df = spark.createDataFrame([("A", 2001), ("A", 2003), ("A", 2004), ("A", 2005)], "g string, y bigint")
    assert year_spans(df, ["g"], "y").first().spans == "2001, 2003–2005"
