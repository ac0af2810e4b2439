import time

from pyspark.sql import functions as F

from tidewater.functions.arrays import nested_distinct
from tidewater.functions.numbers import is_integer, is_number, share4
from tidewater.functions.text import clean_text, squeeze_ws, strip_ws

AUTHORSHIPS = "array<struct<institutions:array<struct<id:string,country_code:string>>>>"


def test_strip_removes_unicode_white_space(spark):
    rows = [(" a b\t",), ("  x　",), ("﻿y",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(strip_ws("v")).collect()]
    assert got == ["a b", "x", "﻿y", "", None]
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["a b", "x", "﻿y", None, None]


def test_strip_removes_every_white_space_character(spark):
    white = [chr(c) for c in range(0x11000) if chr(c).isspace()]
    rows = [(f"{w}a{w}b{w}{w}",) for w in white]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(strip_ws("v")).collect()]
    assert got == [f"a{w}b" for w in white]


def test_strip_takes_no_longer_for_white_space_within_a_text(spark):
    text = "a" + " " * 400_000 + "b"
    df = spark.createDataFrame([(f" {text} ",)], "v string")
    began = time.monotonic()
    assert df.select(strip_ws("v")).first()[0] == text
    assert time.monotonic() - began < 10


def test_squeeze_white_space(spark):
    df = spark.createDataFrame([("  two\n\n words  here ",)], "v string")
    assert df.select(squeeze_ws("v")).first()[0] == "two words here"


def test_share_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (0, 5), (3, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(share4(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0713, 0.125, 0.0, None, 0.6667]


def test_number_and_integer_patterns(spark):
    df = spark.createDataFrame([("1250.5",), ("1.2e3",), ("-3",), ("12,5",), ("abc",), (".5",)], "v string")
    got = df.select(is_number(F.col("v")), is_integer(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(True, False), (True, False), (True, True),
                                       (False, False), (False, False), (True, False)]


def test_nested_distinct_keeps_first_seen_order_and_skips_null_lists(spark):
    def at(*places):
        return {"institutions": [{"id": i, "country_code": c} for i, c in places]}
    works = [
        ([at(("lab-7", "PT"), ("lab-2", None)), at(("lab-2", "KE"), ("lab-7", "PT"), (None, "CL"))],),
        ([{"institutions": None}, at(), at(("lab-5", "KE"))],), (None,), ([],)]
    got = spark.createDataFrame(works, f"a {AUTHORSHIPS}").select(
        nested_distinct(F.col("a"), "id"), nested_distinct(F.col("a"), "country_code")).collect()
    assert [tuple(r) for r in got] == [
        (["lab-7", "lab-2"], ["PT", "KE", "CL"]), (["lab-5"], ["KE"]), (None, None), ([], [])]


def test_nested_distinct_feed_variant_drops_empty_and_defaults(spark):
    authorships = [{"institutions": [{"id": "", "country_code": "FR"}, {"id": "I9", "country_code": ""}]}]
    df = spark.createDataFrame([(authorships,), (None,)], f"a {AUTHORSHIPS}")
    got = df.select(nested_distinct(F.col("a"), "id", drop_empty=True, empty_when_null=True)).collect()
    assert [r[0] for r in got] == [["I9"], []]
