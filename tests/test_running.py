import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tidewater.operators.running import placed, with_running_totals


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Keeps Spark from putting the few rows of a test into one range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_totals_equal_a_plain_pass(spark):
    """One group holds half of all rows, so that several ranges share it."""
    draw = random.Random(1)
    rows = [(draw.choice(["hot", f"k{draw.randint(0, 30)}"]), i, draw.randint(-5, 9)) for i in range(4000)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "key string, at int, n int")
    ordered = placed(table, ["key", "at"], ["key", "at", "n"])
    assert ordered.select(F.shiftright("place", 33)).where("key = 'hot'").distinct().count() > 1
    got = with_running_totals(ordered, ["key"], {"total": F.col("n"), "number": F.lit(1)}).collect()
    want = {}
    for key in {k for k, _, _ in rows}:
        own = sorted((at, n) for k, at, n in rows if k == key)
        want |= {(key, at): (total, i + 1) for i, ((at, _), total) in enumerate(zip(own, accumulate(n for _, n in own)))}
    assert {(r.key, r.at): (r.total, r.number) for r in got} == want and len(got) == 4000


def test_one_order_over_all_rows(spark):
    table = spark.range(1000).selectExpr("id", "id % 7 as x")
    got = with_running_totals(placed(table, [F.desc("x"), "id"], ["id", "x"]), [], {"number": F.lit(1)}).collect()
    assert [r.id for r in sorted(got, key=lambda r: r.number)] == sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert with_running_totals(placed(table.limit(0), ["id"], ["id"]), [], {"number": F.lit(1)}).count() == 0
