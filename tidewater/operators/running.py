"""Running totals over orders that one task can't hold.

A window without a partition, or with a hot one, sorts all its rows in one
task.  Here rows are sorted by ranges, and every range adds what earlier
ranges hold of its first group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root

#: Bits of a place that count rows inside a range; the bits above number the ranges.
ROW_BITS = 33


def placed(rows: DataFrame, order: list[str | Column], keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``place``, a number that rises in ``order``.

    Each range of the order is one task's.  The result is written to the shared
    folder, as ranges may be cut elsewhere if they are made again.
    """
    shared_root(rows.sparkSession)
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select(*keep, F.monotonically_increasing_id().alias("place")).checkpoint())


def with_running_totals(rows: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """Adds the running sum of each of ``totals`` by ``place``, within groups of equal ``keys``.

    ``rows`` come from ``placed``, ordered by ``keys`` first, and ``keys`` hold no null.
    """
    rows = rows.withColumn("_range", F.shiftright("place", ROW_BITS))
    inside = Window.partitionBy("_range", *keys).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    held = rows.groupBy("_range", *keys).agg(*[F.sum(v).alias(f"_held_{n}") for n, v in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only a group that a border cuts has anything before its range, so there are fewer of these rows than ranges.
    before = (held.select("_range", *keys, F.count(F.lit(1)).over(earlier).alias("_ranges"),
                          *[F.sum(f"_held_{n}").over(earlier).alias(f"_before_{n}") for n in totals])
              .where("_ranges > 0").drop("_ranges"))
    summed = rows.withColumns({n: F.sum(v).over(inside) for n, v in totals.items()})
    return (summed.join(F.broadcast(before), ["_range", *keys], "left")
            .withColumns({n: F.col(n) + F.coalesce(F.col(f"_before_{n}"), F.lit(0)) for n in totals})
            .drop("_range", *[f"_before_{n}" for n in totals]))
