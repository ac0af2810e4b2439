"""Totals over all subtrees of a tree of any shape, by parallel contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import written


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` with the sum of each of ``values`` over the node and everything below it.

    ``tree`` has unique ``node``, its ``parent`` (null at a root) and numeric
    values without nulls.  Every round rakes all leaves, adding their totals to
    their parents, and then compresses chains: of the nodes left with one child,
    those with a lower hash than both neighbours step aside, and the child takes
    their place and their values.  A tree of n nodes, even a single chain, is gone
    after about log n rounds (Shun et al., 2015).  A node that stepped aside gets its total
    from the node that took its place, by links that double their length in each
    of a few more rounds.
    """
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    state = written(tree.join(kids, "node", "left").select(
        "node", "parent", F.coalesce("kids", F.lit(0)).alias("kids"), *values,
        # What nodes that stepped aside above this one still owe to its parent.
        *[F.lit(0).cast(tree.schema[v].dataType).alias(f"owed_{v}") for v in values]))
    totals, links = [], []
    while state.limit(1).count():
        totals.append(state.where("kids = 0").select("node", *values))
        raked = state.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(F.col("kids") > 0).alias("left"), F.min(F.when(F.col("kids") > 0, F.col("node"))).alias("child"),
            *[F.sum(F.when(F.col("kids") == 0, F.col(v) + F.col(f"owed_{v}")).otherwise(0)).alias(f"raked_{v}")
              for v in values])
        rest = state.where("kids > 0").drop("kids").join(raked, "node").withColumnRenamed("left", "kids").withColumns(
            {v: F.col(v) + F.col(f"raked_{v}") for v in values}).drop(*[f"raked_{v}" for v in values])
        drawn = [F.xxhash64(c) for c in ("node", "parent", "child")]
        rest = rest.withColumn("aside", (F.col("kids") == 1) & F.col("parent").isNotNull()
                               & (drawn[0] < drawn[1]) & (drawn[0] < drawn[2]))
        aside = rest.where("aside").select(
            F.col("child").alias("node"), F.col("node").alias("gone"), F.col("parent").alias("above"),
            *[F.col(v).alias(f"gone_{v}") for v in values], *[F.col(f"owed_{v}").alias(f"above_{v}") for v in values])
        stepped = written(rest.where("not aside").drop("aside", "child").join(aside, "node", "left"))
        links.append(stepped.where("gone is not null").select(
            F.col("gone").alias("node"), F.col("node").alias("to"),
            *[(F.col(f"owed_{v}") + F.col(f"gone_{v}")).alias(v) for v in values]))
        state = stepped.select(
            "node", F.coalesce("above", "parent").alias("parent"), "kids", *values,
            *[(F.col(f"owed_{v}") + F.coalesce(F.col(f"gone_{v}") + F.col(f"above_{v}"), F.lit(0))).alias(f"owed_{v}")
              for v in values])
    if not totals:
        return tree.select("node", *values)
    known, open_links = reduce(DataFrame.union, totals), written(reduce(DataFrame.union, links))
    while True:
        further = open_links.select(F.col("node").alias("to"), F.col("to").alias("next"),
                                    *[F.col(v).alias(f"next_{v}") for v in values])
        joined = open_links.join(further, "to", "left")
        if not joined.where("next is not null").limit(1).count():
            break
        open_links = written(joined.select(
            "node", F.coalesce("next", "to").alias("to"),
            *[(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values]))
    found = open_links.join(known.select(F.col("node").alias("to"), *[F.col(v).alias(f"to_{v}") for v in values]), "to")
    return known.union(found.select("node", *[(F.col(v) + F.col(f"to_{v}")).alias(v) for v in values]))
