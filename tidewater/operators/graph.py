"""Walks over a dependency graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_root
from tidewater.sources.store import fresh_path

#: Inner nodes up to which all their pairs may be held: a few million rows at most.
CLOSURE_NODES = 2_000


def _written(df: DataFrame) -> DataFrame:
    """The same rows as a table of its own, so that each round is planned by its true size."""
    path = fresh_path(f"{shared_root(df.sparkSession)}/tidewater/graph/links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def contract(links: DataFrame, keep_nodes: int) -> DataFrame:
    """Links with inner nodes taken out, until at most ``keep_nodes`` of them are left.

    ``links`` has (child, child_inner, parent, parent_inner).  An inner node is
    replaced by links from each of its children to each of its parents, which
    leaves unchanged what the outer nodes reach through inner ones.  In every
    round those nodes go that come before all their inner neighbours, first by
    the number of links that their removal makes, then by chance, so no two
    neighbours go at once and a long chain shrinks by a constant share.
    """
    turn = 0
    while True:
        links = _written(links.where("not (child_inner and parent_inner and child = parent)").distinct())
        below = links.where("parent_inner").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("below"))
        above = links.where("child_inner").groupBy(F.col("child").alias("node")).agg(F.count("*").alias("above"))
        # What lacks children or parents is on no path, and makes no link.
        made = F.coalesce("below", F.lit(0)) * F.coalesce("above", F.lit(0))
        inner = _written(below.join(above, "node", "full").select(
            "node", F.struct(F.ceil(F.log2(made + 1)).alias("size"), F.xxhash64(F.lit(turn), "node").alias("draw"),
                             "node").alias("rank")))
        if inner.count() <= keep_nodes:
            return links
        between = links.where("child_inner and parent_inner")
        pairs = between.select(F.col("child").alias("node"), F.col("parent").alias("other")).union(
            between.select("parent", "child"))
        first = pairs.join(inner.select(F.col("node").alias("other"), F.col("rank").alias("other_rank")), "other").groupBy(
            "node").agg(F.min("other_rank").alias("least"))
        gone = _written(inner.join(first, "node", "left").where("least is null or rank < least").select("node"))

        def touching(side: str, how: str, rows: DataFrame) -> DataFrame:
            return rows.join(gone.select(F.col("node").alias(side), F.lit(True).alias(f"{side}_inner")),
                             [side, f"{side}_inner"], how)
        lower = touching("parent", "left_semi", links).select("child", "child_inner", F.col("parent").alias("node"))
        upper = touching("child", "left_semi", links).select(F.col("child").alias("node"), "parent", "parent_inner")
        rest = touching("child", "left_anti", touching("parent", "left_anti", links))
        links = lower.join(upper, "node").select("child", "child_inner", "parent", "parent_inner").union(
            rest.select("child", "child_inner", "parent", "parent_inner"))
        turn += 1


def nearest_marked_ancestors(edges: DataFrame, nodes: DataFrame, starts: DataFrame, marked: str = "is_marked",
                             max_rounds: int = 64, closure_nodes: int = CLOSURE_NODES) -> DataFrame:
    """For each start node, the first marked nodes on every upward path.

    ``edges`` has (child_id, parent_id); ``nodes`` has (node_id, name, <marked>);
    ``starts`` has node_id.  Walking up from a start's parents: a node missing
    from ``nodes`` is skipped, a marked node is recorded and not walked past,
    any other node's parents are walked next, and no node is walked twice.
    The start is not pre-marked, so on a cycle it may record itself.

    What such a walk records is exactly the marked parents of the start and
    of every unmarked node reachable from it through unmarked nodes.  Unmarked
    nodes are contracted until ``closure_nodes`` are left, and the reachability
    among these is computed once for all starts by path doubling: each round
    composes the pairs found in the previous round with the closure so far, so a
    chain of length d needs about log2(d) rounds, and cycles simply stop adding
    pairs.  Returns (start_id, name) pairs.
    """
    known = nodes.select("node_id", "name", F.coalesce(F.col(marked), F.lit(False)).alias("_m"))
    start_ids = starts.select(F.col("node_id").alias("start_id")).distinct()
    up = (edges.select(F.col("child_id").alias("child"), F.col("parent_id").alias("parent")).distinct()
          .join(known.select(F.col("node_id").alias("parent"), (~F.col("_m")).alias("parent_inner")).distinct(), "parent"))

    def links_of(children: DataFrame, inner: Column) -> DataFrame:
        return up.join(children, "child", "left_semi").select("child", inner.alias("child_inner"), "parent", "parent_inner")
    # A start is an outer node below its parents, whether or not it is also on other paths.
    links = contract(links_of(start_ids.select(F.col("start_id").alias("child")), F.lit(False)).union(
        links_of(known.where("not _m").select(F.col("node_id").alias("child")), F.lit(True))), closure_nodes)
    closure = delta = links.where("child_inner and parent_inner").select(
        F.col("child").alias("u"), F.col("parent").alias("v")).checkpoint()
    for _ in range(max_rounds):
        if delta.isEmpty():
            break
        # Only paths that use a pair found last round can be new: the rest
        # were composed in an earlier round (semi-naive doubling).
        c = closure.select(F.col("u").alias("cu"), F.col("v").alias("cv"))
        d = delta.select(F.col("u").alias("du"), F.col("v").alias("dv"))
        forward = d.join(c, F.col("dv") == F.col("cu")).select(F.col("du").alias("u"), F.col("cv").alias("v"))
        backward = c.join(d, F.col("cv") == F.col("du")).select(F.col("cu").alias("u"), F.col("dv").alias("v"))
        delta = forward.union(backward).distinct().join(closure, ["u", "v"], "left_anti").checkpoint()
        closure = closure.union(delta).checkpoint()
    else:
        raise RuntimeError("lineage closure did not converge")
    # Nodes whose marked parents a start records: itself, its unmarked
    # parents, and every unmarked node reachable from those.
    own = links.where("not child_inner")
    direct = own.where("parent_inner").select("child", F.col("parent").alias("u"))
    via = direct.union(direct.join(closure, "u").select("child", "v")).distinct()
    found = own.where("not parent_inner").select("child", "parent").union(
        via.join(links.where("child_inner and not parent_inner").select(F.col("child").alias("u"), "parent"), "u")
        .select("child", "parent")).distinct()
    return (found.join(known.select(F.col("node_id").alias("parent"), "name"), "parent")
            .select(F.col("child").alias("start_id"), "name").distinct())
