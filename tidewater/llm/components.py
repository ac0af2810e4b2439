"""Groups of linked rows: bucket tiles for finding links, and connected components of the links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import checkpoint

#: Rows that one side of a tile holds at most on average; a larger bucket is cut into pairs of parts.
TILE_ROWS = 2048
#: Largest side table that is sent to every executor, in rows of a few dozen bytes.
BROADCAST_ROWS = 100_000


def beside(df: DataFrame, side: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join with a narrow side table: sent to every executor if its counted rows are few, else shuffled."""
    return df.join(F.broadcast(side) if side.count() <= BROADCAST_ROWS else side, keys, how)


def tile_buckets(members: DataFrame, keys: list[str], member: str, tile_rows: int = TILE_ROWS,
                 counts: DataFrame | None = None) -> DataFrame:
    """Deal bucket members to tiles, so that every two members of a bucket meet in exactly one tile.

    A bucket of up to ``tile_rows`` members is one tile (0, 0).  A larger one is
    cut into parts by a hash of ``member``, with one tile for each part and one
    for each two parts, so that no task ever holds a whole hot bucket.  Adds
    ``part`` and ``tile``; within a tile of two parts, pairs inside one part do
    not count.  Rows come out sorted by bucket and tile inside each partition.
    ``counts`` may give the number ``n`` of members by bucket, where members are
    costly to make twice.
    """
    if counts is None:
        counts = members.groupBy(*keys).agg(F.count("*").alias("n"))
    large = checkpoint(counts.where(F.col("n") > tile_rows)
                       .select(*keys, F.ceil(F.col("n") / tile_rows).cast("int").alias("parts")))
    dealt = beside(members, large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(F.lit(7), member), "parts").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda q: (F.least("part", q).cast("long") * F.lit(1 << 31) + F.greatest("part", q)))
    dealt = dealt.withColumn("tile", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long")))
                                               .otherwise(pairs))).drop("parts")
    return dealt.repartition(*keys, "tile").sortWithinPartitions(*keys, "tile")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``keys``, with the place where each group starts."""
    rest: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for k in keys:
            values = table.column(k).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        rest.append(batch)
        table = pa.Table.from_batches(rest)
        at = starts(table)
        if len(at) > 1:
            cut = int(at[-1])
            yield table.slice(0, cut), at[:-1]
            rest = table.slice(cut).to_batches()
    if rest and sum(b.num_rows for b in rest):
        table = pa.Table.from_batches(rest)
        yield table, starts(table)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 linked by pairs (a, b): the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node's ``component``: the smallest node that it reaches.

    ``edges`` has long columns ``a`` and ``b``.  Alternates the large-star and
    small-star steps (Kiveris et al., 2014), whose edges shrink to a star around
    each component's smallest node in about log2 of its diameter in rounds.
    Minima are aggregated before they are joined, so a node with very many
    links is reduced where its links lie.  Nodes without links are not returned.
    """
    edges = checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        # Large star: hand every larger neighbour to the smallest one around.
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: hand every smaller neighbour, and the node itself, to the smallest one.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = checkpoint(edges.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of their ``node``; a node without links is its own."""
    linked = components.select(F.col("node").alias(node), F.col("component").alias("linked"))
    return rows.join(linked, node, "left").withColumn("component", F.coalesce("linked", node)).drop("linked")
