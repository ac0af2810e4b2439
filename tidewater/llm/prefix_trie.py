"""The trie of conversation beginnings: which conversations share their first turns, and what that saves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import checkpoint
from tidewater.llm.tree_totals import subtree_totals
from tidewater.operators.running import ROW_BITS, placed, with_running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: What tells beginnings apart: their number of turns and two sums over their turns.
BEGINNING = ["depth", "sum_a", "sum_b"]


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and number of its first turns, 0 included.

    A beginning is known by two sums of 64-bit digests of its turns and their
    places.  Sums can be made range by range, so a very long conversation is no
    single task's.  ``parent_a`` and ``parent_b`` are the sums without the last
    turn, and ``words`` counts the words of its text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    for name in "ab":
        rows = rows.withColumn(f"digest_{name}", F.xxhash64(F.lit(name), "role", "text"))
    rows = placed(rows, ["conv_id", "turn", "role", "text"], ["conv_id", "words", "digest_a", "digest_b"])
    rows = with_running_totals(rows, ["conv_id"], {"depth": F.lit(1).cast("long")})
    own = {n: F.xxhash64("depth", f"digest_{n}").cast("decimal(38,0)") for n in "ab"}
    rows = checkpoint(rows)
    rows = with_running_totals(rows, ["conv_id"], {f"sum_{n}": own[n] for n in "ab"})
    ids = rows.select("conv_id")
    ids = ids if conversations is None else ids.union(conversations.select("conv_id").where("conv_id is not null"))
    none = F.lit(0).cast("decimal(38,0)")
    empty = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), none.alias("sum_a"), none.alias("sum_b"),
                                  F.lit(None).cast("decimal(38,0)").alias("parent_a"),
                                  F.lit(None).cast("decimal(38,0)").alias("parent_b"), F.lit(0).cast("long").alias("words"))
    return checkpoint(empty.union(rows.select(
        "conv_id", "depth", *[F.col(f"sum_{n}").cast("decimal(38,0)") for n in "ab"],
        *[(F.col(f"sum_{n}") - own[n]).cast("decimal(38,0)") for n in "ab"], "words")))


def build_trie(starts: DataFrame) -> DataFrame:
    """One row per distinct beginning, with its parent and its totals.

    ``conv_id`` is the smallest conversation that begins so; with ``depth`` it
    names the node.  ``saved_tokens`` are the words that needn't be computed again
    where conversations share a beginning, over the whole subtree.
    """
    nodes = checkpoint(starts.groupBy(*BEGINNING).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"))
        .withColumn("node", F.monotonically_increasing_id()))
    root = nodes.where("depth = 0").select("node", "conv_id").first() or (None, None)
    # The root, which may have most of all nodes below it, is no key of this join.
    parents = nodes.where("depth > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("sum_a").alias("parent_a"), F.col("sum_b").alias("parent_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = nodes.where("depth < 2").withColumns({
        name: F.when(F.col("depth") == 1, F.lit(value)).cast("long") for name, value in zip(("parent", "parent_conv_id"), root)})
    nodes = nodes.where("depth > 1").join(parents, ["depth", "parent_a", "parent_b"]).select(*top.columns).union(top)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("private"))
    nodes = checkpoint(nodes.join(children, "node", "left").fillna(0, ["n_children", "private"]))
    # Below a node of one conversation there is one chain with one leaf and nothing saved, so only shared nodes are left.
    tree = nodes.where("n_convs > 1").select(
        "node", "parent", (F.col("private") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    return nodes.join(subtree_totals(tree, ["n_leaves", "saved_tokens"]), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "sum_a", "sum_b")


def ending_ids(starts: DataFrame) -> DataFrame:
    """For each beginning that is a whole conversation: the ids of these, ascending and joined by commas.

    The ids of a very common conversation are joined range by range first.
    """
    last = starts.groupBy("conv_id").agg(F.max(F.struct(*BEGINNING)).alias("last")).select("conv_id", "last.*")
    ranges = placed(last, [*BEGINNING, "conv_id"], ["conv_id", *BEGINNING]).groupBy(
        *BEGINNING, F.shiftright("place", ROW_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return ranges.groupBy(*BEGINNING).agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("range", "ids"))), lambda r: r["ids"]), ",").alias("ids"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with a digest of the conversations that end there.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  They are sorted by
    number, a null one first, and equal numbers by role and text; repeated rows
    stay.  A null role or text is an empty one, and turns without ``conv_id`` are
    left out.  ``conversations`` may add ids of conversations without turns.
    Without any conversation there is no node.
    """
    starts = beginnings(turns, conversations)
    ids = F.coalesce("ids", F.lit("")).cast("binary")
    return (build_trie(starts).join(ending_ids(starts), BEGINNING, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.sha2(ids, 256).alias("ends_sha256")))
