"""Mixing sources to target weights by entropy balancing, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import beside
from tidewater.llm.texts import checkpoint, written
from tidewater.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Most copies of one document, and so the most that a source can grow.
MAX_COPIES = 3
#: Newton steps end when every source's expected words are this near their target, as a share of it.
BALANCE_ERROR = 1e-6
#: Bins into which documents are counted, by how near they are to being rounded the other way.
BINS = 1024
#: Single documents whose copies change last, to bring a source still nearer to its target.
LAST_CHANGES = 3


def sized(docs: DataFrame, doc_id: str, text: str, source: str, *more: Column) -> DataFrame:
    """``key`` (the source, with null apart from every text), ``source``, ``size`` in words and ``draw`` in [0, 1)."""
    return docs.select(
        *more,
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("")).alias("key"),
        F.col(f"`{source}`").alias("source"), F.col(f"`{doc_id}`").alias("id"),
        F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.pmod(F.xxhash64(F.lit("draw"), f"`{doc_id}`"), F.lit(1 << 40)) / F.lit(1 << 40)).alias("draw"))


def source_targets(per: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` words to one row per source with its ``source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn, and
    share all words by weight.  No target exceeds ``max_copies`` times its
    source; the excess goes to the others by weight, again and again.  That ends
    at one level of words per unit of weight, found by filling the sources in
    order of the level at which each is full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    per = (per.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
           .withColumn("full", F.col("source_size").cast("double") * max_copies))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("full") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("level", words / weight)
    # The first source that its level doesn't fill sets the level for all that aren't full.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"),
                         F.struct(F.col("full") / F.col("weight"), "key", "level"))).over(everything)["level"]
    return (per.withColumn("target", F.least("full", F.coalesce(level * F.col("weight"), F.col("full"))))
            .drop("weight", "full", "level"))


def rate(max_copies: int = MAX_COPIES) -> Column:
    """Expected copies of a document: an exponential of its size, tilted by its source; a null tilt means the most."""
    return F.coalesce(F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size") / F.col("mean"))),
                      F.lit(float(max_copies)))


def balance(sizes: DataFrame, per: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``tilt``, the multiplier of each source's constraint on words, and its ``mean`` size.

    Among all document rates from 0 to ``max_copies`` whose expected words meet
    the target, entropy balancing takes those that depart least from one copy
    each (relative entropy).  They are min(max_copies, exp(tilt * size / mean)),
    and the tilts solve a convex problem.  Documents of one source and size share their
    rate, so each Newton step is one aggregation over counts by source and size.
    A step that leaves the known bracket of the root, or isn't at most half as
    long as the last, is replaced by one to the middle of the bracket, so the
    steps always end.  A source whose target is all it can give has a null tilt, and one
    without words keeps its documents once.
    """
    lengths = written(sizes.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("docs")))
    facts = lengths.groupBy("key").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"),
                                       F.min("size").alias("least"))
    grows = F.col("target") > F.col("source_size")
    top = F.log(F.lit(float(max_copies))) * F.col("mean") / F.col("least")
    per = per.join(facts, "key", "left")
    state = written(per.where(F.col("target") < F.col("source_size") * max_copies * (1 - BALANCE_ERROR))
                       .select("key", "target", "mean", F.lit(0.0).alias("tilt"), F.when(grows, 0.0).alias("low"),
                               F.when(grows, top).otherwise(0.0).alias("high"), F.lit(1.0).alias("error"),
                               F.lit(float("inf")).alias("moved")))
    while state.where(F.col("error") > 0).limit(1).count():
        words = F.col("docs") * F.col("size") * rate(max_copies)
        slope = F.when(rate(max_copies) < max_copies, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = beside(lengths, state.select("key", "mean", "tilt"), ["key"]).groupBy("key").agg(
            F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        over = F.col("words") > F.col("target")
        step = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        inside = ((step <= F.col("high")) & (F.col("low").isNull() | (step >= F.col("low")))
                  & (F.abs(step - F.col("tilt")) <= F.col("moved") / 2))
        middle = F.when(F.col("low").isNull(), F.col("tilt") * 2 - 1).otherwise((F.col("low") + F.col("high")) / 2)
        error = F.abs(F.col("words") / F.col("target") - 1)
        state = written(
            state.drop("error").join(sums, "key")
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.greatest("low", "tilt")))
            .withColumn("high", F.when(over, F.least("high", "tilt")).otherwise(F.col("high")))
            .withColumn("error", F.when(error > BALANCE_ERROR, error).otherwise(0.0))
            .withColumn("next", F.when(F.col("error") == 0, F.col("tilt")).when(inside, step).otherwise(middle))
            .withColumns({"moved": F.abs(F.col("next") - F.col("tilt")), "tilt": F.col("next")})
            .drop("words", "slope", "next"))
    # Rounded, so that sums added up in another order still give the same copies.
    solved = per.join(state.select("key", F.round("tilt", 9).alias("tilt")), "key", "left")
    return solved.withColumns({"tilt": F.when(F.col("source_size") == 0, 0.0).otherwise(F.col("tilt")),
                               "mean": F.coalesce("mean", F.lit(1.0))})


def first_copies(max_copies: int = MAX_COPIES) -> Column:
    """A document's rate rounded up or down by its draw, so that copies meet the rates on average."""
    return F.floor(rate(max_copies) + F.col("draw")).cast("int")


def nearness(max_copies: int = MAX_COPIES) -> Column:
    """How far a document's draw is from rounding the way its source needs: up (``turn`` 1) or down (-1).

    Null where that is impossible, as the document has the most copies or none.
    """
    rest = rate(max_copies) + F.col("draw") - first_copies(max_copies)
    return (F.when((F.col("turn") > 0) & (first_copies(max_copies) < max_copies), 1 - rest)
            .when((F.col("turn") < 0) & (first_copies(max_copies) > 0), rest))


def copies(max_copies: int = MAX_COPIES) -> Column:
    """Copies of a document under the plan of its source."""
    changed = (nearness(max_copies) < F.col("reach")) | F.array_contains("last", F.col("id"))
    return first_copies(max_copies) + F.when(changed, F.col("turn")).otherwise(0)


def round_to_target(sizes: DataFrame, plan: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Completes the plan so that whole copies bring every source next to its target.

    Rounding by draws misses a target by chance.  The documents nearest to being
    rounded the other way are changed by one copy, up to the ``reach`` at which
    they make up for it.  That reach comes from words counted in bins, and again
    in the bins of one bin.  A few single documents, each the largest that still
    fits, then fill most of what is left.
    """
    plan = plan.withColumns({"turn": F.lit(0), "reach": F.lit(0.0),
                             "last": F.array().cast(sizes.select(F.array("id")).schema[0].dataType)})
    taken = (beside(sizes, plan.drop("source"), ["key"]).groupBy("key")
             .agg(F.sum(F.col("size") * copies(max_copies)).alias("taken")))
    short = F.col("target") - F.col("taken")
    plan = checkpoint(plan.join(taken, "key").withColumn("turn", F.signum(short).cast("int"))
                      .withColumn("short", F.abs(short)).drop("taken"))
    for width in (1 / BINS, 1 / BINS ** 2):
        place = F.floor((nearness(max_copies) - F.col("reach")) / width)
        counted = (beside(sizes, plan.drop("source"), ["key"]).withColumn("bin", place)
                   .where(F.col("bin").between(0, BINS - 1)).groupBy("key", "bin").agg(F.sum("size").alias("words")))
        running = counted.withColumn("words", F.sum("words").over(Window.partitionBy("key").orderBy("bin")))
        # The first bin that holds too much ends the reach; the next pass looks into it.
        ends = (running.join(plan.select("key", "short"), "key")
                .groupBy("key").agg(F.min(F.when(F.col("words") > F.col("short"), F.col("bin"))).alias("bin"),
                                    F.max(F.when(F.col("words") <= F.col("short"), F.col("words"))).alias("words")))
        plan = checkpoint(plan.join(ends, "key", "left")
                          .withColumn("reach", F.col("reach") + F.coalesce("bin", F.lit(BINS)) * width)
                          .withColumn("short", F.col("short") - F.coalesce("words", F.lit(0))).drop("bin", "words"))
    for _ in range(LAST_CHANGES):
        fits = ((F.col("size") > 0) & (F.col("size") <= F.col("short")) & (nearness(max_copies) >= F.col("reach"))
                & ~F.array_contains("last", F.col("id")))
        best = (beside(sizes, plan.drop("source"), ["key"]).where(fits).groupBy("key")
                .agg(F.max(F.struct("size", "id")).alias("best")))
        plan = checkpoint(plan.join(best, "key", "left")
                          .withColumn("last", F.when(F.col("best").isNull(), F.col("last"))
                                      .otherwise(F.concat("last", F.array("best.id"))))
                          .withColumn("short", F.col("short") - F.coalesce("best.size", F.lit(0))).drop("best"))
    return plan


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             max_copies: int = MAX_COPIES) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and one row per source that says how many copies each document gets.

    A null text has no words.  Documents with equal ids in one source get equal
    copies.  Empty tables give empty results.
    """
    sizes = checkpoint(sized(docs, doc_id, text, source))
    per = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    plan = balance(sizes, checkpoint(source_targets(per, max_copies)), max_copies)
    return sizes, round_to_target(sizes, plan, max_copies)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: each row as many times as its source's plan gives it, none included."""
    _, plan = plan_mix(docs, doc_id, text, source, max_copies)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = beside(sized(docs, doc_id, text, source, row), plan.drop("source"), ["key"])
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), copies(max_copies)))).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sizes, plan = plan_mix(read_table(spark, data_dir, "documents"))
    return beside(sizes, plan.drop("source"), ["key"]).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * copies()).alias("taken"), copies().alias("copies"))
