import math
import random

import pytest

from tidewater.llm import mixing


def plain_targets(sizes):
    """Resharing the excess again and again, as the rule says."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, free, target = sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > 3 * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= set(full)
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    docs = []
    for source, n in (("hot", 2000), ("a", 300), ("b", 200), ("Z", 40), ("é", 60), (None, 100), ("tiny", 2), ("void", 3)):
        for _ in range(n):
            words = 0 if source == "void" else int(rng.lognormvariate(3, 1)) + 1
            docs.append((len(docs), source, " ".join(["w"] * words) or None))
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    sizes, plan = mixing.plan_mix(table)
    rows = mixing.beside(sizes, plan.drop("source"), ["key"]).withColumn("copies", mixing.copies()).collect()
    assert len(rows) == len(docs) and all(0 <= r.copies <= 3 for r in rows)
    size, taken = {}, {}
    source = {i: s for i, s, _ in docs}
    for r in rows:
        s = source[r.id]
        size[s] = size.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["size"] * r.copies
    target = plain_targets(size)
    assert {r.source: r.target for r in plan.collect()} == pytest.approx(target)
    for s in size:
        assert abs(taken[s] - target[s]) <= max(0.01 * target[s], 3), s
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in rows)


def test_no_words_and_no_rows(spark, documents):
    docs = documents([None, "", "  "]).selectExpr("*", "1 as key", "2 as size", "3 as copies", "4 as row")
    assert mixing.mix(docs).count() == 3  # documents without words cost nothing and stay
    assert mixing.mix(docs.limit(0)).count() == 0


def test_one_very_long_document(spark):
    """The rates of a source whose words lie almost all in one document still meet the target."""
    sizes = [("a", 1)] * 3000 + [("a", 10_000)] + [("b", 100)] * 806
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate(sizes)],
                                 "doc_id long, source string, text string")
    table, plan = mixing.plan_mix(docs)
    per = {r.source: r for r in plan.collect()}
    for source in "ab":
        own = [n for s, n in sizes if s == source]
        expected = sum(n * min(3, math.exp(per[source].tilt * n / per[source].mean)) for n in own)
        assert expected == pytest.approx(per[source].target, rel=1e-4)
        low, high = -1e3, 1e3  # the same rate found by halving alone
        for _ in range(200):
            middle = (low + high) / 2
            words = sum(n * min(3, math.exp(min(50, middle * n / per[source].mean))) for n in set(own) for _ in range(own.count(n)))
            low, high = (low, middle) if words > per[source].target else (middle, high)
        assert per[source].tilt == pytest.approx(low, abs=1e-6)
