import hashlib
import random

from tidewater.llm.prefix_trie import trie_report
from tidewater.llm.tree_totals import subtree_totals


def plain_trie(talks):
    """The report by walking all beginnings of all conversations, given as lists of (role, text)."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        rows[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return rows


def as_dict(report):
    rows = report.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_conversations(spark):
    """Made-up turns of few words, so that many beginnings are shared; every third conversation is the same."""
    draw = random.Random(1)
    talks = {c: [(draw.choice(["user", "bot", ""]), draw.choice(["a b", "c", ""])) for _ in range(draw.randint(0, 6))]
             for c in range(-5, 150)}
    talks |= {c: talks[0] for c in range(0, 150, 3)}
    rows = [(c, i, role or None, text or None, 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "x", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert as_dict(trie_report(turns, ids)) == plain_trie(talks)


def test_odd_turns(spark):
    """Null turn numbers come first, equal ones are sorted by role and text, and repeated rows stay."""
    turns = spark.createDataFrame([(1, 2, "b", "x"), (1, None, "a", "y z"), (1, 2, "b", "x"), (1, 2, "a", None)],
                                  "conv_id long, turn int, role string, text string")
    assert as_dict(trie_report(turns)) == plain_trie({1: [("a", "y z"), ("a", ""), ("b", "x"), ("b", "x")]})
    assert trie_report(turns.limit(0)).collect() == []


def test_subtree_totals_of_a_chain_with_branches(spark):
    """A long chain ends after few rounds; its totals equal those of a walk from the leaves up."""
    draw = random.Random(2)
    parent = {i: (i - 1 if i < 300 else draw.randrange(i)) for i in range(1, 500)} | {0: None, 500: None}
    value = {i: draw.randint(0, 9) for i in parent}
    want = dict(value)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            want[parent[i]] += want[i]
    tree = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "node long, parent long, n long")
    got = subtree_totals(tree, ["n"]).collect()
    assert len(got) == len(want) and {r.node: r.n for r in got} == want
