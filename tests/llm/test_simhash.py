import random

import xxhash

from tidewater.llm import simhash
from tidewater.llm.components import connected_components, tile_buckets


def plain_fingerprint(text, k=3):
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_groups_match_all_pairs(spark, documents):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [None, "", "  \n ", "One", "one", "Two words", "Éa éa"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([30, 300]))
        texts.append(" ".join(base))
        for _ in range(6):
            near = list(base)
            near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near).upper())
    rng.shuffle(texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    expected = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts)


def test_dense_group_of_close_fingerprints(spark):
    rng = random.Random(5)
    base = rng.getrandbits(63)
    prints = list({base ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
                   for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    distinct = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, node long")
    links = simhash.linked_fingerprints(distinct)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: found.get(n, n) for n in expected} == expected


def test_tiles_bring_every_pair_together_once(spark):
    rows = [(k, m) for k, n in ((1, 95), (2, 3), (3, 1)) for m in range(n)]
    tiles = tile_buckets(spark.createDataFrame(rows, "key long, m long"), ["key"], "m", tile_rows=20).collect()
    met = {}
    for a in tiles:
        for b in tiles:
            if (a.key, a.tile) == (b.key, b.tile) and a.m < b.m and (a.part != b.part or a.tile % (1 << 31) == a.tile >> 31):
                met[a.key, a.m, b.m] = met.get((a.key, a.m, b.m), 0) + 1
    assert len(met) == 95 * 94 // 2 + 3 and set(met.values()) == {1}


def test_components_of_long_chains_and_a_hot_node(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 1000 for i in range(1001, 1300)}


def test_one_of_each_group_stays(spark, documents):
    docs = documents(["a b c d", "a  B c d", None, "", "x y z"], ids=[9, 4, 7, 8, 1]).selectExpr("*", "1 as component")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 7]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
