import numpy as np

from tidewater.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, links int"


def plain(ids, vectors):
    """Links and components by comparing all pairs."""
    ok = np.array([v is not None and None not in v and np.isfinite(v).all() and np.any(v) for v in vectors])
    unit = np.array([np.array(v, float) / np.linalg.norm(np.array(v, float)) if k else np.zeros(64) for v, k in zip(vectors, ok)])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.array(ids)
    while True:
        low = np.array([min(root[i], root[near[i]].min(initial=root[i])) for i in range(len(ids))])
        if (low == root).all():
            return {i: (int(n), int(r)) for i, n, r in zip(ids, near.sum(1), root)}
        root = low


def test_finds_what_all_pairs_find(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 64))
    vectors = [(c + rng.normal(size=64) * s).astype("f4").tolist() for c in centres for s in [0.1, 0.2, 0.25] * 3]
    vectors += [(centres[0] + rng.normal(size=64) * 0.1).astype("f4").tolist() for _ in range(150)]
    vectors += [vectors[3]] * 5 + [[2 * x for x in vectors[3]], None, [0.0] * 64, [float("nan")] * 64, [None] * 64,
                                   [float("inf")] + [1.0] * 63, [-0.0] * 63 + [1e-30], [0.0] * 63 + [1e-30]]
    ids = rng.permutation(len(vectors)).tolist()
    expected = plain(ids, vectors)
    table = spark.createDataFrame([(i, v, 0) for i, v in zip(ids, vectors)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component) for r in vector_dedup.near_duplicates(table).collect()}
    assert got.keys() == expected.keys()
    found, there = sum(n for n, _ in got.values()), sum(n for n, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in ids) and found >= 0.97 * there
    assert np.mean([got[i][1] == expected[i][1] for i in ids]) > 0.97


def test_finds_near_vectors_that_share_a_direction_or_have_few_dimensions(spark):
    rng = np.random.default_rng(3)
    for dims, shared in ((64, 0.8), (24, 0.0)):
        own = rng.normal(size=(2, 500, dims))
        own[:, :, 0] = 0
        own[1] -= (own[1] * own[0]).sum(1, keepdims=True) / (own[0] ** 2).sum(1, keepdims=True) * own[0]
        own /= np.linalg.norm(own, axis=2, keepdims=True)
        cosine = (rng.uniform(0.9, 0.93, size=(500, 1)) - shared ** 2) / (1 - shared ** 2)
        own[1] = cosine * own[0] + np.sqrt(1 - cosine ** 2) * own[1]
        vectors = own.reshape(1000, dims) * np.sqrt(1 - shared ** 2)
        vectors[:, 0] = shared
        there = (vectors @ vectors.T >= 0.9).sum() - 1000
        table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
        found = sum(r.n_links for r in vector_dedup.near_duplicates(table).collect())
        assert there >= 1000 and 0.92 * there <= found <= there


def test_one_row_per_row(spark):
    rows = [(None, [1.0] * 64, 0), (1, [1.0] * 64, 0), (1, [1.0] * 64, 0), (2, None, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component) for r in vector_dedup.near_duplicates(table).collect())
    assert got == [(0, 0, None), (1, 1, 1), (1, 1, 1), (2, 0, 2)]
    assert vector_dedup.near_duplicates(table.limit(0)).count() == 0
