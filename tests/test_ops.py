import datetime as dt

from tidewater.plans import ops

NOW = dt.datetime(2026, 10, 6, 12, 0, 0)
RUNS = "pipeline string, run_name string, status string, started_at timestamp_ntz, error string"
NODES = ("node_id string, name string, kind string, is_product boolean, domain string, owner string, "
         "sla_hours int, contract boolean, description string, "
         "columns array<struct<name:string,type:string,description:string>>")


def test_run_health_classes(spark):
    limits = spark.createDataFrame([(p, 26) for p in ["ok", "old", "long", "bad", "none"]],
                                   "prefix string, max_hours int")
    h = dt.timedelta(hours=1)
    runs = spark.createDataFrame([
        ("ok-1", "r1", "SUCCEEDED", NOW - 2 * h, None), ("ok-1", "r0", "FAILED", NOW - 50 * h, "x"),
        ("old-1", "r2", "SUCCEEDED", NOW - 30 * h, None),
        ("long-1", "r3", "RUNNING", NOW - 30 * h, None),
        ("bad-1", "r4", "TIMED_OUT", NOW - 1 * h, "timeout"), ("bad-2", "r5", "SUCCEEDED", NOW - 3 * h, None), ("bad-3", "r3a", "SUCCEEDED", NOW - 1 * h, None),
        ("other", "r6", "FAILED", NOW, None)], RUNS)
    got = {r.prefix: (r.health, r.run_name) for r in ops.run_health(limits, runs, NOW).collect()}
    assert got["ok"] == ("healthy", "r1") and got["old"][0] == "stale" and got["long"][0] == "healthy"
    assert got["bad"] == ("failed", "r4")  # equal start: the greater run name wins
    assert got["none"] == ("never run", None)


def test_freshness_states(spark):
    nodes = spark.createDataFrame([
        ("a", "fresh", "model", True, "d", "o", 48, True, "", []),
        ("b", "stale", "model", True, "d", "o", 48, True, "", []),
        ("c", "unknown", "model", True, "d", "o", 48, True, "", []),
        ("d", "edge", "model", True, "d", "o", 48, True, "", []),
        ("e", "not_product", "model", None, "d", "o", 48, True, "", [])], NODES)
    writes = spark.createDataFrame([
        ("fresh", None, "p1", NOW - dt.timedelta(hours=2)), ("stale", None, "p2", NOW - dt.timedelta(days=3)),
        ("unknown", None, "p3", None), ("edge", None, "p4", NOW - dt.timedelta(hours=48))],
        "name string, watermark string, path string, written_at timestamp_ntz")
    got = {r.name: r.state for r in ops.freshness_sla(nodes, writes, NOW).collect()}
    assert got == {"fresh": "on time", "stale": "late", "unknown": "unknown", "edge": "on time"}


def lineage(spark):
    nodes = spark.createDataFrame([
        ("s.works", "works", "source", True, "research", "o", 24, True, "  Loaded\n works ", []),
        ("m.stg", "stg", "model", False, "research", "o", None, False, None, []),
        ("m.by_year", "by_year", "model", True, "research", "o", 48, True, "x",
         [("c", "bigint", " a  b ")]),
        ("t.1", "t1", "test", None, None, None, None, False, None, []),
        ("t.2", "t2", "test", None, None, None, None, False, None, []),
        ("m.loop_a", "loop_a", "model", True, "shared", "o", 1, True, "", []),
        ("m.loop_b", "loop_b", "model", False, "shared", "o", 1, True, "", [])], NODES)
    edges = spark.createDataFrame([
        ("m.stg", "s.works"), ("m.by_year", "m.stg"), ("m.by_year", "m.stg"), ("t.1", "m.by_year"),
        ("t.2", "m.by_year"), ("m.stg", "x.missing"), ("m.loop_a", "m.loop_b"), ("m.loop_b", "m.loop_a")],
        "child_id string, parent_id string")
    return nodes, edges


def test_nearest_upstream_and_catalog(spark):
    nodes, edges = lineage(spark)
    up = {r.name: r.upstream_products for r in ops.nearest_upstream_products(nodes, edges).collect()}
    assert up == {"works": [], "by_year": ["works"], "loop_a": ["loop_a"]}
    cat = {r.name: r for r in ops.product_catalog(nodes, edges).collect()}
    assert cat["by_year"].tests == 2 and cat["by_year"].built_from == ["stg"]
    assert cat["by_year"].upstream_products == ["works"]
    assert cat["works"].description == "Loaded works" and cat["works"].rank == 1
    assert cat["by_year"].columns[0].description == "a b" and cat["loop_a"].rank == 3


def test_latest_release_and_pending(spark):
    folders = spark.createDataFrame([
        ("ds", "eea_t_ied-eprtr_p_2007-2023_v15_r01"), ("ds", "eea_t_ied-eprtr_p_2007-2024_v16_r00"),
        ("ds", "eea_v_ied-eprtr_p_2007-2024_v17_r00"), ("ds", "notes"),
        ("ds", "eea_t_ied-eprtr_p_2007-2024_v19_r1")], "dataset string, name string")
    r = ops.find_latest_release(folders).first()
    assert (r.version, r.first_year, r.last_year) == (16, 2007, 2024)
    snap = spark.createDataFrame([("2026-09-23",)], "partition_date string")
    for mark, due in [("15", True), ("16", False), ("17", False), (None, True)]:
        writes = spark.createDataFrame([("air_releases", mark, "p", None), ("works", "2026-09-23", "q", None)],
                                       "name string, watermark string, path string, written_at timestamp_ntz")
        got = {x.source: x.due for x in ops.plan_pending_releases(snap, folders, writes, "ds").collect()}
        assert got == {"air_releases": due, "works": False}


def _walk(nodes, edges):
    """Plain depth-first walk per product, as the rule states it."""
    nd = {r.node_id: r for r in nodes.collect()}
    parents = {}
    for e in edges.collect():
        parents.setdefault(e.child_id, set()).add(e.parent_id)
    out = {}
    for pid, n in nd.items():
        if not n.is_product:
            continue
        seen, found, stack = set(), set(), list(parents.get(pid, []))
        while stack:
            x = stack.pop()
            if x not in nd or x in seen:
                continue
            seen.add(x)
            if nd[x].is_product:
                found.add(nd[x].name)
            else:
                stack.extend(parents.get(x, []))
        out[pid] = sorted(found)
    return out


def test_nearest_upstream_matches_a_plain_walk(spark, data_root):
    import os
    for folder in ["odd", "sf0.001"]:
        path = os.path.join(data_root, folder)
        nodes = spark.read.parquet(f"{path}/lineage_nodes.parquet")
        edges = spark.read.parquet(f"{path}/lineage_edges.parquet")
        got = {r.node_id: r.upstream_products for r in ops.nearest_upstream_products(nodes, edges).collect()}
        assert got == _walk(nodes, edges)


def test_run_health_with_a_hot_pipeline_matches_plain_newest(spark):
    import random
    rng = random.Random(3)
    runs = []
    for i in range(3000):
        pipeline = "Hot-main" if i % 3 == 0 else rng.choice(["Hot-side", "Cold-a", "Cold-b", "Other"])
        started = NOW - dt.timedelta(minutes=rng.randint(0, 60 * 24 * 30))
        runs.append((pipeline, f"r{i:05d}", rng.choice(["SUCCEEDED", "FAILED", "RUNNING"]), started, None))
    limits = [("Hot", 48), ("Cold-a", 1), ("Missing", 5)]
    got = {r.prefix: (r.run_name, r.health) for r in ops.run_health(
        spark.createDataFrame(limits, "prefix string, max_hours int"),
        spark.createDataFrame(runs, RUNS), NOW).collect()}
    for prefix, limit in limits:
        mine = [r for r in runs if r[0].startswith(prefix)]
        if not mine:
            assert got[prefix] == (None, "never run")
            continue
        newest = max(mine, key=lambda r: (r[3], r[1]))
        age = (NOW - newest[3]).total_seconds() / 3600
        health = ("failed" if newest[2] == "FAILED" else
                  "stale" if newest[2] != "RUNNING" and age > limit else "healthy")
        assert got[prefix] == (newest[1], health)


def test_contraction_keeps_what_products_reach(spark):
    """Random graphs with cycles and repeated links, and a long chain, walked with hardly any node left to close over."""
    import random

    from tidewater.operators.graph import contract, nearest_marked_ancestors
    draw = random.Random(5)
    names = [f"n{i}" for i in range(90)]
    links = [(draw.choice(names), draw.choice([*names, "missing"])) for _ in range(130)]
    chain = [f"c{i}" for i in range(60)]
    links += [*zip(chain, chain[1:]), *links[:5]]
    nodes = spark.createDataFrame([(n, n, draw.random() < 0.25) for n in names]
                                  + [(n, n, n in ("c0", "c59")) for n in chain], "node_id string, name string, is_product boolean")
    edges = spark.createDataFrame(links, "child_id string, parent_id string")
    got = nearest_marked_ancestors(edges, nodes, nodes.where("is_product"), "is_product", closure_nodes=3).collect()
    found = {}
    for r in got:
        found.setdefault(r.start_id, []).append(r.name)
    want = {k: v for k, v in _walk(nodes, edges).items() if v}
    assert {k: sorted(v) for k, v in found.items()} == want and want["c0"] == ["c59"]
    path = spark.createDataFrame([(c, c != "c0", p, p != "c59") for c, p in zip(chain, chain[1:])],
                                 "child string, child_inner boolean, parent string, parent_inner boolean")
    assert [(r.child, r.parent) for r in contract(path, 0).collect()] == [("c0", "c59")]
