"""Near-duplicate vectors: binary codes by iterative quantisation, Hamming tables, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components, local_roots, tile_buckets, whole_groups, with_component
from tidewater.llm.texts import checkpoint
from tidewater.sources.tables import read_table

#: Most vectors that the rotations are learned from.
SAMPLE_ROWS = 10_000
#: Least number of rotations, each giving as many bits as a vector has dimensions, and bits that key one table.
#: With 64 dimensions and vectors centred on zero, those with cosine 0.9 agree in a bit with probability 0.86 and so
#: in one of sixteen 12-bit tables with 0.93; at 0.95 it is 0.99.  Other vectors need more (see ``choose_tables``).
ROTATIONS = 3
KEY_BITS = 12
QUANTISE_STEPS = 30
#: Share of near pairs that the tables must find, vectors that are compared with all others to measure it, and most
#: pairs kept for that; with fewer than ``FEW_PAIRS``, made ones are added.
MIN_RECALL = 0.95
QUERIES = 500
MEASURED_PAIRS = 5000
FEW_PAIRS = 500
#: Most tables of one key length; if they find too little, keys become shorter.
MAX_TABLES = 96


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Rotation whose signs are balanced codes (iterative quantisation, Gong and Lazebnik, 2011).

    Starts from the principal axes, turned at random, and alternates between the
    nearest codes and the rotation that fits them best.
    """
    dims = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    spread = sample @ axes
    for _ in range(QUANTISE_STEPS):
        codes = np.where(spread @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ spread)
        turn = (left @ right).T
    return axes @ turn


def rows_of(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also very large and very small ones."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_pairs(nodes: DataFrame, ids: np.ndarray, queries: np.ndarray,
               min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``MEASURED_PAIRS`` pairs of a query and another vector near it, drawn from all there are."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws, places, near = np.empty(0, np.int64), np.empty(0, np.int32), np.empty((0, queries.shape[1]))
        targets, random = queries.T.astype("f4"), np.random.default_rng(0)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                unit = unit_rows(rows_of(part))
                i, j = np.nonzero(unit.astype("f4") @ targets >= min_cosine)
                other = part.column("node").to_numpy()[i] != ids[j]
                i, j = i[other], j[other]
                if len(i):
                    draws = np.concatenate([draws, random.integers(1 << 62, size=len(i))])
                    best = np.argsort(draws)[:MEASURED_PAIRS]
                    old, new = best[best < len(places)], best[best >= len(places)] - len(places)
                    draws = np.concatenate([draws[old], draws[new + len(places)]])
                    places, near = np.concatenate([places[old], j[new]]), np.concatenate([near[old], unit[i[new]]])
        vectors = pa.array(list(near), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(draws), pa.array(places, pa.int32()), vectors],
                                         names=["draw", "query", "vector"])

    found = (nodes.select("node", "vector").mapInArrow(search, "draw long, query int, vector array<double>")
             .orderBy("draw").limit(MEASURED_PAIRS).toPandas())
    near = np.stack(found["vector"].to_list()) if len(found) else np.empty((0, queries.shape[1]))
    return queries[found["query"].to_numpy(int)], near


def made_pairs(sample: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """``FEW_PAIRS`` vectors of the sample, each with a near one: their cosine is from the least to halfway to 1."""
    draw = np.random.default_rng(1)
    some = sample[draw.integers(len(sample), size=FEW_PAIRS)]
    away = draw.normal(size=some.shape)
    away -= (away * some).sum(1, keepdims=True) * some
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    cosine = draw.uniform(min_cosine, (1 + min_cosine) / 2, size=(FEW_PAIRS, 1))
    return some, cosine * some + np.sqrt(1 - cosine ** 2) * away


def recall(pairs: tuple[np.ndarray, np.ndarray], rotations: list[np.ndarray], centre: np.ndarray,
           key_bits: int) -> float:
    """Share of pairs that agree in all bits of a table."""
    tables = sum(r.shape[1] for r in rotations) // key_bits
    turn = np.hstack(rotations)[:, :tables * key_bits]
    left, right = (((side - centre) @ turn >= 0).reshape(len(side), tables, key_bits) for side in pairs)
    return float((left == right).all(2).any(1).mean())


def choose_tables(sample: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], centre: np.ndarray,
                  rotations: int = ROTATIONS, key_bits: int = KEY_BITS) -> tuple[list[np.ndarray], int]:
    """As many rotations as find ``MIN_RECALL`` of each set of pairs, and the bits of a key.

    Vectors that share a direction, or have few dimensions, need more than
    ``rotations``.  Keys become shorter when ``MAX_TABLES`` are not enough.
    """
    learned = [learn_rotation(sample - centre, seed) for seed in range(rotations)]
    while any(recall(p, learned, centre, key_bits) < MIN_RECALL for p in pairs):
        if (len(learned) + 1) * sample.shape[1] <= MAX_TABLES * key_bits:
            learned.append(learn_rotation(sample - centre, len(learned)))
        elif key_bits > 1:
            key_bits -= 1
        else:
            break
    return learned, key_bits


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of every row; vectors without a direction, and those of null ids, become null."""
    values = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 becomes 0.0
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    return (vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), values.alias("vector"))
            .withColumn("vector", F.when(F.col("id").isNotNull() & finite & some, F.col("vector"))))


def linked_vectors(distinct: DataFrame, min_cosine: float, rotations: list[np.ndarray], centre: np.ndarray,
                   key_bits: int = KEY_BITS) -> DataFrame:
    """Per vector and tile with links: ``a``, its local root ``b`` and ``links``, the rows that it is linked with.

    ``distinct`` has ``node``, ``vector`` and ``rows``, the number of equal rows.
    All rotations' bits are cut into tables of ``key_bits``.  Vectors that share
    a key are compared by cosine in doubles, tile by tile, and a pair counts in
    the first table in which it shares one.  A tile gives a row per vector, not
    per pair.
    """
    tables = sum(r.shape[1] for r in rotations) // key_bits
    turn = np.hstack(rotations)[:, :tables * key_bits]
    powers = 1 << np.arange(key_bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                unit = unit_rows(rows_of(part))
                bits = (unit - centre) @ turn >= 0
                keys = (bits.reshape(len(unit), tables, key_bits) * powers).sum(2).astype("<i2")
                flat = pa.array(unit.ravel())
                offsets = pa.array(np.arange(0, unit.size + 1, unit.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("rows"), pa.ListArray.from_arrays(offsets, flat),
                     pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int32()))],
                    names=["node", "rows", "vector", "code", "keys"])

    coded = distinct.select("node", "rows", "vector").mapInArrow(
        encode, "node long, rows long, vector array<double>, code binary, keys array<int>")
    members = coded.select("node", "rows", "vector", "code", F.posexplode("keys").alias("table", "key"))
    tiles = tile_buckets(members, ["table", "key"], "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["table", "key", "tile"]):
            numbers, nodes = table.column("table").to_numpy(), table.column("node").to_numpy()
            rows, part = table.column("rows").to_numpy(), table.column("part").to_numpy()
            units = rows_of(table)
            codes = np.frombuffer(b"".join(table.column("code").to_pylist()), "<i2").reshape(len(nodes), -1)
            out = []
            for a, b in zip(starts, [*starts[1:], len(nodes)]):
                if b - a < 2:
                    continue
                i, j = np.nonzero(np.triu(units[a:b] @ units[a:b].T >= min_cosine, 1))
                i, j = i + a, j + a
                first = np.argmax(codes[i] == codes[j], axis=1) == numbers[a] if len(i) else i.astype(bool)
                if part[a:b].min() != part[a:b].max():
                    first &= part[i] != part[j]  # pairs inside one part have a tile of their own
                i, j = i[first], j[first]
                if not len(i):
                    continue
                links = np.bincount(i - a, rows[j], b - a) + np.bincount(j - a, rows[i], b - a)
                root = local_roots(i - a, j - a, b - a)
                some = np.flatnonzero(links)
                out.append((nodes[a + some], nodes[a + root[some]], links[some].astype(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["a", "b", "links"])

    return tiles.select("table", "key", "tile", "part", "node", "rows", "code", "vector").mapInArrow(
        compare, "a long, b long, links long")


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.9,
                    rotations: int = ROTATIONS, key_bits: int = KEY_BITS) -> DataFrame:
    """Each row's ``n_links`` and ``component``, the smallest id that links lead to.

    Rows with cosine of at least ``min_cosine`` are linked; equal vectors are one
    node that counts each of its rows.  Vectors that are null, zero, or hold a
    null or a non-finite number link with nothing, nor do rows with a null id.
    All vectors have one length.  The rotations are learned from at most
    ``SAMPLE_ROWS`` vectors with the smallest hashes of their ids; every vector
    is indexed.  Some vectors are compared with all others, to see that the
    tables find enough; ``rotations`` and ``key_bits`` are where that starts.
    An empty table gives an empty result.
    """
    rows = usable(vectors, vec_id, vector)
    nodes = checkpoint(rows.where("vector is not null").groupBy("vector")
                       .agg(F.min("id").alias("node"), F.count("*").alias("rows")))
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("node", "vector").toPandas()
    if len(drawn):
        sample = unit_rows(np.stack(drawn["vector"].to_list()))
        centre = sample.mean(0)
        pairs = near_pairs(nodes, drawn["node"].to_numpy()[:QUERIES], sample[:QUERIES], min_cosine)
        known = [pairs] if len(pairs[0]) else []
        if len(pairs[0]) < FEW_PAIRS and sample.shape[1] > 1:
            known.append(made_pairs(sample, min_cosine))
        learned, key_bits = choose_tables(sample, known, centre, rotations, key_bits)
        links = checkpoint(linked_vectors(nodes, min_cosine, learned, centre, key_bits))
        counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        nodes = with_component(nodes.join(counts, "node", "left"), "node", connected_components(links))
    else:
        nodes = nodes.withColumns({"links": F.lit(0), "component": F.col("node")})
    return rows.join(nodes, "vector", "left").select(
        F.col("id").alias(vec_id), F.coalesce(F.col("rows") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, near-duplicate group and verdict of every embedding."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))
