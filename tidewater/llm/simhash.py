"""Near-duplicate texts by SimHash: fingerprints within a few differing bits are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import (connected_components, local_roots, tile_buckets, whole_groups,
                                      with_component)
from tidewater.llm.texts import checkpoint, map_texts
from tidewater.sources.tables import read_table

SEED = 42
#: Shingles whose bits are counted at once.
COUNT_ROWS = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set if over half of the shingles' hashes have it.

    A-Z count as lower case and words end at ASCII white space.  Repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_ROWS):
        ones += bit_counts(hashes[i:i + COUNT_ROWS])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits, lowest first."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: its id and ``fingerprint`` as a long."""
    def work(texts: list[str | None]) -> dict[str, list]:
        return {"fingerprint": np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view("<i8")}
    return map_texts(docs, work, "fingerprint long", [doc_id], text)


def block_keys(blocks: int, shared: int) -> list[tuple[int, int]]:
    """For each choice of ``shared`` of the ``blocks`` of a fingerprint: its number and bit mask."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    keys = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), shared)]
    return [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(keys)]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Links between distinct fingerprints at most ``max_bits`` apart, enough to connect all that are linked.

    ``distinct`` has ``fingerprint`` and ``node``.  By the pigeonhole principle,
    two fingerprints that differ in at most ``max_bits`` bits agree on
    ``blocks - max_bits`` whole blocks.  Each choice of that many blocks is a
    bucket key of about half the fingerprint's bits, so that unrelated
    fingerprints rarely meet.  Every pair in a bucket is then verified; instead
    of all pairs, a bucket gives one edge from each linked node to its local root.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in block_keys(blocks, blocks - max_bits)])
    members = (distinct.select("fingerprint", "node", F.explode(keys).alias("k"))
               .select("k.block", "k.key", "fingerprint", "node"))
    tiles = tile_buckets(members, ["block", "key"], "fingerprint")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["block", "key", "tile"]):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            nodes = table.column("node").to_numpy()
            sizes = np.diff(np.append(starts, len(prints)))
            group = np.repeat(np.arange(len(starts)), sizes)
            a, b = [], []
            for step in range(1, int(min(sizes.max(), 16))):  # small groups together, by distance within the group
                i = np.flatnonzero((group[step:] == group[:-step]) & (sizes[group[step:]] <= 16))
                near = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
                a.append(near)
                b.append(near + step)
            for g in np.flatnonzero(sizes > 16):  # large ones by search from node to node
                x, y = spanning_links(prints[starts[g]:starts[g] + sizes[g]], max_bits)
                a.append(x + starts[g])
                b.append(y + starts[g])
            if not a:
                continue
            a, b = np.concatenate(a), np.concatenate(b)
            # Within this batch one fingerprint may be in several groups: join its places.
            _, first, same = np.unique(nodes, return_index=True, return_inverse=True)
            root = local_roots(same[a], same[b], len(first))
            far = np.flatnonzero(root != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[first[far]]), pa.array(nodes[first[root[far]]])],
                                             names=["a", "b"])

    return tiles.select("block", "key", "tile", "fingerprint", "node").mapInArrow(verify, "a long, b long")


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links that connect all fingerprints of a group that chains of near ones connect."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[x]) <= max_bits
            found, left = left[near], left[~near]
            a.append(np.full(len(found), x))
            b.append(found)
            queue.extend(found)
    return np.concatenate(a or [left]), np.concatenate(b or [left])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component``, the smallest id that links lead to.

    ``doc_id`` holds integers; other columns are ignored.  Documents with equal
    fingerprints are one node from the start, so a group of copies costs one row
    per bucket, however large it is.  An empty table gives an empty result; null
    and word-less texts share fingerprint 0.  A row with a null id joins the
    group of its text but never names it, and has a null component if no other
    row has its fingerprint.  Repeated rows come out as often as they came in.
    """
    prints = checkpoint(fingerprints(docs.withColumn(doc_id, F.col(f"`{doc_id}`").cast("long")), doc_id, text,
                                     shingle_words))
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("node"))
                          .where("node is not null"))
    found = connected_components(linked_fingerprints(distinct, max_bits))
    return prints.join(with_component(distinct, "node", found), "fingerprint", "left").select(
        doc_id, "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """The documents without their near-duplicates: of each linked group, the smallest id stays.

    Rows that repeat an id are one document and stay or go together; rows with a null id stay.
    """
    found = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    return docs.join(found.where(F.col(doc_id) != F.col("component")).select(doc_id), doc_id, "left_anti")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
