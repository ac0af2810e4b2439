"""Removing passages that occur more than once, byte by byte, with merged Burrows-Wheeler orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import tile_buckets, whole_groups
from tidewater.llm.texts import checkpoint, map_texts
from tidewater.sources.tables import read_table

PASSAGE_BYTES = 200
#: Bytes hashed at each place of a text; the place with the smallest hash in a passage is its anchor.
GRAM = 32
#: Bytes whose hashes are held at once.
BLOCK = 1 << 17
#: Contexts of one anchor that are compared in one tile.
TILE_ROWS = 8192
PLACE_BITS = np.uint64(24)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, joined from halves."""
    value, span = data.astype("u8") + np.uint64(1), 1
    while span < GRAM:
        value = value[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + value[span:]
        value ^= value >> np.uint64(29)
        span *= 2
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def anchored(data: bytes, passage: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts with one anchor: first start, last start, anchor and the anchor's hash.

    Every passage of ``passage`` bytes belongs to one run.  Its anchor depends on
    its own bytes alone, so equal passages have equal anchors at equal places.
    """
    found = []
    for at in range(0, len(data) - passage + 1, BLOCK):
        own = np.frombuffer(data[at:at + BLOCK + passage - 1], "u1")
        grams = gram_hashes(own)
        lowest = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype="u8")
        span, width = 1, passage - GRAM + 1
        while 2 * span <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if width > span:
            lowest = np.minimum(lowest[:span - width], lowest[width - span:])
        anchor = (lowest & np.uint64((1 << 24) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        ends = np.append(starts[1:], len(anchor)) - 1
        found.append((starts + at, ends + at, anchor[starts] + at, grams[anchor[starts]]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def find_anchors(docs: DataFrame, passage: int) -> DataFrame:
    """A row for every run of passages: its document, place, anchor and a digest of all its bytes."""
    def work(texts: list[str | None]) -> dict[str, list]:
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            first, last, anchor, gram = anchored(data, passage)
            digests = [xxhash.xxh3_64_intdigest(data[a:b + passage]) for a, b in zip(first.tolist(), last.tolist())]
            rows.append(pa.StructArray.from_arrays(
                [pa.array(gram.astype("u8").view("i8")), pa.array(np.array(digests, "u8").view("i8")), pa.array(first),
                 pa.array(last - first), pa.array(anchor - first)], names=["gram", "digest", "first", "more", "anchor"]))
        return {"runs": pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype("i4"), pa.concat_arrays(rows))}
    return map_texts(docs, work, "runs array<struct<gram: long, digest: long, first: long, more: long, anchor: long>>",
                     ["doc_id"]).select("doc_id", F.inline("runs"))


def repeated_starts(contexts: list[bytes], anchors: np.ndarray, groups: np.ndarray, passage: int) -> np.ndarray:
    """Which passages of some contexts start anywhere else: by context and distance of the start before its anchor.

    Contexts come from many shards, interleaved by anchor only.  Each step moves
    all of them one byte to the left: what starts there is ordered by that byte
    and, within a byte, keeps the order of what follows, which is how a
    Burrows-Wheeler transform steps from a suffix to the one before it.  So the
    interleave is refined byte by byte and no suffix is sorted again.  The common
    prefix of two neighbours is one more than the shortest between them a step
    before; where it reaches ``passage``, the passage is repeated.
    """
    n, reach = len(contexts), passage - GRAM
    sizes = np.fromiter(map(len, contexts), np.int64, n)
    # Bytes by distance from the anchor; 0 stands for none, and others are one higher.
    table = np.zeros((reach + passage, n), np.int16)
    for i, context in enumerate(contexts):
        at = reach - anchors[i]
        table[at:at + sizes[i], i] = np.frombuffer(context, "u1")
    for i in range(len(table)):
        there = (i >= reach - anchors) & (i < reach - anchors + sizes)
        table[i] += there
    order, common = np.arange(n), np.zeros(n, np.int64)
    repeated = np.zeros((reach + 1, n), bool)
    group_key = groups.astype(np.int64) * 512
    for row in range(len(table) - 1, -1, -1):
        byte = table[row][order]
        key = group_key[order] + byte
        moved = np.argsort(key, kind="stable")
        before, now = moved[:-1], moved[1:]
        same = np.flatnonzero((key[before] == key[now]) & (byte[now] > 0))
        least = np.zeros(n, np.int64)
        near = now[same] == before[same] + 1
        least[same[near] + 1] = common[now[same[near]]] + 1
        far = same[~near]
        if len(far):
            bounds = np.column_stack([before[far] + 1, now[far] + 1]).ravel()
            least[far + 1] = np.minimum.reduceat(np.append(common, 0), bounds)[::2] + 1
        order, common = order[moved], least
        if row <= reach:
            long = common >= passage
            hit = long.copy()
            hit[:-1] |= long[1:]
            repeated[reach - row, order[hit]] = True
    return repeated


def repeated_spans(docs: DataFrame, passage: int = PASSAGE_BYTES) -> DataFrame:
    """``start`` and ``end`` (bytes) of runs of repeated passages in documents with ``doc_id`` and ``text``; runs overlap."""
    anchors = find_anchors(docs, passage)
    # Most anchors occur once.  They are found twice rather than stored, and only those that repeat are kept.
    often = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    runs = checkpoint(anchors.join(often, "gram"))
    distinct = checkpoint(runs.groupBy("gram", "digest").agg(F.count("*").alias("places"), F.min(
        F.struct("doc_id", "first", "more", "anchor")).alias("example")))
    # Equal runs repeat as a whole.  Others can only repeat in part if their anchor has several contexts.
    several = distinct.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (distinct.join(several, "gram").select("example.*", "gram", "digest", "places")
              .groupBy("doc_id").agg(F.collect_list(F.struct("gram", "digest", "places", "first", "more", "anchor")).alias("wanted")))
    texts = docs.dropDuplicates(["doc_id"]).join(wanted, "doc_id")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "digest", "places", "more", "anchor", "context"]
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                data = text.as_py().encode("utf-8", "surrogatepass")
                rows = wanted.values.flatten()
                gram, digest, places, first, more, anchor = rows
                cut = [data[a:a + m + passage] for a, m in zip(first.to_pylist(), more.to_pylist())]
                yield pa.RecordBatch.from_arrays([gram, digest, places, more, anchor, pa.array(cut, pa.binary())], names)

    members = texts.select("text", "wanted").mapInArrow(
        contexts, "gram long, digest long, places long, more long, anchor long, context binary")
    tiles = tile_buckets(members, ["gram"], "digest", TILE_ROWS, several)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["gram", "tile"]):
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
            cuts = [0, *[int(starts[g]) for g in range(1, len(starts)) if starts[g] // 4096 > starts[g - 1] // 4096],
                    table.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = table.slice(a, b - a)
                anchor, more = part.column("anchor").to_numpy(), part.column("more").to_numpy()
                found = repeated_starts(part.column("context").to_pylist(), anchor, group[a:b] - group[a], passage)
                # From distance before the anchor to place after the run's first start.
                i, back = np.nonzero(found.T)
                place = anchor[i] - back
                inside = (place >= 0) & (place <= more[i])
                i, place = i[inside], place[inside]
                by = np.lexsort((place, i))
                i, place = i[by], place[by]
                new = np.flatnonzero((np.diff(i, prepend=-1) != 0) | (np.diff(place, prepend=-9) != 1))
                last = np.append(new[1:], len(i)) - 1
                if len(new):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part.column("gram").to_numpy()[i[new]]), pa.array(part.column("digest").to_numpy()[i[new]]),
                         pa.array(place[new]), pa.array(place[last])], names=["gram", "digest", "from", "to"])

    partly = tiles.select("gram", "tile", "digest", "more", "anchor", "context").mapInArrow(
        compare, "gram long, digest long, from long, to long")
    wholly = distinct.where("places > 1").select("gram", "digest", F.lit(0).cast("long").alias("from"),
                                                 F.col("example.more").alias("to"))
    spans = partly.union(wholly)
    return runs.join(spans, ["gram", "digest"]).select(
        "doc_id", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + passage).alias("end"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching ones are joined."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [tuple(s) for s in merged]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE_BYTES) -> DataFrame:
    """What is left of each document without any passage of ``passage`` bytes that also starts anywhere else.

    Returns ``n_bytes``, ``removed`` (array of start and end in bytes) and
    ``kept`` (binary: a cut may split a character).  Both copies of a passage
    go, also within one document; matches never cross documents, and are judged
    on the texts as given.  Null texts are empty.  Rows that repeat an id with its
    text repeat each other; rows with a null id are compared but stay whole.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    spans = repeated_spans(source, passage).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sizes, removed, kept = [], [], []
                for value, own in zip(part.column("text"), part.column("spans")):
                    data = value.as_py().encode("utf-8", "surrogatepass")
                    gone = merge_spans([(s["start"], s["end"]) for s in own.as_py() or []])
                    edges = [0, *[x for s in gone for x in s], len(data)]
                    sizes.append(len(data))
                    removed.append([{"start": a, "end": b} for a, b in gone])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()),
                                                  pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                                                 names=["doc_id", "n_bytes", "removed", "kept"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.join(spans, "doc_id", "left").mapInArrow(
        work, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    ).withColumnRenamed("doc_id", doc_id)


def repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
