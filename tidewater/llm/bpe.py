"""Byte-level BPE as a stream: tokens are final a bounded number of bytes behind the reader, and decode as they come."""

from __future__ import annotations

import codecs
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts
from tidewater.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: How vocabularies of this kind cut a text; merges stay within a part.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BORDER = regex.compile(r"(?<=\S) (?=\S)")
#: Characters of text that are cut into parts at once.
BLOCK_CHARS = 1 << 14
#: Characters of a part from which on it is streamed, and of one read.
LONG_PART = 64
READ_CHARS = 1024
#: Short parts whose ids are remembered by each Python worker.
KNOWN_PARTS = 1 << 18
#: Ids decoded at once.
DECODE_IDS = 1 << 16


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes after a place decide whether a token ends there, whatever stands before and after them.

    A merge of x and y goes over the place between them if y is formed there.
    That can only fail by an earlier merge over the end of y, whose own left side
    is then the end of y, and so on.  So the bytes that matter are the right
    sides along a chain of ever earlier merges, and the longest such chain is
    found in one pass over the list.
    """
    behind: dict[bytes, int] = {}  # by left side: bytes that merges up to this one look at
    longest = 0
    for left, right in merges:
        reach = len(right) + max(behind.get(right[i:], 0) for i in range(len(right)))
        behind[left] = max(reach, behind.get(left, 0))
        longest = max(longest, reach)
    return longest


class Codec:
    """Encodes and decodes by the JSON text of a ``tokenizers`` byte-level BPE without normalizer.

    The JSON writes bytes as printable characters: those of Latin-1 stand for
    themselves and the others follow from U+0100 on.
    """

    def __init__(self, vocabulary: str):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        settings = json.loads(vocabulary)
        ids = {bytes(byte[c] for c in t): i for t, i in settings["model"]["vocab"].items() if all(c in byte for c in t)}
        merges = [tuple(bytes(byte[c] for c in side) for side in (m.split(" ") if isinstance(m, str) else m))
                  for m in settings["model"]["merges"]]
        formed = {bytes([b]) for b in range(256)}
        for left, right in merges:
            if left not in formed or right not in formed or left + right in formed:
                raise ValueError("merges must build every token once, from tokens built before")
            formed.add(left + right)
        self.byte_ids = [ids.get(bytes([b])) for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.added = {t["content"]: t["id"] for t in settings.get("added_tokens", [])}
        self.marks = regex.compile("|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.bytes = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.short = lru_cache(KNOWN_PARTS)(self.merge_short)

    def merge_short(self, part: str) -> tuple[int, ...]:
        """Ids of a short part: the earliest merge that applies, leftmost first, again and again."""
        ids, last, get = [self.byte_ids[b] for b in part.encode()], len(self.made), self.ranks.get
        ranks = [get(pair, last) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < last:
            at = ranks.index(rank)
            ids[at:at + 2] = [self.made[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = get((ids[at - 1], ids[at]), last)
            if at < len(ranks):
                ranks[at] = get((ids[at], ids[at + 1]), last)
        return tuple(ids)

    def merge_long(self, data: bytes) -> list[int]:
        """The same for many bytes, with the possible merges in a heap."""
        ids = [self.byte_ids[b] for b in data]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        waiting = [(self.ranks[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            right = after[at]
            if right < 0 or self.ranks.get((ids[at], ids[right])) != rank:
                continue  # one of the two has been merged since
            ids[at], ids[right], after[at] = self.made[rank], -1, after[right]
            if after[at] >= 0:
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in self.ranks:
                    heapq.heappush(waiting, (self.ranks[ids[a], ids[b]], a))
        return [i for i in ids if i >= 0]

    def stream(self, text: str, start: int, end: int) -> Iterator[int]:
        """Ids of one part of any length; a token leaves the buffer once ``lookahead`` bytes follow it."""
        held = b""
        while start < end:
            while start < end and len(held) < self.lookahead + READ_CHARS:
                held += text[start:min(end, start + READ_CHARS)].encode()
                start += READ_CHARS
            final, at = len(held) - self.lookahead if start < end else len(held), 0
            for token in self.merge_long(held):
                size = len(self.bytes[token])
                if at + size > final:
                    break
                yield token
                at += size
            held = held[at:]

    def encode(self, text: str) -> Iterator[int]:
        """Ids of a text, with the ids of added tokens that it holds; the working memory doesn't grow with it."""
        return chain.from_iterable(self.encode_parts(text))

    def encode_parts(self, text: str) -> Iterator[Iterable[int]]:
        at = 0
        while at <= len(text):
            mark = self.marks.search(text, at)
            end = mark.start() if mark else len(text)
            while at < end:
                # A space between two other characters always starts a part.
                cut = BORDER.search(text, at + BLOCK_CHARS, end)
                block = cut.start() if cut else end
                if block - at <= 2 * BLOCK_CHARS:
                    parts = PARTS.findall(text, at, block)
                    if max(map(len, parts)) < LONG_PART:
                        yield chain.from_iterable(map(self.short, parts))
                        at = block
                        continue
                for part in PARTS.finditer(text, at, block):
                    yield (self.short(part[0]) if part.end() - part.start() < LONG_PART
                           else self.stream(text, *part.span()))
                at = block
            if not mark:
                return
            yield (self.added[mark[0]],)
            at = mark.end()

    def decode(self, ids: np.ndarray | list[int]) -> Iterator[str]:
        """Text of ids, in pieces; a character split between tokens waits for its last byte.

        Bytes that are no UTF-8 become U+FFFD, and ids that the vocabulary lacks are left out.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODE_IDS):
            some = np.asarray(ids[at:at + DECODE_IDS]).tolist()
            yield state.decode(b"".join([self.bytes.get(i, b"") for i in some]))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    with open(path, encoding="utf-8") as file:
        return Codec(file.read())


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text; null and empty texts have none, and repeated rows stay.

    ``vocabulary`` is a file that the driver can read; executors get it from Spark.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def work(texts: list[str | None]) -> dict[str, list]:
        codec = load_codec(SparkFiles.get(name))
        return {"ids": [list(codec.encode(t or "")) for t in texts]}
    return map_texts(docs, work, "ids array<int>", [doc_id], text)


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """All columns but ``ids``, and the ``text`` that the ids stand for; null ids are none."""
    rows.sparkSession.sparkContext.addFile(vocabulary)
    name, keep = os.path.basename(vocabulary), [c for c in rows.columns if c != ids]
    source = rows.select(F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>")).alias("ids"),
                         *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)])
    schema = source.drop("ids").withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = ["".join(codec.decode(values[a:b])) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=schema.names)
    done = source.mapInArrow(run, schema)
    return done.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], F.col("text").alias(text))


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them; the vocabulary is in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
