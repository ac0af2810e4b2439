"""Packing tokenised documents into sequences of bounded length by the sum-of-squares rule."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.components import whole_groups
from tidewater.llm.texts import checkpoint, map_texts
from tidewater.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
#: Pieces that one task packs together; more pieces make more groups, not larger ones.
GROUP_PIECES = 32768
#: Rounds in which what lies in unfilled sequences is packed once more.
REPACK_ROUNDS = 8
#: How byte-level BPE vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of white space in a row from which on tiktoken is not used: it fails at about a million.
LONG_SPACE = 100_000


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Callable[[str], list[int]]:
    """Gives the ids that ``tokenizers`` gives with the byte-level BPE of its JSON text, without those it would add.

    Most texts are encoded by tiktoken, which gives equal ids several times
    faster.  Texts that hold an added token of the JSON, such as an end mark, or
    very long white space are encoded by ``tokenizers`` itself.

    The JSON writes bytes as printable characters: those of Latin-1 stand for
    themselves and the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    settings = json.loads(vocabulary)
    tokens = settings["model"]["vocab"]
    ranks = {bytes(byte[c] for c in t): i for t, i in tokens.items() if all(c in byte for c in t)}
    fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    added = [t["content"] for t in settings.get("added_tokens", [])]
    exact = lru_cache(maxsize=1)(lambda: Tokenizer.from_str(vocabulary))  # read only if a text needs it

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or (len(text) >= LONG_SPACE and any(
                m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut(length: int, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first, which takes the rest."""
    first = length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def tokenized_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                     capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """One row per piece: ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, its ``ids``.

    A document's ids end with id 0; null and empty texts are that id alone.
    Added tokens of the vocabulary that a text holds get their own ids.
    ``vocabulary`` is the path of a ``tokenizers`` JSON file that the driver can
    read; executors get it from Spark.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    fields = "piece: int, start: long, length: long, ids_crc32: long" + (", ids: array<int>" if keep_ids else "")

    def work(texts: list[str | None]) -> dict[str, list]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            encode = load_tokenizer(file.read())
        rows = []
        for value in texts:
            ids = np.array([*encode(value or ""), END_ID], "<u4")
            rows.append([{"piece": k, "start": a, "length": n, "ids_crc32": zlib.crc32(ids[a:a + n].tobytes())}
                         | ({"ids": ids[a:a + n].view("<i4")} if keep_ids else {})
                         for k, (a, n) in enumerate(cut(len(ids), capacity))])
        return {"pieces": rows}

    return map_texts(docs, work, f"pieces array<struct<{fields}>>", [doc_id], text).select(doc_id, F.inline("pieces"))


def place(sizes: np.ndarray, order: np.ndarray, capacity: int) -> tuple[list[list[int]], list[list[int]]]:
    """Sequences (lists of places in ``sizes``) that are full, and those that are not.

    Each piece in turn goes where the sum of squares of the numbers of open
    sequences with equal gaps becomes smallest: into an open sequence with some
    gap, or into a new one.  That keeps all gaps in stock, so that few stay open.
    """
    count = np.zeros(capacity + 1, np.int64)
    stock: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    full = []
    for i in order.tolist():
        size = int(sizes[i])
        # Change of the sum, halved: gap g loses a sequence and gap g - size gains one.
        options = [(count[capacity - size] + 0.5, capacity)] if size < capacity else [(0.5, capacity)]
        if count[size] and size < capacity:
            options.append((0.5 - count[size], size))
        if size < capacity - 1:
            change = np.where(count[size + 1:capacity] > 0, count[1:capacity - size] - count[size + 1:capacity] + 1,
                              len(sizes) + 1)
            best = int(change.argmin())
            options.append((change[best], best + size + 1))
        _, gap = min(options)
        if gap == capacity:
            sequence = []
        else:
            sequence = stock[gap].pop()
            count[gap] -= 1
        sequence.append(i)
        if gap == size:
            full.append(sequence)
        else:
            stock[gap - size].append(sequence)
            count[gap - size] += 1
    return full, [s for some in stock for s in some]


def pack_sizes(sizes: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Sequences for pieces of these sizes: largest first, then the unfilled ones again in changing orders."""
    largest_first = np.argsort(-sizes, kind="stable")
    full, rest = place(sizes, largest_first, capacity)
    draw = np.random.default_rng(0)
    for round_ in range(REPACK_ROUNDS):
        loose = np.array(sorted(i for s in rest for i in s), np.int64)
        if len(rest) <= -(-int(sizes[loose].sum()) // capacity):
            break  # no fewer sequences could hold them
        order = loose[np.argsort(-sizes[loose], kind="stable")] if round_ % 2 == 0 else draw.permutation(loose)
        more, left = place(sizes, order, capacity)
        if len(more) + len(left) <= len(rest):
            full, rest = full + more, left
    return full + rest


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Rows are dealt to groups of about ``group_pieces`` by a hash of all their
    columns but ``ids``; each group is packed by itself and leaves about one
    sequence unfilled.  An empty table gives an empty result.
    """
    pieces = checkpoint(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [c for c in pieces.columns if c != "ids"]
    dealt = (pieces.withColumn("pack_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
             .repartition(groups, "pack_group").sortWithinPartitions("pack_group", *columns))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["pack_group"]):
            for a, b in zip(starts, [*starts[1:], table.num_rows]):
                group = table.slice(a, b - a)
                sizes = group.column("length").to_numpy()
                sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
                for k, members in enumerate(pack_sizes(sizes, capacity)):
                    sequence[members] = k
                    offset[members] = np.cumsum(sizes[members]) - sizes[members]
                sequence += group.column("pack_group")[0].as_py() << 32
                out = group.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence))
                yield from out.append_column("offset", pa.array(offset)).to_batches()

    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.mapInArrow(work, schema)


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenises documents and packs their pieces into sequences of at most ``capacity`` tokens."""
    return pack(tokenized_pieces(docs, vocabulary, doc_id, text, capacity, keep_ids), capacity)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in packed sequences; the vocabulary is in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
