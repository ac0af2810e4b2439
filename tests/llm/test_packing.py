import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_every_token_has_one_place(spark, documents, vocabulary):
    texts = [None, "", "a", "<|endoftext|> x", "a<|endoftext|>b", " " * 1_000_000 + "x", "\n" * 1_000_000,
             "  two\n\n spaces 　\u0085\x1c end  ", "naïve 🙂 l'été 12½ don't",
             "​x y\t\tz", "word " * 5000, "ab cd" * 1023] + ["some words here " * k for k in range(1, 60)]
    docs = documents(texts).selectExpr("*", "1 as length", "2 as piece")
    rows = packing.pack_documents(docs, vocabulary).collect()
    plain = Tokenizer.from_file(vocabulary)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 2048 and [a for a, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_few_sequences_stay_unfilled():
    sizes = np.minimum(np.random.default_rng(4).exponential(600, 3000).astype(int) + 1, 2048)
    packed = packing.pack_sizes(sizes)
    assert sorted(i for s in packed for i in s) == list(range(3000)) and max(sizes[s].sum() for s in packed) <= 2048
    assert len(packed) <= 1.02 * sizes.sum() / 2048


def test_groups_pack_apart_and_empty_tables(spark):
    pieces = spark.range(500).selectExpr("id as doc_id", "1 + id % 2048 as length")
    rows = packing.pack(pieces, group_pieces=100).collect()
    assert len(rows) == 500 and len({r.sequence_id >> 32 for r in rows}) == 5
    assert packing.pack(pieces.limit(0)).count() == 0
