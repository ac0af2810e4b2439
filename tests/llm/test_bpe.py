import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def pair(path):
    """The codec and the library whose ids it must give."""
    return bpe.load_codec(path), Tokenizer.from_file(path)


def test_short_and_odd_texts(pair):
    codec, library = pair
    draw = random.Random(1)
    letters = "aab  \n\t'sretdlmvn0129.,!é日本語🙂ßΩЖ  ́"
    texts = ["", " ", "a<|endoftext|>b", "<|endoftext|><|endoftext|", "it's they'll WE'RE", "\0\x1f", "  a   b\n\n c  "]
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(3000)]
    for text in texts:
        ids = list(codec.encode(text))
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert "".join(codec.decode(ids)) == text == library.decode(ids, skip_special_tokens=False)


def test_long_parts_are_streamed(pair):
    codec, library = pair
    assert codec.lookahead < bpe.READ_CHARS
    draw = random.Random(2)
    tokens = [t.decode() for t in codec.bytes.values() if t.isalpha()]
    texts = ["a" * 20_000, "ab" * 9_000, "-" * 30_000, " " * 70_000 + "x", "=-" * 5_000, "é" * 6_000, "\n" * 5_000,
             "".join(draw.choices("etaoin", k=40_000)), "".join(draw.choices(tokens, k=20_000)), "日本語" * 4000]
    for text in texts:
        assert list(codec.encode(text)) == library.encode(text, add_special_tokens=False).ids, text[:20]


def test_lookahead_is_enough_and_used():
    """With made-up merges, ends of tokens don't change with what stands beyond the lookahead."""
    merges = [(b"c", b"d"), (b"b", b"c"), (b"a", b"b"), (b"a", b"a"), (b"ab", b"cd"), (b"d", b"aa")]
    reach = bpe.sufficient_lookahead(merges)
    assert reach == 6  # a a after d, then b, c and d

    def ends(text):
        parts = [text[i:i + 1] for i in range(len(text))]
        for left, right in merges:
            at = 0
            while at < len(parts) - 1:
                if (parts[at], parts[at + 1]) == (left, right):
                    parts[at:at + 2] = [left + right]
                at += 1
        return {sum(map(len, parts[:i])) for i in range(1, len(parts))}

    draw = random.Random(3)
    for _ in range(5000):
        text = bytes(draw.choices(b"abcd", k=20))
        cut = draw.randint(reach + 1, 20)
        assert {e for e in ends(text) if e <= cut - reach} == {e for e in ends(text[:cut]) if e <= cut - reach}


def test_decoding_any_ids(pair):
    codec, library = pair
    draw = random.Random(4)
    split = [i for i, t in codec.bytes.items() if any(b >= 128 for b in t)]
    for _ in range(2000):
        ids = draw.choices(split, k=draw.randint(1, 12)) + [99_999]
        assert "".join(codec.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_merges_in_another_order_are_refused():
    with pytest.raises(ValueError):
        bpe.Codec('{"model": {"vocab": {"a": 0, "aa": 1, "aaa": 2}, "merges": ["aa a", "a a"]}}')


def test_rows(spark, documents, path):
    docs = documents([None, "", "tea time", "tea time", "x" * 100_000]).selectExpr("*", "1 as ids", "2 as k0")
    rows = bpe.encode_texts(docs, path)
    assert [len(r.ids) for r in rows.orderBy("doc_id").collect()][:4] == [0, 0, 3, 3]
    back = {r.doc_id: r.text for r in bpe.decode_ids(rows, path).collect()}
    assert back == {0: "", 1: "", 2: "tea time", 3: "tea time", 4: "x" * 100_000}
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_report(spark, tmp_path, documents, path):
    documents([None, "tea, time", "é 🙂"]).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(path)
    for row in bpe.round_trip_report(spark, str(tmp_path)).collect():
        text = ["", "tea, time", "é 🙂"][row.doc_id]
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
