"""Quality rules: word and line repetition, and how well a text compresses for its length."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import fresh_name, map_texts
from tidewater.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
CHUNK_BYTES = 4096
#: Least and most bytes per compressed byte (zstandard, level 3) of running text, by its size in bytes.
#: Short texts compress badly and long ones well, so each band has limits of its own.
#: Random letters and encoded data lie below a band, repeated or templated text above it.
BANDS = [(0, 0.0, 1.9), (200, 1.1, 2.2), (500, 1.25, 2.4), (1000, 1.4, 2.6), (2000, 1.5, 2.8), (4000, 1.55, 3.1),
         (16000, 1.6, 3.6), (128000, 1.6, 4.2)]


#: Letters that take two to four bytes in UTF-8 though their alphabets are as small as the Latin one.
LETTERS = re.compile("[\u0370-\u1fff\u2c00-\u2dff\ua4d0-\uabff\U00010000-\U00011fff\U0001e000-\U0001efff]")
LETTER_RANGES = [(0x370, 0x2000), (0x2C00, 0x2E00), (0xA4D0, 0xAC00), (0x10000, 0x12000), (0x1E000, 0x1F000)]


def one_byte_letters(data: bytes) -> bytes:
    """UTF-8 text with one byte for each of ``LETTERS``, so that it compresses as Latin text does; the rest stays."""
    text = "" if data.isascii() else data.decode("utf-8", "ignore")
    if not LETTERS.search(text):
        return data
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").copy()
    letters = np.any([(codes >= a) & (codes < b) for a, b in LETTER_RANGES], axis=0)
    codes[letters] = 0xDC80 + (codes[letters] & 0x7F)  # surrogates that stand for single bytes
    return codes.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogateescape")


def in_band(data: bytes, ratio: float, packer: zstandard.ZstdCompressor, bands: list = BANDS) -> bool:
    """Whether ``data``, of this compression ratio, compresses as running text of its size does.

    Bytes that all letters of a script share compress away, which would look
    like repetition; the upper limit is therefore for ``one_byte_letters``.
    """
    if ratio < max(b for b in bands if b[0] <= len(data))[1]:
        return False
    short = one_byte_letters(data)
    if short is not data:
        ratio = len(short) / len(packer.compress(short))
    return ratio <= max(b for b in bands if b[0] <= len(short))[2]


def compression(data: bytes, packer: zstandard.ZstdCompressor, bands: list = BANDS) -> tuple[float, int, int, bool]:
    """Whole-text ratio, number of fixed chunks, how many lie outside their band, and the verdict.

    A text passes if its own ratio is in its band and at most half of its chunks
    are outside theirs, so that a long text can't hide pages of filler in an
    average.  A last chunk of under half the size belongs to the one before.
    """
    if not data:
        return 0.0, 0, 0, False
    ratio = len(data) / len(packer.compress(data))
    whole = in_band(data, ratio, packer, bands)
    cuts = list(range(0, max(1, len(data) - CHUNK_BYTES // 2), CHUNK_BYTES)) + [len(data)]
    if len(cuts) == 2:
        outside = int(not whole)
    else:
        chunks = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        outside = sum(not in_band(c, len(c) / len(packer.compress(c)), packer, bands) for c in chunks)
    return ratio, len(cuts) - 1, outside, whole and 2 * outside <= len(cuts) - 1


def repeated_window_words(words: list[bytes], sizes: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """For texts of ``sizes`` words each, how many words lie in a window that its text holds twice or more.

    Numbers every distinct word, then every distinct pair of neighbours, of
    pairs and so on, so that windows (a power of two long) compare exactly.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    number = pd.factorize(np.array([*words, None], object)[:-1])[0].astype(np.int64)
    span = 1
    while span < window and len(number) > span:
        number = pd.factorize(number[:-span] * (number.max() + 1) + number[span:])[0].astype(np.int64)
        span *= 2
    if span < window or not len(number):
        return np.zeros(len(sizes), np.int64)
    inside = np.flatnonzero(owner[:len(number)] == owner[window - 1:])
    found = pd.factorize(number[inside] * len(sizes) + owner[inside])[0]
    again = inside[np.bincount(found, minlength=1)[found] > 1] if len(found) else inside
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + window, -1)
    return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=len(sizes))


def measure(texts: list[str | None]) -> dict[str, list]:
    """All counts and verdicts of the rules for some texts."""
    packer = zstandard.ZstdCompressor(level=3)
    out: dict[str, list] = {c: [] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "ratio", "n_chunks",
                                            "n_chunks_outside", "in_band")}
    words: list[bytes] = []
    for text in texts:
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        own = data.split()
        words += own
        lines = [x for x in data.split(b"\n") if x.split(None, 1)]
        values = (len(own), len(text) - sum(map(text.count, WHITE_SPACE)), len(data) - len(data.translate(None, SYMBOLS)),
                  len(lines) - len(set(lines)), *compression(data, packer))
        for column, value in zip(out.values(), values):
            column.append(value)
    out["n_repeat_words"] = repeated_window_words(words, np.array(out["n_words"], np.int64))
    return out


def judge(texts: list[str | None]) -> dict[str, list]:
    """The figures of ``measure`` with the verdict of the base rules and of all rules."""
    out = measure(texts)
    words, repeated = np.array(out["n_words"]), out["n_repeat_words"]
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
    return out | {"base_failed": failed, "kept": ~failed & np.array(out["in_band"], bool)}


def apply_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts, compression figures, ``base_failed`` and ``kept``.

    A text fails the base rules with under 20 words, or with over 30 % of its
    words in 8-word windows that it holds more than once.  What is left is kept
    if it compresses as running text of its length does (see ``compression``).
    Null and empty texts have no words and are not kept; repeated rows are each
    judged; other columns are ignored.
    """
    out = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, n_chunks long, n_chunks_outside long, base_failed boolean, kept boolean")
    return map_texts(docs, judge, out, [doc_id], text)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes all rules, with all their columns."""
    verdict = fresh_name(docs, "verdict")
    judged = map_texts(docs, lambda texts: {verdict: judge(texts)["kept"]}, f"{verdict} boolean", docs.columns, text)
    return judged.where(F.col(verdict)).drop(verdict)


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "ratio", "n_chunks", "n_chunks_outside")
