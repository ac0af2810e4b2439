import base64
import os
import random
import re
from collections import Counter

from tidewater.llm import quality_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, inside, lines, dup = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update(range(i, i + 8))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed


def prose(rng, words, letters="eeeeeetttttaaaaooooiiinnnsssrrrhhhllddcumwfgypbvk"):
    known = ["".join(rng.choices(letters, k=rng.choice([2, 3, 4, 5, 6, 8]))) for _ in range(3000)]
    return " ".join(known[int(3000 ** rng.random()) - 1] for _ in range(words))


def test_counts_match_a_plain_count(spark, documents):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a b c\x1cd <|>", "x\ny\nx\n \n \nx ", " ".join("abcdefgh") + " " + " ".join("abcdefgh"),
             " ".join("abcdefg"), "a " * 40]
    texts += ["\n".join(rng.choice(["one two", "three é", "", "a b c d e f g h i"]) for _ in range(30)) for _ in range(20)]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(20)] + [prose(rng, 200)]
    rows = quality_rules.apply_rules(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_compression_rejects_filler_and_noise_but_not_prose(spark, documents):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(40)]
    # Made-up noise and filler.
    noise = " ".join(base64.b64encode(os.urandom(60)).decode() for _ in range(60))
    filler = " ".join(w for w in words for _ in range(7))
    hidden = prose(rng, 400) + " " + " ".join(f"{w} " * 7 for w in words * 30)
    good = [prose(rng, n) for n in (30, 100, 400, 3000, 30000)]
    docs = documents([*good, noise, filler, hidden]).selectExpr("*", "'x' as verdict")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(len(good)))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_scripts_of_several_bytes_a_letter_are_judged_as_latin_ones():
    rng = random.Random(5)
    # Made-up words in Devanagari, Tamil, Georgian and Cyrillic.
    for letters in ("ाााााकककरररेेेेनननसससतततहहिििमममीीलदपवयजोगबुचटथभधशखषड", "க்க்க்த்த்த்பபமமாாிிிுுுரரலலவவனனளைைேெொயநசட",
                    "აააააააიიიიიეეეერრრსსსმმმდდნნლლბბვვოოთგკშხცუტქფყჩზპჭწძღჯჟ", "ооооооеееееааааиииинннтттсссрррввлллккммддпуяыьгзбчйхжшюцщэф"):
        good = [prose(rng, n, letters) for n in (100, 300, 1000, 5000, 30000)]
        words = prose(rng, 60, letters).split()
        filler = [" ".join(w for w in words[:n] for _ in range(7)) for n in (20, 60)]
        assert quality_rules.measure(good)["in_band"] == [True] * len(good)
        assert quality_rules.measure(filler)["in_band"] == [False] * len(filler)
