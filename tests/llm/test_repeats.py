import random
from collections import Counter

from tidewater.llm import repeats


def plain(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone),
                    sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def test_matches_counting_every_passage(spark, documents):
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choices("abcde é\n", k=n))
    shared = [prose(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, prose(5000), "\0" * 250]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng.randrange(120)), rng.choice(shared), rng.choice(shared)[30:]]) for _ in range(5)))
    base = prose(3000)
    for _ in range(12):
        near = list(base)
        for _ in range(6):
            near[rng.randrange(len(near))] = "#"
        texts.append("".join(near))
    texts += texts[20:24]
    rows = {r.doc_id: r for r in repeats.remove_repeats(documents(texts).selectExpr("*", "1 as removed")).collect()}
    assert len(rows) == len(texts)
    for i, (kept, removed, spans) in enumerate(plain(texts, 200)):
        r = rows[i]
        assert (r.kept, r.n_bytes - len(r.kept), len(r.removed)) == (kept, removed, spans), i


def test_long_texts_cross_blocks(spark, documents, monkeypatch):
    rng = random.Random(7)
    monkeypatch.setattr(repeats, "BLOCK", 300)
    texts = ["".join(rng.choices("abc", k=2000)) for _ in range(3)]
    texts.append(texts[0][500:1400] + "-" + texts[1][:250])
    data = [repeats.anchored(t.encode()) for t in texts]
    assert all(sum(last - first + 1) == len(t) - 199 for t, (first, last, _, _) in zip(texts, data))
    assert repeats.remove_repeats(documents(texts).limit(0)).count() == 0
