import random

import numpy as np
import pytest

from tidewater.llm import quality_model


def made_up(good, count, seed):
    """Texts of words, or of symbols and digits."""
    draw = random.Random(seed)
    letters = "etaoinshrdlu" if good else "#$%&0123|<>x"
    return ["".join(draw.choices(letters + "  ", k=draw.randint(50, 1500))) for _ in range(count)]


@pytest.fixture(scope="module")
def network():
    return quality_model.train([(t, k) for k in (0, 1) for t in made_up(k, 30, 1)], steps=40)


def test_chunks_cover_the_whole_text():
    for size in (0, 1, quality_model.CHUNK, quality_model.CHUNK + 1, 5000):
        chunks = quality_model.chunked("a" * size)
        assert (chunks[:, :quality_model.CHUNK] == ord("a")).sum() == size


def test_unseen_texts(network):
    good, bad = (quality_model.score(network, made_up(k, 40, 2)) for k in (1, 0))
    assert (good >= 0.5).sum() >= 38 and (bad < 0.5).sum() >= 38


def test_odd_rows(spark, documents, network):
    docs = documents([None, "", "tea house " * 60_000, "é"]).withColumnRenamed("n_chars", "score")
    got = {r.doc_id: r.score for r in quality_model.score_texts(docs, network).collect()}
    assert len(got) == 4 and got[0] == got[1] and all(0 <= s <= 1 for s in got.values())
    assert quality_model.score_texts(docs.limit(0), network).collect() == []


def test_learning_without_examples(documents):
    docs = documents(["a b", "c d"])
    labels = docs.selectExpr("doc_id", "1 as quality")
    assert quality_model.score(quality_model.learn(docs, labels.limit(0)), ["x", ""]).tolist() == [0.5, 0.5]
    assert min(quality_model.score(quality_model.learn(docs, labels), ["x", ""])) > 0.5


def test_sample_is_bounded_and_moves_no_text(spark, documents):
    docs = documents(made_up(1, 400, 3) + made_up(0, 400, 3))
    labels = docs.selectExpr("doc_id", "cast(doc_id < 400 as int) as quality")
    drawn = quality_model.draw_labelled(labels, "quality", 50, "doc_id")
    assert 60 < drawn.count() < 140
    got = quality_model.score(quality_model.learn(docs, labels, documents=50), ["tea shore", "0#$1 %2|"])
    assert got[0] > 0.5 > got[1]


def test_gradients_match_differences():
    network = quality_model.Network(1)
    for name in ("filters", "bias", "out", "base"):
        setattr(network, name, getattr(network, name).astype("f8"))
    draw = np.random.default_rng(2)
    chunks = draw.integers(97, 101, (2 * quality_model.DRAWN, quality_model.CHUNK + quality_model.WIDTH - 1)).astype("u1")
    labels = np.array([0, 1])

    def loss():
        p = network.probability(network.peaks(chunks), np.full(2, quality_model.DRAWN))
        return -np.log(np.where(labels == 1, p, 1 - p)).mean()

    weights = [network.filters, network.bias, network.out, network.base]
    for weight, gradient in zip(weights, network.step(chunks, labels)):
        for place in np.argsort(-np.abs(gradient).ravel())[:5]:
            flat, step = weight.reshape(-1), 1e-5
            flat[place] += step
            above = loss()
            flat[place] -= 2 * step
            below = loss()
            flat[place] += step
            assert (above - below) / (2 * step) == pytest.approx(gradient.ravel()[place], rel=1e-3, abs=1e-7)
