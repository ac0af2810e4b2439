import random

import numpy as np
import pytest

from tidewater.llm import language

#: Words of two languages, from which the tests make up texts.
WORDS = {"en": "the water and stone with which they have been through night where thought right".split(),
         "de": "das wasser und der stein mit dem sie durch die nacht gegangen waren schön größe".split()}


def made_up(label, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS[label], k=12)) for _ in range(count)]


@pytest.fixture(scope="module")
def network():
    return language.train([(t, k) for k in WORDS for t in made_up(k, 30, 1)], steps=150)


def test_gradients_match_differences():
    draw = np.random.default_rng(3)
    network = language.Network(["a", "b", "c"], units=4, seed=1)
    data, labels = draw.integers(97, 101, (6, 5)), draw.integers(0, 3, 6)

    def loss():
        odds = network.probabilities(data)[0]
        return -np.log(odds[:, np.arange(6), labels].astype(float)).mean()
    for weights, gradient in zip(network.weights, network.gradients(data, labels)):
        way = gradient / (np.linalg.norm(gradient) + 1e-12)
        weights += 0.01 * way
        above = loss()
        weights -= 0.02 * way
        below = loss()
        weights += 0.01 * way
        assert (above - below) / 0.02 == pytest.approx(np.linalg.norm(gradient), rel=0.02, abs=1e-4)


def test_unseen_texts(network):
    for label in WORDS:
        found = language.classify(network, made_up(label, 40, 2))
        assert found["language"].count(label) >= 38 and all(0 <= s <= 1 for s in found["score"])


def test_odd_rows(spark, documents, network):
    docs = documents([None, "", "12 - 3", "the night " * 50_000, "x" * 5000, "das wasser und die nacht"])
    got = {r.doc_id: r for r in language.identify(docs, network).collect()}
    assert [got[i].language for i in range(4)] == ["und", "und", "und", "en"] and got[0].score == 0
    assert got[4].language in WORDS and got[5].language == "de"
    assert language.identify(docs.limit(0), network).collect() == []
    assert language.learn(docs.limit(0)) is None
    assert {r.language for r in language.identify(docs, None).collect()} == {"und"}
