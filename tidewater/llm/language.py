"""Language identification: a bidirectional gated recurrent network over bytes, trained and run in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import draw_labelled, fold, labelled_sample, map_texts
from tidewater.sources.tables import read_table

#: Units of each direction, and the longest run of bytes that the network reads at once; longer words are cut.
UNITS, RUN_BYTES = 16, 16
#: Training documents of each language, words of each language drawn from them, steps and words a step.
SAMPLE_DOCUMENTS, SAMPLE_WORDS, STEPS, BATCH = 300, 30_000, 1500, 384
FOLDS = 5
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def runs(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Words cut into runs of at most ``RUN_BYTES``, and the word that each run belongs to."""
    if max(map(len, words), default=0) <= RUN_BYTES:
        return words, np.arange(len(words))
    cut = [[w[i:i + RUN_BYTES] for i in range(0, len(w), RUN_BYTES)] for w in words]
    return [r for c in cut for r in c], np.repeat(np.arange(len(words)), [len(c) for c in cut])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Reads runs of equal length from both ends and gives each position probabilities of ``classes``."""

    def __init__(self, classes: list[str], units: int = UNITS, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.classes = classes

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (draw.normal(size=shape) * scale).astype("f4")
        # By direction: what each byte adds to the three gates, and what the state adds.
        self.weights = [normal(256, 3 * units, scale=0.3), normal(units, 3 * units, scale=units ** -0.5),
                        normal(256, 3 * units, scale=0.3), normal(units, 3 * units, scale=units ** -0.5),
                        normal(2 * units, len(classes), scale=0.3), np.zeros(len(classes), "f4")]

    def read(self, data: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States after each position of ``data`` (runs by bytes); ``way`` 0 reads from the left, 1 from the right."""
        given, own = self.weights[2 * way], self.weights[2 * way + 1]
        n, units = len(own), len(own)
        state = np.zeros((len(data), units), "f4")
        states = np.empty((data.shape[1], len(data), units), "f4")
        for t in range(data.shape[1])[::-1 if way else 1]:
            x, h = given[data[:, t]], state @ own
            gates = sigmoid(x[:, :2 * n] + h[:, :2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, 2 * n:] + reset * h[:, 2 * n:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, h[:, 2 * n:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def probabilities(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities by position, run and class; and the states behind them."""
        states = np.concatenate([self.read(data, w, traces and traces[w]) for w in (0, 1)], axis=2)
        logits = states @ self.weights[4] + self.weights[5]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), states

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        traces: tuple[list, list] = ([], [])
        wrong, states = self.probabilities(data, traces)
        wrong[:, np.arange(len(data)), labels] -= 1
        wrong /= wrong.shape[0] * wrong.shape[1]
        out = [np.zeros_like(w) for w in self.weights]
        out[4] = np.einsum("tns,tnc->sc", states, wrong)
        out[5] = wrong.sum((0, 1))
        back = wrong @ self.weights[4].T
        n = back.shape[2] // 2
        for way in (0, 1):
            own, error = self.weights[2 * way + 1], np.zeros((len(data), n), "f4")
            for t, before, keep, reset, new, h in reversed(traces[way]):
                error = error + back[t, :, way * n:(way + 1) * n]
                d_new = error * (1 - keep) * (1 - new ** 2)
                d_keep = error * (before - new) * keep * (1 - keep)
                d_reset = d_new * h * reset * (1 - reset)
                np.add.at(out[2 * way], data[:, t], np.hstack([d_keep, d_reset, d_new]))
                inner = np.hstack([d_keep, d_reset, d_new * reset])
                out[2 * way + 1] += before.T @ inner
                error = error * keep + inner @ own.T
        return out


def train(sample: list[tuple[str, str]], steps: int = STEPS, seed: int = 0) -> Network:
    """A network that tells the languages of ``sample`` (texts and their labels) apart, word by word."""
    draw = np.random.default_rng(seed)
    classes = sorted({label for _, label in sample})
    by_length: dict[int, tuple[list[bytes], list[int]]] = {}
    for k, label in enumerate(classes):
        words = [w for text, own in sample if own == label for w in text.lower().encode("utf-8", "replace").split()]
        chosen = [words[i] for i in draw.permutation(len(words))[:SAMPLE_WORDS]]
        for run in runs(chosen)[0]:
            data, labels = by_length.setdefault(len(run), ([], []))
            data.append(run)
            labels.append(k)
    groups = [(np.frombuffer(b"".join(d), "u1").reshape(len(d), -1), np.array(k)) for d, k in by_length.values()]
    network = Network(classes, seed=seed)
    if not groups:
        return network
    weight = np.array([d.size for d, _ in groups], float)
    first, second = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step, group in enumerate(draw.choice(len(groups), steps, p=weight / weight.sum()), 1):
        data, labels = groups[group]
        at = draw.integers(0, len(data), BATCH)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(network.weights, network.gradients(data[at], labels[at]), first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def classify(network: Network, texts: list[str | None]) -> dict[str, list]:
    """``language`` and ``score`` of each text: the class with the highest mean probability over all its bytes.

    The network starts afresh at every word, so equal words are read once.
    """
    words: list[bytes] = []
    sizes = []
    for text in texts:
        own = (text or "").lower().encode("utf-8", "surrogatepass").split()
        words += own
        sizes.append(len(own))
    sums = np.zeros((len(texts), len(network.classes)))
    if words:
        number, distinct = pd.factorize(np.array([*words, None], object)[:-1])
        parts, owner = runs(list(distinct))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        found = np.zeros((len(distinct), len(network.classes)))
        for length in np.unique(lengths):
            some = np.flatnonzero(lengths == length)
            for at in range(0, len(some), 1024):
                these = some[at:at + 1024]
                data = np.frombuffer(b"".join([parts[i] for i in these]), "u1").reshape(len(these), -1)
                np.add.at(found, owner[these], network.probabilities(data)[0].sum(0))
        text_of = np.repeat(np.arange(len(texts)), sizes)
        for k in range(len(network.classes)):
            sums[:, k] = np.bincount(text_of, found[number, k], len(texts))
    best = sums.argmax(1)
    score = sums[np.arange(len(texts)), best] / np.maximum(sums.sum(1), 1e-300)
    known = [bool(t) and LETTER.search(t) is not None for t in texts]
    return {"language": [network.classes[b] if k else UNKNOWN for b, k in zip(best, known)],
            "score": np.where(known, np.clip(score, 0, 1), 0.0)}


def identify(docs: DataFrame, network: Network | None, doc_id: str = "doc_id", text: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """``language`` and ``score`` (0 to 1) of every text; ``und`` and 0 for null texts and those without a letter."""
    def work(texts: list[str | None]) -> dict[str, list]:
        if network is None:
            return {"language": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        return classify(network, texts)
    return map_texts(docs, work, "language string, score double", [doc_id, *keep], text)


def learn(docs: DataFrame, label: str = "lang", doc_id: str = "doc_id", text: str = "text",
          documents: int = SAMPLE_DOCUMENTS) -> Network | None:
    """A network trained on about ``documents`` documents of each language; None if no row has text and label."""
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    sample = labelled_sample(draw_labelled(known, label, documents, doc_id), label, doc_id, text)
    return train(sample) if sample else None


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one document in five is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    network = learn(docs.where(fold("doc_id", FOLDS) != 0).select("doc_id", "text", "lang"))
    return identify(docs, network).select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"),
                                          F.col("language").alias("lang_pred"), "score")
