"""Quality classifier: a convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import draw_labelled, fold, labelled_sample, map_texts
from tidewater.sources.tables import read_table

#: Filters, the bytes that each sees, and the positions of a chunk.  Chunks overlap by what a filter sees beyond one.
FILTERS, WIDTH, CHUNK = 16, 7, 512
#: Training documents of each label, steps, documents a step and chunks drawn from each of them.
SAMPLE_DOCUMENTS, STEPS, BATCH, DRAWN = 1500, 700, 48, 6
FOLDS = 3


def chunked(text: str | None) -> np.ndarray:
    """The whole text as overlapping rows of bytes; zeros fill the last one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    count = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - 1, "u1")
    padded[:len(data)] = np.frombuffer(data, "u1")
    return np.lib.stride_tricks.as_strided(padded, (count, CHUNK + WIDTH - 1), (CHUNK, 1))


class Network:
    """Filters over bytes, the highest response in each chunk, and one probability from their mean and maximum."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        # What a byte at each place under a filter adds to its response.
        self.filters = (draw.normal(size=(WIDTH, 256, FILTERS)) * 0.3).astype("f4")
        self.bias = np.zeros(FILTERS, "f4")
        self.out = (draw.normal(size=2 * FILTERS) * 0.1).astype("f4")
        self.base = np.zeros(1, "f4")

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        total = self.filters[0][chunks[:, :CHUNK]]
        for k in range(1, WIDTH):
            total += self.filters[k][chunks[:, k:k + CHUNK]]
        return total

    def peaks(self, chunks: np.ndarray) -> np.ndarray:
        """Highest response of every filter in every chunk, squashed."""
        return np.tanh(np.concatenate([self.responses(chunks[i:i + 32]).max(1) for i in range(0, len(chunks), 32)])
                       + self.bias)

    def probability(self, peaks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each text from the peaks of its chunks, ``sizes`` of them each."""
        starts = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(peaks, starts) / sizes[:, None]
        logit = np.hstack([mean, np.maximum.reduceat(peaks, starts)]) @ self.out + self.base
        return 0.5 * np.tanh(0.5 * logit.astype(float)) + 0.5

    def step(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients for texts of ``DRAWN`` chunks each; only the place of each peak matters to a filter."""
        response = self.responses(chunks)
        place = response.argmax(1)
        peak = np.tanh(np.take_along_axis(response, place[:, None], 1)[:, 0] + self.bias)
        by_text = peak.reshape(len(labels), DRAWN, FILTERS)
        features = np.hstack([by_text.mean(1), by_text.max(1)])
        wrong = (0.5 * np.tanh(0.5 * (features @ self.out + self.base)) + 0.5 - labels) / len(labels)
        back = wrong[:, None] * self.out
        error = np.repeat(back[:, None, :FILTERS] / DRAWN, DRAWN, 1)
        top = by_text.argmax(1)
        error[np.arange(len(labels))[:, None], top, np.arange(FILTERS)] += back[:, FILTERS:]
        error = error.reshape(-1, FILTERS) * (1 - peak ** 2)
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (np.take_along_axis(chunks, place + k, 1), np.arange(FILTERS)), error)
        return [filters, error.sum(0), features.T @ wrong, wrong.sum(keepdims=True)]


def train(sample: list[tuple[str, int]], steps: int = STEPS, seed: int = 0) -> Network:
    """A network for texts labelled 0 or 1; each step sees as many of either label."""
    draw = np.random.default_rng(seed)
    network = Network(seed)
    groups = [[chunked(t) for t, label in sample if label == k] for k in (0, 1)]
    if not all(groups):
        network.out[:] = 0
        network.base[:] = 0 if not any(groups) else 3 if groups[1] else -3
        return network
    weights = [network.filters, network.bias, network.out, network.base]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    labels = np.arange(BATCH) % 2
    for step in range(1, steps + 1):
        texts = [groups[k][draw.integers(len(groups[k]))] for k in labels]
        chunks = np.concatenate([t[draw.permutation(max(len(t), DRAWN))[:DRAWN] % len(t)] for t in texts])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, network.step(chunks, labels), first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return network


def score(network: Network, texts: list[str | None]) -> np.ndarray:
    """Probability of label 1 of each whole text."""
    peaks = [network.peaks(chunked(t)) for t in texts]
    return network.probability(np.concatenate(peaks), np.array([len(p) for p in peaks]))


def score_texts(docs: DataFrame, network: Network, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1) of every row's whole text, however long; null counts as empty, repeated rows score alike."""
    return map_texts(docs, lambda texts: {"score": score(network, texts)}, "score double", [doc_id], text)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          documents: int = SAMPLE_DOCUMENTS) -> Network:
    """A network trained on about ``documents`` documents of either label.

    The sample is drawn from ``labels`` (ids and labels, 0 or 1) and its few ids
    are sent to where the texts lie, so no text is shuffled.  Rows without id,
    text or label don't count.  If no document or one label only is given, every
    text gets the same score.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(doc_id, label)
    drawn = draw_labelled(known, label, documents, doc_id)
    texts = docs.where(F.col(text).isNotNull()).select(doc_id, text).join(F.broadcast(drawn), doc_id)
    return train(labelled_sample(texts, label, doc_id, text))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; labels of one document in three are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    network = learn(docs, read_table(spark, data_dir, "labels").where(fold("doc_id", FOLDS) != 1))
    return score_texts(docs, network).select("doc_id", (fold("doc_id", FOLDS) == 1).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
