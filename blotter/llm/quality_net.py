"""Text quality from a byte-level convolutional network.

Every filter is slid over the bytes of the whole text, in chunks that overlap by the
filter's width, and its strongest response anywhere is kept. A logistic unit combines the
responses into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 5
FILTERS = 16
CHUNK = 8192
# Labelled texts learned from, at most, for each label; longer texts than LEARN_BYTES are left out.
SAMPLE_PER_LABEL = 1_000
LEARN_BYTES = 20_000
EPOCHS = 12
SEED = 7


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes between two line ends, so that there is at least one window."""
    raw = b"\n" + (text or "").encode("utf-8", "surrogatepass") + b"\n"
    return np.frombuffer(raw.ljust(WIDTH, b"\n"), np.uint8)


@dataclass
class QualityNet:
    """filters: by place in the window, byte and filter; weights: of the responses."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response and where it is."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, int)
        for start in range(0, len(raw) - WIDTH + 1, CHUNK):
            piece = raw[start : start + CHUNK + WIDTH - 1]
            n = len(piece) - WIDTH + 1
            sums = self.filters[0].take(piece[:n], axis=0)
            for i in range(1, WIDTH):
                sums += self.filters[i].take(piece[i : i + n], axis=0)
            at = sums.argmax(0)
            top = sums[at, np.arange(FILTERS)]
            where = np.where(top > best, start + at, where)
            best = np.maximum(best, top)
        return best, where

    def score(self, text: str | None) -> float:
        """The probability that the text is of good quality."""
        inputs = np.tanh(self.responses(as_bytes(text))[0])
        return float(1 / (1 + np.exp(-np.clip(inputs @ self.weights + self.bias, -30, 30))))


def fit(texts: list[str], labels: list[int]) -> QualityNet:
    """Learn the filters and weights by gradient descent (Adam), one text at a time.

    Each label counts the same in total. With one label or none, every score is 0.5."""
    rng = np.random.default_rng(SEED)
    net = QualityNet(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS), 0.0)
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return net
    net.weights = np.where(np.arange(FILTERS) % 4, -1.0, 1.0)
    importance = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean())
    raws = [as_bytes(t) for t in texts]
    moments = {k: [np.zeros_like(v, float), np.zeros_like(v, float)] for k, v in (("f", net.filters), ("w", np.append(net.weights, 0)))}
    step, batch = 0, 16
    for epoch in range(EPOCHS):
        order = rng.permutation(len(raws))
        for first in range(0, len(order), batch):
            step += 1
            slope_f, slope_w = np.zeros(net.filters.shape), np.zeros(FILTERS + 1)
            for i in order[first : first + batch]:
                best, where = net.responses(raws[i])
                hidden = np.tanh(best)
                inputs = np.append(hidden, 1.0)
                error = (1 / (1 + np.exp(-np.clip(inputs @ np.append(net.weights, net.bias), -30, 30))) - y[i]) * importance[i]
                slope_w += error * inputs
                back = error * net.weights * (1 - hidden**2)
                for j in range(WIDTH):
                    np.add.at(slope_f[j], (raws[i][where + j], np.arange(FILTERS)), back)
            rate = 0.02 * (1 - epoch / EPOCHS)
            moved = {}
            for k, slope in (("f", slope_f / batch), ("w", slope_w / batch)):
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                moved[k] = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            net.filters -= moved["f"].astype(np.float32)
            net.weights -= moved["w"][:-1]
            net.bias -= float(moved["w"][-1])
    return net


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityNet:
    """The network for the labelled rows of ``docs``.

    Of each label, 0 and 1, the SAMPLE_PER_LABEL keys of lowest hash are learned from, if
    their texts have no more than LEARN_BYTES bytes. Rows without a text or label are left out."""
    rated = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    rated = rated.withColumn("draw", F.xxhash64("key"))
    chosen = [rated.filter(F.col("label") == y).orderBy("draw", "key").limit(SAMPLE_PER_LABEL) for y in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # 2 * SAMPLE_PER_LABEL rows of three numbers at most
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter(F.octet_length("text") <= LEARN_BYTES)
    rows = texts.join(sample, "key").orderBy("draw", "key").select("text", "label").collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def score(docs: DataFrame, net: QualityNet, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality.

    A null text counts as empty. An existing column ``score`` is replaced."""
    known = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(known.value.score, na_action=None).astype(float)

    return docs.withColumn("score", probability(F.col(text)))
