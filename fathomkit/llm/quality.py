"""Document quality by a small convolutional network over bytes.

A text is read as overlapping chunks of its UTF-8 bytes that cover it whole.
Learned filters slide over each chunk and keep their strongest response; a
hidden layer judges the chunk by these, and the mean and the maximum over all
chunks give one probability. Only the text is an input. The network is small
enough to be trained in numpy in seconds and to travel with each task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256  # bytes
FILTERS, WIDTH, HIDDEN = 16, 5, 16
STRIDE = CHUNK - WIDTH + 1  # neighbouring chunks share what a filter needs, so none is cut in two
SLAB = 256  # chunks evaluated at a time, which bounds memory for very long texts

TRAINING_ROWS = 1500  # labelled documents of each class, about
TRAINING_CHARS = 10_000_000  # of these documents in each class; fewer are taken if they are very long
EPOCHS, BATCH, RATE = 5, 16, 0.02


@dataclass
class QualityModel:
    """Weights: filters by position and byte, hidden layer, output layer."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability of label 1; defined for null and empty texts too."""
        chunks = chunks_of(text)
        total, top = np.zeros(HIDDEN), np.zeros(HIDDEN)
        for at in range(0, len(chunks), SLAB):
            judged = self.judge(self.pool(chunks[at : at + SLAB])[0])
            total += judged.sum(0)
            top = np.maximum(top, judged.max(0))
        logit = np.concatenate([total / len(chunks), top]) @ self.out + self.out_bias[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and where it is."""
        places = CHUNK - WIDTH + 1
        response = self.filters[0][chunks[:, :places]]
        for j in range(1, WIDTH):
            response += self.filters[j][chunks[:, j : j + places]]
        at = response.argmax(1)
        return np.take_along_axis(response, at[:, None, :], 1)[:, 0], at

    def judge(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(np.maximum(pooled + self.filter_bias, 0) @ self.hidden + self.hidden_bias, 0)


@dataclass
class ConstantModel:
    """Used when the labels do not hold both classes."""

    share: float

    def score(self, text: str | None) -> float:
        return self.share


def chunks_of(text: str | None) -> np.ndarray:
    """All bytes of a text as rows of overlapping chunks; the last one is filled with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-(len(data) - WIDTH + 1) // STRIDE))
    padded = np.zeros((n - 1) * STRIDE + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> QualityModel | ConstantModel:
    """Fit the network to labelled texts (0 or 1) with Adam; both classes weigh the same."""
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return ConstantModel(float(y.mean()) if len(y) else 0.5)
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS),
                         rng.normal(0, 0.3, (FILTERS, HIDDEN)), np.zeros(HIDDEN),
                         rng.normal(0, 0.3, 2 * HIDDEN), np.zeros(1))
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    names = list(vars(model))
    first, second = ({n: np.zeros(getattr(model, n).shape) for n in names} for _ in range(2))  # running moments
    step = 0
    chunks = [chunks_of(t) for t in texts]
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            step += 1
            rate = RATE * (1 - 0.9 * epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for n, g in zip(names, _gradients(model, [chunks[r] for r in rows], y[rows], weight[rows])):
                first[n] += 0.1 * (g - first[n])
                second[n] += 0.001 * (g * g - second[n])
                setattr(model, n, (getattr(model, n) - rate * first[n] / (np.sqrt(second[n]) + 1e-8))
                        .astype(getattr(model, n).dtype))
    return model


def _gradients(model: QualityModel, docs: list[np.ndarray], y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss over a batch of documents, in the order of the model's fields."""
    chunks = np.concatenate(docs)
    sizes = np.array([len(d) for d in docs])
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(docs)), sizes)
    pooled, at = model.pool(chunks)
    active = np.maximum(pooled + model.filter_bias, 0)
    judged = np.maximum(active @ model.hidden + model.hidden_bias, 0)
    top = np.maximum.reduceat(judged, starts)
    seen = np.concatenate([np.add.reduceat(judged, starts) / sizes[:, None], top], 1)
    error = weight * (1 / (1 + np.exp(-np.clip(seen @ model.out + model.out_bias[0], -30, 30))) - y) / len(docs)
    to_seen = error[:, None] * model.out
    to_judged = (to_seen[:, :HIDDEN] / sizes[:, None])[owner] + to_seen[owner, HIDDEN:] * (judged == top[owner])
    to_judged *= judged > 0
    to_active = to_judged @ model.hidden.T * (active > 0)
    filters = np.zeros(model.filters.shape)
    row, column = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
    for j in range(WIDTH):
        np.add.at(filters[j], (chunks[row, at + j], column), to_active)
    return [filters, to_active.sum(0), active.T @ to_judged, to_judged.sum(0), seen.T @ error, error.sum(keepdims=True)]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | ConstantModel:
    """Train on a sample of labelled documents.

    ``labels`` needs ``doc_id`` and ``quality``; values other than 0 and 1 are
    ignored. Documents are drawn by a hash of their id, so the sample is the same on
    every run: about ``TRAINING_ROWS`` of each class at most, and ``TRAINING_CHARS``
    together, but always one. Their texts are used whole; null counts as empty.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1) AND doc_id IS NOT NULL")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("quality") == 1, TRAINING_ROWS / sizes.get(1, 1)).otherwise(TRAINING_ROWS / sizes.get(0, 1))
    chosen = known.where(drawn < share).dropDuplicates(["doc_id"]).withColumn("drawn", drawn)
    # The drawn ids are bounded by TRAINING_ROWS, so they can be sent to every task.
    sizes = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars")).join(F.broadcast(chosen), "doc_id").collect()
    taken, held = [], {0: 0, 1: 0}
    for row in sorted(sizes, key=lambda r: (r["drawn"], r["doc_id"])):
        if not held[row["quality"]] or held[row["quality"]] + row["chars"] <= TRAINING_CHARS:
            taken.append((row["doc_id"], row["quality"]))
            held[row["quality"]] += max(1, row["chars"])
    if not taken:
        return train([], [])
    ids = docs.sparkSession.createDataFrame(sorted(set(taken)), chosen.select("doc_id", "quality").schema)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["quality"] for r in rows])


def quality_score(model: QualityModel | ConstantModel, text: str | Column = "text") -> Column:
    """The model's probability of label 1 for a text column."""
    return F.udf(lambda value: model.score(value), "double")(text)
