"""Score documents for quality with a linear classifier on n-grams weighted by naive Bayes.

A document's features are indicators of its hashed character n-grams, each scaled by the log ratio of
its counts in good and in bad documents; long and short documents are brought to one length. On these
vectors, dual coordinate descent fits a linear model with hinge loss, and a logistic curve turns its
margin into a probability. Learning uses a bounded sample of labelled documents; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmine.llm.samples import labelled_texts, smallest_hashes

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 6000
#: Lengths of n-grams in bytes, and bits of the hashed feature space.
GRAMS, BITS = (1, 2, 3), 17
#: Penalty of the hinge loss, and passes over the sample.
PENALTY, PASSES = 1.0, 12
#: Bytes of a text whose n-grams are taken at once.
CHUNK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The distinct features of the whole text, sorted."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    seen = np.zeros(1 << BITS, dtype=bool)
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK + max(GRAMS) - 1].astype(np.uint32)
        for n in GRAMS:
            code = np.full(max(len(part) - n + 1, 0), n, dtype=np.uint32)
            for k in range(n):
                code = code * np.uint32(0x01000193) ^ part[k : k + len(code)]
            seen[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """A weight for each feature, and the logistic curve over the margin."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        size = np.sqrt((self.ratios[found] ** 2).sum())
        return float(self.weights[found].sum() / size + self.bias) if size else self.bias

    def score(self, text: str | None) -> float:
        z = self.slope * self.margin(features(text)) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn a model from ``docs(doc_id, text)`` and ``labels(doc_id, quality)`` with quality 0 or 1.

    The sample has the labelled documents with the smallest hashes of their ids, each once. Labels without an id
    or a class don't count. Without documents of both classes, every document scores the share of class 1, or 0.5.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("y"))
    picked = smallest_hashes(labels, "doc_id", SAMPLE, 12, labels.count())

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "y": b["y"], "found": [features(t).tobytes() for t in b["text"]]})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    sample = labelled_texts(docs, picked).mapInPandas(rows, f"doc_id {doc_id}, y int, found binary").toPandas().sort_values("doc_id")
    return fit_linear([np.frombuffer(x, dtype=np.int32) for x in sample["found"]], sample["y"].to_numpy(dtype=np.int64))


def fit_linear(rows: list[np.ndarray], y: np.ndarray, seed: int = 1) -> QualityModel:
    """Naive Bayes ratios, the hinge-loss model over them, and its scale from held-back rows."""
    model = QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS))
    if len(np.unique(y)) < 2:
        share = y.mean() if len(y) else 0.5
        model.intercept = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return model
    rng = np.random.default_rng(seed)
    back = rng.random(len(y)) < 0.2
    if len(np.unique(y[back])) == 2 and len(np.unique(y[~back])) == 2:
        _descend(model, [r for r, b in zip(rows, back) if not b], y[~back], rng)
        margins, classes = np.array([model.margin(r) for r, b in zip(rows, back) if b]), y[back]
        model.slope, model.intercept = _scale(margins, classes)
    _descend(model, rows, y, rng)
    return model


def _descend(model: QualityModel, rows: list[np.ndarray], y: np.ndarray, rng: np.random.Generator) -> None:
    """Dual coordinate descent: one multiplier for each row, moved to its best value in turn."""
    counts = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for r, c in zip(rows, y):
        counts[c][r] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratios[r] / max(np.sqrt((ratios[r] ** 2).sum()), 1e-12) for r in rows]
    weights, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    signs = 2.0 * y - 1
    # The rarer class weighs as much as the other.
    most = PENALTY * len(y) / (2 * np.bincount(y, minlength=2))[y]
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i] + bias)
            new = min(max(alpha[i] + slack / 2, 0.0), most[i])  # a row and its bias input have length 1 each
            step, alpha[i] = (new - alpha[i]) * signs[i], new
            weights[rows[i]] += step * values[i]
            bias += step
    model.weights, model.ratios, model.bias = weights * ratios, ratios, float(bias)


def _scale(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    design, beta = np.c_[margins, np.ones(len(y))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design.T * (p * (1 - p) + 1e-9)) @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs(doc_id, text)``; null and empty texts have no n-grams and score alike."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [model.score(t.as_py()) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
