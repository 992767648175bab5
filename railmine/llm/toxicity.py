"""Score documents for toxicity with a weighted lexicon that an Aho-Corasick automaton looks up.

Texts are folded first: lower case, look-alike letters of other scripts and digits that stand for
letters become the plain letter. An entry matches at the start of a word and counts its weight, the
log ratio of its rates in toxic and in other documents. Words inside an exception phrase don't count.
The sum is divided by the text's length and turned into a probability.

Lexicon, weights, exception phrases and the final scale are learned from a bounded sample of labelled documents.
A phrase of two words is an exception if one of them is in the lexicon, yet the phrase is no more usual in toxic
documents than in others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmine.llm.samples import labelled_texts, smallest_hashes

#: Digits written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
}
#: Phrases in which a listed word is harmless, besides those that are learned.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "class clown", "stupid mistake", "worthless check")
#: Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE = 4000
#: Lengths of learned entries, the least number of toxic documents with an entry (and of others with an exception
#: phrase), and the least weight of an entry.
LENGTHS, LEAST_DOCS, LEAST_WEIGHT = range(3, 13), 5, math.log(8)
#: From this score on, a document counts as toxic.
THRESHOLD = 0.3
COUNTS = "entry string, toxic int, docs long, times long"

_FOLD = str.maketrans(DIGITS | LOOKALIKES)
_WORD = re.compile(r"\w+")
_PAIR = re.compile(r"\b(?=(\w+ \w+))\w")
#: What may follow an exception phrase.
_PLURAL = re.compile(r"(?:e?s)?\b")


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass
class ToxicityModel:
    """Entries with weights, exception phrases, and the scale from weight per character to probability."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 0.0
    intercept: float = -20.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def density(self, text: str | None) -> float:
        """Weight of the matched words for each character of the text."""
        if not text or not self.weights:
            return 0.0
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                self._automaton.add_word(fold(phrase), (len(fold(phrase)), None))
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (len(entry), weight))
            self._automaton.make_automaton()
        text = fold(text)
        best: dict[int, float] = {}
        harmless: set[int] = set()
        for end, (length, weight) in self._automaton.iter(text):
            start = end + 1 - length
            if start and text[start - 1].isalnum():
                continue
            if weight is None:
                if _PLURAL.match(text, end + 1):
                    harmless.update(range(start, end + 1))
            else:
                best[start] = max(weight, best.get(start, 0.0))
        total = sum(w for at, w in best.items() if at not in harmless)
        return total / (len(text) + 20)

    def score(self, text: str | None) -> float:
        z = self.slope * math.log(self.density(text) + 1e-4) + self.intercept
        return 1 / (1 + math.exp(-max(-700.0, z)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most SAMPLE documents of each class are read, those with the smallest hashes of their ids, each once. Labels
    without an id or a class don't count. Without documents of both classes the model finds nothing toxic.
    ``exceptions`` are phrases that hold in any case; others are learned.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return ToxicityModel({}, exceptions)
    picked = [smallest_hashes(labels.where(F.col("toxic") == y), "doc_id", SAMPLE, 11, shares[y]) for y in (0, 1)]
    sample = labelled_texts(docs, picked[0].union(picked[1]).withColumnRenamed("toxic", "y")).select("text", F.col("y").alias("toxic")).cache()
    by_class = [F.sum(F.when(F.col("toxic") == y, F.col(c)).otherwise(0)).alias(f"{c}{y}") for c in ("docs", "times") for y in (0, 1)]
    counts = sample.mapInPandas(_count_prefixes, COUNTS).groupBy("entry").agg(*by_class)
    words = counts.where("entry = ''").first()
    if words is None or not words["times0"] or not words["times1"]:
        sample.unpersist()
        return ToxicityModel({}, exceptions)
    weight = F.log((F.col("times1") + 0.5) / F.lit(words["times1"])) - F.log((F.col("times0") + 0.5) / F.lit(words["times0"]))
    strong = counts.where(F.col("docs1") >= LEAST_DOCS).select("entry", "docs1", weight.alias("w")).where(F.col("w") >= LEAST_WEIGHT)
    model = ToxicityModel(_distinct_entries({r["entry"]: (r["w"], r["docs1"]) for r in strong.collect()}), exceptions)
    phrases = sample.mapInPandas(_pair_counter(model), COUNTS).groupBy("entry").agg(*by_class).where(F.col("docs0") >= LEAST_DOCS).where(weight <= 0)
    model = ToxicityModel(model.weights, (*exceptions, *sorted(r["entry"] for r in phrases.collect())))

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"x": [model.density(t) for t in b["text"]], "toxic": b["toxic"]})

    seen = sample.mapInPandas(densities, "x double, toxic int").toPandas()
    sample.unpersist()
    share = shares[1] / (shares[0] + shares[1])
    model.slope, model.intercept = _logistic(np.log(seen["x"].to_numpy() + 1e-4), seen["toxic"].to_numpy(), share)
    return model


def _pair_counter(model: ToxicityModel):
    """Counts neighbouring words of which one is in the lexicon, in the form of ``_count_prefixes``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, times, listed = Counter(), Counter(), tuple(model.weights)
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"]):
                own = Counter(_PAIR.findall(fold(text or "")))
                own = {(p, toxic): n for p, n in own.items() if any(w.startswith(listed) for w in p.split(" "))}
                docs.update(own.keys())
                times.update(own)
        yield _as_counts(docs, times)

    return count


def _as_counts(docs: Counter, times: Counter) -> pd.DataFrame:
    return pd.DataFrame([(e, y, n, times[e, y]) for (e, y), n in docs.items()], columns=["entry", "toxic", "docs", "times"])


def _count_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents have each word beginning, and how often; '' stands for any word."""
    docs, times = Counter(), Counter()
    for b in batches:
        for text, toxic in zip(b["text"], b["toxic"]):
            own = Counter()
            for word, n in Counter(_WORD.findall(fold(text or ""))).items():
                own[""] += n
                for k in LENGTHS:
                    if k <= len(word):
                        own[word[:k]] += n
            docs.update((e, toxic) for e in own)
            for e, n in own.items():
                times[e, toxic] += n
    yield _as_counts(docs, times)


def _distinct_entries(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """One entry for each stem: not cut short where nearly all its documents agree on the next letter, and
    not longer than another entry that is about as strong."""
    longer = Counter()
    for entry, (_, docs) in found.items():
        longer[entry[:-1]] = max(longer[entry[:-1]], docs)
    kept: dict[str, float] = {}
    for entry in sorted((e for e, (_, docs) in found.items() if longer[e] < 0.9 * docs), key=len):
        parent = max((kept[entry[:k]] for k in range(1, len(entry)) if entry[:k] in kept), default=-math.inf)
        if found[entry][0] > parent + math.log(2):
            kept[entry] = found[entry][0]
    return kept


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, as if ``share`` of the rows were of class 1."""
    w = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    design, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design.T * (w * p * (1 - p) + 1e-9)) @ design + 1e-3 * np.eye(2), design.T @ (w * (y - p)) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs(doc_id, text)``; null and empty texts have the lowest score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [model.score(t.as_py()) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([model.score(t.as_py()) < threshold for t in b.column("text")], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
