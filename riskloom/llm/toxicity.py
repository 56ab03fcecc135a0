"""Toxicity scores that do not hinge on which group a text mentions.

A logistic model counts words by their first letters.  Labelled texts that name a
group are also read with the group swapped for others of its kind, and training
penalises each change this makes to the score.  So an insult keeps its weight,
while a group that insults often name gets none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.memory import Recent

#: Kinds of terms that a text could as well have used for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("christian", "jewish", "muslim", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"), ("disabled", "deaf", "blind"), ("old", "young"),
)
#: Labelled texts that a model is fitted on at most, chosen by a hash of their ids.
MOST_LABELLED = 10_000
#: Stems looked at, those used, and the labelled texts a stem must appear in.
HASHED, STEMS, LEAST_TEXTS = 1 << 20, 500, 5
STEM_CHARS, WORDS_KEPT, PENALTY, SWAP_PENALTY = 5, 300_000, 1e-5, 10.0

_TERMS = {term: kind for kind in IDENTITY_TERMS for term in kind}


def stem_number(word: str) -> int:
    """A hash of a lower-case word's first letters; of all of it for identity terms."""
    word = word.strip(".,;:!?|\"'()")
    return zlib.crc32((word if word in _TERMS else word[:STEM_CHARS]).encode()) % HASHED


class StemCounter:
    """Counts the stems of texts; each distinct word is looked at once."""

    def __init__(self):
        self.numbers = Recent(WORDS_KEPT)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.lower().split()
        self.numbers.make_room()
        for word in self.numbers.unknown(set(words)):
            self.numbers[word] = stem_number(word)
        return np.unique(np.fromiter(map(self.numbers.__getitem__, words), "i4", len(words)), return_counts=True)


class ToxicityModel:
    """Weights of the chosen stems, by number, for the logarithm of their counts."""

    def __init__(self, stems: np.ndarray, weights: np.ndarray, bias: float):
        self.weights = np.zeros(HASHED, "f4")
        self.weights[stems] = weights
        self.bias = bias

    def score(self, stems: np.ndarray, counts: np.ndarray) -> float:
        z = self.bias + float(self.weights[stems] @ np.log1p(counts))
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def chosen_stems(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """The stems that tell the labels apart best, and all identity terms."""
    present = np.concatenate([stems for stems, _ in texts] or [np.empty(0, int)]).astype(int)
    toxic = np.concatenate([stems for (stems, _), y in zip(texts, labels) if y] or [np.empty(0, int)]).astype(int)
    n, k = np.bincount(present, minlength=HASHED), np.bincount(toxic, minlength=HASHED)
    odds = np.log((k + 0.5) / (labels.sum() + 1)) - np.log((n - k + 0.5) / (len(labels) - labels.sum() + 1))
    merit = np.where(n >= LEAST_TEXTS, np.abs(odds) * np.sqrt(n), 0)
    best = np.argsort(-merit, kind="stable")[:STEMS]
    return np.union1d(best[merit[best] > 0], [stem_number(t) for t in _TERMS]).astype(int)


def swaps(row: np.ndarray, place: dict[int, int]) -> Iterable[np.ndarray]:
    """How the log counts of a text change for each identity term swapped for each other of its kind."""
    for term, kind in _TERMS.items():
        own = place[stem_number(term)]
        if row[own]:
            for other in kind:
                if other != term:
                    there = place[stem_number(other)]
                    change = np.zeros_like(row)
                    change[own] = -row[own]
                    change[there] = np.log1p(np.expm1(row[own]) + np.expm1(row[there])) - row[there]
                    yield change


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY,
        steps: int = 15) -> ToxicityModel:
    """Newton's method on the penalised logistic loss.

    With labels of one class only, or none, all texts score alike: 1, 0 or 0.5.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        odds = 0.0 if len(labels) == 0 else 50.0 if labels[0] else -50.0
        return ToxicityModel(np.empty(0, int), np.empty(0), odds)
    stems = chosen_stems(texts, labels)
    place = {int(s): i for i, s in enumerate(stems)}
    x = np.zeros((len(texts), len(stems) + 1))
    x[:, -1] = 1
    for row, (found, counts) in zip(x, texts):
        used = np.isin(found, stems)
        row[np.searchsorted(stems, found[used])] = np.log1p(counts[used])
    alike = np.zeros((x.shape[1], x.shape[1]))
    changes = 0
    for row in x:
        for change in swaps(np.append(row[:-1], 0), place):
            alike += np.outer(change, change)
            changes += 1
    ridge = PENALTY * np.eye(x.shape[1]) + swap_penalty * alike / max(1, changes)
    # Toxic texts are few: both classes weigh the same.
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (weight * (p - labels)) / len(x) + ridge @ w
        bend = (x.T * (weight * p * (1 - p))) @ x / len(x) + ridge + 1e-9 * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
    return ToxicityModel(stems, w[:-1], float(w[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: label 1 is likelier) of every document.

    The model is fitted on at most ``most_labelled`` labelled texts.  Ids that
    ``labels`` repeats count once, with their highest label; null labels do not
    count.  A null text is empty and scores as a text without known words.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("y"))
             .orderBy(F.xxhash64("_id"), "_id").limit(most_labelled))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = StemCounter()
        for pdf in batches:
            found = [counter.count(text) for text in pdf["text"]]
            yield pd.DataFrame({"y": pdf["y"], "stems": [s.astype("<i4").tobytes() for s, _ in found],
                                "counts": [c.astype("<i4").tobytes() for _, c in found]})

    sample = texts.join(F.broadcast(known), "_id").select("y", "text").mapInPandas(
        count, "y int, stems binary, counts binary").collect()
    model = fit([(np.frombuffer(r["stems"], "<i4"), np.frombuffer(r["counts"], "<i4")) for r in sample],
                np.array([r["y"] for r in sample], float))
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = StemCounter()
        for pdf in batches:
            yield pd.DataFrame({"_id": pdf["_id"], "score": [model.score(*counter.count(text)) for text in pdf["text"]]})

    return texts.mapInPandas(score, f"_id {kind}, score double").withColumnRenamed("_id", id_col)
