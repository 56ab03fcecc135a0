"""Quality scores from a regularised quadratic discriminant over text statistics.

Each class of labelled texts is a Gaussian over nine transformed statistics.  Its
mean and covariance come from sums that Spark adds up over all labelled texts; the
covariance is shrunk towards a multiple of the identity.  A text's score compares
its densities, Mahalanobis distances through the classes' Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_statistics import text_statistics
from riskloom.session import checkpointed

SHRINKAGE = 0.1


#: SQL for each.  Logarithms keep long texts and rare signs from dominating the covariances.
FEATURES = {
    "words": "ln(n_words + 1D)",
    "word_length": "ln((word_chars + 1D) / (n_words + 1))",
    "upper": "ln((n_upper + 1D) / (n_letters + 10))",
    "digits": "ln((n_digits + 0.5D) / (n_bytes + 100))",
    "marks": "ln((n_marks + 0.5D) / (n_words + 5))",
    "stops": "ln((n_stops + 1D) / (n_words + 5))",
    "distinct": "ln((n_distinct_words + 1D) / (n_words + 1))",
    "repeats": "ln((n_repeat_words + 0.5D) / (n_words + 2))",
    "lines": "ln((n_lines + 1D) / (n_words + 5))",
}


@dataclass
class Discriminant:
    """Means and inverse Cholesky factors of both classes, and the log odds before a text is seen."""

    means: np.ndarray
    factors: np.ndarray
    offset: float

    def score(self) -> Column:
        """The score of a row with the FEATURES: the share of label 1 in the sum of both densities."""
        distance = []
        for mean, factor in zip(self.means, self.factors):
            away = [F.col(f) - float(m) for f, m in zip(FEATURES, mean)]
            distance.append(reduce(add, [F.pow(reduce(add, [float(w) * x for w, x in zip(row[:i + 1], away)]), F.lit(2.0))
                                         for i, row in enumerate(factor)]))
        odds = F.lit(self.offset) + (distance[0] - distance[1]) / 2
        return 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), odds))))


@dataclass
class Share:
    """Stands in where labels of one class only, or none, were there to learn from."""

    of_label_1: float

    def score(self) -> Column:
        return F.lit(self.of_label_1)


def fit(labelled: DataFrame, label: str, shrinkage: float = SHRINKAGE) -> Discriminant | Share:
    """Fit on rows with the FEATURES and a 0/1 label.

    Without labels of both classes there is nothing to tell apart: the result is
    then the share of label 1, or 0.5 without labels.
    """
    names = list(FEATURES)
    squares = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    rows = {r[label]: r for r in labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in squares]).collect()}
    if set(rows) != {0, 1}:
        return Share(float(next(iter(rows), 0.5)))
    sizes = np.array([rows[c]["n"] for c in (0, 1)], float)
    sums = np.array([[rows[c][f] for f in names] for c in (0, 1)])
    products = np.array([[[rows[c][f"{a}_{b}" if (a, b) in squares else f"{b}_{a}"] for b in names] for a in names] for c in (0, 1)])
    means = sums / sizes[:, None]
    covariances = products / sizes[:, None, None] - means[:, :, None] * means[:, None, :]
    # Statistics differ in scale, so the identity is taken in units of their overall spread.
    centre = sums.sum(0) / sizes.sum()
    spread = np.sqrt(np.maximum(np.diag(products.sum(0)) / sizes.sum() - centre ** 2, 1e-6))
    factors, log_det = [], []
    for c in covariances / np.outer(spread, spread):
        shrunk = (1 - shrinkage) * c + (shrinkage * np.trace(c) / len(c) + 1e-4) * np.eye(len(c))
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower) / spread)
        log_det.append(np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), float(log_det[0] - log_det[1] + np.log(sizes[1] / sizes[0])))


def with_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id``, ``_doc`` (the row as it came) and the FEATURES of each text."""
    rows = docs.select(F.col(id_col).alias("_id"), F.struct(*docs.columns).alias("_doc"), F.col(text_col).alias("_text"))
    return text_statistics(rows, "_text").select("_id", "_doc", *[F.expr(f).alias(n) for n, f in FEATURES.items()])


def learn_quality(features: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id") -> Discriminant | Share:
    """Fit on the labelled rows of ``features`` (_id and the FEATURES).

    Ids that ``labels`` repeats count once, with their highest label; null labels
    do not count.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("_label"))
    return fit(features.join(known, "_id"), "_label")


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher: label 1 is likelier) of every document; a null text is empty."""
    features = checkpointed(with_features(docs, id_col, text_col).drop("_doc"))
    model = learn_quality(features, labels, label, id_col)
    return features.select(F.col("_id").alias(id_col), model.score().alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least_score: float = 0.3, label: str = "quality",
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least_score`` or more, as they came.

    Texts are read twice, to learn and to filter, so that none has to be moved.
    """
    rows = with_features(docs, id_col, text_col)
    model = learn_quality(rows.drop("_doc"), labels, label, id_col)
    return rows.where(model.score() >= least_score).select("_doc.*")
