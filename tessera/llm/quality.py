"""Grade documents by ordinal regression on their words and a few text statistics.

All grades share one set of weights; ordered thresholds on the weighted sum separate them.
So a document gets an expected grade and, for each grade, the chance of reaching it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.labelled_texts import fit_on_sample, held_out, word_buckets
from tessera.session import read_table

BUCKETS = 1 << 16
#: Statistics of a text: its length, and how much of it is repeated words and new words.
_STATISTICS = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _features(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a text, their weights of unit length together, and statistics."""
    seen, counts = np.unique(words, return_counts=True)
    values = np.log1p(counts)
    size = max(1, len(words))
    statistics = [np.log1p(len(words)) / 10, len(seen) / size, counts.max(initial=0) / size, known[words].mean() if len(words) else 0]
    return seen, values / max(1e-9, np.sqrt((values**2).sum())), np.array(statistics)


@dataclass
class GradeModel:
    """Weights of words and statistics, the thresholds between grades, and the words that
    were common in the training documents."""

    words: np.ndarray
    statistics: np.ndarray
    thresholds: np.ndarray
    known: np.ndarray

    def tails(self, words: np.ndarray) -> np.ndarray:
        """The chance of reaching each grade from 1 on."""
        seen, values, statistics = _features(words, self.known)
        return _sigmoid(self.words[seen] @ values + self.statistics @ statistics - self.thresholds)


def train(texts: list[np.ndarray], grades: np.ndarray, top: int, epochs: int = 8, seed: int = 0) -> GradeModel:
    """Fit grades 0 to ``top`` by stochastic gradient steps on the cumulative-link
    likelihood.  The gaps between thresholds are exponentials, so their order holds.
    Without documents all thresholds are equally far apart around 0."""
    rng = np.random.default_rng(seed)
    known = np.zeros(BUCKETS)
    for words in texts:
        known[np.unique(words)] += 1
    known = (known >= max(3, len(texts) / 500)).astype(float)
    weights, slope = np.zeros(BUCKETS), np.zeros(_STATISTICS)
    first, gaps = -float(top) / 2, np.zeros(top - 1)
    features = [_features(words, known) for words in texts]
    for epoch in range(epochs):
        rate = 0.5 / (1 + epoch)
        for i in rng.permutation(len(texts)):
            (seen, values, statistics), grade = features[i], int(grades[i])
            cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
            reach = np.concatenate([[1.0], _sigmoid(weights[seen] @ values + slope @ statistics - cuts), [0.0]])
            # The likelihood reach[grade] - reach[grade + 1] has the gradient 1 - reach - reach' by the sum.
            pull = 1 - reach[grade] - reach[grade + 1]
            at_cut, chance = np.zeros(top), max(1e-6, reach[grade] - reach[grade + 1])
            if grade > 0:
                at_cut[grade - 1] -= reach[grade] * (1 - reach[grade]) / chance
            if grade < top:
                at_cut[grade] += reach[grade + 1] * (1 - reach[grade + 1]) / chance
            at_cut = np.clip(at_cut, -2, 2)
            weights[seen] += 4 * rate * pull * values
            slope += rate * pull * statistics
            first += 0.1 * rate * at_cut.sum()
            gaps += 0.1 * rate * np.exp(gaps) * np.cumsum(at_cut[:0:-1])[::-1]
            gaps = np.clip(gaps, -3, 3)
    cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
    return GradeModel(weights, slope, cuts, known)


def train_grades(docs: DataFrame, ratings: DataFrame, top: int, max_docs: int = 15_000) -> GradeModel:
    """Fit on at most ``max_docs`` rated documents, ``ratings(doc_id, grade)``, that are not
    held out.  Ratings that are null or not from 0 to ``top`` are ignored."""
    known = ratings.where(F.col("grade").between(0, top))

    def fit(texts: list[np.ndarray], values: list[tuple]) -> GradeModel:
        return train(texts, np.array([v[0] for v in values], int), top)

    return fit_on_sample(docs, known, [F.col("grade").cast("int")], BUCKETS, fit, max_docs)


def grade_chances(model: GradeModel, text: Column) -> Column:
    """For each whole text the chances of reaching grade 1, 2 and so on, which fall from one
    to the next; their sum is the expected grade.  A null text counts as empty."""

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        found = [
            model.tails(words[a:b]).tolist()
            for _, words, bounds in word_buckets(texts, BUCKETS)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        return pa.array(found, pa.list_(pa.float64()))

    return chances(text.cast("string"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, from 0 (poor) over 1 (well written but toxic) to 2
    (well written and civil), and its chances of grades 1 and 2."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    model = train_grades(docs, labels.select("doc_id", grade.alias("grade")), top=2)
    found = docs.select("doc_id", held_out().alias("held_out"), grade_chances(model, F.col("text")).alias("chances"))
    return found.select("doc_id", "held_out", F.expr("chances[0] + chances[1]").alias("expected_grade"), F.col("chances")[0].alias("p_grade_1"), F.col("chances")[1].alias("p_grade_2"))
