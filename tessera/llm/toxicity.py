"""A convolutional text classifier for toxic documents.

Hashed words have short embeddings; filters over one, two and three neighbouring words are
pooled by their maximum over the whole text, so one insult in a long document counts as
much as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.labelled_texts import fit_on_sample, held_out, word_buckets
from tessera.session import read_table

BUCKETS = 1 << 16
_WIDTHS = (1, 2, 3)
_FILTERS = 4
_DIMS = 6
#: Toxic documents from which a language's own threshold counts, and at which it counts half.
_FEW = 10
_HALF = 30


def _padded(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with two blanks after each text, and where each text starts."""
    lengths = np.diff(bounds)
    out = np.full(len(words) + 2 * len(lengths), BUCKETS, np.int32)
    out[np.arange(len(words)) + 2 * np.repeat(np.arange(len(lengths)), lengths)] = words
    return np.append(out, [BUCKETS, BUCKETS]), bounds[:-1] + 2 * np.arange(len(lengths))


@dataclass
class ToxicityModel:
    """Weights, and the score from which a document is rejected: for each language known
    well enough, and for all others."""

    tables: list[np.ndarray]  # for each width, what a word adds to each filter at each place
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    common: float = 0.5

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        padded, starts = _padded(words, bounds)
        if not len(starts):
            return np.zeros(0)
        n, pooled = len(padded) - 2, []
        for table in self.tables:
            total = table[0][padded[:n]]
            for place in range(1, len(table)):
                total += table[place][padded[place : n + place]]
            pooled.append(np.maximum.reduceat(total, starts, axis=0))  # blanks add 0, so this is 0 at least
        return 1 / (1 + np.exp(-(np.concatenate(pooled, axis=1) @ self.weights + self.bias)))


def _first_guess(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much more often than usual a word's documents are toxic, shrunk for rare words."""
    seen, bad = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for words, label in zip(texts, toxic, strict=True):
        words = np.unique(words)
        seen[words] += 1
        bad[words] += label
    return (bad - toxic.mean() * seen) / (seen + 10)


def _threshold(scores: np.ndarray, toxic: np.ndarray) -> float | None:
    """The lowest score of 0.5 or more from which at least four in five documents are toxic."""
    top = np.flatnonzero(scores >= 0.5)
    top = top[np.argsort(-scores[top])]
    good = np.flatnonzero(np.cumsum(toxic[top]) >= 0.8 * np.arange(1, len(top) + 1))
    if len(good) == len(top):
        return 0.5
    return float(scores[top][good[-1]]) if len(good) >= _FEW else None


def set_thresholds(model: ToxicityModel, scores: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> None:
    """Fit a threshold on all languages, and one for each language with enough toxic
    documents, drawn towards the common one the fewer it has.  Where no score is precise
    enough, the common threshold holds, or 0.5 if there is none, so that some documents can
    always be rejected."""
    model.common = _threshold(scores, toxic) or 0.5
    for language in set(languages.tolist()):
        own = languages == language
        count, limit = toxic[own].sum(), _threshold(scores[own], toxic[own])
        if count >= _FEW and limit is not None:
            model.thresholds[language] = float((count * limit + _HALF * model.common) / (count + _HALF))


def train(texts: list[np.ndarray], toxic: np.ndarray, languages: list[str | None], epochs: int = 6, seed: int = 0) -> ToxicityModel:
    """Fit the classifier.

    A first part of the documents gives the embeddings' starting values, a second part
    trains all weights, and a third sets the thresholds.  Without documents of both classes every score is the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        nothing = [np.zeros((w, BUCKETS + 1, _FILTERS), np.float32) for w in _WIDTHS]
        return ToxicityModel(nothing, np.zeros(_FILTERS * len(_WIDTHS)), 20.0 * (2 * share - 1))
    order = rng.permutation(len(texts))
    first, second, third = np.split(order, [len(order) * 2 // 5, len(order) * 4 // 5])
    embed = rng.normal(0, 0.05, (BUCKETS + 1, _DIMS))
    embed[:, 0] = 4 * _first_guess([texts[i] for i in first], toxic[first])
    embed[BUCKETS] = 0
    filters = [rng.normal(0, 0.1, (w, _DIMS, _FILTERS)) for w in _WIDTHS]
    for f in filters:
        f[0, 0] = 1
    weights, bias = np.full(_FILTERS * len(_WIDTHS), 0.3), np.array([np.log(share / (1 - share)) - 1])
    dense = [*filters, weights, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(second), max(1, len(second) // 64)):
            bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
            words, starts = _padded(np.concatenate([texts[i] for i in batch]), bounds)
            n, lengths = len(words) - 2, np.diff(np.append(starts, len(words) - 2))
            values, pooled, best = embed[words], [], []
            for f in filters:
                total = sum(values[place : n + place] @ f[place] for place in range(len(f)))
                top = np.maximum.reduceat(total, starts, axis=0)
                hits = total == np.repeat(top, lengths, axis=0)
                where = np.stack([np.flatnonzero(hits[:, j])[np.searchsorted(np.flatnonzero(hits[:, j]), starts)] for j in range(_FILTERS)], axis=1)
                pooled.append(top)
                best.append(where)
            pool = np.concatenate(pooled, axis=1)
            error = (1 / (1 + np.exp(-(pool @ weights + bias))) - toxic[batch]) / len(batch)
            grads, embed_grad = [], []
            for k, (f, top, where) in enumerate(zip(filters, pooled, best, strict=True)):
                back = error[:, None] * weights[k * _FILTERS : (k + 1) * _FILTERS] * (top > 0)
                grads.append(np.stack([np.einsum("dj,djc->cj", back, values[where + place]) for place in range(len(f))]))
                embed_grad += [(words[where + place].ravel(), (back[:, :, None] * f[place].T).reshape(-1, _DIMS)) for place in range(len(f))]
            grads += [pool.T @ error + 1e-4 * weights, np.array([error.sum()])]
            step += 1
            for p, g, (m, v) in zip(dense, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            for at, g in embed_grad:
                np.add.at(embed, at, -2.0 * g)
            embed[BUCKETS] = 0
    tables = [np.stack([embed @ f[place] for place in range(len(f))]).astype(np.float32) for f in filters]
    model = ToxicityModel(tables, weights, float(bias[0]))
    if len(third):
        scores = np.concatenate([model.scores(texts[i], np.array([0, len(texts[i])])) for i in third])
        set_thresholds(model, scores, toxic[third], np.array([str(languages[i]) for i in third]))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 15_000) -> ToxicityModel:
    """Fit the classifier on at most ``max_docs`` labelled documents that are not held out.
    The language only serves to set the thresholds."""
    known = labels.where(F.col("toxic").isNotNull())

    def fit(texts: list[np.ndarray], values: list[tuple]) -> ToxicityModel:
        return train(texts, np.array([v[0] for v in values]), [v[1] for v in values])

    return fit_on_sample(docs, known, [F.col("toxic").cast("double"), F.col("lang")], BUCKETS, fit, max_docs)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(words, bounds) for _, words, bounds in word_buckets(texts, BUCKETS)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return score(text.cast("string"))


def is_toxic(model: ToxicityModel, text: Column, language: Column) -> Column:
    """Whether the score reaches the language's threshold; a language without one, null
    included, has the common one."""
    limits = F.create_map(*[F.lit(x) for pair in [("", model.common), *model.thresholds.items()] for x in pair])
    limit = F.coalesce(F.try_element_at(limits, F.coalesce(language.cast("string"), F.lit("None"))), F.lit(model.common))
    return toxicity_score(model, text) >= limit


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
