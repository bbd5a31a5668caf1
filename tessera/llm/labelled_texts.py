"""Bounded samples of labelled documents for fitting classifiers, as hashed words."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.words import PUNCTUATION, hash_words

Model = TypeVar("Model")


def held_out(id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 5 == 0, F.lit(True))


def word_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As :func:`hash_words`, with a bucket number below ``buckets`` for each word; words
    are runs of letters and digits."""
    for first, hashes, bounds in hash_words(texts, PUNCTUATION):
        yield first, (hashes % np.uint64(buckets)).astype(np.int32), bounds


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[Column],
    buckets: int,
    fit: Callable[[list[np.ndarray], list[tuple]], Model],
    max_docs: int,
    max_words: int = 50_000,
) -> Model:
    """What ``fit`` makes of the word buckets and the values of ``columns`` of up to
    ``max_docs`` labelled documents.

    The sample is drawn by a hash of the id from all labelled documents that are not held
    out.  Documents of more than ``max_words`` words are left out of it.  Both bounds keep
    it small whatever the size of the tables.  ``fit`` runs in a task, so the driver
    receives the model only, never the documents.
    """
    chosen = labels.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("string").alias("body"), F.col("lang").cast("string").alias("lang"))
    rows = texts.join(F.broadcast(chosen), F.expr("doc = doc_id")).select("doc", "body", F.struct(*columns).alias("values"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ids[a:b] for _, ids, bounds in word_buckets(batch.column(1), buckets) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            short = pa.array([len(x) <= max_words for x in found], pa.bool_())
            words = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), words, batch.column(2)], ["doc", "words", "values"]).filter(short)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = []
        for batch in batches:
            values = zip(*(x.to_pylist() for x in batch.column(2).flatten()), strict=True)
            sample += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), values, strict=True)
        sample.sort(key=lambda r: r[:2])
        model = fit([np.frombuffer(words, np.int32) for _, words, _ in sample], [values for *_, values in sample])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    sample = rows.mapInArrow(encode, f"doc {kinds['doc']}, words binary, values {kinds['values']}")
    found = sample.repartition(1).mapInArrow(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit([], [])  # without rows there may be no task
