"""From raw documents to training data: five stages, each written before the next reads it.

``run`` removes toxic documents, near copies and documents with benchmark items, mixes the
sources and writes token ids in the mixed order.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.decontamination import benchmark_matches
from tessera.llm.similar_documents import similar_documents
from tessera.llm.source_mix import flattened_weights, mix_sources
from tessera.llm.token_files import write_token_files
from tessera.llm.toxicity import is_toxic, train_toxicity
from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose id is not among ``ids``; a null id never is.  The ids are
    written first, so that Spark knows their size when it chooses how to join."""
    ids = write_table(ids.select(F.col("doc_id").alias("gone")).distinct(), fresh_dir(docs.sparkSession, name))
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # so that no column name can clash
    return rows.join(ids, F.expr("doc_id = gone"), "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; it learns from the labels table."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(~is_toxic(model, F.col("text"), F.col("lang")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose 5-word shingles link at
    a similarity of 0.8.  Rows that repeat an id count as one document."""
    groups = similar_documents(docs.select("doc_id", "text"), words=5, percent=80)
    return _without(docs, groups.where("doc_id != component_id"), "near_copies")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, exact or with other values."""
    return _without(docs, benchmark_matches(docs, read_table(spark, tables_dir, "benchmark")), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch has the sources' wanted mixture.  The
    order is that of the written files, from one to the next."""
    places = mix_sources(docs, flattened_weights(docs)).groupBy(F.col("doc_id").alias("of")).agg(
        F.min(F.struct(F.coalesce("slot", F.lit((1 << 62))).alias("slot"), "place")).alias("at")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # so that no column name can clash
    placed = rows.join(places, F.expr("doc_id = of"), "left").select("at", "row")
    return placed.repartitionByRange("at").sortWithinPartitions("at").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, in the order in which the documents were written."""
    file = F.col("_metadata.file_name")
    order = [F.length(file), file, F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:  # not read from files: the order of ids
        order = None
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return write_token_files(docs, fresh_dir(spark, "corpus"), tokenizer, end_id=2, order=order, metadata=["lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_items),
    ("source mix", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token files' rows."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, tables_dir)
        docs = write_table(docs, fresh_dir(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
