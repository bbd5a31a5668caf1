"""All stages in a row over a small table, and each over odd rows."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")


def test_stages_keep_the_columns_and_the_mixed_order(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, sf_small).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if i < 4:
            assert docs.columns == columns, name
            assert docs.exceptAll(before).count() == 0 and docs.count() > before.count() / 2, name
    mixed = spark.read.parquet(str(tmp_path / "3"))
    assert docs.count() == mixed.count()
    order = [r.doc_id for r in mixed.orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    assert [r.doc_id for r in docs.orderBy("shard", "offset").collect()] == order


def test_stages_take_nulls_repeated_rows_and_clashing_columns(spark, sf_small):
    rows = [(None, None, None, None, None, 1), (1, "a b c", "en", "s", 5, 2), (1, "a b c", "en", "s", 5, 2), (2, "", None, None, 0, 3)]
    rows = [(*row, "x", 1, None, "y") for row in rows]
    kind = "doc_id long, text string, lang string, source string, n_chars long, slot int, gone string, of int, at date, row string"
    for name, stage in corpus_pipeline.STAGES:
        for some in (rows, []):
            found = stage(spark, spark.createDataFrame(some, kind), sf_small)
            assert found.count() == len(some), name
