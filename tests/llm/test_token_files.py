"""Token files against the tokenizer run on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from tessera.llm.token_files import token_digests, write_token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizers")


def test_files_hold_exactly_the_tokenizers_ids(spark, tmp_path):
    rng = random.Random(4)
    odd = ["It's", "don't.", "ΣΑΣ.", "é.", "».", "...", "a...b", "x y", "\x1c", "12.5", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "語。", "ok!?", "'s", "–,", "ABC,", " ", "😀."]
    texts = [" \n\t"[rng.randrange(3)].join(rng.choice(odd) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [None, "", "word " * 100_000, "z" * 3000]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    files = write_token_files(docs, str(tmp_path / "ids"), PATH, end_id=2, metadata=["tokens"])
    tokenizer, start = Tokenizer.from_file(PATH), 0
    written, digests = {r.doc_id: r for r in files.collect()}, {r.doc_id: r for r in token_digests(files).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert written[i].tokens == ids and written[i].metadata.tokens == "s", text
        assert tuple(digests[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_null_and_repeated_ids_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b"), (1, "b"), (None, "a"), (1, "a")], "doc_id long, text string")
    found = token_digests(write_token_files(docs, str(tmp_path / "few"), PATH, end_id=2)).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in found) == [(0, None, 2), (2, 1, 2), (4, 1, 2), (6, 1, 2)]
    assert token_digests(write_token_files(docs.limit(0), str(tmp_path / "none"), PATH, end_id=2)).count() == 0


def test_a_worker_gets_few_documents_at_a_time(spark, tmp_path, monkeypatch):
    size, write, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", DataFrameWriter.parquet, []

    def noted(self, path, *args, **kwargs):
        seen.append(int(spark.conf.get(size)))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    usual = spark.conf.get(size)
    docs = spark.range(0, 2500, 1, 1).selectExpr("id as doc_id", "'some words' as text")
    files = write_token_files(docs, str(tmp_path / "many"), PATH, end_id=2)
    assert files.selectExpr("count(*)", "max(offset)").first() == (2500, 2499 * 3)
    assert seen == [1000] and spark.conf.get(size) == usual
