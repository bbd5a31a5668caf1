"""Models are fitted on a bounded sample, away from the driver."""

import os

from tessera.llm.labelled_texts import fit_on_sample


def test_the_sample_stays_off_the_driver(spark):
    docs = spark.createDataFrame([(i, "some words " * i, "xx") for i in range(40)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")

    def fit(texts, values):
        return os.getpid(), [len(x) for x in texts], values

    process, lengths, values = fit_on_sample(docs, labels, ["toxic", "lang"], 100, fit, max_docs=1000, max_words=60)
    kept = [r.doc_id for r in labels.where("crc32(cast(doc_id as string)) % 5 != 0 and doc_id <= 30").orderBy("doc_id").collect()]
    assert lengths == [2 * i for i in kept] and values == [(i % 2, "xx") for i in kept]
    assert process != os.getpid()
    assert fit_on_sample(docs, labels.limit(0), ["toxic"], 100, fit, max_docs=1000)[1:] == ([], [])
