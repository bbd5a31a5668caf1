"""The toxicity classifier on small invented texts; the insults are stand-ins."""

import numpy as np

from tessera.llm.toxicity import ToxicityModel, is_toxic, set_thresholds, toxicity_score, train_toxicity


def test_it_learns_insults_and_scores_odd_rows(spark):
    rng = np.random.default_rng(5)
    plain, rude = [f"word{i}" for i in range(300)], ["grumblehead", "sillygoose", "noodlebrain"]
    rows, labels = [], []
    for i in range(1500):
        toxic = int(rng.random() < 0.3)
        words = list(rng.choice(plain, rng.integers(5, 200)))
        for _ in range(2 * toxic):
            words.insert(rng.integers(len(words)), str(rng.choice(rude)))
        rows.append((i, " ".join(words), "xx", "s"))
        labels.append((i, toxic, "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    model = train_toxicity(docs, known)
    odd = [(1, "word1 word2 You GRUMBLEHEAD! " + "word3 " * 30_000, None), (2, None, None), (3, "", "yy"), (None, "word5 word6", "xx"), (3, "", "yy")]
    found = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    scored = found.select("doc_id", toxicity_score(model, found.text).alias("s"), is_toxic(model, found.text, found.lang).alias("t")).collect()
    assert [r.t for r in scored] == [True, False, False, False, False] and all(0 <= r.s <= 1 for r in scored)
    both = docs.where("crc32(cast(doc_id as string)) % 5 = 0").select("doc_id", toxicity_score(model, docs.text).alias("s")).join(known, "doc_id").collect()
    assert np.mean([(r.s >= 0.5) == bool(r.toxic) for r in both]) > 0.95


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "xx")], "doc_id long, text string, lang string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.t for r in docs.select(is_toxic(model, docs.text, docs.lang).alias("t")).collect()] == [False]
    assert docs.limit(0).select(toxicity_score(model, docs.text)).count() == 0


def test_a_language_with_few_toxic_documents_can_still_be_rejected():
    scores = np.concatenate([np.linspace(0.6, 0.99, 200), np.linspace(0, 0.4, 200), [0.95, 0.9, 0.8, 0.1], np.linspace(0.5, 0.9, 100)])
    toxic = np.concatenate([np.ones(200), np.zeros(200), [0, 1, 1, 0], np.tile([1, 0], 50)])
    languages = np.array(["en"] * 400 + ["es"] * 4 + ["fr"] * 100)
    model = ToxicityModel([], np.zeros(0), 0.0)
    set_thresholds(model, scores, toxic, languages)
    limits = [model.thresholds.get(x, model.common) for x in ("en", "es", "fr", "new")]
    assert max(limits) < 0.9 and limits[1] == limits[3] == model.common
