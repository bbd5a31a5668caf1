"""Term fingerprints: equality, graded likeness and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.term_fingerprints import likeness, term_fingerprints, term_lexicon


def _near(found, a, b):
    one, two = (found.where(F.col("doc_id") == i).select(F.col("text_fingerprint").alias(n)) for i, n in ((a, "x"), (b, "y")))
    return one.join(two).select(likeness(F.col("x"), F.col("y"))).first()[0]


def _corpus(spark):
    rng = random.Random(4)  # invented words
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(4000)]
    texts = {i: " ".join(["the", "of", *rng.choices(words, k=rng.choice([30, 300]))]) for i in range(150)}
    words = texts[0].split()
    texts[200] = "  ".join(words).upper()  # the same terms
    texts[201] = " ".join(words[: len(words) * 3 // 4] + texts[1].split()[:10])  # most of them
    texts |= {210: "the", 211: "of", 212: "", 213: None, 214: " \n "}
    texts[220] = " ".join(texts[i] for i in range(100))  # a very long one
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'y' as term", "1 as kept"), texts


def test_lexicon_is_the_band_of_document_frequencies(spark):
    docs, texts = _corpus(spark)
    seen = Counter(w for t in texts.values() for w in set(re.findall(r"\w+", (t or "").lower())))
    wanted = {w for w, n in seen.items() if 2 <= n <= 0.1 * len(texts)}
    words = spark.createDataFrame([(w,) for w in seen], "w string").select("w", F.xxhash64("w").alias("term"))
    found = term_lexicon(docs).join(words, "term").collect()
    assert {r["w"] for r in found} == wanted
    assert all(r["subsets"] and max(r["subsets"]) < 64 for r in found)


def test_likeness_follows_shared_terms(spark):
    docs, texts = _corpus(spark)
    found = term_fingerprints(docs, term_lexicon(docs), keep=["kept"]).cache()
    assert found.count() == len(texts)
    assert _near(found, 0, 200) == 1.0
    assert _near(found, 0, 2) < 0.1 < _near(found, 0, 201) < 1.0
    assert _near(found, 210, 211) == 0.0  # told apart although both have only common words
    assert _near(found, 212, 213) == _near(found, 213, 214) == 1.0


def test_hot_repeats_and_empty_tables(spark):
    rows = [(i, "red green blue") for i in range(300)] + [(i, f"own{i} red") for i in range(300, 320)] + [(None, "red"), (5, "red green blue")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = term_fingerprints(docs, term_lexicon(docs)).collect()
    assert len(found) == 321
    assert len({r["text_fingerprint"] for r in found if r["doc_id"] is not None and r["doc_id"] < 300}) == 1
    assert term_fingerprints(docs.limit(0), term_lexicon(docs.limit(0))).count() == 0
