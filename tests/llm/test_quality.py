"""Ordinal grades on small invented texts."""

import numpy as np

from tessera.llm.quality import grade_chances, train_grades


def test_grades_are_learnt_in_order(spark):
    rng = np.random.default_rng(6)
    words = {g: [f"g{g}w{i}" for i in range(60)] for g in range(4)} | {"any": [f"a{i}" for i in range(300)]}
    rows = []
    for i in range(2000):
        grade = int(rng.integers(0, 4))
        rows.append((i, " ".join([*rng.choice(words["any"], rng.integers(10, 80)), *rng.choice(words[grade], 8)]), "xx", grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, grade int")
    model = train_grades(docs, docs.select("doc_id", "grade"), top=3)
    assert (np.diff(model.thresholds) > 0).all()
    held = docs.where("crc32(cast(doc_id as string)) % 5 = 0").select("grade", grade_chances(model, docs.text).alias("c")).collect()
    assert all(r.c[0] > r.c[1] > r.c[2] for r in held)
    assert np.corrcoef([r.grade for r in held], [sum(r.c) for r in held])[0, 1] > 0.9


def test_odd_rows_and_no_ratings(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (None, "", "x", "x"), (1, "word " * 50_000, "x", "x")], "doc_id long, text string, lang string, grade string")
    model = train_grades(docs, docs.select("doc_id", "grade").limit(0).selectExpr("doc_id", "cast(grade as int) grade"), top=2)
    found = docs.select(grade_chances(model, docs.text).alias("c")).collect()
    assert len(found) == 3 and all(0 <= x <= 1 for r in found for x in r.c)
    assert docs.limit(0).select(grade_chances(model, docs.text)).count() == 0
