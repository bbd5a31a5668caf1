"""Dropping repeated lines, against plain Python on small invented texts."""

import random
from collections import defaultdict

from tessera.llm.repeated_lines import kept_lines, repeated_line_bitmaps

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows, min_docs, min_chars):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k for k, v in holders.items() if len(v) >= min_docs and len(k) >= min_chars}
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if key(x) not in gone]
        found.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return found


def test_repeated_lines_match_plain_python(spark):
    rng = random.Random(3)
    lines = ["", " ", "Menu", "menu\r", "\x0bMENU ", "É", "é", "é ", "ab", "\xa0ab", "every text"] + [f"line {i}" for i in range(60)]
    texts = ["\n".join(["Every text", *(rng.choice(lines) for _ in range(rng.randrange(12)))]) for _ in range(400)]
    texts += [None, "", "\n", "\n\n", "\n".join(f"own {i}" for i in range(50_000)) + "\nmenu"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", b"y") for i, t in rows], "doc_id long, text string, line string, keep binary").repartition(6)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        for min_docs, min_chars in ((10, 1), (2, 3), (30, 2)):
            found = kept_lines(docs, repeated_line_bitmaps(docs, min_docs, min_chars))
            assert sorted(map(tuple, found.collect())) == expected(rows, min_docs, min_chars)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_null_and_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (2, "a"), (None, "a")], "doc_id long, text string")
    found = kept_lines(docs, repeated_line_bitmaps(docs, 2))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1, "b"), (1, 2, 1, "b"), (2, 1, 1, ""), (None, 1, 0, "a")]
    assert kept_lines(docs.limit(0), repeated_line_bitmaps(docs.limit(0), 2)).count() == 0
