"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from tessera.llm.similar_documents import similar_documents


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = max(1, len(found) - words + 1) if found else 0
        sets.append({tuple(found[i : i + words]) for i in range(size)})
    component = {i: i for i, _ in rows if i is not None}
    changed = True
    links = [
        (a[0], b[0])
        for a, x in zip(rows, sets)
        for b, y in zip(rows, sets)
        if None not in (a[0], b[0]) and x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return sorted(((i, len(s), component.get(i)) for (i, _), s in zip(rows, sets)), key=str)


def made_up_rows(seed):
    """Invented texts: families of edited copies, exact copies, one passage that many
    texts share, and short, empty and very long ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE\x0btwo", "é x", "é x"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 20, 60, 300]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[: len(copy) - rng.randrange(3)]))
            if rng.random() < 0.3:
                texts.append(texts[-1].upper())
    texts += [" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 60]))]) for _ in range(40)]
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(150_000)))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent, seed", [(4, 85, 1), (5, 80, 2)])
def test_components_match_a_comparison_of_all_pairs(spark, words, percent, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, size string, token long").repartition(7)
    found = similar_documents(docs, words=words, percent=percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, words, percent)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (3, "other words than those here"), (9, "Other words than those here")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(None, 2, None), (None, 2, None), (3, 2, 3), (3, 2, 3), (3, 1, 3), (9, 1, 3)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
