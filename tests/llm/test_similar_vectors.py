"""Vector links against all pairs, on invented clusters."""

import numpy as np

from tessera.llm import similar_vectors as module


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "PER_CENTRE", 100)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(120):
        base = rng.normal(size=16)
        for _ in range(int(rng.choice([1, 2, 15]))):
            v = (base + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.2])) * rng.choice([1.0, 7.0])
            rows.append((len(rows), [float(np.float32(x)) for x in v], int(rng.integers(0, 3)) or None))
    rows += [(len(rows) + i, v, 1) for i, v in enumerate([None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string").repartition(4)
    found = {r.vec_id: r for r in module.similar_vectors(frame).collect()}
    good = [(i, np.array(v, float), l) for i, v, l in rows if l and v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: [] for i, _, _ in rows}
    for i, v, l in good:
        near[i] = [j for j, w, m in good if j != i and l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
    label = {i: i for i in near}
    for _ in range(20):
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in near}
    wrong = [i for i in near if (found[i].n_links, found[i].component_id, found[i].kept) != (len(near[i]), label[i], label[i] == i)]
    assert len(found) == len(rows) and len(wrong) <= 0.01 * len(rows)


def test_null_ids_and_an_empty_table(spark):
    frame = spark.createDataFrame([(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, module.similar_vectors(frame).collect()), key=str) == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert module.similar_vectors(frame.limit(0)).count() == 0


def test_a_repeated_id_links_by_each_vector(spark):
    vectors = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [-1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, module.similar_vectors(frame).collect())) == [(1, 0, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_near_copies_in_many_shards_return_few_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "PER_CENTRE", 300)
    joins = []
    monkeypatch.setattr(module, "connected_components", lambda links, real=module.connected_components: (joins.append(links.count()), real(links))[1])
    close = np.random.default_rng(3).normal(size=(600, 8)) * 0.001 + 1
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(close)], "vec_id long, embedding array<double>, label int")
    found = module.similar_vectors(frame).collect()
    assert {r.component_id for r in found} == {0}
    assert min(r.n_links for r in found) >= 0.99 * 599 and joins[0] < 4 * 600


def test_no_link_is_lost_between_shards_or_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "PER_CENTRE", 20)
    monkeypatch.setattr(module, "BLOCK", 150, raising=False)
    rng = np.random.default_rng(4)
    tight, wide = (rng.normal(size=64) + rng.normal(size=(600, 64)) * noise for noise in (0.1, 0.15))
    units = np.concatenate([tight, wide])
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in module.similar_vectors(frame).collect()}
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    true = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert true[:600].min() > 500 and 10 < np.median(true[600:]) < 550
    assert sum(found.values()) >= 0.995 * true.sum() and max(found[i] - n for i, n in enumerate(true.tolist())) <= 0
