"""The interleaving's promises, on small invented sources."""

from collections import Counter

from tessera.llm.source_mix import block_slots, flattened_weights, mix_sources


def worst_lag(weights, blocks):
    """How far a stream ever is from its exact target, in blocks, until the first has run out."""
    slots, total = block_slots(weights, blocks), sum(weights)
    assert sorted(s for own in slots for s in own) == list(range(sum(blocks))) and [len(own) for own in slots] == blocks
    end = min(own[-1] for own in slots)
    # Just before a block a stream is furthest behind, just after it furthest ahead.
    return max(max(s * w / total - i, i + 1 - (s + 1) * w / total) for w, own in zip(weights, slots) for i, s in enumerate(own) if s <= end)


def test_no_stream_is_a_block_ahead_or_behind_in_any_slot():
    uneven = [0.3, *[0.7 / 19] * 19]
    assert worst_lag(uneven, [int(100_000 * w) for w in uneven]) < 1
    assert worst_lag([5.0, 2.0, 1.0, 0.001, 0.7], [50_000, 20_000, 10_000, 10, 7_000]) < 1
    many = [1 + i % 7 + i / 300 for i in range(300)]
    assert worst_lag(many, [int(60 * w) for w in many]) < 1


def test_streams_stay_in_proportion_when_others_have_run_out():
    short, long, longer = block_slots([1.0, 1.0, 3.0], [10, 1000, 3000])
    assert short[-1] < 55 and all(abs(longer[3 * i] - long[i]) <= 5 for i in range(1000))


def test_every_source_has_a_weight_of_its_own(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 200), f"s{i % 200}") for i in range(400)], "doc_id long, text string, source string")
    weights = {r.source: r.weight for r in flattened_weights(docs).collect()}
    assert weights == {f"s{i}": (2 * i + 2) ** 0.5 for i in range(200)}


def test_every_document_gets_one_place_and_prefixes_follow_the_weights(spark):
    rows = [(i, "x" * 99, "ab"[i % 10 == 0]) for i in range(3000)] + [(None, None, None), (7, "x" * 99, "b"), (7, "x" * 99, "b"), (5000, "", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as slot", "2 as stream")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    found = mix_sources(docs, weights, block=1000).collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter((i, s) for i, _, s in rows)
    assert {r.source for r in found if r.slot is None} == {None, "other"}
    placed = sorted((r for r in found if r.slot is not None), key=lambda r: (r.slot, r.place))
    first = Counter(r.source for r in placed[:400])
    assert abs(first["a"] - first["b"]) <= 20
    assert mix_sources(docs.limit(0), weights).count() == 0
    assert mix_sources(docs.limit(0), flattened_weights(docs.limit(0))).count() == 0
    assert all(r.slot is not None for r in mix_sources(docs, flattened_weights(docs)).collect())
