"""Benchmark items hidden in small invented documents."""

from tessera.llm.decontamination import benchmark_matches

ITEMS = [
    (1, "On Monday the baker Tom sold 12 loaves for 3 euros each and then Tom gave 12 loaves away."),
    (2, "which of the following rivers flows through the old town before it finally meets the northern sea"),
    (3, "too short to match"),
    (4, None),
    (None, "this item has no id but it does have a great many ordinary words in it"),
]


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, item_id int, window string")
    items = spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, doc_id string")
    return {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, items, **options).collect()}


def test_exact_and_reworded_items_are_found_and_others_left_alone(spark):
    filler = "some other words that have nothing to do with any question at all. " * 30
    texts = [
        (1, filler + ITEMS[0][1] + filler),
        (2, "On Monday the baker Ann sold 7 loaves for 2 euros each and then Ann gave 7 loaves away."),
        (3, "On Monday the baker Ann sold 7 loaves for 2 euros each and then Bob gave 9 loaves away."),
        (4, ITEMS[1][1].upper() + "!"),
        (5, filler + ITEMS[1][1].replace("old", "new") + " " + filler * 50),
        (6, "which of the following rivers flows through France"),
        (7, filler),
        (8, None),
        (9, ""),
        (10, "too short to match"),
        (None, ITEMS[1][1]),
        (4, ITEMS[1][1]),
        (11, ITEMS[4][1]),
    ]
    rows = found(spark, texts)
    assert set(rows) == {(1, 1), (2, 1), (4, 2), (5, 2)}
    assert not rows[1, 1].reworded and rows[2, 1].reworded
    assert rows[1, 1].covered == rows[4, 2].covered == 1.0
    assert rows[1, 1].n_slots == rows[2, 1].n_slots == 5  # Monday, Tom, 12, 3 and euros


def test_one_clear_occurrence_is_enough(spark):
    item = ITEMS[0][1]
    other = item.replace("12", "7", 1)
    twice = "the box on the left side holds 3 red balls and the box on the left side holds 5 red balls"
    texts = [
        (1, item + " Later we read this. " + other),
        (2, item + " Nobody knows why the baker Ann sold 40 loaves for 9 euros each and then left."),
        (3, item.replace("12", "4").replace("3 euros", "4 euros")),
        (4, "On Monday the baker Ann sold 7 loaves for 2 euros each and then Bob gave 9 loaves away."),
        (5, twice),
        (6, twice.replace("3", "4").replace("5", "4")),
        (7, item.replace("12", "8").replace("each and", "each, as we know, and") + " word" * 50 + " " + item.replace("12", "9")),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, twice)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r.reworded for r in benchmark_matches(docs, items).collect()}
    assert rows == {(1, 1): False, (2, 1): False, (3, 1): True, (5, 2): False, (6, 2): True, (7, 1): True}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, items).count() == 0
    assert found(spark, []) == {}
