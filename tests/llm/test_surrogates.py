"""Surrogates for personal data; all people, numbers and keys here are made up for the test."""

import pytest

from tessera.llm.surrogates import _luhn, find_entities, replace_personal_data


def test_surrogates_keep_kind_form_and_identity(spark):
    secret = "0123456789abcdef0123456789abcdef01234567"
    texts = [
        (1, f"Mrs Anna Berg (anna.berg@mail.example) paid with 4111 1111 1111 1111, token = \"{secret}\"."),
        (2, "Call Mr Berg at +1 (017) 555-7713 or 10.20.30.40; Anna Berg is out. 4111 1111 1111 1111"),
        (3, "Nothing here, version 1.2.3 of 2024."),
        (4, None),
        (None, "Иван Петров"),
        (2, "Call +1 (017) 555-7714"),
        (5, "x " * 100_000 + "anna.berg@mail.example"),
    ] + [(100 + i, f"Miss Clara Name{chr(65 + i % 26)}{chr(97 + i // 26)}") for i in range(400)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, row string")
    found = replace_personal_data(docs, b"key").collect()
    assert len(found) == len(texts)
    one = next(r for r in found if r.doc_id == 1)
    two = next(r for r in found if r.doc_id == 2 and r.n_replaced > 1)
    kinds = lambda text: [k for _, _, k, _ in find_entities(text)]
    values = {k: v for _, _, k, v in find_entities(one.text)}
    assert one.n_replaced == 5 and "Berg" not in one.text and secret not in one.text and "4111" not in one.text
    assert _luhn(values["card"]) % 10 == 0 and len(values["secret"]) == 40
    again = {k: v for _, _, k, v in find_entities(two.text)}
    assert kinds(two.text).count("phone") == 1 and "+1 (" in two.text and values["card"] == again["card"]
    surname = one.text.split()[2]
    assert two.text.count(surname) == 2 and one.text.split()[1] in two.text
    assert {r.text for r in found if r.doc_id == 3} == {texts[2][1]} and {r.text for r in found if r.doc_id == 4} == {None}
    assert next(r.text for r in found if r.doc_id == 5).endswith(values["email"])
    assert all("Ѐ" <= c <= "ӿ" or c == " " for c in next(r.text for r in found if r.doc_id is None))
    assert len({r.text.split()[2] for r in found if (r.doc_id or 0) >= 100}) == 400
    assert replace_personal_data(docs.limit(0), b"key").count() == 0


def test_a_name_is_also_replaced_where_its_parts_stand_alone(spark):
    text = "Berg was late. Anna Berg called. Berg paid, and Anna left Bergen; write to Berg@mail.example."
    docs = spark.createDataFrame([(1, text), (2, "Berg means mountain.")], "doc_id long, text string")
    found = {r.doc_id: r for r in replace_personal_data(docs, b"key").collect()}
    words = found[1].text.replace(".", "").replace(",", "").split()
    assert words[0] == words[4] == words[6] != "Berg" and words[3] == words[9] != "Anna"
    assert "Bergen;" in words and found[1].n_replaced == 6 and found[2].text == "Berg means mountain."


@pytest.mark.parametrize("text,parts", [
    ("Then Mr O'Brien left.", ["O'Brien"]),
    ("We met John F. Kennedy there.", ["John", "Kennedy"]),
    ("Olivia Novak wrote.", ["Olivia", "Novak"]),
    ("Anna Smith-Jones and later Jones, too", ["Anna", "Smith", "Jones", "Jones"]),
    ("Mr John Fitzgerald Kennedy spoke", ["John", "Fitzgerald", "Kennedy"]),
    ("Mrs Berg paid. BERG signed.", ["Berg", "Berg"]),
    ("The Old Bridge in New York", []),
])
def test_forms_of_names(text, parts):
    assert [value for _, _, _, value in find_entities(text)] == parts


def test_capitals_keep_the_person(spark):
    docs = spark.createDataFrame([(1, "Mrs Berg paid. BERG signed.")], "doc_id long, text string")
    words = replace_personal_data(docs, b"key").first().text.replace(".", "").split()
    assert words[3] == words[1].upper() != "BERG"


def test_more_values_than_surrogates_of_their_form(spark):
    # All 10,000 phones of four digits after this country code are in the texts, and mail boxes of one letter.
    phones = [f"+1 {i:04}" for i in range(10_000)]
    texts = [(i, f"call {phone} or a@m{i}.example") for i, phone in enumerate(phones)]
    found = replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), b"key").collect()
    words = [r.text.removeprefix("call ").split(" or ") for r in found]
    assert all(r.n_replaced == 2 for r in found)
    assert len({w[0] for w in words}) == len({w[1] for w in words}) == 10_000
    assert not {w[0] for w in words} & set(phones)
