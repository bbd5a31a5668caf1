"""Main text extraction on invented pages that the model has not seen."""

import re

import pytest

from tessera.llm.page_text import extracted_pages, main_blocks, page_text, train_page_model


@pytest.fixture(scope="module")
def model():
    return train_page_model()


BODY = "<p>The harbour was quiet, and the boats lay still in the morning light.</p>"


def test_articles_lose_everything_around_them(model):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></li><li><a href=/b>B</a></li></ul></nav>
      <div class="cookie-notice">We use cookies.</div><script>var x = "</p><p>no</p>";</script>
      <article><h1>Boats &amp;  ships</h1>{BODY}<p><b>They&nbsp;would<br>sail <i>s</i>oon.<p>Perhaps.</article>
      <aside class="sidebar"><h3>Related</h3><ul><li><a href=/c>C</a></li></ul></aside>
      <div class="comments"><div class="comment"><p>Nice boats, I like them.</p></div></div>
      <form>Search<input name=q></form><footer>&copy; harbour news</footer></body></html>"""
    plain = page.replace("<article>", '<div class="content">').replace("</article>", "</div>")
    text = ["Boats & ships", BODY[3:-4], "They would sail soon.", "Perhaps."]
    assert main_blocks(model, [page, plain]) == [text, text]


def test_odd_rows(spark, model):
    long = "<html><body><article>" + BODY * 20_000 + "</article></body></html>"
    rows = [(1, None), (2, ""), (3, "<html><body><nav></nav></body></html>"), (4, long), (None, "<article>" + BODY), (1, None), (5, "<div" * 50 + "</p></p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, html string, text string")
    found = pages.select("page_id", page_text(model, pages.html).alias("t")).collect()
    assert len(found) == len(rows) and all(r.t is not None for r in found)
    assert {r.page_id: r.t for r in found}[4] == "\n\n".join([BODY[3:-4]] * 20_000)
    assert pages.limit(0).select(page_text(model, pages.html)).count() == 0


def test_an_empty_line_parts_the_blocks_and_counts_as_characters(spark, tmp_path):
    html = f"<html><body><nav><a href=/>Home</a></nav><article><h1>Boats</h1>{BODY}{BODY}</article></body></html>"
    spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    text = f"Boats\n\n{BODY[3:-4]}\n\n{BODY[3:-4]}"
    assert [tuple(r) for r in extracted_pages(spark, str(tmp_path)).collect()] == [(1, "u", text, len(text))]


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head><body>
<nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul><button>Open</button></nav>
<article class="content"><h1>A long day at the harbour</h1><p>FIRST</p><svg><g></g></svg><p>SECOND</p></article>
<footer class="footer"><select><option>English</option></select><p>Copyright</p></footer></body></html>"""
PAGE = PAGE.replace("FIRST", "The ships came in late, and nobody had slept. " * 8).replace("SECOND", "In the evening, the wind turned to the north. " * 8)
TAGS = [m for m in re.finditer(r"</?(?!article|nav|style)[a-z0-9]+[^>]*>", PAGE) if m[0].startswith("</") or m[0] in ("<html>", "<head>", "<body>")]


@pytest.mark.parametrize("tag", TAGS, ids=lambda m: f"{m[0]}-{m.start()}")
def test_article_is_found_without_one_of_the_tags(model, tag):
    text = " ".join(main_blocks(model, [PAGE[: tag.start()] + PAGE[tag.end() :]])[0])
    assert text.count("nobody had slept") == text.count("wind turned") == 8
    assert "Home" not in text and "Copyright" not in text


def test_article_is_found_without_any_optional_tag(model):
    text = " ".join(main_blocks(model, [re.sub(r"</?(html|head|body)>|</(p|li|option)>", "", PAGE)])[0])
    assert text.count("nobody had slept") == text.count("wind turned") == 8
