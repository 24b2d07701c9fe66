import re
from html import unescape

import pytest

from vidpulse.llm.html_text import main_text
from vidpulse.llm.layouts import MAIN_MARK, page

SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def extract(spark):
    def run(pages):
        rows = [(i, f"u{i}", html) for i, html in enumerate(pages)]
        return [r.text for r in main_text(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 text")).orderBy("page_id").collect()]
    return run


def test_articles_of_stored_pages(spark, data_root, extract):
    pages = [r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect()]
    plain = lambda inner: "\n\n".join(t for x in re.split(r"</?(?:p|h1)>", inner) if (t := " ".join(unescape(re.sub(r"<[^>]+>", " ", x)).split())))
    expected = [plain(re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]) for html in pages]
    assert extract(pages) == expected


def test_made_up_layouts_not_seen_in_training(extract):
    pages = [page(seed) for seed in range(100_000, 100_300)]
    good = all_main = kept = 0
    for html, text in zip(pages, extract(pages)):
        main = len(re.findall(f"{MAIN_MARK}x", html))
        right = len(re.findall(f"{MAIN_MARK}x", text))
        good, all_main, kept = good + right, all_main + main, kept + len(text.split())
    assert good / all_main > 0.97 and good / kept > 0.95


def test_odd_pages(extract):
    html = """<body><div class=sidebar><p>no</p></div><article><h1>A &amp; B</h1><p>one\n two<b> three</b><p>four &lt;<br>five<!-- c --><script>x</script>
    <div class="comments"><p>nice, thanks for it</p></div></article><footer>end</footer>"""
    texts = extract([None, "", "<", "<p", "</p></div>", html, "<div>" * 3000 + "deep" + "</div>" * 3000])
    assert texts[:5] == ["", "", "<", "", ""] or texts[0] == texts[1] == ""
    assert texts[5] == "A & B\n\none two three\n\nfour < five"


def test_head_without_end_tag(extract):
    article = "<article><h1>Title</h1><p>One sentence, and more of it.</p><p>Another one, as long as that.</p></article>"
    starts = ["<html><head><title>t</title></head><body>", "<html><head><title>t</title><body>", "<head><meta charset=utf-8><script>x</script>"]
    assert extract([start + article for start in starts]) == ["Title\n\nOne sentence, and more of it.\n\nAnother one, as long as that."] * 3


def test_very_many_open_elements(extract):
    article = "<article><h1>Title</h1><p>One sentence, and more of it.</p><p>Another one, as long as that.</p></article>"
    assert len(extract(["<div>" * 100_000 + article, "<p><b>" * 100_000 + "x"])) == 2


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0
