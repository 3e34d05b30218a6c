import time

from keyforge.llm.html_text import extract_main_text, main_text
from keyforge.llm.url_rules import PAGE_RULES, judge_urls


def test_only_the_article_is_kept():
    html = (
        "<title>t</title><nav><a href=/>Home</a></nav><div class='cookie notice'>We use cookies</div>"
        "<article><h1>Title</h1><p>First &amp; <b>long</b>\n paragraph of the article<br>goes on.<p>Ok.</article>"
        "<div id='comments'><p>A reader's comment</p></div><footer>c</footer>"
    )
    assert main_text(html) == "Title\nFirst & long paragraph of the article goes on.\nOk."
    assert main_text("") == main_text("<script>x</script>") == ""


def test_pages_without_an_article_keep_all_paragraphs():
    long = "A very long paragraph goes on and on. " * 60
    links = "<ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>"
    text = f"<h1>Title</h1><p>A short start.</p><p>{long}</p><p>A short end.</p>"
    expected = ["Title", "A short start.", long.strip(), "A short end."]
    assert main_text(f"<body><div>{links}</div><div>{text}</div><div>{links}</div></body>").split("\n") == expected
    parts = f"<section><h2>Title</h2><p>A short start.</p></section><section><p>{long}</p></section><section><p>A short end.</p></section>"
    assert main_text(f"<body><div>{links}</div><div>{parts}</div></body>").split("\n") == expected


def test_names_that_only_contain_a_boilerplate_word_stay():
    article = "<article><h1 class='banner-title'>Title</h1><p class='related-work'>Related work.</p><p>More text.</p></article>"
    for wrapper in ("no-sidebar", "has-sidebar", "widget"):
        assert main_text(f"<div class='{wrapper}'>{article}</div>") == "Title\nRelated work.\nMore text."
    beside = "<div class='site-footer'>f</div><div id='ad-12'>a</div><div class='box comment-list'><article>A reader.</article></div>"
    assert main_text(f"<div>{article}{beside}</div>") == "Title\nRelated work.\nMore text."


def test_items_and_cells_without_end_tags():
    items = "<ul><li class=ad>Buy<li>One<ul><li>Inner</ul><li>Two</ul>"
    table = "<table><tr><td class=ad>Buy<td>A<table><tr><td>B</table><tr><th>C</table>"
    terms = "<dl><dt class=ad>Buy<dd>D<dt>E</dl>"
    expected = ["Start", "One", "Inner", "Two", "A", "B", "C", "D", "E"]
    assert main_text(f"<article><p>Start{items}{table}{terms}</article>").split("\n") == expected


def test_deep_pages_take_linear_time():
    n = 40_000
    for part in ("<li>x", "<div>x", "<div>x</b></i></p>", "<b>x", "<table><td>x"):
        start = time.perf_counter()
        assert main_text(part * n).count("x") == n
        assert time.perf_counter() - start < 10


def test_pages_without_html_have_an_empty_text(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>a", "old")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, ""), (2, "a")]


def test_the_longest_rule_decides(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("example.net/en/", "allow"),
        "http://b.net/en/": ("net/", "block"),
        "http://b.net": (None, "allow"),
        "http://notexample.com/de/": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in got} == urls
