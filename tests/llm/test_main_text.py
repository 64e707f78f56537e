"""Articles of pages of several layouts. All pages are made up for the tests."""

import pytest

from gridiron.llm.main_text import main_text, with_main_text

STORY = "<p>The river rose, slowly, over three days.<p>By Sunday, it had reached\n the <i>old</i> mill &amp; its yard."
TEXT = "The river rose, slowly, over three days.\nBy Sunday, it had reached the old mill & its yard."
AROUND = """<!DOCTYPE html><html><head><title>River</title><style>p{margin:0}</style></head><body class="with-sidebar">
<header><h1>The Daily</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice"><p>We use cookies, and more
cookies, and even more of them, and ask for your consent, please, before you read on.</p></div>%s<form><p>Search, or
subscribe, here<input></form><script>document.write("<p>no, no, no</p>")</script><footer>&copy; us</footer>"""
COMMENTS = """<section id="comments"><h2>3 comments</h2><article class="comment"><p>I saw it, too, and my neighbour,
and his dog, and all of us, were quite, quite wet, and cold, and so on, and on, and on.</p></article></section>"""
ASIDE = '<div class="sidebar"><p>Weather, sports, news, and more, every day, on paper, or by mail.</p></div>'
MENU = "<ul><li><a href=1>One story</a><li><a href=2>Another</a><li><a href=3>A third one</a></ul>"


@pytest.mark.parametrize("layout", [
    "<article><h1>Flood</h1>{0}</article>{1}{2}",
    "<main><h1>Flood</h1>{0}{2}{1}{3}</main>",
    "<div><div class='entry-header'><h1>Flood</h1></div><div class='text'>{0}</div>{3}{1}</div>{2}",
    "<table><tr><td>{3}<td><h1>Flood</h1>{0}</table>{1}",
    "<h1>Flood</h1>{0}<div class=ad>Buy boats, buy them now!</div>{1}",
    "<article><header><h1>Flood</h1><span>Monday</span></header><div>{0}</div>{1}</article>",
])
def test_layouts(layout):
    page = AROUND % layout.format(STORY, COMMENTS, ASIDE, MENU)
    assert main_text(page) == "Flood\n" + TEXT


def test_short_and_broken_pages(spark):
    pages = [None, "", "<p>", "just text", "<div>a<div>b", "<p>a<!-- never ends", "<article>Short.</article>", "<p>a<br>b",
             "</p></div><b>x", "<![odd[ ]]><p>y", "<div>" * 30_000 + "deep", "<p>w, " * 30_000, "<p>&lt;p&gt;"]
    frame = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id int, html string, text string")
    found = [r.text for r in with_main_text(frame, frame.columns).orderBy("page_id").collect()]
    assert found == ["", "", "", "just text", "a\nb", "a", "Short.", "a b", "x", "y", "deep", "\n".join(["w,"] * 30_000),
                     "<p>"]
    assert with_main_text(frame.limit(0), ["page_id"]).count() == 0
