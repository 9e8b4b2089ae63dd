"""Main text of pages: reading of markup, and templates learnt from a site's pages."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm.main_text import Wrapper, main_texts
from featurelab.llm.page_blocks import read_page


def _text(html):
    return " ".join(text for _, text in read_page(html).blocks)


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>t<b>w</b>o<br>three &lt;4&gt;\n \t x", "one two three <4> x"),
    ("<title>T</title><style>p{}</style><script>var t='</p><p>no';</script><h1>Yes</h1>", "Yes"),
    ("<nav>menu<div>more</div></nav><article><h1>A</h1><p>b</article><footer>end</footer>", "A b"),
    ("<div class='has-sidebar'>text<div class='sidebar'>side</div> on</div>", "text on"),
    ("<main><p>a</p><section id='comments'><article class='comment'>me too</article></section></main>", "a"),
    ("<article><header><h2>Title</h2>by me</header><p>a</p><form>name</form></article><p>elsewhere</p>", "Title a"),
    ("<div class=ad>buy</div><p>a <span class='advert'>now</span> b</p><div id=siteFooter>c</div>", "a b"),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
    ("text <!-- <p>no</p> --> more <!-- unclosed <p>", "text more"),
    ("a </b> b </div> c <a href='x>y'>d</a> <p title=\"cut off", "a b c d"),
])
def test_blocks_of_a_page(html, text):
    assert _text(html) == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cc"]), max_size=12), max_size=4), max_size=5))
def test_text_survives_markup(paragraphs):
    html = "".join("<p>" + "<i>".join(map(escape, p)) for p in paragraphs)
    assert _text(html) == " ".join(" ".join("".join(p).split()) for p in paragraphs if "".join(p).split())


@pytest.mark.parametrize("html", ["<div>" * 100_000 + "</x>" * 100_000, "<li>" * 100_000, "<a b='" * 100_000, "<p>a</div>" * 100_000, "<" * 300_000])
def test_odd_markup_takes_linear_time(html):
    read_page(html)


def _page(title, body, extra=""):
    """A page of a made-up site whose furniture can't be told by names."""
    return (f"<html><body><div>Daily Planet</div><div><a href=/>Home</a> | <a href=/m>More</a></div>{extra}"
            f"<div><h1>{title}</h1><p>{body}</p><p>All rights reserved.</p></div><div>Call 555 for offers</div></body></html>")


def test_template_of_a_site_is_left_out(spark):
    rows = [(i, f"https://News.example.org/{i}", _page(f"Title {i}", f"Story number {i}. " * 9, "<div><b>Breaking</b></div>" if i % 2 else ""), "x") for i in range(12)]
    rows += [(100 + i, "https://copy.example.org/", _page("Same", "The same story. " * 9), "x") for i in range(8)]
    rows += [(200, "https://single.example.org", _page("One", "Only"), None), (201, None, "<p>no host</p>", "x"), (202, "https://news.example.org/none", None, "x"), (None, "", "", "x")]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, host string").repartition(5)
    found = sorted(main_texts(pages).collect(), key=lambda r: (r["page_id"] is None, r["page_id"]))
    assert found[0].asDict().keys() == {"page_id", "url", "html", "host", "text"} and len(found) == len(rows) + 1
    texts = {r["page_id"]: r["text"] for r in found}
    for i in range(12):
        assert texts[i] == f"Title {i} " + " ".join([f"Story number {i}."] * 9) + " All rights reserved."
    assert all("The same story." in texts[100 + i] and "Same" in texts[100 + i] for i in range(8))
    assert "Only" in texts[200] and texts[201] == "no host" and texts[202] == texts[None] == ""


def test_wrappers_merge_as_their_pages_do():
    pages = [read_page(_page(f"T{i}", f"b{i}" * 50, "<section>Fixed</section>" if i % 3 else "")) for i in range(20)]
    whole, halves = Wrapper(), [Wrapper(), Wrapper()]
    for i, page in enumerate(pages):
        whole.add_page(*page)
        halves[i % 2].add_page(*page)
    merged = Wrapper()
    for half in halves:
        merged.add(Wrapper(half.stored()))
    assert Wrapper(merged.stored()).stored() == merged.stored() == whole.stored()


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
