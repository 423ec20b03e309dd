"""Tests for main text extraction on synthetic pages, some with deliberately malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framemill.llm import queries
from framemill.llm.page_outline import outline
from framemill.llm.site_templates import extract_main_text
from tests.llm.corpus import collect_by_id, generate_text, with_clashing_columns
from tests.support.rows import to_multiset, read_rows


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def unmarked_page(article):
    """Build a page with no semantic markup to distinguish the template from the main content."""
    return (
        "<div class=a1><p>Welcome to our site</p></div>"
        f"<div class=a2><p>{article}</p><p>Thanks for reading</p></div><div class=a3>Since 1999</div>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#x1F6B2;&nbsp;\n c<b>d</b>e<br>f",
            "a&b <i> \U0001f6b2 cde f",
        ),
        ("<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a", "a"),
        (
            "<nav>m</nav>out<article><h1>T</h1><p><b>a<br><p>b</article><footer>f",
            "T a b",
        ),
        (
            "<main>a<span class='ad'>x<span>y</span>z</span>b<form>f</form></main>",
            "a b",
        ),
        ("<article>a</article><div id=readerComments><article>c</article></div>", "a"),
        (
            "<form class=sidebar-layout><article><h1>T</h1>a</article><aside>s</aside></form>",
            "T a",
        ),
        (
            "<div class='has-sidebar shadow'><p>a</p><p hidden>b<p style='display: none'>c",
            "a",
        ),
        ("<ul><li class=ad>x<li>a</ul><pre><span class=comment>b</span></pre>", "a b"),
        (
            "<div><a>Home</a> <a>News</a></div><div><p>The story<p><a>x</a></div>",
            "The story x",
        ),
        ("<main><header><h1>T</h1></header>a</main><article>teaser</article>", "T a"),
        ("<article><h1>T</h1>a</article><article>A long teaser</article>", "T a"),
        ("<aside><article><h1>Teaser</h1></article></aside><div>a</div>", "a"),
        ("<p>cut short &amp</p><a hre", "cut short &"),
        (f"<![odd[ x ]]></div></p>a &#{'9' * 5000};", "a \ufffd"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(15),
)
def test_outline_extracts_main_text_from_markup(page, text):
    assert " ".join(filter(None, outline(page).blocks)) == text


MARKUP = [*"<>/!&#;[-='? a", "<p>", "</p>", "<li>", "<tr>", "<svg>", "<td"]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(MARKUP)))
def test_parser_handles_arbitrary_markup(fragments):
    parsed = outline("".join(fragments))
    assert all(
        0 <= tree.first < tree.end <= len(parsed.blocks) for tree in parsed.subtrees
    )


def test_removes_subtrees_only_on_hosts_where_they_repeat(spark, no_broadcast):
    articles = [generate_text(30, seed) for seed in range(9)]
    urls = [
        f"https://{host}/{n}"
        for n, host in enumerate(["a.example", "A.example:80"] * 3)
    ]
    urls += ["http://b.example/", None, "no host"]
    rows = [(n, url, unmarked_page(articles[n])) for n, url in enumerate(urls)]

    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")

    assert [actual[n]["text"] for n in range(6)] == articles[:6]
    assert [actual[n]["n_template_blocks"] for n in range(9)] == [3] * 6 + [0] * 3
    assert (
        actual[6]["text"]
        == f"Welcome to our site {articles[6]} Thanks for reading Since 1999"
    )


def test_removes_section_boilerplate_and_counts_only_non_empty_blocks(spark):
    def make_page(n):
        section, notice = ("news", "<p>Read our paper</p>") if n < 7 else ("blog", "")
        article = (
            f"<article class=post-{n}><p>{generate_text(20, n)}</p>{notice}</article>"
        )
        return f"<nav>Home</nav><div class={section}>{article}</div>"

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(10)]

    actual = to_multiset(
        extract_main_text(pages(spark, rows)), "page_id", "text", "n_template_blocks"
    )

    assert actual == to_multiset(
        [(n, generate_text(20, n), int(n < 7)) for n in range(10)]
    )


def test_preserves_text_of_duplicate_pages_quotations_and_edge_case_rows(spark):
    quote = generate_text(20)
    long_text = generate_text(200_000)
    texts = [
        f"{quote}</p><p>{generate_text(20, n)}" if n % 2 else generate_text(20, n)
        for n in range(1, 13)
    ]
    rows = [
        (n, "http://a.example/", f"<article><p>{text}") for n, text in enumerate(texts)
    ]
    rows += [(20, "http://b.example/", "<p>The only page")] * 6
    rows += [
        (None, "http://b.example/", None),
        (21, None, ""),
        (22, "", f"<p>{long_text}"),
    ]

    extracted_df = extract_main_text(
        with_clashing_columns(pages(spark, rows), "text", "host", "blocks")
    )

    expected = [(n, text.replace("</p><p>", " ")) for n, text in enumerate(texts)]
    expected += [(20, "The only page")] * 6 + [(None, ""), (21, ""), (22, long_text)]
    expected_with_lengths = [(page_id, text, len(text)) for page_id, text in expected]
    assert to_multiset(extracted_df, "page_id", "text", "n_chars") == to_multiset(
        expected_with_lengths
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


def test_query_extracts_article_text_from_each_page(spark, sample_store):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_rows(sample_store, "pages")
    ]
    assert to_multiset(
        queries.page_main_texts(spark, sample_store), "page_id", "text"
    ) == to_multiset(expected)
