"""Tests for main text extraction on synthetic HTML pages."""

from __future__ import annotations

import functools
import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs
from creditloom.llm.alignment import find_common_lines
from creditloom.llm.html_extraction import extract_main_text, extract_main_lines
from creditloom.llm.html_lines import parse_page
from tests.llm.made_up import prose
from tests.support import collect_by_key, query_duckdb, session_settings, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section, paragraphs):
    """Build a page without semantic markup, so its template can only be detected from neighbouring pages."""
    lines = [
        f"Welcome to {section}",
        f"We use cookies in {section}",
        *paragraphs,
        "Follow us",
        f"(c) {section}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_without_template(markup):
    return extract_main_lines(parse_page(markup), [])


@settings(deadline=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @functools.cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    common = "".join(
        left[position] for position in sorted(find_common_lines(left, right))
    )
    assert len(common) == lcs_length(left, right) == lcs_length(common, right)


@pytest.mark.parametrize("n_ranges", ["1", "7", "60"])
def test_template_detection_is_independent_of_partitioning(spark, table, n_ranges):
    articles = {n: [prose((n, 0)), prose((n, 1), 8)] for n in range(45)}
    hosts = {n: "large" if n < 41 else f"small{n % 2}" for n in articles}
    rows = [
        (
            n,
            f"https://{hosts[n]}.example/{n % 9}",
            make_non_semantic_page(hosts[n], paragraphs),
        )
        for n, paragraphs in articles.items()
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_ranges}):
        assert (
            dict(
                collect_tuples(extract_main_text(table(PAGE_SCHEMA, rows)).drop("url"))
            )
            == articles
        )


def test_duplicate_neighbours_and_shared_quotations_do_not_remove_content():
    page, other = (
        parse_page(make_non_semantic_page("news", [prose(seed), "A quotation"]))
        for seed in (1, 2)
    )
    third = parse_page(make_non_semantic_page("news", [prose(3)]))
    assert (
        extract_main_lines(page, [page, third])
        == extract_main_lines(page, [other, third])
        == [prose(1), "A quotation"]
    )
    revisions = [
        parse_page(f"<title>t</title><div>{prose(1)}</div><div>Visit {n}</div>")
        for n in range(3)
    ]
    assert prose(1) in extract_main_lines(revisions[0], revisions[1:])


def test_template_only_page_has_no_text():
    assert (
        extract_main_lines(
            parse_page(make_non_semantic_page("news", [])),
            [parse_page(make_non_semantic_page("news", [prose(1)]))],
        )
        == []
    )


def test_article_element_keeps_paragraphs_and_drops_template_lines():
    render_page = '<article><p>{}</p><p>In all three</p><div class="k7">Tell a friend</div></article>'.format
    page, *neighbours = (parse_page(render_page(prose(seed))) for seed in range(3))
    assert extract_main_lines(page, neighbours) == [prose(0), "In all three"]


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>Home</nav><main><article>{}</article></main><aside>x</aside><footer>y",
        '<body class="has-sidebar"><div id="topMenu">a</div><div class="cookie-bar">b</div><div class="post">{}</div>'
        '<div class="ad">c</div><ol class="commentList"><li>d<li>e</ol><form><label>f</label></form>',
        "<article>{}<aside>a</aside><article>reader</article><footer>b</footer></article><article>teaser</article>",
        '<form><div><a href="/">Home</a> | <a href="/b">Other</a></div><div>{}</div></form>',
        '<table><tr><td>a side note<td><div class="q1">{}</div><div class="q2"><p>Reader says<p>Me too</div></table>',
        "<div>Free shipping</div><main>{}</main><div>All rights reserved</div>",
        '<script>"<p>a</p>"</script><style>b</style><!-- c --><![odd]><p hidden>d</p><svg><text>e</text></svg>{}',
    ],
)
def test_extracts_main_text_from_markup_without_neighbours(layout):
    article = "<h1>A &amp; B</h1><p> in<b>line</b>\n&#233;&nbsp;<a href=x>link</a> &lt;p&gt; <p><b>open<br>last one</p>"
    assert extract_without_template(layout.format(article)) == [
        "A & B",
        "inline é link <p>",
        "open",
        "last one",
    ]


def test_keeps_article_split_across_containers_of_same_class():
    parts = '<div class="k"><h1>Title</h1><p>The first part</div><div class="k"><p>The end</div>'
    assert extract_without_template(
        f'<div>{parts}<div class="z"><p>A reader says</div></div>'
    ) == ["Title", "The first part", "The end"]


def test_boilerplate_elements_can_wrap_main_content_but_are_not_extracted():
    assert extract_without_template(
        '<div class="sidebar-layout"><main><p>Text</main><p>Aside</div>'
    ) == ["Text"]
    assert extract_without_template('<main><div class="ad">Advert</div></main>') == []
    assert extract_without_template(
        "<form><article><p>Text</article><p>Aside</form>"
    ) == ["Text"]
    assert extract_without_template(
        '<p>Text<div class="comments"><article>A much longer comment</article></div>'
    ) == ["Text"]


def test_keeps_headline_in_article_header():
    assert extract_without_template(
        "<article><header><h1>Title</h1><p>By someone</p></header><p>Text"
    ) == ["Title", "Text"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & &# ; x p li td h1 article form title svg a = \" ' /".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_without_template("".join(fragments))
    )


def test_handles_edge_case_rows(table):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    rows = [
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
        (None, "http://b.example/", "no id"),
    ]
    rows += [
        (3, None, "<p>same<p>one"),
        (4, "no host", "<p>same<p>two"),
        *[(5, "http://c.example/", "<p>twice")] * 2,
    ]
    rows += [
        (
            6,
            "http://d.example/1",
            "<div>" * 5000 + make_non_semantic_page("d", paragraphs),
        )
    ]
    rows += [(7, "http://d.example/2", make_non_semantic_page("d", ["short"]))]
    pages_df = table(
        f"{PAGE_SCHEMA}, host int, page int", [(*row, 0, None) for row in rows]
    )
    expected = [
        ["no id"],
        [],
        [],
        ["same", "one"],
        ["same", "two"],
        ["twice"],
        ["twice"],
        paragraphs,
        ["short"],
    ]
    assert [
        row.blocks for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ] == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_job_extracts_article_from_every_sample_page(spark, medium_data):
    actual = collect_by_key(jobs.page_texts(spark, medium_data), "page_id")
    for page in query_duckdb(medium_data, "FROM pages").to_pylist():
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page["page_id"]) == page | {
            "text": text,
            "n_chars": len(text),
        }
    assert not actual
