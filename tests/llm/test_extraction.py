"""All sites, articles, comments and malformed markup in these tests are synthetic."""

import html
import random
import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolpulse.llm import alignment, queries
from poolpulse.llm.alignment import lcs_indices
from poolpulse.llm.extraction import extract_main_text
from poolpulse.llm.page_layout import Layout
from poolpulse.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import generate_text, read_rows


def make_pages_df(spark, rows):
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    return pages_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("text", "host", "run", "a.b"))
    )


def extract_texts(spark, pages, **options):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(make_pages_df(spark, rows), **options).collect()
        )
    ]


def to_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("strip_columns", [3, 8, alignment.STRIP_COLUMNS])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(1, 6), max_size=25)
)
def test_lcs_indices_returns_longest_common_subsequence(strip_columns, left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, other in enumerate(right):
            row.append(max(row[-1], prev_row[j + 1], prev_row[j] + (item == other)))
    with mock.patch.object(alignment, "STRIP_COLUMNS", strip_columns):
        indices = lcs_indices(left, right)
        remaining = iter(right)
    assert len(indices) == row[-1] and indices == sorted(set(indices))
    assert all(left[index] in remaining for index in indices)


def test_lcs_indices_fully_aligns_long_sequences_with_repeated_values():
    rng = random.Random(4)
    sequence = rng.choices(range(10), k=40_000)
    subsequence = [item for item in sequence if rng.random() < 0.7]
    assert lcs_indices(subsequence, sequence) == list(range(len(subsequence)))


@pytest.mark.parametrize(
    "markup, lines",
    [
        ("a<b>b</b>c<br>d\n\t e&nbsp;<P>f", ["abc", "d e", "f"]),
        ("&amp;lt; &#233;&#x1F600; &copy 1 < 2 &lt;p&gt;", ["&lt; é😀 © 1 < 2 <p>"]),
        ('<script>a="</p>"</SCRIPT >b<!-- <p>c --><style>d', ["b"]),
        (
            "<?xml?><title>a</title><a title='1 > 0' href=x>b</a><svg/>c<div class=\"",
            ["bc"],
        ),
        ("</div><td>a<td>b</table><li>c<li>d", ["a", "b", "c", "d"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};&#0;",
            ["A\ufffd\ufffd"],
            id="long numbers",
        ),
        ("a<!-->b<!--->c<!-- d --!>e", ["abce"]),
        ("wo<span hidden>x<span>y</span><div>z</div></span>rd<img hidden>s", ["words"]),
        (
            'a <b style="DISPLAY : none">x</b><i class=ad>y</i><a class=sponsored>b</a>',
            ["a b"],
        ),
        ("<p>a<span hidden>x<p>b<div>c<i hidden>y</div>d", ["a", "b", "c", "d"]),
        ("a<svg><svg></svg><path/><text>x</text></svg>b", ["ab"]),
        (
            "<p>a<video><source><p>x</p></video>b<template><template></template>y",
            ["a", "b"],
        ),
        ('<pre>a <span class="comment"># b</span></pre>', ["a # b"]),
    ],
)
def test_layout_extracts_lines_from_edge_case_markup(markup, lines):
    assert [line.text for line in Layout(markup).lines] == lines


@pytest.mark.parametrize("run_pages", [4, 256])
def test_page_diff_removes_templates_without_semantic_markup(
    spark, many_blocks, run_pages
):
    rng, pages, expected = random.Random(1), [], []
    sections = {"big.test/news": 60, "big.test/shop": 25, "small.test/news": 2}
    for section, n_pages in sections.items():
        top, middle, bottom = (
            [generate_text(rng, 12) for _ in range(3)] for _ in range(3)
        )
        for _ in range(n_pages):
            first = generate_text(rng, 8)
            second = generate_text(rng, 30)
            url = (
                f"{rng.choice(['http://', 'HTTPS://me@'])}{section}/{rng.random()}#top"
            )
            pages.append(
                (url, to_html_paragraphs(*top, first, *middle, second, *bottom))
            )
            expected.append(f"{first} {second}")
    assert extract_texts(spark, pages, reach=4, run_pages=run_pages) == expected


def test_pairs_pages_by_template_when_host_has_multiple_templates(spark):
    rng = random.Random(3)
    templates = [(generate_text(rng, 9), generate_text(rng, 9)) for _ in range(12)]
    articles = [generate_text(rng, 20) for _ in range(36)]
    pages = [
        (
            f"a.test/{n:02d}",
            to_html_paragraphs(templates[n % 12][0], article, templates[n % 12][1]),
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == articles


def test_removes_only_aligned_lines_within_same_host(spark):
    pages = [
        ("//a.test/1", to_html_paragraphs("Home", "News", "one", "Home", "Bye")),
        ("//a.test/2", to_html_paragraphs("Home", "News", "two", "Bye")),
        ("//b.test/2", to_html_paragraphs("Home", "three", "Bye")),
    ]
    assert extract_texts(spark, pages) == ["one Home", "two", "Home three Bye"]


def test_preserves_duplicate_articles_and_quoted_paragraphs(spark):
    def make_div_page(*texts):
        return f"<div>Site</div><div>{to_html_paragraphs(*texts)}</div><div>Bye</div>"

    def make_article_page(*texts):
        return f"<article>{to_html_paragraphs(*texts)}<div class=x7>Tell a friend</div></article>"

    cases = [
        ("a.test/1", make_div_page("same", "story"), "same story"),
        (
            "a.test/1?from=feed",
            make_div_page("same", "story") + "<!-- 2 -->",
            "same story",
        ),
        ("a.test/2", make_div_page("same", "story", "updated"), "same story updated"),
        ("a.test/3", make_div_page("another"), "another"),
        ("b.test/1", make_article_page("one", "quote"), "one quote"),
        ("b.test/2", make_article_page("two", "quote"), "two quote"),
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_removes_boilerplate_that_varies_per_page(spark):
    templates = [
        """<header><h1>{0}</h1></header><div id="cookieNotice">{1}</div><form class="no-ads"><main>
        <article><header><h1>{title}</h1></header><p>{a}<aside>{2}</aside><h2 id=related>{b}</h2>
        <p hidden>{3}<section><article>{4}</article></section></article><p>{5}</main></form>""",
        """<div><a href=/>{0}</a> | <a href=/>{1}</a></div><div><h1>{title}</h1><div><p>{a}</div>
        </div><div><p>{b}</div><div><h3>Readers say</h3><div>{2}</div><div>{3}</div></div>""",
        """<h1>{title}</h1><article>{a}<br>{b}<form><label>{0}</label></form></article>
        <article><h2><a href=/>{1}</a></h2>{2}</article><ol class="comment-list"><li>{3}</ol>""",
    ]
    rng, pages, expected = random.Random(2), [], []
    for host, template in enumerate(templates):
        for page in range(3):
            content = {
                "title": generate_text(rng, 4),
                "a": generate_text(rng, 50),
                "b": generate_text(rng, 9),
            }
            markup = template.format(
                *(generate_text(rng, 6) for _ in range(6)), **content
            )
            pages.append((f"https://{host}.test/{page}", markup))
            expected.append(" ".join(content.values()))
    assert extract_texts(spark, pages) == expected


def test_preserves_article_in_markup_resembling_boilerplate(spark):
    article = "<h2>Baking</h2><p>Mix flour with butter and sugar.</p>"
    templates = [
        '<article class="post category-social tag-cookies">{}</article><footer>Bye</footer>',
        '<div class="has-sidebar">{}<div class="left-sidebar">More</div></div>',
        '<form id="page"><nav>Home</nav><div>{}</div><footer>Bye</footer></form>',
        '<div class="ad"/>{}<form><p>Send us a long note about what you think of this page.</form>',
        '<site-nav>Home</site-nav>{}<p style="Visibility: Hidden">x</p><app-footer>Bye',
    ]
    pages = [
        (f"{host}.test", template.format(article))
        for host, template in enumerate(templates)
    ]
    assert extract_texts(spark, pages) == [
        "Baking Mix flour with butter and sugar."
    ] * len(templates)


def test_extraction_handles_edge_case_rows(spark):
    many_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        (1, "a.test/1", None, ""),
        (2, "a.test/2", "", ""),
        (3, None, "<nav>menu</nav>no address", "no address"),
        (None, "::", "日本語 😀\x00", "日本語 😀\x00"),
        *[(4, "a.test/4", to_html_paragraphs("Site", "twice"), "twice")] * 2,
        (4, "a.test/5", to_html_paragraphs("Site", *many_lines), " ".join(many_lines)),
        (6, "b.test", "<div>" * 30_000 + "deep", "deep"),
        (7, "c.test", "<nav>only a menu</nav>", ""),
    ]
    actual = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases])
    ).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*case[:2], case[3]) for case in cases]
    )
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_extracts_articles_from_sample_pages(spark, large_dir):
    expected = []
    for page_id, url, markup in read_rows(large_dir, "pages", "page_id", "url", "html"):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", markup)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_texts(spark, large_dir).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert sum(row.n_shared for row in actual) > 0
