"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.support import to_multiset
from tillhouse.llm.html_tree import Page
from tillhouse.llm.style_tree import PruningConfig, extract_main_text, build_style_tree
from tillhouse.operators.frames import create_literal_df

SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head>
<body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">Cookies</div><div class="ad">Buy</div><div>Teaser</div>
<article><header><h1>Tea &amp; buns</h1></header><p>First <b>one<br>ends<p>Second&nbsp;one
<span class="share"><span>Share</span> it</span> ends</p><script>var t="</p>";</script><!-- x -->
<aside>Also</aside><p hidden>Secret</p><ul><li>One<li><a href="/2">Two</a></ul>
<form><label>Mail</label></form><section class="comments"><article>Nice</article></section>
</article><footer>Legal</footer></body></html>"""


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("a < b &lt;p&gt; &#233; &amp &am &#000000000065;", ["a < b <p> é & &am A"]),
        (
            '<P title="a>b">one</P>two<DIV>th<i>re</i>e</div></div></p>',
            ["one", "two", "three"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<hr>e", ["a", "b", "c", "d", "e"]),
        ("a<svg/>b<svg><text>drawn</text></svg><script>never closed <p>c", ["ab"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "tags", "cells", "unshown", "deep"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(0, markup).blocks] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#; pa", "div", "<!--", "<li>", "</p>", "9" * 5_000])
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in Page(0, "".join(fragments)).blocks
    )


@pytest.mark.parametrize("trust_markup", [True, False])
def test_learns_unlabelled_template_per_site(spark, trust_markup):
    rng = random.Random(1)
    words = corpora.generate_vocabulary(rng, 500)

    def render_page(visitor_number, paragraphs):
        body = "".join(f"<p>{text}</p>" for text in paragraphs[1:])
        return (
            "<div><p>The Daily Leaf</p><p>Home, Teas, About us</p></div>"
            f"<div><h2>{paragraphs[0]}</h2>{body}<div>Tell your friends about this page</div></div>"
            f"<div>{rng.choice(['Try our green tea', 'Try our black tea'])}</div>"
            f"<div>Read also: {rng.choice(words)}</div>"
            f"<p>You are visitor number {visitor_number}</p>"
        )

    articles = [
        [
            "Ingredients",
            *(corpora.generate_text(rng, words, 12) for _ in range(1 + n % 9)),
        ]
        for n in range(40)
    ]
    hosts = ["https://Leaf.example", "http://user@leaf.example:80"]
    rows = [
        (n, f"{hosts[n % 2]}/{n}", render_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows.append((99, "https://other.example", render_page(99, ["Alone"])))
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), PruningConfig(trust_markup=trust_markup)
    )
    texts = dict(extracted_df.drop("url").collect())
    assert texts.pop(99).startswith("The Daily Leaf\n")
    assert texts == {n: "\n".join(article) for n, article in enumerate(articles)}


@pytest.mark.parametrize("trust_markup", [True, False])
def test_learns_rare_layout_on_large_site(spark, trust_markup):
    rng = random.Random(2)
    words = corpora.generate_vocabulary(rng, 500)

    def render_page(section, paragraphs):
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        return (
            f'<p>The Daily Leaf</p><div class="{section}"><div>All about {section}</div>'
            f"<div>{body}</div><div>See {paragraphs[0][:12]}</div></div>"
        )

    sections = ["teas"] * 40 + ["pots"] * 3 + ["cups"] * 2 + ["news"] * 12_000
    articles = [
        [corpora.generate_text(rng, words, 30) for _ in range(2)] for _ in sections
    ]
    rows = [
        (n, "//leaf.example", render_page(sections[n], article))
        for n, article in enumerate(articles)
    ]
    texts = ["\n".join(article) for article in articles]
    for n in (43, 44):
        texts[n] = f"All about cups\n{texts[n]}\nSee {texts[n][:12].strip()}"
    rows += [(None, *row[1:]) for row in rows[:2]] * 2
    texts += texts[:2] * 2
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), PruningConfig(trust_markup=trust_markup)
    )
    expected = to_multiset(
        (*row[:2], text) for row, text in zip(rows, texts, strict=True)
    )
    assert to_multiset(extracted_df) == expected


def test_entropies_reflect_fraction_of_matching_pages(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<p>once</p>", "<p>only</p><p></p>"]
    tree_df = build_style_tree(
        make_pages_df(spark, [(1, "//a.example", body) for body in bodies])
    )
    root, paragraphs = tree_df.orderBy("is_running_text").collect()
    assert root.presentation == pytest.approx(
        -sum(p * math.log(p, 4) for p in (0.75, 0.25))
    )
    assert (root.content, paragraphs.content, paragraphs.pages) == (
        None,
        pytest.approx(0.75),
        4,
    )


def test_handles_labelled_boilerplate_duplicates_and_edge_cases(spark):
    article = "Tea & buns\nFirst one ends\nSecond one ends\nOne\nTwo"
    many_paragraphs = ["word"] * 50_000
    cases = [
        ((1, "https://a.example", SEMANTIC_HTML), article),
        ((None, None, SEMANTIC_HTML), article),
        ((6, None, f'<form><div class="sidebarLayout">{SEMANTIC_HTML}'), article),
        (
            (
                7,
                None,
                "<p><a href=a>Home</a> | <a href=b>Shop</a><p>Text<p id=cookieBar>Ok",
            ),
            "Text",
        ),
        ((2, "no host", None), ""),
        ((3, "", "<nav>Home</nav>"), ""),
        (
            (4, "https://b.example", "<p>".join(many_paragraphs)),
            "\n".join(many_paragraphs),
        ),
        *[((5, "https://copies.example", "<p>The same</p>"), "The same")] * 5,
    ]
    pages_df = corpora.with_conflicting_columns(
        make_pages_df(spark, [row for row, _ in cases]), "text"
    )
    assert to_multiset(extract_main_text(pages_df)) == to_multiset(
        (*row[:2], text) for row, text in cases
    )


def test_empty_table(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
