"""Tests for main-text extraction on synthetic HTML pages, some with deliberately malformed markup."""

import html
import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from gridflow.llm import jobs
from gridflow.llm.html_text import (
    extract_main_text,
    html_to_main_text,
    compute_densities,
    parse_html,
)
from gridflow.llm.tables import load_pages

FIRST = "The first paragraph tells the story at some length. " * 4
SECOND = "A second one goes on with it. " * 5
ARTICLE_HTML = f"<h2>Head</h2><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Head\n\n{FIRST.strip()}\n\n{SECOND.strip()}\n\nEnd."
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another page {n}</a>' for n in range(9))
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><a href=/>Imprint</a> <a href=/>Terms</a></div>",
        f"<header>Site</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{FIRST}</aside><footer>c</footer>",
        f'<main>{ARTICLE_HTML}<form>Your name<input></form></main><div id="comments"><p>{FIRST * 9}</p></div>',
        f'<article>{ARTICLE_HTML}<div class="ad-slot">Buy</div><p hidden>x</p></article><div><p>{SECOND}</p></div>',
        f'<title>T</title><style>p{{}}</style><script>a = "</p><p>x"</script><!-- <p>no</p> --><![bad]>{ARTICLE_HTML}',
        "<div>" * 5000 + ARTICLE_HTML + "</span></b>",
        f'<div class="x1">We use cookies, and you agree to that by reading on.</div><div>{ARTICLE_HTML}{LINK_LIST_HTML}</div>',
        f'<div class="has-sidebar">{ARTICLE_HTML}<ol id="commentList"><li>{FIRST}</ol></div>',
        f'<article class="tag-social">{ARTICLE_HTML}<article class="comment"><p>{FIRST}</article></article>',
        f'<div class="content sidebar-right"><article>{ARTICLE_HTML}</article><div class="sidebar">{SECOND}</div></div>',
        f"<form><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><button>Send</button></form>",
        f'<div class="widget Blog"><div class="post">{ARTICLE_HTML}</div></div><div class="widget">{LINK_LIST_HTML}</div>',
        f'<article><h2>Head</h2><div class="builder-widget-container">{ARTICLE_HTML[13:]}</div></article>',
        f'<div id="header"><h1>Site name</h1><p>{SECOND}</p></div><div>{ARTICLE_HTML}</div>',
        f'<article>{ARTICLE_HTML}</article><div class="discussion">{f"<article><p>{FIRST * 3}</article>" * 4}</div>',
        f'<div class="page sidebar-left">{ARTICLE_HTML}</div><div class="cookie-bar">{SECOND}</div>',
        f'<div class="container sidebar">{ARTICLE_HTML}</div><footer>{SECOND}</footer>',
        f'<div class="cookie-bar">{FIRST * 9}</div><article>{ARTICLE_HTML}</article>',
        f'<div>{ARTICLE_HTML}</div><div id="sidebar"><p>{FIRST * 9}</div>',
    ],
    ids=[
        "density alone",
        "semantic tags",
        "comments",
        "advert inside",
        "unseen parts",
        "deep and unclosed",
        "unmarked notice and menu",
        "mixed case",
        "comment as article",
        "wrapper named after its sidebar",
        "page inside a form",
        "post as a widget",
        "body in a widget",
        "site name as a title",
        "discussion longer than the article",
        "marked wrapper without an article",
        "all text under a furniture name",
        "notice longer than the article",
        "sidebar longer than the story",
    ],
)
def test_extracts_only_article_text(page):
    assert html_to_main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            '<section id="related-work"><h2>Related</h2><p>Others.</p></section>',
            "Related\n\nOthers.",
        ),
        ('<section id="discussion"><p>It follows.</p></section>', "It follows."),
        ('<p>x = 1 <span class="hljs-comment"># one</span></p>', "x = 1 # one"),
        ('<pre>y <span class="comment"># two</span></pre>', "y # two"),
        (
            '<ul><li><a href="/a">One source</a><li><a href="/b">Another</a></ul>',
            "One source\n\nAnother",
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, text):
    assert (
        html_to_main_text(
            f"<nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}{part}</article>"
        )
        == f"{EXPECTED_TEXT}\n\n{text}"
    )


def generate_random_tree(rng: random.Random, depth: int) -> tuple:
    children = [
        generate_random_tree(rng, depth - 1)
        for _ in range(rng.randrange(4) if depth else 0)
    ]
    return (
        rng.choice(["div", "section", "span", "a", "ul"]),
        "x" * rng.choice([0, 3, 80]),
        children,
    )


def render_html(tag: str, text: str, children: list) -> str:
    return f"<{tag}>{text}{''.join(render_html(*child) for child in children)}</{tag}>"


def reference_densities(
    tree: tuple, link_ratio: float | None = None, in_link: bool = False
) -> list[tuple[float, float]]:
    """Return (density, density sum) for each element in document order, recomputing each from its full subtree."""

    def walk(node: tuple, is_linked: bool) -> list[tuple[str, int, bool]]:
        is_linked |= node[0] == "a"
        return [
            (node[0], len(node[1]), is_linked),
            *(descendant for child in node[2] for descendant in walk(child, is_linked)),
        ]

    def compute_density(
        n_chars: int, n_link_chars: int, n_tags: int, n_links: int
    ) -> float:
        base = math.log(
            n_chars * n_link_chars / max(n_chars - n_link_chars, 1)
            + link_ratio * n_chars
            + math.e
        )
        return (
            n_chars
            / n_tags
            * math.log(
                n_chars * n_tags / max(n_link_chars, 1) / max(n_links, 1), max(base, 2)
            )
            if n_chars
            else 0.0
        )

    root, *descendants = nodes = walk(tree, in_link)
    n_chars = sum(n for _, n, _ in nodes)
    n_link_chars = sum(n for _, n, is_linked in nodes if is_linked)
    link_ratio = n_link_chars / max(n_chars, 1) if link_ratio is None else link_ratio
    child_densities = [
        reference_densities(child, link_ratio, root[2]) for child in tree[2]
    ]
    density_sum = sum(densities[0][0] for densities in child_densities) + (
        0 if root[2] else compute_density(root[1], 0, 1, 0)
    )
    n_links = sum(tag == "a" for tag, _, _ in descendants)
    return [
        (
            compute_density(n_chars, n_link_chars, max(len(descendants), 1), n_links),
            density_sum,
        ),
        *(pair for densities in child_densities for pair in densities),
    ]


def test_densities_match_recursive_reference():
    for seed in range(200):
        tree = ("body", *generate_random_tree(random.Random(seed), 4)[1:])
        compute_densities(elements := parse_html(render_html(*tree)).elements)
        for element, expected in zip(elements, reference_densities(tree), strict=True):
            assert (element.density, element.density_sum) == pytest.approx(expected)


def test_density_sum_ties_are_broken_by_document_order():
    article = f"<article><p>{'a' * 99}</p><p>b</p></article>"
    other = f"<div><p>{'c' * 99}</p><p>d</p></div>"
    first, second = (f"<div><div>{part}</div></div>" for part in (article, other))
    assert "c" not in html_to_main_text(first + second) and "c" in html_to_main_text(
        second + first
    )


def test_keeps_both_subtrees_above_density_threshold():
    page = f"<div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}{LINK_LIST_HTML}</div><div><p>{SECOND}</p><p>{SECOND}</p></div>"
    assert html_to_main_text(page) == "\n\n".join(
        [EXPECTED_TEXT, SECOND.strip(), SECOND.strip()]
    )


def test_keeps_content_split_across_sibling_articles():
    page = f"<main><article>{ARTICLE_HTML}</article><article><p>{SECOND}</p><p>{SECOND}</p></article></main>"
    assert html_to_main_text(page) == "\n\n".join(
        [EXPECTED_TEXT, SECOND.strip(), SECOND.strip()]
    )


def test_keeps_short_intro_above_threshold_next_to_long_article():
    page = f"<div><p>{FIRST}</p></div><div>{ARTICLE_HTML * 8}</div>"
    assert html_to_main_text(page) == "\n\n".join([FIRST.strip(), *[EXPECTED_TEXT] * 8])


def test_extracts_text_directly_inside_table_cell():
    page = f"<table><tr><td>Call us<br>Since 1999</td><td>{FIRST}<br><br>{SECOND}</td></tr></table><p>All rights</p>"
    assert html_to_main_text(page) == f"{FIRST}{SECOND.strip()}"


def test_decodes_character_references_of_any_length():
    assert (
        html_to_main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_link_only_page_returns_empty_text():
    assert html_to_main_text('<a href="/a">One</a> <a href="/b">Two</a>') == ""


def test_separates_blocks_decodes_entities_and_normalizes_whitespace():
    page = "<article><header><h1> A &amp; B</h1></header><p><b>x\n <i>y</i>z<br>w<p>&#233;&lt;<ul><li>1<li>2</ul>tail"
    assert html_to_main_text(page) == "A & B\n\nx yz w\n\né<\n\n1\n\n2\n\ntail"


def test_content_wrapper_with_sidebar_class_is_not_boilerplate():
    page = f'<form><div class="sidebar-left"><main>{ARTICLE_HTML}</main><p class="sidebar">no</div></form>'
    assert html_to_main_text(page) == EXPECTED_TEXT


def test_handles_edge_case_rows(spark):
    pages = [None, "", "<nav>menu</nav>", "plain", "plain", f"<p>{FIRST}</p>" * 12_000]
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    ).withColumn("text", lit(1))
    texts = [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]
    assert texts == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n\n".join([FIRST.strip()] * 12_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_element_from_every_sample_page(spark, sample_dir):
    for row in (
        jobs.page_texts(spark, sample_dir)
        .join(load_pages(spark, sample_dir), "page_id")
        .collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        expected = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
