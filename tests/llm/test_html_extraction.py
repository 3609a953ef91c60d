"""Test min-cut optimality and main text extraction across different page layouts."""

import random
from itertools import product

import pytest

from perilbook.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    fit_shape_weights,
    extract_main_text,
    with_main_text,
)
from perilbook.llm.inputs import read_corpus_table
from perilbook.llm.min_cut import solve_min_cut
from tests.llm.corpora import assert_rows, generate_text

# Synthetic HTML pages.
FIRST = generate_text(60, 1)
SECOND = generate_text(48, 2)
OTHER = generate_text(24, 3)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short<p>{SECOND}"
PAGES = {
    "semantic": f"""<title>T</title><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><p>{OTHER}</p>
        <main><article>{BODY}</article><aside><p>{OTHER}</aside></main><footer>{OTHER}</footer>""",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>Short</p><ul>{LINKS}</ul><p>{SECOND}<span hidden>x</span></p>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section>
        <form><label>Name</label><textarea>Write</textarea></form></article>""",
    "named divisions": f"""<body class="sidebar-left"><div id="header">Site</div><div class="has-sidebar">
        <div class="cookieNotice">{OTHER}</div><div class="post-content">{BODY}</div>
        <div class="sidebar"><p>{OTHER}</div><div class="comment-content">{OTHER * 9}</div></div>""",
    "nameless divisions": f"""<div class="x1"><ul>{LINKS}</ul></div><div>Buy now and save.</div>
        <div class="x2">{BODY}</div><div><ul>{LINKS}</ul><p>{generate_text(12, 4)}</p></div>""",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Last changed in May.</table>",
    "one big form": f"<form><div>Sign in</div><article>{BODY}</article><div>{OTHER}</div></form>",
    "teasers": f"<article>{BODY}</article><article><h2><a href=/n>Next</a></h2><p>Read this too.</article>",
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_shape_weights(read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("build", PAGES)
def test_extracts_article_without_boilerplate(build, fitted):
    assert (
        extract_main_text(PAGES[build])
        == extract_main_text(PAGES[build], fitted)
        == f"Title {FIRST} Short {SECOND}"
    )


def test_min_cut_cost_matches_brute_force_minimum():
    rng = random.Random(1)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 6))
            for _ in range(rng.randrange(14))
        ]

        def compute_cost(labels, terminals=terminals, edges=edges):
            unary_cost = sum(
                abs(odds)
                for odds, label in zip(terminals, labels)
                if (odds > 0) != label
            )
            return unary_cost + sum(
                weight for u, v, weight in edges if labels[u] != labels[v]
            )

        assert compute_cost(solve_min_cut(terminals, edges)) == min(
            map(compute_cost, product([False, True], repeat=7))
        )


def test_extracts_text_from_edge_case_pages(spark):
    markup = """<article><p>A&amp;b &lt;i&gt;\n&#233;<b>t</b>é&nbsp;x<br>y<!-- z --><![if old]>
        <script>write("</p>")</script><style>p{}</style></div></b><p>1 < 2"""
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<nav>Home</nav>", ""),
        *[(3, markup, "A&b <i> été x y 1 < 2")] * 2,
        (4, f"{FIRST}&#{'1' * 5000};", f"{FIRST}\N{REPLACEMENT CHARACTER}"),
        (5, "<div>" * 20_000 + FIRST, FIRST),
        (
            6,
            "<article>" + "<p>Line.<div class=ad>Buy</div>" * 20_000,
            " ".join(["Line."] * 20_000),
        ),
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "page_id bigint, html string"
    )
    extracted_df = with_main_text(pages_df, fit_shape_weights(pages_df)).drop("html")
    assert_rows(
        extracted_df, [(page_id, text, len(text)) for page_id, _, text in cases]
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", '<a b="', "</", "<?", "<![", "<script>"]
)
def test_unclosed_markup_consumes_rest_of_page(opening):
    assert (
        extract_main_text(f"<article>{FIRST} R&D{opening * 100_000}") == f"{FIRST} R&D"
    )


def test_fit_returns_default_weights_without_labelled_blocks(spark):
    assert fit_shape_weights(spark.createDataFrame([], "html string")) == list(
        DEFAULT_WEIGHTS.values()
    )
