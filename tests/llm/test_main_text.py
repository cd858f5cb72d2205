"""Test HTML parsing, model inference, and main text extraction on unseen page layouts."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from priceloupe.llm import queries
from priceloupe.llm.main_text import (
    extract_main_text,
    labelled_layouts,
    train_content_model,
)
from priceloupe.llm.main_text.dom import parse_page
from priceloupe.llm.main_text.tree_model import (
    WRAPPER,
    Forest,
    negative_log_likelihood,
    sum_product,
)
from priceloupe.llm.support.fitting import IndicatorMatrix
from tests.llm import site_templates
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

# Synthetic test pages.
STORY = [
    "Tides & tables",
    *(generate_text(random.Random(seed), 45) for seed in range(3)),
    "The end.",
]
ARTICLE_HTML = "<h1>Tides &amp; tables</h1>" + "".join(
    f"<p>{text}</p>" for text in STORY[1:]
)
NAV_LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
BOILERPLATE_TEXT = generate_text(random.Random(9), 50)
LAYOUTS = [
    f"<header><h1>The Daily</h1>{NAV_LINKS}</header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><h2>About</h2><p>{BOILERPLATE_TEXT}</p></aside><footer><p>{BOILERPLATE_TEXT}</p></footer>",
    f"<div id=cookieBanner><p>{BOILERPLATE_TEXT}</p><button>Accept</button></div><div>{NAV_LINKS}</div>"
    f"<div class=wrap><div class='post-body'>{ARTICLE_HTML}</div><div id=sidebar>{BOILERPLATE_TEXT}</div></div>",
    f"<article>{ARTICLE_HTML}<div class=ad-slot>{BOILERPLATE_TEXT}</div><form><label>Your mail</label><input>"
    f"</form><section id=comments><h2>Comments</h2><p>{BOILERPLATE_TEXT}</p></section></article>",
    f"<div class=entry>{ARTICLE_HTML}</div><ol class=comment-list>{f'<li><p>{BOILERPLATE_TEXT}' * 400}</ol>",
    f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}</table><div><a href=/>Imprint</a></div>",
    f"<div class=x1>{NAV_LINKS}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>© 2024 Daily</div>",
    f"<form><input type=hidden><nav>{NAV_LINKS}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    f"<nav>{NAV_LINKS}</nav>{ARTICLE_HTML}<footer>Imprint</footer>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(labelled_layouts(spark))


def run_extraction(spark, model, html_pages):
    pages_df = spark.createDataFrame(
        [(page, "old") for page in html_pages], "html string, text string"
    )
    return extract_main_text(with_conflicting_columns(pages_df), model).collect()


def make_small_forest(rng):
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    depths = np.array([0, 1, 1, 2, 2, 0, 1])
    features = IndicatorMatrix([[0, 1], [1, 2], [3]], 4)
    return Forest(
        parents, depths, rng.random(7), np.array([0, 1, 2, 1, 0, 2, 2]), features
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>&lt;i&gt;&#233;&nbsp;x", ["ab c d", "<i>é x"]),
        (
            "<script>var t='</p>';</script><style>p{}</style><title>t</title>x<!-- <p>y -->z",
            ["xz"],
        ),
        (
            "<div title='a>b'>1 < 2<div hidden>no</div>y</span></div></div>z",
            ["1 < 2", "y", "z"],
        ),
        (
            "<b><p>one</b> still<p>two<svg><text>no</text></svg><svg/>!",
            ["one still", "two!"],
        ),
        ("<div>a <span class=share>fair</span> deal</div>", ["a fair deal"]),
        ("<pre><div><span class=comment># one</span> line</div></pre>", ["# one line"]),
        ("<div> <span class=ad>buy<p>now</span>story</div>", ["buy", "now", "story"]),
        ("<p>seen<span hidden>unseen<p>next", ["seen", "next"]),
        (f"x&#{'9' * 5000};<a href='open", ["x�"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [node.text for node in parse_page(source) if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = make_small_forest(rng)
    potentials = rng.normal(size=(7, 3, 3))
    weights = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        parent_states = np.where(forest.parents < 0, WRAPPER, states[forest.parents])
        weights[range(7), states] += np.exp(
            potentials[range(7), parent_states, states].sum()
        )
    beliefs = sum_product(forest, potentials)
    assert np.allclose(beliefs.nodes, weights / weights[0].sum())
    assert beliefs.log_partition == pytest.approx(np.log(weights[0].sum()))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    forest = make_small_forest(rng)
    states = rng.integers(3, size=7)
    weights = rng.normal(size=(4, 12))
    step = 1e-6 * rng.normal(size=(4, 12))
    loss_plus, loss_minus = (
        negative_log_likelihood(forest, states, weights + delta)[0]
        for delta in (step, -step)
    )
    gradient = negative_log_likelihood(forest, states, weights)[1]
    assert loss_plus - loss_minus == pytest.approx(
        2 * np.vdot(gradient, step), rel=1e-5
    )


def test_extracts_same_article_across_layouts(spark, model):
    assert [row.text for row in run_extraction(spark, model, LAYOUTS)] == [
        "\n".join(STORY)
    ] * len(LAYOUTS)


def test_extracts_article_from_common_site_templates(spark, model):
    results = zip(
        site_templates.PAGES,
        run_extraction(spark, model, site_templates.PAGES.values()),
    )
    assert [
        name
        for name, row in results
        if row.text != "\n".join(site_templates.ARTICLE_LINES)
    ] == []


def test_accuracy_on_held_out_layouts(spark, model):
    actual = extract_main_text(labelled_layouts(spark, 300, seed=1), model).collect()
    assert sum(row.text == row.main_text for row in actual) >= 0.9 * len(actual)


def test_handles_edge_case_rows(spark, model):
    lines = [f"Line {i}." for i in range(30_000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(lines)}</article>"
    nested_page = f"{'<div>' * 5000}<article>{ARTICLE_HTML}"
    actual = run_extraction(
        spark,
        model,
        [
            None,
            "",
            f"<nav>{NAV_LINKS}</nav>",
            ARTICLE_HTML,
            ARTICLE_HTML,
            long_page,
            nested_page,
        ],
    )
    article_text = "\n".join(STORY)
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        article_text,
        article_text,
        "\n".join(lines),
        article_text,
    ]
    assert actual[0].confidence is None and preserves_conflicting_columns(actual)
    assert run_extraction(spark, model, []) == []


def test_model_without_training_examples_extracts_no_text(spark):
    empty_model = train_content_model(labelled_layouts(spark, 0))
    assert run_extraction(spark, empty_model, [ARTICLE_HTML])[0].text == ""


def test_page_main_text_query_on_sample_data(spark, larger_dir):
    expected = []
    for page in queries.read_table(spark, larger_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    actual = queries.page_main_text(spark, larger_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
