import random
import time

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tillcast.llm.blocks import BOILERPLATE, MAIN, UNMARKED, parse_blocks
from tillcast.llm.extraction import extract_text, fit_labeller, extract_main_texts
from tillcast.llm.lstm import BidirectionalLstm

SCHEMA = "page_id bigint, html string"

# Synthetic page templates: {main} is the article, {menu} the links and {other} boilerplate text.
SEMANTIC_LAYOUT = "<nav>{menu}</nav><div class=ad>{other}</div><article>{main}</article><footer>{other}"
BLOG_LAYOUT = (
    "<body class=has-sidebar><div id=header>{other}</div><div class=cookieNotice>{other}</div>"
    "<div class='post tag-social'>{main}<div id=comments><article><p>{other}</article></div></div>"
    "<div class=sidebar>{menu}<p>{other}</div>"
)
PORTAL_LAYOUT = (
    "<header>{menu}</header><div>{other}</div><main><aside>{other}</aside>{main}"
    "<form><p>{other}<button>Go</button></form></main><div>{other}</div>"
)
FORM_LAYOUT = (
    "<form id=page><nav>{menu}</nav><article>{main}<p><span class=sponsored>{other}</span></p>"
    "</article><form><p>{other}</form></form>"
)
TABLE_LAYOUT = "<table><tr><td>{menu}<td>{main}</table><div><a href=/>Back</a></div>"


def generate_pages(
    layout: str, num_pages: int, seed: int, paragraphs: int = 6
) -> list[tuple[str, str]]:
    """Generate ``(html, expected_main_text)`` pairs from a layout template."""
    rng, pages = random.Random(seed), []
    for _ in range(num_pages):
        lengths = [
            rng.choice([3, 20, 60])
            for _ in range(rng.randint(paragraphs // 4, paragraphs))
        ]
        title, *body = (random_text(rng, num_words) for num_words in [5, *lengths, 30])
        main = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in body)
        menu = "".join(
            f"<li><a href=/>{random_text(rng, 1)}</a>" for _ in range(rng.randint(2, 7))
        )
        boilerplate = random_text(rng, rng.randint(3, 30))
        html = layout.format(main=main, menu=f"<ul>{menu}</ul>", other=boilerplate)
        pages.append((html, "\n".join([title, *body])))
    return pages


@pytest.fixture(scope="module")
def labeller():
    html_pages = [
        *EDGE_CASE_TEXTS,
        *(html for html, _ in generate_pages(SEMANTIC_LAYOUT, 300, seed=0)),
    ]
    return fit_labeller(
        with_conflicting_columns(create_df(enumerate(html_pages), SCHEMA)),
        max_pages=200,
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c\n\t&#233;&nbsp;d<br>e<p>f",
            ["a &lt; bc é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="1 > 0">a<script>x</script>b</i></div> 1 < 2<p hidden>c',
            ["ab 1 < 2"],
        ),
        ("<![bad[ x ]]><p>a<![endif]><?xml ?>", ["a"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("<TITLE>t<BODY>a<svg/>b<SCRIPT>1<2</Script >c <a hre", ["abc"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "white space",
        "unseen",
        "stray tags",
        "declarations",
        "deep",
        "cut off",
        "references",
    ],
)
def test_parse_blocks_returns_visible_lines(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


@pytest.mark.parametrize(
    "opening", ["<a", "<!--", '<a b="', "</", "<script>", "<p ", "<form "]
)
def test_repeated_unclosed_markup_parses_within_time_limit(opening):
    start_time = time.process_time()
    assert [block.text for block in parse_blocks("text" + opening * 200_000)] == [
        "text"
    ]
    assert time.process_time() - start_time < 5


def test_blocks_are_labelled_from_markup_with_unclosed_tags():
    blocks = parse_blocks("a<article><p><b>b<div class=share>c</div>d</article>e<nav>f")
    expected = [UNMARKED, MAIN, BOILERPLATE, MAIN, UNMARKED, BOILERPLATE]
    assert [block.marking for block in blocks] == expected


@pytest.mark.parametrize(
    ("html", "markings"),
    [
        (
            "<article><p> <a class=share><b>a</b></a> <span class=ad>b</span>",
            [BOILERPLATE],
        ),
        ("<article><pre>a <span class=comment># b</span></pre>", [MAIN]),
        ("<article><span class=share>a<p>b", [BOILERPLATE, MAIN]),
        (
            "<form>a<article>b</article></form>c<form>d",
            [UNMARKED, MAIN, UNMARKED, BOILERPLATE],
        ),
        ("<form>a</form><article>b<form><article>c", [BOILERPLATE, MAIN, BOILERPLATE]),
    ],
    ids=[
        "whole line",
        "part of a line",
        "left open",
        "form around the page",
        "forms beside it",
    ],
)
def test_inline_elements_and_forms_label_only_their_own_blocks(html, markings):
    assert [block.marking for block in parse_blocks(html)] == markings


def test_lstm_passes_gradient_check_and_context_spans_exactly_one_sequence():
    rng = np.random.default_rng(0)
    model = BidirectionalLstm(inputs=3, hidden=4)
    for weights in model.parameters.values():
        weights[:] = rng.normal(0, 0.7, weights.shape)
    lengths = np.array([2, 0, 5, 1])
    features = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.probabilities(lengths, features))
        ).mean()

    for name, gradient in model.gradients(lengths, features, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        baseline = compute_loss()
        model.parameters[name] += perturbation
        assert compute_loss() - baseline == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
    baseline = model.probabilities(lengths, features)
    features[4] += 1
    changed = model.probabilities(lengths, features) != baseline
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    ("layout", "least_exact"),
    [
        (SEMANTIC_LAYOUT, 1),
        (BLOG_LAYOUT, 1),
        (FORM_LAYOUT, 1),
        (PORTAL_LAYOUT, 0.95),
        (TABLE_LAYOUT, 0.9),
    ],
    ids=["same", "blog", "in a form", "portal", "plain"],
)
def test_exact_match_rate_on_unseen_pages_and_layouts(labeller, layout, least_exact):
    html_pages, expected = zip(*generate_pages(layout, 200, seed=1))
    assert (
        np.mean(np.array(extract_main_texts(html_pages, labeller)) == expected)
        >= least_exact
    )


def test_block_classification_depends_on_page_context(labeller):
    block, article = (random_text(random.Random(seed), 30) for seed in (1, 2))
    pages = [f"<p>{block}", f"<p>{block}</p><article><h1>Title</h1><p>{article}"]
    assert extract_main_texts(pages, labeller) == [block, f"Title\n{article}"]


def test_extract_text_handles_edge_case_pages(labeller):
    (long_page,), (short_page,) = generate_pages(
        SEMANTIC_LAYOUT, 1, seed=2, paragraphs=12_000
    ), generate_pages(SEMANTIC_LAYOUT, 1, seed=3)
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, "<p> <script>x", ""),
        (4, *long_page),
        *[(None, *short_page)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df([row[:2] for row in rows], SCHEMA), "text"
    )
    extracted_df = extract_text(pages_df, labeller)
    assert_conflicting_columns_preserved(extracted_df)
    assert_rows_equal(extracted_df.select("page_id", "html", "text"), rows)
    assert (
        extract_text(pages_df.limit(0), fit_labeller(create_df([], SCHEMA))).collect()
        == []
    )
