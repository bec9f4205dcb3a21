"""All pages in these tests, including their notices and reader comments, are synthetic."""

import html
import re

import numpy as np
import pytest

from tests.llm.corpus import make_text, collect_sorted_rows
from wakeline.llm import main_text, queries
from wakeline.llm.html_layouts import Layout
from wakeline.llm.html_leaves import Page, extract_leaf_features
from wakeline.llm.sequence_labeller import SequenceLabeller

PAGE_SCHEMA = "page_id long, url string, html string, text string"
FIRST, SECOND, THIRD = (make_text(seed, 60) for seed in range(3))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World news", "Sport", "About us")
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND} <a href='/'>see</a>.</p>{{}}<p>{THIRD}</p>"
COMMENTS_HTML = "".join(
    f"<div{{0}}><b>user{seed}</b><p>{make_text(seed, 50)}</p></div>"
    for seed in range(5, 8)
)
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>
        {ARTICLE_HTML.format("<aside>Also read this other story of ours</aside>")}</article>
        <section id="comments"><h3>3 comments</h3>{COMMENTS_HTML.format("")}<form><label>Name</label></form></section></main>
        <aside><p>{make_text(9, 40)}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "class names": f"""<div class="cookie-banner"><p>We use cookies to improve this site.</p><button>OK</button></div>
        <div id="topMenu"><ul>{NAV_LINKS_HTML}</ul></div><div class="wrap"><div class="post-body">
        {ARTICLE_HTML.format('<div class="ad-slot">Buy two and get a third for free</div>')}</div>
        <div class="comments">{COMMENTS_HTML.format(' class="comment"')}</div></div><div class="footer">Imprint</div>""",
    "no hints": f"""<div class="a1"><ul>{NAV_LINKS_HTML}</ul></div><div class="b2">{ARTICLE_HTML.format("")}</div>
        <div class="c3">{COMMENTS_HTML.format(' class="d4"')}</div><div class="e5">&copy; 2020 Some site</div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML.format("")}<tr><td>&copy; 2020 Some site</table>""",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return main_text.fit_block_labeller(spark.createDataFrame([], PAGE_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    network = SequenceLabeller(
        {n: w.astype(float) for n, w in SequenceLabeller.random(4, 3).weights.items()}
    )
    inputs = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def compute_loss(name, delta):
        logits = SequenceLabeller(
            network.weights | {name: network.weights[name] + delta}
        ).logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert np.sum(gradient * delta) == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-4
        )


def test_packed_sequence_logits_match_reference_bilstm():
    rng = np.random.default_rng(1)
    lengths = [3, 0, 6, 1, 3]
    network = SequenceLabeller.random(4, 3)
    inputs = rng.normal(size=(sum(lengths), 4))
    weights = network.weights

    def run_lstm(embeddings, direction):
        cell = hidden = np.zeros(3)
        for embedding in embeddings:
            gates = (
                embedding @ weights["input"][direction]
                + hidden @ weights["recurrent"][direction]
            )
            gates += weights["gate_bias"][direction, 0]
            input_gate, forget_gate, output_gate = np.split(
                1 / (1 + np.exp(-gates[:9])), 3
            )
            cell = forget_gate * cell + input_gate * np.tanh(gates[9:])
            yield (hidden := output_gate * np.tanh(cell))

    expected = []
    for sequence in np.split(
        np.tanh(inputs @ weights["embed"] + weights["embed_bias"]),
        np.cumsum(lengths)[:-1],
    ):
        timesteps = zip(
            sequence,
            run_lstm(sequence, 0),
            list(run_lstm(sequence[::-1], 1))[::-1],
            strict=True,
        )
        expected += [
            (np.concatenate(features) @ weights["output"] + weights["output_bias"])[0]
            for features in timesteps
        ]
    assert network.logits(inputs, np.array(lengths)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>un<b>believ</b>able <i>a</i> <i>b</i><br>next<P>last",
            ["unbelievable a b", "next", "last"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; 1 < 2\n\t x</p>",
            ["<b> &amp; é\U0001f600 1 < 2 x"],
        ),
        (
            '<script>a = "</p>"</SCRIPT><!-- <p>no --><a title="a > b">yes</a></div><style>p{',
            ["yes"],
        ),
        ("<div>" * 50_000 + f"deep&#{'9' * 5000};<a href='", ["deep\ufffd"]),
    ],
    ids=["inline", "references", "hidden", "deep"],
)
def test_html_parsing_matches_browser_behaviour(markup, blocks):
    page = Page(markup)
    assert page.blocks([1] * len(extract_leaf_features([page]))) == blocks


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, name):
    assert main_text.extract_page_texts([LAYOUTS[name]], labeller) == [
        f"A title {FIRST} Part two {SECOND} see. {THIRD}"
    ]


@pytest.mark.parametrize(
    "opening",
    ['span class="advert"', 'a class="sponsored" href="/"', 'b style="display: none"'],
)
def test_removes_inline_ad_and_keeps_surrounding_paragraph(labeller, opening):
    ad_html = f"<{opening}>Buy cheap <i>pills</i> now</{opening.split()[0]}>"
    page = f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><article><h1>A title</h1><p>{FIRST} {ad_html} {SECOND}</p><p>{THIRD} {ad_html}</p>"
    assert main_text.extract_page_texts([page], labeller) == [
        f"A title {FIRST} {SECOND} {THIRD}"
    ]


def test_training_sample_is_limited_only_by_parameters(spark, monkeypatch):
    monkeypatch.setattr(
        main_text, "train_block_labeller", lambda sample, *_: sorted(map(len, sample))
    )
    pages = spark.createDataFrame(
        [(size, "u", "x" * size, "x") for size in (10, 20, 20, 1_000_000)], PAGE_SCHEMA
    )
    assert main_text.fit_block_labeller(pages) == [10, 20, 1_000_000]
    assert main_text.fit_block_labeller(pages, max_bytes=1000) == [10, 20]


def test_accuracy_on_held_out_layouts(labeller):
    layouts = (
        Layout(make_text(0, 2000).split(), seed).page()
        for seed in range(10_000, 10_200)
    )
    pages, labels = zip(*map(main_text.labelled_page, layouts), strict=True)
    logits = labeller.logits(
        extract_leaf_features(pages),
        np.array([len(page_labels) for page_labels in labels]),
    )
    assert np.mean((logits > 0) == np.concatenate(labels)) > 0.98


def test_extracts_articles_from_sample_pages(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    result = queries.page_texts(spark, sf_dir).join(
        queries.table(spark, sf_dir, "pages"), "page_id"
    )
    for page in result.toArrow().to_pylist():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        assert page["text"] == " ".join(html.unescape(article).split())


def test_handles_edge_case_rows_and_empty_input(spark, labeller):
    long_html = f"<nav><a>menu</a></nav><article>{f'<p>{FIRST}' * 5000}</article>"
    short_row = (3, "u", "<article><p>\U0001f600 and more</p></article>", "x")
    rows = [
        (1, None, None, "x"),
        (2, "u", "<script>x</script>", "x"),
        short_row,
        short_row,
        (None, "u", long_html, "x"),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "'x' AS n_chars", "'x' AS draw", "'x' AS `a.b`"
    )
    result = main_text.extract_main_text(pages, labeller)
    expected = [(1, 0), (2, 0), (3, 10), (3, 10), (None, 5000 * (len(FIRST) + 1) - 1)]
    assert collect_sorted_rows(result, "page_id", "n_chars") == expected
    assert main_text.extract_main_text(
        spark.createDataFrame([], PAGE_SCHEMA), labeller
    ).isEmpty()


@pytest.mark.parametrize("bias, text", [(0, ""), (0.001, "On the fence")])
def test_block_with_zero_logit_is_excluded(bias, text):
    constant_labeller = SequenceLabeller.random(main_text.VECTOR_SIZE, hidden=4)
    (
        constant_labeller.weights["output"][:],
        constant_labeller.weights["output_bias"][:],
    ) = (0, bias)
    assert main_text.extract_page_texts(["<p>On the fence</p>"], constant_labeller) == [
        text
    ]
