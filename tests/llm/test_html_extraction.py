"""Tests for main-content extraction from HTML. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import jobs
from matchframe.llm.html_blocks import NUM_FEATURES, blocks_of, vectors_of
from matchframe.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    predict_main_blocks,
)
from matchframe.llm.lstm import BiLstm, Example, train
from matchframe.llm.page_layouts import SyntheticPage
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id, random_text, table

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_BLOCKS = [
    "River levels fall after a wet spring",
    "The river that flooded the lower town in April has returned to its bed, and crews began to clear the "
    "mud from the market square on Monday morning.",
    "Engineers say that the old wall held better than they had feared. They will still ask the council for "
    "money to raise it by half a metre before next winter.",
    "Shops are expected to open again next week.",
]
BODY = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_BLOCKS[1:]
)
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/'>{name}</a>" for name in ("Home", "Town", "Sport", "About us")
    )
    + "</ul>"
)
COMMENT_HTML = "<b>Kim</b><p>I have lived by that wall for thirty years and never saw the water so high.</p>"
PAGE_LAYOUTS = {
    "tags": f"""<header><h1>The Gazette</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>Filed under weather</footer></article><section id="comments"><article>{COMMENT_HTML}</article></section>
        </main><aside><h3>Most read</h3>{LINKS}</aside><form><label>Your mail</label></form><footer>© 2024</footer>""",
    "names": f"""<body class="has-sidebar"><div class="cookieNotice">We use cookies to count our visitors.</div>
        <div id="main-menu">{LINKS}</div><div class="page with-sidebar"><div class="post-body">{BODY}
        <div class="ad_slot">Boots at half price, this week only.</div></div><div class="comment">{COMMENT_HTML}</div>
        <div role="complementary"><p>Our paper has served the town since 1890.</p></div></div>""",
    "a frame": f"""<form><div id="content"><div>{LINKS}</div><div>Boots at half price, this week only.</div>
        <article>{BODY}</article><div><h3>Readers say</h3><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div></div></form>""",
    "nothing": f"""<div><a href="/">The Gazette</a></div><div>{LINKS}</div><div><div>{BODY}</div>
        <div><h3>Most read</h3>{LINKS}</div></div><div>© 2024 The Gazette</div>""",
}


def make_pages(spark, rows):
    return table(spark, rows, PAGE_SCHEMA)


def extract_block_texts(markup):
    return [block.text for block in blocks_of(markup)]


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(make_pages(spark, []))


def reference_scores(network, inputs):
    """Score a single sequence with the standard bidirectional LSTM equations."""
    embedded = np.tanh(inputs @ network.embedding + network.embedding_bias)
    scores = embedded @ network.read_input + network.read_bias
    for direction, timesteps in enumerate(
        [range(len(inputs)), reversed(range(len(inputs)))]
    ):
        cell = hidden = np.zeros(embedded.shape[1])
        for t in timesteps:
            preactivation = (
                embedded[t] @ network.from_input[direction]
                + hidden @ network.from_state[direction]
            )
            *gates, candidate = np.split(
                preactivation + network.gate_bias[direction, 0], 4
            )
            forget_gate, input_gate, output_gate = (
                1 / (1 + np.exp(-gate)) for gate in gates
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            scores[t] += hidden @ network.read_states[direction, 0]
    return scores


def test_batched_scores_match_per_sequence_reference():
    network = BiLstm.untrained(5, 4, seed=1)
    lengths = np.array([3, 0, 7, 1, 7])
    inputs = np.random.default_rng(0).normal(size=(lengths.sum(), 5))
    expected = [
        reference_scores(network, sequence)
        for sequence in np.split(inputs, np.cumsum(lengths)[:-1])
    ]
    assert network.scores(inputs, lengths) == pytest.approx(np.concatenate(expected))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    network = BiLstm(
        *(weights.astype(float) for weights in BiLstm.untrained(3, 2, seed=1))
    )
    batch = rng.normal(size=(12, 3)), lengths, rng.choice([0, 1, np.nan], 12)
    loss, gradients = network.loss_and_gradient(*batch)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            assert (
                network.loss_and_gradient(*batch)[0] - loss
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-6)
            weights[index] -= 1e-7


def test_learns_labels_that_require_bidirectional_context():
    def make_span_example(seed):
        start, end = sorted(np.random.default_rng(seed).choice(20, 2, replace=False))
        inputs = np.zeros((20, 2), np.float32)
        inputs[start, 0] = inputs[end, 1] = 1
        return Example(inputs, np.float32([start < t < end for t in range(20)]))

    network = train(
        [make_span_example(seed) for seed in range(100)], units=8, steps=300
    )
    for inputs, labels in map(make_span_example, range(100, 150)):
        assert list(network.scores(inputs, np.array([20])) > 0) == list(labels)


def test_blocks_match_browser_rendering():
    assert extract_block_texts(
        "<title>T</title><p>a<b>b</b> <i>c</i><br>d\n\t e<p>f &amp;amp; &#x1F642;&nbsp;&lt;p&gt;"
    ) == ["ab c d e", "f &amp; 🙂 <p>"]
    assert extract_block_texts(
        "a<script>x('</p>')</script><style>p{}</style><!-- c -->b<p hidden>h</p>c<hr>d"
    ) == ["ab", "c", "d"]
    assert extract_block_texts(
        "</div><ul><li>1<li><b>2</ul>3 < 4<table><td>5<td>6<tr><td>7"
    ) == ["1", "2", "3 < 4", "5", "6", "7"]
    page_regions = [
        block.parts()
        for block in blocks_of(
            "<article><header><h1>a</h1>b</header><p class=ad>c<p>d</article>e"
        )
    ]
    assert page_regions == [
        {"article"},
        {"article", "header"},
        {"article", "advert"},
        {"article"},
        set(),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- --> p b div li script svg h1 & &# ; x = ' \0 é".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_produces_finite_features(fragments):
    blocks = blocks_of("".join(fragments))
    assert (
        vectors_of(blocks).shape == (len(blocks), NUM_FEATURES)
        and np.isfinite(vectors_of(blocks)).all()
    )


@pytest.mark.parametrize("marked_by", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(labeller, marked_by):
    assert predict_main_blocks(labeller, [blocks_of(PAGE_LAYOUTS[marked_by])]) == [
        ARTICLE_BLOCKS
    ]


def test_high_precision_and_recall_on_held_out_layouts(labeller):
    held_out = [SyntheticPage(seed) for seed in range(10**6, 10**6 + 300)]
    predictions = predict_main_blocks(
        labeller, [blocks_of(page.html) for page in held_out]
    )
    true_positives = sum(
        len(page.article.intersection(predicted))
        for page, predicted in zip(held_out, predictions)
    )
    assert true_positives > 0.98 * sum(
        map(len, predictions)
    ) and true_positives > 0.98 * sum(len(page.article) for page in held_out)


def test_ground_truth_labels_override_markup_cues(spark):
    def make_labelled_page(page_id):
        target_text = random_text(page_id, 3 + page_id % 9)
        return (
            page_id,
            None,
            f"<article><p>{random_text(-page_id - 1, 30)}</article><aside><pre>{target_text}</pre></aside>",
            target_text,
        )

    labelled_df = table(
        spark, map(make_labelled_page, range(60)), f"{PAGE_SCHEMA}, wanted string"
    )
    model = fit_block_labeller(
        labelled_df.filter("page_id < 40"), "wanted", practice_pages=0, steps=60
    )
    assert [
        row[2] for row in collect_sorted_tuples(extract_main_text(labelled_df, model))
    ] == [make_labelled_page(n)[3] for n in range(60)]


@pytest.mark.parametrize(
    "ending, text",
    [
        ("<a href='/next", "kept"),
        ("<!-- hidden <b>remark</b>", "kept"),
        ("</sp", "kept"),
        (" by R&amp", "kept by R&"),
        (" if a <", "kept if a <"),
    ],
)
def test_truncated_page_keeps_text_without_leaking_markup(ending, text):
    assert [block.text for block in blocks_of(f"<p>kept{ending}")] == [text]


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "<!--", "</", "<?"])
def test_parses_unterminated_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert [block.text for block in blocks_of(f"<p>kept{opening * 40_000}")] == ["kept"]
    # Rescanning the input from each opening delimiter would take minutes.
    assert time.process_time() - start_time < 10


def test_decodes_character_references_of_any_length():
    zeros, ones = "0" * 5000, "1" * 5000
    (block,) = blocks_of(
        f"<p title='&#{ones};'>&#{zeros}65; &#{ones}; &#{zeros}; &#x{zeros}42; &#{zeros}128578"
    )
    assert block.text == "A \ufffd \ufffd B 🙂"


def test_replaces_invalid_utf8_bytes(spark):
    latin1_bytes = (
        PAGE_LAYOUTS["tags"].replace("Shops", "Cafés").encode("latin-1", "replace")
    )
    page_df = spark.range(1).selectExpr(
        "id AS page_id",
        "'latin' AS url",
        f"string(unhex('{latin1_bytes.hex()}')) AS html",
    )
    assert extract_main_text(page_df).first().text == " ".join(ARTICLE_BLOCKS).replace(
        "Shops", "Caf\ufffds"
    )


def test_handles_edge_case_rows(spark, labeller):
    long_article_blocks = [f"{random_text(seed, 40)}." for seed in range(16_000)]
    rows = [
        (None, None, PAGE_LAYOUTS["tags"]),
        (1, "null", None),
        (2, "empty", ""),
        (3, "no article", f"<nav>{LINKS}</nav><script>let cut = '"),
        (4, "twice", PAGE_LAYOUTS["names"]),
        (4, "twice", PAGE_LAYOUTS["names"]),
        (
            5,
            "5 MB",
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(long_article_blocks)}</article><footer>end</footer>",
        ),
        (6, "deep", f"{'<div>' * 20_000}<article>{BODY}"),
    ]
    pages_df = make_pages(spark, rows).selectExpr(
        "*",
        *(f"1 AS {name}" for name in [*CONFLICTING_COLUMNS, "text", "truth", "draw"]),
    )
    article_text = " ".join(ARTICLE_BLOCKS)
    expected = zip(
        rows,
        [
            article_text,
            "",
            "",
            "",
            article_text,
            article_text,
            " ".join(long_article_blocks),
            article_text,
        ],
    )
    assert [row[:3] for row in collect_sorted_tuples(extract_main_text(pages_df))] == [
        (*row[:2], text) for row, text in expected
    ]
    assert extract_main_text(pages_df.limit(0), labeller).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows = collect_by_id(jobs.page_texts(spark, sample_dir, examples=50), "page_id")
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        text = " ".join(html.unescape(article).split())
        assert rows[page.page_id][1:4] == (page.url, text, len(text))
