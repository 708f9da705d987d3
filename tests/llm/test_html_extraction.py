"""All pages in this module are synthetic test data."""

import random
from itertools import compress, product

import numpy as np
import pytest

from laneledger.llm import crf
from laneledger.llm.html_blocks import parse_page
from laneledger.llm.html_extraction import (
    bundled_pages,
    extract,
    label_by_markup,
    main_text,
    train,
)
from laneledger.llm.html_features import extract_features
from laneledger.llm.html_layouts import compose_page
from tests.llm.corpora import sort_rows, physical_plan, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_BLOCKS = [
    "A harbour reopens",
    prose(1, 35),
    "Yes.",
    "What comes next",
    prose(2, 30),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p><b>{}<br>".format(
    *ARTICLE_BLOCKS
)
BODY_HTML = ARTICLE_HTML.partition("</h1>")[2]
LINKS_HTML = "<ul>" + "<li><a href='/a'>Some link</a></li>" * 4 + "</ul>"
COMMENT_HTML = f"<p>{prose(3, 35)}</p><p>{prose(4, 35)}</p>"

# Hand-written layouts that the model was not trained on. Each wraps the same article.
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"<header><h1>The Gazette</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"</article><aside><h3>About</h3>{COMMENT_HTML}</aside></main><footer><p>{prose(5, 20)}</p></footer>",
    "named": f"<div id='top'>{LINKS_HTML}</div><div class='cookieBar'>{prose(6, 20)}</div>"
    f"<div class='entry-content'>{ARTICLE_HTML}</div><div id='sidebar'>{COMMENT_HTML}</div>"
    "<div class='site-footer'>Made by nobody.</div>",
    "opaque": f"<div class='x1'>{LINKS_HTML}</div><div class='x2'>{ARTICLE_HTML}</div>"
    f"<div class='x3'><h3>More</h3>{LINKS_HTML}</div><div class='x4'>&copy; Nobody</div>",
    "long comments": f"<article>{ARTICLE_HTML}</article><section id='comments'><h2>9 comments</h2>"
    + f"<article class='comment'><div class='text'>{COMMENT_HTML}</div></article>" * 9
    + "</section>",
    "inserts": f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{prose(7, 20)}</div><h2>')}"
    f"<form><p>{prose(8, 12)}</p><label>Mail</label><input><button>Go</button></form>"
    f"<div class='comments'>{COMMENT_HTML}</div></article>",
    "wrapped": f"<body class='has-sidebar'><div class='content-sidebar-wrap'><article><header><h1>"
    f"{ARTICLE_BLOCKS[0]}</h1></header><div class='post-body'>{BODY_HTML}</div></article>"
    f"<aside>{LINKS_HTML}</aside>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><section><h2>More</h2>"
    + f"<article><h3><a href='/b'>Another story</a></h3><p>{prose(9, 20)}</p></article>"
    * 3,
    "misleading names": f"<article class='tag-social comments-open'>{ARTICLE_HTML}</article>"
    f"<div class='x9'>{COMMENT_HTML * 4}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}"
    "<tr><td>&copy; Nobody <a href=/>Imprint</a></table>",
    "line breaks": f"<table><tr><td>The Gazette<tr><td>{LINKS_HTML}<td><h1>{ARTICLE_BLOCKS[0]}</h1>"
    f"{'<br><br>'.join(ARTICLE_BLOCKS[1:])}<td>{prose(10, 20)}<tr><td>&copy; Nobody</table>",
    "comments under a caption": f"{LINKS_HTML}{ARTICLE_HTML}<h3>2 Comments</h3>{COMMENT_HTML}",
    "divisions": f"<title>{ARTICLE_BLOCKS[0]}</title><div class=k1>{LINKS_HTML}</div><div class=k2>"
    f"<div class=title>{'</div><div class=k3>'.join(ARTICLE_BLOCKS)}</div></div><div class=k4>"
    + f"<div class=k5><a href=/u>Someone</a> {prose(11, 35)}</div>" * 4,
    "halves": f"{LINKS_HTML}<div class=q1>"
    + ARTICLE_HTML.replace(
        "<h2>", f"</div><div class=ad>{prose(12, 20)}</div><div class=q1><h2>"
    )
    + "</div><div>&copy; Nobody</div>",
}


@pytest.fixture(scope="module")
def model(spark):
    return train(bundled_pages(spark))


def extract_block_texts(html):
    return [block.text for block in parse_page(html).blocks]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt; </p>", ["a bc &A<p>"]),
        ("<div>a<p>b<p>c</div>d</span></div>e", ["a", "b", "c", "de"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- b -->c",
            ["ac"],
        ),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<svg><text>f</text></svg>", ["ae"]),
        ("<![odd]>a<![if x]>b<p", ["ab"]),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert [text.removesuffix("<p") for text in extract_block_texts(html)] == expected


def test_crf_decoding_and_likelihood_match_brute_force():
    rng = random.Random(5)
    features = [rng.sample("abcd", 2) for _ in range(7)]
    chain = crf.LabelledSequence(
        features, rng.choices(range(2), k=7), rng.choices([False, True], k=7)
    )
    singleton = crf.LabelledSequence([list("abcd")], [0], [True])
    likelihood = crf.LogLikelihood([singleton, chain], 2)
    params = np.array([rng.gauss(0, 2) for _ in range(likelihood.size)])
    weights, transitions = likelihood.split(params)
    model = crf.ChainModel(
        dict(zip(likelihood.names, weights.tolist())), transitions.tolist()
    )

    def score(sequence, labels):
        emission_score = sum(
            model.weights[name]
            for item in compress(sequence.features, labels)
            for name in item
        )
        steps = zip(sequence.links[1:], labels, labels[1:])
        return emission_score + sum(
            model.transitions[link_type][a][b] for link_type, a, b in steps
        )

    def enumerate_labellings(sequence):
        return product([False, True], repeat=len(sequence.labels))

    def log_probability(sequence):
        scores = [score(sequence, labels) for labels in enumerate_labellings(sequence)]
        return score(sequence, sequence.labels) - np.logaddexp.reduce(scores)

    best_labels = max(
        enumerate_labellings(chain), key=lambda labels: score(chain, labels)
    )
    assert model.decode(chain.features, chain.links) == list(best_labels)
    value, gradient = likelihood.value_and_gradient(params)
    assert value == pytest.approx(log_probability(singleton) + log_probability(chain))
    deltas = 1e-6 * np.eye(len(params))
    perturbed_values = [
        likelihood.value_and_gradient(params + delta)[0] for delta in deltas
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_values) - value) / 1e-6, abs=1e-4
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model).split("\n\n") == ARTICLE_BLOCKS


def test_heading_scope_ends_at_next_same_level_heading_or_container_end():
    html = "<div><h1>a</h1><h2>Related</h2><h3>b</h3><h2>c</h2><h2>Comments (1)</h2><p>d</div>e"
    features = extract_features(parse_page(html)).features
    sections = (None, "sidebar", "sidebar", None, "comments", "comments", None)
    assert all(
        f"announced={section}" in block
        for section, block in zip(sections, features, strict=True)
    )


def test_precision_and_recall_on_held_out_pages(model):
    true_positives = predicted_count = expected_count = 0
    for html, expected in map(compose_page, range(10_000, 10_300)):
        blocks = set(main_text(html, model).split("\n\n"))
        expected = set(expected.split("\n\n"))
        true_positives += len(blocks & expected)
        predicted_count += len(blocks)
        expected_count += len(expected)
    assert (
        true_positives / predicted_count > 0.97
        and true_positives / expected_count > 0.97
    )


def test_labels_only_pages_with_unambiguous_markup(spark):
    rows = [(1, None, html) for html in (*LAYOUTS.values(), LAYOUTS["semantic"], None)]
    labelled_rows = label_by_markup(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    expected = [
        (LAYOUTS[name], "\n\n".join(ARTICLE_BLOCKS))
        for name in ("misleading names", "semantic")
    ]
    assert sort_rows(labelled_rows) == expected


def test_extracts_edge_case_pages_without_shuffle(spark, model):
    paragraphs = [prose(seed, 30) for seed in range(3000)]
    cases = [
        (1, "u", None, ""),
        (1, "u", "", ""),
        (None, None, f"<nav>{LINKS_HTML}</nav>", ""),
        (2, "u", "<div>" * 20_000 + ARTICLE_HTML, "\n\n".join(ARTICLE_BLOCKS)),
        (3, "u", f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
    ] * 2
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    extracted_df = extract(with_conflicting_columns(pages, "text"), model)
    assert sort_rows(extracted_df.collect()) == sort_rows((*c[:2], c[3]) for c in cases)
    assert "Exchange" not in physical_plan(extracted_df)


def test_handles_empty_input(spark, model):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    assert extract(pages, model).collect() == []
    assert main_text(ARTICLE_HTML, train(label_by_markup(pages))) == ""
