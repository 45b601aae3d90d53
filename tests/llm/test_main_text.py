"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from stationflow.llm.html_blocks import Page
from stationflow.llm.lstm import SequenceLabeller
from stationflow.llm.main_text import extract_main_text, train_labellers
from stationflow.llm.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    generate_text,
)

PAGE_SCHEMA = "page_id bigint, html string"
NAV_LINKS_HTML = '<a href="/">Start</a> <a href="/x">World</a> <a href="/y">Sport</a>'
TEASER_LIST_HTML = (
    '<ul><li><a href="/1">{teaser}</a></li><li><a href="/2">{teaser}</a></li></ul>'
)
# Hand-written layouts, independent of the page generator used to train the labeller.
LAYOUTS = {
    "semantic": f"<header><p>{{teaser}}</p><nav>{NAV_LINKS_HTML}</nav></header><main><article><h1>{{title}}</h1><p>{{first}}</p>"
    "<aside>{advert}</aside><h2>{subtitle}</h2><p>{second}</p></article><section id='comments'><h3>2 replies</h3>"
    "<article><p>{remark}</p></article><article><p>{other_remark}</p></article></section></main>"
    "<footer>{advert}</footer>",
    "class names": f"<div class='cookie-bar'>{{advert}}</div><div id='topNav'>{NAV_LINKS_HTML}</div><div class='wrap'>"
    "<div class='entry-content'><h1>{title}</h1><p>{first}</p><div class='ad-slot'>{advert}</div><h3>{subtitle}</h3>"
    f"<p>{{second}}</p></div><div class='sidebar'><p>{{remark}}</p>{TEASER_LIST_HTML}</div></div><div class='comment-list'>"
    "<div><b>Kim</b><p>{other_remark}</p></div></div><div class='site-footer'>&copy; {teaser}</div>",
    "no hints": f"<div class='c1'>{NAV_LINKS_HTML}</div><div class='c2'>{{advert}}</div><div class='c3'><h1>{{title}}</h1>"
    f"<p>{{first}}</p><h2>{{subtitle}}</h2><p>{{second}}</p></div><div class='c4'>{TEASER_LIST_HTML}</div><div class='c5'>"
    "<div><span>Kim</span><p>{remark}</p></div><div><span>Lou</span><p>{other_remark}</p></div></div>"
    "<form><label>Mail</label><input><button>Join</button></form><div class='c6'>&copy; {teaser}</div>",
    "table": f"<table><tr><td colspan=2>{NAV_LINKS_HTML}</td></tr><tr><td>{TEASER_LIST_HTML}</td><td><h1>{{title}}</h1>{{first}}<br><br>"
    "<b>{subtitle}</b><br>{second}</td></tr><tr><td colspan=2>&copy; {teaser}</td></tr></table>",
    "only divs": f"<div><div>{NAV_LINKS_HTML}</div><div><div>{{title}}</div><div>{{first}}</div><div>{{subtitle}}</div>"
    f"<div>{{second}}</div></div><div>{TEASER_LIST_HTML}</div><div>&copy; {{teaser}}</div></div>",
    "split article": f"<div class='c1'>{NAV_LINKS_HTML}</div><div class='c2'><h1>{{title}}</h1><p>{{first}}</p></div>"
    "<div class='c3'>{advert}</div><div class='c2'><h2>{subtitle}</h2><p>{second}</p></div><div>&copy; {teaser}</div>",
    "bare body": f"<div class='menu'>{NAV_LINKS_HTML}</div><H1>{{title}}</H1><P>{{first}}<H2>{{subtitle}}</H2><P>{{second}}"
    "<div class='newsletter'><p>{advert}</div><div id=footer>{teaser}</div>",
}


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "pages")


@pytest.fixture(scope="module")
def labellers(sample):
    return train_labellers(sample.filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b> <i>c</i>&amp;&#233;&nbsp;\n d<br>e<p>f", ["ab c&é d e", "f"]),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</SCRIPT>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div title='a > b'>1 < 2</div></span></div>x<a href='cut", ["1 < 2", "x"]),
        ("<ul><li>a<li>b</ul>c<script>never closed", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=range(6),
)
def test_pages_split_into_decoded_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    model = SequenceLabeller.untrained(4, width=5, state=3)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }

    def compute_loss(name: str, step: np.ndarray) -> float:
        model.weights[name] += step
        probabilities = model.probabilities(features, lengths)
        model.weights[name] -= step
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(features, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        ), name


def test_labeller_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(0)
    sequences = [
        (rng.random((rng.integers(4, 12), 1)) < 0.1).astype(np.float32)
        for _ in range(900)
    ]
    model = SequenceLabeller.untrained(1)
    model.fit(
        [(sequence, np.full(len(sequence), sequence.max())) for sequence in sequences]
    )
    one_hot = np.eye(9, dtype=np.float32)[:, [4]]
    probabilities = model.probabilities(
        np.concatenate([one_hot, 0 * one_hot]), np.array([9, 9])
    )
    assert (probabilities > 0.5).tolist() == [True] * 9 + [False] * 9


def test_extracts_exact_article_text_from_held_out_pages(sample, labellers):
    for source, text in collect_sorted_rows(
        extract_main_text(sample.filter("page_id % 2 = 1"), labellers), "html", "text"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        assert text == " ".join(html.unescape(article).split())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text_from_hand_written_layouts(spark, labellers, layout):
    word_counts = dict(
        title=6,
        first=70,
        subtitle=3,
        second=50,
        teaser=5,
        advert=14,
        remark=45,
        other_remark=20,
    )
    pages, expected = [], []
    for page_id in range(20):
        parts = {
            name: generate_text(100 * page_id + num_words, num_words, num_words)
            + "." * (num_words > 9)
            for name, num_words in word_counts.items()
        }
        head = f"<head><title>{parts['title']}</title></head>"
        pages.append((page_id, f"<html>{head}<body>{LAYOUTS[layout].format(**parts)}"))
        expected.append(
            (page_id, "{title} {first} {subtitle} {second}".format(**parts))
        )
    actual = collect_sorted_rows(
        extract_main_text(documents(spark, pages, PAGE_SCHEMA), labellers),
        "page_id",
        "text",
    )
    assert len({*actual} & {*expected}) >= 19


def test_extract_main_text_handles_edge_case_pages(spark, labellers):
    paragraphs = generate_text(0, 90_000, 30).splitlines()
    long_page = (
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "<html><body> </body>"),
        (3, long_page),
        (3, long_page),
    ]
    extracted_df = extract_main_text(documents(spark, rows, PAGE_SCHEMA), labellers)
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        *[(3, " ".join(paragraphs))] * 2,
    ]
    assert_passthrough_columns_preserved(extracted_df)


def test_training_and_extraction_handle_empty_input(spark):
    empty_df = documents(spark, [], PAGE_SCHEMA)
    assert (
        collect_sorted_rows(
            extract_main_text(empty_df, train_labellers(empty_df, composed_pages=20))
        )
        == []
    )
