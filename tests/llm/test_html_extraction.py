"""Test main-text extraction on layouts not seen during training. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionmesh.llm import queries
from mentionmesh.llm.boosting import BoostedTrees
from mentionmesh.llm.dom import DomForest, extract_node_features
from mentionmesh.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    main_texts,
    train_extractor,
)
from mentionmesh.llm.layouts import generate_labelled_layouts
from tests.llm.corpora import (
    ARTICLE_HTML,
    PAGES_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, rows

A, B, C, D = (" ".join(generate_text(seed, 45).split()) for seed in "ABCD")
MENU = "".join(f'<li><a href="/{i}">Item {i}</a>' for i in range(5))
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article><h1>Title</h1><p>{A}
        <aside>{C}</aside><p>Yes.<p>{B}</article><section id="comments"><h2>Replies</h2><article><p>{C}<p>{D}</article>
        </section></main><form><p>{D}</p><button>Send</button></form><footer>{C}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="cookie-notice"><p>{C}</p></div><div class="topMenu"><ul>{MENU}
        </ul></div><div class="post"><h1>Title</h1><div class="entry-content"><p>{A}</p><div class="ad-slot">{D}</div>
        <p>Yes.</p><p>{B}</p></div></div><div class="comment-list"><div class="text"><p>{C} {D} {C}</p></div></div>
        <div class="sidebar"><p>{D}</p></div><div class="site-footer">All ours</div></div>""",
    "unnamed": f"""<div><div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p></div>
        <div><a href="/">About</a> | <a href="/">Terms</a></div></div>""",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><h1>Title</h1><p>{A}<p>Yes.<p>{B}</table>
        <div><a href="/">About</a> | <a href="/">Terms</a></div>""",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_extractor(spark.read.parquet(f"{small_dir}/pages.parquet"))


def blocks(html):
    return [text for text in DomForest([html]).texts if text]


def test_job_extracts_article_text(spark, corpus_dir):
    actual = rows(queries.page_texts(spark, corpus_dir))
    pages = stored(corpus_dir, "pages", "page_id", "url", "html")
    texts = {
        (page_id, url): text
        for page_id, url, text, n_chars in actual
        if n_chars == len(text)
    }
    assert len(actual) == len(pages)
    for page_id, url, html in pages:
        if article := re.search(
            "<article>(.*?)(?:</article>|$)", html or "<article>", re.DOTALL
        ):
            parts = (
                " ".join(unescape(part).split())
                for part in re.split("<[^>]*>", article[1].replace("<b>", ""))
            )
            assert texts[page_id, url] == "\n".join(filter(None, parts))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert main_texts(pa.array([LAYOUTS[layout]]), model).to_pylist() == [
        f"Title\n{A}\nYes.\n{B}"
    ]


def test_accuracy_on_held_out_layouts(model):
    forest = DomForest(
        generate_labelled_layouts(
            [generate_text(i, 5 + i) for i in range(80)], 300, seed=1
        )
    )
    is_correct = (
        decode_tree(forest, model.margins(extract_node_features(forest)))
        == forest.labels()
    )
    assert is_correct[forest.sizes > 0].mean() > 0.97


def test_preserves_extra_columns(spark, model):
    pages_df = with_conflicting_columns(
        make_df(spark, [(1, None, ARTICLE_HTML)], PAGES_SCHEMA)
    )
    assert_conflicting_columns_preserved(extract_main_text(pages_df, model))


def test_decode_tree_finds_optimal_consistent_labeling():
    forest = DomForest(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    labelings = [
        np.array((True, *labels))
        for labels in product([False, True], repeat=len(forest.parents) - 1)
    ]
    consistent_labelings = [
        labels for labels in labelings if (labels[forest.parents] >= labels).all()
    ]
    for margins in np.random.default_rng(0).normal(size=(50, len(forest.parents))):
        assert (
            decode_tree(forest, margins)
            == max(consistent_labelings, key=lambda labels: margins @ labels)
        ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3, 4000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = BoostedTrees.fit(features[:, :2000], labels[:2000], trees=15, depth=3)
    assert ((trees.margins(features[:, 2000:]) > 0) == labels[2000:]).mean() > 0.95


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<title>t</title><script>a = "</p>" < 1</script><style>p {}</style><!-- <p>x --><p>y',
            ["y"],
        ),
        (
            "<P>a &amp;lt; <B>b</B>c&#233;&nbsp;\n d<br>e<p>1 < 2 > 0",
            ["a &lt; bcé d", "e", "1 < 2 > 0"],
        ),
        ('<p title="a > b">c</div></span>d</p>e<img alt=f', ["cd", "e"]),
        (
            '<div hidden><p>a</div><p>b <span style="display: none">c<span>d</span>e</span>f',
            ["b f"],
        ),
    ],
)
def test_parses_visible_text_blocks(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize(
    "tag",
    ["svg", "video", "audio", "canvas", "object", "select", "noscript", "template"],
)
@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div><{0} src=x></div><article>a</article>", ["a"]),
        ("<div><{0}>x</div><p>a</p><{0}>y</{0}><p>b", ["a", "b"]),
        ("<p>a <span><{0}><span>x</span>y</span>b", ["a b"]),
        ('<div><{0}><script>"</div>"</script><!-- </div> -->x</div>a', ["a"]),
        ("<ul><li>a<{0}>x<li>b</ul>", ["a", "b"]),
        ("<body><{0}>x<article>a</article></body>", ["a"]),
        ("<p>a <{0}><{0}><p>x</p></{0}>y</{0}>b", ["a b"]),
    ],
)
def test_parses_text_after_unclosed_or_nested_embedded_elements(tag, html, expected):
    assert blocks(html.format(tag)) == expected


def test_skips_fallback_content_and_unclosed_raw_text():
    assert blocks("<div><video><div>x</div><p>y</div>a<div><script></div><p>z") == ["a"]


@pytest.mark.parametrize(
    "unit", ["<svg>", "<video><div>", "<div><video></div>", "<p><div><video></p>"]
)
def test_parses_block_after_many_unclosed_elements(unit):
    assert blocks(unit * 20_000 + "<p>x") == ["x"]


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", '<a b="', "<!--", "<span class=ad>", "</p>", "&#"]
)
def test_parses_pathological_markup_in_one_pass(unit):
    assert blocks("x<br>" + unit * 50_000)[0] == "x"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <h1> <nav> <svg> < > = ' x &".split()
        )
    )
)
def test_arbitrary_markup_returns_non_null_text(model, fragments):
    assert main_texts(pa.array(["".join(fragments)]), model).null_count == 0
