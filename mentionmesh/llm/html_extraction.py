"""Extract the main text of web pages by classifying their DOM nodes with boosted trees.

The model predicts the log-odds that each node is or contains main content. These predictions can
conflict, so each page is decoded jointly: the result is the most likely selection in which every
selected node's parent is also selected. A long comment is then dropped along with its section, and a
short line is kept along with its article.
"""

from __future__ import annotations

from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length, octet_length

from mentionmesh.llm.boosting import BoostedTrees
from mentionmesh.llm.dom import DomForest, extract_node_features
from mentionmesh.llm.layouts import generate_labelled_layouts
from mentionmesh.llm.tables import sample_rows
from mentionmesh.llm.words import sliced_arrow_udf


def train_extractor(
    pages: DataFrame,
    labelled_pages: DataFrame | None = None,
    max_sample_pages: int = 200,
    max_sample_page_bytes: int = 256 * 1024,
    num_layouts: int = 700,
) -> BoostedTrees:
    """Fit the node classifier on ``num_layouts`` random layouts filled with text sampled from ``pages``.

    ``labelled_pages`` adds real pages whose ``html`` marks its main content with ``dom.LABEL_ATTRIBUTE``.
    At most ``max_sample_pages`` pages of up to ``max_sample_page_bytes`` are collected from each DataFrame.
    """

    def sample_html(df: DataFrame) -> list[str]:
        within_size_limit = octet_length("html") <= max_sample_page_bytes
        return [
            row.html
            for row in sample_rows(
                df.select("html"), ["html"], max_sample_pages, within_size_limit
            )
        ]

    sample_forest = DomForest(sample_html(pages))
    text_blocks = list(
        compress(
            sample_forest.texts, (sample_forest.sizes > 0) & (sample_forest.links == 0)
        )
    )
    forest = DomForest(
        generate_labelled_layouts(text_blocks, num_layouts)
        + ([] if labelled_pages is None else sample_html(labelled_pages))
    )
    has_text = forest.subtree_sums(forest.sizes) > 0
    return BoostedTrees.fit(
        extract_node_features(forest)[:, has_text], forest.labels()[has_text]
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add ``text``, the main content of ``html``, and ``n_chars``, its length in code points.

    Blocks are joined with newlines, HTML entities are decoded and whitespace is collapsed. Scripts,
    styles and hidden elements are excluded. Malformed markup is parsed on a best-effort basis. Null or
    empty HTML and pages without main content yield an empty string. If ``model`` is omitted, one is
    trained on ``pages``.
    """
    extract_udf = sliced_arrow_udf(
        partial(main_texts, model=model or train_extractor(pages)), "STRING"
    )
    return pages.withColumn("text", extract_udf("html")).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    forest = DomForest(pages.to_pylist())
    is_main_text = (
        decode_tree(forest, model.margins(extract_node_features(forest)))
        & (forest.sizes > 0)
    ).tolist()
    page_bounds = pairwise(forest.page_offsets.tolist())
    return pa.array(
        [
            "\n".join(compress(forest.texts[start:end], is_main_text[start:end]))
            for start, end in page_bounds
        ],
        pa.string(),
    )


def decode_tree(forest: DomForest, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds while including all roots and each selected node's parent."""
    gains = margins.astype(float)
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parents[level], np.maximum(gains[level], 0))
    is_selected = (gains > 0) | (forest.depths == 0)
    for level in forest.levels:
        is_selected[level] &= is_selected[forest.parents[level]]
    return is_selected
