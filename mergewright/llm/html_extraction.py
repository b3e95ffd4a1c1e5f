"""Main text extraction from web pages, using a minimum cut to remove boilerplate.

Each text block is a graph node. A logistic classifier uses the block's text and markup features to estimate
the log-odds that it is content, which set the capacity of its edge to the source or sink. Edges also connect
blocks that are consecutive or close in the element tree. The cut therefore keeps a short line inside an
article and drops a sentence inside a menu. Only invisible content is filtered out beforehand.
"""

from collections.abc import Iterator, Sequence
from math import log1p
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from mergewright.llm.arrays import Columns, to_strings
from mergewright.llm.frames import add_columns_from_text, map_batches
from mergewright.llm.html_blocks import HEADING_TAGS, Block
from mergewright.llm.html_layout import LayoutFeatures, Layout, ends_sentence
from mergewright.llm.logistic import fit_logistic
from mergewright.llm.min_cut import solve_min_cut

# The classifier's features and their default weights before training.
PRIOR_WEIGHTS = {
    "constant": -3.4,
    "log_length": 0.7,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.7,
    "is_heading": 1.2,
    "in_core": 3.4,
    "inside_article": 4.0,
    "outside_article": -4.0,
    "in_landmark": -12.0,
    "in_boilerplate": -11.0,
    "in_doubtful": -9.0,
    "in_cleared": -1.0,
}

_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())

# Edge weights: the cost of separating blocks that are consecutive, share a grandparent, or share a parent.
_ADJACENT, _COUSINS, _SIBLINGS = 0.2, 0.6, 1.5
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each page's ``html``, space-joined in page order.

    Character references are decoded and whitespace is collapsed. The text is empty if the HTML is null or has
    no content. Each result depends only on the row's HTML, so duplicate rows and null ids need no special
    handling, and empty input gives empty output. Pages are never truncated; time and memory are linear.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return {
            "text": [extract_page_text(html, weights) for html in to_strings(htmls)]
        }

    return add_columns_from_text(pages, "html", extract_batch, "text string")


def fit_block_classifier(
    pages: DataFrame, *, sample_pages: int = 2000, ridge: float = 0.05
) -> list[float]:
    """Fit the block classifier to a crawl, using weak labels derived from semantic HTML tags.

    The labels do not depend on classes or ids, so their weights are learned too. Training uses a hash-based
    sample of about `sample_pages` pages. `ridge` regularises the weights towards `PRIOR_WEIGHTS`, because the
    pages that need the classifier most have no such tags. If no sampled page has labels, the prior is returned.
    """

    def build_training_examples(batch: pa.RecordBatch) -> Columns:
        examples = [
            (
                _extract_features(
                    block,
                    evidence._replace(
                        inside_article=False, outside_article=False, in_landmark=False
                    ),
                ),
                label,
            )
            for layout in map(Layout, to_strings(batch["text"]))
            for block, evidence, label in zip(
                layout.blocks, layout.evidence, layout.labels_by_tags() or ()
            )
            # Tags cannot distinguish an article's body from the adverts and comments nested in it.
            if not (label and evidence.in_boilerplate)
        ]
        return {
            "features": [row for row, _ in examples],
            "is_content": [label for _, label in examples],
        }

    sample_modulus = max(1, pages.count() // sample_pages)
    is_sampled = pmod(xxhash64("page_id", "url"), lit(sample_modulus)) == 0
    sample = pages.filter(is_sampled).select(col("html").alias("text"))
    # Features are rounded, so there are only a few thousand distinct examples to collect.
    labelled = map_batches(
        sample, build_training_examples, "features array<double>, is_content boolean"
    )
    rows = sorted(labelled.groupBy("features", "is_content").count().collect())
    prior = list(PRIOR_WEIGHTS.values())
    if not rows:
        return prior
    features, labels, counts = (np.array(column, float) for column in zip(*rows))
    return fit_logistic(
        features, labels, counts / counts.sum(), np.array(prior), ridge
    ).tolist()


def extract_page_text(html: str, weights: Sequence[float]) -> str:
    """Return the joined text of the blocks that the minimum cut classifies as content."""
    layout = Layout(html)
    log_odds = (
        sum(map(mul, weights, row))
        for row in map(_extract_features, layout.blocks, layout.evidence)
    )
    edges = (
        (a, b, round(weight * _CAPACITY_SCALE))
        for a, b, weight in _build_block_edges(layout)
    )
    is_content = solve_min_cut(
        [round(value * _CAPACITY_SCALE) for value in log_odds], edges
    )
    return " ".join(
        block.text for block, keep in zip(layout.blocks, is_content) if keep
    )


def _extract_features(block: Block, evidence: LayoutFeatures) -> tuple[float, ...]:
    """Return features in `PRIOR_WEIGHTS` order. Length is in six-character units, a word in most scripts."""
    return (
        1.0,
        round(log1p(len(block.text) / 6), 1),
        round(block.link_share, 1),
        float(ends_sentence(block)),
        float(block.element.tag in _PARAGRAPH_TAGS),
        float(block.element.tag in HEADING_TAGS),
        *map(float, evidence),
    )


def _build_block_edges(layout: Layout) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges to each block from its predecessor and its last similar sibling or cousin."""
    last_child, last_nearby = {}, {}
    for index, (block, evidence) in enumerate(zip(layout.blocks, layout.evidence)):
        if index:
            yield index - 1, index, _ADJACENT
        # Link suspected boilerplate separately, so that the content on either side of it stays connected.
        container = block.element.parent
        parent_key, grandparent_key = (
            (element, evidence.is_suspect)
            for element in (container, container and container.parent)
        )
        if parent_key in last_child:
            yield last_child[parent_key], index, _SIBLINGS
        elif (
            nearby_index := last_nearby.get(
                parent_key, last_nearby.get(grandparent_key)
            )
        ) is not None:
            yield nearby_index, index, _COUSINS
        last_child[parent_key] = last_nearby[parent_key] = last_nearby[
            grandparent_key
        ] = index
