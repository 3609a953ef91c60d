"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with its log odds of being content, which set its source or sink capacity.
Adjacent blocks, and blocks that share a container, are connected by smoothness edges that penalize
differing labels. The minimum cut gives the lowest-cost labelling of the whole page, so a short line
between paragraphs is kept and a long line between menus is dropped.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from perilbook.llm.columns import utf8_bytes, with_struct_fields
from perilbook.llm.frames import chunked_udf_column
from perilbook.llm.html_blocks import Block, extract_text_blocks
from perilbook.llm.min_cut import solve_min_cut

# Untrained weights for the block shape features.
DEFAULT_WEIGHTS = {
    "bias": -4.5,
    "log_length": 0.6,
    "link_share": -3.0,
    "ends_sentence": 0.5,
    "container_share": 5.0,
    "heading": 1.5,
}

# Log-odds adjustments from the markup. They outweigh the shape score, which is clipped to the range below.
_FURNITURE = -12.0
_OUTSIDE_MAIN = -6.0
_INSIDE_MAIN = 4.0
_ALL_LINKS = -2.5
_SHAPE_SCORE_RANGE = (-2.0, 4.0)

# Penalties for assigning different labels to two blocks.
_ADJACENT = 0.2
_SAME_CONTAINER = 0.8
_NEARBY_CONTAINER = 0.3

# Scale capacities to integers to keep the max-flow computation exact.
_CAPACITY_SCALE = 1000


def with_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(DEFAULT_WEIGHTS.values())
) -> DataFrame:
    """Extract the main content of each page's ``html``, adding or replacing ``text`` and ``n_chars``.

    Character references are decoded, whitespace is collapsed, and content blocks are joined with a single
    space. Null html and pages without content produce an empty string. A block is dropped when its two
    labels tie on cost. Rows are processed independently without a shuffle, so null ids, duplicate rows and
    empty tables are preserved.
    """

    def extract_chunk(documents: list[bytes]) -> Iterator[tuple[str, int]]:
        for html in documents:
            text = extract_main_text(html.decode(errors="replace"), weights)
            yield text, len(text)

    return with_struct_fields(
        pages,
        chunked_udf_column(
            extract_chunk, "text string, n_chars bigint", utf8_bytes("html")
        ),
    )


def extract_main_text(
    html: str, weights: Sequence[float] = tuple(DEFAULT_WEIGHTS.values())
) -> str:
    """Return the text of a page's content blocks, joined with spaces."""
    blocks = extract_text_blocks(html)
    if not blocks:
        return ""
    link_penalties = [
        _ALL_LINKS * (block.link_share > 0.8 and not block.is_heading)
        for block in blocks
    ]
    log_odds = (
        np.clip(np.dot(_shape_features(blocks), weights), *_SHAPE_SCORE_RANGE)
        + _markup_scores(blocks)
        + link_penalties
    )
    content_mask = solve_min_cut(
        (log_odds * _CAPACITY_SCALE).astype(int).tolist(), _smoothness_edges(blocks)
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def fit_shape_weights(
    pages: DataFrame, sample_pages: int = 1000, sample_blocks: int = 50_000
) -> list[float]:
    """Fit shape feature weights on labels derived from markup, for use on pages that lack such markup.

    Trains a logistic regression, L2-regularized towards the default weights, on at most ``sample_blocks``
    distinct labelled blocks from a hash-based sample of about ``sample_pages`` pages. Returns the defaults
    if there are no labelled blocks.
    """

    def build_examples(documents: list[bytes]) -> Iterator[list[list[float]]]:
        for html in documents:
            blocks = extract_text_blocks(html.decode(errors="replace"))
            markup_scores = _markup_scores(blocks)
            labelled = (
                zip(_shape_features(blocks), markup_scores)
                if _INSIDE_MAIN in markup_scores
                else ()
            )
            yield [
                [float(score > 0), *block_features]
                for block_features, score in labelled
                if score
            ]

    n_buckets = max(1, pages.count() // sample_pages)
    sample_df = pages.filter(pmod(xxhash64("html"), lit(n_buckets)) == 0)
    rows = sample_df.select(
        explode(
            chunked_udf_column(
                build_examples, "array<array<double>>", utf8_bytes("html")
            )
        ).alias("row")
    )
    rows = rows.distinct().orderBy(xxhash64("row")).limit(sample_blocks).collect()

    weights = defaults = np.array(list(DEFAULT_WEIGHTS.values()))
    if rows:
        examples = np.array([row for (row,) in rows])
        labels = examples[:, 0]
        features = examples[:, 1:]
        reg_param = 0.05
        # Using this upper bound on the Hessian guarantees that steps cannot overshoot.
        hessian_bound = features.T @ features / (4 * len(rows)) + reg_param * np.eye(
            len(defaults)
        )
        step = np.ones_like(defaults)
        while np.abs(step).max() > 1e-6:
            errors = 1 / (1 + np.exp(-features @ weights)) - labels
            step = np.linalg.solve(
                hessian_bound,
                features.T @ errors / len(rows) + reg_param * (weights - defaults),
            )
            weights = weights - step
    return weights.tolist()


def _prose_length(block: Block) -> float:
    """Return the approximate number of non-link characters in a block, or 0 for boilerplate."""
    return 0 if block.is_furniture else len(block.text) * (1 - block.link_share)


def _shape_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return a feature vector for each block, in ``DEFAULT_WEIGHTS`` order.

    A container's prose counts towards its parent container at half weight. The container share is
    discounted by the block's link density, so links do not benefit from it.
    """
    prose_by_container: Counter = Counter()
    for block in blocks:
        container = block.element.container
        prose_length = _prose_length(block)
        prose_by_container[container] += prose_length
        if container:
            prose_by_container[container.parent.container] += prose_length / 2
    max_prose_length = max([1, *prose_by_container.values()])
    return [
        (
            1.0,
            log(len(block.text)),
            block.link_share,
            float(block.text[-1] in ".!?…。”\"'"),
            prose_by_container[block.element.container]
            / max_prose_length
            * (1 - block.link_share),
            float(block.is_heading),
        )
        for block in blocks
    ]


def _markup_scores(blocks: list[Block]) -> list[float]:
    """Return the markup-based log-odds adjustment for each block.

    The main region consists of the articles, falling back to other elements marked as main content.
    Articles much shorter than the longest are treated as teasers, and a candidate region with only a tiny
    fraction of the page's prose is ignored.
    """
    prose_lengths = [_prose_length(block) for block in blocks]
    prose_by_article: Counter = Counter()
    for block, length in zip(blocks, prose_lengths):
        prose_by_article[block.element.article] += length
    prose_by_article.pop(None, None)
    teaser_threshold = max(prose_by_article.values(), default=0) / 5
    article_mask = [
        prose_by_article[block.element.article] > teaser_threshold for block in blocks
    ]

    scores = [0.0] * len(blocks)
    for region_mask in article_mask, [block.element.main for block in blocks]:
        if (
            sum(
                length
                for length, in_region in zip(prose_lengths, region_mask)
                if in_region
            )
            > sum(prose_lengths) / 10
        ):
            scores = [
                _INSIDE_MAIN if in_region else _OUTSIDE_MAIN
                for in_region in region_mask
            ]
            break
    headline_mask = [
        block.element.main and block.element.block_tag == "h1" for block in blocks
    ]
    scores = [
        max(score, 0.0) if is_headline else score
        for score, is_headline in zip(scores, headline_mask)
    ]
    return [
        _FURNITURE if block.is_furniture else score
        for block, score in zip(blocks, scores)
    ]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to its predecessor and to the last block in the same or parent container."""
    last_by_container = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, int(_ADJACENT * _CAPACITY_SCALE)
        if block.is_furniture:
            continue
        container = block.element.container
        parent_container = container.parent.container if container else None
        if container in last_by_container:
            yield last_by_container[container], index, int(
                _SAME_CONTAINER * _CAPACITY_SCALE
            )
        elif parent_container in last_by_container:
            yield last_by_container[parent_container], index, int(
                _NEARBY_CONTAINER * _CAPACITY_SCALE
            )
        last_by_container[container] = index
