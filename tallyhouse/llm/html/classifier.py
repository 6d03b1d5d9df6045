"""Score page blocks by their log-odds of being main content.

The score combines a prior for the block's region with a logistic model of the block's features.
The model is trained on pages with explicit markup so that it can be applied to pages without it.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    contains,
    explode,
    least,
    lit,
    log2,
    right,
    when,
)

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.columns import null_to_empty, uniform
from tallyhouse.llm.html.blocks import ARTICLE, BLOCKS_SCHEMA, FURNITURE, page_blocks

# Prior log-odds by region: FURNITURE, BESIDE_ARTICLE, UNMARKED, MAIN, ARTICLE.
_REGION_LOG_ODDS = [-12.0, -4.0, 0.0, 2.0, 4.5]
# Log-odds penalty for a block with a link density of 1, in any region.
_LINK_LOG_ODDS = -5.5

# Phrases common in site-wide boilerplate notices.
_NOTICE_PATTERN = r"(?i)©|all rights reserved|cookies|newsletter|privacy policy|sign (in|up)|subscribe"
_NOTICE_WORDS = 40

# Strength of the L2 regularisation towards the initial weights, relative to the mean block loss.
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 12


@dataclass(frozen=True)
class BlockModel:
    """Feature weights for the block classifier. The defaults are usable without training."""

    intercept: float = -2.2
    per_doubling_of_words: float = 0.5
    ends_sentence: float = 0.7
    is_paragraph: float = 0.9
    is_heading: float = 1.5


def extract_blocks(html: Column | str) -> Column:
    """Parse each page into an array of blocks. A null page yields an empty array."""
    return map_values(null_to_empty(html), page_blocks, BLOCKS_SCHEMA)


def _features(block: Column) -> list[Column]:
    """Return the features in ``BlockModel`` field order. There are at most 56 distinct vectors."""
    return [
        lit(1),
        least(log2(block.n_words).cast("int"), lit(6)),
        contains(lit(".!?…。"), right(block.text, lit(1))).cast("int"),
        block.tag.isin("p", "blockquote", "pre").cast("int"),
        block.tag.isin("h1", "h2", "h3", "h4", "h5", "h6").cast("int"),
    ]


def content_log_odds(block: Column, model: BlockModel) -> Column:
    """Return the log-odds that a block is content, before smoothing over neighbouring blocks."""
    model_score = sum(
        w * feature for w, feature in zip(astuple(model), _features(block), strict=True)
    )
    is_notice = (
        (block.region != ARTICLE)
        & (block.n_words <= _NOTICE_WORDS)
        & block.text.rlike(_NOTICE_PATTERN)
    )
    region_prior = lit(_REGION_LOG_ODDS)[
        when(is_notice, FURNITURE).otherwise(block.region)
    ]
    return model_score + region_prior + _LINK_LOG_ODDS * block.link_share


def fit_block_model(
    pages: DataFrame,
    *,
    html_column: str = "html",
    max_pages: int = 2_000,
    initial_model: BlockModel = BlockModel(),
) -> BlockModel:
    """Fit a logistic model that separates article blocks from boilerplate blocks.

    Training blocks come from about ``max_pages`` distinct pages, sampled by hash. Returns
    ``initial_model`` if the sample has no labelled blocks.
    """
    fraction = max_pages / max(pages.count(), 1)
    sample = (
        pages.select(col(html_column).alias("html"))
        .filter(uniform("html") < fraction)
        .distinct()
    )
    block = col("block")
    example_counts = (
        sample.select(explode(extract_blocks("html")).alias("block"))
        .filter(block.region.isin(ARTICLE, FURNITURE) & (block.link_share == 0))
        .groupBy(array(*_features(block)), block.region == ARTICLE)
        .count()
        .collect()
    )
    if not example_counts:
        return initial_model
    features, labels, counts = (
        np.array(column, float) for column in zip(*sorted(example_counts))
    )
    frequencies = counts / counts.sum()
    prior = np.array(astuple(initial_model))
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (frequencies * (p - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * frequencies * p * (1 - p)) @ features
        weights -= np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient
        )
    return BlockModel(*weights.tolist())
