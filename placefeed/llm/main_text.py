"""Main text extraction from web pages using maximum subsequence segmentation.

Labelled pages are used to estimate the probability p that a token with given features is main text.
Words score -log(1 - p) and tags score log(p), the positive and negative terms of the log odds. A
single scan finds the token span with the highest total score (Pasternack and Roth, 2009).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import product, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from placefeed.llm.batches import make_row_udf
from placefeed.llm.frames import bounded_sample, with_struct_fields
from placefeed.llm.page_tokens import (
    LIKELY,
    LINK,
    MARKED,
    OPEN,
    TOKEN_CONTEXTS,
    TAG,
    UNLIKELY,
    UNMARKED,
    WORD,
    Layout,
    Token,
)

Weights = Mapping[tuple[str, str, str], float]

_BLOCK_SEPARATOR = "\n\n"
# Prior probability of main text in each zone, weighted by a pseudo-count of `_PRIOR_TOKENS`.
_PRIOR = {MARKED: 0.999, LIKELY: 0.98, OPEN: 0.6, UNLIKELY: 0.01, UNMARKED: 0.0001}
_PRIOR_TOKENS = 20
_LINK_PRIOR = {**_PRIOR, LIKELY: 0.05, OPEN: 0.05}
_COUNTS_SCHEMA = (
    "array<struct<kind:string,zone:string,setting:string,inside:long,seen:long>>"
)


def label_by_markup(pages: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Build training data for `fit_weights` from a sample of up to `sample_size` distinct pages.

    Labels come from semantic markup, such as an `article` element. Pages without it are dropped.
    """

    def extract_marked_text(html: str) -> tuple[str]:
        layout = Layout(html)
        marked_tokens = (
            token for token in layout.marked_tokens() if token.feature[1] == MARKED
        )
        return (_join_block_texts(layout, marked_tokens),)

    sample_df = bounded_sample(pages.select("html").dropna(), sample_size)
    labelled_df = with_struct_fields(
        sample_df, make_row_udf(extract_marked_text, "main_text string")("html")
    )
    return labelled_df.filter(col("main_text") != "")


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit token weights from `html` and `main_text`, whose blocks are separated by blank lines.

    Each page is also counted with its content markers ignored, to learn weights for pages that
    have none. With no labelled pages, the weights fall back to the priors.
    """
    counts_df = labelled_df.select(
        inline(make_row_udf(_count_tokens, _COUNTS_SCHEMA)("html", "main_text"))
    )
    totals = (
        counts_df.groupBy("kind", "zone", "setting").sum("inside", "seen").collect()
    )
    feature_counts = {tuple(row[:3]): row[3:] for row in totals}
    weights = {}
    for feature in product((WORD, TAG), _PRIOR, TOKEN_CONTEXTS):
        kind, zone, context = feature
        prior = (_LINK_PRIOR if context == LINK else _PRIOR)[zone]
        main_count, total_count = feature_counts.get(feature, (0, 0))
        prob = (main_count + _PRIOR_TOKENS * prior) / (total_count + _PRIOR_TOKENS)
        weights[feature] = -math.log1p(-prob) if kind == WORD else math.log(prob)
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a `text` column with the main text extracted from each page's full `html`.

    Blocks overlapping the highest-scoring span are joined in document order with blank lines, and
    whitespace within each block is collapsed. Boilerplate inside the span is excluded. Ties go to
    the earliest span. HTML that is null or has no words produces an empty string.
    """

    def extract_text(html: str | None) -> tuple[str]:
        layout = Layout(html)
        tokens = layout.tokens()
        best_span = find_max_subarray(
            weights[token.feature] * token.count for token in tokens
        )
        return (_join_block_texts(layout, tokens[best_span]),)

    return with_struct_fields(pages, make_row_udf(extract_text, "text string")("html"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first, shortest maximum-sum slice, or an empty slice if no score is positive."""
    best_span, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = running_sum
    return best_span


def _join_block_texts(layout: Layout, tokens: Iterable[Token]) -> str:
    blocks = dict.fromkeys(token.block for token in tokens if token.feature[0] == WORD)
    return _BLOCK_SEPARATOR.join(layout.blocks[block] for block in blocks)


def _count_tokens(html: str | None, main_text: str | None) -> list[tuple]:
    """Count a page's tokens per feature, both within the main text and in total."""
    layout = Layout(html)
    main_blocks = {
        " ".join(block.split()) for block in (main_text or "").split(_BLOCK_SEPARATOR)
    }
    views = layout.open_tokens(), layout.guessed_tokens(), layout.marked_tokens()
    main_span = _find_labelled_span(
        views[0], [block in main_blocks for block in layout.blocks]
    )
    main_counts, total_counts = Counter(), Counter()
    for tokens in filter(None, views):
        for counts, subset in (
            (main_counts, _include_enclosing_tags(tokens, main_span)),
            (total_counts, tokens),
        ):
            for token in subset:
                counts[token.feature] += token.count
    return [
        (*feature, main_counts[feature], count)
        for feature, count in total_counts.items()
    ]


def _find_labelled_span(
    tokens: Sequence[Token], is_main_block: Sequence[bool]
) -> slice:
    """Return the token span whose words best match the blocks labelled as main text."""
    signs = [1 if is_main else -1 for is_main in is_main_block]
    return find_max_subarray(
        t.count * signs[t.block] if t.feature[0] == WORD else 0 for t in tokens
    )


def _include_enclosing_tags(tokens: Sequence[Token], span: slice) -> list[Token]:
    """Return the tokens in `span` plus the adjacent content tags on either side."""

    def is_content_tag(token: Token) -> bool:
        return token.feature[:2] in ((TAG, MARKED), (TAG, LIKELY))

    before = reversed(tokens[: span.start])
    after = tokens[span.stop :]
    return [
        *takewhile(is_content_tag, before),
        *tokens[span],
        *takewhile(is_content_tag, after),
    ]
