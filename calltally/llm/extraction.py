"""Main-text extraction using maximum subsequence segmentation.

An article is a long sequence of words with little markup. With a positive score for each word and a negative score
for each tag, it is the contiguous token span with the highest total, found in a single pass (Pasternack and Roth,
"Extracting Article Text from the Web with Maximum Subsequence Segmentation", 2009). Scores are learned from how often
each token kind occurs within the main text of labelled pages.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, xxhash64

from calltally.llm.features import iter_texts
from calltally.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    INLINE_TAGS,
    LINK_WORDS,
    UNMARKED,
    WORDS,
    Token,
    tokenize,
)
from calltally.llm.samples import sample_by_hash
from calltally.operators.arguments import require_columns, require_positive

#: Maximum number of labelled pages used to learn weights.
TRAINING_PAGES = 5_000
#: Tags common in prose, followed by layout tags. Each has its own weight; all other tags share one.
PROSE_TAGS = (INLINE_TAGS - {"a", "span"}) | frozenset(
    "blockquote br h1 h2 h3 h4 h5 h6 p pre".split()
)
LAYOUT_TAGS = frozenset(
    "a article dd div dl dt figcaption figure li main ol section span table td th tr ul".split()
)

#: Lookup key for a token's weight: ``(zone, name)``.
TokenKind = tuple[str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from the main-text count and total count of each token kind.

    Each probability is smoothed with a prior worth ``prior_strength`` tokens, so unseen token kinds
    and untrained weights are still usable.
    """

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)
    prior_strength: float = 50.0
    #: Tag penalty, in words, per unit of negative log probability of being in the main text.
    tag_cost: float = 2.0
    #: Penalty cap. Markup varies by site, so a tag unseen in labelled articles must not always split an article.
    max_tag_cost: float = 8.0

    def of(self, kind: TokenKind) -> float:
        """Return the weight of a token kind: positive for words, negative for tags."""
        main_count, total_count = self.counts.get(kind, (0, 0))
        prob = (main_count + self.prior_strength * _prior_probability(*kind)) / (
            total_count + self.prior_strength
        )
        return (
            prob
            if kind[1] in (WORDS, LINK_WORDS)
            else max(self.tag_cost * math.log(prob), -self.max_tag_cost)
        )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray, or an empty range if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_range = range(start, index + 1)
            best_sum = current_sum
    return best_range


def learn_token_weights(
    pages: DataFrame,
    html_column: str = "html",
    label_column: str | None = None,
    max_pages: int = TRAINING_PAGES,
) -> TokenWeights:
    """Learn weights by counting tokens in a random sample of at most ``max_pages`` distinct labelled pages.

    ``label_column`` holds each page's expected text, one block per line. If it is omitted, pages with an
    ``article`` or ``main`` element are used as labelled examples. Null pages and null labels are ignored.
    """
    require_columns(pages, [html_column, label_column or html_column])
    require_positive("max_pages", max_pages)
    label = col(label_column) if label_column else lit(None).cast("string")
    is_labelled = (
        isnotnull("label")
        if label_column
        else col("html").rlike(r"(?i)<(article|main)\b")
    )
    labelled = (
        pages.select(html_column, label).toDF("html", "label").filter(is_labelled)
    )
    sample = sample_by_hash(
        labelled.withColumn("lot", xxhash64("html", "label")), max_pages
    ).distinct()

    def count_tokens(batches):
        counts = Counter()
        for batch in batches:
            for page, expected_text in zip(
                iter_texts(batch["html"]), batch["label"].to_pylist()
            ):
                counts.update(_count_labelled_kinds(tokenize(page), expected_text))
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                ["zone", "name", "within", "n"],
            )

    partition_counts = sample.mapInArrow(
        count_tokens, "zone string, name string, within boolean, n long"
    )
    totals = partition_counts.groupBy("zone", "name").agg(
        F.sum(col("n") * col("within").cast("int")), F.sum("n")
    )
    return TokenWeights(
        {
            (zone, name): (main_count, total_count)
            for zone, name, main_count, total_count in totals.collect()
        }
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks of the highest-scoring region in the whole page, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. Boilerplate inside
    the region, such as an advert between paragraphs, is removed. Null pages and pages with only links and
    boilerplate produce an empty string, and ties go to the first region. All rows are preserved, and an existing
    ``text`` column is replaced. No shuffle is required.
    """
    require_columns(pages, [html_column])

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in iter_texts(html_batch)], pa.string()
        )

    return pages.withColumn("text", extract(html_column))


def main_text(page: str, weights: TokenWeights) -> str:
    tokens = tokenize(page)
    kinds = [_token_kind(token.zone, token.name) for token in tokens]
    weight_by_kind = {kind: weights.of(kind) for kind in set(kinds)}
    region = find_max_subarray(
        weight_by_kind[kind] * token.count for kind, token in zip(kinds, tokens)
    )
    if not any(tokens[index].name == WORDS and tokens[index].count for index in region):
        return ""
    block_ids = range(tokens[region[0]].block, tokens[region[-1]].block + 1)
    return "\n".join(
        _block_texts(token for token in tokens if token.block in block_ids).values()
    )


def _token_kind(zone: str, name: str) -> TokenKind:
    is_known = name in PROSE_TAGS or name in LAYOUT_TAGS or name in (WORDS, LINK_WORDS)
    return zone, name if is_known else "other"


def _prior_probability(zone: str, name: str) -> float:
    if zone != UNMARKED:
        return 0.98 if zone == ARTICLE else 0.01
    if name == WORDS or name in PROSE_TAGS:
        return 0.8
    return 0.05 if name in ("article", "div", "main", "other") else 0.25


def _block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Map block ids to their text, excluding boilerplate and empty blocks."""
    blocks = itertools.groupby(
        (token for token in tokens if token.zone != FURNITURE),
        lambda token: token.block,
    )
    texts = {
        block_id: " ".join("".join(token.text for token in block).split())
        for block_id, block in blocks
    }
    return {block_id: text for block_id, text in texts.items() if text}


def _labelled_region(tokens: list[Token], expected_text: str | None) -> range:
    """Return the token range of the marked article, or of the blocks best matching ``expected_text`` and their tags."""
    if expected_text is None:
        indices = [index for index, token in enumerate(tokens) if token.zone == ARTICLE]
        return range(indices[0], indices[-1]) if indices else range(0)
    expected_lines = {" ".join(line.split()) for line in expected_text.split("\n")}
    texts = _block_texts(tokens)
    match_range = find_max_subarray(
        len(text) if text in expected_lines else -len(text) for text in texts.values()
    )
    block_ids = set(list(texts)[match_range.start : match_range.stop])
    indices = [index for index, token in enumerate(tokens) if token.block in block_ids]
    return range(indices[0], indices[-1] + 2) if indices else range(0)


def _count_labelled_kinds(tokens: list[Token], expected_text: str | None) -> Counter:
    """Count tokens by zone, name and whether they fall within the page's main text."""
    region = _labelled_region(tokens, expected_text)
    counts = Counter()
    for index, token in enumerate(tokens if region else ()):
        # Also count article tokens as unmarked, so the page doubles as an example without article markup.
        for zone in {token.zone} if token.zone == FURNITURE else {token.zone, UNMARKED}:
            counts[(*_token_kind(zone, token.name), index in region)] += token.count
    return counts
