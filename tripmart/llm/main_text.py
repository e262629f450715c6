"""Extract the main text of web pages with two-pass block classification, based on Pomikálek (2011).

The first pass classifies each block independently by its link density, length, stop-word density
and markup. The second labels each undecided block from its nearest decided neighbours. Pages are
processed independently, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from math import inf
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column

from tripmart.llm.batches import map_batches
from tripmart.llm.columns import text_or_empty
from tripmart.llm.html_blocks import HEADING_TAGS, Block, Region, split_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his in is it not of on or she that the
    their they this to was we were which will with you

    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie
    sind und von war wird zu

    au aux avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sont sur un
    une

    al como con del el las lo los más no para pero por su sus una y""".split()
)


class Label(Enum):
    """Classification of a text block."""

    CONTENT = auto()
    BOILERPLATE = auto()
    LIKELY = auto()  # Undecided; defaults to content if its neighbours are inconclusive
    DOUBTFUL = (
        auto()
    )  # Undecided; defaults to boilerplate if its neighbours are inconclusive


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.12
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> Label:
        """Classify a block independently of its neighbours."""
        if block.furniture_depth or block.link_density > self.max_link_density:
            return Label.BOILERPLATE
        if len(block.text) < self.short_length:
            is_sentence = (
                block.tag == "p"
                and block.text.endswith((".", "!", "?"))
                and "©" not in block.text
            )
            return Label.LIKELY if is_sentence else Label.DOUBTFUL
        words = block.text.lower().split()
        if sum(
            word.strip(punctuation) in self.stop_words for word in words
        ) < self.min_stop_density * len(words):
            return Label.DOUBTFUL
        return Label.CONTENT if len(block.text) >= self.long_length else Label.LIKELY


def main_text(
    html: Column | str, rules: BlockRules = BlockRules(), separator: str = " "
) -> Column:
    """Extract a page's content blocks, without truncation, and join them with ``separator`` in document order.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Null or empty HTML and pages without content produce an empty string. Malformed
    markup is parsed on a best-effort basis, and the output is deterministic.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        blocks_per_page = (
            content_blocks(split_blocks(page), rules) for page in pages.to_pylist()
        )
        return pa.array(
            [
                separator.join(block.text for block in blocks)
                for blocks in blocks_per_page
            ],
            pa.string(),
        )

    return map_batches(text_or_empty(html), extract_batch, "string")


def content_blocks(
    blocks: Sequence[Block], rules: BlockRules = BlockRules()
) -> Iterator[Block]:
    """Yield the blocks classified as content after both passes."""
    labels = _classify_blocks(blocks, rules)
    shared_depths = [block.shared_depth for block in blocks[1:]]
    before = _nearest_decided(labels, shared_depths)
    after = _nearest_decided(labels[::-1], shared_depths[::-1])[::-1]
    for block, label, (prev_depth, prev_label), (next_depth, next_label) in zip(
        blocks, labels, before, after
    ):
        if label in (Label.CONTENT, Label.BOILERPLATE):
            is_content = label is Label.CONTENT
        elif prev_label is next_label or prev_depth != next_depth:
            # If the neighbours disagree, use the one that shares more ancestors with this block.
            is_content = (
                prev_label if prev_depth > next_depth else next_label
            ) is Label.CONTENT
        else:
            is_content = label is Label.LIKELY
        if is_content or (
            block.tag in HEADING_TAGS
            and label is not Label.BOILERPLATE
            and next_label is Label.CONTENT
        ):
            yield block


def _classify_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Label]:
    labels = [rules.judge(block) for block in blocks]
    prose_lengths = {
        i: len(block.text)
        for i, block in enumerate(blocks)
        if labels[i] in (Label.CONTENT, Label.LIKELY)
    }
    for candidate, max_outside_ratio in _article_candidates(blocks, prose_lengths):
        indices = {i for i in candidate if labels[i] is not Label.BOILERPLATE}
        outside_length = sum(
            length for i, length in prose_lengths.items() if i not in indices
        )
        # Accept the candidate unless far more prose lies outside it, which suggests it is only a teaser.
        if (
            indices
            and max_outside_ratio * sum(len(blocks[i].text) for i in indices)
            >= outside_length - rules.long_length
        ):
            return _restrict_to_article(labels, indices)
    if Label.CONTENT not in labels and prose_lengths:
        labels[max(prose_lengths, key=prose_lengths.get)] = Label.CONTENT
    return labels


def _article_candidates(
    blocks: Sequence[Block], prose_indices: Iterable[int]
) -> Iterator[tuple[Iterable[int], int]]:
    """Yield candidate article regions from the markup as (block indices, max ratio of outside to inside text)."""
    for region in (Region.ARTICLE, Region.MAIN):
        yield [i for i, block in enumerate(blocks) if block.region >= region], 4

    # Fall back to the lowest common ancestor of the title and the next prose block, unless it spans the whole page.
    title_idx = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.tag == "h1" and not block.furniture_depth
        ),
        len(blocks),
    )
    if first_prose_idx := next((i for i in prose_indices if i > title_idx), None):
        depth = min(
            block.shared_depth for block in blocks[title_idx + 1 : first_prose_idx + 1]
        )
        boundaries = [
            i for i, block in enumerate(blocks) if block.shared_depth < depth
        ] + [len(blocks)]
        if len(boundaries) > 2:
            yield range(
                max(i for i in boundaries if i <= title_idx),
                min(i for i in boundaries if i > title_idx),
            ), 1


def _restrict_to_article(
    labels: Sequence[Label], article_indices: set[int]
) -> list[Label]:
    """Label blocks outside the article as boilerplate, and both ends of each contiguous run inside it as content."""

    def relabel(i: int) -> Label:
        if i not in article_indices:
            return Label.BOILERPLATE
        return (
            labels[i]
            if i - 1 in article_indices and i + 1 in article_indices
            else Label.CONTENT
        )

    return [relabel(i) for i in range(len(labels))]


def _nearest_decided(
    labels: Sequence[Label], shared_depths: Sequence[int]
) -> list[tuple[float, Label]]:
    """For each block, return the depth shared with the nearest preceding decided block, and that block's label.

    ``shared_depths`` holds the common ancestor depth of each pair of consecutive blocks. The page
    boundary is treated as boilerplate at the depth shared by all blocks.
    """
    nearest = []
    depth = min(shared_depths, default=0)
    decided_label = Label.BOILERPLATE
    for label, shared_depth in zip(labels, [inf, *shared_depths]):
        depth = min(depth, shared_depth)
        nearest.append((depth, decided_label))
        if label in (Label.CONTENT, Label.BOILERPLATE):
            depth, decided_label = inf, label
    return nearest
