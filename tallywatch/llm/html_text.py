"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, stop word density and link density.
The second assigns each undecided block the label of its nearest labelled neighbour.
The approach follows Pomikálek, "Removing boilerplate and duplicate content from web corpora"
(2011). This version also uses the page's landmark elements and measures distance in the DOM tree.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame

from tallywatch.llm.frames import sanitize_text
from tallywatch.llm.html_blocks import CONTENT, FURNITURE, HEADINGS, Block, split_blocks
from tallywatch.llm.stop_words import STOP_WORDS
from tallywatch.llm.tasks import sliced_udf

_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}

# True keeps a block, False drops it, and None means the label is inferred from its neighbours.
Label = bool | None
LabeledBlock = tuple[bool, Block]


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    min_stop_word_density: float = 0.12
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def is_prose(self, block: Block) -> bool:
        if len(block.text) < self.short_length:
            return False
        words = block.text.lower().split()
        stop_word_count = sum(map(self.stop_words.__contains__, words))
        return stop_word_count >= self.min_stop_word_density * len(words)

    def label(self, block: Block) -> Label:
        if block.zone == FURNITURE:
            return False
        if block.zone == CONTENT:
            if block.link_density > self.max_article_link_density:
                return False
            return self.is_prose(block) or None
        if block.link_density > self.max_link_density or "©" in block.text:
            return False
        if len(block.text) < self.long_length:
            return None
        if self.is_prose(block):
            return True
        return None if block.tag in _PROSE_TAGS else False


def _reject_non_article_prose(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Reject prose in sections whose DOM structure differs from the article's, such as comments.

    The article is the section with the most prose, plus the one with the first prose block after
    the title.
    """
    prose_lengths = Counter()
    for block in compress(blocks, labels):
        prose_lengths[block.path[: block.part]] += len(block.text)
    main_block = max(
        compress(blocks, labels),
        key=lambda block: prose_lengths[block.path[: block.part]],
    )
    title_indices = (
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1" and labels[i] is not False
    )
    title_index = next(title_indices, len(blocks))
    opening_block = next(
        compress(blocks[title_index:], labels[title_index:]), main_block
    )

    def matches_structure(block: Block, reference: Block) -> bool:
        depth = block.part if block.zone == CONTENT else reference.part
        return block.lineage[:depth] == reference.lineage[: reference.part]

    return [
        label
        and (
            matches_structure(block, main_block)
            or matches_structure(block, opening_block)
        )
        for block, label in zip(blocks, labels)
    ]


def _assign_initial_labels(
    blocks: list[Block], rules: BlockRules
) -> tuple[list[Block], list[Label]]:
    """Return the blocks that may be in or adjacent to the article, with their first-pass labels."""
    labels = [rules.label(block) for block in blocks]

    # If the markup defines a content zone, prose outside it is a comment or a teaser. A content
    # zone without any prose is more likely to be a teaser itself.
    content_labels = [
        label for block, label in zip(blocks, labels) if block.zone == CONTENT
    ]
    if True in content_labels or (None in content_labels and True not in labels):
        blocks, labels = [
            block for block in blocks if block.zone == CONTENT
        ], content_labels

    if True in labels:
        return blocks, _reject_non_article_prose(blocks, labels)

    # An article may be too short, or in too rare a language, for any block to pass by itself.
    if None in labels:
        undecided_indices = [i for i, label in enumerate(labels) if label is None]
        best_index = max(
            undecided_indices,
            key=lambda i: (blocks[i].tag in _PROSE_TAGS, len(blocks[i].text)),
        )
        labels[best_index] = True
    return blocks, labels


def _forward_fill_labels(
    blocks: list[Block], labels: list[Label]
) -> list[LabeledBlock | None]:
    """Return the last labelled block at or before each position."""
    labelled = (
        None if label is None else (label, block)
        for block, label in zip(blocks, labels)
    )
    return list(accumulate(labelled, lambda previous, current: current or previous))


def _infer_label_from_neighbours(
    block: Block, before: LabeledBlock | None, after: LabeledBlock | None
) -> bool:
    neighbours = dict(filter(None, (before, after)))
    if len(neighbours) < 2:
        return True in neighbours
    if depth_diff := block.shared_depth(neighbours[True]) - block.shared_depth(
        neighbours[False]
    ):
        return depth_diff > 0
    return (
        after[0]
        if block.tag in HEADINGS
        else block.zone == CONTENT or block.tag in _PROSE_TAGS
    )


def _resolve_labels(blocks: list[Block], labels: list[Label]) -> list[bool]:
    # A paragraph's siblings count as its nearest neighbours, even with other blocks in between.
    content_parents = {block.path[:-1] for block, label in zip(blocks, labels) if label}
    before = _forward_fill_labels(blocks, labels)
    after = _forward_fill_labels(blocks[::-1], labels[::-1])[::-1]
    return [
        (
            (block.tag in ("h1", "p") and block.path[:-1] in content_parents)
            or _infer_label_from_neighbours(block, *neighbours)
            if label is None
            else label
        )
        for block, label, *neighbours in zip(blocks, labels, before, after)
    ]


def extract_article_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the article text of one page, with one block per line in document order."""
    blocks, labels = _assign_initial_labels(split_blocks(html), rules)
    return "\n".join(
        block.text for block in compress(blocks, _resolve_labels(blocks, labels))
    )


def extract_main_text(
    pages: DataFrame, html: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add a `text` column: each page's article without menus, ads, comments, scripts or markup.

    Pages are processed independently, so there is no shuffle and duplicate rows are preserved.
    Runtime is linear in page length, even for very long or malformed pages. A page that is null,
    empty or has no article yields an empty string. Among short blocks equally close to the article
    and to boilerplate, paragraphs are kept and headings take the label of the next labelled block.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page, rules) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", sliced_udf(lambda: extract_batch, "string")(sanitize_text(html))
    )
