"""Extract a page's main text with two-pass block classification (based on Pomikálek, 2011).

The first pass labels each block by link density, length and stop-word density. The second pass
resolves ambiguous blocks using their nearest good or bad neighbours.

Markup provides context. Blocks in menus, ads, comments and other boilerplate are labelled bad.
Article boundaries count as good neighbours, which preserves short first and last lines. The same
applies to any other element with its own prose, since the article may continue there.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column

from spokeline.executors import make_arrow_udf
from spokeline.llm.columns import to_valid_text
from spokeline.llm.html_blocks import Block, Element, split_blocks
from spokeline.llm.stop_words import STOP_WORDS

# Matches comment section headings in the stop-word languages, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|\d+ (comment|replies|reply|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    """Block labels. ``GOOD`` and ``BAD`` are final; the others are ambiguous."""

    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


def extract_main_text(html: str | Column, rules: BlockRules = BlockRules()) -> Column:
    """Return the good blocks of a full HTML page, in order and joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Returns an empty string if the page is null or has no good blocks.
    """
    return make_arrow_udf(partial(_extract_main_texts, rules=rules), "STRING")(
        to_valid_text(html)
    )


def extract_content_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each good block in a single page."""
    page = _Page(*split_blocks(html))
    in_article = page.covered_by(page.article_parts(rules))
    in_prose = page.covered_by(page.prose_beside(in_article, rules))
    in_text = [any(flags) for flags in zip(in_article, in_prose)]
    runs = [
        list(group) for _, group in groupby(range(len(in_text)), in_text.__getitem__)
    ]
    labels: dict[int, Label] = {}
    for run in runs:
        if in_text[run[0]]:
            labels |= _classify_block_range(page, run, rules, in_article, in_text=True)
    for run in runs:
        if not in_text[run[0]]:
            edges = labels.get(run[0] - 1, Label.BAD), labels.get(
                run[-1] + 1, Label.BAD
            )
            labels |= _classify_block_range(
                page, run, rules, in_article, in_text=False, edges=edges
            )
    return [
        page.blocks[index].text
        for index in sorted(labels)
        if labels[index] is Label.GOOD
    ]


def _extract_main_texts(pages: pa.Array, rules: BlockRules) -> pa.Array:
    texts = [
        "\n\n".join(extract_content_blocks(html, rules)) for html in pages.to_pylist()
    ]
    return pa.array(texts, pa.string())


def _classify_context_free(block: Block, rules: BlockRules, in_article: bool) -> Label:
    """Label a block from its own features (first pass).

    Low stop-word density is inconclusive inside the article, which may contain a table.
    """
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if in_article and block.box.tag == "h1":
        return Label.GOOD
    if block.link_density > max_link_density:
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    return Label.SHORT if in_article else Label.BAD


def _classify_with_context(
    block: Block, label: Label, prev_label: Label, next_label: Label, in_text: bool
) -> Label:
    """Resolve an ambiguous label from the neighbouring labels (second pass).

    A heading between a good and a bad neighbour takes the label that follows it.
    """
    if label in (Label.GOOD, Label.BAD):
        return label
    if prev_label is next_label or block.is_heading:
        return next_label
    return Label.GOOD if in_text or label is Label.NEAR_GOOD else Label.BAD


def _forward_fill_labels(labels: Iterable[Label], initial_label: Label) -> list[Label]:
    """Return the nearest preceding ``GOOD`` or ``BAD`` label for each position."""

    def fill_label(prev_label: Label, label: Label) -> Label:
        return label if label in (Label.GOOD, Label.BAD) else prev_label

    return list(accumulate(labels, fill_label, initial=initial_label))[:-1]


def _classify_block_range(
    page: "_Page",
    block_indices: list[int],
    rules: BlockRules,
    in_article: list[bool],
    in_text: bool,
    edges: tuple[Label, Label] = (Label.GOOD, Label.GOOD),
) -> dict[int, Label]:
    """Run both passes over consecutive blocks that are all inside or all outside the main text.

    ``edges`` holds the neighbouring labels at both ends. Boilerplate inside the main text, such as
    an ad, is skipped so that it does not affect adjacent blocks.
    """
    labels: dict[int, Label] = {}
    for index in block_indices:
        if not page.is_furniture[index]:
            labels[index] = _classify_context_free(
                page.blocks[index], rules, in_article[index]
            )
        elif not in_text:
            labels[index] = Label.BAD
    prev_labels = _forward_fill_labels(labels.values(), edges[0])
    next_labels = _forward_fill_labels(reversed(labels.values()), edges[1])[::-1]
    return {
        index: _classify_with_context(
            page.blocks[index], labels[index], *neighbours, in_text
        )
        for index, *neighbours in zip(labels, prev_labels, next_labels)
    }


def _get_container(block: Block) -> Element:
    """Return a paragraph block's container, treating sections as part of their parent element."""
    container = block.box.parent
    while container.tag == "section" and container.parent.tag not in ("", "body"):
        container = container.parent
    return container


class _Page:
    """A page's blocks, with boilerplate and article regions inferred from its markup."""

    def __init__(self, blocks: Sequence[Block], contents: Sequence[Element]):
        self.blocks = blocks
        non_link_chars = (
            len(block.text) * (1 - block.link_density) for block in blocks
        )
        self._chars_before = list(accumulate(non_link_chars, initial=0))
        self._titles_before = list(
            accumulate((b.box.tag == "h1" for b in blocks), initial=0)
        )
        self._contents = [
            element for element in contents if not self._in_furniture(element)
        ]
        self.is_furniture = [
            self._in_furniture(block.box)
            or (block.box.in_title_area and not block.is_heading)
            for block in blocks
        ]
        self._mark_comments()
        self._free_chars: Counter[Element | None] = Counter()
        for index, block in enumerate(blocks):
            if not self.is_furniture[index]:
                self._free_chars[block.box.content] += self._chars(
                    range(index, index + 1)
                )
        self._much_text = self._free_chars.total() / 3

    def article_parts(self, rules: BlockRules) -> list[range]:
        """Return the article's block ranges, starting with those declared in the markup.

        The inferred article is added if nothing is declared, or if it is disjoint from the
        declared ranges and has substantial text.
        """
        declared = self.declared_parts()
        is_declared = self.covered_by(declared)
        inferred = self.likely_article(is_declared, rules)
        is_disjoint = not any(is_declared[inferred.start : inferred.stop])
        if not any(declared) or (
            is_disjoint and self._chars(inferred) >= self._much_text
        ):
            return [*declared, inferred]
        return declared

    def declared_parts(self) -> list[range]:
        """Return the block range of each content element with a title or substantial text.

        An untitled range is extended to include a title immediately before it.
        """
        # An untitled element with little text may be a teaser for another page.
        candidates = [
            element
            for element in self._contents
            if self._has_title(element.blocks)
            or self._chars(element.blocks) >= self._much_text
        ]
        # An article's ancestor may be a layout wrapper, so it needs substantial text of its own.
        wrappers = set()
        for element in reversed(candidates):
            if element.tag == "article" or element in wrappers:
                wrappers.add(element.parent.content)
        return [
            self._with_title(element.blocks)
            for element in candidates
            if element.tag == "article"
            or element not in wrappers
            or self._free_chars[element] >= self._much_text
        ]

    def likely_article(self, is_excluded: list[bool], rules: BlockRules) -> range:
        """Return the block range of the container with the most prose, or an empty range if none.

        Prose under a title takes priority, since a comment thread may be longer than its article.
        """
        prose_chars, siblings = self._paragraphs(is_excluded, rules)

        def get_block_range(element: Element) -> range:
            # The body also contains the rest of the page, so use its paragraphs as the boundaries.
            paragraphs = range(siblings[element][0], siblings[element][-1] + 1)
            return self._with_title(
                paragraphs if element.tag in ("", "body") else element.blocks
            )

        def score_container(element: Element) -> tuple[bool, int, float]:
            blocks = get_block_range(element)
            is_titled = prose_chars[element] >= rules.long_length and self._has_title(
                blocks
            )
            return is_titled, prose_chars[element], self._chars(blocks)

        return (
            get_block_range(max(prose_chars, key=score_container))
            if prose_chars
            else range(0)
        )

    def prose_beside(self, in_article: list[bool], rules: BlockRules) -> list[range]:
        """Return the block ranges of prose containers that do not overlap the article."""
        article_cumsum = list(accumulate(in_article, initial=0))
        prose_chars, _ = self._paragraphs(in_article, rules)
        return [
            container.blocks
            for container, n_chars in prose_chars.items()
            if n_chars >= rules.long_length
            and container.tag not in ("", "html", "body")
            and article_cumsum[container.blocks.start]
            == article_cumsum[container.blocks.stop]
        ]

    def covered_by(self, block_ranges: Iterable[range]) -> list[bool]:
        """Return a mask of the blocks covered by any of the ranges, which may overlap."""
        deltas = [0] * (len(self.blocks) + 1)
        for block_range in block_ranges:
            deltas[block_range.start] += 1
            deltas[block_range.stop] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _paragraphs(
        self, is_excluded: list[bool], rules: BlockRules
    ) -> tuple[Counter[Element], dict[Element, list[int]]]:
        """Return each container's prose length and paragraph indices, skipping excluded blocks."""
        prose_chars: Counter[Element] = Counter()
        siblings: dict[Element, list[int]] = {}
        for index, block in enumerate(self.blocks):
            is_eligible = not (is_excluded[index] or self.is_furniture[index])
            if is_eligible and (block.box.tag == "p" or block.is_heading):
                container = _get_container(block)
                siblings.setdefault(container, []).append(index)
                if block.box.tag == "h1":
                    prose_chars.setdefault(container, 0)
                elif _classify_context_free(block, rules, in_article=False) in (
                    Label.GOOD,
                    Label.NEAR_GOOD,
                ):
                    prose_chars[container] += len(block.text)
        return prose_chars, siblings

    def _is_dominated_by(self, blocks: range) -> bool:
        """Return whether the blocks contain a title and most of the page's text."""
        return (
            self._has_title(blocks) and 2 * self._chars(blocks) > self._chars_before[-1]
        )

    def _mark_comments(self) -> None:
        """Mark each comment section heading and the rest of its container as boilerplate."""
        comments_end = 0
        for index, block in enumerate(self.blocks):
            if block.box.tag == "h1":
                comments_end = 0
            elif block.is_heading and _COMMENTS_HEADING.fullmatch(block.text):
                section = block.box.parent
                # If the heading is alone in a wrapper, walk up to the ancestor that starts with it.
                while len(section.blocks) == 1 and section.parent:
                    if section.parent.blocks.start != index:
                        break
                    section = section.parent
                comments_end = max(comments_end, section.blocks.stop)
            self.is_furniture[index] |= index < comments_end

    def _with_title(self, article: range) -> range:
        prev_index = article.start - 1
        if (
            prev_index >= 0
            and not self._has_title(article)
            and not self.is_furniture[prev_index]
        ):
            if self.blocks[prev_index].box.tag == "h1":
                return range(prev_index, article.stop)
        return article

    def _in_furniture(self, element: Element) -> bool:
        """Return whether an element is inside boilerplate.

        A flagged element with the title and most of the text is treated as a page wrapper instead,
        unless it is an aside, footer, header or nav.
        """
        boilerplate = element.furniture
        if boilerplate is None or boilerplate.tag in (
            "aside",
            "footer",
            "header",
            "nav",
        ):
            return boilerplate is not None
        return not self._is_dominated_by(boilerplate.blocks)

    def _chars(self, blocks: range) -> float:
        return self._chars_before[blocks.stop] - self._chars_before[blocks.start]

    def _has_title(self, blocks: range) -> bool:
        return self._titles_before[blocks.stop] > self._titles_before[blocks.start]
