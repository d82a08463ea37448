"""Numeric features for DOM nodes: text density, attribute cues, depth, siblings and position on the page."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from numpy.typing import ArrayLike

from zonelytics.llm.html.dom import CUE_BITS, KIND_NUMBERS, LABELS, Forest

_SENTENCE_ENDS = (".", "!", "?", "\N{IDEOGRAPHIC FULL STOP}")
_BOILERPLATE_CUES = sum(CUE_BITS.values()) - CUE_BITS["content"]
_HEADLINE_CONTAINER_CUES = CUE_BITS["header"] | CUE_BITS["menu"] | CUE_BITS["notice"]
_SHORT_TEXT_CHARS = 200
_LABEL_PATTERN = re.compile(rf"\b(?:{'|'.join(' '.join(LABELS.values()).split())})\b")
_LABEL_CHARS = 48
_DIGIT_PATTERN = re.compile(r"\d")


class _NodeArrays:
    """NumPy representation of a forest, with vectorised tree aggregations."""

    def __init__(self, forest: Forest) -> None:
        self.parents, self.ends, self.kinds, self.cues = map(
            np.array, (forest.parents, forest.ends, forest.kinds, forest.cues)
        )
        self.numbers = np.arange(len(self.parents))
        self.is_root = self.parents == self.numbers
        self.pages = np.cumsum(self.is_root) - 1
        self.roots = np.array(forest.roots)[self.pages]
        self.blocks = self.below(self.of_kind("text"))
        self.has_headline = self.below(self.of_kind("headline")) > 0

        # `set_aside` flags subtrees with boilerplate cues, unless they wrap the article.
        is_wrapper = self.has_headline | (self.below(self.of_kind("main")) > 0)
        is_wrapper &= (self.cues & _HEADLINE_CONTAINER_CUES == 0) | (
            self.below(self.of_kind("paragraph")) > 1
        )
        self.set_aside = (
            self.above((self.cues & _BOILERPLATE_CUES > 0) & ~is_wrapper) > 0
        )

        # `plain_chars` excludes link text, and `free_chars` also excludes boilerplate.
        # `prose_chars` sums `free_chars` over a node's direct text and its child paragraphs.
        self.chars = np.array([len(text) for text in forest.texts])
        self.plain_chars = self.chars - forest.link_chars
        self.free_chars = self.plain_chars * ~self.set_aside
        own_chars = self.of_children(self.free_chars)
        is_text_only = self.blocks == self.of_children(self.of_kind("text"))
        self.prose_chars = own_chars * ~self.of_kind("paragraph") + self.of_children(
            own_chars * is_text_only
        )

        # `twins` counts siblings with the same tag and class, including the node itself.
        style_counts = Counter(zip(forest.parents, forest.styles))
        self.twins = np.array(
            [style_counts[key] for key in zip(forest.parents, forest.styles)]
        )
        self.has_class = np.array(
            [bool(style.partition(".")[2]) for style in forest.styles]
        )

    def of_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kinds, [KIND_NUMBERS[kind] for kind in kinds])

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def below(self, values: ArrayLike) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * ~self.is_root, len(values))

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, np.flatnonzero(self.is_root))[self.pages]

    def declared_text(self) -> np.ndarray:
        """Return a mask of the non-boilerplate text nodes inside a page's only article element."""
        articles = self.of_kind("article") & ~self.set_aside
        is_content = ~self.set_aside | (self.above(self.of_kind("headline")) > 0)
        return (
            self.of_kind("text")
            & is_content
            & (self.above(articles) > 0)
            & (self.below(articles)[self.roots] == 1)
        )


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per node.

    Features cover the content of the node, its parent and its grandparent, plus markup, position and siblings.
    Each row depends only on the node's own page.
    """
    nodes = _NodeArrays(forest)
    in_title = _is_longest_title_match(forest, nodes)
    content = _content_features(forest, nodes, in_title)
    parents = nodes.parents
    columns = [
        content,
        content[parents],
        content[parents[parents]],
        *_markup_features(nodes),
        *_place(nodes, in_title),
    ]
    return np.column_stack([*columns, *_sibling_features(nodes)]).astype(np.float32)


def _is_longest_title_match(forest: Forest, nodes: _NodeArrays) -> np.ndarray:
    """Return whether each node is the longest text block that occurs in its page's title."""
    titles = (
        forest.titles[page][: 2 * _SHORT_TEXT_CHARS] for page in nodes.pages.tolist()
    )
    lengths = nodes.chars * [text in title for text, title in zip(forest.texts, titles)]
    return (lengths > 0) & (lengths == nodes.page_maximum(lengths))


def _content_features(
    forest: Forest, nodes: _NodeArrays, in_title: np.ndarray
) -> np.ndarray:
    """Compute content features for each subtree: text length, text density, link density and text patterns."""
    chars = nodes.below(nodes.chars)
    blocks = nodes.blocks
    content_chars = nodes.below(nodes.free_chars)
    checks = (
        lambda text: text.endswith(_SENTENCE_ENDS),
        lambda text: _DIGIT_PATTERN.search(text[-_LABEL_CHARS:]),
        lambda text: _LABEL_PATTERN.search(text[:_LABEL_CHARS].lower()),
        lambda text: "\N{COPYRIGHT SIGN}" in text[:_SHORT_TEXT_CHARS],
    )
    return np.column_stack(
        [
            nodes.kinds,
            chars,
            blocks,
            _share(chars, blocks),
            _share(chars, nodes.ends - nodes.numbers),
            _share(nodes.below(nodes.plain_chars), chars),
            _share(content_chars, content_chars[nodes.roots]),
            _share(nodes.prose_chars, nodes.page_maximum(nodes.prose_chars)),
            *(
                _share(
                    nodes.below([bool(text and check(text)) for text in forest.texts]),
                    blocks,
                )
                for check in checks
            ),
            nodes.below(forest.controls),
            nodes.below(in_title),
            nodes.has_headline,
            nodes.has_class,
            nodes.twins,
        ]
    )


def _markup_features(nodes: _NodeArrays) -> list[np.ndarray]:
    """Compute features from the tags and attributes of each node, its ancestors and its descendants."""
    masks = [
        nodes.cues & CUE_BITS["content"],
        nodes.of_kind("article") & ~nodes.set_aside,
        nodes.declared_text(),
    ]
    return [
        nodes.set_aside,
        nodes.cues & _BOILERPLATE_CUES > 0,
        nodes.cues & CUE_BITS["content"],
        *(nodes.below(mask) > 0 for mask in masks),
        *(np.minimum(nodes.below(mask)[nodes.roots], 2) for mask in masks),
        *(nodes.above(nodes.cues & bit > 0) for bit in CUE_BITS.values()),
        *(
            nodes.above(nodes.of_kind(kind))
            for kind in ("article", "main", "landmark", "headline", "list")
        ),
    ]


def _place(nodes: _NodeArrays, in_title: np.ndarray) -> list[np.ndarray]:
    """Compute position features: depth, relative page offset, and proximity to the headline and body text."""
    is_body = (nodes.prose_chars > 0) & (
        nodes.prose_chars == nodes.page_maximum(nodes.prose_chars)
    )
    headlines = nodes.of_kind("headline")
    content_chars = nodes.below(nodes.free_chars)
    is_title = (
        headlines
        & (nodes.below(nodes.plain_chars) > 0)
        & (~nodes.set_aside | (nodes.below(in_title) > 0))
    )
    # The smallest element containing both a title and other text is most likely the article.
    has_title_and_text = (nodes.below(is_title) > 0) & (
        content_chars > nodes.below(content_chars * is_title)
    )
    is_article_candidate = has_title_and_text & (nodes.below(has_title_and_text) == 1)
    return [
        nodes.above(np.ones(len(content_chars))),
        _share(nodes.earlier(nodes.chars), nodes.below(nodes.chars)[nodes.roots]),
        nodes.below(is_body),
        nodes.above(is_body),
        nodes.above(is_article_candidate),
        nodes.below(is_article_candidate)[nodes.roots],
        nodes.above(~nodes.has_headline),
        nodes.above(nodes.below(in_title) == 0),
        nodes.earlier(headlines),
        nodes.earlier(in_title),
    ]


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _sibling_features(nodes: _NodeArrays) -> list[np.ndarray]:
    """Compute the sibling count, membership in repeated containers, and previous and next sibling metrics."""
    has_next = nodes.ends < nodes.ends[nodes.parents]
    next_sibling = np.where(has_next, nodes.ends, -1)
    prev_sibling = np.full(len(has_next), -1)
    prev_sibling[nodes.ends[has_next]] = nodes.numbers[has_next]
    chars = nodes.below(nodes.chars)
    metrics = chars, _share(nodes.below(nodes.plain_chars), chars), nodes.has_headline
    return [
        nodes.of_children(np.ones(len(chars)))[nodes.parents],
        nodes.above((nodes.twins > 1) & (nodes.blocks > 1) & nodes.has_class),
        *(
            np.append(metric, -1)[sibling]
            for metric in metrics
            for sibling in (prev_sibling, next_sibling)
        ),
    ]


def marked_as_article(forest: Forest) -> np.ndarray:
    """Flag the text blocks in each page's article element. Nothing is flagged unless the page has exactly one."""
    return _NodeArrays(forest).declared_text()


def contains_any(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Return whether each node or any of its descendants is set in `mask`."""
    return _NodeArrays(forest).below(mask) > 0
