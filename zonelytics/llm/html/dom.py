"""Parse HTML pages, including malformed ones, into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Keywords that identify page sections in tag names and in class, id and role attributes.
CUES = {
    "content": "article main content post entry story prose text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toc skip links",
    "header": "header masthead topbar top logo brand hdr",
    "footer": "footer foot copyright legal colophon contentinfo bottom ftr",
    "sidebar": "aside sidebar side widget related recommended popular trending teaser rail complementary more",
    "notice": "notice cookie cookies consent gdpr alert modal popup dialog overlay paywall disclaimer banner",
    "advert": "ad ads advert adverts advertisement advertising adslot adsbygoogle sponsor sponsored promo",
    "form": "form fieldset newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion thread feedback",
    "extras": "share sharing social tags byline meta author",
}
CUE_BITS = {category: 1 << index for index, category in enumerate(CUES)}

# Keywords that identify page sections by their visible text.
LABELS = {
    "sidebar": "related popular recommended trending",
    "notice": "cookie cookies consent javascript",
    "advert": "advertisement sponsored",
    "form": "subscribe newsletter password",
    "comments": "comment comments reply replies responses",
    "footer": "copyright privacy",
}

# Block-level tags grouped by role. Text blocks have the kind `text`.
KINDS = {
    "text": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "landmark": "nav aside footer dialog",
    "header": "header hgroup",
    "box": "div section center form fieldset legend address details summary",
}
KIND_NUMBERS = {kind: index for index, kind in enumerate(KINDS)}

_ALL_CUES = sum(CUE_BITS.values())
_CUE_BY_WORD = {
    word: CUE_BITS[category]
    for category, words in CUES.items()
    for word in words.split()
}
_KIND_BY_TAG = {
    tag: KIND_NUMBERS[kind] for kind, tags in KINDS.items() for tag in tags.split()
}

# From the HTML standard: void elements, elements whose content isn't markup or isn't rendered as text,
# and implied end tags (start tag -> open elements it closes, scope boundaries that prevent closing them).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "script style title textarea noscript iframe".split()
}
_SKIPPED_TAGS = set("template svg canvas object audio video select button".split())
_FORM_CONTROL_TAGS = {"input", "select", "button", "textarea"}
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Forest:
    """DOM nodes of multiple pages, stored as parallel lists in pre-order so that a node's descendants follow it.

    A node's `ends` entry is the index of the first node after its subtree. A root is its own parent.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.kinds: list[int] = []
        self.cues: list[int] = []
        self.styles: list[str] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self.controls: list[int] = []
        self.roots: list[int] = []
        self.titles: list[str] = []
        for page in pages:
            _PageParser(self).read(page)

    def add(
        self,
        parent: int,
        kind: int,
        cues: int = 0,
        style: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.kinds.append(kind)
        self.cues.append(cues)
        self.styles.append(style)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        return len(self.parents) - 1


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", "", text), ("start", tag, attributes), ("end", tag, "") and ("raw", tag, content) tokens."""
    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            yield "text", "", page[position : match.start()]
        position, (slash, name, attributes) = match.end(), match.groups("")
        tag = name.lower()
        if tag in _RAW_TEXT_END_PATTERNS and not slash and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            yield "raw", tag, page[position : end_match.start()]
            position = end_match.end()
        elif tag:
            yield ("end" if slash else "start"), tag, attributes
    yield "text", "", page[position:]


def _parse_attributes(attributes: str) -> tuple[int, str, bool]:
    """Return an element's cue bitmask, its class attribute, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    cues = 0
    for word in _NAME_WORD.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop"))
    ):
        cues |= _CUE_BY_WORD.get(word.lower(), 0)
    return (
        cues,
        values.get("class", ""),
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )


class _OpenElement(NamedTuple):
    """An open element, with its nearest block node (itself or an ancestor) and accumulated inline-element cues."""

    tag: str
    block: int
    is_hidden: bool
    inline_cues: int


class _PageParser:
    """Parser that adds one page to a forest. Inline elements create no nodes, and hidden content is skipped."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        root = forest.add(len(forest.parents), KIND_NUMBERS["box"])
        forest.roots.append(root)
        forest.titles.append("")
        self.open = [_OpenElement("", root, False, 0)]
        self.depths: dict[str, list[int]] = {"": [0]}
        self.pieces: list[str] = []
        self.link_chars, self.shared_cues = 0, _ALL_CUES

    def read(self, page: str) -> None:
        for event, tag, content in _tokens(
            page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        ):
            if tag in _FORM_CONTROL_TAGS and event != "end":
                self.forest.controls[self.open[-1].block] += 1
            if event == "text":
                self._add_text(_decode_entities(content))
            elif event == "raw":
                if tag == "title" and not self.forest.titles[-1]:
                    self.forest.titles[-1] = " ".join(_decode_entities(content).split())
            elif tag in ("br", "hr"):
                self._end_text()
            elif event == "end":
                self._close(self._depth_of(tag))
            elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, content)
        self._close(1)
        self._end_text()
        self.forest.ends[self.open[0][1]] = len(self.forest.parents)

    def _add_text(self, text: str) -> None:
        """Buffer visible text. A text block inherits only the inline cues shared by all of its words."""
        if self.open[-1].is_hidden:
            return
        self.pieces.append(text)
        self.link_chars += len(text) if self.depths.get("a") else 0
        if text and not text.isspace():
            self.shared_cues &= self.open[-1].inline_cues

    def _depth_of(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self.depths.get(tag)
        return depths[-1] if depths else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self._close(self._depth_of("p"))
        elif attributes.endswith("/") and tag != "a":
            return
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth_of, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close(close_depth)
        cues, css_class, is_hidden = (
            _parse_attributes(attributes) if attributes else (0, "", False)
        )
        _, block, is_parent_hidden, inline_cues = self.open[-1]
        is_hidden = is_hidden or is_parent_hidden or tag in _SKIPPED_TAGS
        if tag in _KIND_BY_TAG and not is_hidden:
            self._end_text()
            block = self.forest.add(
                block,
                _KIND_BY_TAG[tag],
                cues | _CUE_BY_WORD.get(tag, 0),
                f"{tag}.{css_class}",
            )
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(
            _OpenElement(
                tag, block, is_hidden, 0 if tag in _KIND_BY_TAG else inline_cues | cues
            )
        )

    def _close(self, depth: int) -> None:
        """Close the open element at `depth` and its descendants. A depth of 0 is a no-op."""
        while 0 < depth < len(self.open):
            tag, block, is_hidden, _ = self.open[-1]
            if tag in _KIND_BY_TAG and not is_hidden:
                self._end_text()
                self.forest.ends[block] = len(self.forest.parents)
            self.open.pop()
            self.depths[tag].pop()

    def _end_text(self) -> None:
        if not self.pieces or self.open[-1].is_hidden:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_len = min(self.link_chars, len(text))
            self.forest.add(
                self.open[-1].block,
                KIND_NUMBERS["text"],
                self.shared_cues,
                text=text,
                link_chars=link_len,
            )
        self.pieces, self.link_chars, self.shared_cues = [], 0, _ALL_CUES
