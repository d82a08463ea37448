"""Synthetic training pages with known main text.

Crawled pages are unlabelled, and those that mark up their article are the easy cases. These layouts cover the hard
ones: sections identified only by class or not at all, boilerplate inside the article, and comments longer than it.
The words are random apart from a few keywords, since the model's features mostly describe text structure.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from zonelytics.llm.html.dom import CUES, LABELS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class Layout:
    """A synthetic page, deterministic for a given seed, with its `html` and ordered `main_text` blocks."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.semantic, self.named = self.random.choice(
            [(1, 1), (0.9, 0.3), (0.5, 0.7), (0, 1), (0, 0.6), (0, 0)]
        )
        self.labelled, self.styled = self.random.choice([0, 0.8]), self.random.choice(
            [0, 0.8, 1]
        )
        self.paragraph_words = self.random.choice([2, 8, 20, 40, 80])
        self.main_text: list[str] = []
        self.html = self._page()

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _maybe(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        random_bytes = self.random.randbytes(
            3 * self.random.randint(min_words, max_words)
        )
        return random_bytes.hex(" ", 3).translate(
            str.maketrans("0123456789", "klmnopqrst")
        )

    def _sentences(self, mean_words: int) -> str:
        count = 1 + int(self.random.gammavariate(1.3, mean_words / 1.3))
        return (
            self._words(count, count)
            + self.random.choices([".", "", " 1984."], [16, 3, 1])[0]
        )

    def _main(self, text: str) -> str:
        self.main_text.append(text)
        words = text.split()
        if len(words) > 3 and self._chance(0.2):
            n_link_words = self.random.randint(1, min(6, len(words) - 1))
            return f"<a href='/'>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"
        return f"<a href='/'>{text}</a>" if self._chance(0.03) else text

    def _part(self, category: str, content: str) -> str:
        if category in _SEMANTIC_TAGS and self._chance(self.semantic):
            return f"<{_SEMANTIC_TAGS[category]}>{content}</{_SEMANTIC_TAGS[category]}>"
        has_cue = self._chance(self.named)
        css_class = self._cue(category) if has_cue else self._opaque_name()
        tag = self.random.choice(
            ["div", "div", "section"] + ["p", "span"] * (has_cue and "<" not in content)
        )
        element = f"<{tag} class='{css_class}'>{content}</{tag}>"
        return f"<br>{element}<br>" if tag == "span" else element

    def _cue(self, category: str | None = None) -> str:
        return self.random.choice(
            CUES[category or self.random.choice(list(CUES))].split()
        )

    def _label(self, category: str) -> str:
        return (
            f"{self.random.choice(LABELS[category].split())} "
            if self._chance(self.labelled)
            else ""
        )

    def _opaque_name(self) -> str:
        return f"x{self.random.getrandbits(20)}" if self._chance(self.styled) else ""

    def _block(self, text: str) -> str:
        return self.random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def _heading(self, category: str, probability: float) -> str:
        return (
            f"<h3>{self._label(category)}{self._words(1, 3)}</h3>"
            if self._chance(probability)
            else ""
        )

    def _link(self, max_words: int = 2) -> str:
        return f" <a href='/'>{self._words(1, max_words)}</a> "

    def _links(self, max_words: int = 2) -> str:
        outer, inner = self.random.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3 + [("{}", "{}|"), ("{}", "<p>{}</p>")]
        )
        return outer.format(
            self._several(2, 6, lambda: inner.format(self._link(max_words)))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self.random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = site_name.format(
            self._link() if self._chance(0.6) else self._words(1, 2)
        )
        return self._part(
            "header",
            site_name
            + self._maybe(0.5, lambda: f"<p>{self._sentences(6)}</p>", self._menu),
        )

    def _footer(self) -> str:
        prefix = self.random.choice(["&copy; ", "&copy; 2020 ", self._label("footer")])
        legal = self._block(prefix + self._sentences(self.random.choice([8, 30])))
        return self._part(
            "footer",
            self._maybe(0.4, self._links, lambda: f"<p>{self._sentences(25)}</p>")
            + legal,
        )

    def _notice(self) -> str:
        text = self._block(self._label("notice") + self._sentences(25))
        return self._part(
            "notice", text + self._maybe(0.5, self._link, lambda: "<input>")
        )

    def _advert(self) -> str:
        text = (
            self._label("advert") + self._sentences(20) + self._maybe(0.4, self._link)
        )
        return self._part("advert", self._block(text))

    def _form(self) -> str:
        return self._part(
            "form",
            self._heading("form", 0.4)
            + self._block(self._sentences(12))
            + "<input><input>",
        )

    def _extras(self) -> str:
        return self._part(
            "extras", self._maybe(0.4, lambda: self._words(1, 2)) + self._links()
        )

    def _sidebar(self) -> str:
        tag = "article" if self._chance(self.semantic / 3) else "div"

        def build_teaser() -> str:
            return f"<{tag} class='card'><h4>{self._link(7)}</h4><p>{self._sentences(18)}</p></{tag}>"

        builders = [
            lambda: self._links(8),
            lambda: self._several(1, 4, build_teaser),
            lambda: f"<p>{self._sentences(35)}</p>",
        ]
        return self._part(
            "sidebar", self._heading("sidebar", 0.7) + self.random.choice(builders)()
        )

    def _comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self._chance(self.semantic) else "div"]
        )
        css_class = "comment" if self._chance(self.named) else self._opaque_name()
        author = self.random.choice(
            [
                "<div>{} 12</div>",
                "<b>{}</b> ",
                "<p><a href='/'>{}</a></p>",
                "<h4>{}</h4>",
                "",
            ]
        )
        mean_words = self.random.choice([12, 30, 70])
        reply = self._maybe(0.4, self._link)

        def build_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._sentences(mean_words)}</p>")
            return f"<{tag} class='{css_class}'>{author.format(self._words(1, 2))}{body}{reply}</{tag}>"

        thread = ("<ol>{}</ol>" if tag == "li" else "{}").format(
            self._several(1, 6, build_comment)
        )
        return self._part(
            "comments",
            self._heading("comments", 0.6) + thread + self._maybe(0.3, self._form),
        )

    def _article_body(self) -> str:
        paragraph_template = self.random.choice(
            ["<p>{}</p>"] * 5
            + [
                "<p class='x'>{}</p>",
                "<div>{}</div>",
                "<div class='x'>{}</div>",
                "{}<br>",
            ]
        )

        def build_element(tag: str, max_words: int) -> str:
            return f"<{tag}>{self._main(self._words(1, max_words))}</{tag}>"

        def build_text() -> str:
            noise_keyword = self._maybe(
                0.05, lambda: self._label(self.random.choice(list(LABELS)))
            )
            return self._main(noise_keyword + self._sentences(self.paragraph_words))

        weights = {
            lambda: paragraph_template.format(build_text()): 30,
            lambda: build_element("h2", 7): 3,
            lambda: f"<ul>{self._several(2, 5, lambda: build_element('li', 14))}</ul>": 1.5,
            lambda: self.random.choice(
                ["<blockquote><p>{}</blockquote>", "<div><p>{}</div>"]
            ).format(build_text()): 2,
            lambda: f"<table>{self._several(1, 3, lambda: '<tr>' + build_element('td', 3) + build_element('td', 6))}</table>": 0.6,
            lambda: f"<pre>{build_text()}</pre>": 1,
            self._advert: 0.2 + 2 * self.named,
            lambda: self.random.choice(
                [self._sidebar, self._form, self._extras, self._notice, self._menu]
            )(): 1.5,
        }

        def build_passage() -> str:
            builders = self.random.choices(
                list(weights),
                list(weights.values()),
                k=self.random.choice([0, 1, 3, 5, 9]),
            )
            return paragraph_template.format(build_text()) + "".join(
                builder() for builder in builders
            )

        def build_section() -> str:
            return f"<section class='{self._opaque_name()}'>{build_passage()}</section>"

        return (
            self._several(2, 3, build_section) if self._chance(0.2) else build_passage()
        )

    def _article(self, headline: str) -> str:
        header = ""
        if self._chance(0.85):
            self.main_text.append(headline)
            header = self.random.choice(["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>"]).format(
                headline
            )
            header += self._maybe(
                0.25 * self.named,
                lambda: f"<div class='byline'>{self._words(2, 5)} 2020</div>",
            )
            header = self.random.choice(
                [header] * 5 + [self._part("header", header), f"<div>{header}</div>"]
            )
        body = self._article_body()
        body = self._part("content", body) if self._chance(0.3) else body
        content = (
            header
            + body
            + self._maybe(
                0.12, self._extras, self._footer, self._sidebar, self._comments
            )
        )
        if self._chance(0.1):
            tag = "article" if self._chance(self.semantic) else "div"
            return f"<{tag} class='post has-{self._cue()} no-{self._cue()}'>{content}</{tag}>"
        return (
            f"<article>{content}</article>"
            if self._chance(0.85 * self.semantic)
            else self._part("content", content)
        )

    def _page(self) -> str:
        headline = self._words(2, 11) + self.random.choice(["", "", "."])
        top = self._maybe(0.3, self._notice) + self._maybe(
            0.7, self._header, self._menu
        )
        top += self._maybe(0.3, self._advert)
        middle = self._maybe(0.2, self._menu) + self._maybe(
            0.96, lambda: self._article(headline)
        )
        middle += self._maybe(0.35, self._sidebar, self._comments)
        if self._chance(0.5):
            middle = (
                f"<main>{middle}</main>"
                if self._chance(self.semantic)
                else self._part("content", middle)
            )
        columns = [
            self._maybe(0.2, self._sidebar),
            middle,
            self._maybe(0.4, self._sidebar, self._advert),
        ]
        [grid] = self.random.choices(
            ["{}{}{}", "<div>{}{}{}</div>", "<table><td>{}<td>{}<td>{}</table>"],
            [4, 3, 1],
        )
        bottom = (
            self._maybe(0.2, self._form)
            + self._maybe(0.9, self._footer)
            + self._maybe(0.15, self._notice)
        )
        wrappers = [
            "{}",
            "<div>{}</div>",
            f"<div class='has-{self._cue()}'>{{}}</div>",
            "<form>{}</form>",
        ]
        [wrapper] = self.random.choices(wrappers, [18, 8, 3, 1])
        title = self.random.choice(
            [headline, f"{headline} | {self._words(1, 2)}", self._words(1, 6)]
        )
        return f"<title>{title}</title>{wrapper.format(top + grid.format(*columns) + bottom)}"
