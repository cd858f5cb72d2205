"""Generate synthetic training pages for users who have no labelled data.

The model uses structure and text length, never the words themselves, so random text in common
layouts is enough to train it. Pages use semantic elements, ``div`` class names, or both.
"""

import random
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from priceloupe.llm.main_text.names import NAME_HINTS

# Some wrapper class names are deliberately misleading, as they are on real pages.
_WRAPPER_NAMES = (
    "",
    "",
    "",
    "wrap",
    "container",
    "row",
    "col",
    "page",
    "sidebar-left",
    "nav-gap",
)
_ARTICLE_STYLES = (
    "flat",
    "flat",
    "flat",
    "body",
    "boxes",
    "lead",
    "sections",
    "divs",
    "bare",
)


def labelled_layouts(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate pages with varied layouts as rows of ``html`` and the expected ``main_text``."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=2 + n % 8)) for n in range(5000)
    ]
    rows = [_PageGenerator(rng, vocabulary).build() for _ in range(num_pages)]
    return spark.createDataFrame(rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, vocabulary: list[str]):
        self._chance, self._words = rng, vocabulary
        self._is_semantic = self._maybe(0.6)
        self._box_name = rng.choice(("", "block", "widget"))
        self._main: list[str] = []

    def build(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        top = self._some(
            {self._notice: 0.3, self._header: 0.6, self._menu: 0.7, self._advert: 0.4}
        )
        trailing_parts = {
            self._advert: 0.2,
            self._teasers: 0.2,
            self._comments: 0.3,
            self._form: 0.2,
        }
        trailing_parts |= {self._cards: 0.15, self._stray: 0.1}
        title = self._some({self._opening: 0.12})
        middle = self._article(False) if title else self._some({self._article: 0.92})
        middle += self._some(trailing_parts)
        if self._maybe(0.4):
            middle = self._region("main", "content", middle)
        columns = self._chance.sample([middle, self._some({self._sidebar: 0.45})], 2)
        middle = self._wrapped("".join(columns))
        if title:
            middle = self._region("main", "content", title + middle)
        bottom = self._some({self._footer: 0.85, self._notice: 0.15, self._stray: 0.15})
        body = self._wrapped(top + middle + bottom)
        if not self._main and self._maybe(0.5):
            body = self._chance.choice(
                (self._menu, self._menu, self._notice, self._footer)
            )()
        if self._maybe(0.05):
            body = f"<form><input type=hidden>{body}</form>"
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, parts: dict[Callable[[], str], float]) -> str:
        return "".join(
            render()
            for render, probability in parts.items()
            if self._maybe(probability)
        )

    def _repeated(self, render: Callable[[], str], *counts: int) -> str:
        return "".join(render() for _ in range(self._chance.choice(counts)))

    def _text(self, *lengths: int) -> str:
        return " ".join(
            self._chance.choices(self._words, k=self._chance.choice(lengths))
        )

    def _link(self, *lengths: int) -> str:
        return f'<a href="/">{self._text(*lengths)}</a>'

    def _wrapped(self, inner_html: str) -> str:
        while self._maybe(0.3):
            inner_html = (
                f'<div class="{self._chance.choice(_WRAPPER_NAMES)}">{inner_html}</div>'
            )
        return inner_html

    def _region(self, tag: str, hint: str, inner_html: str) -> str:
        """Render a page region identified by its semantic tag, its class name, or both."""
        tag = tag if self._is_semantic else "div"
        has_class = tag in ("div", "section", "p", "ol") or self._maybe(0.3)
        class_name = self._chance.choice(NAME_HINTS[hint].split()) if has_class else ""
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _opening(self, tag: str = "h1") -> str:
        headline = self._kept(tag, 1, 9)
        if self._is_semantic and self._maybe(0.25):
            return f"<header>{headline}</header>"
        return self._boxed(headline) if self._maybe(0.2) else headline

    def _boxed(self, inner_html: str) -> str:
        return f'<div class="{self._box_name}">{inner_html}</div>'

    def _article(self, allow_headline: bool = True) -> str:
        tag = "h1" if self._maybe(0.85) else "h2"
        headline = self._opening(tag) if allow_headline and self._maybe(0.85) else ""
        style = self._chance.choice(_ARTICLE_STYLES)
        if style == "boxes":
            body = self._repeated(
                lambda: self._boxed(self._passage(0, 0, 2)), 1, 3, 5, 9
            )
            body = self._wrapped(body)
        elif style == "lead":
            body = f'<div class="lead">{self._passage(0, 1)}</div>{self._some({self._advert: 0.3})}'
            body += f"<div>{self._passage(0, 1, 4)}</div>"
        elif style == "sections":
            body = self._repeated(
                lambda: f"<section>{self._passage(1, 2, 4)}</section>", 1, 2, 4
            )
        elif style == "divs":
            body = self._repeated(lambda: self._kept("div", 4, 30, 90), 2, 4, 8)
        elif style == "bare":
            body = self._kept("span", 1, 5, 80)
        else:
            body = self._passage(0, 0, 1, 3, 6, 16)
        if style == "body":
            has_class = self._maybe(0.6)
            body = (
                self._region("div", "content", body)
                if has_class
                else f"<div>{body}</div>"
            )
        trailing_parts = {self._teasers: 0.15, self._footer: 0.1, self._comments: 0.15}
        inner_html = headline + body + self._some(trailing_parts)
        if self._maybe(0.2):
            return self._chance.choice(
                (f"<div>{inner_html}</div>", f"<div>{inner_html}</div>", inner_html)
            )
        return self._region("article", "content", inner_html)

    def _passage(self, *part_counts: int) -> str:
        return self._kept("p", 1, 3, 20, 60, 150) + self._repeated(
            self._article_part, *part_counts
        )

    def _article_part(self) -> str:
        random_value = self._chance.random()
        if random_value < 0.62:
            return self._kept("p", 1, 2, 6, 20, 60, 150)
        if random_value < 0.74:
            tag = self._chance.choice(("h2", "h3", "h4", "pre", "blockquote"))
            return self._kept(tag, 2, 6, 20)
        if random_value < 0.85:
            tag_pairs = (
                "ul li",
                "ol li",
                "blockquote p",
                "figure figcaption",
                "dl dd",
                "div p",
            )
            outer_tag, inner_tag = self._chance.choice(tag_pairs).split()
            return f"<{outer_tag}>{self._repeated(lambda: self._kept(inner_tag, 2, 8, 25), 1, 3)}</{outer_tag}>"
        if random_value < 0.87:
            rows = (
                self._kept(cell, 1, 3) + self._kept(cell, 1, 3) for cell in ("th", "td")
            )
            return f"<table><tbody><tr>{'<tr>'.join(rows)}</tbody></table>"
        boilerplate_parts = (
            self._advert,
            self._notice,
            self._form,
            self._teasers,
            self._sidebar,
            self._menu,
        )
        return self._chance.choice(boilerplate_parts)()

    def _kept(self, tag: str, *lengths: int) -> str:
        text = self._text(*lengths)
        self._main.append(text)
        words = text.split()
        if len(words) > 3 and self._maybe(0.25):
            link_length = self._chance.randint(1, min(len(words) // 2, 6))
            text = f'<a href="/">{" ".join(words[:link_length])}</a> {" ".join(words[link_length:])}'
        return f"<{tag}>{text}</{tag}>"

    def _prose(self, *lengths: int) -> str:
        return self._chance.choice(("{}", "<p>{}</p>")).format(self._text(*lengths))

    def _links(self, *lengths: int) -> str:
        if self._maybe(0.3):
            return self._repeated(lambda: f"{self._link(*lengths)} | ", 2, 6)
        return f"<ul>{self._repeated(lambda: f'<li>{self._link(*lengths)}</li>', 1, 3, 6)}</ul>"

    def _menu(self) -> str:
        links = self._links(1, 2)
        return (
            f"<div>{links}</div>"
            if self._maybe(0.15)
            else self._region("nav", "menu", links)
        )

    def _header(self) -> str:
        title = f"<h1>{self._text(1, 3)}</h1>" if self._maybe(0.4) else self._link(1, 3)
        inner_html = title + self._prose(0, 6, 20) + self._some({self._menu: 0.3})
        return self._region("header", "header", inner_html)

    def _footer(self) -> str:
        inner_html = self._prose(3, 12, 60) + self._some({self._menu: 0.3})
        return self._region("footer", "footer", inner_html)

    def _advert(self) -> str:
        tag = self._chance.choice(("div", "div", "aside", "p"))
        inner_html = self._link(4, 9) if self._maybe(0.3) else self._text(1, 8, 20, 60)
        is_nested = tag != "p" and self._maybe(0.3)
        return self._region(
            tag, "advert", f"<p>{inner_html}</p>" if is_nested else inner_html
        )

    def _notice(self) -> str:
        button = "<button>OK</button>" if self._maybe(0.4) else ""
        return self._region("div", "notice", self._prose(8, 40) + button)

    def _form(self) -> str:
        form = f"<form>{self._prose(2, 12, 30)}<input></form>"
        return (
            self._region("div", "form", self._prose(0, 10) + form)
            if self._maybe(0.4)
            else form
        )

    def _teasers(self) -> str:
        return self._region(
            "div", "teasers", f"<h3>{self._text(2)}</h3>{self._links(2, 8)}"
        )

    def _cards(self) -> str:
        outer_tag, inner_tag = self._chance.choice(
            ("section article", "div article", "div div")
        ).split()

        def render_card() -> str:
            return f"<{inner_tag}><h3>{self._link(3, 8)}</h3><p>{self._text(12, 40)}</p></{inner_tag}>"

        return f"<{outer_tag}><h2>{self._text(0, 2)}</h2>{self._repeated(render_card, 2, 4, 9)}</{outer_tag}>"

    def _sidebar(self) -> str:
        paragraphs = self._repeated(
            lambda: f"<p>{self._text(10, 40, 120)}</p>", 0, 1, 3
        )
        links = self._links(2, 6) if self._maybe(0.6) else ""
        inner_html = self._wrapped(f"<h3>{self._text(0, 2)}</h3>{paragraphs}{links}")
        return self._region(
            "aside", "widget" if links and self._maybe(0.2) else "sidebar", inner_html
        )

    def _comments(self) -> str:
        tag_pairs = ("div div", "section article", "section p", "ol li")
        outer_tag, inner_tag = self._chance.choice(tag_pairs).split()
        class_name = self._chance.choice(("", "comment"))

        def render_comment() -> str:
            text = self._text(4, 25, 120)
            body = text if inner_tag == "p" else f"<b>{self._text(2)}</b><p>{text}</p>"
            return f'<{inner_tag} class="{class_name}">{body}</{inner_tag}>'

        thread = self._repeated(render_comment, 1, 2, 3, 6, 25)
        return self._region(
            outer_tag, "comments", f"<h2>{self._text(0, 2)}</h2>{thread}"
        )

    def _stray(self) -> str:
        return f"<div>{self._text(1, 5)} {self._link(2, 5)}</div>"
