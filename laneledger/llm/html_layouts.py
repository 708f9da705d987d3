"""Synthetic training pages for the extraction model.

Pages are generated from common web page sections in three markup styles: semantic tags,
descriptive class names, and opaque class names. The words are random filler, so the model can
only learn from structure and text shape, which generalize to any language.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from laneledger.llm.html_features import SECTION_CAPTIONS, SECTION_KEYWORDS

_SEMANTIC_TAGS = {
    "article": ("article", "main"),
    "footer": ("footer",),
    "form": ("form",),
    "header": ("header",),
    "menu": ("nav",),
    "sidebar": ("aside",),
}


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a page's HTML and main text. The output is deterministic for a given seed."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._markup = self._random.choice(
            ["semantic", "semantic", "named", "named", "opaque"]
        )
        self._site, self._title = self._words(1, 3), self._words(1, 10)
        self.main_blocks: list[str] = []

    def page(self) -> str:
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        before = self._some(0.2, self._sidebar, self._menu)
        use_table_layout = self._markup != "semantic" and self._chance(0.15)
        article = self._article(bare=use_table_layout and self._chance(0.5))
        after = self._some(0.4, self._comments, self._sidebar, self._form, self._advert)
        after += self._some(0.2, self._more_stories)
        bottom = self._some(0.9, self._footer) + self._some(0.2, self._notice)
        middle = before + article + after
        if self._chance(0.5):
            middle = (
                self._part("article", middle)
                if self._chance(0.5)
                else f"<div>{middle}</div>"
            )
        body = top + middle + bottom
        if use_table_layout:
            after += self._some(0.5, self._prose)
            legal = f"&copy; {self._site} {self._some(0.5, self._link, self._prose)}"
            rows = (
                self._link(),
                top,
                f"{before}<td>{article}<td>{after}",
                bottom,
                legal,
            )
            body = f"<table>{''.join(f'<tr><td>{row}' for row in rows)}</table>"
        title = self._random.choice(
            [self._title, f"{self._title} | {self._site}", self._site]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        selected = [builder for builder in builders if self._chance(probability)]
        return "".join(
            builder() for builder in self._random.sample(selected, len(selected))
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str], sep: str = ""
    ) -> str:
        return sep.join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 8))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return self._several(min_words, max_words, self._word, " ").capitalize()

    def _prose(self) -> str:
        words = self._words(1, self._random.choice([3, 12, 40, 80, 120]))
        return words + ("." if self._chance(0.9) else "")

    def _wrap(self, tags: str, content: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{content}</{tag}>"

    def _part(
        self, section: str, content: str, tags: str = "div div div section"
    ) -> str:
        """Wrap `content` in an element that identifies `section` if the markup style allows."""
        if (
            self._markup == "semantic"
            and section in _SEMANTIC_TAGS
            and self._chance(0.8)
        ):
            return self._wrap(" ".join(_SEMANTIC_TAGS[section]), content)
        tag = self._random.choice(tags.split())
        class_name = self._random.choice(SECTION_KEYWORDS[section].split())
        if self._markup == "opaque" or self._chance(0.1):
            class_name = self._random.choice(["", f"c{self._random.randrange(1000)}"])
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: self._link(max_words), " | ")
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _blurb(self) -> str:
        return self._wrap("p p div", self._prose())

    def _heading(self) -> str:
        return self._wrap("h2 h3 h4", self._words(1, 4))

    def _caption(self, section: str) -> str:
        return self._wrap(
            "h2 h3", self._random.choice(SECTION_CAPTIONS[section].split(", ")).title()
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = f'<a href="/">{self._site}</a>' if self._chance(0.6) else self._site
        extras = self._some(0.4, self._blurb, self._menu, self._form)
        return self._part("header", self._wrap("h1 h2 div div", site_name) + extras)

    def _notice(self) -> str:
        text = self._prose() + (" We use cookies." if self._chance(0.5) else "")
        button = "<button>OK</button>" if self._chance(0.6) else ""
        return self._part("notice", self._wrap("p span", text) + button)

    def _advert(self) -> str:
        if self._chance(0.3):
            return self._part("advert", self._blurb() + self._some(0.5, self._link))
        text = self._prose() if self._chance(0.6) else self._link(12)
        return self._part(
            "advert", text, "div" if self._markup == "opaque" else "div div div p"
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        content = self._some(0.4, self._heading, self._blurb) + fields
        return self._part(
            "form", f"<form>{content}</form>" if self._chance(0.8) else content
        )

    def _teaser(self) -> str:
        tags = "article div" if self._markup == "semantic" else "div"
        return self._wrap(tags, f"<h3>{self._link(8)}</h3>{self._blurb()}")

    def _sidebar(self) -> str:
        build_entry = self._random.choice(
            [lambda: self._links(9), self._blurb, self._teaser]
        )
        return self._part(
            "sidebar", self._some(0.6, self._heading) + self._several(1, 2, build_entry)
        )

    def _more_stories(self) -> str:
        heading = self._caption("sidebar") if self._chance(0.5) else self._heading()
        build_entry = self._teaser if self._chance(0.7) else self._signed_line
        return self._wrap("div section", heading + self._several(2, 4, build_entry))

    def _signed_line(self) -> str:
        return self._wrap("p div div", f"{self._link()} {self._prose()}")

    def _comment(self) -> str:
        author = self._wrap(
            "div p h4", self._link() if self._chance(0.5) else self._words(1, 4)
        )
        content = self._some(0.7, lambda: author) + self._several(1, 2, self._blurb)
        content += self._some(0.4, self._link)
        if self._chance(0.5):
            return self._part("comments", content)
        return self._wrap(
            "article div li" if self._markup == "semantic" else "div li", content
        )

    def _comments(self) -> str:
        build_entry = self._random.choices(
            [self._comment, self._blurb, self._signed_line], [4, 1, 1]
        )[0]
        heading = (
            self._caption("comments")
            if self._chance(0.4)
            else self._some(0.5, self._heading)
        )
        return self._part("comments", heading + self._several(1, 6, build_entry))

    def _appendix(self) -> str:
        """Generate comments or teasers with no wrapper element, identified only by a caption."""
        build_entry = self._blurb if self._chance(0.7) else self._signed_line
        return self._caption(
            self._random.choice(list(SECTION_CAPTIONS))
        ) + self._several(1, 5, build_entry)

    def _footer(self) -> str:
        legal = self._wrap("p span", f"&copy; {self._site} {self._prose()}")
        return self._part("footer", self._some(0.4, self._links, self._blurb) + legal)

    def _byline(self) -> str:
        text = f"{self._words(1, 3)} {self._some(0.5, self._link)}"
        return self._part(
            "byline", text, "div" if self._markup == "opaque" else "div p"
        )

    def _main(self, tag: str, text: str) -> str:
        """Record and render a main-text block. Longer blocks may include an inline link."""
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 4 and self._chance(0.25):
            text = " ".join([words[0], '<a href="/">', *words[1:3], "</a>", *words[3:]])
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag.split()[0]}>"

    def _passage(self, tag: str) -> str:
        kind = self._random.choices(
            ["text", "heading", "list", "quote", "code", "table", "figure", "insert"],
            weights=[62, 10, 6, 4, 2, 2, 2, 12],
        )[0]
        match kind:
            case "heading":
                return self._main(
                    self._random.choice(["h2", "h2", "h3", "h4"]), self._words(1, 8)
                )
            case "list":
                items = self._several(2, 5, lambda: self._main("li", self._prose()))
                return self._wrap("ul ol", items)
            case "quote" if self._chance(0.5):
                return f"<blockquote>{self._main('p', self._prose())}</blockquote>"
            case "quote" | "code":
                return self._main(
                    "pre" if kind == "code" else "blockquote", self._prose()
                )
            case "table":
                return (
                    f"<table>{self._row('th')}{self._several(1, 3, self._row)}</table>"
                )
            case "figure":
                return f"<figure><img>{self._main('figcaption', self._words(2, 12))}</figure>"
            case "insert":
                builders = [
                    self._advert,
                    self._advert,
                    self._sidebar,
                    self._form,
                    self._notice,
                ]
                return self._random.choice([*builders, self._menu])()
        return self._main(tag, self._prose())

    def _row(self, tag: str = "td") -> str:
        return f"<tr>{self._several(2, 3, lambda: self._main(tag, self._words(1, 5)))}</tr>"

    def _article(self, bare: bool) -> str:
        header = ""
        if self._chance(0.9):
            heading_tag = self._random.choices(
                ["h1", "h2", 'div class="title"'], [16, 3, 1]
            )[0]
            header = self._main(heading_tag, self._title)
            header += self._some(0.3, self._byline)
            header = self._part("header", header) if self._chance(0.2) else header
        tag = self._random.choices(
            ["p", "div", 'div class="block"', "br"], [15, 1, 2, 2]
        )[0]

        def build_passages() -> str:
            first = self._main(tag, self._prose())
            max_count = self._random.choice([1, 5, 12])
            return first + self._several(0, max_count, lambda: self._passage(tag))

        if self._chance(0.15):
            body = self._several(
                2, 3, lambda: self._wrap("section section div", build_passages())
            )
        else:
            body = build_passages()
        if self._chance(0.3):
            body = (
                self._part("article", body)
                if self._markup == "named"
                else f"<div>{body}</div>"
            )
        suffix = self._some(0.12, self._comments, self._footer, self._sidebar)
        suffix += self._some(0.1, self._appendix)
        if self._chance(0.08):
            first = header + body
            second = build_passages() + suffix
            html = f'<div class="row">{first}</div>{self._advert()}<div class="row">{second}</div>'
            return html if self._chance(0.5) else self._part("article", html)
        return (
            header + body + suffix
            if bare
            else self._part("article", header + body + suffix)
        )
