"""Generate labelled synthetic pages to train the block labeller on layouts a crawl may lack.

Pages are built from the given words, using landmark tags, class names only, or neither.
"""

import html
import random
from collections.abc import Sequence

from ringfence.llm.html_blocks import SECTION_KEYWORDS, Block, PageParser

# A private-use character marks the main text while a page is being built.
_MAIN_TEXT_MARKER = "\ue000"
_SECTION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_GENERIC_CLASS_NAMES = (
    "box col container grid inner item left module outer page panel row wrap".split()
)


def generate_labelled_page(
    words: Sequence[str], seed: int, parser: PageParser
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and their main-text labels."""
    blocks = parser.blocks(_LayoutGenerator(words, seed).page())
    clean_blocks = [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ]
    return clean_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        # Probabilities that a section uses its landmark tag or, failing that, a descriptive class.
        self._tagged, self._named = self._pick((0.9, 1), (0.5, 1), (0, 1), (0, 0))
        self._frame = self._pick(
            "div", "div", "section", "div" if self._named else "td"
        )

    def page(self) -> str:
        top_sections = self._some(notice=0.3, header=0.7, menu=0.7, advert=0.3)
        content = self._article() * self._chance(0.93) + self._some(
            comments=0.4, form=0.2
        )
        content = (
            self._some(sidebar=0.2) + content + self._some(sidebar=0.4, advert=0.2)
        )
        if self._chance(0.4):
            content = self._wrap("content", "main", content)
        body = (
            top_sections
            + self._box(content, 0.4)
            + self._some(footer=0.8, notice=0.2, hidden=0.1)
        )
        body = f"<table><tr>{body}</table>" if self._frame == "td" else body
        return f"<html><body>{self._box(body, 0.4)}</body></html>"

    def _article(self) -> str:
        title = self._element(
            "h1", self._phrase(2, 12, _MAIN_TEXT_MARKER)
        ) * self._chance(0.85)
        if self._tagged and self._chance(0.15):
            return f"<article><header>{title}</header>{self._article_body()}</article>"
        if self._chance(0.1):
            return title + self._article_body()
        return self._wrap(
            "content", self._pick("article", "main"), title + self._article_body()
        )

    def _article_body(self) -> str:
        fragments = [self._element("p", self._prose(1, 60, _MAIN_TEXT_MARKER))]
        for _ in range(self._pick(0, 1, 2, 3, 5, 8, 12) + 2 * (not self._named)):
            fragments += [
                self._some(advert=0.06, sidebar=0.03, form=0.02, notice=0.02),
                self._piece(),
            ]
        body = "".join(fragments)
        body = self._wrap("content", "section", body) if self._chance(0.3) else body
        return body + self._some(
            sharing=0.15, footer=0.1, comments=0.15, menu=0.05, hidden=0.05
        )

    def _piece(self) -> str:
        def generate_elements(tag: str, max_words: int) -> str:
            count = self._random.randint(2, 4)
            phrases = [
                self._phrase(1, max_words, _MAIN_TEXT_MARKER) for _ in range(count)
            ]
            return "".join(self._element(tag, phrase) for phrase in phrases)

        kind = self._pick(
            *["p"] * 9, "h2", "h2", "ul", "ol", "dl", "table", "figure", "quote"
        )
        if kind in ("ul", "ol", "dl"):
            return self._element(
                kind, generate_elements("dd" if kind == "dl" else "li", 15)
            )
        if kind == "table":
            return f"<table><tr>{generate_elements('th', 2)}</tr><tr>{generate_elements('td', 6)}</tr></table>"
        if kind == "figure":
            return f"<figure><figcaption>{self._phrase(3, 15, _MAIN_TEXT_MARKER)}</figcaption></figure>"
        if kind == "h2":
            return (
                self._element("h2", self._phrase(1, 8, _MAIN_TEXT_MARKER))
                + self._piece()
            )
        text = self._prose(
            1, self._pick(5, 30, 90), _MAIN_TEXT_MARKER
        ) + f" {self._link()}" * self._chance(0.2)
        if kind == "quote":
            text = self._element("p", text) if self._chance(0.4) else text
        return self._element(
            kind if kind == "p" else self._pick("blockquote", "pre", "div"), text
        )

    def _some(self, **probabilities: float) -> str:
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(
            self._wrap(section, _SECTION_TAGS.get(section), self._furniture(section))
            for section in sections
        )

    def _furniture(self, section: str) -> str:
        heading_tag = self._pick("h1", "div") if section == "header" else "h3"
        heading = self._element(heading_tag, self._phrase(1, 4)) * self._chance(0.5)
        links = [self._link() for _ in range(self._random.randint(2, 6))]
        menu = self._pick(" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")
        max_words = self._pick(15, 15, 40, 90 if self._named else 60)
        count = self._pick(1, 1, 2, 4)
        paragraphs = [self._prose(3, max_words) for _ in range(count)]
        body = self._pick(
            paragraphs[0], "".join(self._element("p", text) for text in paragraphs)
        )
        button = self._element(
            self._pick("button", "label", "select"), self._phrase(1, 2)
        )
        copyright_text = f"© {self._prose(2, 8)}"
        if section == "comments":
            tag = self._pick("div", "li", "article" if self._named else "div")
            author = self._pick("", self._link(), self._phrase(1, 4))
            posts = (f"<div>{author}</div><p>{text}" for text in paragraphs)
            return heading + "".join(self._element(tag, post) for post in posts)
        return {
            "menu": menu,
            "sharing": menu,
            "header": heading + self._pick(menu, body, ""),
            "footer": self._pick(menu, "")
            + self._pick(body, copyright_text, f"<p>{copyright_text}</p>"),
            "sidebar": heading + self._pick(menu, body, body + menu),
            "form": heading + body + button,
            "notice": body + self._pick(button, ""),
        }.get(section, body)

    def _wrap(self, section: str, tag: str | None, content: str) -> str:
        if tag and self._chance(self._tagged):
            return self._element(tag, content)
        if not self._named:
            return self._element(self._frame, content)
        class_name = self._pick(*SECTION_KEYWORDS[section].split()) + self._pick(
            "", "", "-area", "-content"
        )
        tag = self._pick("div", self._frame)
        return f'<{tag} class="{class_name}">{self._box(content, 0.2)}</{tag}>'

    def _element(self, tag: str, content: str) -> str:
        class_name = self._pick(
            self._pick(*_GENERIC_CLASS_NAMES), self._phrase(1, 1)
        ) * self._chance(0.3)
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _box(self, content: str, probability: float) -> str:
        return self._element("div", content) if self._chance(probability) else content

    def _link(self) -> str:
        return f'<a href="/">{self._phrase(1, self._pick(1, 2, 6))}</a>'

    def _prose(self, min_words: int, max_words: int, marker: str = "") -> str:
        return self._phrase(min_words, max_words, marker) + "." * self._chance(0.8)

    def _phrase(self, min_words: int, max_words: int, marker: str = "") -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return marker + html.escape(" ".join(words))

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
