"""Split HTML pages into leaf text blocks and build a feature vector for each block.

Like a browser, the parser tolerates unclosed, unmatched and truncated tags. It runs in linear time
and has no limit on nesting depth.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ringfence.llm.words import Words

# Inline elements, void elements (no content), and elements whose content is never rendered.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rt s "
    "samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noframes noscript script style template textarea title".split()
)
# The elements that each start tag implicitly closes when they are the innermost open element.
IMPLIED_END_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)

# Tags with a dedicated bit in the path vector. All other tags and names share hash buckets.
KNOWN_TAGS = (
    "article main section div p h1 heading ul ol li dl table td blockquote pre figure figcaption "
    "address nav header footer aside form dialog menu button select label svg"
).split()
# Page sections and the keywords that identify them in class, id and role attributes.
SECTION_KEYWORDS = {
    "content": "article articlebody content entry main post prose story",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip",
    "header": "hdr header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "sharing": "share sharing social tags toolbar",
    "hidden": "hidden",
}

PATH_VECTOR_SIZE = 64
WORD_VECTOR_SIZE = 16
_PATH_FEATURES = [*(f"<{tag}>" for tag in KNOWN_TAGS), *SECTION_KEYWORDS]
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_PATH_HASH_BUCKETS = PATH_VECTOR_SIZE - len(_PATH_FEATURES)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Class prefixes that mark a state or topic ("has-sidebar", "tag-cookies"), not the element's role.
_QUALIFIERS = ("has-", "no-", "with-", "tag-", "category-")


def path_mask(*names: str) -> int:
    """Return the path bitmask for the given section names and tags (written as "<tag>")."""
    return sum(1 << _PATH_FEATURES.index(name) for name in set(names))


# All sections and tags that indicate boilerplate around the main content.
BOILERPLATE_MASK = path_mask(
    *(section for section in SECTION_KEYWORDS if section != "content"),
    *(
        f"<{tag}>"
        for tag in "nav header footer aside form dialog menu button select svg".split()
    ),
)
# Whole pages are often wrapped in a form or "sidebar-layout", so these tags clear the wrapper bits.
_WRAPPER_MASKS = {
    "article": path_mask("<form>", "form", "header", "menu"),
    "main": BOILERPLATE_MASK & ~path_mask("hidden"),
}


class Block(NamedTuple):
    """A text block with bitmasks for all enclosing elements (`path`) and the innermost (`leaf`).

    `containers` holds the page-local ids of the innermost element, its parent and its grandparent.
    """

    text: str
    path: int
    leaf: int
    link_share: float
    containers: tuple[int, int, int]


class _Element(NamedTuple):
    tag: str
    path: int
    leaf: int
    containers: tuple[int, int, int]


class PageParser:
    """HTML parser that caches start tag bitmasks across pages."""

    def __init__(self):
        self._bits: dict[tuple[str, str], int] = {}
        self._ends = {
            tag: re.compile(f"</{tag}(?![a-z])", re.IGNORECASE)
            for tag in NON_RENDERED_TAGS
        }

    def blocks(self, page: str) -> list[Block]:
        """Extract the text between block-level tags, in document order.

        Character references are decoded and whitespace is collapsed. A single <br> becomes a space,
        and two in a row end the block.
        """
        stack, open_tags = [_Element("", 0, 0, (0, 0, 0))], Counter()
        text_blocks, fragments, link_chars, in_link, after_break = (
            [],
            [],
            0,
            False,
            False,
        )

        def flush_block() -> None:
            nonlocal link_chars
            if text := " ".join("".join(fragments).split()):
                _, path, leaf, containers = stack[-1]
                text_blocks.append(
                    Block(text, path, leaf, min(link_chars / len(text), 1), containers)
                )
            fragments.clear()
            link_chars = 0

        def close_element() -> str:
            tag = stack.pop().tag
            open_tags[tag] -= 1
            return tag

        for token_index, (text, is_end_tag, tag, attributes) in enumerate(
            self._tokens(page), 1
        ):
            if text:
                fragments.append(_decode_entities(text))
                after_break = after_break and text.isspace()
                link_chars += in_link and len(text.strip())
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br" and not after_break:
                fragments.append(" ")
                after_break = True
            elif tag in ("br", "hr"):
                flush_block()
            elif tag and tag not in INLINE_TAGS and tag not in VOID_TAGS:
                if is_end_tag and not open_tags[tag] and tag != "p":
                    continue
                if fragments:
                    in_link = in_link and not link_chars
                    flush_block()
                if is_end_tag:
                    while open_tags[tag] and close_element() != tag:
                        pass
                elif not (attributes.endswith("/") and tag in ("svg", "math")):
                    while stack[-1].tag in (
                        "p",
                        "head",
                        *IMPLIED_END_TAGS.get(tag, "").split(),
                    ):
                        close_element()
                    stack.append(self._element(stack[-1], tag, attributes, token_index))
                    open_tags[tag] += 1
        flush_block()
        return text_blocks

    def _tokens(self, page: str) -> Iterator[tuple[str, bool, str, str]]:
        """Yield (text, is_end_tag, tag, attributes) for each run of text and the tag after it."""
        position = 0
        while markup := _MARKUP.search(page, position):
            text = page[position : markup.start()]
            position = markup.end()
            end_slash, tag, attributes = markup.groups("")
            if (tag := tag.lower()) in NON_RENDERED_TAGS:
                if not end_slash and not attributes.endswith("/"):
                    end_tag = self._ends[tag].search(page, position)
                    position = end_tag.start() if end_tag else len(page)
                tag = ""
            yield text, bool(end_slash), tag, attributes
        yield page[position:], False, "", ""

    def _element(
        self, parent: _Element, tag: str, attributes: str, element_id: int
    ) -> _Element:
        if (bits := self._bits.get((tag, attributes))) is None:
            bits = self._bits[tag, attributes] = _encode_element(tag, attributes)
        inherited_bits = parent.path & ~_WRAPPER_MASKS.get(tag, 0)
        return _Element(
            tag, inherited_bits | bits, bits, (element_id, *parent.containers[:2])
        )


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _LONG_REFERENCE.sub(r"&#\1", text)
    return html.unescape(text)


def _encode_element(tag: str, attributes: str) -> int:
    if tag in ("html", "body"):
        return 0
    features = {"<heading>" if re.fullmatch("h[2-6]", tag) else f"<{tag}>"}
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key in ("class", "id", "role", "itemprop"):
            labels = " ".join(
                name for name in value.split() if not name.startswith(_QUALIFIERS)
            )
            words = map(str.lower, _NAME_WORD.findall(labels))
            features.update(_SECTION_BY_KEYWORD.get(word, f".{word}") for word in words)
        elif key == "hidden" or (key == "style" and _INVISIBLE.search(value)):
            features.add("hidden")
    buckets = {
        len(_PATH_FEATURES) + zlib.crc32(f.encode()) % _PATH_HASH_BUCKETS
        for f in features - {*_PATH_FEATURES}
    }
    return path_mask(*features.intersection(_PATH_FEATURES)) | sum(
        1 << bit for bit in buckets
    )


def path_vectors(bits: Sequence[int] | np.ndarray) -> np.ndarray:
    as_bytes = np.asarray(bits, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def build_feature_vectors(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block.

    Features cover the block's path, leaf and hashed bag of words; each container's share of the
    page's prose and whether it holds a title or the previous block; and the block's length, link
    density, terminal punctuation and copyright symbol.
    """
    texts, paths, leaves, link_densities, containers = zip(
        *(b for page in pages for b in page)
    )
    words = Words.split(pa.array(texts))
    page_ids = np.repeat(range(len(pages)), [*map(len, pages)])
    buckets = words.owners * WORD_VECTOR_SIZE + (
        words.hashes() % WORD_VECTOR_SIZE
    ).astype(np.int64)
    bag_of_words = np.bincount(
        buckets, minlength=len(texts) * WORD_VECTOR_SIZE
    ).reshape(-1, WORD_VECTOR_SIZE)

    prose_counts = words.counts * (1 - np.array(link_densities))
    container_ids = np.unique(
        page_ids[:, None] << 32 | np.array(containers), return_inverse=True
    )[1]
    title_container_ids = container_ids[
        np.array(leaves, np.uint64) & path_mask("<h1>") > 0, 1
    ]
    # Estimated non-link word count per container, including descendants up to two levels down.
    container_counts = np.bincount(container_ids.ravel(), prose_counts.repeat(3))[
        container_ids
    ]
    columns = (
        path_vectors(paths),
        path_vectors(leaves),
        3 * (np.array(paths, np.uint64) & BOILERPLATE_MASK > 0),
        bag_of_words / (words.counts[:, None] + 4),
        np.minimum(
            container_counts
            / (np.bincount(page_ids, prose_counts)[page_ids, None] + 1),
            1,
        ),
        np.isin(container_ids, title_container_ids),
        (
            container_ids[:, :, None]
            == np.vstack([[-1] * 3, container_ids[:-1]])[:, None, :]
        ).reshape(-1, 9),
        np.minimum(np.log1p(words.counts) / 4, 1.25),
        link_densities,
        [text[-1] in ".!?。" for text in texts],
        ["©" in text for text in texts],
    )
    return np.column_stack([np.asarray(column, np.float32) for column in columns])
