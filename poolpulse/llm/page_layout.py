"""Parse an HTML page into text lines annotated with their enclosing block elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

# Matches a comment, an element whose content is never rendered as text, a tag, or a declaration.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|select|noscript|noframes|iframe)(?=[\s>])(?![^<>]*/>)
             .*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` and `tag-cookies` do not describe the element's role.
_QUALIFIER = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DESCRIPTIVE_ATTRIBUTE = re.compile(
    r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE
)
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
# Eight digits already exceed the Unicode range, so any further digits can be dropped.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tag categories: inline elements, void elements and text blocks.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th tr option".split())
# Elements that contain graphics, script templates or fallback content for old browsers.
_NON_TEXT_TAGS = frozenset("audio canvas object svg template video".split())

# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav menu aside footer form button dialog".split())
_ADVERT_NAMES = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer
    contentinfo sidebar complementary widget related share social notice cookie cookies consent
    popup modal newsletter subscribe comment comments replies""".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())

# (closing slash, tag name, attributes, trailing text). Comments only have trailing text.
_Token = tuple[str | None, str | None, str | None, str]


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the lines from `start` to `stop`.

    `box` is the element itself, or the enclosing container for plain paragraphs, headings and
    lists. `is_furniture` flags boilerplate.
    """

    tag: str
    parent: Element | None
    start: int
    stop: int = 0
    box: Element | None = None
    is_furniture: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries. `is_link` is true if all its words are link text."""

    text: str
    element: Element
    is_link: bool


class Layout:
    """A page's `lines` and block `elements`, in document order. Accepts any string as HTML."""

    def __init__(self, html: str):
        root = Element("body", None, 0)
        root.box = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._open = [root]
        self._depths = Counter()
        parts = iter(_MARKUP.split(html))
        texts = [next(parts)]
        non_link_texts, in_link = texts.copy(), False
        for slash, tag, attributes, text in self._shown(parts):
            if tag and tag not in _INLINE_TAGS:
                if texts:
                    self._add_line(texts, non_link_texts)
                    texts, non_link_texts = [], []
                if slash:
                    self._close(tag)
                    in_link = False
                elif _has_content(tag, attributes):
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = "href" in attributes.lower()
            if text:
                texts.append(text)
                if not in_link:
                    non_link_texts.append(text)
        self._add_line(texts, non_link_texts)
        for element in self._open:
            element.stop = len(self.lines)
        self._pass_marks_down()

    def _shown(self, parts: Iterator[str | None]) -> Iterator[_Token]:
        """Yield the tokens outside elements matched by `_is_skipped`.

        An unclosed skipped element ends with its enclosing paragraph or block, so it cannot hide
        the rest of the page.
        """
        skipped_tag, open_counts = None, Counter()
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            tag = tag and tag.lower()
            if tag and not skipped_tag and not slash and _is_skipped(tag, attributes):
                skipped_tag, open_counts = tag, Counter([tag])
            elif tag and skipped_tag:
                ends_paragraph = tag in _TEXT_BLOCK_TAGS and self._open[-1].tag == "p"
                if slash and open_counts[tag]:
                    open_counts[tag] -= 1
                elif (
                    self._depths[tag]
                    if slash
                    else ends_paragraph and skipped_tag not in _NON_TEXT_TAGS
                ):
                    open_counts.clear()
                elif not slash and _has_content(tag, attributes):
                    open_counts[tag] += 1
                skipped_tag = skipped_tag if open_counts[skipped_tag] else None
            if not skipped_tag:
                yield slash, tag, attributes, text

    def _add_line(self, texts: list[str], non_link_texts: list[str]) -> None:
        if text := " ".join("".join(map(_unescape_html, texts)).split()):
            has_link = len(non_link_texts) < len(texts)
            is_link = has_link and not any(
                map(str.isalnum, _unescape_html("".join(non_link_texts)))
            )
            self.lines.append(Line(text, self._open[-1], is_link))

    def _start(self, tag: str, attributes: str) -> None:
        open_tag = self._open[-1].tag
        if open_tag == "p" or (open_tag == tag and tag in _SIBLING_CLOSED_TAGS):
            self._close(open_tag)
        names, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if "-" in tag:
            names = names.union(tag.split("-"))
        in_article = (
            self._depths["article"] or self._depths["main"] or names & _ARTICLE_NAMES
        )
        element = Element(tag, self._open[-1], len(self.lines))
        element.box = (
            element.parent.box if tag in _TEXT_BLOCK_TAGS and not names else element
        )
        element.is_furniture = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or (tag == "article" and self._depths["article"] > 0)
            or (tag not in _HEADING_TAGS and not names.isdisjoint(_BOILERPLATE_NAMES))
            or (
                tag not in _HEADING_TAGS
                and "header" in (tag, *names)
                and not in_article
            )
        )
        self.elements.append(element)
        self._open.append(element)
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        while self._depths[tag]:
            element = self._open.pop()
            element.stop = len(self.lines)
            self._depths[element.tag] -= 1
            if element.tag == tag:
                return

    def _pass_marks_down(self) -> None:
        """Propagate the boilerplate flag to descendants, after clearing it on page wrappers.

        A wrapper, such as `<div id="menu-left">`, contains either `<main>` or an `<h1>` and most of
        the text. Some sites wrap the whole page in a form, so for forms an `<article>`, `<nav>` or
        `<footer>` is accepted in place of the `<h1>`.
        """
        char_offsets = [0, *accumulate(len(line.text) for line in self.lines)]
        main_ancestors = self._around("main")
        title_ancestors = self._around("h1")
        landmark_ancestors = self._around("h1", "article", "nav", "footer")
        for element in self.elements[1:]:
            has_most_text = (
                2 * (char_offsets[element.stop] - char_offsets[element.start])
                > char_offsets[-1]
            )
            wrappers = landmark_ancestors if element.tag == "form" else title_ancestors
            if element in main_ancestors or (has_most_text and element in wrappers):
                element.is_furniture = False
            element.is_furniture |= element.parent.is_furniture

    def _around(self, *tags: str) -> set[Element]:
        """Return the elements matching any of `tags`, along with their ancestors."""
        ancestors = set()
        for element in reversed(self.elements):
            if element.tag in tags or element in ancestors:
                ancestors.update((element, element.parent))
        return ancestors


def _unescape_html(text: str) -> str:
    """Decode character references, including those over Python's int conversion digit limit."""
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _has_content(tag: str, attributes: str) -> bool:
    return tag not in _VOID_TAGS and not (
        attributes and _SELF_CLOSED.search(attributes[-2:])
    )


def _is_skipped(tag: str, attributes: str) -> bool:
    """Return whether a tag opens a non-text element, a hidden inline element or an inline ad.

    Sponsored links are kept because their text is part of the surrounding sentence.
    """
    if tag in _NON_TEXT_TAGS:
        return _has_content(tag, attributes)
    if not (
        attributes and tag in _INLINE_TAGS and _DESCRIPTIVE_ATTRIBUTE.search(attributes)
    ):
        return False
    names, is_hidden = _parse_attributes(attributes)
    is_advert = tag != "a" and not names.isdisjoint(_ADVERT_NAMES)
    return (is_hidden or is_advert) and _has_content(tag, attributes)


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in a tag's class, id and role, and whether the element is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = _QUALIFIER.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, _NAME_PART.findall(names))), is_hidden
