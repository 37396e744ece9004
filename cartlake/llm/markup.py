"""Parse a web page into a tree of hashed elements, tolerating the malformed HTML in web crawls."""

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from operator import itemgetter

import xxhash

# Element zones: boilerplate outside the main content (FRAME), content of a page with no <article>
# or <main> element (UNDECLARED), and explicitly marked main content (ARTICLE).
FRAME, UNDECLARED, ARTICLE = range(3)

# Element categories, as defined by the HTML standard.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements implicitly closed by each start tag. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that sites use to mark boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element. ``digest`` hashes its subtree's tags and text, ignoring attributes."""

    tag: str
    parent: "Element | None"
    labels: frozenset[str] = frozenset()
    hidden: bool = False
    content: list[str] = field(default_factory=list)
    digest: str = ""
    n_chars: int = 0
    link_chars: int = 0
    holds_title: bool = False
    holds_main: bool = False
    zone: int = UNDECLARED

    @property
    def key(self) -> int:
        """A hash key shared by identical subtrees in the same zone."""
        return xxhash.xxh3_64_intdigest(self.digest, self.zone) >> 1


class ParsedPage:
    """A page's elements in document order, plus its text runs with their block and element."""

    def __init__(self, html: str):
        self.elements = [Element("", None)]
        self._runs: list[tuple[int, Element, str]] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths, self._block = [0], 0
        leading_text, *parts = _MARKUP_RE.split(html)
        self._add_text(leading_text)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_down_to(1)
        self._assign_zones()

    def subtrees(self) -> list[Element]:
        """Return the block elements that contain text.

        Inline elements are excluded because they are parts of sentences, even when they repeat.
        """
        return [
            element
            for element in self.elements
            if element.n_chars and element.tag in BLOCK_TAGS
        ]

    def identity(self) -> int:
        """Return a content hash shared by pages that differ only in their ``FRAME`` zone."""
        main_text = "".join(
            text for _, element, text in self._runs if element.zone != FRAME
        )
        return xxhash.xxh3_64_intdigest(main_text) >> 1

    def text(self, template: Container[int], keep_frame: bool) -> tuple[str, int]:
        """Return the page text with template subtrees removed, and the number removed."""
        matched = {element for element in self.subtrees() if element.key in template}
        removed = set()
        for element in self.elements:
            if element in matched or element.parent in removed:
                removed.add(element)
        retained_runs = (
            (block, text)
            for block, element, text in self._runs
            if element not in removed and (keep_frame or element.zone != FRAME)
        )
        blocks = (
            "".join(map(itemgetter(1), runs))
            for _, runs in groupby(retained_runs, itemgetter(0))
        )
        lines = filter(None, (" ".join(block.split()) for block in blocks))
        return "\n".join(lines), sum(
            element.parent not in removed for element in matched
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self._open[self._block_depths[-1]].tag in tags_to_close:
                self._close_down_to(self._block_depths[-1])
        if tag in VOID_TAGS or (attributes.endswith("/") and tag not in BLOCK_TAGS):
            return
        parent = self._open[-1]
        labels, hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        element = Element(
            tag, parent, labels, hidden or parent.hidden or tag in INVISIBLE_TAGS
        )
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in BLOCK_TAGS:
            self._block += 1
        if not depths:
            return
        # A misnested inline end tag must not close blocks opened after its start tag.
        is_visible_inline = tag not in BLOCK_TAGS and not self._open[depths[-1]].hidden
        if not is_visible_inline or depths[-1] > self._block_depths[-1]:
            self._close_down_to(depths[-1])

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        text = _decode_references(raw_text) if "&" in raw_text else raw_text
        self._runs.append((self._block, element, text))
        if stripped := text.strip():
            element.content.append(stripped)
            element.n_chars += len(stripped)

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            tag, parent = element.tag, element.parent
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
            if element.n_chars:
                element.digest = xxhash.xxh3_64_hexdigest(
                    "\0".join([tag, *element.content])
                )
                parent.content.append(element.digest)
                parent.n_chars += element.n_chars
                parent.link_chars += (
                    element.n_chars if tag == "a" else element.link_chars
                )
                parent.holds_title |= element.holds_title or tag == "h1"
                parent.holds_main |= element.holds_main or tag == "main"

    def _assign_zones(self) -> None:
        root, *elements = self.elements
        article_elements, main_elements = set(), set()
        for element in elements:
            parent = element.parent
            in_content = parent in article_elements or parent in main_elements
            if parent.zone == FRAME or _is_boilerplate(
                element, in_content, root.n_chars
            ):
                element.zone = FRAME
                continue
            if parent in article_elements or (
                element.tag == "article" and element.n_chars
            ):
                article_elements.add(element)
            if parent in main_elements or (element.tag == "main" and element.n_chars):
                main_elements.add(element)
        if content_elements := article_elements or main_elements:
            for element in self.elements:
                element.zone = ARTICLE if element in content_elements else FRAME


def _is_boilerplate(element: Element, in_content: bool, page_chars: int) -> bool:
    tag, labels = element.tag, element.labels
    is_candidate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
        labels
    )
    if not in_content and not is_candidate:
        is_link_list = (
            tag in ("ul", "ol") and element.link_chars > 0.8 * element.n_chars
        )
        is_candidate = tag == "header" or "header" in labels or is_link_list
    if not is_candidate or tag in ("html", "body", "main"):
        return False
    # A wrapper around the whole article is not boilerplate, even with a class like "with-sidebar".
    return not (
        element.holds_main or (element.holds_title and 2 * element.n_chars > page_chars)
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the tokens in the class, id and role attributes, and whether the element is hidden."""
    attrs = dict(_ATTRIBUTE_RE.findall(attributes.lower()))
    label_text = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    )
    hidden = "hidden" in attrs or (
        "style" in attrs and _HIDDEN_STYLE_RE.search(attrs["style"])
    )
    return frozenset(re.findall("[a-z0-9]+", label_text) if label_text else ()), bool(
        hidden
    )


def _decode_references(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Python refuses to parse integers with thousands of digits; no valid code point needs them.
        return unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
