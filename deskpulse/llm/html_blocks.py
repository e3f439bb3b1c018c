"""Parse HTML, including malformed markup, into text blocks that reference their position in the element tree."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(("article", "main"))

# Elements that structure text content rather than page layout.
TEXT_TAGS = HEADINGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th
    thead tr ul""".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header legend main menu nav search section".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Open blocks that each start tag implicitly closes. Any block also closes an open paragraph or heading.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TITLE_PATTERN = re.compile(r"<title(?:\s[^<>]*+)?>([^<]*+)", re.IGNORECASE)

# CSS classes that mark inline elements as ads or screen-reader-only text.
_SKIPPED_CLASSES = frozenset(
    "ad ads adsbygoogle advert advertisement screen-reader-text sponsored sr-only visually-hidden".split()
)


@dataclass(eq=False)
class Element:
    """A block element. `path` identifies its tag and class path from the root; `names` holds its class, id and role."""

    tag: str
    names: str
    parent: "Element | None"
    path: int


class TextBlock(NamedTuple):
    """A run of text with its innermost block element and its count of non-link characters."""

    element: Element
    text: str
    unlinked: int


class ParsedPage:
    """A page's title (`name`), with its visible text `blocks` and block `elements` in document order."""

    def __init__(self, markup: str) -> None:
        self.name = (
            " ".join(html.unescape(match[1]).split())
            if (match := _TITLE_PATTERN.search(markup))
            else ""
        )
        self.elements = [Element("body", "", None, 0)]
        self.blocks: list[TextBlock] = []
        self._paths: dict[tuple[int, str, str], int] = {}
        # Stack of open elements: (tag, nearest block element including itself, is_link, is_skipped).
        self._open = [("body", self.elements[0], False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
        for text, slash, tag, raw_attrs in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=False
        ):
            if text:
                self._read(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._read(parts[-1])
        self._finish_block()

    def _read(self, text: str) -> None:
        _, _, is_link, is_skipped = self._open[-1]
        if not is_skipped and (self._pieces or not text.isspace()):
            text = html.unescape(text)
            self._pieces.append(text)
            self._linked += len(" ".join(text.split())) if is_link else 0

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1][1], text, max(len(text) - self._linked, 0))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _EMPTY_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._finish_block()
            return
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        is_block = tag in _BLOCK_TAGS or ("-" in tag and self._is_between_blocks())
        if is_block:
            self._finish_block()
            while (
                (open_tag := self._open[-1][1].tag) == "p"
                or open_tag in HEADINGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(open_tag)

        _, element, is_link, is_skipped = self._open[-1]
        if is_block:
            element = self._new_element(tag, attributes, element)
        if attributes:
            is_skipped |= not is_block and not _SKIPPED_CLASSES.isdisjoint(
                attributes.get("class", "").split()
            )
            is_link |= tag == "a" and "href" in attributes
            is_skipped |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_skipped |= "style" in attributes and bool(
                _HIDDEN_STYLE_PATTERN.search(attributes["style"])
            )
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_link, is_skipped or tag in _SKIPPED_TAGS))

    def _is_between_blocks(self) -> bool:
        """Check whether the parser is outside text content, where custom elements are blocks rather than inline."""
        return self._open[-1][1].tag not in TEXT_TAGS and not self._pieces

    def _new_element(
        self, tag: str, attributes: dict[str, str], parent: Element
    ) -> Element:
        classes = attributes.get("class", "")
        role = attributes.get("role", "")
        path_key = parent.path, tag, classes and "".join(filter(str.isalpha, classes))
        names = f"{classes} {attributes.get('id', '')} {role} {tag if '-' in tag else ''}".strip()
        resolved_tag = (
            role if role in ARTICLE_TAGS and tag in ("div", "section") else tag
        )
        self.elements.append(
            Element(
                resolved_tag,
                names,
                parent,
                self._paths.setdefault(path_key, len(self._paths) + 1),
            )
        )
        return self.elements[-1]

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        is_block = tag in _BLOCK_TAGS or (
            depths and self._open[depths[-1]][1] is not self._open[depths[-1] - 1][1]
        )
        if is_block:
            self._finish_block()
        if not depths:
            return
        depth = depths[-1]
        # An inline end tag does not close visible blocks that were opened inside the element.
        if (
            is_block
            or self._open[depth][1] is self._open[-1][1]
            or self._open[depth][3]
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()
