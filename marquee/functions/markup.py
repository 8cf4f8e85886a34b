"""Lightweight HTML parser for finding elements and extracting their text.

A single regular expression tokenizes the page into tags and text nodes, and each element is a span of text nodes.
This is several times faster than building a tree with `html.parser` and never raises on malformed markup.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape

from marquee.functions.text import WHITE_SPACE

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*+>?
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

# Start tags that implicitly close open elements whose end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "li": ("li",),
}

# Only these tags are indexed for lookup. Other tags just delimit text nodes.
_TRACKED_TAGS = frozenset("a article div h3 li ol span table td th tr ul".split())

Element = int
"""An element is identified by the index of the first text node after its start tag."""

ROOT_ELEMENT: Element = 0


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return text


class Page:
    """A parsed HTML page, stored as entity-decoded text nodes and the elements that span them."""

    def __init__(self, markup: str) -> None:
        tokens = _MARKUP.split(markup)
        self._pieces = [
            _decode_entities(text) if "&" in text else text for text in tokens[::4]
        ]
        self._attributes = ["", *tokens[3::4]]
        self._ends = [len(self._pieces)] * len(self._pieces)
        self._by_tag = defaultdict(list)
        open_tags, open_elements = [], []
        for index, tag in enumerate(tokens[2::4], 1):
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _TRACKED_TAGS:
                while open_tags and open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                    open_tags.pop()
                    self._ends[open_elements.pop()] = index
                open_tags.append(tag)
                open_elements.append(index)
                self._by_tag[tag].append(index)
            elif tag[0] == "/" and (name := tag[1:]) in open_tags:
                self._ends[open_elements.pop()] = index
                while open_tags.pop() != name:
                    self._ends[open_elements.pop()] = index

    def all(
        self,
        tag: str,
        parent: Element | None = ROOT_ELEMENT,
        css_class: str | None = None,
    ) -> list[Element]:
        """Return all descendants of `parent` matching the tag and optional CSS class, in document order."""
        if parent is None:
            return []
        elements = self._by_tag[tag]
        descendants = elements[
            bisect_right(elements, parent) : bisect_left(elements, self._ends[parent])
        ]
        if css_class is None:
            return descendants
        return [
            element
            for element in descendants
            if css_class in self.attribute(element, "class").split()
        ]

    def first(
        self,
        tag: str,
        parent: Element | None = ROOT_ELEMENT,
        css_class: str | None = None,
    ) -> Element | None:
        """Return the first element matched by `all`, or None if there is no match."""
        return next(iter(self.all(tag, parent, css_class)), None)

    def attribute(self, element: Element, name: str) -> str:
        """Return the value of an element's attribute, or '' if it is missing."""
        for key, *value_groups in _ATTRIBUTE.findall(self._attributes[element]):
            if key.lower() == name:
                return "".join(value_groups)
        return ""

    def pieces(self, element: Element | None = ROOT_ELEMENT) -> list[str]:
        """Return the trimmed text nodes inside an element."""
        if element is None:
            return []
        return [
            text.strip(WHITE_SPACE)
            for text in self._pieces[element : self._ends[element]]
        ]

    def text(self, element: Element | None) -> str | None:
        """Return an element's text content without leading or trailing whitespace."""
        if element is None:
            return None
        return "".join(self._pieces[element : self._ends[element]]).strip(WHITE_SPACE)
