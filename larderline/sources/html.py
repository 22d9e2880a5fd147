"""Extract links and main content from an HTML page for the scraper. Runs on the executors.

A single regular expression tokenizes a page into text and tags. This is several times faster than
the standard library's parser, which the tests compare it against. Omitted tags are not inferred.
"""

import re
import sys
from dataclasses import dataclass
from html import unescape

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that may contain a page's main text, in priority order.
MAIN_TEXT_TAGS = ("main", "article", "body")

_ATTRIBUTE_VALUE = r"""=++ \s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ )"""
_INSIDE_TAG = rf"(?: [^=>]++ | {_ATTRIBUTE_VALUE} )*+"
# A tag that ends in "/>" is self-closing, unless the slash is part of an unquoted value.
_REST_OF_OPENING_TAG = rf"(?: [^=>/]++ | /(?!>) | {_ATTRIBUTE_VALUE} )*+ >"
_TEXT_THEN_MARKUP = re.compile(
    rf"""(?P<text> (?: [^<]++ | < (?![a-z/!?]) | < [^>]*+ \Z )*+ )
    (?: <!-- .*? (?: --\s*> | \Z )
      | < (?P<code> script | style ) (?=[\s/>]) {_REST_OF_OPENING_TAG}
        .*? (?: </(?P=code)\s*> | \Z )
      | < (?P<tag> /? [a-z] [^\s/>]*+ ) (?P<inside> {_INSIDE_TAG} ) >?
      | < [/!?] [^>]*+ >
    )?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=++\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def links(html: str, marker: str = "") -> list[dict[str, str]]:
    """Return ``href`` and ``title`` for links whose URL contains ``marker``, in document order."""
    page = _Page(html)
    return [
        {"href": href, "title": page.text(link)}
        for link in page.elements("a")
        if (href := link.attributes.get("href")) is not None and marker in href
    ]


def main_content(html: str) -> dict[str, str | None]:
    """Extract a page's ``full_text`` (one line per text node) and unparsed ``publication_date``."""
    page = _Page(html)
    main = page.first(*MAIN_TEXT_TAGS)
    time = page.first("time")
    return {
        "full_text": page.text(main, "\n") if main else "",
        "publication_date": (
            time.attributes.get("datetime", page.text(time)) if time else None
        ),
    }


@dataclass
class _Element:
    """An element as a span of text nodes. An unclosed element extends to the end of the page."""

    attributes: dict[str, str]
    start: int
    end: int | None = None


class _Page:
    """A tokenized page: its text nodes, each paired with the tag that follows it."""

    def __init__(self, html: str):
        self._texts, _, tags, self._insides = zip(*_TEXT_THEN_MARKUP.findall(html))
        self._tags = list(map(str.lower, tags))

    def elements(self, tag_name: str) -> list[_Element]:
        matches = []
        open_elements = []
        closing_tag = f"/{tag_name}"
        for index, tag in enumerate(self._tags):
            if tag == tag_name:
                matches.append(
                    _parse_opening_tag(self._insides[index], start=index + 1)
                )
                if matches[-1].end is None:
                    open_elements.append(matches[-1])
            elif tag == closing_tag and open_elements:
                open_elements.pop().end = index + 1
        return matches

    def first(self, *tag_names: str) -> _Element | None:
        return next(
            (element for name in tag_names for element in self.elements(name)), None
        )

    def text(self, element: _Element, separator: str = "") -> str:
        nodes = (
            unescape(text).strip() for text in self._texts[element.start : element.end]
        )
        return separator.join(filter(None, nodes))


def _parse_opening_tag(attr_text: str, start: int) -> _Element:
    """Parse an opening or self-closing (``<a/>``) tag, keeping the first of repeated attributes."""
    attr_matches = reversed(_ATTRIBUTE.findall(attr_text))
    attributes = {
        name.lower(): unescape("".join(value)) for name, *value in attr_matches
    }
    is_self_closing = attr_text.endswith("/") and _ATTRIBUTE.sub(
        " ", attr_text
    ).endswith("/")
    return _Element(attributes, start, start if is_self_closing else None)
