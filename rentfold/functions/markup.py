"""Lenient HTML parser that extracts listing cards and their fields from a page.

An end tag closes all elements up to the nearest matching open tag, and is ignored if there is none.
Void and self-closing tags are never left open. Unclosed elements extend to the end of the page.
Comments, scripts and styles contribute no text or elements.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from html import unescape

# HTML elements that have no end tag, including obsolete ones.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source "
    "track wbr".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"(<(?:!--.*?(?:-->|\Z)"
    rf"|(?i:script)(?=[\s/>]){_TAG_REST}(?<!/)>.*?(?:</(?i:script)\s*>|\Z)"
    rf"|(?i:style)(?=[\s/>]){_TAG_REST}(?<!/)>.*?(?:</(?i:style)\s*>|\Z)"
    rf"|[a-zA-Z]{_TAG_REST}>?"
    r"|[/!?][^>]*+>?))",
    re.DOTALL | re.ASCII,
)
_TAG_PATTERN = re.compile(
    r"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*)(.*)>", re.DOTALL | re.I | re.A
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELECTOR_PATTERN = re.compile(r"([\w-]+)?(?:\.([\w-]+))?(?:\[([\w-]+)=([^\]]+)\])?")
_TAG_CACHE_SIZE = 10_000


def _parse_selector(selector: str) -> tuple:
    match = _SELECTOR_PATTERN.fullmatch(selector)
    if not selector or not match:
        raise ValueError(
            f"expected tag, .class or [attribute=value] in that order: {selector!r}"
        )
    tag, css_class, attribute, value = match.groups()
    return tag and tag.lower(), css_class, attribute and attribute.lower(), value


def telltale(selector: str) -> str:
    """Build a Java regex prefilter to skip parsing pages that cannot match the selector.

    It matches the literal class or attribute value, or any HTML entity in that attribute, since an
    entity could encode the value. For a tag-only selector, it matches the start tag.
    """
    tag, css_class, attribute, value = _parse_selector(selector)
    if not css_class and not value:
        return rf"(?i:<\Q{tag}\E)"
    name = "class" if css_class else attribute
    return rf"""\Q{css_class or value}\E|(?i:\Q{name}\E)\s*+=\s*+(?:"[^"&]*+|'[^'&]*+|[^\s&>]*+)&"""


class CardExtractor:
    """Extract the text of each field from every listing card on a page.

    A selector is `tag`, `.class`, `[attribute=value]` or a combination. A field may chain selectors
    separated by spaces; each selects the first matching descendant of the previous match.
    In `a|b`, `b` is a fallback that is tried only if `a` has no match.
    """

    def __init__(self, card: str, fields: Mapping[str, str]):
        self._card = _parse_selector(card)
        self._paths = [
            [tuple(map(_parse_selector, part.split("|"))) for part in path.split(" ")]
            for path in fields.values()
        ]
        self._steps = {
            self._card,
            *(
                step
                for path in self._paths
                for alternatives in path
                for step in alternatives
            ),
        }
        self._known_tags: dict[str, tuple] = {}

    def cards(self, html: str) -> list[tuple[str | None, ...]]:
        """Return one tuple per card in document order, with None for fields that match no element."""
        tokens = _MARKUP_PATTERN.split(html)
        text_nodes = tokens[::2]
        starts, ends = self._elements(tokens[1::2])

        def extract_field(pos: int, path: list[tuple]) -> str | None:
            for alternatives in path:
                for step in alternatives:
                    matches = starts[step]
                    next_index = bisect_right(matches, pos)
                    if next_index < len(matches) and matches[next_index] < ends[pos]:
                        pos = matches[next_index]
                        break
                else:
                    return None
            return "".join(map(unescape, text_nodes[pos + 1 : ends[pos] + 1]))

        return [
            tuple(extract_field(pos, path) for path in self._paths)
            for pos in starts[self._card]
        ]

    def _elements(self, tags: list[str]) -> tuple[dict[tuple, list[int]], list[int]]:
        """Return the start positions of each selector's matches and the end position of every element."""
        starts = {step: [] for step in self._steps}
        ends = [len(tags)] * len(tags)
        stack, open_count = [], Counter()
        for pos, tag in enumerate(tags):
            name, is_closing, is_opening, matched_steps = self._known_tags.get(
                tag
            ) or self._classify(tag)
            for step in matched_steps:
                starts[step].append(pos)
            if is_opening:
                stack.append((name, pos))
                open_count[name] += 1
            elif is_closing and open_count[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start = stack.pop()
                    open_count[closed_name] -= 1
                    ends[start] = pos
            else:
                ends[pos] = pos
        return starts, ends

    def _classify(self, tag: str) -> tuple:
        """Return a tag's name, whether it closes or opens an element, and the selectors it matches."""
        match = _TAG_PATTERN.fullmatch(tag)
        if not match:
            return None, False, False, ()
        slash = match[1]
        name = match[2].lower()
        attribute_text = match[3]
        attributes = {
            key.lower(): unescape("".join(v))
            for key, *v in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        classes = attributes.get("class", "").split()
        matched_steps = tuple(
            (selector_tag, css_class, attribute, value)
            for selector_tag, css_class, attribute, value in self._steps
            if not slash
            and selector_tag in (None, name)
            and css_class in (None, *classes)
            and attributes.get(attribute) == value
        )
        is_self_closing = attribute_text.endswith("/") and _ATTRIBUTE_PATTERN.sub(
            "_", attribute_text
        ).endswith("/")
        tag_info = (
            name,
            bool(slash),
            not (slash or is_self_closing or name in VOID_TAGS),
            matched_steps,
        )
        if len(self._known_tags) < _TAG_CACHE_SIZE:
            self._known_tags[tag] = tag_info
        return tag_info
