"""Lenient, linear-time HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"

# Block-level elements. All others, except hyphenated custom elements, are inline and do not create a node.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
# End tag patterns for elements whose content is never rendered as text.
_NON_RENDERED_END_TAGS = {
    name: re.compile(rf"</{name}(?![\w-])[^>]*>?", re.IGNORECASE)
    for name in "audio canvas iframe noscript object script select style svg template textarea title video".split()
}
# The open elements that each start tag implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
    "button": (),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*>?|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Used to truncate decimal character references: eight significant digits are already outside the Unicode range,
# and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """An element or text block. ``names`` holds the class, id and role values; the root's ``parent`` is -1."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, with parents before children.

    Character references are decoded and whitespace is collapsed. Unclosed elements are closed implicitly by the
    next block or an ancestor's end tag. An unmatched end tag only ends the current text block.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _NON_RENDERED_END_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _NON_RENDERED_END_TAGS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, "#page")]
        self._open, self._open_tags = [0], Counter()
        self._pieces, self._link_chars = [], 0
        # Depth at which the current link was opened, or 0 outside a link.
        self._link_depth = 0
        # Tag and attributes of the inline element that starts the current block, and whether it has been closed.
        self._wrapper = ("", "")
        self._wrapper_ended = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self.end_block()
            while self.nodes[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_innermost()
            self.nodes.append(
                Node(
                    self._open[-1],
                    len(self._open),
                    tag,
                    _extract_class_id_role(attributes),
                )
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif attributes and not self._pieces:
            self._wrapper, self._wrapper_ended = (tag, attributes), False

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self.end_block()
            remaining = max(self._open_tags[tag] - 1, 0)
            while self._open_tags[tag] > remaining:
                self._close_innermost()
        elif tag == "a":
            self._link_depth = 0
        elif tag == self._wrapper[0]:
            self._wrapper_ended = True

    def add_text(self, fragment: str) -> None:
        is_blank = not fragment.strip()
        if self._pieces or not is_blank:
            self._pieces.append(_decode_entities(fragment))
            self._link_chars += len(self._pieces[-1].strip()) if self._link_depth else 0
        if self._wrapper_ended and not is_blank:
            self._wrapper = ("", "")

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            names = (
                _extract_class_id_role(self._wrapper[1]) if self._wrapper_ended else ""
            )
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(self._open[-1], len(self._open), TEXT_TAG, names, text, link_chars)
            )
        self._pieces, self._link_chars, self._wrapper, self._wrapper_ended = (
            [],
            0,
            ("", ""),
            False,
        )

    def _close_innermost(self) -> None:
        self._open_tags[self.nodes[self._open.pop()].tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _extract_class_id_role(attributes: str) -> str:
    names = []
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role", "itemprop"):
            names.append(value.strip("\"'"))
        elif key == "hidden" or key == "style" and _INVISIBLE_STYLE.search(value):
            names.append("hidden")
    return " ".join(names)
