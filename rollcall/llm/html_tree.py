"""A lenient HTML tree builder that infers omitted tags, as browsers do."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Element categories, as defined by the HTML standard's parsing and rendering rules.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p plaintext pre search section
    summary table xmp"""
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = _tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | _tag_set("applet caption marquee object table template")

# A misnested end tag reopens at most this many elements, which keeps parsing linear.
_MAX_REOPENED_ELEMENTS = 8
# Boundary tags per scope. An open element cannot be closed across a scope boundary.
_SCOPE_BOUNDARIES = {
    "table": _tag_set("table template"),
    "block": _SCOPE_TAGS,
    "item": _SCOPE_TAGS | LIST_TAGS | {"dl"},
    "inline": _SCOPE_TAGS | BLOCK_TAGS | _TABLE_PART_TAGS,
}
_SCOPES_BY_TAG = {
    tag: [scope for scope, tags in _SCOPE_BOUNDARIES.items() if tag in tags]
    for tag in _SCOPE_BOUNDARIES["inline"]
}
# Maps a start tag to the open elements it implicitly closes and the scope to look in.
_IMPLIED_END_TAGS = {
    "li": (("li",), "item"),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), "item")),
    "option": (("option",), "inline"),
    "optgroup": (("option", "optgroup"), "inline"),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), "inline")),
    "a": (("a",), "inline"),
    "button": (("button",), "block"),
    **dict.fromkeys(CELL_TAGS, ((*CELL_TAGS, "caption"), "table")),
    "tr": (("tr", "caption"), "table"),
    **dict.fromkeys(
        (*ROW_GROUP_TAGS, "caption"), ((*ROW_GROUP_TAGS, "caption"), "table")
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


class Element:
    """An HTML element with its tag, attributes, text-related inline styles and children."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        style = attributes.get("style")
        self.style = (
            dict(_CSS_DECLARATION_PATTERN.findall(style.lower())) if style else {}
        )

    def is_displayed(self) -> bool:
        """Return False if this element and all its descendants are excluded from the layout."""
        if self.tag in _HIDDEN_TAGS:
            return False
        if "display" in self.style:
            return self.style["display"] != "none"
        is_closed_dialog = self.tag == "dialog" and "open" not in self.attributes
        return not is_closed_dialog and "hidden" not in self.attributes


def parse(html: str) -> Element:
    """Parse a page and return its body element. Accepts any string and runs in linear time."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.text(_decode_char_refs(html[pos : markup.start()]))
        pos = markup.end()
        closing, tag, attr_text = markup.groups()
        if tag and closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(
                tag := tag.lower(), _parse_attributes(attr_text) if attr_text else {}
            )
            if attr_text.endswith("/") and builder.in_foreign_content():
                builder.end(tag)
            elif tag in ("listing", "pre"):
                pos += html.startswith("\n", pos)
            elif tag in _RAW_TEXT_TAGS or tag == "plaintext":
                stop = (
                    _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                    if tag in _RAW_TEXT_TAGS
                    else None
                )
                builder.text(
                    _decode_char_refs(html[pos:stop])
                    if tag == "textarea"
                    else html[pos:stop]
                )
                pos = stop or len(html)
    builder.text(_decode_char_refs(html[pos:]))
    return builder.open[0]


def _decode_char_refs(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight significant digits, which is already out of range.
    """
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


class _TreeBuilder:
    """Builds the tree on a stack of open elements, indexed by tag and scope to avoid scans."""

    def __init__(self) -> None:
        self.open = [Element("body", {})]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._walls = {scope: [0] for scope in _SCOPE_BOUNDARIES}
        # Hidden formatting elements (e.g. <b hidden>) closed by a block's end, to reopen after it.
        self._interrupted: dict[str, dict[str, str]] = {}

    def in_foreign_content(self) -> bool:
        return bool(self._depths["svg"] or self._depths["math"])

    def text(self, text: str) -> None:
        if text.strip():
            self._resume_formatting()
            self._attach(text)
        elif self.open[-1].tag not in _TABLE_STRUCTURE_TAGS:
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        outside_table = tag in _TABLE_PART_TAGS and not self._depths["table"]
        if outside_table or tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _TABLE_PART_TAGS:
            self._prepare_table(tag)
        elif tag in BLOCK_TAGS:
            self._close(("p",), "block")
            current_tag = self.open[-1].tag
            if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
                self._pop()
            elif tag == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
                self._close(("table",), "table")
        self._push(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "br":
            self._push("br", {})
        elif tag == "p" and not self._close(("p",), "block"):
            self._attach(Element("p", {}))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), "table")
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, "block")
        elif (
            tag in _SCOPES_BY_TAG or tag in _HIDDEN_TAGS or tag in ("button", "select")
        ):
            self._close((tag,), "item" if tag == "li" else "block")
        elif not self._close((tag,), "inline") and tag in _FORMATTING_TAGS:
            self._close_across_blocks(tag)
        self._interrupted.pop(tag, None)

    def _prepare_table(self, tag: str) -> None:
        """Pop the stack back to a table context and insert any implied ``tbody`` and ``tr``."""
        while (
            self.open[-1].tag not in _TABLE_STRUCTURE_TAGS
            and self.open[-1].tag != "template"
        ):
            self._pop()
        if tag in ("tr", *CELL_TAGS) and self.open[-1].tag == "table":
            self._push("tbody", {})
        if tag in CELL_TAGS and self.open[-1].tag in ROW_GROUP_TAGS:
            self._push("tr", {})
        self._interrupted.clear()

    def _close(self, tags: tuple[str, ...] | frozenset[str], scope: str) -> bool:
        """Close the outermost of ``tags`` in scope and its descendants; return True if found."""
        boundary = self._walls[scope][-1]
        depths = [
            stack[-1]
            for tag in tags
            if (stack := self._depths[tag]) and stack[-1] >= boundary
        ]
        if depths:
            for _ in range(len(self.open) - min(depths)):
                self._pop()
        return bool(depths)

    def _close_across_blocks(self, tag: str) -> None:
        """Close a misnested hidden tag (``<b hidden><p>a</b>b``) and reopen its blocks outside it."""
        depth = (self._depths[tag] or [0])[-1]
        if (
            len(self.open) - depth <= _MAX_REOPENED_ELEMENTS
            and not self.open[depth].is_displayed()
        ):
            descendants = self.open[depth + 1 :]
            if self._close((tag,), "block"):
                for element in descendants:
                    self._interrupted.pop(element.tag, None)
                    self._push(element.tag, element.attributes)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            self._push(*self._interrupted.popitem())

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        self._attach(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self.open))
            for scope in _SCOPES_BY_TAG.get(tag, ()):
                self._walls[scope].append(len(self.open))
            self.open.append(element)

    def _pop(self) -> None:
        element = self.open.pop()
        self._depths[element.tag].pop()
        for scope in _SCOPES_BY_TAG.get(element.tag, ()):
            self._walls[scope].pop()
        if element.tag in _SCOPE_TAGS:
            self._interrupted.clear()
        elif element.tag in _FORMATTING_TAGS and not element.is_displayed():
            self._interrupted[element.tag] = element.attributes

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element.

        Table content outside any cell is inserted before the table (foster parenting).
        """
        parent = self.open[-1]
        if (
            parent.tag in _TABLE_STRUCTURE_TAGS
            and getattr(node, "tag", None) not in _TABLE_PART_TAGS
        ):
            if self.open[depth := self._walls["table"][-1]].tag == "table":
                self.open[depth - 1].children.insert(-1, node)
        else:
            parent.children.append(node)
