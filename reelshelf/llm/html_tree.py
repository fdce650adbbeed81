"""Parse HTML into an element tree, restoring the optional tags that HTML allows authors to omit."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_FOREIGN_TAGS = frozenset({"math", "svg"})
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_SCOPE_TAGS = CELL_TAGS | {
    "applet",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for an open element).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Build the element tree. ``head`` is omitted because its contents are hidden wherever they appear."""

    def __init__(self):
        super().__init__()
        self.body = Element("body")
        self.root = Element("html", children=[self.body])
        self.styles: list[Element] = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )

    def _depth_of(self, tags: Collection[str], scope_tags: Collection[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope_tags) else 0

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._depth_of(tags, scope_tags):
            self._close_from(depth)
        return depth > 0

    def _begin(self, element: Element) -> None:
        self._open[-1].children.append(element)
        if element.tag not in _VOID_TAGS:
            self._push(element)

    def _begin_table_part(self, element: Element) -> None:
        """Open a table part, closing any cell, row or group that cannot contain it and adding missing parents."""
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if element.tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if element.tag == "tr" else {"table"}
        )
        if depth := self._depth_of(parent_tags, {"template"}):
            self._close_from(depth + 1)
            if "tbody" in parent_tags and self._open[-1].tag == "table":
                self._begin(Element("tbody"))
            if "tr" in parent_tags and self._open[-1].tag != "tr":
                self._begin(Element("tr"))
            self._begin(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = Element(tag, dict(reversed(attrs)))
        if tag in TABLE_PART_TAGS:
            self._begin_table_part(element)
        elif tag in ("html", "body"):
            implied = self.body if tag == "body" else self.root
            implied.attributes = element.attributes | implied.attributes
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLICIT_CLOSE_RULES:
                self._end(*_IMPLICIT_CLOSE_RULES[tag])
            if tag in BLOCK_TAGS:
                self._end(("p",), _SCOPE_TAGS)
            if tag == "table":
                self._end(("table",), _SCOPE_TAGS)
            elif tag == "style" and not self._depth_of(("noscript", "template")):
                self.styles.append(element)
            self._begin(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Honour self-closing syntax only in SVG and MathML, and on raw text elements, where no end tag would follow."""
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS and (
            self._depth_of(_FOREIGN_TAGS)
            or tag in ("iframe", "script", "style", "textarea", "title")
        ):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self._open[-1].tag != "body":
            self._close_from(len(self._open) - 1)
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._end((tag,), ("table", "template"))
        elif tag in ("br", "p"):
            if not self._end((tag,), _SCOPE_TAGS):
                self._open[-1].children.append(Element(tag))
        elif (
            tag in BLOCK_TAGS
            or tag in _SCOPE_TAGS
            or tag in ("button", "noscript", "select")
        ):
            self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS)
        elif depth := self._depth_of((tag,), _SCOPE_TAGS):
            # Block elements opened inside a misnested inline element stay open after its end tag.
            open_blocks = [
                element for element in self._open[depth:] if element.tag in BLOCK_TAGS
            ]
            self._close_from(depth)
            for block in open_blocks:
                self._push(block)

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat a marked section as a comment, as HTML does. Some ``HTMLParser`` versions reject unknown types."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Finish parsing, discarding a truncated trailing tag or comment instead of emitting it as text."""
        if not re.match("<[A-Za-z!/?]", self.rawdata):
            super().close()


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse any string as HTML and return the root element and the ``style`` elements."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    builder.close()
    return builder.root, builder.styles
