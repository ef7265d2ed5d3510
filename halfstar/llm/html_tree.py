"""Parse HTML into a tree of its visible content, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

from halfstar.llm.html_style import (
    Cascade,
    SelectorSubject,
    resolve_cascade,
    matches_media_query,
)

# Element categories from the HTML standard and its default stylesheet.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_METADATA_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that limit it.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS | _SCOPE_TAGS),
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, BLOCK_TAGS | _SCOPE_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, {"table"})),
}

# Matches a comment, tag or declaration. An unterminated one consumes the rest of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | < (/?) ([a-zA-Z][^\s/>]*) ( (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
      | <[!?/] [^>]* >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# End-tag patterns for raw text elements, whose content is never parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{20,};?")

_VISIBILITY_PROPERTY_PATTERN = re.compile("display|visibility", re.IGNORECASE)
_VISIBILITY = {"visible": True, "initial": True, "hidden": False, "collapse": False}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str]
    children: list[Element | str]


def parse_visible_tree(html: str) -> Element:
    """Parse arbitrary text as HTML and remove content that a browser would not display."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .lstrip("\ufeff")
    )
    html = _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html)
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position, (is_end_tag, tag, attributes) = match.end(), match.groups("")
        if is_end_tag:
            builder.end_tag(tag.lower())
        elif tag := tag.lower():
            builder.start_tag(tag, attributes)
            # Self-closing syntax applies only in foreign content (SVG and MathML).
            if attributes.endswith("/") and not builder.depths.keys().isdisjoint(
                _FOREIGN_TAGS
            ):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                start = position
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                builder.add_text(html[start:position])
    builder.add_text(html[position:])

    cascade = Cascade(builder.sheets)
    unvisited = [(builder.document, True, frozenset(), frozenset())]
    while unvisited:
        unvisited += _prune_hidden_children(cascade, *unvisited.pop())
    return builder.document


def _prune_hidden_children(
    cascade: Cascade,
    parent: Element,
    is_visible: bool,
    parent_steps: frozenset,
    ancestor_steps: frozenset,
) -> Iterator[tuple]:
    """Remove hidden children in place and yield the arguments for pruning each remaining element.

    ``parent_steps`` holds the selector steps matched by ``parent``; ``ancestor_steps`` also
    includes those matched by its ancestors.
    """
    children, parent.children = parent.children, []
    elements = [child for child in children if not isinstance(child, str)]
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    summary = is_collapsed and next(
        (child for child in elements if child.tag == "summary"), None
    )
    context = {
        "": ancestor_steps,
        ">": parent_steps,
        "+": frozenset(),
        "~": frozenset(),
    }
    position = 0
    for child in children:
        if isinstance(child, str):
            if is_visible and not is_collapsed:
                parent.children.append(unescape(child))
            continue
        tag = child.tag
        attributes = child.attributes
        position = position + 1
        steps = cascade.matches(
            SelectorSubject(tag, attributes, position, len(elements)), context
        )
        context["+"], context["~"], inline_style = (
            steps,
            context["~"] | steps,
            attributes.get("style", ""),
        )
        style = resolve_cascade(steps, inline_style) if steps or inline_style else {}
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = style.get("display", "none" if is_hidden else "")
        if (
            display == "none"
            or tag in _NON_RENDERED_TAGS
            or (is_collapsed and child is not summary)
        ):
            continue
        if (
            display in ("block", "flex", "grid")
            and tag not in BLOCK_TAGS
            and tag not in _TABLE_PART_TAGS
        ):
            child.tag = "div"
        parent.children.append(child)
        is_child_visible = _VISIBILITY.get(style.get("visibility"), is_visible)
        yield child, is_child_visible, steps, (
            ancestor_steps if steps <= ancestor_steps else ancestor_steps | steps
        )


class _TreeBuilder:
    """Builds the tree, tracking open elements, their stack depths by tag, and stylesheets."""

    def __init__(self) -> None:
        head = Element("head", {}, [])
        body = Element("body", {}, [])
        self.frame = {
            "html": Element("html", {}, [head, body]),
            "head": head,
            "body": body,
        }
        self.document = Element("", {}, [self.frame["html"]])
        self.stack = [body]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.sheets: list[str] = []
        self.in_head = True

    def start_tag(self, tag: str, raw_attributes: str = "") -> None:
        matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        self.in_head = self.in_head and (
            tag in _METADATA_TAGS or tag in ("html", "head")
        )
        if tag in self.frame:
            self.frame[tag].attributes = attributes | self.frame[tag].attributes
        if tag in self.frame or (
            tag in _TABLE_PART_TAGS and "table" not in self.depths
        ):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _TABLE_PART_TAGS:
            self._enter_table_part(tag)
        self._open(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag == self.stack[-1].tag and len(self.stack) > 1:
            self._close_from(len(self.stack) - 1)
        elif tag in _NON_RENDERED_TAGS or tag == "table":
            self._end({tag}, ())
        elif tag in _TABLE_PART_TAGS:
            self._end({tag}, {"table"})
        elif tag in BLOCK_TAGS:
            if (
                not self._end(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.start_tag(tag)
                self.end_tag(tag)
        elif tag == "br":
            self._open(tag, {})
        elif not self._end({tag}, BLOCK_TAGS | _SCOPE_TAGS):
            self._end_around_blocks(tag)

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        parent.children.append(text)
        if (
            parent.tag == "style"
            and "template" not in self.depths
            and _VISIBILITY_PROPERTY_PATTERN.search(text)
        ):
            if matches_media_query(parent.attributes.get("media", "")):
                self.sheets.append(text)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, [])
        (self.frame["head"] if self.in_head else self.stack[-1]).children.append(
            element
        )
        if tag not in _VOID_TAGS:
            self.depths[tag].append(len(self.stack))
            self.stack.append(element)

    def _enter_table_part(self, tag: str) -> None:
        """Unwind the stack to a valid parent for ``tag``, opening a missing ``tr`` or ``tbody``."""
        parent_tags = (
            {"tr"} if tag in CELL_TAGS else ROW_GROUP_TAGS if tag == "tr" else {"table"}
        )
        if self._innermost(parent_tags) < self._innermost({"table"}):
            self.start_tag("tr" if tag in CELL_TAGS else "tbody")
        self._close_from(self._innermost({*parent_tags, "template"}) + 1)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def _end(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags``, unless it is outside a scope boundary."""
        if self.depths.keys().isdisjoint(tags):
            return False
        if (depth := self._innermost(tags)) < self._innermost(boundary_tags):
            return False
        self._close_from(depth)
        return True

    def _end_around_blocks(self, tag: str) -> None:
        """Handle misnested tags such as ``<b><p></b>``.

        The paragraph stays open, and content after it is placed outside the ``b``.
        """
        if (depth := self._innermost({tag})) > self._innermost(_SCOPE_TAGS):
            self.stack[depth] = Element(tag, {}, self.stack[depth - 1].children)

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.depths[element.tag].pop()
            if not self.depths[element.tag]:
                del self.depths[element.tag]
