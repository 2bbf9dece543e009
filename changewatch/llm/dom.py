"""Parse HTML pages into slot trees and align them using simple tree matching.

Only block elements become nodes; inline markup is flattened into their text. Similar siblings, such as article
paragraphs or menu items, are merged into one slot, so pages that share a template have the same tree regardless of
length. Siblings of many different kinds keep separate slots and are merged only in the layout used for alignment.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Prose elements hold text content; container elements only group or lay out other blocks.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre "
    "table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup "
    "main menu nav section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not part of the page's readable content.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |[!?][^>]*+>?
          |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
          |(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Short numbers distinguish layout elements, as in col-8. Longer ones are serial numbers and are dropped.
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<![0-9])[0-9]{1,2}(?![0-9])")

# Elements nested deeper than this become siblings of their parents and keep all their text.
_MAX_DEPTH = 100
# Alignment is quadratic in the number of siblings, so a layout merges kinds beyond this limit by tag alone.
_MAX_SIBLING_KINDS = 32

Layout = tuple[tuple[int, str], ...]
"""A tree encoded as ``(parent, label)`` per node in document order. A label is a tag, a dot and the leading names."""


@dataclass(slots=True)
class Slot:
    """One or more similar elements at the same position in a page. Its subtree spans its own index up to ``end``."""

    tag: str
    names: tuple[str, ...]
    parent: int
    elements: int
    end: int = 0
    texts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    @property
    def label(self) -> str:
        return f"{self.tag}.{'-'.join(self.names[:2])}"


@dataclass(frozen=True)
class Page:
    """A parsed page: its slots, and its ``(slot index, text)`` blocks in document order."""

    slots: list[Slot]
    blocks: list[tuple[int, str]]

    @property
    def layout(self) -> Layout:
        return self.folded()[0]

    def folded(self) -> tuple[Layout, list[int]]:
        """Return the layout used for alignment, with long sibling lists merged, and each slot's node index in it."""
        layout, slot_to_node = [], [0] * len(self.slots)

        def add_node(indices: list[int], parent: int) -> None:
            node = len(layout)
            labels = {self.slots[index].label for index in indices}
            layout.append(
                (
                    parent,
                    (
                        labels.pop()
                        if len(labels) == 1
                        else f"{self.slots[indices[0]].tag}."
                    ),
                )
            )
            for index in indices:
                slot_to_node[index] = node
            children = [child for index in indices for child in self.children(index)]
            is_short = len(indices) == 1 and len(children) <= _MAX_SIBLING_KINDS
            for group in (
                ([child] for child in children)
                if is_short
                else _coarsen_sibling_groups(self.slots, children)
            ):
                add_node(group, node)

        add_node([0], -1)
        return tuple(layout), slot_to_node

    def text_of(self, slot_indices: set[int]) -> str:
        """Return the text blocks of the given slots in document order, one per line."""
        return "\n".join(text for index, text in self.blocks if index in slot_indices)

    def children(self, index: int) -> Iterator[int]:
        child = index + 1
        while child < self.slots[index].end:
            yield child
            child = self.slots[child].end

    def upwards(self, index: int) -> Iterator[int]:
        """Yield ``index`` and then its ancestors."""
        while index >= 0:
            yield index
            index = self.slots[index].parent


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating missing and unmatched tags. ``names`` are the class, id and role tokens."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[offset:])
    builder.end_block()

    page = Page([], [])
    _merge_into_slots([builder.root], -1, page.slots)
    for element, text, link_chars in builder.blocks:
        slot = page.slots[element.slot]
        slot.texts.append(text)
        slot.chars += len(text)
        slot.link_chars += min(link_chars, len(text))
        page.blocks.append((element.slot, text))
    return page


def align(layout: Layout, seed: Layout) -> dict[int, int]:
    """Map nodes of ``layout`` to nodes of ``seed`` using simple tree matching (Yang, 1991).

    The mapping preserves parents and sibling order, pairs only equal tags, and maximizes the total score: each pair
    scores 1, or 3 if the names also match.
    """
    if layout == seed:
        return {index: index for index in range(len(layout))}
    children = _children(layout)
    seed_children = _children(seed)

    def match_subtrees(node: int, seed_node: int) -> tuple[int, tuple]:
        label = layout[node][1]
        seed_label = seed[seed_node][1]
        if label.partition(".")[0] != seed_label.partition(".")[0]:
            return 0, ()
        prev_row = [(3 if label == seed_label else 1, ((node, seed_node),))] * (
            len(seed_children[seed_node]) + 1
        )
        for child in children[node]:
            row = prev_row[:1]
            for column, seed_child in enumerate(seed_children[seed_node]):
                (score, pairs), (prev_score, prev_pairs) = (
                    match_subtrees(child, seed_child),
                    prev_row[column],
                )
                candidate = (prev_score + score, prev_pairs + pairs)
                row.append(
                    max(
                        prev_row[column + 1],
                        row[column],
                        candidate,
                        key=lambda matching: matching[0],
                    )
                )
            prev_row = row
        return prev_row[-1]

    return dict(match_subtrees(0, 0)[1])


def _children(layout: Layout) -> list[list[int]]:
    children = [[] for _ in layout]
    for index, (parent, _) in enumerate(layout[1:], 1):
        children[parent].append(index)
    return children


@dataclass(slots=True)
class _Element:
    tag: str
    names: tuple[str, ...] = ()
    is_muted: bool = False
    children: list["_Element"] = field(default_factory=list)
    slot: int = 0


class _TreeBuilder:
    """Builds the tree of block elements and splits the text into ``(element, text, link_chars)`` blocks."""

    def __init__(self) -> None:
        self.root = _Element("body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [self.root]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_muted:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._innermost_block(), text, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        is_block = _is_block(tag)
        if is_block:
            self.end_block()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_innermost()
        elif tag == "a":
            self._in_link = "href" in attribute_text.lower()

        should_parse = attribute_text and (
            is_block or "hidden" in attribute_text or "none" in attribute_text
        )
        attributes = (
            {name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)}
            if should_parse
            else {}
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or tag in _IGNORED_TAGS or self._open[-1].is_muted:
            if not attribute_text.endswith("/"):
                self._push(_Element(tag, is_muted=True))
        elif is_block:
            # The id of a heading or paragraph is a link anchor and does not indicate its role.
            name_attributes = (
                ("class", "role")
                if tag == "p" or tag[1:].isdigit()
                else ("class", "id", "role")
            )
            names = (
                " ".join(attributes.get(name, "") for name in name_attributes)
                if attributes
                else ""
            )
            element = _Element(tag, tuple(map(str.lower, _NAME_WORD.findall(names))))
            self._open[min(len(self._open), _MAX_DEPTH) - 1].children.append(element)
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif _is_block(tag):
            self.end_block()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _innermost_block(self) -> _Element:
        return next(element for element in reversed(self._open) if not element.is_muted)

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def _is_block(tag: str) -> bool:
    return tag in PROSE_TAGS or tag in _CONTAINER_TAGS or "-" in tag


def _merge_into_slots(elements: list[_Element], parent: int, slots: list[Slot]) -> None:
    """Append one slot for ``elements``, then recursively append slots for their children.

    Children with the same tag and names are merged. Unnamed containers differ only by position, so they stay separate.
    """
    index = len(slots)
    slot = Slot(elements[0].tag, elements[0].names, parent, len(elements))
    slots.append(slot)
    groups: dict[tuple, list[_Element]] = {}
    for element in elements:
        element.slot = index
        for position, child in enumerate(element.children):
            is_positional = child.tag in ("div", "tr", "td") and not child.names
            groups.setdefault(
                (child.tag, position if is_positional else child.names), []
            ).append(child)
    for group in groups.values():
        _merge_into_slots(group, index, slots)
    slot.end = len(slots)


def _coarsen_sibling_groups(slots: list[Slot], siblings: list[int]) -> list[list[int]]:
    """Group siblings by tag and names, ignoring position. Past the group limit, new kinds are grouped by tag alone."""
    groups: dict[tuple, list[int]] = {}
    for index in siblings:
        key = (slots[index].tag, slots[index].names)
        is_within_limit = key in groups or len(groups) < _MAX_SIBLING_KINDS
        groups.setdefault(
            key if is_within_limit else (slots[index].tag, ()), []
        ).append(index)
    return list(groups.values())
