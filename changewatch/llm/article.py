"""Select the article slots of a page using slot statistics from other pages on the same host.

Constant slots belong to the template. Variable slots hold content, but menus, ads and comments vary too. The article
is therefore taken to be the region around the container with the most unique text, excluding anything the markup
identifies as boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import chain
from typing import NamedTuple

from xxhash import xxh64_intdigest

from changewatch.llm.dom import PROSE_TAGS, Page, Slot

# Tags and class/id/role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Tags and tokens that mark the article, and the score multiplier for text inside them or next to a headline.
_ARTICLE_MARKERS = frozenset("article entry main post story".split())
_ARTICLE_MARKER_WEIGHT = 3


class SlotProfile(NamedTuple):
    """Statistics for one slot across the distinct pages of a host.

    ``fresh_chars`` is the total number of non-link characters in its distinct ``texts``. ``is_constant`` is true if
    the current page's text in this slot belongs to the template.
    """

    pages: int
    texts: int
    fresh_chars: int
    is_constant: bool


def text_hash(texts: Iterable[str]) -> int:
    return xxh64_intdigest("\n".join(texts).encode()) >> 1


def find_boilerplate_slots(page: Page) -> set[int]:
    """Return the slots that the markup identifies as boilerplate, including their descendants.

    Boilerplate names and the ``form`` tag are ignored on an element that contains a headline and either is an
    ``article`` or holds most of the page's text, because wrappers are often named after a child, as in
    ``has-sidebar``. An article's own header is not boilerplate.
    """
    boilerplate = set()
    page_chars = sum(slot.chars for slot in page.slots)
    for index, slot in enumerate(page.slots):
        if index in boilerplate:
            continue
        is_excluded = slot.tag in _BOILERPLATE_TAGS or (
            slot.tag == "header" and not _is_marked_article(page, index)
        )
        is_named_header = "header" in slot.names and not _is_marked_article(page, index)
        if not is_excluded and (
            is_named_header
            or slot.tag == "form"
            or _BOILERPLATE_NAMES.intersection(slot.names)
        ):
            subtree = page.slots[index : slot.end]
            is_wrapper = (
                slot.tag in ("article", "main")
                or 2 * sum(node.chars for node in subtree) > page_chars
            )
            is_excluded = not (
                is_wrapper and any(node.tag in ("h1", "main") for node in subtree)
            )
        if is_excluded:
            boilerplate.update(range(index, slot.end))
    return boilerplate


def extract_article_text(page: Page, profiles: Mapping[int, SlotProfile]) -> str:
    """Return the article's text blocks in document order, one per line."""
    return page.text_of(select_article_slots(page, profiles))


def select_article_slots(page: Page, profiles: Mapping[int, SlotProfile]) -> set[int]:
    """Select the article's slots based on text length. Slots without a profile are treated as variable."""
    boilerplate = find_boilerplate_slots(page)
    candidates = {
        index
        for index, slot in enumerate(page.slots)
        if slot.chars and index not in boilerplate
    }
    variable = candidates - _find_template_slots(page, profiles, candidates)
    if not variable:
        return set()
    body = _find_article_body(page, profiles, variable)
    numbered = _find_numbered_siblings(page)
    return {
        index
        for index in variable.intersection(_expand_article_body(page, body, variable))
        if not _is_link_list(page, index, body)
        and not _is_in_record_list(page, index, body, numbered)
    }


def _find_template_slots(
    page: Page, profiles: Mapping[int, SlotProfile], candidates: set[int]
) -> set[int]:
    """Return the slots whose text is one of the host's template constants.

    Two kinds of repeated text are exempt: an entire ``article`` element that was republished, and the headline of
    a revised article.
    """
    constant = {
        index
        for index in candidates.intersection(profiles)
        if profiles[index].is_constant
    }
    for index, slot in enumerate(page.slots):
        if slot.tag == "article":
            subtree = candidates.intersection(range(index, slot.end))
            constant -= (
                subtree
                if subtree <= constant
                else {node for node in subtree if page.slots[node].tag == "h1"}
            )
    return constant


def _find_article_body(
    page: Page, profiles: Mapping[int, SlotProfile], variable: set[int]
) -> int:
    """Return the container with the most unique non-link text per element, on this page and across its host."""
    scores = Counter()
    h1_parents = {
        page.slots[index].parent for index in variable if page.slots[index].tag == "h1"
    }
    for index in sorted(variable):
        score = page.slots[index].chars - page.slots[index].link_chars
        if profile := profiles.get(index):
            score = (score * profile.texts + profile.fresh_chars) / (2 * profile.pages)
        container = _find_container(page, index)
        boost = (
            _ARTICLE_MARKER_WEIGHT
            if container in h1_parents or _is_marked_article(page, container)
            else 1
        )
        scores[container] += boost * score / page.slots[container].elements
    return max(scores, key=scores.get)


def _expand_article_body(page: Page, body: int, variable: set[int]) -> Iterable[int]:
    """Expand ``body`` to its enclosing ``article``, or else back to its headline and forward over adjacent text."""
    slots = page.slots
    ancestors = list(page.upwards(body))
    for index in ancestors:
        if slots[index].tag == "article":
            return range(index, slots[index].end)

    headline = _find_headline(page, body, variable)
    if headline is not None and headline < body:
        start, root = headline, next(index for index in ancestors if index <= headline)
    else:
        is_fragment = (
            headline is None and slots[body].tag == "div" and not slots[body].names
        )
        start = root = slots[body].parent if is_fragment else body
    following = range(slots[body].end, slots[root].end)
    adjacent = (
        i
        for i in following
        if slots[_find_container(page, i)].parent
        in (slots[body].parent, slots[root].parent)
    )
    return chain(range(start, slots[body].end), adjacent)


def _find_headline(page: Page, body: int, variable: set[int]) -> int | None:
    """Return the last variable ``h1`` in or before ``body``, falling back to an ``h2`` or ``h3`` directly before it."""
    headlines = [
        index
        for index in variable
        if page.slots[index].tag == "h1" and index < page.slots[body].end
    ]
    previous = max((index for index in variable if index < body), default=0)
    return max(
        headlines,
        default=previous if page.slots[previous].tag in ("h2", "h3") else None,
    )


def _find_container(page: Page, index: int) -> int:
    """Return the nearest non-prose slot at or above ``index``. Table cells with child blocks count as containers."""

    def is_container(ancestor: int, slot: Slot) -> bool:
        return slot.tag not in PROSE_TAGS or (
            slot.tag == "td" and slot.end > ancestor + 1
        )

    return next(
        ancestor
        for ancestor in page.upwards(index)
        if is_container(ancestor, page.slots[ancestor])
    )


def _is_marked_article(page: Page, index: int) -> bool:
    ancestors = (page.slots[ancestor] for ancestor in page.upwards(index))
    return any(
        slot.tag in _ARTICLE_MARKERS or not _ARTICLE_MARKERS.isdisjoint(slot.names)
        for slot in ancestors
    )


def _is_link_list(page: Page, index: int, body: int) -> bool:
    slot = page.slots[index]
    is_prose = slot.tag == "h1" or (
        slot.parent == body and slot.tag in PROSE_TAGS and not slot.names
    )
    return not is_prose and 2 * slot.link_chars > slot.chars


def _find_numbered_siblings(page: Page) -> set[int]:
    """Return the slots that continue a series of numbered siblings.

    Long numbers are stripped from names, so all sections from ``sec-100`` onward share a slot, but they must not be
    treated as a record list.
    """
    series_keys = {
        (
            slot.parent,
            slot.tag,
            tuple(name for name in slot.names if not name.isdigit()),
        )
        for slot in page.slots
        if any(map(str.isdigit, slot.names))
    }
    return {
        index
        for index, slot in enumerate(page.slots)
        if (slot.parent, slot.tag, slot.names) in series_keys
    }


def _is_in_record_list(page: Page, index: int, body: int, numbered: set[int]) -> bool:
    """Return whether a slot is inside a separate list of repeated containers, such as comments or teasers."""

    def is_record(node: int, slot: Slot) -> bool:
        is_repeated = (
            slot.parent != body
            and node not in numbered
            and slot.elements > page.slots[slot.parent].elements
        )
        fields = slot.end - node - 1
        return is_repeated and (
            slot.tag in ("div", "article")
            or (slot.tag == "li" and fields > 1 and node >= body_end)
        )

    body_end = page.slots[body].end
    return any(
        is_record(ancestor, page.slots[ancestor])
        for ancestor in page.upwards(index)
        if ancestor > body
    )
