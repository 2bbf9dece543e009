"""Extract the main text of web pages using wrapper induction.

Each page is aligned to its host's most common layout using simple tree matching. Aggregating the text in each aligned
slot across pages separates the constant slots (the host's template) from the variable slots that contain the article.
Each slot is also aggregated under its own label path, so optional blocks and alternative layouts are learned too.

Only outlines (pages without their text) are shuffled. Profiles and constants are tables joined to each page's slots,
so there is no limit on their number per host. Full pages are shuffled only if the wrappers override the article
selection on too many pages for Spark to broadcast the overrides.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.llm.article import (
    SlotProfile,
    extract_article_text,
    select_article_slots,
    find_boilerplate_slots,
    text_hash,
)
from changewatch.llm.dom import Layout, Page, Slot, align, parse_page
from changewatch.operators.skew import HotKeys, skew_join
from changewatch.sources.folders import materialize

_ALIGNMENT_CACHE_SIZE = 256
_PAGE_KEY = ["host", "page_hash"]
_SLOT_KEY = ["host", "slot"]
_TEXT_KEY = [*_SLOT_KEY, "text_hash"]
_SLOT_TEXT = pa.struct(
    {"index": pa.int32(), "text_hash": pa.int64(), "chars": pa.int64()}
)
_OUTLINE = pa.struct(
    {
        "layout": pa.string(),
        "shape": pa.string(),
        "content_hash": pa.int64(),
        "headline_hash": pa.int64(),
        "texts": pa.list_(_SLOT_TEXT),
    }
)
_OUTLINE_TYPE = (
    "layout string, shape string, content_hash bigint, headline_hash bigint, "
    "texts array<struct<index: int, text_hash: bigint, chars: bigint>>"
)


class Wrappers(NamedTuple):
    """The page templates learned for each host.

    ``seeds`` is ``(host, seed)``, ``profiles`` is ``(host, slot, pages, texts, fresh_chars)`` and ``constants`` is
    ``(host, slot, text_hash)``. The ``aligned`` outlines are kept to avoid reading ``pages`` again.
    """

    seeds: DataFrame
    profiles: DataFrame
    constants: DataFrame
    pages: DataFrame
    aligned: DataFrame


def induce_wrappers(
    pages: DataFrame, min_constant_pages: int = 2, max_revisions: int = 3
) -> Wrappers:
    """Learn each host's template from the ``url`` and ``html`` columns of ``pages``.

    A slot is constant if it has at most half as many distinct texts as pages, which allows for rotating notices. Its
    constants are all texts that appear on at least ``min_constant_pages`` pages, regardless of host size. Pages that
    differ only in boilerplate count once, so duplicates do not make their article look constant; neither do up to
    ``max_revisions`` pages with the same headline. Pages without a host are ignored.
    """
    outlines = _build_outlines(pages)
    most_common_layout = F.max(F.struct("count", F.length("layout"), "layout"))[
        "layout"
    ]
    layout_counts = outlines.groupBy("host", "layout").count()
    seeds = materialize(
        layout_counts.groupBy("host").agg(most_common_layout.alias("seed")), "seeds"
    )
    aligned = _align_outlines(outlines, seeds)

    text_aggs = [
        F.count_distinct("content_hash").alias("pages"),
        F.max("chars").alias("chars"),
        (F.min("headline_hash") == F.max("headline_hash")).alias("has_one_headline"),
    ]
    text_stats = materialize(
        _explode_slot_texts(aligned).groupBy(_TEXT_KEY).agg(*text_aggs), "slot-texts"
    )
    slot_aggs = [
        F.sum("pages").alias("pages"),
        F.count("*").alias("texts"),
        F.sum("chars").alias("fresh_chars"),
    ]
    profiles = materialize(
        text_stats.groupBy(_SLOT_KEY).agg(*slot_aggs), "slot-profiles"
    )

    is_revision = F.col("has_one_headline") & (F.col("pages") <= max_revisions)
    repeated_texts = text_stats.filter(
        (F.col("pages") >= min_constant_pages) & ~is_revision
    ).select(_TEXT_KEY)
    constant_slots = profiles.filter(2 * F.col("texts") <= F.col("pages")).select(
        _SLOT_KEY
    )
    constants = materialize(
        skew_join(repeated_texts, constant_slots, _SLOT_KEY, "left_semi"), "constants"
    )
    return Wrappers(seeds, profiles, constants, pages, aligned)


def extract_main_text(pages: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Add or replace ``text`` with the article extracted from the full ``html``, using the wrapper for the URL's host.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. A null page, or one with only boilerplate and template text, gives an empty string. A page with a
    null or unknown host is extracted using only its own markup and text. Duplicate rows each get their text.
    """
    aligned = (
        wrappers.aligned
        if pages is wrappers.pages
        else _align_outlines(_build_outlines(pages), wrappers.seeds)
    )
    keyed_pages = pages.select(
        F.struct(pages.drop("text")["*"]).alias("row"), *_page_key()
    )
    with_overrides = skew_join(
        keyed_pages, _find_selection_overrides(aligned, wrappers), _PAGE_KEY
    )
    article_text = F.arrow_udf(_extract_articles_batch, "string")(
        F.make_valid_utf8("row.html"), "chosen"
    )
    return with_overrides.select("row.*", article_text.alias("text"))


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return one outline for each distinct page that has a host and contains text."""
    valid_pages = pages.select(*_page_key(), "html").dropna()
    outline = F.arrow_udf(_parse_outlines, _OUTLINE_TYPE)(F.make_valid_utf8("html"))
    outlines = valid_pages.select(*_PAGE_KEY, outline.alias("outline")).select(
        *_PAGE_KEY, "outline.*"
    )
    return materialize(outlines.distinct(), "page-outlines").filter(F.size("texts") > 0)


def _align_outlines(outlines: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add ``host_slots``, which holds the host-level aggregation keys for each slot of a page."""
    host_slots = F.arrow_udf(_compute_host_slot_keys, "array<array<bigint>>")(
        "shape", "seed"
    )
    aligned = skew_join(outlines, seeds, ["host"], "inner").withColumn(
        "host_slots", host_slots
    )
    return materialize(aligned.drop("layout", "seed"), "aligned-outlines")


def _explode_slot_texts(aligned: DataFrame) -> DataFrame:
    """Explode to one row per page text and ``slot`` key. The seed-aligned key has ``key_number`` 0."""
    keyed_texts = F.transform(
        "texts", lambda text: text.withField("keys", F.col("host_slots")[text["index"]])
    )
    texts = aligned.select(
        *_PAGE_KEY, "content_hash", "headline_hash", F.inline(keyed_texts)
    )
    return texts.select("*", F.posexplode("keys").alias("key_number", "slot")).drop(
        "keys"
    )


def _find_selection_overrides(aligned: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Return the ``chosen`` slots for each page where the host's wrapper changes the default article selection."""
    texts = _explode_slot_texts(aligned)
    constants = wrappers.constants.withColumn("is_constant", F.lit(True))
    with_profiles = skew_join(texts, wrappers.profiles, _SLOT_KEY, "inner")
    with_constants = skew_join(
        with_profiles, constants, _TEXT_KEY, hot=HotKeys.find(texts, _TEXT_KEY)
    )
    profile = F.struct("index", "key_number", *SlotProfile._fields)
    profiles = with_constants.groupBy(_PAGE_KEY).agg(
        F.collect_list(profile).alias("profiles")
    )
    selected_slots = F.arrow_udf(_select_slots_batch, "array<int>")(
        "shape", "profiles"
    ).alias("chosen")
    selections = materialize(
        aligned.join(profiles, _PAGE_KEY).select(*_PAGE_KEY, selected_slots), "choices"
    )
    # Materialize twice: filtering before the first write would rerun the UDF, and Spark broadcasts by stored size.
    return materialize(selections.dropna(), "changed-choices")


def _page_key() -> list[Column]:
    return [_host().alias("host"), F.xxhash64("html").alias("page_hash")]


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _iter_values(column: pa.Array) -> Iterator:
    """Yield a column's values lazily, so only one page at a time is held as a Python string."""
    return (value.as_py() for value in column)


def _deserialize_layout(layout_json: str) -> Layout:
    return tuple(map(tuple, json.loads(layout_json)))


def _serialize_shape(page: Page) -> str:
    """Serialize a page's slots to JSON, omitting their text."""
    get_fields = attrgetter(
        "tag", "names", "parent", "elements", "end", "chars", "link_chars"
    )
    return json.dumps(list(map(get_fields, page.slots)))


def _deserialize_shape(shape_json: str) -> Page:
    slots = [
        Slot(tag, tuple(names), parent, elements, end, [], chars, link_chars)
        for tag, names, parent, elements, end, chars, link_chars in json.loads(
            shape_json
        )
    ]
    return Page(slots, [])


def _parse_outlines(htmls: pa.Array) -> pa.Array:
    outlines = []
    for page in map(parse_page, _iter_values(htmls)):
        boilerplate = find_boilerplate_slots(page)
        text_slots = (
            (index, slot) for index, slot in enumerate(page.slots) if slot.texts
        )
        texts = [
            (index, text_hash(slot.texts), slot.chars - slot.link_chars)
            for index, slot in text_slots
        ]
        content = {
            index: str(digest) for index, digest, _ in texts if index not in boilerplate
        }
        headlines = [
            digest
            for index, digest in content.items()
            if page.slots[index].tag in ("h1", "h2")
        ]
        hashes = text_hash(content.values()), text_hash(headlines or content.values())
        outlines.append(
            (json.dumps(page.layout), _serialize_shape(page), *hashes, texts)
        )
    return pa.array(outlines, _OUTLINE)


def _path_keys(layout: Layout, matched_keys: Mapping[int, int]) -> list[int]:
    """Return each node's key from ``matched_keys``, or else hash its parent key, label and same-label sibling rank."""
    keys, sibling_counts = [], Counter()
    for index, (parent, label) in enumerate(layout):
        sibling_counts[parent, label] += 1
        path = (
            str(keys[parent]) if index else "",
            label,
            str(sibling_counts[parent, label]),
        )
        keys.append(matched_keys[index] if index in matched_keys else text_hash(path))
    return keys


def _compute_host_slot_keys(shapes: pa.Array, seeds: pa.Array) -> pa.Array:
    """Compute up to two keys per slot: one from its seed match or nearest matched ancestor, and one from its own path.

    The second key is needed because alignment pairs unrelated slots from two layouts whenever their tags match, so
    variable text in one would mask a constant in the other.
    """

    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def get_seed_keys(layout: Layout, seed_json: str) -> dict[int, int]:
        seed = _deserialize_layout(seed_json)
        keys = _path_keys(seed, {})
        return {
            node: keys[seed_node] for node, seed_node in align(layout, seed).items()
        }

    def compute_slot_keys(shape_json: str, seed_json: str) -> list[list[int]]:
        page = _deserialize_shape(shape_json)
        layout, nodes = page.folded()
        seed_keys = get_seed_keys(layout, seed_json)
        slot_counts = Counter(nodes)
        matched = {
            i: seed_keys[node]
            for i, node in enumerate(nodes)
            if node in seed_keys and slot_counts[node] == 1
        }
        full_layout = tuple((slot.parent, slot.label) for slot in page.slots)
        key_pairs = zip(
            _path_keys(full_layout, matched), _path_keys(full_layout, {}), strict=True
        )
        return [list(dict.fromkeys(keys)) for keys in key_pairs]

    return pa.array(
        map(compute_slot_keys, _iter_values(shapes), _iter_values(seeds)),
        pa.list_(pa.list_(pa.int64())),
    )


def _select_slots_batch(shapes: pa.Array, profiles: pa.Array) -> pa.Array:
    def find_override(shape_json: str, rows: list[dict]) -> list[int] | None:
        constant_slots = {row["index"] for row in rows if row["is_constant"]}
        slot_profiles = {
            row["index"]: SlotProfile(
                row["pages"],
                row["texts"],
                row["fresh_chars"],
                row["index"] in constant_slots,
            )
            for row in rows
            if row["key_number"] == 0
        }
        page = _deserialize_shape(shape_json)
        selected_slots = select_article_slots(page, slot_profiles)
        return (
            None
            if selected_slots == select_article_slots(page, {})
            else sorted(selected_slots)
        )

    return pa.array(
        map(find_override, _iter_values(shapes), _iter_values(profiles)),
        pa.list_(pa.int32()),
    )


def _extract_articles_batch(htmls: pa.Array, choices: pa.Array) -> pa.Array:
    def extract_article(html: str | None, selected_slots: list[int] | None) -> str:
        page = parse_page(html or "")
        return (
            extract_article_text(page, {})
            if selected_slots is None
            else page.text_of(set(selected_slots))
        )

    return pa.array(
        map(extract_article, _iter_values(htmls), _iter_values(choices)),
        pa.string(),
        size=len(htmls),
    )
