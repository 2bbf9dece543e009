"""Tests for SimHash and the trie self-join against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from changewatch.llm import jobs
from changewatch.llm.hamming import BinaryTrie, to_star_edges
from changewatch.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    near_duplicate_components,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import rows


def simhash(text, width=3):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(fingerprint_by_id, max_distance):
    component_by_id = {doc_id: doc_id for doc_id in fingerprint_by_id}
    for left, right in combinations(fingerprint_by_id, 2):
        if (
            fingerprint_by_id[left] ^ fingerprint_by_id[right]
        ).bit_count() <= max_distance and component_by_id[left] != component_by_id[
            right
        ]:
            min_label, max_label = sorted(
                [component_by_id[left], component_by_id[right]]
            )
            component_by_id = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_by_id.items()
            }
    return component_by_id


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_implementation(width):
    texts = [row[1] or "" for row in EDGE_CASE_DOCUMENTS] + [
        "One",
        " ONE  two\x0b",
        "É é\x1cx\x85y",
        "a b c d",
        "a a a a a b",
    ]
    assert fingerprints(pa.array(["", *texts]).slice(1), width).view(
        np.uint64
    ).tolist() == [simhash(text, width) for text in texts]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_finds_exactly_the_pairs_within_hamming_distance(max_distance):
    rng = random.Random(max_distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(600):
        hashes.append(rng.choice(hashes) ^ 1 << rng.randrange(64))
    hashes = sorted(set(hashes))
    actual = BinaryTrie.over(np.array(hashes, np.uint64)).close_pairs(
        0, 0, max_distance
    )
    pairs = combinations(range(len(hashes)), 2)
    assert sorted(map(sorted, actual.T.tolist())) == [
        [i, j] for i, j in pairs if (hashes[i] ^ hashes[j]).bit_count() <= max_distance
    ]


def test_converts_chain_to_star_graph():
    chain = np.random.default_rng(0).permutation(500)
    assert to_star_edges(np.stack([chain[1:], chain[:-1]])).tolist() == [
        list(range(1, 500)),
        [0] * 499,
    ]


@pytest.mark.usefixtures("like_a_cluster", "losses")
def test_finds_components_across_subtries_with_chains_and_skew(documents, monkeypatch):
    monkeypatch.setattr("changewatch.llm.simhash.NARROW_ROWS_PER_TASK", 40)
    rng = random.Random(1)
    texts = [generate_text("hot")] * 100
    for seed in range(4):
        words = generate_text(seed, 600).split()
        for edit in range(50):
            words[rng.randrange(len(words))] = f"edit{edit}"
            texts.append(" ".join(words))
    text_by_id = dict(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    expected = find_connected_components(
        {doc_id: simhash(text) for doc_id, text in text_by_id.items()}, 2
    )
    components_df = near_duplicate_components(
        documents(text_by_id.items()), max_subtrie_leaves=16
    )
    assert dict(rows(components_df, "doc_id", "component_id")) == expected
    assert 5 < len(set(expected.values())) < 100


def test_deduplicates_edge_case_rows(odd_documents, documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (1, 2, 3, 6, 7, 8)
    ]
    assert rows(drop_near_duplicates(documents([]))) == []


def test_deduplicates_repeated_ids_regardless_of_column_order(documents):
    input_rows = [
        (1, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(2)),
        (3, "a b c"),
        (3, "x y z"),
        (3, "x y z"),
        (4, generate_text(4)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(input_rows).select("text", "source", "doc_id")
    )
    assert deduplicated_df.columns == ["text", "source", "doc_id"]
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, generate_text(1)),
        (3, "x y z"),
        (4, generate_text(4)),
    ]


def test_sample_near_duplicates_match_brute_force(spark, sample_source):
    fingerprint_by_id = {
        doc_id: simhash(text)
        for doc_id, text in read_table_rows(
            sample_source, "documents", "doc_id", "text"
        )
    }
    expected = [
        (doc_id, f"{fingerprint_by_id[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(
            fingerprint_by_id, 2
        ).items()
    ]
    assert rows(jobs.near_duplicates(spark, sample_source)) == sorted(expected)
