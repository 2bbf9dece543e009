"""Quality rules and a likelihood-ratio filter, using only built-in DataFrame functions.

The filter follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams and
bigrams are hashed into buckets, and one multinomial is fitted to the trusted documents and another to the corpus.
A document's score is its log-likelihood ratio under the two, divided by its number of n-grams.

All document metrics are computed per row, so only bucket counts are shuffled.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.llm.corpus import WORD_PATTERN, join_by_id, let, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, bucket_bits: int = 16, prior: float = 5.0
) -> list[float]:
    """Return the log ratio of each bucket's probability in the trusted documents to that in all of ``docs``.

    Every n-gram of every document is counted. ``prior`` smooths both a bucket's trusted count and the count
    expected from the whole corpus, so sparse buckets stay near 0. Without trusted words all log ratios are 0.
    Duplicate rows in ``docs`` are each counted; null and duplicate ``trusted_ids`` are ignored.
    """
    trusted_flags = trusted_ids.select(
        "doc_id", F.lit(True).alias("is_trusted")
    ).distinct()
    n_buckets = 1 << bucket_bits
    next_words = F.slice("words", 2, F.size("words")).alias("next_word")
    ngrams = _ngram_buckets(F.xxhash64("word"), F.xxhash64("next_word"), n_buckets)
    counts = (
        join_by_id(docs.select("doc_id", "text"), trusted_flags, "left")
        .select("is_trusted", split_words("text").alias("words"))
        .select(
            "is_trusted",
            F.inline(F.arrays_zip("words", next_words)).alias("word", "next_word"),
        )
        .select("is_trusted", F.explode(F.array(*ngrams)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0.0] * n_buckets
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = round(
            math.log((trusted_count + prior) / (raw_count * trusted_fraction + prior)),
            4,
        )
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = -0.12
) -> DataFrame:
    """Add or replace the following quality columns, each computed from the row's full ``text``.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` characters;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words inside any trigram that occurs more than once;
    - ``log_ratio``: the mean of ``log_ratios`` over its n-grams, 0 for a text like the corpus as a whole;
    - ``base_failed``: it has fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of them repeat;
    - ``kept``: it passes the base rules, and its ``log_ratio`` is at least ``min_log_ratio``.

    The threshold is below 0 because a finite trusted set always under-represents some good texts. A null text is
    treated as empty: all its metrics are 0, and it fails. Identical texts get identical results.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    ratio_lookup = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")

    def score_ngrams(word_hash: Column, next_hash: Column) -> Column:
        unigram, bigram = _ngram_buckets(
            word_hash, F.coalesce(next_hash, F.xxhash64(F.lit(None))), len(log_ratios)
        )
        return ratio_lookup[unigram] + ratio_lookup[bigram]

    def build_metrics_struct(words: Column, hashes: Column) -> Column:
        total = F.aggregate(
            F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), score_ngrams),
            F.lit(0.0),
            _add,
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines,
                lambda word_lines: F.size(word_lines)
                - F.size(F.array_distinct(word_lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        log_ratio = total / F.greatest(2 * F.size(words), F.lit(1))
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            log_ratio.alias("log_ratio")
        )

    def compute_metrics(words: Column) -> Column:
        return let(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda hashes: build_metrics_struct(words, hashes),
        )

    # Unlike a projection, a generator is not inlined into downstream filters, so the metrics are computed once.
    metrics = F.inline(F.transform(F.array(split_words(text)), compute_metrics))
    scored_df = docs.select(
        docs.drop(*docs.select(metrics).columns, "base_failed", "kept")["*"], metrics
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _ngram_buckets(
    word_hash: Column, next_hash: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a word's unigram and bigram buckets. A null next word represents the end of the text.

    Each n-gram position uses different bits of the hash, so words are hashed once. ``n_buckets`` is a power of two.
    """
    bigram_hash = F.shiftrightunsigned(word_hash, 20).bitwiseXOR(
        F.shiftrightunsigned(next_hash, 40)
    )
    return word_hash.bitwiseAND(n_buckets - 1), bigram_hash.bitwiseAND(n_buckets - 1)


def _add(total: Column, more: Column) -> Column:
    return total + more


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram is packed into an integer key (hash in the high bits, position in the low bits), so sorting groups
    duplicates cheaply. The few trigrams that share a hash are then compared by their words to rule out collisions.
    """

    def encode_key(first_hash: Column, position: Column) -> Column:
        second_hash, third_hash = (
            F.shiftright(hashes[position + offset], 16 * offset) for offset in (1, 2)
        )
        return F.shiftleft(
            first_hash.bitwiseXOR(second_hash).bitwiseXOR(third_hash), _POSITION_BITS
        ).bitwiseOR(position)

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = F.concat_ws(
            " ", *(words[position + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(trigram.alias("words"), position.alias("position"))

    def count_covered_words(starts: Column) -> Column:
        newly_covered = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(newly_covered, F.lit(0), _add)

    first_hashes = F.slice(
        hashes, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(first_hashes, encode_key),
        lambda key: F.shiftright(key, _POSITION_BITS),
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, decode_key), lambda trigram: trigram["words"]
    )
    return let(F.sort_array(duplicates["position"]), count_covered_words)


def _find_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items that share a key with another item. ``key_fn`` must return a prefix of the items' sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
