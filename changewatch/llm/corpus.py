"""Corpus table access and DataFrame helpers shared by several operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.operators.skew import join_settings
from changewatch.sources.folders import materialize
from changewatch.sources.inputs import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each row holds an ID and one or two numbers, so a million rows take a few tens of megabytes per executor.
MAX_BROADCAST_IDS = 1_000_000

NARROW_ROWS_PER_TASK = 1_000_000

_FOLDS = 5
_UNIFORM_HASH_BITS = 52


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source, table))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    normalized = F.coalesce(text, F.lit(""))
    # Literal replacements followed by a single-character split are twice as fast as a regex.
    for character in "\t\n\x0b\f\r":
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in the open interval (0, 1), so sampling is reproducible across runs."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - _UNIFORM_HASH_BITS) + 0.5
    ) / float(2**_UNIFORM_HASH_BITS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_by_id(docs: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow table on ``doc_id``, counting its rows first to choose between a broadcast and a shuffle join."""
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def materialize_narrow(df: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Materialize a narrow DataFrame, coalesced to just enough partitions for ``max_rows`` rows.

    The session's shuffle partition count is tuned for document text and is far too high for IDs and hashes.
    """
    return materialize(
        df.coalesce(max(1, math.ceil(max_rows / NARROW_ROWS_PER_TASK))), label
    )


def sample_texts(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample about ``max_bytes`` of whole texts per label from ``(text, label)``, keeping smaller labels in full.

    Duplicate texts are sampled together and counted once, so a heavily duplicated text cannot dominate the sample.
    """
    examples = examples.dropna(subset=["text", "label"])
    text_sizes = examples.select(
        "label", F.xxhash64("text"), F.octet_length("text").alias("bytes")
    ).distinct()
    label_sizes = text_sizes.groupBy("label").agg(F.sum("bytes").alias("label_bytes"))
    joined = join_settings(
        examples,
        materialize(label_sizes.coalesce(1), "label-sizes"),
        ["label"],
        "inner",
    )
    return (
        joined.filter(hash_to_uniform("text") * F.col("label_bytes") <= max_bytes)
        .select("text", "label")
        .distinct()
    )
