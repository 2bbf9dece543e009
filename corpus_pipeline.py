"""Pipeline from raw documents to token ids: language filtering, near-duplicate removal, redaction, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs`` and fits any model it needs on them. All stages
but the last return the ``documents`` schema and drop extra columns. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm import jobs, language, mixing, secret_scan, simhash, tokenization
from changewatch.llm.corpus import is_held_out, read_corpus_table
from changewatch.llm.secret_findings import bootstrap_findings
from changewatch.sources.folders import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in no known language: those whose text is null, has no letters or is mostly unknown words.

    Known languages come from the ``lang`` labels; with no labels, the result is empty. Mixed-language texts are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language.filter_by_language_confidence(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, also removing exact duplicate rows."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. All rows are kept; null text stays null."""
    docs = docs.select(DOCUMENT_COLUMNS)
    redacted = secret_scan.redact_secrets(
        docs, secret_scan.fit_secret_model(bootstrap_findings(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the words. Repeated documents keep their id."""
    weights = mixing.rotating_weights(jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs.select(DOCUMENT_COLUMNS), weights, jobs.MIX_SHARE, jobs.MAX_COPIES
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its best subword segmentations, verified by decoding. Null text has no pieces."""
    encoded = tokenization.encode(
        docs.select(DOCUMENT_COLUMNS), tokenization.load_vocabulary(spark)
    )
    return encoded.drop("text").withColumn("n_pieces", F.size("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
