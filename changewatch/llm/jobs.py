"""Jobs that run each operator with production settings on a full table in a source folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Models are never trained on the held-out 20% of ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm import (
    extraction,
    language,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    tokenization,
    toxicity,
)
from changewatch.llm.corpus import is_held_out, read_corpus_table
from changewatch.llm.secret_findings import bootstrap_findings
from changewatch.llm.secret_scan import (
    BASE_KINDS,
    KINDS,
    find_secrets,
    fit_secret_model,
)

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
SHARD_LAYOUT = sharding.even_layout(regions=2, racks_per_region=4, shards_per_rack=5)
NEIGHBOURS, QUERY_ID_STEP = 20, 20


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the article text of every page, using wrappers induced from all pages."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url", "html")
    extracted = extraction.extract_main_text(pages, extraction.induce_wrappers(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def tokenize_documents(
    spark: SparkSession, source: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode every document as its four best segmentations, and check that the encoding round-trips."""
    docs = read_corpus_table(spark, source, "documents")
    encoded = tokenization.encode(docs, tokenization.load_vocabulary(spark, model_path))
    return encoded.select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        "round_trips",
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_corpus_table(spark, source, "documents")
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def detect_secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans (never their values), with counts and a digest of the base matches.

    Base spans cover the full match, so an assignment starts at its variable name. Spans are sorted by start, then kind.
    """

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(*BASE_KINDS), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, source, "documents")
    scanned = find_secrets(docs, fit_secret_model(bootstrap_findings(docs)))
    return scanned.withColumn(
        "secrets", F.sort_array(F.transform("secrets", to_sortable_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def find_nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def compute_source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to the mix."""
    docs = read_corpus_table(spark, source, "documents")
    mixed = mixing.with_copy_counts(
        docs, mixing.rotating_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def shard_placement(spark: SparkSession, source: str) -> DataFrame:
    """Assign every document to one of 40 shards by id, and report its assignment after adding a 41st shard."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = sharding.with_added_shard(
        SHARD_LAYOUT, SHARD_LAYOUT[-1].region, SHARD_LAYOUT[-1].rack
    )
    return sharding.assign_shards(docs, SHARD_LAYOUT).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", grown)
    )


def compute_toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity."""
    docs, labels = (
        read_corpus_table(spark, source, table) for table in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, source, "documents")
    components = simhash.near_duplicate_components(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def evaluate_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality metrics and keep flag, using documents labelled as good as the reference set."""
    docs, labels = (
        read_corpus_table(spark, source, table) for table in ("documents", "labels")
    )
    log_ratios = quality.fit_log_ratios(
        docs, labels.filter((F.col("quality") == 1) & ~is_held_out())
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.score_quality(docs, log_ratios).select(
        "doc_id", *metrics, "base_failed", "kept", "log_ratio"
    )
