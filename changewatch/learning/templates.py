"""Mine recurring log templates from cell values, such as ``info job <*> done after <*> steps``.

The constant words of a message predict each other: ``heartbeat`` is always followed by ``from``. Names and
free text have no such predictors, however frequent they are. A word is therefore constant if it accompanies
most occurrences of a frequent neighbour at a given offset, far more often than expected by chance.
All other words become wildcards. These criteria do not depend on the number of other messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.ticks import MINUTE_MS, WATCH_WINDOW, SlidingWindow
from changewatch.functions.tokens import SEPARATORS
from changewatch.operators import counting, decoding, salvage, trends
from changewatch.operators.alerts import THRESHOLD
from changewatch.operators.skew import skew_join, join_settings
from changewatch.sources.folders import materialize, resolve_target_folder
from changewatch.sources.inputs import read_table
from changewatch.sources.outputs import overwrite_table, quarantine_rows

WILDCARD = "<*>"

_FIELD_KEY = ["family", "qualifier"]
_SHAPE_KEY = [*_FIELD_KEY, "shape"]
# The same word may be constant in one message and variable in another, so it is classified per position.
_WORD_POSITION_KEY = [*_FIELD_KEY, "length", "pos", "word"]

_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_MIN_CONFIDENCE = 0.7
_MIN_SUPPORT = 5
_MAX_P_VALUE = 1e-6


def mine_value_templates(lines: DataFrame) -> DataFrame:
    """Mine templates per family and qualifier; return ``(line_id, ts, family, qualifier, template)``.

    Returns one row per complete value, including those in malformed updates. Masked values (shapes) are
    deduplicated, so each is mined and assigned a template only once.
    """
    values = materialize(_mask_values(lines), "values")
    words = materialize(
        _explode_words(
            values.groupBy("shape_id", *_SHAPE_KEY).agg(F.count("*").alias("cnt"))
        ),
        "words",
    )
    template_words = _select_template_words(words).withColumn(
        "fixed_word", F.col("word")
    )
    ordered = F.sort_array(
        F.collect_list(
            F.struct("pos", F.coalesce("fixed_word", F.lit(WILDCARD)).alias("word"))
        )
    )
    templates = (
        skew_join(
            words.select("shape_id", *_WORD_POSITION_KEY),
            template_words,
            _WORD_POSITION_KEY,
        )
        .groupBy("shape_id")
        .agg(_merge_wildcards(F.array_join(ordered["word"], " ")).alias("template"))
    )
    return skew_join(
        values.drop("shape"), materialize(templates, "templates"), ["shape_id"]
    ).drop("shape_id")


def _mask_values(lines: DataFrame) -> DataFrame:
    """Return cells with complete values, adding ``shape``: the value with every word containing a digit masked.

    ``shape_id`` is a hash key for the shape, which avoids copying long text onto every exploded word row.
    """
    normalized = F.trim(F.regexp_replace("value", f"[{SEPARATORS}]+", " "))
    shape = F.regexp_replace(normalized, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)
    recovered_cells = salvage.salvage_cells(
        decoding.unsound_lines(lines).withColumnRenamed("line", "text")
    )
    complete_values = recovered_cells.filter(F.col("condition") != "partial_value")
    cells = decoding.explode_cells(lines).unionByName(
        complete_values, allowMissingColumns=True
    )
    masked_cells = cells.select("line_id", "ts", *_FIELD_KEY, shape.alias("shape"))
    return masked_cells.withColumn(
        "shape_id", F.sha2(F.to_json(F.array(*_SHAPE_KEY)), 256)
    )


def _explode_words(shapes: DataFrame) -> DataFrame:
    """Return one row per word of each shape, with its position and its ``neighbours`` at ``_NEIGHBOUR_OFFSETS``."""
    max_offset = max(_NEIGHBOUR_OFFSETS)
    padding = F.array_repeat(F.lit(None).cast("string"), max_offset)
    padded = F.concat(padding, F.col("words"), padding)
    shifted = [
        F.slice(padded, 1 + max_offset + offset, F.col("length")).alias(f"at{offset}")
        for offset in _NEIGHBOUR_OFFSETS
    ]
    neighbours = F.array(
        *(F.col("near")[f"at{offset}"] for offset in _NEIGHBOUR_OFFSETS)
    )
    return (
        shapes.withColumn("words", F.split("shape", " "))
        .withColumn("length", F.size("words"))
        .select(
            "shape_id",
            *_FIELD_KEY,
            "cnt",
            "length",
            F.posexplode(F.arrays_zip("words", *shifted)).alias("pos", "near"),
        )
        .withColumns({"word": F.col("near.words"), "neighbours": neighbours})
        .drop("near")
    )


def _select_template_words(words: DataFrame) -> DataFrame:
    """Return the constant template words and their positions. Single-word values only need minimum support."""
    support = F.col("support")
    single_words = words.filter(F.col("length") == 1).select(
        *_WORD_POSITION_KEY, F.col("cnt").alias("support")
    )
    candidates = (
        _predicted_words(words)
        .unionByName(single_words, allowMissingColumns=True)
        .filter(support >= _MIN_SUPPORT)
    )

    word_counts = words.groupBy(*_FIELD_KEY, "word").agg(
        F.sum("cnt").alias("word_count")
    )
    field_totals = word_counts.groupBy(*_FIELD_KEY).agg(
        F.sum("word_count").alias("field_words")
    )
    # Test significance: among thousands of free-text contexts, some co-occur with the most frequent word by chance.
    p_value = F.pow(
        F.col("word_count") / F.col("field_words") / F.col("confidence"), support
    )
    return (
        join_settings(
            candidates.join(word_counts, [*_FIELD_KEY, "word"]),
            field_totals,
            _FIELD_KEY,
            "inner",
        )
        .filter((F.col("length") == 1) | (p_value <= _MAX_P_VALUE))
        .select(*_WORD_POSITION_KEY)
        .distinct()
    )


def _predicted_words(words: DataFrame) -> DataFrame:
    """Return each word predicted by a neighbour, with its position, support and confidence."""
    context_key = [*_FIELD_KEY, "length", "pos", "side", "neighbour"]
    return (
        words.select("*", F.posexplode("neighbours").alias("side", "neighbour"))
        .filter(F.col("neighbour").isNotNull())
        .groupBy(*context_key, "word")
        .agg(F.sum("cnt").alias("support"))
        .groupBy(*context_key)
        .agg(
            F.max(F.struct("support", "word")).alias("likeliest"),
            F.sum("support").alias("cue_support"),
        )
        .withColumn("confidence", F.col("likeliest.support") / F.col("cue_support"))
        .filter(F.col("confidence") >= _MIN_CONFIDENCE)
        .select(*_FIELD_KEY, "length", "pos", "likeliest.*", "confidence")
    )


def _merge_wildcards(template: Column) -> Column:
    """Collapse consecutive wildcards into one, so free text of any length maps to the same template."""
    return F.regexp_replace(template, r"<\*>(?: <\*>)++", WILDCARD)


def line_templates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count lines by value template, so alerts can refer to a message type instead of a single word.

    Writes ``templates``: one row per family, qualifier and template. Complete values in malformed updates are
    still counted, and their lines are quarantined in ``unsound_lines``.
    """
    target = resolve_target_folder(spark, target)
    lines = read_table(spark, source, "feed_lines")
    quarantine_rows(
        decoding.unsound_lines(lines),
        target,
        "unsound_lines",
        "line(s) hold an unsound update",
    )
    counts = (
        mine_value_templates(lines)
        .groupBy(*_FIELD_KEY, "template")
        .agg(
            F.count_distinct("line_id").alias("line_count"),
            F.count("*").alias("value_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.min("line_id").alias("example_line_id"),
        )
    )
    return overwrite_table(counts, target, "templates")


def template_spikes(
    spark: SparkSession,
    source: str,
    *,
    window: SlidingWindow = WATCH_WINDOW,
    threshold: int = THRESHOLD,
    baseline_ms: int = MINUTE_MS,
    factor: int = 3,
) -> DataFrame:
    """Detect templates that spike above their recent baseline rate, alerting per template instead of per word.

    Applies the same rule as ``token_spikes``, using the templates from ``line_templates`` in place of tokens.
    """
    lines = read_table(spark, source, "feed_lines")
    values = mine_value_templates(lines).withColumn(
        "token", F.struct(*_FIELD_KEY, "template")
    )
    panes = (
        counting.with_pane(values, window)
        .groupBy(*counting.PANE_KEY)
        .agg(F.count("*").alias("cnt"))
    )
    return (
        trends.detect_spikes(panes, lines, window, threshold, baseline_ms, factor)
        .select("token.*", "*")
        .drop("token")
    )
