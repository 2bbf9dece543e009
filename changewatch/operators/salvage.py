"""Recover cells from malformed updates that the strict decoder quarantines.

The strict decoder splits on pipes and line breaks, and rejects the whole line if a delimiter is misplaced.
This parser splits on cell boundaries instead: ``Key:`` directly after the update tag or a complete
timestamp. Each field extends to the next label, so embedded pipes, line breaks and tags are
tolerated, and a truncated cell does not affect the others.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls, parsing, wire

_UPDATE_TAG_PATTERN = re.escape(wire.UPDATE_TAG)
_NAMED_MARKER_PATTERN = "|".join(wire.MARKER_TAGS[op] for op in calls.FIELDS_BY_OP)
_BARE_MARKER_PATTERN = "|".join(wire.MARKER_TAGS[op] for op in calls.LIFECYCLE_OPS)
# A bare marker such as "flush" starts a record only if the remaining text is empty or consists of further records.
_NEXT_RECORD_PATTERN = (
    rf"(?:{_BARE_MARKER_PATTERN})*+(?:{_UPDATE_TAG_PATTERN}|{_NAMED_MARKER_PATTERN}|\z)"
)
_TIMESTAMP_PATTERN = r"\|Timestamp:(-?[0-9]{1,18})\|"

_SINGLE_LINE_UPDATE_PATTERN = parsing.update_pattern(field=r"[^|\r\n]*+")
_VALID_LINE_PATTERN = rf"(?<![^\r\n])(?:(?!{_UPDATE_TAG_PATTERN})[^\r\n])*+{_SINGLE_LINE_UPDATE_PATTERN}(?![^\r\n])"
_CELL_START_PATTERN = rf"(?=Key:)(?<={_UPDATE_TAG_PATTERN}|{_TIMESTAMP_PATTERN})"
_LABELLED_FIELDS_PATTERN = (
    r"(?s)\AKey:(?>(.*?)\|Family:)(?>(.*?)\|Qualifier:)(?>(.*?)\|Value:)(.*)"
)

# The three possible endings of the text after "Value:", from most to least complete.
_COMPLETE_CELL_PATTERN = (
    rf"(?s)\A(.*){_TIMESTAMP_PATTERN}(?:K|Ke|Key)?(?:\z|[\r\n]|{_NEXT_RECORD_PATTERN})"
)
_TRUNCATED_TIMESTAMP_PATTERN = "|".join(
    ["Timestamp:-?[0-9]*", *("Timestamp"[:length] for length in range(9, 0, -1))]
)
_COMPLETE_VALUE_PATTERN = rf"(?s)\A(.*)\|(?:{_TRUNCATED_TIMESTAMP_PATTERN})(?:\z|[\r\n]|{_NEXT_RECORD_PATTERN})"
_PARTIAL_VALUE_PATTERN = rf"(?s)\A(.*?)\|?(?:\z|{_NEXT_RECORD_PATTERN})"


def salvage_cells(text_df: DataFrame) -> DataFrame:
    """Replace ``text``, a single line or a whole log, with the cells recovered from its malformed updates.

    Valid lines are skipped, so the result does not duplicate the strict decoder's output. Missing data is
    never imputed; ``condition`` indicates how reliable each cell is:

    - ``intact``: the cell is valid, but another part of its line is malformed;
    - ``repaired``: the cell is complete, but a field contains a pipe or a line break;
    - ``no_timestamp``: the timestamp is truncated, so ``ts_ms`` is null;
    - ``partial_value``: the value is truncated, so ``value`` is only a prefix and ``ts_ms`` is null.
    """
    malformed_chunks = F.split("text", _VALID_LINE_PATTERN)
    candidates = F.flatten(
        F.transform(malformed_chunks, lambda chunk: F.split(chunk, _CELL_START_PATTERN))
    )
    cells = F.filter(
        candidates, lambda candidate: candidate.rlike(_LABELLED_FIELDS_PATTERN)
    )
    fields = {
        name: F.regexp_extract("cell", _LABELLED_FIELDS_PATTERN, i)
        for i, name in enumerate([*calls.COLUMN_KEY, "rest"], 1)
    }

    def extract_or_null(pattern: str, group: int = 1) -> Column:
        return F.get(F.regexp_extract_all("rest", F.lit(pattern), group), 0)

    has_no_delimiters = ~F.concat(*calls.TEXT_FIELDS).rlike(r"[|\r\n]")
    recovery_status = (
        F.when(
            F.col("ts_ms").isNotNull(),
            F.when(has_no_delimiters, "intact").otherwise("repaired"),
        )
        .when(F.col("rest").rlike(_COMPLETE_VALUE_PATTERN), "no_timestamp")
        .otherwise("partial_value")
    )
    return (
        text_df.select("*", F.posexplode(cells).alias("cell_no", "cell"))
        .withColumns(fields)
        .withColumn(
            "value",
            F.coalesce(
                *map(
                    extract_or_null,
                    (
                        _COMPLETE_CELL_PATTERN,
                        _COMPLETE_VALUE_PATTERN,
                        _PARTIAL_VALUE_PATTERN,
                    ),
                )
            ),
        )
        .withColumn("ts_ms", extract_or_null(_COMPLETE_CELL_PATTERN, 2).cast("bigint"))
        .withColumn("condition", recovery_status)
        .drop("text", "cell", "rest")
    )
