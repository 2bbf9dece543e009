"""Detect and redact credentials in text.

Regex patterns extract candidates, and a character-level CNN scores each one in context. Matches of the three base
patterns are always reported. Matches of the looser patterns are reported only if they reach the model's threshold.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.secret_network import (
    AFTER_CHARS,
    BEFORE_CHARS,
    Candidate,
    SecretModel,
    train_secret_model,
)
from changewatch.llm.textarrays import map_texts

REDACTION = "<SECRET>"


@dataclass(frozen=True)
class Rule:
    """A regex whose last group (or full match) is a candidate if it meets ``min_length`` and matches ``requires``."""

    kind: str
    pattern: str
    min_length: int = 1
    requires: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        pattern = re.compile(self.pattern, re.ASCII)
        for match in pattern.finditer(text):
            value = match[pattern.groups]
            if len(value) >= self.min_length and re.search(self.requires, value):
                yield *match.span(pattern.groups), match.start()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
LOOSE_RULES = (
    Rule("login", r"://[^\s:/@]{0,64}:([^\s/@]+)@", 4),
    Rule(
        "setting",
        r"""(?i)(?:pass|pwd|secret|token|key|auth|credential)\w{0,16}["']?\x20*[:=]\x20*["']?([^\s"']+)""",
        8,
    ),
    Rule(
        "opaque",
        r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}",
        requires=r"[0-9]|[a-z][A-Z]",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)
KINDS = tuple(rule.kind for rule in (*BASE_RULES, *LOOSE_RULES))

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SPAN_LIST = pa.list_(
    pa.struct({**_SPAN_FIELDS, "probability": pa.float64(), "match_start": pa.int32()})
)


class Span(NamedTuple):
    """A range of zero-based code point offsets (``end`` exclusive), plus the start of the enclosing regex match."""

    kind: str
    start: int
    end: int
    match_start: int

    def candidate_in(self, text: str) -> Candidate:
        before = text[max(self.start - BEFORE_CHARS, 0) : self.start]
        return Candidate(
            self.kind,
            before,
            text[self.start : self.end],
            text[self.end : self.end + AFTER_CHARS],
        )


def fit_secret_model(
    findings: DataFrame,
    *,
    max_findings: int = 20_000,
    min_recall: float = 0.98,
    epochs: int = 4,
) -> SecretModel:
    """Fit a model on up to ``max_findings`` distinct rows of ``(kind, before, value, after, is_secret)``.

    A quarter of the rows are held out to calibrate the probabilities and to lower each kind's threshold from 0.5
    as far as needed to reach ``min_recall``. Rows with a null kind, value or label are ignored.
    """
    columns = [*Candidate._fields, "is_secret"]
    valid_df = (
        findings.select(columns).fillna("", ["before", "after"]).dropna().distinct()
    )
    sample = valid_df.orderBy(F.xxhash64(*columns)).take(max_findings)
    is_secret = np.array([row.is_secret for row in sample], bool)
    return train_secret_model(
        [Candidate(*row[:-1]) for row in sample], is_secret, min_recall, epochs
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace ``secrets``, with one ``(kind, start, end, probability, match_start)`` per secret in ``text``.

    ``start`` is the offset of the secret itself and ``match_start`` that of its match, e.g. an assignment's name.
    Secrets are sorted by start offset, then by rule order. A null or empty text yields an empty array.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = _accepted_spans(texts, model)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPAN_LIST
        )

    result_type = "array<struct<kind: string, start: int, end: int, probability: double, match_start: int>>"
    return docs.withColumn("secrets", map_texts(docs, scan, result_type))


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with ``REDACTION``. Null and clean texts are unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact_spans(texts[row].as_py(), spans)
            for row, spans in _accepted_spans(texts, model).items()
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_texts(docs, redact, "string"), "text")
    )


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, Candidate]]:
    """Yield ``(row index, span, candidate)`` for every candidate, ordered within each row by start, then by rule.

    Arrow's linear-time regex engine prefilters the rules, so only those that match a text are run on it in Python.
    """
    rules = (*BASE_RULES, *LOOSE_RULES)
    rule_masks = [
        pc.and_(
            *(
                pc.match_substring_regex(texts, regex)
                for regex in (rule.pattern, rule.requires)
            )
        )
        for rule in rules
    ]
    match_matrix = np.stack(
        [mask.to_numpy(zero_copy_only=False) for mask in rule_masks], axis=1
    )
    for row in np.flatnonzero(match_matrix.any(axis=1)).tolist():
        text = texts[row].as_py()
        matched_rules = (rules[index] for index in np.flatnonzero(match_matrix[row]))
        spans = [
            Span(rule.kind, *span)
            for rule in matched_rules
            for span in rule.spans(text)
        ]
        for span in sorted(spans, key=lambda span: span.start):
            yield row, span, span.candidate_in(text)


def _accepted_spans(
    texts: pa.Array, model: SecretModel
) -> dict[int, list[tuple[str, int, int, float, int]]]:
    """Return the secret spans of each row that has any, skipping loose matches contained in an earlier secret."""
    candidates = list(find_candidates(texts))
    probabilities = model.probabilities(
        [candidate for _, _, candidate in candidates]
    ).tolist()
    spans_by_row, max_end_by_row = {}, {}
    for (row, span, _), probability in zip(candidates, probabilities, strict=True):
        extends_coverage = span.end > max_end_by_row.get(row, 0)
        if span.kind in BASE_KINDS or (
            extends_coverage and probability >= model.threshold(span.kind)
        ):
            spans_by_row.setdefault(row, []).append(
                (span.kind, span.start, span.end, probability, span.match_start)
            )
            max_end_by_row[row] = max(span.end, max_end_by_row.get(row, 0))
    return spans_by_row


def _redact_spans(text: str, spans: list[tuple[str, int, int, float, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTION]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
