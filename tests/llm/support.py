"""Shared test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "en": "the an er in ly th wh ing ed st ou".split(),
    "de": "sch ung keit ge ber ü ch ein zu pf ä".split(),
    "fr": "eau é ou ier ç aux oi ment è que le".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size count score rank label node prefix mask fingerprint component_id shard slot run position draw rate "
    "copies target tilt weight kept n_words log_ratio ids secrets lang_pred predicted host seed vector leaf _lane col"
).split()


def generate_text(seed, words=80, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1), "en", "a"),
    (1, generate_text(1), "en", "a"),
    (2, generate_text(2, lang="de"), "de", "b"),
    (3, None, "en", "a"),
    (4, "", None, None),
    (5, " \t\r\n\x0b\f", "de", None),
    (6, generate_text(6, words=120_000), "en", "b"),
    (7, "x" * 30_000, None, "é"),
    (8, "12 + 34 😀 \0\xa0▁", "en", ""),
    (None, generate_text(9), "en", "a"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_preserved(df, replaced=()):
    """Assert that each conflicting column appears exactly once and is still a string, unless listed in ``replaced``."""
    assert sorted(
        name for name in df.columns if name in CONFLICTING_COLUMN_NAMES
    ) == sorted(CONFLICTING_COLUMN_NAMES)
    assert {
        name
        for name, dtype in df.dtypes
        if name in CONFLICTING_COLUMN_NAMES and dtype != "string"
    } <= set(replaced)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(source, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{source}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_sql_on_documents(sql, docs):
    with duckdb.connect() as connection:
        return sorted(
            connection.register("documents", docs.toArrow()).execute(sql).fetchall()
        )
