"""Tests for tokenization, wire text and parsing against hand-computed results."""

from pyspark.sql import functions as F

from changewatch.functions import parsing, wire
from changewatch.functions.tokens import tokens
from tests.support import format_update


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_splits_text_into_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a ": ["a"],
        "": [""],
        " + ": [],
        None: [],
        "++a": ["", "", "a"],
        "a\tb\n c ": ["a", "b", "", "c"],
        "a\x0bb\fc": ["a", "b", "c"],
        "a\r\nb": ["a", "", "b"],
        "A|b\xa0c\x85d\u2028e\u3000": ["A|b\xa0c\x85d\u2028e\u3000"],
    }
    assert apply_to_texts(spark, tokens, cases) == cases


def test_splits_text_into_lines(spark):
    cases = {
        "": [],
        "a": ["a"],
        "a\n": ["a"],
        "\r\n": [""],
        "a\r\nb\rc\n\n": ["a", "b", "c", ""],
        "\n\ra": ["", "", "a"],
        "a\x0b\x85\u2028b": ["a\x0b\x85\u2028b"],
    }
    assert apply_to_texts(spark, wire.text_lines, cases) == cases


def test_classifies_lines(spark):
    update = format_update(("k", "f", "", "v", 1))
    # The malformed updates are synthetic test data.
    cases = {
        None: "missing",
        update: "clean",
        "update:=|": "clean",
        "flush" + update: "glued",
        update[:-1]: "broken",
        update + "\n": "broken",
        format_update(("k", "f", "q", "a|b", 1)): "broken",
        format_update(("k", "f", "q", "v", 10**18)): "broken",
        format_update(("k", "f", "q", "v", "٣")): "broken",
        "close: flush": "markers",
        "close:": "other",
        "": "other",
    }
    assert apply_to_texts(spark, parsing.line_kind, cases) == cases


def test_concatenated_records_are_split_at_every_tag_before_the_update(spark):
    cases = {
        "xdelete: reflushclose: update:=|flush": [
            "x",
            "delete: re",
            "flush",
            "close: ",
            "update:=|flush",
        ],
        "flushflush": ["flush", "flush"],
        "": [],
    }
    assert apply_to_texts(spark, parsing.glued_records, cases) == cases


def test_validates_update_with_large_cell_count(spark):
    update = format_update(*[("k", "f", "q", "v", 1)] * 50_000)
    assert apply_to_texts(spark, parsing.is_sound, [update, update + "x"]) == {
        update: True,
        update + "x": False,
    }
