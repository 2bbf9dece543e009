"""Tests for training data sampling. All texts are synthetic."""

from changewatch.llm.corpus import sample_texts
from tests.llm.support import generate_text
from tests.support import rows


def test_duplicates_do_not_count_toward_label_sample_budget(spark):
    def collect_sample(texts):
        examples = spark.createDataFrame(
            [(text, "a") for text in texts], "text STRING, label STRING"
        )
        return [text for (text,) in rows(sample_texts(examples, 20_000), "text")]

    texts = [generate_text(seed, 20) for seed in range(400)]
    sampled_texts = collect_sample(texts + texts[:1] * 10_000)
    assert 16_000 <= sum(map(len, sampled_texts)) <= 24_000
    assert sampled_texts == collect_sample(texts)
