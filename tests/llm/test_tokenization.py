"""Tests for n-best segmentation against exhaustive enumeration and the SentencePiece decoder."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from changewatch.llm import jobs, tokenization
from changewatch.llm.lattice import SCORE_UNIT, PieceVocabulary
from tests.llm.support import EDGE_CASE_DOCUMENTS, assert_extra_columns_preserved
from tests.support import rows


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder with the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(spark, model_path):
    return tokenization.load_vocabulary(spark, model_path)


@pytest.fixture(scope="module")
def processor(model_path):
    return SentencePieceProcessor(model_file=model_path)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for prefix_length in range(1, len(text) + 1):
        prefix_ids = (processor.piece_to_id(text[:prefix_length].replace(" ", "▁")),)
        if prefix_ids == (processor.unk_id(),):
            if prefix_length > 1:
                continue
            prefix_ids = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        yield from (
            prefix_ids + suffix_ids
            for suffix_ids in enumerate_segmentations(text[prefix_length:], processor)
        )


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_matches_exhaustive_enumeration(
    documents, vocabulary, processor, n_best
):
    rng = random.Random(n_best)
    fragments = ["the", "in", "a", "é", " ", " ", "  ", "\n", "𝔘", "梦", "ing", "aa"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(80)
    ] + ["an an an an an"]
    ranked_df = tokenization.explode_segmentations(
        tokenization.encode(documents(enumerate(texts)), vocabulary, n_best)
    )
    actual = rows(ranked_df, "doc_id", "rank", "score", "ids")
    for doc_id, text in enumerate(texts):
        scores = {
            ids: vocabulary.scores[list(ids)].sum() * SCORE_UNIT
            for ids in enumerate_segmentations(f" {text}", processor)
        }
        doc_rows = [row[1:] for row in actual if row[0] == doc_id]
        assert [(rank, score) for rank, score, _ in doc_rows] == list(
            enumerate(sorted(scores.values(), reverse=True)[:n_best], 1)
        )
        assert all(
            scores[ids] == score and processor.decode(list(ids)) == text
            for _, score, ids in doc_rows
        )
        assert len({ids for _, _, ids in doc_rows}) == len(doc_rows)


def test_unigram_n_best_matches_sentencepiece(processor):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    # Build a synthetic model from the public vocabulary with random log probabilities.
    model = model_pb2.ModelProto.FromString(processor.serialized_model_proto())
    rng = random.Random(5)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = rng.uniform(-12, -4)
    texts = ["Segmentation is ambiguous", "zwölf  Boxkämpfer\njagen 𝔘", "unbelievably"]
    reference_processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    encoded = tokenization.encode_texts(
        pa.array(texts), PieceVocabulary.from_model(model.SerializeToString()), 8
    )
    for text, encoding in zip(texts, encoded.to_pylist(), strict=True):
        alternatives = [list(encoding["ids"]) for _ in encoding["alternatives"]]
        for ids, alternative in zip(
            alternatives, encoding["alternatives"], strict=True
        ):
            for edit in reversed(alternative["edits"]):
                ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        assert [
            encoding["ids"],
            *alternatives,
        ] == reference_processor.nbest_encode_as_ids(text, 8)


def test_pieces_may_span_spaces(processor):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    # Build a synthetic model from the public vocabulary with one piece replaced by a phrase.
    model = model_pb2.ModelProto.FromString(processor.serialized_model_proto())
    phrase_id = processor.piece_to_id("▁and")
    model.pieces[phrase_id].piece = "▁out▁of▁the"
    phrase_vocabulary = PieceVocabulary.from_model(model.SerializeToString())
    assert tokenization.encode_texts(
        pa.array(["out of the"]), phrase_vocabulary, 1
    ).field("ids").to_pylist() == [[phrase_id]]


def test_long_text_without_spaces_round_trips(vocabulary, processor):
    text = "".join(
        random.Random(1).choices("日本語の文章には空白がない。鬱", k=300_000)
    )
    (encoding,) = tokenization.encode_texts(pa.array([text]), vocabulary, 4).to_pylist()
    assert processor.decode(encoding["ids"]) == text


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    malformed_df = spark.sql("SELECT CAST(X'6F6BFF' AS STRING) AS text")
    assert rows(
        tokenization.decode(tokenization.encode(malformed_df, vocabulary), vocabulary),
        "text",
    ) == [("ok\ufffd",)]


def test_batch_encoding_matches_individual_encoding(vocabulary):
    texts = pa.array(["aaaaaaa aaaaaaa", "", "the other", "aaaaaaa"])
    batch_encodings = tokenization.encode_texts(texts, vocabulary, 4).to_pylist()
    assert batch_encodings == [
        tokenization.encode_texts(texts.slice(n, 1), vocabulary, 4)[0].as_py()
        for n in range(4)
    ]


def test_all_segmentations_of_edge_case_rows_round_trip(
    odd_documents, documents, vocabulary
):
    encoded_df = tokenization.encode(odd_documents, vocabulary)
    decoded_df = tokenization.decode(
        tokenization.explode_segmentations(encoded_df.drop("text")), vocabulary
    )
    assert set(rows(decoded_df, "doc_id", "text", "round_trips")) == {
        (row[0], row[1] or "", True) for row in EDGE_CASE_DOCUMENTS
    }
    assert_extra_columns_preserved(encoded_df, ["ids", "score"])
    assert rows(tokenization.encode(documents([]), vocabulary)) == []


def test_decode_tolerates_invalid_and_special_token_ids(spark, vocabulary, processor):
    token_ids = [
        1,
        *processor.encode("ok"),
        None,
        -5,
        10**6,
        processor.piece_to_id("<0xFF>"),
        2,
    ]
    ids_df = spark.createDataFrame(
        [(1, token_ids), (2, None), (3, [])], "doc_id INT, ids ARRAY<INT>"
    ).coalesce(1)
    assert rows(tokenization.decode(ids_df, vocabulary), "doc_id", "text") == [
        (1, "ok�"),
        (2, None),
        (3, ""),
    ]


@pytest.mark.usefixtures("model_path")
def test_all_sample_documents_round_trip(spark, sample_source):
    assert rows(
        jobs.tokenize_documents(spark, sample_source).groupBy("round_trips").count()
    ) == [(True, 1000)]
