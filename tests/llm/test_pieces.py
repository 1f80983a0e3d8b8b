"""Test that token ids match the SentencePiece library and decode back to the original text."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from covermart.llm.piece_vocabulary import load_vocabulary
from covermart.llm.pieces import decode, decode_ids, encode, encode_texts
from covermart.llm.queries import PIECE_MODEL, sentencepiece_ids
from tests.llm.support import table, make_documents_df


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def samples(library):
    """Texts built by concatenating random pieces, to exercise merges across piece boundaries."""
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    random_texts = [
        "".join(rng.choices(pieces[:count], k=30))
        for count in (300, 3_000, None)
        for _ in range(400)
    ]
    return [
        *random_texts,
        *(char * count for char in " a=-." for count in range(70)),
        "\x00\t\n😀 ﬁ 漢字 \U0010ffff",
    ]


def write_modified_model(model_file, output_path, modify):
    model = ModelProto.FromString(model_file.read_bytes())
    modify(model)
    output_path.write_bytes(model.SerializeToString())
    return str(output_path)


def test_token_ids_match_sentencepiece_library(vocabulary, library, samples):
    assert encode_texts(samples, vocabulary).to_pylist() == library.encode(
        samples, num_threads=1
    )


def test_unigram_model_uses_most_probable_segmentation(model_file, samples, tmp_path):
    def convert_to_unigram(model):
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -1 - piece_id % 13

    path = write_modified_model(
        model_file, tmp_path / "unigram.model", convert_to_unigram
    )
    expected = SentencePieceProcessor(model_file=path).encode(samples, num_threads=1)
    assert encode_texts(samples, load_vocabulary(path)).to_pylist() == expected


def test_rejects_model_with_lossy_normalizer(model_file, tmp_path):
    def enable_whitespace_removal(model):
        model.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="normalises text"):
        load_vocabulary(
            write_modified_model(
                model_file, tmp_path / "lossy.model", enable_whitespace_removal
            )
        )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁ab\n")))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert decode_ids(encode_texts(texts, vocabulary), vocabulary) == texts


def test_edge_case_rows_round_trip_through_spark(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " a ▁ b"),
        (4, "twice"),
        (4, "twice"),
        (5, "a long téxt " * 300_000),
    ]
    encoded_df = encode(make_documents_df(spark, rows), vocabulary)
    decoded = (
        decode(encoded_df.withColumnRenamed("text", "original"), vocabulary)
        .toArrow()
        .to_pylist()
    )
    assert [(row["doc_id"], row["text"]) for row in decoded] == rows
    assert [row["ids"] for row in decoded[:2]] == [None, []] and decoded[5][
        "ids"
    ] == library.encode(rows[5][1])
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"] or [])
        for row in decoded
    )
    assert encode(make_documents_df(spark, []), vocabulary).isEmpty()


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary, library):
    ids = [1, *library.encode("ok"), None, 99_999, -1, library.piece_to_id("<0xFF>"), 2]
    assert (
        decode(table(spark, [(ids,)], "ids array<bigint>"), vocabulary).first().text
        == "ok" + "�" * 3
    )


def test_sentencepiece_ids_query_matches_library(spark, medium, library):
    documents = dict(
        spark.read.parquet(f"{medium}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row["doc_id"]: row["ids"]
        for row in sentencepiece_ids(spark, medium).toArrow().to_pylist()
    }
    assert actual == {
        doc_id: library.encode(text) for doc_id, text in documents.items()
    }
