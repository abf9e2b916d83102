"""Tests that batched Viterbi search matches SentencePiece's token IDs and that decoding round-trips."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from pennant.llm import queries
from pennant.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from pennant.llm.pieces import PieceTokenizer
from tests.llm.texts import create_documents_df, generate_text, with_clashing_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\n\tb\r\n",
    "<s></s><unk><0x41>",
    "\0",
    "😀🫠 ½ ﬁ é",
    "梦中的𠮷野家",
]


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_sentencepiece_model(scores: dict[str, float], model_type: int) -> bytes:
    """Serialize a synthetic SentencePiece model without byte fallback."""
    unknown_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + b"\x18\x02"
    )
    pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", scores[text]),
        )
        for text in scores
    )
    return (
        unknown_piece
        + b"".join(pieces)
        + encode_protobuf_field(2, bytes([0x18, model_type]))
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, tokenizer, library):
    rng = random.Random(4)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = [
        "".join(rng.choices(pieces[:limit], k=30))
        for limit in [60, 2000, len(pieces)] * 150
    ]
    texts += [f"{symbol * count}x" for symbol in " =-.a" for count in range(1, 50)]
    texts += [*EDGE_CASE_TEXTS, generate_text("long", 100_000), "ab" * 3000]
    encoded_df = tokenizer.encode_documents(
        create_documents_df(spark, enumerate(texts))
    )
    rows = encoded_df.withColumn("text", tokenizer.decode("token_ids")).collect()
    assert [row.token_ids for row in rows] == library.encode(texts)
    assert [row.text for row in rows] == texts
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_models_with_random_scores_and_unknown_characters(spark, tmp_path, model_type):
    rng = random.Random(model_type)
    pieces = [
        *"▁abc",
        *(
            rng.choice("▁abc") + "".join(rng.choices("abc", k=k))
            for k in [1, 2, 3] * 25
        ),
    ]
    (path := tmp_path / "made-up.model").write_bytes(
        build_sentencepiece_model(
            {piece: -rng.uniform(1, 9) for piece in pieces}, model_type
        )
    )
    library = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aaabbbccc é", k=rng.randrange(30))) for _ in range(300)
    ]
    encoded_df = PieceTokenizer(path).encode_documents(
        create_documents_df(spark, enumerate(texts))
    )
    actual_ids = [row.token_ids for row in encoded_df.collect()]
    # Permutations of the same pieces have the same total score, so floating-point rounding breaks the tie.
    normalize = sorted if model_type == 1 else list
    assert list(map(normalize, actual_ids)) == list(
        map(normalize, library.encode(texts))
    )
    assert library.decode(actual_ids) == library.decode(library.encode(texts))


def test_handles_edge_case_rows_and_clashing_columns(spark, tokenizer, library):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(1, None), (None, "a▁b"), (2, "hi"), (2, "hi")])
    )
    rows = tokenizer.encode_documents(
        docs_df.selectExpr("*", "0 as pieces", "0 as token_ids")
    ).collect()
    assert [(row.doc_id, row.token_ids, row.round_trips) for row in rows] == [
        (1, [], True),
        (None, library.encode("a b"), False),
        (2, library.encode("hi"), True),
        (2, library.encode("hi"), True),
    ]
    assert tokenizer.encode_documents(create_documents_df(spark, [])).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, tokenizer, library):
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None],
        [10**6],
        [lead_byte_id],
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(tokenizer.decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == ["", "", "hi", "⁇ ", "⁇ ", "�"]


def test_query_matches_sentencepiece_on_sample_data(spark, small_data, library):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    encoded_df = (
        queries.piece_encodings(spark, small_data)
        .filter("round_trips")
        .select("doc_id", "token_ids")
    )
    assert dict(encoded_df.collect()) == {
        row.doc_id: library.encode(row.text) for row in docs
    }
