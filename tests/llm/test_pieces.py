"""Test the transducer against the SentencePiece library, and DataFrame encode/decode round trips."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from salesflow.llm.pieces import (
    decode_pieces,
    get_default_model_path,
    encode_pieces,
    sentencepiece_round_trip,
)
from salesflow.llm.transducer import TEXT_START, PieceTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    make_documents,
    generate_text,
    get_test_data_dir,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_dicts, make_df

VARIANTS = [
    "as stored",
    "unigram",
    "squeezing",
    "no leading space",
    "no byte fallback",
    "rewriting",
    "rewriting, squeezing, no leading space",
    "unigram, rewriting, squeezing, no byte fallback",
]
# Characters that the normalization rules case-fold, compose, expand, delete or map to spaces.
NORMALIZATION_CHARS = "  aeE▁\t\n\x01\u00a0\u00a8\u0301\u0323\u1100\u1161\u200b\u3000\ufb01\ufdfa\uff76\uff9e"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_default_model_path()))


def build_model_variant(variant):
    model = ModelProto.FromString(get_default_model_path().read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = "squeezing" in variant
    model.normalizer_spec.add_dummy_prefix = "no leading space" not in variant
    if "rewriting" in variant:
        normalizer_proto = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_model_proto()
        charsmap = ModelProto.FromString(
            normalizer_proto
        ).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
    if "no byte fallback" in variant:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    if "unigram" in variant:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        rng = random.Random(0)
        for piece in model.pieces:
            # Synthetic scores for testing.
            piece.score = rng.uniform(-15, -5) if piece.type == piece.NORMAL else 0
    return model.SerializeToString()


@pytest.fixture(scope="module", params=VARIANTS)
def encoders(request):
    model_proto = build_model_variant(request.param)
    processor = SentencePieceProcessor(model_proto=model_proto)
    return PieceTransducer(model_proto), processor, request.param


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text("  aaeinrst.\né日🧪") | st.text(NORMALIZATION_CHARS) | st.text())
def test_shortest_path_encoding_matches_sentencepiece(encoders, text):
    transducer, processor, variant = encoders
    # Ignore order for unigram models, where segmentations such as "a" + "aa" and "aa" + "a" tie.
    canonicalize = sorted if "unigram" in variant else list
    assert canonicalize(transducer.encode(TEXT_START + text.encode())) == canonicalize(
        processor.encode(text)
    )


def test_stored_documents(spark, library):
    ids_by_doc = library.encode(
        [row["text"] for row in read_stored_rows(name="sf0.001")]
    )
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in enumerate(ids_by_doc)]
    assert_rows_equal(
        sentencepiece_round_trip(spark, get_test_data_dir("sf0.001")), expected
    )


def test_encodes_edge_case_rows(spark, library):
    long_texts = [
        generate_text(1, 30_000),
        generate_text(2, 10_000).replace(" ", ""),
        " " * 1000,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "a▁ b ▁", (None, "twice"), (None, "twice")]
    docs = with_clashing_columns(make_documents(spark, texts)).selectExpr(
        "*", "1 AS ids"
    )
    rows = collect_dicts(encode_pieces(docs, get_default_model_path()))
    assert len(rows) == len(texts) and clashing_columns_preserved(rows)
    for row in rows:
        assert row["ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
        assert row["round_trip"] == ("▁" not in (row["text"] or ""))


@pytest.mark.parametrize(
    "variant", ["rewriting", "rewriting, squeezing, no leading space"]
)
def test_texts_are_not_split_where_normalization_adds_or_merges_spaces(
    spark, tmp_path, variant
):
    model_file = tmp_path / "changed.model"
    rng = random.Random(0)
    model_file.write_bytes(build_model_variant(variant))
    processor = SentencePieceProcessor(model_file=str(model_file))
    texts = [
        "".join(rng.choices(NORMALIZATION_CHARS, k=n % 12)) for n in range(2000)
    ] + EDGE_CASE_TEXTS[1:]
    result = decode_pieces(
        encode_pieces(make_documents(spark, texts), model_file), model_file
    )
    expected = [
        (i, ids, processor.decode(ids)) for i, ids in enumerate(processor.encode(texts))
    ]
    assert_rows_equal(result.select("doc_id", "ids", "decoded"), expected)


def test_decodes_control_and_invalid_token_ids(spark, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE6>")
    cases = [
        ([1, *word_ids, 2], "word"),
        ([*word_ids, lead_byte_id], "word�"),
        ([-1, None, 10**6], "�" * 3),
    ]
    cases += [([], ""), (None, None)]
    ids_df = make_df(spark, "ids ARRAY<INT>", [(ids,) for ids, _ in cases])
    assert_rows_equal(decode_pieces(ids_df, get_default_model_path()), cases)


def test_rejects_model_with_multiword_pieces():
    model = ModelProto.FromString(get_default_model_path().read_bytes())
    model.pieces.add(piece="▁of▁the")
    with pytest.raises(ValueError, match="pieces that span words"):
        PieceTransducer(model.SerializeToString())


def test_empty_input(spark):
    assert (
        encode_pieces(make_documents(spark, []), get_default_model_path()).collect()
        == []
    )
