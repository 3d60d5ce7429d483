import hashlib
import random
import struct
from pathlib import Path
from unittest.mock import Mock, call

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from milepost.llm import plans
from milepost.llm.piece_codec import Decoder, Encoder, decode, encode
from milepost.llm.piece_model import PieceModel, load_piece_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_values_by_doc_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import collect_sorted, create_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model(plans.resolve_tokenizer_path(plans.PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.PIECE_MODEL),
        add_bos=True,
        add_eos=True,
    )


def test_round_trip_matches_sentencepiece_for_edge_case_and_long_texts(
    spark, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 500_000),
        "ab" * 50_000,
        " " * 100_003,
        *(" " * count + "x" for count in range(70)),
    ]
    result_df = decode(encode(create_documents_df(spark, texts), model), model).cache()
    expected = [library.encode(text or "") for text in texts]
    assert get_values_by_doc_id(result_df, "ids") == expected
    assert get_values_by_doc_id(result_df, "decoded") == [
        library.decode(ids) for ids in expected
    ]
    result_df.unpersist()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\r\n\tthe;){*=-0é"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == library.encode(
        texts
    )


def test_encode_matches_sentencepiece_for_concatenated_random_pieces(
    model, encoder, library
):
    rng = random.Random(1)
    pieces = [piece.strip() for piece in model.ids]
    text = " ".join("".join(rng.choices(pieces, k=4)) for _ in range(20_000))
    assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text)


def test_segment_cache_eviction_does_not_change_output(model, library, monkeypatch):
    monkeypatch.setattr("milepost.llm.piece_codec._REMEMBERED_BYTES", 3000)
    encoder = Encoder(model)
    texts = [generate_text(seed, 50) for seed in range(20)]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == library.encode(texts)


def test_frequent_segment_stays_cached_despite_rare_or_oversized_segments(
    model, monkeypatch
):
    monkeypatch.setattr("milepost.llm.piece_codec._REMEMBERED_BYTES", 3000)
    encoder = Encoder(model)
    encoder.pieces = Mock(wraps=encoder.pieces)
    for text in ["ab" * 5000, *(generate_text(seed, 50) for seed in range(20))]:
        encoder.encode(pa.array([f"the {text}"]))
    assert encoder.pieces.call_args_list.count(call(" the")) == 1


def test_decode_matches_sentencepiece_for_random_ids(model, library):
    rng, decoder = random.Random(2), Decoder(model)
    edge_case_ids = [
        0,
        1,
        2,
        *map(model.ids.get, [" ", "  ", " the"]),
        *(model.byte_ids[byte] for byte in " é▁".encode()),
    ]
    for _ in range(3000):
        pool = rng.choice([edge_case_ids, range(300), range(len(model.surfaces))])
        ids = rng.choices(pool, k=rng.randint(1, 6))
        assert decoder.decode(np.array(ids), np.array([0, len(ids)])).to_pylist() == [
            library.decode(ids)
        ], ids


def test_encoder_backtracks_when_longest_match_has_no_valid_continuation():
    scores = {
        "cd": -1.0,
        "ab": -2.0,
        "abc": -3.0,
        "a": -9.0,
        "b": -9.0,
        "c": -9.0,
        "d": -9.0,
    }
    ids = {piece: token_id for token_id, piece in enumerate(scores)}
    encoder = Encoder(
        PieceModel(ids, scores, [], [], begin_id=0, end_id=0, dummy_prefix=False)
    )
    assert encoder.pieces("abc") == ["abc"]
    assert encoder.pieces("abcd") == ["ab", "cd"]


def test_decode_skips_null_and_out_of_range_ids(spark, model):
    valid_id = model.ids[" the"]
    ids_df = create_df(
        spark,
        "doc_id LONG, ids ARRAY<LONG>",
        [(0, None), (1, []), (2, [None, -1, valid_id, 1 << 40])],
    )
    assert get_values_by_doc_id(decode(ids_df, model), "decoded") == ["", "", "the"]


def test_rejects_unsupported_model_type(tmp_path):
    # Append a synthetic trainer spec that overrides the model type to unigram.
    model_bytes = (
        Path(plans.resolve_tokenizer_path(plans.PIECE_MODEL)).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    (tmp_path / "unigram.model").write_bytes(model_bytes)
    with pytest.raises(ValueError, match="merge type"):
        load_piece_model(str(tmp_path / "unigram.model"))


def test_plan_hashes_match_sentencepiece_without_shuffle(spark, library, capsys):
    def build_expected_row(row):
        ids = library.encode(row["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode())
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = plans.sentencepiece_round_trip(spark, get_sample_dir())
    plan = get_physical_plan(result_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert collect_sorted(result_df) == sorted(
        map(build_expected_row, read_sample_rows("documents"))
    )
