from itertools import chain, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rollbook.llm import queries
from rollbook.llm.sentence_pieces import (
    Tokenizer,
    decode_documents,
    encode_and_verify,
    encode_documents,
    read_model,
)
from rollbook.llm.viterbi import Segmenter
from tests.llm.corpora import documents, generate_words, with_clashing_columns
from tests.support.sessions import get_physical_plan

UNIGRAMS = {
    "a": -3.0,
    "b": -3.5,
    "ab": -4.0,
    "ba": -3.75,
    "aab": -8.0,
    "abab": -6.5,
    "bbb": -5.0,
}
TEXT_FRAGMENTS = [
    *"aeth \n\t\0é梦😀▁",
    "  ",
    "ing",
    "the",
    "<s>",
    "<0x41>",
    "12",
    "=" * 9,
    " " * 17,
]


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def tokenizer(model):
    return Tokenizer(model)


@pytest.fixture(scope="module")
def own_encoder(model):
    return SentencePieceProcessor(model_proto=model)


def best_total(text):
    prefixes = [piece for piece in UNIGRAMS if text.startswith(piece)]
    return max(
        (UNIGRAMS[piece] + best_total(text[len(piece) :]) for piece in prefixes),
        default=0,
    )


@given(st.lists(st.text("ab", max_size=12), max_size=20))
@settings(deadline=None)
def test_unigram_segmentation_maximizes_score(chunks):
    text = "?".join(chunks)
    pieces = list(
        chain.from_iterable(Segmenter(UNIGRAMS, byte_pairs=False).stream(text))
    )
    assert "".join(pieces) == text
    assert sum(UNIGRAMS.get(piece, 0) for piece in pieces) == sum(
        map(best_total, chunks)
    )


@pytest.mark.parametrize("byte_pairs", [False, True])
def test_stream_emits_pieces_incrementally(byte_pairs):
    batches = Segmenter(UNIGRAMS, byte_pairs=byte_pairs).stream("aabbbab" * 10_000_000)
    assert all(len("".join(pieces)) < 100 for pieces in islice(batches, 50))


@given(
    st.text(max_size=80)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
)
@settings(deadline=None, max_examples=1_000)
def test_token_ids_match_sentencepiece_and_round_trip(tokenizer, own_encoder, text):
    ids = tokenizer.encode(text).tolist()
    assert ids == own_encoder.encode(text)
    assert tokenizer.decode(ids) == text.replace("▁", " ")


def test_decodes_special_tokens_and_invalid_ids(tokenizer, own_encoder):
    ids = [1, *own_encoder.encode("so what"), 2, 0, own_encoder.piece_to_id("<0xFF>")]
    assert tokenizer.decode(ids) == own_encoder.decode(ids)
    assert tokenizer.decode([-1, None, 10**6]) == own_encoder.decode([0, 0, 0])


def test_handles_edge_cases_and_long_documents(spark, model, own_encoder):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        " ".join(generate_words(1, 100_000)),
        "thereon" * 40_000,
    ]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    decoded_df = decode_documents(
        encode_documents(docs, model), model, text_col="decoded"
    )
    assert get_physical_plan(decoded_df).count("apply(") == 2
    rows = decoded_df.collect()
    assert (
        len(rows)
        == encode_and_verify(docs, model).filter("round_trips").count()
        == len(texts)
    )
    for row in rows:
        assert row.token_ids == (
            None if row.text is None else own_encoder.encode(row.text)
        )
        assert row.decoded == row.text


def test_handles_empty_input(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).collect()
        == []
    )


def test_query_round_trips(spark, sample_dir, own_encoder):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    result = queries.token_ids(spark, sample_dir)
    assert get_physical_plan(result).count("apply(") == 1
    rows = result.collect()
    assert len(rows) == len(texts) and all(row.round_trips for row in rows)
    assert all(row.token_ids == own_encoder.encode(texts[row.doc_id]) for row in rows)
