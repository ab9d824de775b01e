"""SentencePiece encoding and decoding, using streaming Viterbi segmentation.

The ``sentencepiece`` package loads the model file and normalises the text. The ``viterbi`` module
handles segmentation and produces the same token ids as the model's native encoder.
"""

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollbook.llm import frames
from rollbook.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
_PAIR_SLOTS = 1 << 20
_RUN_CACHE_SIZE = 250_000
_MAX_CACHED_RUN_LENGTH = 32


class Tokenizer:
    """Encodes and decodes individual texts with a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        surfaces = []
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE, " ").encode())
                if not processor.is_unused(token_id):
                    scores[piece], self._ids[piece] = processor.get_score(
                        token_id
                    ), _pack_ids([token_id])
        self._surfaces = np.array(surfaces, object)
        self._segmenter = Segmenter(scores, byte_pairs=_is_bpe_model(processor))
        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._joinable = np.zeros(_PAIR_SLOTS, bool)
        for piece in scores:
            self._joinable[_pair_slots(_code_points(piece))] = True
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode a text into token ids.

        Every segmentation has a boundary between two characters that are never adjacent within a
        vocabulary piece. The runs between these boundaries, mostly words, are therefore encoded
        independently, and short runs are cached.
        """
        code_points = _code_points(self._model.normalize(text))
        boundaries = np.flatnonzero(~self._joinable[_pair_slots(code_points)]) + 1
        runs = (
            np.insert(code_points, boundaries, ord(" "))
            .tobytes()
            .decode("utf-32-le")
            .split(" ")
        )
        get_cached = self._recent.get
        packed = b"".join([get_cached(run) or self._encode_run(run) for run in runs])
        return np.frombuffer(packed, np.int32)

    def decode(self, ids: Sequence[int | None]) -> str:
        """Decode token ids into text. Null and out-of-vocabulary ids map to the unknown token."""
        ids = np.asarray(ids, float)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(in_vocab, ids, self._model.unk_id()).astype(int)
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        first_piece = next(
            (self._model.id_to_piece(int(n)) for n in ids if self._surfaces[n]), ""
        )
        return text[1:] if self._adds_space and first_piece.startswith(_SPACE) else text

    def _encode_run(self, run: str) -> bytes:
        packed = self._older.get(run) or b"".join(
            [
                self._ids.get(piece) or self._fall_back(piece)
                for pieces in self._segmenter.stream(run)
                for piece in pieces
            ]
        )
        if len(run) <= _MAX_CACHED_RUN_LENGTH:
            if len(self._recent) >= _RUN_CACHE_SIZE:
                self._older = self._recent.copy()
                self._recent.clear()
            self._recent[run] = packed
        return packed

    def _fall_back(self, character: str) -> bytes:
        if not self._byte_ids:
            return _pack_ids([self._model.unk_id()])
        return _pack_ids([self._byte_ids[byte] for byte in character.encode()])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram. A collision only makes a run longer than necessary."""
    return (code_points[:-1] * 1_021 + code_points[1:]) % _PAIR_SLOTS


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE. Unlike unigram models, BPE has no n-best encoding."""
    try:
        return not processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return True


@lru_cache(maxsize=2)
def _get_cached_tokenizer(model: bytes) -> Tokenizer:
    """Return this worker's tokenizer, so that its run cache is reused across tasks."""
    return Tokenizer(model)


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode_documents(
    docs: DataFrame, model: bytes, *, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids, without truncation, BOS/EOS tokens or a shuffle.

    Null text yields null, and empty text yields an empty array. Control token names in the input
    are encoded as ordinary text. Rows are encoded independently, with little memory overhead beyond
    the text itself, regardless of its length.
    """

    def encode(text: bytes | None) -> np.ndarray | None:
        return (
            None
            if text is None
            else _get_cached_tokenizer(model).encode(text.decode(errors="replace"))
        )

    ids = frames.make_arrow_udf(encode, "array<int>")(F.col(text_col).cast("binary"))
    return docs.withColumn(ids_col, ids)


def encode_and_verify(
    docs: DataFrame, model: bytes, *, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in ``encode_documents``, and a ``round_trips`` flag for exact decoding.

    Both steps run in one Python worker, whereas chaining the two operators would need a second.
    """

    def round_trip(text: bytes | None) -> tuple[np.ndarray | None, bool]:
        if text is None:
            return None, True
        ids = _get_cached_tokenizer(model).encode(text.decode(errors="replace"))
        return ids, _get_cached_tokenizer(model).decode(ids).encode() == text

    verify_udf = frames.make_arrow_udf(
        round_trip, "token_ids array<int>, round_trips boolean"
    )
    verified_df = docs.select(
        F.struct("*").alias("row"),
        verify_udf(F.col(text_col).cast("binary")).alias("result"),
    )
    return frames.unpack_row(
        verified_df, {n: F.col("result")[n] for n in ("token_ids", "round_trips")}
    )


def decode_documents(
    docs: DataFrame, model: bytes, *, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Add a column of text decoded from the token ids. A null array yields null.

    This is the inverse of ``encode_documents``, up to the model's normalisation. All SentencePiece
    models treat U+2581 as a space.
    """

    def decode(ids: list[int] | None) -> str | None:
        return None if ids is None else _get_cached_tokenizer(model).decode(ids)

    return docs.withColumn(
        text_col, frames.make_arrow_udf(decode, "string")(F.col(ids_col))
    )
