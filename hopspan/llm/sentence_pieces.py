"""Encode text to SentencePiece token ids and decode token ids back to text.

Each task builds a trie from the distinct boundary-marked words in its texts and runs a single
Viterbi search over it; see ``kernels.pieces``. The ids match the SentencePiece library for both
unigram and byte-pair models. The library itself is only used to load the model and normalize the
text. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    make_valid_utf8,
    regexp_replace,
)
from sentencepiece import SentencePieceProcessor

from hopspan.functions.task_kernels import list_offsets_and_lengths
from hopspan.llm.documents import unused_column_name
from hopspan.llm.kernels.arrays import bounded_slices
from hopspan.llm.kernels.pieces import WORD_BOUNDARY_MARKER, Vocabulary, encode_texts
from hopspan.llm.text import text_or_empty
from hopspan.llm.tokenizer_files import SENTENCEPIECE_MODEL_FILE, read_tokenizer

UNKNOWN_SURFACE = " ⁇ "
DECODE_BATCH_IDS = 1 << 20
# Field numbers and enum values from the model file's protobuf schema.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BYTE_PAIR = 1, 2


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialized SentencePiece model and its vocabulary."""

    serialized: bytes
    vocabulary: Vocabulary
    marks_first_word: bool

    @classmethod
    def load(cls, path: str | None = None) -> SentencePieceModel:
        """Load a unigram or byte-pair model. User-defined and unused pieces are not supported."""
        serialized = read_tokenizer(path, SENTENCEPIECE_MODEL_FILE)
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        piece_types = [
            _parse_type_field(piece)
            for field_number, piece in fields
            if field_number == PIECES_FIELD
        ]
        model_type = _parse_type_field(dict(fields).get(TRAINER_FIELD, b""))
        if model_type not in (UNIGRAM, BYTE_PAIR) or set(piece_types) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "only unigram and byte-pair models with ordinary pieces are supported"
            )

        pieces = [
            processor.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ")
            for i in range(len(piece_types))
        ]
        piece_ids = {
            pieces[i]: i
            for i, piece_type in enumerate(piece_types)
            if piece_type == NORMAL
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        vocabulary = Vocabulary(
            ids=piece_ids,
            scores={
                piece: processor.get_score(piece_id)
                for piece, piece_id in piece_ids.items()
            },
            merging=model_type == BYTE_PAIR,
            unknown_id=processor.unk_id(),
            byte_ids=byte_ids if BYTE in piece_types else [],
            surfaces=pa.array(
                map(_surface_bytes, pieces, piece_types), pa.large_binary()
            ),
        )
        return cls(
            serialized,
            vocabulary,
            processor.normalize("a").startswith(WORD_BOUNDARY_MARKER),
        )


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, decode_too: bool = False
) -> DataFrame:
    """Tokenize each text and add ``token_ids``, without BOS or EOS ids.

    With ``decode_too``, also add ``decoded_text`` as ``decode_pieces`` would, without a second
    round trip to the Python worker.

    Null or empty text produces no tokens, and invalid UTF-8 is treated as U+FFFD. Each row is
    encoded from its own text; document ids are not read. See ``documents`` for the shared
    conventions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.serialized, vars(model.vocabulary))
    )

    @arrow_udf("struct<ids: array<int>, spelled: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalize = SentencePieceProcessor(
            model_proto=broadcast_model.value[0]
        ).normalize
        vocabulary = Vocabulary(**broadcast_model.value[1])
        for ids in encode_texts(batches, normalize, vocabulary):
            decoded_bytes = (
                vocabulary.decode(ids)
                if decode_too
                else pa.nulls(len(ids), pa.binary())
            )
            yield pa.StructArray.from_arrays([ids, decoded_bytes], ["ids", "spelled"])

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each use of its result.
    encode_udf = encode.asNondeterministic()
    temp_col = unused_column_name(docs)
    output_cols = {"token_ids": col(temp_col).ids}
    if decode_too:
        output_cols["decoded_text"] = _surface_to_text(col(temp_col).spelled, model)
    encoded = docs.withColumn(temp_col, encode_udf(make_valid_utf8(text_or_empty())))
    return encoded.withColumns(output_cols).drop(temp_col)


def decode_pieces(rows: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, replacing any existing column of that name.

    Null or empty lists and control ids decode to an empty string, unknown ids to `` ⁇ ``, and
    invalid bytes to U+FFFD. As in the library, a literal ``▁`` in the text decodes to a space.
    """
    broadcast_vocabulary = rows.sparkSession.sparkContext.broadcast(
        vars(model.vocabulary)
    )

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(**broadcast_vocabulary.value)
        for ids in batches:
            for batch_slice in bounded_slices(
                list_offsets_and_lengths(ids)[1], DECODE_BATCH_IDS
            ):
                yield vocabulary.decode(ids[batch_slice])

    decoded_bytes = decode(coalesce("token_ids", array()))
    return rows.withColumn("decoded_text", _surface_to_text(decoded_bytes, model))


def _surface_to_text(decoded_bytes: Column, model: SentencePieceModel) -> Column:
    text = make_valid_utf8(decoded_bytes.cast("string"))
    return regexp_replace(text, r"\A ", "") if model.marks_first_word else text


def _surface_bytes(name: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(name.strip("<>"), 16)])
    return {NORMAL: name, UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[kind].encode()


def _parse_type_field(message: bytes) -> int:
    """Return the type enum of a piece or trainer message. Both default to their first value."""
    return dict(_iter_protobuf_fields(message)).get(TYPE_FIELD, 1)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` for each protobuf field; the library does not expose them."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
