"""Byte-level BPE: texts to token ids with character offsets, and back.

Ids travel as one binary value per text, packed as little-endian unsigned
32-bit integers (:func:`numpy.frombuffer` with ``"<u4"`` reads them), which is
a quarter of the size of an array of longs and hashes natively in Spark.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from barcast.llm import vocabularies

#: Texts whose ids or bytes a worker holds at once.
TEXTS_AT_ONCE = 256


class Encoder:
    """Encodes by the ranks in a file."""

    def __init__(self, ranks_path: str):
        self._ranks_path = ranks_path
        self._encoding = vocabularies.rank_encoding(ranks_path)
        tokens = _token_bytes(ranks_path)
        self._lengths = np.zeros(max(tokens) + 1, np.int64)
        for rank, token in tokens.items():
            self._lengths[rank] = len(token)

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:
            # Runs of some hundred thousand spaces exceed the stack of its split
            # pattern. The other tokenizer takes them but several times the memory.
            whole = vocabularies.byte_level_tokenizer(self._ranks_path).encode(text, add_special_tokens=False)
            return vocabularies.pack_ids(whole.ids)

    def character_spans(self, text: str, packed: bytes) -> tuple[bytes, bytes]:
        """Packed start and end (exclusive) of each token in characters.

        Tokens that share the bytes of one character all cover it.
        """
        ids = np.frombuffer(packed, "<u4")
        if not len(ids):
            return b"", b""
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self._lengths[ids])
        starts = ends - self._lengths[ids]
        return (
            character[starts].astype("<u4").tobytes(),
            (character[ends - 1] + 1).astype("<u4").tobytes(),
        )


@functools.cache
def _token_bytes(ranks_path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in vocabularies.read_ranks(ranks_path).items()}


def decode(packed: bytes, ranks_path: str) -> bytes:
    """Bytes that packed ids stand for. A slice of a text's ids may begin or end
    inside a character, so these aren't always valid UTF-8."""
    ids = np.frombuffer(packed, "<u4").tolist()
    return b"".join(map(_token_bytes(ranks_path).__getitem__, ids))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))


@functools.cache
def _encoder(ranks_path: str) -> Encoder:
    return Encoder(ranks_path)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    offsets: bool = False,
) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids`` (binary).

    With ``offsets``, also ``starts`` and ``ends``, packed like ``ids``: the
    characters each token covers. A null text is encoded like an empty one: no
    ids. Other columns are left out, so their names can't clash.
    """
    kept = docs.select(
        F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        for part in _parts(batches):
            texts = part.column(1).to_pylist()
            columns = [list(map(encoder.encode, texts))]
            if offsets:
                spans = map(encoder.character_spans, texts, columns[0])
                columns += [list(x) for x in zip(*spans, strict=True)] or [[], []]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(x, pa.binary()) for x in columns)],
                names=[id_column, "ids", "starts", "ends"][: 1 + len(columns)],
            )

    kind = kept.schema[id_column].dataType.simpleString()
    extra = ", starts binary, ends binary" if offsets else ""
    return kept.mapInArrow(encode, f"`{id_column}` {kind}, ids binary{extra}")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes of the packed ``ids``, and drops
    nothing. Null ids give null; an unknown id stops the job.

    The bytes are exact also where the ids were cut inside a character; cast
    to string only what is a whole text.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            packed = batch.column(batch.schema.get_field_index("ids"))
            decoded = [
                None if ids is None else decode(ids, ranks_path)
                for ids in packed.to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    rest = encoded.drop("decoded")
    schema = StructType([*rest.schema, StructField("decoded", BinaryType())])
    return rest.mapInArrow(decode_batches, schema)
