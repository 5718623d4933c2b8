"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents are tokenised, longer ones are cut, and the pieces are packed so
that few sequences are needed and none is cut further. The packing follows
large-item matching: pieces above a third of the capacity go at most two to a
sequence, each taking the largest partner that still fits; the smaller pieces
then fill the gaps, longest first, each in the tightest gap.

Pieces are packed in independent groups dealt by a hash of the document, which
hold tens of thousands of pieces each. A group wastes at most about one
sequence against packing everything together, so the groups cost nothing that
matters, and no task ever holds more than its group.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm import vocabularies

#: Sequence numbers that each group may use.
SEQUENCES_PER_GROUP = 1 << 32

TEXTS_AT_ONCE = 256

#: The pieces that are encoded separately, after :func:`_lower`.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters that some versions of Unicode don't know.
_RARE = regex.compile(r"[^\0-\u052F\u2000-\u2070\u20A0-\u20BF\u3000-\u9FFF]")


def _lower(text: str) -> str:
    """Composed and in lower case, a sigma whatever its neighbours are."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_words(text: str, tokenizer_path: str) -> bytes:
    """Packed ids of a text under a word vocabulary, which drops white space
    and case."""
    if _RARE.search(text):
        whole = vocabularies.file_tokenizer(tokenizer_path).encode(text, add_special_tokens=False)
        return vocabularies.pack_ids(whole.ids)
    pieces = _PIECES.findall(_lower(text))
    ids = vocabularies.word_encoding(tokenizer_path).encode_ordinary(" ".join([*pieces, ""]))
    return vocabularies.pack_ids(ids)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut every ``capacity`` ids.

    Returns the id column, ``piece``, ``start``, ``length`` and ``ids``
    (packed little-endian uint32). A null or empty text is one piece holding
    only ``end_id``.
    """
    kept = docs.select(
        F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    end, step = vocabularies.pack_ids([end_id]), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                rows, numbers, pieces = [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    packed = encode_words(text, tokenizer_path) + end
                    for number, at in enumerate(range(0, len(packed), step)):
                        rows.append(row)
                        numbers.append(number)
                        pieces.append(packed[at : at + step])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(numbers, pa.int32()),
                        pa.array([n * capacity for n in numbers], pa.int64()),
                        pa.array([len(p) // 4 for p in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=[id_column, "piece", "start", "length", "ids"],
                )

    kind = kept.schema[id_column].dataType.simpleString()
    return kept.mapInArrow(
        cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary"
    )


def checksums(pieces: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``ids``."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; the order of equal lengths is
    that of the input.

    Works on the count of each length, so a step costs as much as there are
    distinct lengths and not as there are pieces.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence = np.empty(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    # Positions in `order` of the pieces not yet packed, by length.
    waiting: dict[int, list[int]] = {}
    for piece in order[::-1].tolist():
        waiting.setdefault(int(lengths[piece]), []).append(piece)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    used = 0

    large = sorted((n for n in waiting if 3 * n > capacity), reverse=True)
    partner_of = _Lengths(capacity, large)
    for length in large:
        while waiting[length]:
            piece = waiting[length].pop()
            if not waiting[length]:
                partner_of.remove(length)
            sequence[piece], filled = used, length
            if partner := partner_of.largest(capacity - length):
                other = waiting[partner].pop()
                if not waiting[partner]:
                    partner_of.remove(partner)
                sequence[other], offset[other] = used, length
                filled += partner
            gaps[capacity - filled].append((used, filled))
            used += 1

    open_gaps = _Lengths(capacity, [n for n in range(1, capacity + 1) if gaps[n]])
    for length in sorted((n for n in waiting if 3 * n <= capacity), reverse=True):
        for piece in reversed(waiting[length]):
            gap = open_gaps.smallest(length)
            if gap:
                at, filled = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.remove(gap)
            else:
                gap, at, filled, used = capacity, used, 0, used + 1
            sequence[piece], offset[piece] = at, filled
            left = gap - length
            if left:
                if not gaps[left]:
                    open_gaps.add(left)
                gaps[left].append((at, filled + length))
    return sequence, offset


class _Lengths:
    """A set of numbers up to a limit that finds the nearest member, as bits."""

    def __init__(self, limit: int, members: list[int]):
        self._bits = sum(1 << n for n in members)

    def add(self, n: int) -> None:
        self._bits |= 1 << n

    def remove(self, n: int) -> None:
        self._bits &= ~(1 << n)

    def largest(self, most: int) -> int:
        """The largest member up to ``most``, 0 if there is none."""
        low = self._bits & ((1 << (most + 1)) - 1)
        return low.bit_length() - 1 if low else 0

    def smallest(self, least: int) -> int:
        """The smallest member from ``least`` on, 0 if there is none."""
        high = self._bits >> least
        return (high & -high).bit_length() - 1 + least if high else 0


def pack(
    pieces: DataFrame,
    groups: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` of
    at most ``capacity``.

    ``groups`` is the number of independent groups; choose it so that a group
    holds some ten thousand pieces. Pieces of one document can be in several
    groups. Ties and repeated rows are packed like any others.
    """
    group = F.pmod(F.xxhash64(id_column, "piece"), F.lit(groups)).cast("int")
    dealt = pieces.drop("sequence_id", "offset").withColumn("_group", group)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([id_column, "piece"], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(np.int64), capacity)
        first = int(rows["_group"].iloc[0]) * SEQUENCES_PER_GROUP
        rows = rows.drop(columns="_group")
        return rows.assign(sequence_id=first + sequence, offset=offset)

    schema = dealt.drop("_group").schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_group").applyInPandas(fill, schema)
