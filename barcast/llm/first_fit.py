"""First-fit decreasing packing of documents into sequences without padding.

Documents are dealt at random to groups that are packed on their own. In a group
the longest go first, each to the first sequence that has room, which a tournament
tree over the room left in all sequences finds in logarithmic time. Then the last,
emptiest sequences are taken apart to fill the gaps of the others; only there, and
where a document is longer than a sequence, is a document cut.

The ids travel with their documents, so a packed sequence can be written as it is.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm import vocabularies

#: Sequence numbers that each group may use.
SEQUENCES_PER_GROUP = 1 << 32


class Rooms:
    """The room left in each of a number of sequences, as a tournament tree:
    every inner node holds the larger of its two children."""

    def __init__(self, count: int, capacity: int):
        self.leaves = 1 << max(count - 1, 0).bit_length()
        self.tree = [capacity] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """The first sequence with room for ``length``, which is then taken."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            node += tree[node] < length
        tree[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return found


def first_fit(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Packs documents of the given lengths; every sequence is a list of pieces
    (document, start, length).

    All sequences are full but the last ones, whose lengths are different powers
    of two; so none needs padding where only other lengths are padded. Equal
    lengths keep their order, and documents without tokens get no piece.
    """
    full, rests = [], []
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        full += [[(document, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            rests.append((document, whole, length - whole))
    rests.sort(key=lambda piece: -piece[2])
    rooms, packed = Rooms(len(rests), capacity), [[] for _ in rests]
    for piece in rests:
        packed[rooms.take(piece[2])].append(piece)
    packed = [sequence for sequence in packed if sequence]
    return full + _filled(packed, capacity)


def _filled(packed: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Fills the gaps from the front with what the sequences at the end hold."""
    done, loose = [], []

    def take(size: int) -> list[tuple[int, int, int]]:
        taken = []
        while size and loose:
            document, start, length = loose.pop()
            if length > size:
                loose.append((document, start + size, length - size))
                length = size
            taken.append((document, start, length))
            size -= length
        return taken

    first, last = 0, len(packed) - 1
    while first <= last:
        sequence = packed[first]
        first += 1
        while gap := capacity - sum(length for _, _, length in sequence):
            if not loose:
                if first > last:
                    break
                loose.extend(packed[last])
                last -= 1
            sequence.extend(take(gap))
        if gap:
            loose = sequence
        else:
            done.append(sequence)
    left = sum(length for _, _, length in loose)
    while left:
        size = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        done.append(take(size))
        left -= size
    return done


def token_ids(
    docs: DataFrame,
    ranks_path: str,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id column and ``ids`` (packed little-endian uint32) of every text under
    a byte-level vocabulary, ``end_id`` last. A null text counts as empty."""
    end = vocabularies.pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabularies.rank_encoding(ranks_path)
        for batch in batches:
            ids = [
                vocabularies.pack_ids(encoding.encode_ordinary(text or "")) + end
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[id_column, "ids"])

    kept = docs.select(id_column, text_column)
    kind = kept.schema[id_column].dataType.simpleString()
    return kept.mapInArrow(encode, f"`{id_column}` {kind}, ids binary")


def pack(
    documents: DataFrame,
    groups: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
) -> DataFrame:
    """Packs documents (the id column and ``ids``) into sequences.

    Returns one row per piece: the id column, ``start`` and ``length`` of the piece
    in its document, its ``ids``, ``doc_tokens`` of the whole document, and its
    ``sequence_id`` and ``offset``. Every row is a document of its own, also when
    ids are null or repeated. ``groups`` is the number of random groups; a task
    holds one at a time, so choose it for groups of some ten million tokens.
    """

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["ids"].tolist()
        packed = first_fit([len(x) // 4 for x in ids], capacity)
        pieces = [(number, *piece) for number, sequence in enumerate(packed) for piece in sequence]
        sequence, document, start, length = np.array(pieces, np.int64).reshape(-1, 4).T
        before = np.cumsum(length) - length
        first = np.searchsorted(sequence, sequence)
        return pd.DataFrame(
            {
                id_column: rows[id_column].take(document).array,
                "start": start,
                "length": length,
                "ids": [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)],
                "doc_tokens": np.array([len(x) // 4 for x in ids])[document],
                "sequence_id": int(rows["_group"].iloc[0]) * SEQUENCES_PER_GROUP + sequence,
                "offset": before - before[first],
            }
        )

    kind = documents.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {kind}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )
    dealt = documents.select(id_column, "ids", _random_group(groups).alias("_group"))
    return dealt.groupBy("_group").applyInPandas(fill, schema)


def _random_group(groups: int) -> Column:
    """A group for each row, the same when a lost task runs again."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int")
