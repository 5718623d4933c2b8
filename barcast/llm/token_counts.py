"""Token counts under a unigram vocabulary, shared by words with equal prefixes.

The most likely segmentation of a word is found by dynamic programming from
left to right, so all words that begin alike share the scores of that beginning.
Distinct words are walked as a trie: in sorted order, keeping the scores of the
current path, each shared prefix is scored once. The count at a word's end is
remembered for every later occurrence.
"""

import functools
import math
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORDS_REMEMBERED = 500_000
TEXTS_AT_ONCE = 256
WORD_BEGIN = "▁"


class UnigramCounter:
    """Counts tokens of words. A piece's probability follows from its rank in
    the vocabulary by Zipf's law; characters without a piece count one token
    per UTF-8 byte, each less likely than any piece."""

    def __init__(self, pieces: list[str]):
        self.scores = {piece: -math.log(rank + 2) for rank, piece in enumerate(pieces)}
        self._byte = -math.log(len(pieces) + 2) - 1
        self._longest = max(map(len, pieces), default=1)
        self._known: dict[str, int] = {}

    def extend(self, prefix: str, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score and its number of tokens for ``prefix``, given those of
        all shorter prefixes; among equal scores the fewer tokens."""
        end = len(prefix)
        size = len(prefix[-1].encode())
        best = path[end - 1][0] + size * self._byte, -path[end - 1][1] - size
        for start in range(max(0, end - self._longest), end):
            score = self.scores.get(prefix[start:])
            if score is not None:
                best = max(best, (path[start][0] + score, -path[start][1] - 1))
        return best[0], -best[1]

    def _walk(self, words: list[str]) -> None:
        path, before = [(0.0, 0)], ""
        for word in sorted(words):
            marked = WORD_BEGIN + word
            shared = 0
            for a, b in zip(marked, before, strict=False):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                path.append(self.extend(marked[:end], path))
            self._known[word], before = path[-1][1], marked

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text; white space only separates words."""
        words = [text.split() for text in texts]
        if len(self._known) > WORDS_REMEMBERED:
            self._known = {}
        self._walk(list(set(chain.from_iterable(words)).difference(self._known)))
        return [sum(map(self._known.__getitem__, each)) for each in words]


@functools.cache
def _counter(model_path: str) -> UnigramCounter:
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    return UnigramCounter(
        [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    )


def count_tokens(
    docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column and ``n_tokens`` of every whole text; null texts have 0."""
    kept = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            parts = (texts[i : i + TEXTS_AT_ONCE] for i in range(0, len(texts), TEXTS_AT_ONCE))
            found = [n for part in parts for n in counter.count(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=[id_column, "n_tokens"]
            )

    kind = kept.schema[id_column].dataType.simpleString()
    return kept.mapInArrow(count, f"`{id_column}` {kind}, n_tokens long")
