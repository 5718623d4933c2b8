"""Tokenisation, packing and token counts against plain versions."""

import random
import subprocess
import sys

import numpy as np
import pytest
import tiktoken

from barcast.llm import byte_bpe, packing, token_counts, vocabularies

LETTERS = " \n\t aabcdé漢字🎉́ا12²½'s,.!-_\x1c\xa0AZßΣİ"
ODD = [None, "", " ", "\n\n x", "one", "one one", "a" * 5000, "é" * 3000, "  two  spaces  "]


def random_texts(count, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choice(LETTERS) for _ in range(draw.randrange(40))) for _ in range(count)]


def table(spark, texts):
    rows = [(i, text, "taken") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def unpack(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_byte_bpe_equals_plain_encoding_and_round_trips(spark):
    path = vocabularies.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding(
        "plain",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=vocabularies.read_ranks(path),
        special_tokens={},
    )
    texts = ODD + random_texts(400)
    encoded = byte_bpe.encode_texts(table(spark, texts), path, offsets=True)
    rows = byte_bpe.decode_ids(encoded, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert unpack(row.ids) == plain.encode_ordinary(text)
        assert row.decoded.decode() == text
        covered = [i for a, b in zip(unpack(row.starts), unpack(row.ends)) for i in range(a, b)]
        assert sorted(set(covered)) == list(range(len(text)))


def test_byte_bpe_takes_little_memory_and_any_run_of_spaces():
    """In a process of its own, as other tests load tokenizers too."""
    code = """
import psutil
from barcast.llm import byte_bpe, vocabularies
path = vocabularies.vocabulary_path("byte_bpe_multi_50k.tiktoken")
before = psutil.Process().memory_info().rss
encoder = byte_bpe.Encoder(path)
texts = [" ".join(f"w{i * j:x}" for j in range(100)) for i in range(3000)]
assert all(byte_bpe.decode(encoder.encode(text), path).decode() == text for text in texts)
assert psutil.Process().memory_info().rss - before < 100 << 20
text = "a" + " " * 1_000_000 + "b"
assert byte_bpe.decode(encoder.encode(text), path).decode() == text
"""
    subprocess.run([sys.executable, "-c", code], check=True)


def test_word_encoder_equals_the_tokenizer():
    path = vocabularies.vocabulary_path("word_bpe_49k.json")
    texts = [text or "" for text in ODD] + random_texts(2000)
    plain = vocabularies.file_tokenizer(path).encode_batch(texts, add_special_tokens=False)
    assert [unpack(packing.encode_words(text, path)) for text in texts] == [e.ids for e in plain]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_fills_sequences_without_overlap(seed):
    lengths = np.minimum(np.random.default_rng(seed).lognormal(3, 1, 3000).astype(int) + 1, 100)
    sequence, offset = packing.best_fit(lengths, 100)
    taken = set()
    for length, at, begin in zip(lengths, sequence, offset):
        cells = {(at, i) for i in range(begin, begin + length)}
        assert not cells & taken and begin + length <= 100
        taken |= cells
    used = np.bincount(sequence, lengths)
    assert used.min() > 0 and len(used) <= lengths.sum() / 100 * 1.02 + 1


def test_packing_places_every_id_once(spark):
    path = vocabularies.vocabulary_path("word_bpe_49k.json")
    texts = [*ODD, "word " * 300, "word " * 300]
    pieces = packing.token_pieces(table(spark, texts), path, capacity=128)
    rows = packing.pack(pieces, groups=2, capacity=128).collect()
    for number, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        ids = vocabularies.file_tokenizer(path).encode(text or "", add_special_tokens=False).ids
        assert [i for r in own for i in unpack(r.ids)] == [*ids, 0]
        assert [r.start for r in own] == [128 * r.piece for r in own]
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 128


def test_unigram_counts_equal_a_search_over_all_segmentations():
    counter = token_counts.UnigramCounter(["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab"])

    def best(word):
        if not word:
            return 0.0, 0
        found = []
        for end in range(1, len(word) + 1):
            piece, (score, tokens) = word[:end], best(word[end:])
            if piece in counter.scores:
                found.append((score + counter.scores[piece], -tokens - 1))
            elif end == 1:
                size = len(piece.encode())
                found.append((score + size * counter._byte, -tokens - size))
        score, tokens = max(found, key=lambda f: (round(f[0], 9), f[1]))
        return score, -tokens

    draw = random.Random(1)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(1, 9))) for _ in range(300)]
    assert counter.count(words) == [best("▁" + word)[1] for word in words]
    assert counter.count(["", " ", "a a"])[:2] == [0, 0]
