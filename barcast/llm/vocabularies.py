"""Public tokenizer files: where they are and how each is loaded.

Tasks load a file once per Python worker. The folder must be readable under
the same path on every executor, as with any model file.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import struct

import tiktoken
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the vocabulary folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def byte_letters() -> list[str]:
    """One printable character for each byte: printable Latin-1 bytes stand
    for themselves, the others for characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 token and rank lines."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


@functools.cache
def byte_level_tokenizer(path: str) -> Tokenizer:
    """Byte-level BPE over a rank file.

    A pair may merge whenever its concatenation is a token, the lowest rank
    first, so every split of a token into two tokens is one merge rule.
    """
    letters = byte_letters()
    ranks = read_ranks(path)
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:cut]], spelled[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@functools.cache
def file_tokenizer(path: str) -> Tokenizer:
    """A tokenizer saved as JSON; special tokens in a text are plain text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    """Byte-level BPE over a rank file, without special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
    )


@functools.cache
def word_encoding(path: str) -> tiktoken.Encoding:
    """The merges of a saved word vocabulary, for text whose pieces each end in
    a space. The vocabulary marks the last token of a piece; as no piece holds a
    space, that byte takes the mark's place. Ids are in order of the merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark, letters = model["end_of_word_suffix"], {c: bytes([b]) for b, c in enumerate(byte_letters())}

    def spelled(token: str) -> bytes:
        return b"".join(map(letters.__getitem__, token))

    ranks = {
        spelled(token.removesuffix(mark)) + b" " * token.endswith(mark): number
        for token, number in model["vocab"].items()
        if all(c in letters for c in token.removesuffix(mark)) and not token.startswith("<|")
    }
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
