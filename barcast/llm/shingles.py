"""Hashed word shingles of texts, computed for many texts at once."""

import numpy as np

WORDS = 5

_random = np.random.default_rng(20240229)
_LETTER = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _random.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def in_order(hashes: np.ndarray, order: np.ndarray | None) -> np.ndarray:
    """Hashes renamed so that they sort by ``order``, which gives each value of
    their first bits its rank; its length is a power of two."""
    if order is None:
        return hashes
    rest = np.uint64(65 - len(order).bit_length())
    return order[hashes >> rest] << rest | hashes & ((np.uint64(1) << rest) - np.uint64(1))


def shingle_sets(texts: list[bytes], order: np.ndarray | None = None) -> list[np.ndarray]:
    """The sorted distinct hashes of each UTF-8 text's shingles of five words,
    renamed by :func:`in_order`.

    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer than five words has one shingle of all its words, one without words
    has none. A word's hash is a polynomial of its bytes, taken from one
    running sum over all texts.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends_of_texts = np.cumsum([len(text) + 1 for text in texts])
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * _powers(_BASE, len(data)))]
    )
    words = mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    bounds = np.searchsorted(starts, ends_of_texts)
    sums = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for place in range(WORDS):
        sums += words[place : place + len(sums)] * _PLACES[place]
    sums, found, begin = in_order(mix(sums), order), [], 0
    for end in bounds.tolist():
        if end - begin >= WORDS:
            found.append(np.unique(sums[begin : end - WORDS + 1]))
        elif end > begin:
            few = (words[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64)
            found.append(in_order(mix(np.array([few + np.uint64(end - begin)], np.uint64)), order))
        else:
            found.append(np.empty(0, np.uint64))
        begin = end
    return found
