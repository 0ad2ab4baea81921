"""Words of many whole texts at once, as numpy arrays of positions and 64-bit hashes.

Texts are handled as UTF-8 bytes. Every byte of a non-ASCII character counts as a word
character, so a table of 256 entries finds the words, and a few array operations hash all
words of a block of texts. A block holds about ``BLOCK`` bytes, or one longer text, so
memory follows the longest text and not the batch.

Hashes select and group; whatever must be exact is compared on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


# White space parts words; everything else belongs to one.
SPACED = byte_table(b"\t\n\v\f\r ")
# Letters, digits and all non-ASCII characters, for texts whose A-Z are lower-cased.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)))


class Words(NamedTuple):
    """Words of a block of texts. Word ``i`` is ``data[start[i]:end[i]]``; the words of
    text ``t`` are those from ``first[t]`` up to ``first[t + 1]``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: list[str | None], table: np.ndarray) -> Words:
    """All words of ``texts``, with A-Z lower-cased. A missing text has none."""
    raw = [b"" if t is None else t.encode().lower() for t in texts]
    data = b"\n".join(raw) + b"\n"
    codes = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate(([False], table[codes])).astype(np.int8), append=np.int8(0))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = np.zeros(len(start), np.uint64)
    length = end - start
    # A word's eight-byte pieces are folded one after the other: the words that have a
    # piece left get fewer with every step.
    padded = np.concatenate((codes, np.zeros(8, np.uint8)))
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left = np.arange(len(start))
    at = 0
    while len(left):
        piece = np.ascontiguousarray(eights[start[left] + at]).view(np.uint64)[:, 0]
        short = np.minimum(length[left] - at, 8).astype(np.uint64)
        piece &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - short) * np.uint64(8))
        hashes[left] = mix((hashes[left] + short) * _ODD ^ piece)
        at += 8
        left = left[length[left] > at]
    ends = np.cumsum([len(x) + 1 for x in raw])
    first = np.concatenate(([0], np.searchsorted(start, ends)))
    return Words(data, start, end, hashes, first)


def _equal_words(words: Words, a: np.ndarray, b: np.ndarray) -> bool:
    """Whether word ``a[i]`` equals word ``b[i]`` for all ``i``, eight bytes at a time."""
    length = (words.end - words.start)[a]
    if (length != (words.end - words.start)[b]).any():
        return False
    codes = np.concatenate((np.frombuffer(words.data, np.uint8), np.zeros(8, np.uint8)))
    eights = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
    a, b, at = words.start[a], words.start[b], 0
    while len(a):
        unused = (64 - 8 * np.minimum(length - at, 8)).astype(np.uint64)
        if ((eights[a + at] ^ eights[b + at]) << unused).any():
            return False
        at += 8
        left = length > at
        a, b, length = a[left], b[left], length[left]
    return True


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The different words of a block: the number of each word's like, and one word of each.

    Words with equal hashes are compared. Should any two differ, the words themselves decide.
    """
    order = np.argsort(words.hashes)
    new = np.diff(words.hashes[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    like = np.flatnonzero(~new)
    if _equal_words(words, order[like], order[like - 1]):
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        return number, order[new]
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(words.data[a:b], len(numbers)) for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)])
    return number, np.unique(number, return_index=True)[1]


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words; empty when there are fewer."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * _ODD + words[i : i + n]
    return mix(total)


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in pieces of about ``BLOCK`` bytes of ``column``."""
    sizes = np.asarray(batch.column(column).cast(pa.large_binary()).to_pandas().map(lambda t: len(t) if t else 0), dtype=np.int64)
    group = np.cumsum(sizes) // BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
