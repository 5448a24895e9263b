"""Hashes of the words and characters of whole Arrow string columns.

Everything here works on the column's byte buffer at once, so there is no
Python loop over documents or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[*b" \t\r\n\v\f"]] = False

#: Beyond ASCII: what is no part of a word, and letters of scripts that put no spaces between words.
NO_LETTER = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
ALONE = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=U64)
    return _powers[base][:n]


def pieces(table: pa.RecordBatch | pa.Array, texts: pa.Array) -> Iterator[tuple]:
    """Slices of ``table`` and ``texts`` that hold about CHUNK_BYTES of text each.

    A single longer text is a slice of its own.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
        yield table.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the end)."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def folded(texts: pa.Array) -> pa.Array:
    """Lower-case texts whose words ``words`` can tell apart in any script.

    Punctuation and spaces beyond ASCII become spaces. In scripts without
    spaces between words, each character is a word.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), NO_LETTER, " ")
    return pc.replace_substring_regex(texts, ALONE, r" \1 ")


class Words(NamedTuple):
    """All words of some texts, in order."""

    hashes: np.ndarray
    #: Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    bounds: np.ndarray
    #: Where each word starts and ends in its own text, in bytes.
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: pa.Array, part_of_word: np.ndarray = LETTER_OR_DIGIT) -> Words:
    """The maximal runs of bytes that are ``part_of_word``, hashed to 64 bits."""
    data, bounds = content(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = part_of_word[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    touching = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next text
    touching = touching[inside[touching] & inside[touching + 1]]
    begins[touching] = stops[touching] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    each = np.searchsorted(starts, bounds)
    origin = np.repeat(bounds[:-1], np.diff(each))
    return Words(hashes, each, starts - origin, ends - origin)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each run is in.

    A text of fewer words has one run: all its words.
    """
    n, per_text = len(found.hashes), np.diff(found.bounds)
    padded = np.concatenate([found.hashes, np.zeros(size, U64)])
    left = np.repeat(found.bounds[1:], per_text) - np.arange(n)  # words from here to the text's end
    runs = np.zeros(n, U64)
    for i in range(size):
        runs = runs * U64(BASE) + np.where(left > i, padded[i : i + n], U64(0))
    full = (left >= size) | ((left == np.repeat(per_text, per_text)) & (left > 0))
    return mix(runs[full]), found.owners()[full]


class Grams(NamedTuple):
    """Bucket numbers of the features of some texts; text ``i`` has those from ``starts[i]`` to ``ends[i]``."""

    buckets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_grams(texts: pa.Array, size: int, bits: int) -> Grams:
    """Every run of ``size`` (at most 4) bytes, hashed into 2 ** bits buckets."""
    data, bounds = content(texts)
    padded = np.concatenate([data, np.zeros(size, np.uint8)]).astype(np.uint32)
    codes = padded[: len(data)] + np.uint32(size)
    for i in range(1, size):
        codes = codes * np.uint32(0x01000193) ^ padded[i : i + len(data)]
    codes *= np.uint32(0x9E3779B1)
    ends = np.maximum(bounds[:-1], bounds[1:] - size + 1)
    return Grams((codes >> np.uint32(32 - bits)).astype(np.int32), bounds[:-1], ends)


def mean_weights(found: list[Grams], weights: np.ndarray) -> np.ndarray:
    """For each text, the mean of its features' rows of ``weights``; 0 without features."""
    total, number = 0.0, 0
    for buckets, starts, ends in found:
        sums = np.zeros((len(buckets) + 1, weights.shape[1]))
        np.cumsum(weights[buckets], axis=0, out=sums[1:])
        total, number = total + sums[ends] - sums[starts], number + (ends - starts)
    return total / np.maximum(number, 1)[:, None]
