"""Vectorised words, hashes and n-gram counts over Arrow batches of texts.

Texts are handled as UTF-8 bytes in chunks of about 256 KB, so a task's memory
depends on the chunk and its longest text, never on the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 256
#: Words of more bytes than this are hashed one by one.
LONG_WORD = 64

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every byte that is neither a digit, an ASCII letter nor part of a non-ASCII character.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_SEED = 20240229
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(_SEED)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES, max_texts: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole texts: (rows, bytes of their ``text``, text offsets).

    A NULL text is an empty one. A text longer than ``max_bytes`` comes alone.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            last = min(last, len(texts), first + (max_texts or len(texts)))
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word range of each text: text t has
    words ``bounds[t]`` up to ``bounds[t + 1]``. Words never cross texts."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    starts[first], ends[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that their order is as good as random."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class Prefixes:
    """Polynomial hash of any span of a sequence, from running sums modulo 2**64."""

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        if len(_powers[0]) < size:
            for k, base in enumerate((_BASE, _INVERSE)):
                table = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
                table[0] = 1
                _powers[k] = np.multiply.accumulate(table)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(values * _powers[0][: size - 1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``starts`` up to ``ends``."""
        return mixed((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash of the gram of ``size`` items at every start, also across texts."""
        count = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:count]) * _powers[1][:count])


def byte_prefixes(data: np.ndarray) -> Prefixes:
    return Prefixes(_BYTE_VALUES[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word. Each eight bytes are scrambled with all before them, so words
    that differ in a regular pattern don't meet, as they would in a sum of powers."""
    padded, lengths = np.append(data, np.zeros(8, np.uint8)), ends - starts
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    found = mixed(lengths.astype(np.uint64) + np.uint64(_SEED))
    for done in range(0, min(LONG_WORD, lengths.max(initial=0)), 8):
        live = np.flatnonzero(lengths > done)
        spare = np.maximum(0, 8 - (lengths[live] - done)).astype(np.uint64) * np.uint64(8)
        found[live] = mixed(found[live] * _BASE + (blocks[starts[live] + done] << spare))
    for word in np.flatnonzero(lengths > LONG_WORD):
        digest = blake2b(data[starts[word] : ends[word]].tobytes(), digest_size=8).digest()
        found[word] = int.from_bytes(digest, "little")
    return found


def whole_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """The starts of ``size`` consecutive items that lie within one text."""
    counts = np.maximum(0, np.diff(bounds) - size + 1)
    skipped = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(counts.sum()) + skipped


def text_of(bounds: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The text that each item belongs to."""
    return np.searchsorted(bounds, items, "right") - 1


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its least one, the leftmost
    of equals. Order ignores the low bits, which hold the position."""
    bits = np.uint64(max(20, int(len(values)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least, span = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & low).astype(np.int64)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 texts, and the texts' offsets counted in them."""
    begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), begun[offsets]


def gram_counts(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], buckets: int) -> np.ndarray:
    """Counts of n-grams (of bytes, or of ``characters``) of the given sizes, hashed to
    ``buckets``: a row per text."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts, dtype=np.int64) * buckets, np.diff(offsets))
    total = np.zeros(texts * buckets, np.int64)
    shift = np.uint32(32 - (buckets - 1).bit_length())
    code = np.zeros(len(data), np.uint32)
    for size in range(1, max(sizes) + 1):
        count = len(data) - size + 1
        if count <= 0:
            break
        code = code[:count] * np.uint32(0x01000193) + data[size - 1 :] + np.uint32(1)
        if size in sizes:
            cell = ((code * np.uint32(0x9E3779B1)) >> shift).astype(np.int64) + owner[:count]
            total += np.bincount(cell[owner[:count] == owner[size - 1 :]], minlength=len(total))
    return total.reshape(texts, buckets)
