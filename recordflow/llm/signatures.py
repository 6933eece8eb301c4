"""Signatures of sets: MinHash bands to find candidates, odd sketches to weigh them.

A set is an array of distinct 64-bit hashes. Its MinHash samples are cut into bands, whose
hashes name the buckets in which similar sets meet. The same samples are folded into an odd
sketch, a bitmap that keeps only the parity of how many samples fall on each bit. The
number of bits in which two sketches differ gives the similarity of the sets, most
precisely where it is high, for the price of four machine words.
"""

from __future__ import annotations

import math

import numpy as np

BITS = 256
_RNG = np.random.default_rng(7)
_TABLE = _RNG.integers(0, 1 << 63, (64, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    mixed = x >> np.uint64(30)  # new arrays cost more than the arithmetic
    mixed ^= x
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    shifted = mixed >> np.uint64(27)
    mixed ^= shifted
    mixed *= np.uint64(0x94D049BB133111EB)
    np.right_shift(mixed, np.uint64(31), out=shifted)
    mixed ^= shifted
    return mixed


def word_hashes(text: str, piece: int = 4 << 20) -> np.ndarray:
    """A 64-bit hash of each word of a text with A-Z lower-cased, long texts a piece at a time."""
    data = text.encode().translate(LOWER)
    parts, begin = [], 0
    while begin < len(data):
        end = begin + piece
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        parts.append(_word_hashes(np.frombuffer(data[begin:end], np.uint8)))
        begin = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts = np.flatnonzero(edge == 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    sizes = np.diff(np.append(np.flatnonzero(np.diff(at, prepend=-2) != 1), len(at)))
    place = at - np.repeat(starts, sizes)
    letters = _TABLE[place & 63, raw[at]] * (2 * (place >> 6) + 1).astype(np.uint64)
    return mix(np.add.reduceat(letters, np.cumsum(sizes) - sizes))


def word_shingles(text: str | None, length: int) -> np.ndarray:
    """Distinct hashes of a text's shingles of ``length`` words, sorted; a shorter text is one shingle."""
    h = word_hashes(text or "")
    length = min(length, len(h))
    joined = h[: len(h) - length + 1]
    for i in range(1, length):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + (h[i : len(h) - length + 1 + i] ^ np.uint64(0xD6E8FEB86659FD93)))
    return np.unique(joined)


def content_key(items: np.ndarray) -> bytes:
    """Sixteen bytes that stand for the whole set."""
    a, b = mix(items), mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return np.array([a.sum(dtype=np.uint64), b.sum(dtype=np.uint64)], ">u8").tobytes()


class Signer:
    """MinHash bands and odd sketch of sets, with ``bands * rows`` samples each."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.place = np.arange(bands * rows, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def samples(self, items: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """A row of samples for each set; sets follow each other in ``items`` and start at ``begins``.

        32 bits of a hash are enough to order a set, and are multiplied several times as fast.
        """
        short = (items >> np.uint64(32)).astype(np.uint32)
        product, least = np.empty_like(short), np.empty((len(self.factors), len(begins)), np.uint32)
        for factor, own in zip(self.factors, least):
            np.multiply(short, factor, out=product)
            np.minimum.reduceat(product, begins, out=own)
        return least.T.astype(np.uint64)

    def fold(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of each band, and the sketch as four 64-bit words, from one row of samples per set."""
        tagged = mix(least + self.place)
        shape = (len(least), self.bands, self.rows)
        buckets = mix(np.bitwise_xor.reduce(tagged.reshape(shape) * np.uint64(0x9FB21C651E98DF25), axis=2))
        bit = (tagged % np.uint64(BITS)).astype(np.int64) + np.arange(len(least))[:, None] * BITS
        parity = np.bincount(bit.ravel(), minlength=BITS * len(least)) & 1
        return buckets.view(np.int64), np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(-1, BITS // 64)

    def sign(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and sketch of one set."""
        buckets, sketch = self.fold(self.samples(items, np.zeros(1, np.int64)))
        return buckets[0], sketch[0]


def most_differing_bits(samples: int, similarity: float, deviations: float = 4.5) -> int:
    """Bits in which the sketches of two sets this similar differ at most, but for rare bad luck."""
    differ = 2 * samples * (1 - similarity) + 2 * deviations * math.sqrt(samples * similarity * (1 - similarity))
    return round(BITS / 2 * (1 - math.exp(-2 * differ / BITS)) + deviations * math.sqrt(BITS) / 4)
