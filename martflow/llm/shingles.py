"""Word shingles of texts as hashed sets, and HyperMinHash sketches of those sets."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

SHINGLE = 5
BUCKETS = 256
MANTISSA_BITS = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, both modulo 2 to the 64th."""
    odd = 0x9E3779B97F4A7C15
    out = []
    for base in (odd, pow(odd, -1, 1 << 64)):
        row = np.full(length, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row))
    return out[0], out[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(text: bytes) -> np.ndarray:
    """A hash per word, as the value of a polynomial with the word's bytes as coefficients."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.ones(len(codes) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(12, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        (codes.astype(np.uint64) + np.uint64(1)) * powers[:len(codes)], dtype=np.uint64)))
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all five-word shingles of a text.

    A-Z count as a-z, and words end at ASCII white space. A text of fewer words is one shingle;
    one without words has none.
    """
    hashes = _word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(hashes):
        return hashes
    length = min(SHINGLE, len(hashes))
    out = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i:len(hashes) - length + 1 + i]) * _STEP
        out ^= out >> np.uint64(29)
    return np.unique(_mixed(out))


def fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set with at least one shingle.

    The upper eight bits of a hash choose its bucket. A register describes the smallest rest in
    its bucket: the number of leading zeros, then the ten bits after the first one. An empty
    bucket takes over the next filled one's register, changed by the distance.
    """
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    filled, first = np.unique(bucket, return_index=True)  # sorted: the first is the smallest
    rest = (shingles[first] << np.uint64(8)) | np.uint64(128)
    bits = np.frexp(rest.astype(np.float64))[1]
    bits -= (rest < np.ldexp(1.0, bits - 1)).astype(bits.dtype)
    zeros = 64 - bits
    below = (rest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    registers = (zeros.astype(np.uint32) << MANTISSA_BITS) | below.astype(np.uint32)
    at = np.searchsorted(filled, np.arange(BUCKETS))
    distance = np.where(at == len(filled), filled[0] + BUCKETS, filled[at % len(filled)])
    distance = (distance - np.arange(BUCKETS)).astype(np.uint32)
    return (registers[at % len(filled)] + distance * np.uint32(40503)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets by their registers (last axis), less the share of registers that
    agree by chance: about 0.17 in 2 to the number of mantissa bits."""
    chance = 0.17 / (1 << MANTISSA_BITS)
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def filled_buckets(sizes: np.ndarray) -> np.ndarray:
    """How many buckets sets of these sizes fill on average: what an estimate rests on."""
    return BUCKETS * -np.expm1(-np.maximum(sizes, 1) / BUCKETS)


@lru_cache(maxsize=4)
def _picked(bands: int, rows: int) -> np.ndarray:
    return np.random.default_rng(rows).permuted(
        np.tile(np.arange(BUCKETS), (bands, 1)), axis=1)[:, :rows]


def _banding(percent: int, most: int) -> tuple[int, int]:
    """How many bands of how many registers, up to ``most``, find sets of a similarity of
    ``percent``."""
    if percent >= 85:
        return 32, most
    return 64, next((rows for rows in range(most, 1, -1)
                     if (1 - (percent / 100) ** rows) ** 64 < 1e-6), 1)


def band_keys(registers: np.ndarray, size: int, percent: int = 85) -> np.ndarray:
    """Hashes of groups of registers; sets of a similarity of ``percent`` or more have a key in
    common, but for about one pair in 3,000 at 85 and one in 50,000 at 80.

    Bands of up to eight registers keep less similar sets apart. Sets of under 100 shingles fill
    few buckets, so that bands depend on each other; they get bands of up to four registers more.
    """
    keys = []
    for most in (8, 4) if size < 100 else (8,):
        bands, rows = _banding(percent, most)
        picked = registers[_picked(bands, rows)].astype(np.uint64)
        out = np.arange(rows * 1000, rows * 1000 + bands, dtype=np.uint64)
        for i in range(rows):
            out = _mixed((out * _STEP) ^ picked[:, i])
        keys.append(out)
    return np.concatenate(keys).view(np.int64)
