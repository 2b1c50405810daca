"""Words, word shingles and fingerprints of single texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes, with A-Z lower-cased and ASCII white space between words; null gives none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingles(tokens: list[bytes], length: int) -> list[bytes]:
    """Runs of `length` words, repeats included; a shorter text is one shingle, an empty one none."""
    if len(tokens) <= length:
        return [b" ".join(tokens)] if tokens else []
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-length] + 1).tolist()]
    return [joined[s:e] for s, e in zip(starts, ends[length - 1:].tolist())]


def hashes(parts: list[bytes]) -> np.ndarray:
    """XXH64 of each part with seed 42, the hash that Spark's xxhash64 gives for the same string."""
    return np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), np.uint64, len(parts))


def bit_rows(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits, highest first, for each unsigned 64-bit value."""
    return np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, 64)


def from_bits(rows: np.ndarray) -> np.ndarray:
    """The reverse of `bit_rows`."""
    return np.packbits(rows, axis=-1).view(">u8")[..., 0].astype(np.uint64)


def simhash(values: np.ndarray) -> int:
    """A bit is 1 if it is set in more than half of the values; no values give zero."""
    if not len(values):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 16):
        ones += bit_rows(values[at:at + (1 << 16)]).sum(0, dtype=np.int64)
    return int(from_bits((2 * ones > len(values))[None])[0])
