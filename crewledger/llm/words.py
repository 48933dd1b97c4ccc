"""Vectorised word splitting and 64-bit word hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from crewledger.llm.batches import to_bytes

_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into a new hash."""
    return mix64(hashes + (values.astype(np.uint64) + 1) * _BASE)


@dataclass(frozen=True)
class Words:
    """The bytes of a batch of texts, split into words on ASCII whitespace; ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_offsets = to_bytes(texts)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        may_start = np.append(True, ~in_word)
        may_start[text_offsets] = True
        starts = np.flatnonzero(in_word & may_start[:-1])
        return cls(data * in_word, starts, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a polynomial hash of each word's bytes.

        Powers run across the whole buffer, so each word's sum is multiplied by the modular inverse of its first power.
        """
        powers = np.cumprod(np.full(len(self.data), _BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.data), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        return mix64(
            np.add.reduceat(powers * self.data, self.starts)
            * inverse_powers[self.starts]
        )

    def classes(self, byte_flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of the class flags of each word's bytes. Whitespace is treated as byte 0."""
        return np.bitwise_or.reduceat(byte_flags[self.data], self.starts)
