"""Represent texts as weighted sets of word shingles."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.batches import counts_to_offsets, expand_run_lengths, to_list_array
from crewledger.llm.darts import dart_signatures
from crewledger.llm.words import Words, combine_hashes


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, as parallel arrays of text index, hash and count, in text order."""

    texts: int
    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingles of ``width`` lower-cased words. A shorter text with at least one word yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        n_words = np.diff(words.offsets)
        # Pad each text with zeros so that shingles do not cross text boundaries.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
        window_hashes = padded[: len(padded) - width + 1]
        for offset in range(1, width):
            window_hashes = combine_hashes(
                window_hashes, padded[offset : offset + len(window_hashes)]
            )
        text_idx, word_pos = expand_run_lengths(
            np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        )
        hashes = window_hashes[words.offsets[text_idx] + width * text_idx + word_pos]

        # Ids are assigned in order of appearance, so the running maximum increases at each first occurrence.
        shingle_ids, _ = pd.factorize(combine_hashes(hashes, text_idx))
        first_idx = np.flatnonzero(
            np.diff(np.maximum.accumulate(shingle_ids), prepend=-1)
        )
        return cls(
            len(texts), text_idx[first_idx], hashes[first_idx], np.bincount(shingle_ids)
        )

    def weights(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return np.bincount(self.owners, self.counts, minlength=self.texts).astype(
            np.int64
        )

    def fingerprints(self) -> np.ndarray:
        """Return one hash per text, equal for texts with the same shingles and counts."""
        sums = np.zeros(self.texts, np.uint64)
        np.add.at(sums, self.owners, combine_hashes(self.hashes, self.counts))
        return sums.view(np.int64)

    def buckets(self, n_bands: int, band_size: int) -> pa.ListArray:
        """Return each text's LSH bucket keys, one per band of its signature."""
        signature_size = n_bands * band_size
        signatures = dart_signatures(
            self.owners, self.hashes, self.counts, self.texts, signature_size
        )
        keys = (
            combine_hashes(signatures, np.arange(signature_size))
            .reshape(-1, band_size)
            .sum(axis=1)
        )
        return to_list_array(keys.view(np.int64), np.arange(self.texts + 1) * n_bands)

    def occurrences(self) -> pa.ListArray:
        """Return each text as an unweighted set with a distinct hash for every occurrence of a shingle.

        The Jaccard similarity of two such sets equals the weighted Jaccard similarity of their texts.
        """
        shingle_idx, occurrence = expand_run_lengths(self.counts)
        return to_list_array(
            combine_hashes(self.hashes[shingle_idx], occurrence).view(np.int64),
            counts_to_offsets(self.weights()),
        )
