"""DartMinHash (Christiani, 2020): weighted MinHash whose collision probability equals the weighted Jaccard similarity.

Each element has a weight-by-rank plane divided into unit squares. Hashing determines, identically for all sets, the
number of darts in each square (Poisson with mean 1), their positions and their signature coordinates. A dart hits a
set if it falls below the set's weight for that element, and the signature keeps the minimum rank per coordinate. Ranks
are searched only until every coordinate is hit, so a set costs its total weight plus k log k darts, rather than
k hashes per element.
"""

import math

import numpy as np

from crewledger.llm.batches import expand_run_lengths
from crewledger.llm.words import combine_hashes

NO_DART = np.iinfo(np.uint64).max

# Inverse Poisson CDF: maps 16 bits of a square's hash to its dart count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_SQUARES_PER_BATCH = 1 << 15


def dart_signatures(
    set_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return a ``(num_sets, num_hashes)`` signature matrix holding each set's minimum dart rank per coordinate.

    Set ``set_ids[i]`` contains ``element_hashes[i]`` with positive weight ``weights[i]``. Weights may be fractional,
    and performance is best when they are close to 1. An empty set's signature is filled with ``NO_DART``.
    """
    signatures = np.full((num_sets, num_hashes), NO_DART, np.uint64)
    element_idx, weight_levels = expand_run_lengths(np.ceil(weights).astype(np.int64))
    # A strip is the row of squares for one element at one weight level. The top strip may be only partly covered.
    strip_hashes = combine_hashes(element_hashes[element_idx], weight_levels)
    strip_set_ids = set_ids[element_idx]
    coverage = (np.minimum(weights[element_idx] - weight_levels, 1) * (1 << 16)).astype(
        np.uint64
    )

    total_weights = np.bincount(set_ids, weights, minlength=num_sets)
    rank_start = np.zeros(num_sets, np.int64)
    rank_end = np.ceil(
        num_hashes
        * (math.log(num_hashes) + 2)
        / np.where(total_weights > 0, total_weights, np.inf)
    ).astype(np.int64)
    while len(strip_hashes):
        strip_idx, rank_offsets = expand_run_lengths(
            (rank_end - rank_start)[strip_set_ids]
        )
        for start in range(0, len(strip_idx), _SQUARES_PER_BATCH):
            batch = strip_idx[start : start + _SQUARES_PER_BATCH]
            ranks = (
                rank_start[strip_set_ids[batch]]
                + rank_offsets[start : start + _SQUARES_PER_BATCH]
            )
            _update_signatures(
                signatures,
                strip_set_ids[batch],
                combine_hashes(strip_hashes[batch], ranks),
                ranks,
                coverage[batch],
            )
        is_incomplete = (signatures == NO_DART).any(axis=1)[strip_set_ids]
        strip_hashes = strip_hashes[is_incomplete]
        strip_set_ids = strip_set_ids[is_incomplete]
        coverage = coverage[is_incomplete]
        rank_start, rank_end = rank_end, 2 * rank_end
    return signatures


def _update_signatures(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    square_hashes: np.ndarray,
    ranks: np.ndarray,
    coverage: np.ndarray,
) -> None:
    """Generate the darts for the given squares and update ``signatures`` in place with the minimum ranks.

    A dart's hash encodes its rank (32 bits) and weight (16 bits) within the square, and its coordinate (16 bits).
    """
    num_hashes = signatures.shape[1]
    square_idx, dart_idx = expand_run_lengths(_POISSON_LOOKUP[square_hashes >> 48])
    dart_hashes = combine_hashes(square_hashes[square_idx], dart_idx)
    is_hit = (dart_hashes >> 16 & 0xFFFF) <= coverage[square_idx]
    dart_ranks = np.where(
        is_hit, ranks[square_idx].view(np.uint64) << 32 | dart_hashes >> 32, NO_DART
    )
    coordinates = ((dart_hashes & 0xFFFF) * num_hashes >> 16).view(np.int64)
    np.minimum.at(
        signatures.reshape(-1),
        set_ids[square_idx] * num_hashes + coordinates,
        dart_ranks,
    )
