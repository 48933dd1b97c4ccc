"""Byte-pair encoding by dynamic programming over prefixes, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that BPE
leaves the pair unchanged. So among the tokens that end a prefix, exactly one is compatible with the last token of the
preceding prefix. An automaton lists the candidates for each prefix, and the compatible one is stored for backtracking.
"""

from collections.abc import Callable, Iterable

import numpy as np

from crewledger.llm.batches import counts_to_offsets

# A symbol is a byte value, plus 256 if it ends a word. Symbols take the first token ids; merges follow in rank order.
NUM_SYMBOLS = 512

_LONG_WORD_THRESHOLD = 48
_CACHE_BITS = 20


class PrefixEncoder:
    """BPE word encoder built from merge pairs, given as strings with one character per symbol."""

    def __init__(self, merges: Iterable[tuple[str, str]]):
        self.tokens = [chr(symbol) for symbol in range(NUM_SYMBOLS)]
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        token_ids = {token: token_id for token_id, token in enumerate(self.tokens)}
        for left, right in merges:
            pair = token_ids.get(left), token_ids.get(right)
            # Skip unreachable merges, whose parts are never adjacent after the earlier merges.
            if None not in pair and self._compatible(*pair):
                token_ids[left + right] = self._merged[pair] = token_id = len(
                    self.tokens
                )
                self._parts[token_id] = pair
                self.tokens.append(left + right)

        # An automaton state is the longest suffix of the input so far that is a prefix of some token.
        self._states = list(
            dict.fromkeys(
                token[:end] for token in self.tokens for end in range(len(token) + 1)
            )
        )
        self._state_numbers = {
            state: state_id for state_id, state in enumerate(self._states)
        }
        self._no_token = token_ids[""] = len(self.tokens)
        self._longest = np.array(
            [_longest_suffix(state, token_ids) for state in self._states]
        )
        self._shorter = np.array(
            [_longest_suffix(token[1:], token_ids) for token in self.tokens]
        )
        self._length = np.array([len(token) for token in self.tokens])
        self._step_all, self._follow_all = _PairCache(self._step), _PairCache(
            self._may_follow
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words, returning a flat array of indices into ``tokens`` and each word's offset in that array."""
        lengths = np.diff(offsets)
        # Allocate one position per prefix of each word, including the empty prefix.
        starts = offsets[:-1] + np.arange(len(lengths))
        symbols = np.insert(symbols, offsets[:-1], 0)
        last_tokens = np.full(len(symbols), self._no_token)
        emitted = np.zeros(len(symbols), bool)

        is_long = lengths > _LONG_WORD_THRESHOLD
        self._solve_together(
            symbols, starts[~is_long], lengths[~is_long], last_tokens, emitted
        )
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            self._solve_alone(symbols, start, length, last_tokens, emitted)
        return (
            last_tokens[emitted],
            counts_to_offsets(emitted)[np.append(starts, len(symbols))],
        )

    def _solve_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_tokens: np.ndarray,
        emitted: np.ndarray,
    ) -> None:
        """Encode words as a vectorised batch, one symbol per step, sorted so that unfinished words come first."""
        sorted_starts = starts[np.argsort(-lengths)]
        state = np.zeros(len(starts), np.int64)
        for prefix_length in range(1, lengths.max(initial=0) + 1):
            pos = (
                sorted_starts[: np.count_nonzero(lengths >= prefix_length)]
                + prefix_length
            )
            state = self._step_all(state[: len(pos)], symbols[pos])
            token = self._longest[state]
            while len(pos):
                last_tokens[pos] = token
                incompatible = np.flatnonzero(
                    self._follow_all(last_tokens[pos - self._length[token]], token) == 0
                )
                pos = pos[incompatible]
                token = self._shorter[token[incompatible]]

        pos = starts + lengths
        while len(pos := pos[last_tokens[pos] != self._no_token]):
            emitted[pos] = True
            pos = pos - self._length[last_tokens[pos]]

    def _solve_alone(
        self,
        symbols: np.ndarray,
        start: int,
        length: int,
        last_tokens: np.ndarray,
        emitted: np.ndarray,
    ) -> None:
        """Encode one long word with a scalar loop, since the vectorised path would run on nearly empty arrays."""
        state = 0
        for pos in range(start + 1, start + length + 1):
            state = self._step(state, symbols.item(pos))
            token = self._longest.item(state)
            while not self._may_follow(
                last_tokens.item(pos - len(self.tokens[token])), token
            ):
                token = self._shorter.item(token)
            last_tokens[pos] = token

        pos = start + length
        while pos > start:
            emitted[pos] = True
            pos -= len(self.tokens[last_tokens[pos]])

    def _step(self, state: int, symbol: int) -> int:
        return _longest_suffix(self._states[state] + chr(symbol), self._state_numbers)

    def _may_follow(self, left: int, right: int) -> bool:
        return left == self._no_token or self._compatible(left, right)

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, and check that no merge across it takes priority."""
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < NUM_SYMBOLS and right < NUM_SYMBOLS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank are applied from left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _longest_suffix(text: str, ids: dict[str, int]) -> int:
    while text not in ids:
        text = text[1:]
    return ids[text]


class _PairCache:
    """Applies a function of two integers element-wise, caching recent results in a fixed-size hash table."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._entries = np.full((1 << _CACHE_BITS, 2), -1)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        cached_keys, values = self._entries.take(self._slots(keys), axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )
            values[misses] = results[inverse]
            self._entries[self._slots(new_keys)] = np.column_stack([new_keys, results])
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys * 0x61C8864680B583EB >> 64 - _CACHE_BITS) & (1 << _CACHE_BITS) - 1
