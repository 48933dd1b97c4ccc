"""Byte-level BPE tokenization of Arrow string arrays inside Spark tasks."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import SparkSession

from crewledger.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    to_bytes,
    to_list_array,
)
from crewledger.llm.prefix_bpe import PrefixEncoder

# Amount of text to encode per batch. Larger batches have a lower proportion of distinct chunks.
BATCH_SIZE_MB = 4

# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Byte-level pre-tokenization pattern, used when the tokenizer file does not define one.
_DEFAULT_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Below the combining marks (U+0300), text is already normalised and all Unicode versions agree on case and classes.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{2FF}]"
_PROBE_TEXT = " ".join(
    f"It's{char} {char * 2}x,\n\n  12345{char}.\n" for char in map(chr, range(0x300))
)
_MAX_CACHED_CHUNKS = 400_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], "Tokenizer"]:
    """Broadcast a tokenizer file and return a getter for use in tasks. Each worker builds the tokenizer once."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _build_tokenizer(definition.value)


@lru_cache(maxsize=1)
def _build_tokenizer(definition: str) -> "Tokenizer":
    return Tokenizer(definition)


class Tokenizer:
    """Byte-level BPE tokenizer that matches the ``tokenizers`` library with ``add_special_tokens=False``.

    Texts are split into chunks before whitespace, so no word spans two chunks. Each distinct chunk is encoded once
    and cached. Raises ``ValueError`` if the definition encodes a probe text differently here than in the library.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        pre_tokenizers = _get_steps_by_type(spec["pre_tokenizer"], "pretokenizers")
        decoders = _get_steps_by_type(spec["decoder"], "decoders")
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in pre_tokenizers
            or decoders.keys() - {"ByteLevel"}
        ):
            raise ValueError("Only byte-level BPE tokenizers are supported.")

        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._words = regex.compile(
            pre_tokenizers["Split"]["pattern"]["Regex"]
            if "Split" in pre_tokenizers
            else _DEFAULT_PRETOKENIZE_PATTERN
        )
        self._fold = (
            str.lower
            if "Lowercase" in _get_steps_by_type(spec["normalizer"], "normalizers")
            else str
        )
        self._word_end = model["end_of_word_suffix"]
        self._keeps_every_byte = not (
            spec["normalizer"] or self._word_end or "Split" in pre_tokenizers
        )
        self._decodes_bytes = bool(decoders)

        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        self._byte_of = {
            256 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = PrefixEncoder(
            (self._symbols(left), self._symbols(right)) for left, right in merges
        )
        ids = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        self._ids = np.array(
            [ids.get(token, -1) for token in self._encoder.tokens], "<i4"
        )

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = {
            token: token_id.to_bytes(4, "little")
            for token, token_id in added_tokens.items()
        }
        self._added_pattern = re.compile(
            "|".join(
                map(re.escape, sorted(added_tokens, key=len, reverse=True))
            ).encode()
        )
        self._chunks = dict(self._added)

        bytes_by_id = {
            token_id: self._written(token) for token, token_id in model["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._texts = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )

        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer normalises, splits or merges text in a way that is not supported."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat little-endian int32 array, and each text's offset into it."""
        data, text_offsets = to_bytes(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets, pa.string()).dictionary_encode()
        ids, offsets = to_bytes(
            self._remembered(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view("<i4"),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._texts.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._texts)))
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._decodes_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end position, and each text's offset into those arrays.

        Positions are character indices into the concatenated texts.
        """
        if self._keeps_every_byte:
            ids, offsets = self.encode(texts)
            byte_offsets = counts_to_offsets(
                pc.binary_length(self._texts).fill_null(0).to_numpy()[ids]
            )
            char_counts = np.cumsum(to_bytes(texts)[0] & 0xC0 != 0x80)
            return (
                char_counts[byte_offsets[:-1]] - 1,
                char_counts[byte_offsets[1:] - 1],
                offsets,
            )
        # Only the library tracks the alignment between normalised and original text.
        text_spans = [
            self._library.encode(text, add_special_tokens=False).offsets
            for text in texts.to_pylist()
        ]
        char_offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        spans = np.concatenate(
            [
                np.array(pairs, np.int64).reshape(-1, 2) + shift
                for pairs, shift in zip(text_spans, char_offsets)
            ]
        )
        return (
            spans[:, 0],
            spans[:, 1],
            counts_to_offsets(np.array([len(pairs) for pairs in text_spans])),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries: between texts, around added tokens, and where whitespace follows non-whitespace."""
        is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
        # Non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three); skipping a boundary is always safe.
        may_end_space = is_space.copy()
        may_end_space[1:] |= data[:-1] == 0xC2
        may_end_space[2:] |= data[:-2] - np.uint8(0xE1) <= 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~may_end_space[:-1]
        for start, end in (
            zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
            if self._added
            else ()
        ):
            for match in self._added_pattern.finditer(data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _remembered(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, encoding and caching any cache misses."""
        if len(self._chunks) > _MAX_CACHED_CHUNKS:
            # Keep the oldest entries, since added tokens and frequent chunks were inserted first.
            self._chunks = dict(
                islice(self._chunks.items(), _MAX_CACHED_CHUNKS * 3 // 4)
            )
        texts = chunks.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._chunks.get, texts)), pa.binary())
        if not cached.null_count:
            return cached
        is_miss = cached.is_null()
        encoded = self._encode_chunks(chunks.filter(is_miss))
        self._chunks.update(
            zip(
                texts[is_miss.to_numpy(zero_copy_only=False)],
                encoded.to_numpy(zero_copy_only=False),
            )
        )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        non_latin_mask = (
            pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        words, word_offsets = [], [0]
        for chunk, has_non_latin in zip(
            chunks.to_numpy(zero_copy_only=False), non_latin_mask
        ):
            words += (
                self._words_by_library(chunk)
                if has_non_latin
                else self._words.findall(self._fold(chunk))
            )
            word_offsets.append(len(words))
        data, byte_offsets = to_bytes(pa.array(words, pa.string()))
        symbols = data.astype(np.int64)
        if self._word_end:
            symbols[byte_offsets[1:] - 1] += 256
        tokens, offsets = self._encoder.encode(symbols, byte_offsets)
        return to_binary_array(self._ids[tokens], offsets[word_offsets])

    def _words_by_library(self, chunk: str) -> list[str]:
        """Normalise and pre-tokenize with the library's own Unicode tables, which differ from Python's."""
        normalised = (
            self._library.normalizer.normalize_str(chunk)
            if self._library.normalizer
            else chunk
        )
        return [
            normalised[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]

    def _symbols(self, token: str) -> str:
        symbols = token.translate(self._byte_of)
        if (
            self._word_end
            and symbols.endswith(self._word_end)
            and symbols != self._word_end
        ):
            symbols = symbols.removesuffix(self._word_end)
            return symbols[:-1] + chr(ord(symbols[-1]) + 256)
        return symbols

    def _written(self, token: str) -> bytes:
        return (
            token.translate(self._byte_of).encode("latin-1")
            if self._decodes_bytes
            else token.encode()
        )


def _get_steps_by_type(stage: dict | None, steps_key: str) -> dict[str, dict]:
    """Return the steps of one tokenizer pipeline stage, keyed by type."""
    return (
        {step["type"]: step for step in stage.get(steps_key, [stage])} if stage else {}
    )
