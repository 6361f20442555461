"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Text is split into pre-tokens, which are looked up in two tiers. A minimal perfect hash resolves
exact vocabulary matches. The rest are merged from their bytes, lowest rank first, using a heap over
a linked list, which takes O(n log n) steps for a pre-token of any length.

Letter and number classes follow the Unicode version of the ``regex`` package.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from playstar.llm.arrays import to_list_array, sizes_to_offsets
from playstar.llm.corpus import with_arrow_columns
from playstar.llm.perfect_hash import PerfectHash
from playstar.llm.text import to_byte_buffer, hash_spans

# Pre-tokenizer for 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_BYTES = 32
_TOMBSTONE = -1


class Tokenizer:
    """Byte-level BPE tokenizer. A token's rank is its id, and there are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()
        )

        ids = np.array(list(token_by_id), np.int32)
        keys = _hash_values(self._tokens.take(ids))
        self._perfect_hash = PerfectHash.build(keys)
        self._id_in_slot = ids[np.argsort(self._perfect_hash.slots(keys))]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        matches, offsets = [], [0]
        for text in texts.to_pylist():
            matches += self._pattern.findall(text or "")
            offsets.append(len(matches))
        pre_tokens = (
            pa.array(matches, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        encoded = self._encode_distinct(pre_tokens.dictionary).take(pre_tokens.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = to_list_array(
            self._tokens.take(pc.if_else(is_known, flat_ids, None)),
            sizes_to_offsets(sizes),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        candidate_ids = self._id_in_slot[
            self._perfect_hash.slots(_hash_values(pre_tokens))
        ]
        in_vocab = pc.equal(self._tokens.take(candidate_ids), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        get_cached = self._remembered.get
        merged = [
            get_cached(p) or self._remember(p)
            for p in pre_tokens.filter(~in_vocab).to_pylist()
        ]

        sizes = np.ones(len(pre_tokens), np.int64)
        sizes[~in_vocab] = (
            np.fromiter(map(len, merged), np.int64) // candidate_ids.itemsize
        )
        ids = np.repeat(candidate_ids, sizes)
        ids[np.repeat(~in_vocab, sizes)] = np.frombuffer(b"".join(merged), np.int32)
        return to_list_array(ids, sizes_to_offsets(sizes))

    def _remember(self, pre_token: bytes) -> bytes:
        """Apply BPE merges to a pre-token and store its packed ids in a bounded cache."""
        packed = array("i", byte_pair_merge(pre_token, self._ranks)).tobytes()
        if len(self._remembered) >= _MAX_CACHE_ENTRIES:
            self._remembered.clear()
        if len(pre_token) <= _MAX_CACHE_KEY_BYTES:
            self._remembered[pre_token] = packed
        return packed


def load_tokenizer(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> Tokenizer:
    """Load a tokenizer from a file with one base64-encoded token and its rank per line.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable. The file is only needed
    on the driver.
    """
    fields = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes().split()
    )
    return Tokenizer(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )


def byte_pair_merge(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all possible BPE merges, lowest rank and leftmost first, and return the token ids.

    Tokens form a doubly linked list indexed by start position. Heap entries made stale by an
    earlier merge are skipped when popped.
    """
    size, get_rank = len(data), ranks.get
    next_pos = [*range(1, size + 1), _TOMBSTONE]
    prev_pos = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(data[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, _TOMBSTONE, start
        if start and (rank := get_rank(data[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(data[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    return [
        ranks[data[start:end]]
        for start, end in enumerate(next_pos)
        if end != _TOMBSTONE
    ]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column encoding each row's full text. Null or empty text has no tokens."""
    return with_arrow_columns(
        docs,
        "text",
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a binary ``decoded`` column, which is null if ``token_ids`` is null or has an unknown id.

    Cast it to a string to get text. A truncated id list may end partway through a character.
    """
    return with_arrow_columns(
        df,
        "token_ids",
        lambda ids: {"decoded": tokenizer.decode(ids)},
        "decoded binary",
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    return with_arrow_columns(
        docs, "text", encode_and_decode, "token_ids array<int>, decoded binary"
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(values)
    return hash_spans(data, offsets[:-1], np.diff(offsets))
