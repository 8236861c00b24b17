"""Byte-level byte-pair encoding (BPE) and decoding, with token ids that match tiktoken.

Text is split into pre-tokens, which are encoded in two stages. A minimal perfect hash resolves those
that match a single token. The rest are merged pair by pair, lowest rank first, using a heap over a
linked list of their bytes, so even a very long pre-token takes O(n log n) time. No shuffle is needed.
"""

from __future__ import annotations

import base64
import sys
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import (
    build_binary_array,
    get_byte_buffers,
    hash_strings,
    build_list_array,
    sizes_to_offsets,
    record,
    sum_segments,
    build_string_array,
)
from fundlake.llm.tasks import apply_text_kernel

# Pre-tokenization regex used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Packed ids are little-endian unsigned 32-bit integers, the format that training code memory-maps.
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Duplicates within a chunk are encoded once, so a larger chunk size than usual is faster.
_CHUNK_BYTES = 2 * 2**20

# Per-task merge cache limits: maximum number of entries and maximum pre-token length in bytes.
_REMEMBERED = 2**18
_MAX_CACHED_LENGTH = 64

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class PerfectHash:
    """Minimal perfect hash from n distinct keys to unique slots in [0, n). Unknown keys get an arbitrary slot.

    Uses hash and displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009). Buckets are placed largest
    first, each with a seed that maps its keys to free slots. Single-key buckets store their slot directly.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must all differ.")
        buckets = defaultdict(list)
        for key in keys.tolist():
            buckets[key % len(keys)].append(key)
        self._seeds = np.zeros(len(keys), np.int32)
        free_slots = set(range(len(keys)))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            self._seeds[bucket] = (
                self._place(bucket_keys, free_slots)
                if len(bucket_keys) > 1
                else ~free_slots.pop()
            )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        seeds = self._seeds[keys % len(self._seeds)]
        return np.where(
            seeds < 0,
            ~seeds,
            self._displaced(keys, seeds.astype(np.uint64)).astype(np.int32),
        )

    def _place(self, keys: list[int], free_slots: set[int]) -> int:
        trials = (
            (seed, {self._displaced(key, seed) for key in keys}) for seed in count()
        )
        seed, slots = next(
            (seed, slots)
            for seed, slots in trials
            if len(slots) == len(keys) and slots <= free_slots
        )
        free_slots -= slots
        return seed

    def _displaced(
        self, key: int | np.ndarray, seed: int | np.ndarray
    ) -> int | np.ndarray:
        return (key * (2 * seed + 1) >> 32 & 0xFFFFFFFF) % len(self._seeds)


def merge_bytes(get_rank: Callable[[bytes], int | None], piece: bytes) -> bytes:
    """Apply BPE merges to a pre-token and return its packed ids. On equal rank, the leftmost pair merges first."""
    size = len(piece)
    # List nodes are indexed by start offset. Removed nodes point to the sentinel `size`, which has no successor.
    next_pos = [*range(1, size + 1), -1]
    prev_pos = [*range(-1, size)]
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(get_rank(piece[start : next_pos[start]]).to_bytes(4, "little"))
        start = next_pos[start]
    return b"".join(ids)


class _MergeCache(dict):
    """Cache of packed ids for short pre-tokens. Evicts the newer half when full, since common words appear early."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        super().__init__()
        self._rank_of = ranks.get

    def __missing__(self, piece: bytes) -> bytes:
        ids = merge_bytes(self._rank_of, piece)
        if len(self) == _REMEMBERED:
            for _ in range(_REMEMBERED // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_LENGTH:
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes text arrays to packed token ids and decodes them back. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        keys = hash_strings(pa.array(list(ranks), pa.binary()))
        self._pattern = _build_compatible_split_pattern()
        self._index = PerfectHash(keys)
        self._id_in_slot = np.zeros(len(ranks), _TOKEN_ID_DTYPE)
        self._id_in_slot[self._index.slots(keys)] = list(ranks.values())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode texts to packed ids, deduplicating segments before splitting and pre-tokens before lookup."""
        segments, segment_offsets = _split_at_whitespace(texts)
        split = regex.compile(self._pattern, regex.VERSION1).findall
        pre_tokens = pa.array(
            map(split, segments.dictionary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        distinct = pre_tokens.values.cast(pa.binary()).dictionary_encode()
        encoded_segments = _concat_segments(
            self._look_up(distinct.dictionary), distinct.indices, pre_tokens.offsets
        )
        return _concat_segments(encoded_segments, segments.indices, segment_offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each id sequence to bytes, or to null if it contains an out-of-vocabulary id."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, byte_offsets = get_byte_buffers(tokens.fill_null(b""))
        unknown_counts = sum_segments(
            tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        return _mask_as_null(
            unknown_counts > 0, build_binary_array(byte_offsets[offsets], data)
        )

    def _look_up(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        ids = self._id_in_slot[self._index.slots(hash_strings(pre_tokens))]
        needs_merge = pc.not_equal(self._tokens.take(ids), pre_tokens)
        merged_ids = map(
            self._merges.__getitem__,
            pre_tokens.filter(needs_merge).to_numpy(zero_copy_only=False),
        )
        single_token_ids = build_binary_array(
            np.arange(len(ids) + 1) * _TOKEN_ID_DTYPE.itemsize, ids
        )
        return pc.replace_with_mask(
            single_token_ids, needs_merge, pa.array(merged_ids, pa.binary())
        )

    @cached_property
    def _merges(self) -> _MergeCache:
        return _MergeCache(
            dict(zip(self._tokens.to_numpy(zero_copy_only=False), count()))
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merges"}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, codec: BytePairCodec, packed: bool = False) -> DataFrame:
    """Encode each document in full and return (doc_id, n_tokens, ids). Special tokens are treated as plain text.

    `ids` is an array, or a binary of little-endian 32-bit integers if `packed` is set. Null or empty text
    yields no ids. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """

    def encode_to_arrays(texts: pa.Array) -> pa.ListArray:
        ids, offsets = _unpack_token_ids(codec.encode(texts))
        return build_list_array(offsets, ids.astype(np.int32))

    kernel, return_type = (
        (codec.encode, "binary") if packed else (encode_to_arrays, "array<int>")
    )
    ids_col = apply_text_kernel(kernel, return_type, chunk_bytes=_CHUNK_BYTES)
    return docs.select("doc_id", ids_col.alias("ids")).select(
        "doc_id", _token_count(packed), "ids"
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the `ids` column (array or packed) into a binary `decoded` column, replacing any existing one.

    The output is binary because a token sequence can end mid-character. A null `ids` value decodes to empty
    bytes. The result is null if any individual id is null or unknown, or if packed ids are truncated.
    """

    def decode_packed(packed: pa.Array) -> pa.Array:
        truncated = (
            pc.binary_length(packed).fill_null(0).to_numpy() % _TOKEN_ID_DTYPE.itemsize
            > 0
        )
        return _mask_as_null(
            truncated,
            codec.decode(
                *_unpack_token_ids(_mask_as_null(truncated, packed).fill_null(b""))
            ),
        )

    def decode_arrays(arrays: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(arrays).fill_null(0).to_numpy()
        return codec.decode(
            arrays.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
        )

    kernel = (
        decode_packed if dict(encoded_df.dtypes)["ids"] == "binary" else decode_arrays
    )
    return encoded_df.withColumn(
        "decoded", apply_text_kernel(kernel, "binary", F.col("ids"))
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Compute `decode(encode(docs, codec, packed=True), codec)` with one Python process per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return record(ids=ids, decoded=codec.decode(*_unpack_token_ids(ids)))

    result_col = apply_text_kernel(
        encode_and_decode, "ids binary, decoded binary", chunk_bytes=_CHUNK_BYTES
    )
    result_df = docs.select("doc_id", result_col.alias("coded"))
    return result_df.select("doc_id", "coded.*").select(
        "doc_id", _token_count(packed=True), "ids", "decoded"
    )


def _token_count(packed: bool) -> Column:
    return (
        (F.length("ids") / _TOKEN_ID_DTYPE.itemsize if packed else F.size("ids"))
        .cast("bigint")
        .alias("n_tokens")
    )


def _build_compatible_split_pattern() -> str:
    """Restrict `SPLIT_PATTERN` to the letters and numbers that tiktoken recognises.

    `regex` and tiktoken use different Unicode versions, and the older one treats newly added letters as punctuation.
    """
    alphanumeric = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(alphanumeric, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "sieve", pat_str=alphanumeric, mergeable_ranks=byte_ranks, special_tokens={}
    )
    new_codes = sorted(
        map(
            ord,
            set(regex_chars) - set(probe.decode(probe.encode_ordinary(regex_chars))),
        )
    )
    runs = (
        [chr(code) for _, code in run]
        for _, run in groupby(enumerate(new_codes), lambda pair: pair[1] - pair[0])
    )
    excluded = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    if not excluded:
        return SPLIT_PATTERN
    # Check the overall range first: nearly all characters fall below it and skip scanning the individual ranges.
    return regex.sub(
        r"\\p\{[LN]\}",
        rf"[\g<0>--[[{excluded[0]}-{excluded[-1]}]&&[{excluded}]]]",
        SPLIT_PATTERN,
    )


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into segments where a space or line feed follows a non-whitespace character.

    `SPLIT_PATTERN` never matches or looks across these boundaries, so segments can be pre-tokenized independently.
    """
    data, byte_offsets = get_byte_buffers(texts)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    can_split = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[can_split]] = is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_string_array(boundaries, data).dictionary_encode(), np.searchsorted(
        boundaries, byte_offsets
    )


def _concat_segments(
    values: pa.BinaryArray, indices: pa.Array, offsets: pa.Array | np.ndarray
) -> pa.BinaryArray:
    """Gather `values` at `indices` and concatenate their bytes within each segment defined by `offsets`."""
    data, byte_offsets = get_byte_buffers(values.take(indices))
    return build_binary_array(byte_offsets[np.asarray(offsets)], data)


def _mask_as_null(null_mask: np.ndarray, values: pa.Array) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=null_mask))


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_byte_buffers(packed)
    return data.view(_TOKEN_ID_DTYPE), byte_offsets // _TOKEN_ID_DTYPE.itemsize
