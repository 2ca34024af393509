"""Byte-level byte-pair encoding (BPE) implemented as a tree reduction.

The encodings of adjacent text spans form a monoid. Two encodings are combined by re-encoding a
window around their boundary, expanding it until both ends are stable. BPE merges run only on
leaves and windows, so even a multi-megabyte word is encoded in roughly linear time.

Correctness: within one piece (a match of the pre-tokenization pattern), a token sequence is the
encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes. This
invariant holds inside the window because it was just encoded. It already held outside the window,
and still holds across an end whose token is unchanged. Merges never cross piece boundaries, so
the tokens outside a stable window are final.
"""

import base64
import heapq
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.frames import sanitize_text
from tallywatch.llm.tasks import BoundedCache, list_array, sliced_udf

# Pre-tokenization pattern used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_SIZE = 1024

Ranks = dict[bytes, int]
Splitter = Callable[[str], list[str]]

_NONCHARACTER = "\uffff"
_INVALID_HEX_MARKER = "?"
# Workers retain much of the cache's memory after a task, so this also limits idle worker memory.
_PIECE_CACHE_SIZE = 80_000


def read_ranks(path: str) -> Ranks:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Build a pre-tokenizer that finds the same matches of `pattern` as tiktoken.

    The `regex` package may support a newer Unicode version. tiktoken does not treat the newer
    characters as letters or digits, so they are replaced with an unassigned code point for matching.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(0x110000)))
    )
    unsupported_chars = frozenset(probe.decode(probe.encode_ordinary(assigned_chars)))
    translation_table = dict.fromkeys(map(ord, unsupported_chars), _NONCHARACTER)
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if text.isascii() or unsupported_chars.isdisjoint(text):
            return compiled.findall(text)
        matches = compiled.finditer(text.translate(translation_table))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _apply_bpe_merges(data: bytes, ranks: Ranks) -> list[int]:
    """Merge adjacent tokens until no merge applies, lowest rank first and leftmost on ties."""
    ends = {start: start + 1 for start in range(len(data))}
    starts = {end: start for start, end in ends.items()}
    heap = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if (
            None not in (start, end)
            and (rank := ranks.get(data[start:end])) is not None
        ):
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(data) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        if ends.get(middle := ends.get(start)) == end:
            del ends[middle], starts[middle]
            ends[start], starts[end] = end, start
            push_candidate(starts.get(start), end)
            push_candidate(start, ends.get(end))
    return [ranks[data[start:end]] for start, end in ends.items()]


class Encoder:
    """BPE encoder for individual texts. It holds caches, so each task uses its own instance."""

    def __init__(self, ranks: Ranks, split: Splitter, leaf_size: int = LEAF_SIZE):
        self.ranks, self.leaf_size = ranks, leaf_size
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self._split = split
        encode_piece = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        # A complete piece found in the vocabulary encodes to one token. A fragment of a piece is
        # encoded with BPE merges only, and may start or end inside a multi-byte character.
        self.pieces = BoundedCache(
            lambda piece: array("i", encode_piece(piece.decode())).tobytes(),
            _PIECE_CACHE_SIZE,
        )
        self.fragments = BoundedCache(
            lambda fragment: array("i", _apply_bpe_merges(fragment, ranks)).tobytes(),
            50_000,
        )

    def encode(self, text: str) -> np.ndarray:
        tree = _ReductionTree(self, list(map(str.encode, self._split(text))))
        return np.frombuffer(tree.reduce(0, len(tree.data)), np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return list_array([self.encode(text) for text in texts.to_pylist()])


class _ReductionTree:
    """Tree reduction over one text. Offsets are in bytes, and `cuts` holds the piece boundaries."""

    def __init__(self, encoder: Encoder, pieces: list[bytes]):
        self.encoder = encoder
        self.pieces = pieces
        self.data = b"".join(pieces)
        self.cuts = [0, *accumulate(map(len, pieces))]

    def reduce(self, start: int, end: int) -> array:
        num_leaves = -(-(end - start) // self.encoder.leaf_size)
        if num_leaves <= 1:
            return self._encode(start, end)
        boundary = start + num_leaves // 2 * self.encoder.leaf_size
        return self._join(
            self.reduce(start, boundary), self.reduce(boundary, end), boundary
        )

    def _encode(self, start: int, end: int) -> array:
        first = bisect_left(self.cuts, start)
        last = bisect_right(self.cuts, end) - 1
        fragment_cache = self.encoder.fragments
        if first > last:
            return array("i", fragment_cache[self.data[start:end]])
        head = self.data[start : self.cuts[first]]
        tail = self.data[self.cuts[last] : end]
        middle = b"".join(map(self.encoder.pieces.__getitem__, self.pieces[first:last]))
        return array("i", fragment_cache[head] + middle + fragment_cache[tail])

    def _is_settled(self, offset: int, token_unchanged: bool) -> bool:
        index = bisect_right(self.cuts, offset) - 1
        if self.cuts[index] == offset:
            return True
        return token_unchanged and self.pieces[index] not in self.encoder.ranks

    def _join(self, left: array, right: array, boundary: int) -> array:
        token_length = self.encoder.lengths.__getitem__
        num_left = 1
        num_right = 1
        while True:
            left_tail = left[-num_left:]
            right_head = right[:num_right]
            start = boundary - sum(map(token_length, left_tail))
            end = boundary + sum(map(token_length, right_head))
            window = self._encode(start, end)
            expand_left = num_left < len(left) and not self._is_settled(
                start, window[0] == left_tail[0]
            )
            expand_right = num_right < len(right) and not self._is_settled(
                end, window[-1] == right_head[-1]
            )
            if not (expand_left or expand_right):
                return left[:-num_left] + window + right[num_right:]
            num_left *= 2 if expand_left else 1
            num_right *= 2 if expand_right else 1


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add `token_ids` by encoding each match of `pattern` separately, without special tokens.

    Null or empty text produces no tokens. Merges of equal rank are applied leftmost first. Each
    text is encoded independently and without truncation, so there is no shuffle and duplicate rows
    are preserved. `leaf_size`, in bytes, affects only speed. The ranks file is read on the driver.
    """
    ranks = read_ranks(ranks_path)
    split = splitter(pattern)
    encode_udf = sliced_udf(lambda: Encoder(ranks, split, leaf_size), "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode_tokens(
    encoded_df: DataFrame,
    ranks_path: str,
    token_ids_col: str = "token_ids",
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Truncated sequences may be invalid UTF-8.

    The result is null if the array is null or contains a null or out-of-vocabulary id. Chunks of
    `leaf_size` ids are decoded and concatenated with built-in Spark functions, using an array
    indexed by rank. This avoids a second Python worker and a second copy of the ids when a task
    both encodes and decodes.
    """
    hex_by_rank = {rank: token.hex() for token, rank in read_ranks(ranks_path).items()}
    hex_tokens = (
        hex_by_rank.get(rank, _INVALID_HEX_MARKER)
        for rank in range(max(hex_by_rank, default=0) + 1)
    )
    # A single string literal, split once by Spark, is far cheaper to plan than a literal per token.
    vocabulary = F.split(F.lit(",".join(hex_tokens)), ",")
    ids = F.col(token_ids_col)
    last_index = F.size(token_ids_col) - 1

    def lookup_token(index: Column) -> Column:
        return F.get(vocabulary, F.get(ids, index).try_cast("int"))

    def decode_chunk(start: Column) -> Column:
        indices = F.sequence(
            start, start + F.least(F.lit(leaf_size - 1), last_index - start)
        )
        return F.array_join(F.transform(indices, lookup_token), "", _INVALID_HEX_MARKER)

    hex_chunks = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(leaf_size)), decode_chunk
    )
    hex_string = F.when(last_index >= 0, F.array_join(hex_chunks, "")).when(
        ids.isNotNull(), ""
    )
    return encoded_df.withColumn("decoded", F.unhex(hex_string))
