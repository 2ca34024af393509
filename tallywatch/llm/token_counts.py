"""Exact token counts for every prefix of a text, computed in one dynamic programming pass.

Truncating a text changes how its last word is encoded, so a prefix's count cannot be derived from
the tokens of the full text, and a longer prefix may even have fewer tokens. This module builds a
table of the counts the tokenizer would return for each prefix independently. Truncation and token
budget queries then become table lookups.

Supports `tokenizers` files for byte-pair encoding (BPE) with an end-of-word suffix. The tokenizer
must NFC-normalize and lowercase the text, then split it into contractions, runs of letters, single
digits and runs of other symbols.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from operator import sub
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tallywatch.llm.frames import sanitize_text
from tallywatch.llm.tasks import BoundedCache, list_array, sliced_udf

# Normalization and pre-tokenization settings of the supported tokenizers.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
# Fast path for the common case: words in which no character affects how another is normalized.
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a character from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class WordEndBpe:
    """BPE merge rules loaded from a tokenizer file. Raises ValueError if it is unsupported."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        steps = (config["normalizer"] or {}).get("normalizers", [])
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        if not (
            suffix
            and [step["type"] for step in steps] == _NORMALIZERS
            and json.dumps(_WORD_PATTERN) in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair encoding with word ends"
            )

        self.size = len(vocab)
        self.specials = [token["content"] for token in config["added_tokens"]]
        self.inner_bytes = [vocab[symbol] for symbol in _byte_symbols()]
        self.final_bytes = [vocab[symbol + suffix] for symbol in _byte_symbols()]
        self._merges, self._right_parts = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            self._merges[vocab[left] * self.size + vocab[right]] = (
                rank,
                vocab[left + right],
                len(left),
            )
            self._right_parts[vocab[left + right]] = rank, vocab[right]

    def first_merge(self, pair: int) -> tuple[int, int] | None:
        """Find the first merge triggered by appending token `right` to an encoding ending in `left`.

        Each token on the right edge of `left`'s merge tree was the last token at some stage. The
        earliest one whose merge with `right` ranks before its own next merge is consumed. Returns
        the merged token and the number of bytes consumed, or None. `pair` is left * size + right.
        """
        (left, right), rank_limit, result = (
            divmod(pair, self.size),
            len(self._merges),
            None,
        )
        while left is not None:
            merge = self._merges.get(left * self.size + right)
            if merge and merge[0] < rank_limit:
                result = merge[1:]
            rank_limit, left = self._right_parts.get(left, (None, None))
        return result


class _PrefixState(NamedTuple):
    """The tokenization state needed to extend a normalized prefix."""

    count: int = 0
    kind: int = _SPACE
    word_bytes: int = 0
    last_tokens: list[int] | None = None
    open_counts: list[int] | None = None
    contraction: str = ""
    count_before_contraction: int = 0


class PrefixCounter:
    """Builds a prefix token count table per text. Holds caches, so each task has its own instance."""

    def __init__(self, bpe: WordEndBpe):
        self._bpe = bpe
        self._first_merge = BoundedCache(bpe.first_merge)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, bpe.specials)) or '(?!)'})"
        )
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._normal = BoundedCache(normalizer.normalize_str, 50_000)
        self._splitter = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )
        self._kinds = BoundedCache(self._kind_of)
        self._steps = BoundedCache(self._steps_of)

    def table(self, text: str) -> np.ndarray:
        """Return an array whose element n is the token count of the first n code points."""
        chunks = text.replace("\n", " ").split(" ")
        zero_delta = array("i", [0]).tobytes()
        deltas = zero_delta + zero_delta.join(map(self._steps.__getitem__, chunks))
        return np.frombuffer(deltas, np.int32).cumsum(dtype=np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return list_array([self.table(text) for text in texts.to_pylist()])

    def _extend_word(
        self, last_tokens: list, open_counts: list, data: bytes
    ) -> list[int]:
        """Append bytes to a word and return the token count at each byte if the word ended there.

        `last_tokens` and `open_counts` hold the last token and token count of every prefix of the
        unfinished word, and are updated in place. Dropping an encoding's last token gives the
        encoding of a shorter prefix, so each new count is 1 plus the count at that token's start.
        """
        bpe = self._bpe
        first_merge = self._first_merge
        vocab_size = self._bpe.size
        counts = []
        for end, byte in enumerate(data, len(last_tokens) - 1):
            token, start = bpe.final_bytes[byte], end
            while start and (
                merge := first_merge[last_tokens[start] * vocab_size + token]
            ):
                token, start = merge[0], start - merge[1]
            counts.append(open_counts[start] + 1)

            token, start = bpe.inner_bytes[byte], end
            while start and (
                merge := first_merge[last_tokens[start] * vocab_size + token]
            ):
                token, start = merge[0], start - merge[1]
            last_tokens.append(token)
            open_counts.append(open_counts[start] + 1)
        return counts

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count after each character of a normalized word."""
        data = word.encode()
        counts = self._extend_word([0], [0], data)
        if len(data) == len(word):
            return counts
        return [
            count for count, byte in zip(counts, data[1:] + b" ") if byte & 0xC0 != 0x80
        ]

    def _kind_of(self, char: str) -> int:
        """Classify `char` using the pre-tokenizer, whose Unicode tables may differ from Python's."""
        split = self._splitter.pre_tokenize_str
        if not split(char):
            return _SPACE
        if len(split("a" + char)) == 1:
            return _LETTER
        return _SIGN if len(split("!" + char)) == 1 else _DIGIT

    def _append(self, state: _PrefixState, char: str) -> _PrefixState:
        """Append a normalized character to the latest prefix or an earlier one in the same word."""
        (
            count,
            prev_kind,
            word_bytes,
            last_tokens,
            open_counts,
            contraction,
            base_count,
        ) = state
        kind, data = self._kinds[char], char.encode()
        contraction = contraction + char if 0 < len(contraction) < 3 else ""
        if contraction in _CONTRACTIONS:
            return _PrefixState(base_count + self._word_counts(contraction)[-1])
        if kind == _SPACE:
            return _PrefixState(count)
        if kind == prev_kind and kind != _DIGIT:
            del last_tokens[word_bytes + 1 :], open_counts[word_bytes + 1 :]
        else:
            word_bytes = 0
            last_tokens = [0]
            open_counts = [count]
            if char == "'":
                contraction, base_count = char, count
        count = self._extend_word(last_tokens, open_counts, data)[-1]
        return _PrefixState(
            count,
            kind,
            word_bytes + len(data),
            last_tokens,
            open_counts,
            contraction,
            base_count,
        )

    def _scan(self, text: str) -> Iterator[int]:
        """Yield the token count after each code point of a text without special tokens.

        A combining mark can change how the preceding characters normalize, in which case the state
        is rolled back to the start of that character cluster. A mark that follows one of the same
        combining class cannot be reordered or composed, so the cluster need not be renormalized.
        """
        checkpoint = state = _PrefixState()
        cluster = normalized = ""
        for char in text:
            pending = self._normal[char]
            combining_class = unicodedata.combining(char)
            if (
                combining_class
                and normalized
                and combining_class == unicodedata.combining(normalized[-1])
            ):
                cluster += char
                normalized += pending
            elif (renormalized := self._normal[cluster + char]) != normalized + pending:
                state = checkpoint
                cluster = cluster + char
                normalized = renormalized
                pending = renormalized
            elif unicodedata.combining(unicodedata.normalize("NFD", char)[0]):
                cluster, normalized = cluster + char, renormalized
            else:
                checkpoint = state
                cluster = char
                normalized = pending
            for normalized_char in pending:
                state = self._append(state, normalized_char)
            yield state.count

    def _steps_of(self, chunk: str) -> bytes:
        """Return the packed token count deltas, one per code point, of a chunk without spaces."""
        if latin_match := _LATIN_WORD.fullmatch(chunk):
            word = latin_match[1].lower()
            if word != chunk:
                return self._steps[word] + self._steps[latin_match[2]]
            counts = [0, *self._word_counts(word)]
        else:
            counts, parts = [0], self._specials.split(chunk)
            for plain, special in zip(parts[::2], [*parts[1::2], ""]):
                # An incomplete special token is tokenized as plain text.
                start = len(counts) - 1
                counts += [
                    counts[start] + count for count in self._scan(plain + special[:-1])
                ]
                if special:
                    counts.append(counts[start + len(plain)] + 1)
        return array("i", map(sub, counts[1:], counts)).tobytes()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add the prefix token counts as `prefix_tokens` and the total count as `n_tokens`.

    Element n (zero-based) of `prefix_tokens` is the number of tokens in the first n code points.
    No BOS or EOS token is added, and a special token's string counts as that token. Null or empty
    text yields [0]. Each text is counted in full and independently, whatever its length, so there
    is no shuffle and duplicate rows are preserved. Runtime is linear in text length, except within
    a contiguous run of combining marks that normalization must reorder. The tokenizer file is read
    on the driver.
    """
    bpe = WordEndBpe(tokenizer_path)
    prefix_counts = sliced_udf(lambda: PrefixCounter(bpe), "array<int>")(
        sanitize_text(text_col)
    )
    docs_with_counts = docs.withColumn("prefix_tokens", prefix_counts)
    return docs_with_counts.withColumn("n_tokens", F.element_at("prefix_tokens", -1))


def tokens_in_prefix(length: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the token count of the first `length` code points, or of the full text if shorter."""
    return F.get(table, F.greatest(F.least(F.lit(length), F.size(table) - 1), F.lit(0)))


def longest_prefix_within(budget: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens.

    A negative budget yields 0.
    """
    within_budget = F.transform(
        table, lambda count: count <= F.greatest(F.lit(budget), F.lit(0))
    )
    position_from_end = F.when(F.element_at(table, -1) <= budget, 1).otherwise(
        F.array_position(F.reverse(within_budget), True)
    )
    return (F.size(table) - position_from_end).cast("int")


def truncate_to_budget(
    docs: DataFrame, budget: Column | int, text_col: str = "text"
) -> DataFrame:
    """Truncate each text and table from `count_tokens` to the longest prefix within `budget`."""
    truncated_counts = F.slice("prefix_tokens", 1, longest_prefix_within(budget) + 1)
    return docs.withColumn("prefix_tokens", truncated_counts).withColumns(
        {
            text_col: F.left(text_col, F.size("prefix_tokens") - 1),
            "n_tokens": F.element_at("prefix_tokens", -1),
        }
    )
