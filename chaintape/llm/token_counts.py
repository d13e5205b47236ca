"""Exact token counts for texts and all of their prefixes.

The dynamic programming in ``bpe`` gives the token count of every prefix of a piece, and cumulative
sums extend these counts to words and texts. Token limit checks and truncation then become lookups,
without generating token ids.

All transformations are row-wise and need no shuffle. Null text is treated as empty, other columns
and duplicate rows are preserved, and existing columns with an output column's name are overwritten.
"""

from bisect import bisect_left
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from chaintape.llm.batches import sizes_to_offsets, to_valid_utf8, with_computed_columns
from chaintape.llm.tokenizer import Tokenizer, WordCache, WordBatch

_GRAPHEME = regex.compile(r"\X")


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, limit: int = 2048, text_col: str = "text"
) -> DataFrame:
    """Add the ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_bytes`` columns.

    ``fit_bytes`` is the UTF-8 length of the longest prefix that has at most ``limit`` tokens and
    ends on a grapheme boundary. Token counts are not monotonic within a word, so this prefix may
    extend past a shorter one that exceeds the limit.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    measure = partial(_TokenCounter.measure, limit=limit)
    schema = "n_bytes long, n_tokens long, fit_bytes long"
    counts_df = with_computed_columns(
        docs, to_valid_utf8(text_col), measure, _TokenCounter(tokenizer), schema
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def truncate_texts(
    docs: DataFrame, tokenizer: Tokenizer, limit: int, text_col: str = "text"
) -> DataFrame:
    """Add the ``count_tokens`` columns and ``truncated``, the longest prefix within ``limit``."""
    prefix_bytes = substr(
        to_valid_utf8(text_col).cast("binary"), lit(1), col("fit_bytes").cast("int")
    )
    counts_df = count_tokens(docs, tokenizer, limit, text_col)
    return counts_df.withColumn("truncated", prefix_bytes.cast("string"))


def count_prefixes(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, whose entry ``i`` counts the tokens in the first ``i + 1`` characters.

    Once stored with the texts, it lets any token limit be applied using only array functions.
    """
    counter = _TokenCounter(tokenizer)
    schema = "prefix_tokens array<int>"
    return with_computed_columns(
        docs, to_valid_utf8(text_col), _TokenCounter.tabulate, counter, schema
    )


class _TokenCounter:
    """Counts tokens in batches of texts, caching the count for each word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def measure(self, texts: pa.Array, limit: int) -> list[np.ndarray]:
        words = WordBatch(texts)
        token_offsets = self._running_totals(words)
        n_bytes = np.diff(words.starts[words.first])
        n_tokens = np.diff(token_offsets[words.first])
        fit_bytes = n_bytes.copy()
        for text_idx in np.flatnonzero(n_tokens > limit):
            first_idx = words.first[text_idx]
            max_offset = token_offsets[first_idx] + limit
            cutoff_idx = np.searchsorted(token_offsets, max_offset, "right") - 1
            word = words.distinct[words.codes[cutoff_idx]]
            prefix = self._longest_within(word, max_offset - token_offsets[cutoff_idx])
            fit_bytes[text_idx] = (
                words.starts[cutoff_idx]
                - words.starts[first_idx]
                + len(prefix.encode())
            )
        return [n_bytes, n_tokens, fit_bytes]

    def tabulate(self, texts: pa.Array) -> list[pa.Array]:
        words = WordBatch(texts)
        token_offsets = self._running_totals(words)
        prefix_tables = [
            self._counts_at(word, range(1, len(word) + 1)) for word in words.distinct
        ]
        prefix_counts = pa.array(prefix_tables, pa.list_(pa.int32())).take(words.codes)
        tokens_before = token_offsets[:-1] - np.repeat(
            token_offsets[words.first[:-1]], np.diff(words.first)
        )
        counts = prefix_counts.flatten().to_numpy() + np.repeat(
            tokens_before, prefix_counts.value_lengths()
        )
        return [
            pa.ListArray.from_arrays(
                prefix_counts.offsets.take(words.first), counts.astype(np.int32)
            )
        ]

    def piece_counts(self, match: str, whole_only: bool = False) -> list[int]:
        """Count tokens in each byte prefix of a piece, or only the full piece if ``whole_only``."""
        piece = match.encode().decode("latin-1")
        vocabulary = self.tokenizer.vocabulary
        min_length = len(piece) if whole_only else 0
        counts = vocabulary.prefix_counts(piece, min_length)
        if self.tokenizer.whole_pieces:
            for end in range(min_length, min(len(piece), vocabulary.longest) + 1):
                if piece[:end] in vocabulary.ids:
                    counts[end - min_length] = 1
        return counts

    def total(self, normalized: str) -> int:
        """Return the token count of already normalised plain text."""
        matches = self.tokenizer.split(normalized)
        return sum([self.piece_counts(match, whole_only=True)[0] for match in matches])

    def _running_totals(self, words: WordBatch) -> np.ndarray:
        totals = np.array(self._word_totals.look_up(words.distinct), np.int64)
        return sizes_to_offsets(totals[words.codes])

    @cached_property
    def _word_totals(self) -> WordCache:
        return WordCache(partial(map, self._word_total))

    def _word_total(self, word: str) -> int:
        count = 0
        for plain_text, special_token in self.tokenizer.segments(word):
            count += self.total(self.tokenizer.normalize(plain_text)) + bool(
                special_token
            )
        return count

    def _longest_within(self, word: str, max_tokens: int) -> str:
        ends = [match.end() for match in _GRAPHEME.finditer(word)]
        counts = zip(ends, self._counts_at(word, ends), strict=True)
        return word[
            : max((end for end, count in counts if count <= max_tokens), default=0)
        ]

    def _counts_at(self, word: str, ends: range | list[int]) -> list[int]:
        """Return the token count of ``word[:end]`` for each of ``ends``, which must be sorted."""
        counts, start, tokens_before = [], 0, 0
        for plain_text, special_token in self.tokenizer.segments(word):
            # An incomplete special token is tokenized as plain text.
            table = _PrefixTable(self, plain_text + special_token[:-1])
            stop = start + len(plain_text) + len(special_token)
            tokens_at_stop = (
                tokens_before + table.count(len(plain_text)) + bool(special_token)
            )
            for end in ends[len(counts) : bisect_left(ends, stop + 1)]:
                counts.append(
                    tokens_before + table.count(end - start)
                    if end < stop
                    else tokens_at_stop
                )
            start, tokens_before = stop, tokens_at_stop
        return counts


class _PrefixTable:
    """Prefix token counts for a plain-text segment, with a map from raw to normalised offsets."""

    def __init__(self, counter: _TokenCounter, plain_text: str):
        self._counter, self._plain = counter, plain_text
        graphemes = _GRAPHEME.findall(plain_text)
        normalized = [counter.tokenizer.normalize(grapheme) for grapheme in graphemes]
        self._text = "".join(normalized)
        self._plain_cuts = [0, *accumulate(map(len, graphemes))]
        self._text_cuts = [0, *accumulate(map(len, normalized))]
        self._counts, self._piece_starts = [0], [0]
        for match in counter.tokenizer.split(self._text):
            start, tokens_before = (
                self._text.index(match, len(self._counts) - 1),
                self._counts[-1],
            )
            prefix_counts = counter.piece_counts(match)
            self._piece_starts.append(start)
            self._counts += [tokens_before] * (start + 1 - len(self._counts))
            self._counts += [
                tokens_before + prefix_counts[offset]
                for offset in accumulate(map(_utf8_size, match))
            ]
        self._counts += self._counts[-1:] * (len(self._text) + 1 - len(self._counts))

    def count(self, end: int) -> int:
        """Return the token count of the first ``end`` characters."""
        grapheme_idx = bisect_left(self._plain_cuts, end + 1) - 1
        offset = self._text_cuts[grapheme_idx]
        remainder = self._plain[self._plain_cuts[grapheme_idx] : end]
        piece_idx = max(bisect_left(self._piece_starts, offset) - 1, 0)
        if not remainder and offset - self._piece_starts[piece_idx] > 2:
            return self._counts[offset]
        # A truncated grapheme, contraction or run of spaces splits differently; recount the tail.
        start = self._piece_starts[max(piece_idx - 1, 0)]
        tail = self._text[start:offset] + self._counter.tokenizer.normalize(remainder)
        return self._counts[start] + self._counter.total(tail)


def _utf8_size(character: str) -> int:
    return len(character.encode())
