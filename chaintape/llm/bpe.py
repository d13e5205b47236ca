"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of
its own bytes. Of all tokens that are suffixes of a prefix, exactly one is therefore compatible with
the last token of the preceding bytes. Storing that token for every prefix encodes all prefixes in
one pass, and appending bytes never changes an existing entry.

Byte strings are represented as Latin-1 text, one character per byte.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

import ahocorasick

START = -1
WORD_END = chr(256)

_PAIR_CACHE_SIZE = 400_000


class BoundedCache(dict):
    """Memoizes ``compute``, clearing all entries when the cache would exceed ``limit``."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Vocabulary:
    """The tokens and merge ranks of a byte-level BPE model.

    Without ``merges``, a pair's rank is the id of the merged token. In a vocabulary with
    end-of-word markers, the last token of a piece has the suffix ``WORD_END``.
    """

    def __init__(
        self, ids: dict[str, int], merges: Sequence[tuple[str, str]] | None = None
    ):
        self.ids = ids
        self.has_word_ends = any(token.endswith(WORD_END) for token in ids)
        self._merges = (
            None if merges is None else {pair: rank for rank, pair in enumerate(merges)}
        )
        self._width = max(ids.values()) + 2
        suffixes = {"", WORD_END * self.has_word_ends}
        if any(
            chr(byte) + suffix not in ids for byte in range(256) for suffix in suffixes
        ):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @cached_property
    def spellings(self) -> list[str]:
        """Token byte strings indexed by id. Unused ids map to the empty string."""
        by_id = {token_id: token for token, token_id in self.ids.items()}
        return [by_id.get(token_id, "") for token_id in range(self._width - 1)]

    @cached_property
    def longest(self) -> int:
        """The number of bytes in the longest token."""
        return max(self._sizes)

    def last_tokens(
        self, piece: str, prefix_table: Sequence[int] = (START,)
    ) -> list[int]:
        """Return the last token of every prefix of ``piece``, starting with the empty prefix.

        ``prefix_table`` is an earlier result for a prefix of the piece; only the rest is computed.
        """
        table = list(prefix_table)
        may_follow = self._may_follow
        num_encoded = len(table) - 1
        scan_start = num_encoded and max(0, num_encoded - self.longest)
        for end, (token, size, key) in self._inner_tokens.iter(piece, scan_start):
            if end == num_encoded and may_follow[key + table[-size]]:
                table.append(token)
                num_encoded += 1
        return table

    def encode(self, piece: str, table: Sequence[int] | None = None) -> list[int]:
        """Encode ``piece`` by backtracking through its last-token table or that of an extension."""
        table = table or self.last_tokens(piece)
        sizes = self._sizes
        ids, end = [], len(piece)
        while end:
            ids.append(
                token := table[end] if ids else self._final_token(piece, table, end)
            )
            end -= sizes[token]
        return ids[::-1]

    def prefix_counts(self, piece: str, min_length: int = 0) -> list[int]:
        """Count the tokens in each prefix of at least ``min_length`` bytes, encoded on its own."""
        table = self.last_tokens(piece)
        sizes = self._sizes
        counts = [0]
        for token in table[1:]:
            counts.append(counts[-sizes[token]] + 1)
        if not self.has_word_ends:
            return counts[min_length:]
        return [
            end and counts[end - sizes[self._final_token(piece, table, end)]] + 1
            for end in range(min_length, len(table))
        ]

    def _final_token(self, piece: str, table: Sequence[int], end: int) -> int:
        """Return the last token of ``piece[:end]`` when encoded as a complete word."""
        if not self.has_word_ends:
            return table[end]
        for start in range(max(end - self.longest, 0), end):
            token = self._ending_ids.get(piece[start:end])
            if (
                token is not None
                and self._may_follow[token * self._width - START + table[start]]
            ):
                return token
        raise AssertionError("every prefix has an encoding")

    @cached_property
    def _sizes(self) -> list[int]:
        return [len(token.removesuffix(WORD_END)) for token in self.spellings]

    @cached_property
    def _ending_ids(self) -> dict[str, int]:
        return {
            token[:-1]: n for token, n in self.ids.items() if token.endswith(WORD_END)
        }

    @cached_property
    def _inner_tokens(self) -> ahocorasick.Automaton:
        """Matcher for the tokens in a piece. A token's key plus the previous id is the pair key."""
        matcher = ahocorasick.Automaton()
        for token, token_id in self.ids.items():
            if token and not token.endswith(WORD_END):
                matcher.add_word(
                    token, (token_id, len(token), token_id * self._width - START)
                )
        matcher.make_automaton()
        return matcher

    @cached_property
    def _may_follow(self) -> BoundedCache:
        return BoundedCache(self._is_valid_pair, _PAIR_CACHE_SIZE)

    @cached_property
    def _histories(self) -> BoundedCache:
        return BoundedCache(self._history, self._width)

    def _is_valid_pair(self, key: int) -> bool:
        """Replay the merges of two adjacent tokens and check that none crosses their boundary."""
        token, prev_index = divmod(key, self._width)
        right = self._histories[token]
        if not prev_index:
            return bool(right)
        left = self._histories[prev_index + START]
        if not left or not right:
            return False
        i = j = 0
        while True:
            (_, left_edge, left_rank), (right_edge, _, right_rank) = left[i], right[j]
            boundary_rank = self._rank(left_edge, right_edge)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < math.inf:
                i += 1
            else:
                return True

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next rank) per merge step; empty if unreachable."""
        token_text = self.spellings[token]
        size = self._sizes[token]
        parts = [*token_text[: size - 1], token_text[size - 1 :]]
        steps = []
        while len(parts) > 1:
            rank, i = min(
                (self._rank(*pair), i) for i, pair in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            steps.append((parts[0], parts[-1], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (token_text, token_text, math.inf)]

    def _rank(self, left: str, right: str) -> float:
        if self._merges is None:
            return self.ids.get(left + right, math.inf)
        return self._merges.get((left, right), math.inf)
