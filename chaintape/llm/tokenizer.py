"""Load public byte-level BPE tokenizers from their files and apply them to batches of texts.

Each batch is split into *words*, substrings that tokenize independently of their context, and each
distinct word is encoded once. A pre-tokenization pattern splits a word into *pieces* for BPE.
"""

import base64
import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from chaintape.llm.batches import array_from_bytes, flatten_to_bytes, sizes_to_offsets
from chaintape.llm.bpe import WORD_END, Vocabulary

# Pre-tokenization patterns of the GPT-2 and CLIP families, for which ``WordBatch`` splits safely.
SPACED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
UNSPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

WORDS_KEPT, CHARACTERS_KEPT = 600_000, 10_000_000

_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip")
_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xC2])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_STOP = np.isin(_BYTES, list(b".,;:!?"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each word in a batch, followed by the end offset of the last.

    A word starts at the beginning of a text, at whitespace that follows non-whitespace, and at
    punctuation that follows a letter. Neither pre-tokenization nor NFC normalisation combines
    characters across these boundaries, regardless of the text that follows.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_space = _IS_SPACE[data]
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[2:-1] &= (data[1:-1] < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[data[:-2]]
    is_start[1:-1] |= _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class WordBatch:
    """The dictionary-encoded words of a batch of texts.

    Word ``i`` is ``distinct[codes[i]]`` and starts at byte offset ``starts[i]``. Text ``t``
    contains the words from ``first[t]`` up to, but not including, ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        self.starts = find_word_offsets(data, offsets)
        self.first = np.searchsorted(self.starts, offsets)
        encoded = array_from_bytes(
            data, self.starts, pa.large_string()
        ).dictionary_encode()
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.distinct: list[str] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()


class WordCache:
    """Caches the per-word results of ``compute``, evicting all entries when full.

    The total character count is also capped, because in scripts without spaces a single word can
    be a whole paragraph.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self._compute = compute
        self._known = {}
        self._characters = 0

    def look_up(self, words: list[str]) -> list:
        """Return the value for each of the distinct ``words``, computing any cache misses."""
        if len(self._known) >= WORDS_KEPT or self._characters >= CHARACTERS_KEPT:
            self._known, self._characters = {}, 0
        misses = list(filterfalse(self._known.__contains__, words))
        self._known.update(zip(misses, self._compute(misses), strict=True))
        self._characters += sum(map(len, misses))
        return list(map(self._known.get, words))


class Encoder(ABC):
    """Encodes batches of texts word by word, caching the token ids of each word."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> Iterable[list[int]]:
        """Return the token ids of each word."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        words = WordBatch(texts)
        packed_ids = pa.array(
            self._packed_ids.look_up(words.distinct), pa.large_binary()
        )
        data, offsets = flatten_to_bytes(packed_ids.take(words.codes))
        return pa.ListArray.from_arrays(offsets[words.first] // 4, data.view(np.int32))

    @cached_property
    def _packed_ids(self) -> WordCache:
        return WordCache(self._pack_words)

    def _pack_words(self, words: list[str]) -> Iterator[bytes]:
        return (array("i", ids).tobytes() for ids in self.encode_words(words))


class Tokenizer(Encoder):
    """A BPE tokenizer based on dynamic programming over prefixes.

    Produces the same token ids as ``tiktoken`` or ``tokenizers`` for the same file. No BOS or EOS
    tokens are added.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        pattern: str = SPACED_PATTERN,
        normalizer: tokenizers.normalizers.Normalizer | None = None,
        special_tokens: dict[str, int] | None = None,
        whole_pieces: bool = False,
    ):
        """With ``whole_pieces``, an in-vocabulary piece is one token even if no merges form it."""
        self.vocabulary = vocabulary
        self.specials = special_tokens or {}
        self.whole_pieces = whole_pieces
        if pattern not in (SPACED_PATTERN, UNSPACED_PATTERN):
            raise ValueError(
                f"texts cannot be cut into words for the pattern {pattern}"
            )
        if any(regex.search(r"[\s.,;:!?]", token) for token in self.specials):
            raise ValueError(
                "special tokens must not hold white space or punctuation marks"
            )
        self._pattern = regex.compile(pattern)
        self._normalizer = normalizer

    @classmethod
    def from_ranks(cls, path: str) -> "Tokenizer":
        """Load a ``.tiktoken`` file of base64 tokens and ranks, which has no special tokens."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        return cls(Vocabulary(ids), whole_pieces=True)

    @classmethod
    def from_json(cls, path: str) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file. Its special tokens are recognised in input text."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        unsupported = [
            model["type"] != "BPE"
            or len(splits) > 1
            or byte_level.get("add_prefix_space", True),
            *(model.get(option) for option in ("dropout", "continuing_subword_prefix")),
            *(
                token[option]
                for token in config["added_tokens"]
                for option in _MATCHING_OPTIONS
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        suffix = model["end_of_word_suffix"] or ""
        byte_decoder = _printable_alphabet()

        def decode_token(token: str) -> str:
            stem = token.removesuffix(suffix)
            return stem.translate(byte_decoder) + WORD_END * (stem != token)

        ids = {
            decode_token(token): token_id for token, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            Vocabulary(
                ids,
                [(decode_token(left), decode_token(right)) for left, right in merges],
            ),
            splits[0]["pattern"]["Regex"] if splits else SPACED_PATTERN,
            tokenizers.Tokenizer.from_file(path).normalizer,
            {token["content"]: token["id"] for token in config["added_tokens"]},
            model.get("ignore_merges", False),
        )

    @property
    def is_plain(self) -> bool:
        """Whether encoding is lossless and there are no special tokens."""
        changes_text = self._normalizer or self._pattern.pattern == UNSPACED_PATTERN
        return not (changes_text or self.specials or self.vocabulary.has_word_ends)

    def encode_words(self, words: list[str]) -> Iterable[list[int]]:
        return map(self.encode_word, words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, replacing end-of-word markers with spaces.

        Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
        )
        data, offsets = flatten_to_bytes(tokens)
        list_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return array_from_bytes(data, offsets[list_offsets], pa.large_binary())

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of a word or any other single string."""
        ids = []
        for plain_text, special_token in self.segments(word):
            for piece in self.split(self.normalize(plain_text)):
                ids += self.encode_piece(piece.encode().decode("latin-1"))
            if special_token:
                ids.append(self.specials[special_token])
        return ids

    def encode_piece(
        self, piece: str, last_tokens: list[int] | None = None
    ) -> list[int]:
        """Return the token ids of a byte-level piece, reusing its last-token table if provided."""
        if self.whole_pieces and piece in self.vocabulary.ids:
            return [self.vocabulary.ids[piece]]
        return self.vocabulary.encode(piece, last_tokens)

    def segments(self, word: str) -> Iterator[tuple[str, str]]:
        """Split a word into (plain text, special token) pairs. The last special token is empty."""
        parts = self._special_strings.split(word) if self.specials else [word]
        return zip(parts[::2], [*parts[1::2], ""], strict=True)

    def normalize(self, plain_text: str) -> str:
        """Apply the normalizer, if any, to prepare plain text for pre-tokenization."""
        return (
            self._normalizer.normalize_str(plain_text)
            if self._normalizer
            else plain_text
        )

    def split(self, normalized: str) -> list[str]:
        """Split normalised text into pieces using the pre-tokenization pattern."""
        if normalized.isascii() or normalized.isprintable():
            return self._pattern.findall(normalized)
        # ``regex`` may classify newer code points as letters before the tokenizer libraries do.
        return [
            piece for piece, _ in self._library_pattern.pre_tokenize_str(normalized)
        ]

    @cached_property
    def _library_pattern(self) -> tokenizers.pre_tokenizers.Split:
        pattern = tokenizers.Regex(self._pattern.pattern)
        return tokenizers.pre_tokenizers.Split(pattern, "removed", invert=True)

    @cached_property
    def _special_strings(self) -> re.Pattern:
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    @cached_property
    def _token_bytes(self) -> pa.Array:
        tokens = [*self.vocabulary.spellings, ""]
        return pa.array(
            [token.replace(WORD_END, " ").encode("latin-1") for token in tokens]
        )


class LibraryEncoder(Encoder):
    """Encodes uncached words with ``tokenizers``, which is faster if prefix tables are unneeded."""

    def __init__(self, path: str):
        Tokenizer.from_json(
            path
        )  # Reject tokenizers for which ``WordBatch`` cannot split safely.
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_padding()
        self._library.no_truncation()

    def encode_words(self, words: list[str]) -> Iterable[list[int]]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark runs one task per core.
        for batch in batched(words, 1024):
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _printable_alphabet() -> dict[int, int]:
    """Map the placeholders in JSON vocabularies (U+0100 onwards) back to non-printable bytes."""
    non_printable = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, 256))
