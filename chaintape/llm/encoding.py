"""Encode texts as byte-level BPE token ids, decode them, and edit already encoded texts.

Every operator works row by row, without a shuffle. Other columns and duplicate rows are preserved,
and existing columns with the same name as an output column are overwritten.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, struct

from chaintape.llm.batches import sizes_to_offsets, to_valid_utf8, with_computed_columns
from chaintape.llm.bpe import START
from chaintape.llm.tokenizer import Tokenizer, find_word_offsets


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. Null or empty texts produce no tokens."""
    return with_computed_columns(
        docs, to_valid_utf8(text_col), _encode, tokenizer, "ids array<int>"
    )


def decode_ids(
    docs: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Nulls and unknown ids produce no bytes."""
    return with_computed_columns(
        docs, col(ids_col), _decode, tokenizer, "decoded binary"
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode_texts`` and ``decode_ids`` in one pass to show what a tokenizer preserves."""
    schema = "ids array<int>, decoded binary"
    return with_computed_columns(
        docs, to_valid_utf8(text_col), _round_trip, tokenizer, schema
    )


def apply_edits(edits: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Update ``ids`` by replacing the characters in ``[start, stop)`` with ``insert``.

    The result is the encoding of the edited text, but only words next to the edit are re-encoded.
    Positions are zero-based and clamped to the text. A null position means the end of the text, so
    an edit without positions appends. Null ids and inserts are treated as empty. ``ids`` must come
    from this tokenizer.
    """
    _require_plain_tokenizer(tokenizer)
    ids = array_compact(coalesce("ids", array())).alias("ids")
    edit = struct(ids, "start", "stop", to_valid_utf8("insert").alias("insert"))
    return with_computed_columns(
        edits, edit, _apply_edit_batch, tokenizer, "ids array<int>"
    )


class IncrementalEncoder:
    """Maintains the exact token ids of a text that is appended in chunks.

    Appending can only change the last two pieces. Their last-token tables are cached, so BPE
    processes only the new bytes, regardless of the length of the piece they extend.
    """

    def __init__(self, tokenizer: Tokenizer):
        _require_plain_tokenizer(tokenizer)
        self._tokenizer = tokenizer
        self._settled: list[int] = []
        self._open: list[tuple[str, list[int]]] = []

    def append(self, text: str) -> None:
        """Append ``text`` and update the encoding."""
        tail = "".join(piece for piece, _ in self._open).encode("latin-1").decode()
        old_tables, tables = iter(self._open), []
        for match in self._tokenizer.split(tail + text):
            piece = match.encode().decode("latin-1")
            old_piece, old_table = next(old_tables, ("", [START]))
            prefix_table = old_table[: len(commonprefix([old_piece, piece])) + 1]
            tables.append(
                (piece, self._tokenizer.vocabulary.last_tokens(piece, prefix_table))
            )
        self._settled += self._ids_of(tables[:-2])
        self._open = tables[-2:]

    @property
    def ids(self) -> list[int]:
        """The token ids of all text appended so far."""
        return self._settled + self._ids_of(self._open)

    def _ids_of(self, tables: list[tuple[str, list[int]]]) -> list[int]:
        return [
            token for table in tables for token in self._tokenizer.encode_piece(*table)
        ]


def _require_plain_tokenizer(tokenizer: Tokenizer) -> None:
    if not tokenizer.is_plain:
        raise ValueError("editing needs a lossless tokenizer without special tokens")


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    return [tokenizer.encode(texts)]


def _decode(tokenizer: Tokenizer, ids: pa.ListArray) -> list[pa.Array]:
    return [tokenizer.decode(ids)]


def _round_trip(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
    ids = tokenizer.encode(texts)
    return [ids, tokenizer.decode(ids)]


def _apply_edit_batch(tokenizer: Tokenizer, edits: pa.StructArray) -> list[list]:
    return [[_apply_edit(tokenizer, **edit) for edit in edits.to_pylist()]]


def _apply_edit(
    tokenizer: Tokenizer,
    ids: list[int],
    start: int | None,
    stop: int | None,
    insert: str,
) -> list[int]:
    tokens = [tokenizer.vocabulary.spellings[token] for token in ids]
    data = "".join(tokens).encode("latin-1")
    text = data.decode()
    start, stop = (len(text[: pos and max(pos, 0)].encode()) for pos in (start, stop))
    stop = max(start, stop)
    # A word boundary depends on the characters on both sides, so skip any that touch the edit.
    offsets = find_word_offsets(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    low = offsets[offsets < start].max(initial=0)
    high = offsets[offsets > stop].min(initial=len(data))
    encoder = IncrementalEncoder(tokenizer)
    for part in (data[low:start].decode(), insert, data[stop:high].decode()):
        encoder.append(part)
    head_end, tail_start = np.searchsorted(
        sizes_to_offsets([len(token) for token in tokens]), [low, high]
    )
    return ids[:head_end] + encoder.ids + ids[tail_start:]
