from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintape.llm import encoding, tokenizer
from chaintape.llm.bpe import Vocabulary
from tests.llm.samples import (
    BYTE_BPE,
    RANKED_BPE,
    TEXT_STRATEGY,
    WORD_BPE,
    library_encoder,
    load_tokenizer,
    own_tokenizer,
    prose,
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def naive_bpe_encode(piece: str, ranks: dict[str, int]) -> list[int]:
    parts = list(piece)
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@hypothesis_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=24),
)
def test_prefix_encodings_match_naive_bpe_for_any_rank_order(tokens, piece):
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}
    vocabulary = Vocabulary(ranks)
    encodings = [naive_bpe_encode(piece[:end], ranks) for end in range(len(piece) + 1)]
    assert vocabulary.last_tokens(piece)[1:] == [
        encoded[-1] for encoded in encodings[1:]
    ]
    assert vocabulary.prefix_counts(piece) == list(map(len, encodings))
    assert vocabulary.encode(piece) == encodings[-1]


@pytest.mark.parametrize("name", [RANKED_BPE, BYTE_BPE, WORD_BPE])
@hypothesis_settings
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_token_ids_match_reference_library(name, texts):
    encoded = own_tokenizer(name).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_encoder(name), texts))


@hypothesis_settings
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_incremental_encoding_matches_full_encoding(parts):
    encoder = encoding.IncrementalEncoder(own_tokenizer(RANKED_BPE))
    for count, part in enumerate(parts, start=1):
        encoder.append(part)
        assert encoder.ids == library_encoder(RANKED_BPE)("".join(parts[:count]))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "WORDS_KEPT", 10)
    for text in map(prose, range(3)):
        (ids,) = own_tokenizer(RANKED_BPE).encode(pa.array([text])).to_pylist()
        assert ids == library_encoder(RANKED_BPE)(text)


def test_edge_case_documents_round_trip(odd_docs):
    bpe = load_tokenizer(RANKED_BPE)
    single_pass_rows = encoding.round_trip(odd_docs, bpe).collect()
    assert (
        single_pass_rows
        == encoding.decode_ids(encoding.encode_texts(odd_docs, bpe), bpe).collect()
    )
    assert len(single_pass_rows) == odd_docs.count()
    for row in single_pass_rows:
        assert row.ids == library_encoder(RANKED_BPE)(row.text)
        assert (row.decoded.decode(), row.score) == (row.text or "", "theirs")


def test_decode_skips_null_and_unknown_ids(spark):
    (hello_id,) = library_encoder(RANKED_BPE)(" hello")
    ids_df = spark.createDataFrame(
        [(None,), ([None, -4, hello_id, 10**6],)], "ids array<int>"
    )
    decoded_df = encoding.decode_ids(ids_df, load_tokenizer(RANKED_BPE))
    assert [bytes(row.decoded) for row in decoded_df.collect()] == [b"", b" hello"]


def test_apply_edits_matches_encoding_of_edited_text(spark):
    encode = library_encoder(RANKED_BPE)
    text = "It's  done,  naïve 日本\n\n they'll go. "
    edits = [(None, None, None, "new"), (encode(text), None, None, "on")]
    edits.append((encode(text), -3, 99, None))
    expected = ["new", f"{text}on", ""]
    for start in range(len(text) + 1):
        for stop, insert in [
            (start, " "),
            (start, "re"),
            (start + 1, ""),
            (start + 4, "é'"),
        ]:
            edits.append((encode(text), start, stop, insert))
            expected.append(text[:start] + insert + text[stop:])
    edits_df = spark.createDataFrame(
        edits, "ids array<int>, start int, stop int, insert string"
    )
    edited_rows = encoding.apply_edits(edits_df, load_tokenizer(RANKED_BPE)).collect()
    assert [row.ids for row in edited_rows] == list(map(encode, expected))


def test_rejects_unsupported_tokenizer_configurations():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({"a": 0})
    with pytest.raises(ValueError, match="pattern"):
        tokenizer.Tokenizer(own_tokenizer(RANKED_BPE).vocabulary, r"\S+\s*")
    with pytest.raises(ValueError, match="editing"):
        encoding.IncrementalEncoder(own_tokenizer(WORD_BPE))


def test_word_cache_evicts_when_character_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(tokenizer, "CHARACTERS_KEPT", 1000)
    cache_misses, long_word = [], "日本語" * 400

    def compute_lengths(words):
        cache_misses.extend(words)
        return map(len, words)

    cache = tokenizer.WordCache(compute_lengths)
    results = [
        cache.look_up(words)
        for words in (["one"], ["one", long_word], ["one"], ["one"])
    ]
    assert results == [[3], [3, 1200], [3], [3]]
    assert cache_misses == ["one", long_word, "one"]
