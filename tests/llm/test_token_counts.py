import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chaintape.llm import token_counts
from tests.llm.samples import (
    BYTE_BPE,
    RANKED_BPE,
    TEXT_STRATEGY,
    WORD_BPE,
    documents,
    library_encoder,
    load_tokenizer,
    prose,
)


@pytest.fixture(scope="module")
def tricky_docs(spark):
    texts = [prose(1), "unbelievable understanding", "they'll  we're\n\n go"]

    @settings(
        max_examples=40,
        database=None,
        derandomize=True,
        suppress_health_check=HealthCheck,
    )
    @given(st.lists(TEXT_STRATEGY, min_size=20, max_size=20))
    def collect_examples(examples):
        texts.extend(examples)

    collect_examples()
    return documents(spark, texts).coalesce(1)


def test_edge_case_token_counts_match_library_encoder(odd_docs):
    rows = token_counts.count_tokens(
        odd_docs, load_tokenizer(WORD_BPE), limit=2
    ).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        n_tokens = len(library_encoder(WORD_BPE)(row.text))
        expected = len((row.text or "").encode()), n_tokens, n_tokens > 2
        assert (row.n_bytes, row.n_tokens, row.over_limit) == expected
        assert (row.fit_bytes < row.n_bytes) == row.over_limit


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, RANKED_BPE])
def test_prefix_token_counts_match_encoding_each_prefix(tricky_docs, name):
    encode = library_encoder(name)
    for row in token_counts.count_prefixes(tricky_docs, load_tokenizer(name)).collect():
        expected = [len(encode(row.text[: end + 1])) for end in range(len(row.text))]
        assert row.prefix_tokens == expected, row.text


@pytest.mark.parametrize("limit", [0, 1, 7])
def test_truncation_keeps_longest_prefix_within_token_limit(tricky_docs, limit):
    encode = library_encoder(WORD_BPE)
    for row in token_counts.truncate_texts(
        tricky_docs, load_tokenizer(WORD_BPE), limit
    ).collect():
        prefixes = [
            "",
            *(row.text[: match.end()] for match in regex.finditer(r"\X", row.text)),
        ]
        assert (
            row.truncated
            == [prefix for prefix in prefixes if len(encode(prefix)) <= limit][-1]
        )
