"""Sample texts for the corpus tests. All texts and languages are synthetic."""

import base64
import random
import unicodedata
from functools import cache
from pathlib import Path

import tiktoken
import tokenizers
from hypothesis import strategies as st

from chaintape.llm.tokenizer import SPACED_PATTERN, Tokenizer, tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
RANKED_BPE = "byte_bpe_multi_50k.tiktoken"

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "ble", "sh", "wh", "ed"],
    "bb": ["sch", "ung", "keit", "ö", "ver", "zu", "ß", "er"],
    "cc": ["по", "ста", "ни", "ка", "ло", "же", "ры", "ть"],
}

# Edge cases for normalizers, pre-tokenizer patterns and special token handling.
_TEXT_FRAGMENTS = [
    *"ae \t\n'.,!1=sΣİßé",
    *[
        "  ",
        "\r\n",
        "re",
        "ll",
        "23",
        "the",
        "THE",
        "ing",
        "日本",
        "한",
        "कि",
        "😀",
        "</w>",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|", unicodedata.normalize("NFD", "é한")],
    *map(
        chr,
        [0, 0x1C, 0x85, 0xA0, 0x323, 0x338, 0x558, 0x600, 0x9BE, 0x9C7, 0x1680, 0x2000],
    ),
    *map(chr, [0x200D, 0x3000]),
]
TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "12 345 !?",
    "word",
    "Two words",
    "Twice the same text, it's said.",
    "Twice the same text, it's said.",
    "Before\r\n\n<|endoftext|> and after, İ ΣΑΣ é 日本語 😀\x00",
    "a" * 70_000,
    "long and varied text, number 7. " * 4000,
]


def prose(seed: int, words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        stem = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        return stem + rng.choice(["", "", "", "", "", ",", "."])

    return " ".join(random_word() for _ in range(words)).capitalize()


def junk(seed: int) -> str:
    words = prose(seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[1]} " * 60,
    ]
    return variants[seed % len(variants)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@cache
def own_tokenizer(name: str) -> Tokenizer:
    """Return a cached tokenizer instance for use outside Spark."""
    return load_tokenizer(name)


def load_tokenizer(name: str) -> Tokenizer:
    loader = Tokenizer.from_json if name.endswith(".json") else Tokenizer.from_ranks
    return loader(tokenizer_path(name))


@cache
def library_encoder(name: str):
    """Return the reference encoder from ``tokenizers`` or ``tiktoken``, based on the file format."""
    if name.endswith(".json"):
        reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
        return lambda text: reference.encode(text or "", add_special_tokens=False).ids
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPACED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference.encode_ordinary(text or "")
