"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample, using a suffix
automaton with one transition per byte. Each phrase is encoded as a sample offset or a literal byte,
so it costs ``log2(len(sample) + 256)`` bits. The language with the lowest total cost is predicted.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    create_map,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from chaintape.llm.batches import (
    flatten_to_bytes,
    sizes_to_offsets,
    to_valid_utf8,
    with_computed_columns,
)

UNDETERMINED = "und"

_PASSAGE_LENGTH = 256
_LANE_BYTES, _RUN_UP_BYTES = 256, 48


@dataclass
class LanguageModel:
    """A sample of normalised text per language. Executors build the automata from it."""

    samples: dict[str, bytes]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the language, score and bits per byte of each text. Texts must be non-null."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.samples and is_scorable.any():
            lanes = TextLanes(normalize(texts.filter(is_scorable)))
            phrase_counts = np.array(
                [automaton.count_phrases(lanes) for automaton in self._automata]
            )
            phrase_bits = np.log2(
                [[len(sample) + 256] for sample in self.samples.values()]
            )
            bits = phrase_counts * phrase_bits
            min_bits = bits.min(axis=0)
            languages[is_scorable] = np.array(list(self.samples), object)[
                bits.argmin(axis=0)
            ]
            probability = 1 / np.exp((min_bits - bits) / phrase_bits.mean()).sum(axis=0)
            phrase_bytes = lanes.text_sizes / phrase_counts.min(axis=0)
            scores[is_scorable] = probability * np.minimum(phrase_bytes - 1, 1)
            entropies[is_scorable] = min_bits / lanes.text_sizes
        return [languages, scores, entropies]

    @cached_property
    def _automata(self) -> list["SuffixAutomaton"]:
        return [SuffixAutomaton(sample) for sample in self.samples.values()]


def fit_language_model(
    labelled: DataFrame,
    sample_docs: int = 512,
    sample_bytes: int = 65_536,
    model_bytes: int = 1 << 20,
    max_languages: int = 200,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model by sampling up to ``sample_bytes`` from about ``sample_docs`` texts per language.

    Texts are sampled by hash, so duplicates count once and row order does not matter. Passages are
    taken round-robin, so one long text cannot dominate a sample. Rows without a label or a letter
    are ignored, and more than ``max_languages`` labels raise ``ValueError``. An automaton uses about
    250 bytes per sample byte in every Python worker, so each language is capped at an equal share
    of ``model_bytes``.
    """
    text = to_valid_utf8(text_col)
    texts = labelled.select(
        col(label_col).cast("string").alias("label"),
        text.alias("text"),
        xxhash64(text).alias("draw"),
    ).filter(col("label").isNotNull() & has_letter("text"))
    label_counts = texts.groupBy("label").agg(
        approx_count_distinct("draw").alias("size")
    )
    languages = label_counts.take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"{label_col} holds more than {max_languages} languages")
    sample_bytes = min(sample_bytes, model_bytes // max(len(languages), 1))
    count_by_label = create_map([lit(value) for row in languages for value in row])
    with_counts = texts.withColumn(
        "size", count_by_label.cast("map<string, long>")[col("label")]
    )
    sampled = with_counts.filter(pmod("draw", "size") < sample_docs).distinct()
    # Oversample passages by 2x, since some are short and normalisation shortens them further.
    count = 2 * sample_bytes // _PASSAGE_LENGTH + 1
    max_per_text = ceil(4 * count / least("size", lit(sample_docs)))
    by_language = defaultdict(list)
    for label, _, passage in sorted(
        _sample_passages(sampled, count, max_per_text).collect()
    ):
        by_language[label].append(passage)
    normalized = normalize(pa.array(map(" ".join, by_language.values()), pa.string()))
    samples = (
        sample[:sample_bytes] for sample in normalized.cast(pa.binary()).to_pylist()
    )
    return LanguageModel(dict(zip(by_language, samples, strict=True)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and its ``entropy`` in bits per byte.

    The score is the prediction's softmax probability, where each extra phrase makes a language e
    times less likely. It falls to 0 as the mean phrase length drops from two bytes to one, as for a
    script absent from all samples. Ties go to the first label. Null texts, texts without letters,
    and all texts if the model is empty get ``und`` and zeros. Rows are scored independently, without
    a shuffle; existing columns with the same name as an output column are overwritten.
    """
    schema = "lang_pred string, score double, entropy double"
    return with_computed_columns(
        docs, to_valid_utf8(text_col), LanguageModel.predict, model, schema
    )


def has_letter(text_col: str) -> Column:
    """Check whether a text contains a letter, which language identification requires."""
    return col(text_col).rlike(r"\p{L}")


def normalize(texts: pa.Array) -> pa.Array:
    """Reduce each text to lowercase words, separated and surrounded by single spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


def _sample_passages(texts: DataFrame, count: int, max_per_text: Column) -> DataFrame:
    """Sample up to ``count`` passages per label, round-robin from a hashed offset in each text."""
    num_passages = ceil(length("text") / _PASSAGE_LENGTH)
    round_idx = col("turn")
    exploded = texts.withColumn("parts", num_passages).withColumn(
        "turn", explode(sequence(lit(0), least("parts", max_per_text) - 1))
    )
    start = (pmod(xxhash64("draw"), "parts") + round_idx) % col(
        "parts"
    ) * _PASSAGE_LENGTH + 1
    passage = substr("text", start.cast("int"), lit(_PASSAGE_LENGTH))
    passages = exploded.select("label", round_idx, "draw", passage.alias("passage"))
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(round_idx, "draw")
    )
    sampled = passages.withColumn("number", row_number).filter(col("number") <= count)
    return sampled.select("label", "number", "passage")


class TextLanes:
    """Non-empty texts split into fixed-length chunks (lanes) for vectorised processing in NumPy."""

    PADDING = 256

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        self.text_sizes = np.diff(offsets)
        lane_offsets = sizes_to_offsets(-(-self.text_sizes // _LANE_BYTES))
        self.first = lane_offsets[:-1]
        self.continuing = np.delete(np.arange(lane_offsets[-1]), self.first)
        lane_sizes = np.full(lane_offsets[-1], _LANE_BYTES)
        lane_sizes[lane_offsets[1:] - 1] = (self.text_sizes - 1) % _LANE_BYTES + 1
        padded = np.full((len(lane_sizes), _LANE_BYTES), self.PADDING, np.int16)
        padded[np.arange(_LANE_BYTES) < lane_sizes[:, None]] = data
        self.steps = np.ascontiguousarray(padded.T)


class SuffixAutomaton:
    """Accepts the substrings of a sample, and starts a new phrase when a match cannot be extended.

    A table entry is the row offset of the next state times two, plus one if a phrase starts there.
    """

    def __init__(self, sample: bytes):
        alphabet, symbols = np.unique(
            np.frombuffer(sample, np.uint8), return_inverse=True
        )
        unseen = len(alphabet)
        padding = len(alphabet) + 1
        width = len(alphabet) + 2
        self._symbol_of = np.full(TextLanes.PADDING + 1, unseen, np.int16)
        self._symbol_of[alphabet], self._symbol_of[TextLanes.PADDING] = (
            range(unseen),
            padding,
        )
        transitions = _build_suffix_automaton(symbols.tolist(), width)
        # The root state means no phrase is in progress, so every transition from it starts one.
        restarts = transitions == 0
        restarts[0] = True
        table = np.where(restarts, transitions[0], transitions) * (2 * width) + restarts
        table[:, padding] = np.arange(len(transitions)) * (2 * width)
        self._table = table.ravel()

    def count_phrases(self, lanes: TextLanes) -> np.ndarray:
        """Count the phrases in the greedy parse of each text. An unseen byte is one phrase.

        Each lane's start state is guessed from the end of the previous lane, since parses converge
        quickly. Mispredicted lanes are parsed again, so the count is exact.
        """
        steps = self._symbol_of[lanes.steps]
        continuing = lanes.continuing
        start_states = np.zeros(steps.shape[1], np.int32)
        start_states[continuing], _ = self._run(
            steps[-_RUN_UP_BYTES:, continuing - 1], start_states[continuing]
        )
        end_states, counts = self._run(steps, start_states)
        start_states = start_states.tolist()
        end_states = end_states.tolist()
        for lane in continuing.tolist():
            if start_states[lane] != end_states[lane - 1]:
                end_states[lane], counts[lane] = self._walk(
                    steps[:, lane].tolist(), end_states[lane - 1]
                )
        return np.add.reduceat(counts, lanes.first)

    def _run(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for symbols in steps:
            entry = self._table.take(states + symbols)
            states = entry >> 1
            phrase_counts = phrase_counts + (entry & 1)
        return states, phrase_counts

    def _walk(self, symbols: list[int], state: int) -> tuple[int, int]:
        table, phrase_count = self._table.data, 0
        for symbol in symbols:
            entry = table[state + symbol]
            state = entry >> 1
            phrase_count = phrase_count + (entry & 1)
        return state, phrase_count


def _build_suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Build the transition table online. No transition leads to the root, so 0 means none."""
    transitions = np.zeros((2 * len(symbols) + 1, width), np.int32)
    table = transitions.data
    links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(links)
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and not table[state, symbol]:
            table[state, symbol], state = last, links[state]
        if state < 0:
            continue
        target = links[last] = table[state, symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(links)
            transitions[clone] = transitions[target]
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and table[state, symbol] == target:
                table[state, symbol], state = clone, links[state]
    return transitions[: len(links)]
