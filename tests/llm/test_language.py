import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chaintape.llm import language
from tests.llm.samples import SYLLABLES, documents, prose

LANGUAGES = list(SYLLABLES)


def naive_phrase_count(text: bytes, sample: bytes) -> int:
    start = count = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        start, count = stop, count + 1
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(prose(n, 80, name), name) for n in range(30) for name in LANGUAGES]
    rows += [
        (None, "aa"),
        ("", "xx"),
        ("123", "xx"),
        ("no label", None),
        *rows[:1] * 50,
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_model(labelled)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab é", min_size=1, max_size=80),
    st.lists(
        st.tuples(st.text("abc é", min_size=1, max_size=30), st.integers(1, 90)),
        min_size=1,
    ),
)
@example("a" * 7, [("a", 3000), ("b", 1)])
@example("ab" * 400, [("ab", 1000)])
def test_phrase_counts_match_naive_greedy_parse(sample, repeats):
    texts = [unit * times for unit, times in repeats]
    automaton = language.SuffixAutomaton(sample.encode())
    counts = automaton.count_phrases(language.TextLanes(pa.array(texts)))
    assert list(counts) == [
        naive_phrase_count(text.encode(), sample.encode()) for text in texts
    ]


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [prose(100 + n, 12, LANGUAGES[n % 3]).upper() for n in range(90)]
    predictions = language.identify_languages(documents(spark, texts), model).collect()
    assert [row.lang_pred for row in predictions] == LANGUAGES * 30
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_unknown_script_scores_low(spark, model):
    texts = [f"{prose(1, 3000, 'aa')} {prose(2, 9000, 'bb')}", "日本語の文章です" * 200]
    mixed, unknown_script = language.identify_languages(
        documents(spark, texts), model
    ).collect()
    assert mixed.lang_pred == "bb" and unknown_script.score < 0.3


def test_edge_case_rows_get_language_only_if_text_has_letters(odd_docs, model):
    predictions = language.identify_languages(odd_docs, model).collect()
    assert len(predictions) == odd_docs.count()
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(labelled):
    small_model = language.fit_language_model(labelled, sample_docs=5, sample_bytes=600)
    assert list(small_model.samples) == LANGUAGES and set(
        map(len, small_model.samples.values())
    ) == {600}
    assert small_model == language.fit_language_model(
        labelled.distinct(), sample_docs=5, sample_bytes=600
    )
    with pytest.raises(ValueError, match="languages"):
        language.fit_language_model(labelled, max_languages=2)


def test_ties_pick_first_language_and_empty_model_predicts_und(spark, odd_docs):
    tied_model = language.LanguageModel({"aa": b" same words ", "bb": b" same words "})
    tied_row = language.identify_languages(
        documents(spark, ["Same words"]), tied_model
    ).first()
    assert (tied_row.lang_pred, tied_row.score) == ("aa", 0.5)
    empty_model = language.fit_language_model(odd_docs.withColumn("lang", lit(None)))
    predictions = language.identify_languages(odd_docs, empty_model).collect()
    assert {row.lang_pred for row in predictions} == {"und"}


def test_model_size_limit_is_split_across_languages(labelled):
    capped_model = language.fit_language_model(labelled, model_bytes=1500)
    assert list(map(len, capped_model.samples.values())) == [500, 500, 500]


@pytest.mark.parametrize("sample", [" a ", " ok ", " ther oning ble "])
def test_label_with_tiny_sample_does_not_change_predictions(model, sample):
    texts = pa.array([prose(100 + n, 60, LANGUAGES[n % 3]) for n in range(30)])
    rare_label_model = language.LanguageModel(model.samples | {"xx": sample.encode()})
    assert list(rare_label_model.predict(texts)[0]) == LANGUAGES * 10
