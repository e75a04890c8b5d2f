"""Language ID tests on synthetic languages, two of which use the same letters in different orders."""

import random

import numpy as np
import pytest

from tests.llm.corpora import documents, with_conflicting_columns
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.operators.frames import create_literal_df

SYLLABLES = {
    "open": ["ta", "ri", "mo", "ne", "ku", "sa"],
    "closed": ["att", "irr", "omm", "enn", "ukk", "ass"],
    "other": ["ка", "ми", "тор", "ну", "на́"],
}
SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def generate_labelled_rows(seed, num_rows):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[8, 3, 1], k=num_rows)
    return [
        (0, generate_text(rng, language, rng.choice([2, 20, 300])), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (None, None, "open"),
        (None, "123", "digits"),
        (None, "tarimo", None),
    ]
    return create_literal_df(
        spark, generate_labelled_rows(1, 300) + invalid_rows, SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_examples=120, landmarks=40)


def predict_languages(spark, model, texts):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score"
    )
    return [
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    ]


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rows = generate_labelled_rows(2, 300)
    predictions = predict_languages(spark, model, [text.upper() for _, text, _ in rows])
    assert model.languages == ("closed", "open", "other")
    assert [language for language, _ in predictions] == [
        language for *_, language in rows
    ]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_text_without_letters_is_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3", "🙂", "́", None]
    assert set(predict_languages(spark, model, texts)) == {("und", 0)}


def test_unknown_script_gets_known_language_with_low_score(spark, model):
    ((language, score),) = predict_languages(
        spark, model, ["これは別の文字で書かれた文です"]
    )
    assert language in SYLLABLES and score < 0.3


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    text = (
        f"{generate_text(rng, 'open', 20_000)} {generate_text(rng, 'closed', 40_000)}"
    )
    ((language, score),) = predict_languages(spark, model, [text])
    assert language == "closed" and 0.6 < score < 0.85


def test_model_is_independent_of_row_order(training, model):
    retrained_model = fit_language_model(
        training.repartition(5), max_examples=120, landmarks=40
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_single_example_and_empty_tables(spark):
    single_example_model = fit_language_model(
        create_literal_df(spark, [(1, "a", "only")] * 3, SCHEMA)
    )
    empty_model = fit_language_model(create_literal_df(spark, [], SCHEMA))
    assert predict_languages(spark, single_example_model, ["a"]) == [("only", 1)]
    assert predict_languages(spark, empty_model, ["b"]) == [("und", 0)]
    assert predict_languages(spark, single_example_model, []) == []
