"""Test held-out language identification accuracy and rejection using synthetic languages."""

import random

import pytest

from tallywave.llm.language_id import fit_language_model
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts, documents

SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ru",
    "bb": "sch ung ein ter lich ver zu ach",
    "bb in another script": "ст но ра ли ко ве ный",
    "never seen": "κα λο μη τε ρα σι",
}


def generate_text(rng, language, n_words):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["aa"] * 150 + ["bb"] * 70 + ["bb in another script"] * 30
    rows = [
        (0, generate_text(rng, language, rng.randint(3, 200)), language[:2])
        for language in languages
    ]
    mislabeled_rows = [(0, generate_text(rng, "aa", 100), "bb") for _ in range(6)]
    invalid_rows = [
        (1, None, "cc"),
        (2, "12 34", "cc"),
        (None, generate_text(rng, "never seen", 50), None),
    ]
    return fit_language_model(
        documents(spark, rows + mislabeled_rows + invalid_rows, ", lang string"),
        sample_per_language=90,
    )


def test_predicts_language_of_held_out_texts_across_lengths_and_scripts(spark, model):
    rng = random.Random(1)
    languages = [language for language in list(SYLLABLES)[:3] for _ in range(30)]
    rows = list(
        enumerate(
            generate_text(rng, language, rng.choice([2, 10, 2000])).title()
            for language in languages
        )
    )
    for row in model.predict(documents(spark, rows)).collect():
        assert (row.lang_pred, row.rejected) == (
            languages[row.doc_id][:2],
            False,
        ) and 0 < row.score <= 1
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1


def test_outliers_are_rejected_but_assigned_to_nearest_centroid(spark, model):
    rng = random.Random(2)
    rows = [
        (1, generate_text(rng, "never seen", 80)),
        (2, "qwx jjf pdq " * 30),
        (3, generate_text(rng, "aa", 80)),
    ]
    docs_df = documents(spark, rows)
    predictions = sorted(model.predict(docs_df).collect())
    assert [row.rejected for row in predictions] == [True, True, False] and {
        row.lang_pred for row in predictions
    } <= {"aa", "bb"}
    assert model.accepted(docs_df).collect() == docs_df.filter("doc_id = 3").collect()


def test_edge_case_rows_are_preserved_and_only_texts_without_letters_are_undetermined(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (9100, "12 + 3 = 15 \u0301 ½")]
    predictions_df = model.predict(documents(spark, rows))
    assert collect_row_counts(predictions_df, "doc_id") == collect_row_counts(
        documents(spark, rows), "doc_id"
    )
    undetermined = {
        (doc_id, "und", 0.0, True) for doc_id in (None, 9001, 9002, 9003, 9100)
    }
    assert (
        set(collect_row_counts(predictions_df.filter("lang_pred = 'und'")))
        == undetermined
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_score_is_independent_of_other_rows(spark, model):
    batched_df = model.predict(
        documents(spark, [(1, "kaki tona"), *EDGE_CASE_ROWS]).coalesce(1)
    ).filter("doc_id = 1")
    assert (
        batched_df.collect()
        == model.predict(documents(spark, [(1, "kaki tona")])).collect()
    )


def test_model_fit_on_empty_input_rejects_only_texts_without_letters(spark):
    model = fit_language_model(documents(spark, [], ", lang string"))
    predictions_df = model.predict(documents(spark, [(1, "word"), (2, "1")]))
    assert set(collect_row_counts(predictions_df)) == {
        (1, "und", 0, False),
        (2, "und", 0, True),
    }
