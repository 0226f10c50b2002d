import numpy as np
import pytest

from casemill.llm import language
from tests.llm.corpus import SYLLABLES, collect_sorted_by_id, documents, prose
from tests.support import make_df, get_physical_plan, values

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    # One language uses two scripts, and a third of the rows are duplicates of a single text.
    labels = {"north": "north", "south": "mixed", "east": "mixed"}
    rows = [
        (prose(n, 5 + 4 * n, lang), label)
        for n in range(60)
        for lang, label in labels.items()
    ]
    rows += [*[rows[30]] * 90, (None, "north"), ("123", "digits"), (prose(1), None)]
    return language.train_language_model(
        make_df(spark, rows, LABELLED_SCHEMA), texts_per_language=50
    )


def test_held_out_texts_are_classified_correctly_and_accepted(spark, model):
    cases = [
        (prose(100 + length, length, lang), lang)
        for length in (8, 40, 300, 60_000)
        for lang in SYLLABLES
    ]
    predictions = collect_sorted_by_id(
        language.identify_language(
            documents(spark, [text.upper() for text, _ in cases]), model
        )
    )
    assert [row.lang_pred for row in predictions] == [
        lang if lang == "north" else "mixed" for _, lang in cases
    ]
    assert all(0 < row.score <= 1 and not row.rejected for row in predictions)


def test_multi_script_language_has_centroid_per_script(model):
    assert model.languages == ("mixed", "north")
    mixed_centroids = model.centroids[model.centroid_languages == 0]
    assert (
        np.linalg.norm(mixed_centroids, axis=1) == pytest.approx(1, abs=1e-5)
        and (mixed_centroids @ mixed_centroids.T).min() < 0.1
    )


def test_rejects_unknown_languages_but_accepts_mix_of_known_languages(spark, model):
    mixed_text = f"{prose(7)} {prose(7, language='south')}"
    texts = [
        "καλημέρα κόσμε, αυτό είναι ένα κείμενο " * 9,
        "xzq kvf pkx zzv " * 30,
        mixed_text,
    ]
    predictions = collect_sorted_by_id(
        language.identify_language(documents(spark, texts), model)
    )
    assert [row.rejected for row in predictions] == [True, True, False]
    assert {row.lang_pred for row in predictions} <= set(model.languages)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.identify_language(
        documents(spark, [None, "", " ", "12 + 3", "😀", "😀"]), model
    )
    assert (
        values(predictions_df, "lang_pred", "score", "rejected")
        == [("und", 0.0, True)] * 6
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = language.train_language_model(
        make_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    assert values(
        language.identify_language(documents(spark, ["text"]), empty_model), "lang_pred"
    ) == [("und",)]


def test_filtering_on_rejected_evaluates_udf_once_and_preserves_other_columns(
    spark, model
):
    docs_df = make_df(
        spark,
        [(1, None, "old", prose(1))],
        "row int, guess int, lang_pred string, body string",
    )
    accepted_df = language.identify_language(docs_df, model, "body").filter(
        "NOT rejected"
    )
    assert get_physical_plan(accepted_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(accepted_df)
    assert values(accepted_df, "row", "guess", "lang_pred") == [(1, None, "north")]


def test_rejects_label_column_with_too_many_distinct_values(spark):
    rows = [("text", str(i)) for i in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="different values"):
        language.train_language_model(make_df(spark, rows, LABELLED_SCHEMA))
