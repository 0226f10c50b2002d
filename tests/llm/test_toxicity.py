"""Toxicity model tests. The toxic samples are synthetic: generated prose with a few mild insults."""

import random

import pytest

from casemill.llm.toxicity import toxicity_score, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    words,
)
from tests.support import make_df

INSULTS = ["dimwit", "numskull", "buffoon", "jackass", "muppet", "blockhead"]
LABELLED_SCHEMA = "text string, toxic int"


def toxic(seed, n_words=120):
    rng = random.Random(seed)
    tokens = words(seed, n_words)
    for insult in rng.choices(INSULTS, k=max(n_words // 40, 2)):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def scores(spark, model, texts):
    return [
        row.score
        for row in collect_sorted_by_id(
            documents(spark, texts).withColumn("score", toxicity_score("text", model))
        )
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(toxic(n), 1) if n % 5 == 0 else (prose(n), 0) for n in range(400)]
    return make_df(
        spark,
        [*rows, *rows[:3], (None, 0), ("", 0), (toxic(999), None), (prose(999), 7)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(labelled.withColumn("label", labelled.text))


def test_classifies_held_out_texts_of_varying_length(spark, model):
    cases = [
        (1000 + n, length) for n, length in enumerate([10, 50, 120, 600, 5000] * 8)
    ]
    assert min(scores(spark, model, [toxic(*case) for case in cases])) > 0.7
    assert max(scores(spark, model, [prose(*case) for case in cases])) < 0.3


def test_detects_toxic_suffix_in_long_text_ignoring_case_and_punctuation(spark, model):
    text = prose(1, 20_000) + " " + "Dimwit, NUMSKULL! " * 8
    assert scores(spark, model, [text])[0] > 0.7


def test_edge_case_texts_score_low_and_null_scores_same_as_empty(spark, model):
    null_score, empty_score, *other_scores = scores(spark, model, EDGE_CASE_TEXTS)
    assert null_score == empty_score and all(
        0 <= score < 0.3 for score in (empty_score, *other_scores)
    )


def test_larger_window_ranks_toxic_texts_higher(spark, labelled):
    wide_window_model = train_toxicity_model(
        labelled, window_words=2, texts_per_class=60
    )
    actual = scores(
        spark,
        wide_window_model,
        [make_text(2000 + n) for make_text in (toxic, prose) for n in range(20)]
        + EDGE_CASE_TEXTS,
    )
    assert sum(actual[:20]) > 3 * sum(actual[20:40])


@pytest.mark.parametrize(
    "rows, low, high",
    [
        ([], 0.09, 0.11),
        ([("a", 0)] * 9, 0, 0.02),
        ([("a", 1)] * 9, 0.9, 1),
        ([(None, 0), (None, 1)], 0.49, 0.51),
    ],
)
def test_insufficient_training_data_falls_back_to_class_prior(spark, rows, low, high):
    assert (
        low
        < scores(
            spark,
            train_toxicity_model(make_df(spark, rows, LABELLED_SCHEMA)),
            ["some text"],
        )[0]
        < high
    )
