import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from casemill.jobs import training
from casemill.models import classifier, evaluation, questions
from casemill.models.coefficients import REG_PARAM, PREDICTORS, logistic_coefficients
from casemill.models.preprocessing import deduplicate_with_weights
from casemill.plans import inputs, models, streams
from casemill.schemas import DATASET_COLUMNS, TARGET
from casemill.sources.outputs import Outputs
from casemill.sources.tables import read_table
from tests.support import make_dataset_df, make_df, values


def roc_auc(scores_pdf):
    positives, negatives = (
        scores_pdf.score[scores_pdf.target == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def pr_auc(scores_pdf):
    scores = scores_pdf.score.to_numpy()
    targets = scores_pdf.target.to_numpy()
    return np.mean([targets[scores >= score].mean() for score in scores[targets == 1]])


def held_out(scores_df):
    return scores_df.where("split_name = 'test'").toPandas()


@pytest.fixture(scope="module")
def examples(spark, medium_tables):
    return questions.build_hospitalization_examples(
        read_table(spark, medium_tables, "dataset_rows")
    )


@pytest.fixture(scope="module")
def baseline_pr_auc(spark, medium_tables):
    return pr_auc(held_out(models.baseline_risk_scores(spark, medium_tables)))


@pytest.fixture(scope="module")
def trained(examples, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return training.train_alert_model(examples, model_dir), model_dir


def test_selects_decision_threshold_per_policy(spark):
    rows = (
        [(0.9, 1)] * 7
        + [(0.5, 1)]
        + [(0.5, 0)] * 6
        + [(0.2, 1)] * 2
        + [(0.2, 0)] * 30
        + [(0.1, 0)] * 9
    )
    curve_df = evaluation.precision_recall_curve(
        make_df(spark, rows, "score double, target int")
    )
    assert values(
        evaluation.select_decision_thresholds(curve_df),
        "policy",
        "threshold",
        "cost_eur",
        "goals_met",
    ) == [
        ("best_f1", 0.9, 90_000, False),
        ("least_cost", 0.2, 1_080, False),
        ("recall_target", 0.5, 60_180, True),
    ]
    low_fn_cost_goals = evaluation.AlertGoals(min_recall=0.7, missed_case_eur=1)
    assert (
        values(
            evaluation.select_decision_thresholds(curve_df, low_fn_cost_goals),
            "threshold",
        )
        == [(0.9,)] * 3
    )


def test_logistic_coefficients_match_newtons_method(spark, medium_tables):
    dataset_df = read_table(spark, medium_tables, "dataset_rows").withColumn(
        "nb_reactions", F.lit(3)
    )
    labelled_pdf = dataset_df.where(F.col(TARGET).isin(0, 1)).toPandas()
    imputed_pdf = (
        labelled_pdf[list(PREDICTORS)]
        .astype(float)
        .apply(lambda column: column.fillna(column.mean()))
    )
    x = np.column_stack(
        [
            ((imputed_pdf - imputed_pdf.mean()) / imputed_pdf.std()).fillna(0),
            np.ones(len(labelled_pdf)),
        ]
    )
    y = labelled_pdf[TARGET].to_numpy(float)
    weights = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    ridge = np.diag([2 * REG_PARAM] * len(PREDICTORS) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + ridge,
            x.T @ (weights * (p - y)) + ridge @ beta,
        )
    expected = dict(zip((*PREDICTORS, "intercept"), beta))
    assert dict(values(logistic_coefficients(dataset_df))) == pytest.approx(
        expected, abs=1e-6
    )


def test_single_class_dataset_yields_no_coefficients_and_constant_score(spark, output):
    dataset_df = make_dataset_df(spark, *[{"nb_drugs": n} for n in range(6)])
    assert logistic_coefficients(dataset_df).isEmpty()
    scores_df = training.train_alert_model(
        questions.build_hospitalization_examples(dataset_df), output
    )
    assert values(scores_df, "score", "predicted") == [(0.0, 0)] * 6


def test_classifier_beats_baseline_and_reports_test_metrics(
    spark, trained, baseline_pr_auc
):
    scores_df, model_dir = trained
    test_pdf = held_out(scores_df)
    assert roc_auc(test_pdf) >= 0.80 and pr_auc(test_pdf) >= baseline_pr_auc
    metrics = Outputs(spark, model_dir).read("test_metrics").first()
    assert [metrics.roc_auc, metrics.pr_auc] == pytest.approx(
        [roc_auc(test_pdf), pr_auc(test_pdf)]
    )
    assert metrics.recall_value == pytest.approx(
        test_pdf.predicted[test_pdf.target == 1].mean()
    )
    assert metrics.precision_value == pytest.approx(
        test_pdf.target[test_pdf.predicted == 1].mean()
    )


def test_selects_highest_threshold_meeting_recall_target(trained):
    positives_pdf = trained[0].where("split_name = 'train' AND target = 1").toPandas()
    assert (
        (positives_pdf.score > positives_pdf.threshold).mean()
        < 0.80
        <= positives_pdf.predicted.mean()
    )


def test_held_out_targets_do_not_leak_into_training(examples, trained):
    flipped_df = examples.withColumn(
        "target", F.expr("if(split_name = 'test', 1 - target, target)")
    )
    assert training.fit_alert_model(flipped_df).threshold == pytest.approx(
        trained[0].first().threshold
    )


def test_saved_model_scores_missing_unseen_and_extreme_values(spark, trained):
    missing_ages = [{"patient_age": None}, {"patient_age": float("nan")}]
    row_overrides = [
        dict.fromkeys(DATASET_COLUMNS),
        {"country": "unseen"},
        *missing_ages,
    ]
    df = make_dataset_df(
        spark, *row_overrides, {"nb_drugs": 900}, {"nb_drugs": 2**31 - 1}
    )
    scores = [
        score
        for _, score in values(
            training.load_model(spark, trained[1]).score(df), "row_id", "score"
        )
    ]
    assert (
        all(0 < score < 1 for score in scores)
        and scores[2] == scores[3]
        and scores[4] == scores[5]
    )


def test_category_values_are_escaped_in_pipeline_sql(spark):
    # Synthetic category codes that would break a SQL statement if left unescaped.
    codes = ["a'b", "back\\", "__THIS__", "${spark.app.name}", "", "é😀\n"]
    df = make_dataset_df(
        spark, *[{"country": code, TARGET: 1} for code in codes], {}, {}
    )
    feature_columns = questions.HOSPITALIZATION_INPUTS
    model = classifier.fit_classifier(
        deduplicate_with_weights(
            df.withColumn("target", F.col(TARGET)), feature_columns
        ),
        feature_columns,
    )
    scores = dict(
        values(
            model.score(df.union(make_dataset_df(spark, {"country": "unseen"}))),
            "country",
            "score",
        )
    )
    assert all(scores[code] > scores["unseen"] for code in codes)


def test_learns_signal_from_fiftieth_most_frequent_route(spark):
    routes = [route for route in range(50) for _ in range(70 - route)]
    df = make_dataset_df(
        spark,
        *[
            {"route_of_admin": f"{route:03d}", TARGET: int(route == 49)}
            for route in routes
        ],
    )
    df = df.unionByName(make_dataset_df(spark, *[{"route_of_admin": ""}] * 20))
    examples_df = deduplicate_with_weights(
        df.withColumn("target", F.col(TARGET)), questions.HOSPITALIZATION_INPUTS
    )
    scored_df = classifier.fit_classifier(
        examples_df, questions.HOSPITALIZATION_INPUTS
    ).score(examples_df)
    *_, (second_score, _), (top_score, top_route) = values(
        scored_df, "score", "route_of_admin"
    )
    assert top_route == "049" and top_score > 10 * second_score


def test_newly_fitted_models_score_in_session_with_observations(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    df = make_dataset_df(session, {}, {TARGET: 1, "nb_drugs": 3}).withColumn(
        "target", F.col(TARGET)
    )
    feature_columns = questions.HOSPITALIZATION_INPUTS
    for model in classifier.fit_classifiers(
        deduplicate_with_weights(df, feature_columns),
        feature_columns,
        training.CANDIDATE_CLASSIFIERS,
    ):
        assert len(values(model.score(df), "score")) == 2


def test_model_selection_saves_candidate_with_best_pr_auc(
    spark, examples, baseline_pr_auc, output
):
    scores_pdf = training.select_model(examples, output).toPandas()
    for _, candidate_pdf in scores_pdf.groupby("model_no"):
        assert candidate_pdf.pr_auc.to_numpy() == pytest.approx(pr_auc(candidate_pdf))
    selected_pdf = scores_pdf[scores_pdf.selected].sort_values("row_id")
    assert scores_pdf.model_no.nunique() == 3 and len(scores_pdf) == 3 * len(
        selected_pdf
    )
    assert selected_pdf.pr_auc.min() == scores_pdf.pr_auc.max() >= baseline_pr_auc
    reloaded_pdf = held_out(
        training.load_model(spark, output).score(examples)
    ).sort_values("row_id")
    assert list(reloaded_pdf.score) == list(selected_pdf.score)


def test_temporal_cross_validation_meets_minimum_metrics_per_year(spark, medium_tables):
    folds_pdf = models.temporal_cross_validation(spark, medium_tables).toPandas()
    year_counts_df = (
        read_table(spark, medium_tables, "safety_reports")
        .groupBy(F.year("receivedate"))
        .count()
        .dropna()
    )
    assert (
        sorted(folds_pdf.fold_year.value_counts().items()) == values(year_counts_df)[1:]
    )
    for _, fold in folds_pdf.groupby("fold_year"):
        f1 = (
            2
            * (fold.predicted * fold.target).sum()
            / (fold.predicted.sum() + fold.target.sum())
        )
        assert fold.fold_f1.to_numpy() == pytest.approx(f1) and set(fold.goal_met) == {
            f1 >= 0.60
        }
        assert fold.threshold.nunique() == 1 and roc_auc(fold) >= 0.75 and f1 >= 0.40


def test_skips_fold_unless_training_years_contain_both_classes(spark, output):
    dataset_df = make_dataset_df(spark, {}, {TARGET: 1}).withColumnRenamed(
        "row_id", "report_id"
    )
    dated_df = dataset_df.withColumn(
        "receivedate", F.expr("make_date(2021 + int(report_id), 1, 1)")
    )
    assert training.validate_over_time(dated_df, output).isEmpty()


@pytest.mark.parametrize(
    "query, least_auc",
    [(models.predict_death, 0.70), (models.predict_professional_reporter, 0.65)],
)
def test_death_and_reporter_models_meet_minimum_roc_auc(
    spark, medium_tables, query, least_auc
):
    scores_df = query(spark, medium_tables)
    assert (
        scores_df.where("score BETWEEN 0 AND 1").count()
        == read_table(spark, medium_tables, "safety_reports").count()
    )
    assert roc_auc(held_out(scores_df)) >= least_auc


def test_streaming_scores_match_batch_scores(spark, medium_tables, trained):
    stream_pdf = (
        streams.stream_triage_scores(spark, medium_tables)
        .orderBy("report_id")
        .toPandas()
    )
    enriched_df = inputs.load_enriched_reports(spark, medium_tables, *DATASET_COLUMNS)
    batch_pdf = (
        training.load_model(spark, trained[1])
        .score(enriched_df)
        .orderBy("report_id")
        .toPandas()
    )
    assert stream_pdf.score.to_numpy() == pytest.approx(batch_pdf.score.to_numpy())
    assert (
        list(stream_pdf.alert) == list(stream_pdf.score >= stream_pdf.threshold)
        and roc_auc(stream_pdf) >= 0.80
    )
