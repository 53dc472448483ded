"""Tests for model optimality conditions and performance on held-out customers."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from tests.builders import change, customer, write_tables
from tests.support import collect_multiset, values
from tierhouse.jobs import models
from tierhouse.jobs.inputs import (
    CHANGES_TABLE,
    SILVER_INPUT_TABLE,
    input_path,
    read_input,
)
from tierhouse.jobs.registry import discover_jobs
from tierhouse.jobs.streams import stream_churn_scoring
from tierhouse.learning.churn_model import ChurnModel
from tierhouse.learning.design import FitLimits
from tierhouse.learning.factors import fit_hazards, fit_logistic
from tierhouse.learning.scoring import load_current_model, save_model
from tierhouse.learning.segments import with_segment
from tierhouse.learning.traits import build_training_profiles
from tierhouse.learning.validation import (
    cross_validate,
    evaluate_predictions,
    with_fold,
)
from tierhouse.plans.subscribers import (
    CHANGE_SCHEMA,
    MEASURE_COLUMNS,
    SERVICE_COLUMNS,
    SILVER_SCHEMA,
)
from tierhouse.runtime import TooManyRowsError
from tierhouse.streaming.sinks import ChurnScoringSink


@pytest.fixture(params=["data_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name=SILVER_INPUT_TABLE):
    pdf = pd.read_parquet(input_path(data_dir, name))
    return pdf.assign(
        label=pdf.churn.str.strip(" ").str.lower().map({"yes": 1, "no": 0})
    )


def roc_auc(labels, scores):
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    u_statistic = (
        ranks[is_positive].sum() - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


def contract_baseline_auc(labelled):
    return roc_auc(
        labelled.label,
        labelled.groupby("contract", dropna=False).label.transform("mean"),
    )


def design_matrix(pdf, terms):
    numeric_terms = {
        "intercept": np.ones(len(pdf)),
        "tenure": pdf.tenure / 12,
        "monthlycharges": pdf.monthlycharges / 100,
        "issenior": pdf.issenior,
    }

    def get_term_values(term):
        name, _, level = term.partition("=")
        return numeric_terms[term] if term in numeric_terms else pdf[name] == level

    return np.column_stack([np.asarray(get_term_values(term), float) for term in terms])


def indicator_names(pdf, *columns):
    return {f"{name}={level}" for name in columns for level in pdf[name].dropna()}


def distance_to_optimum_bound(loss_gradient, weights):
    """Bound the distance to the optimum using the gradient of the ridge-penalised objective."""
    return np.linalg.norm(loss_gradient + 2 * models.RIDGE_PENALTY * weights) / (
        2 * models.RIDGE_PENALTY
    )


def hazard_gradient(x, weights, times, labels):
    risk = np.exp(x @ weights)
    risk_set_means = {
        time: np.average(x[times >= time], 0, risk[times >= time])
        for time in set(times)
    }
    return sum(risk_set_means[times[i]] - x[i] for i in np.flatnonzero(labels)) / len(x)


def test_logistic_weights_minimise_penalised_loss(spark, filled_dir):
    fit = models.churn_logistic_fit(spark, filled_dir).toPandas()
    pdf = table(filled_dir).dropna(subset="label")
    indicators = indicator_names(pdf, "contract", "internetservice", "paymentmethod")
    assert (
        set(fit.term)
        == {"intercept", "tenure", "monthlycharges", "issenior"} | indicators
    )
    x = design_matrix(pdf, fit.term)
    weights = fit.weight.to_numpy()
    assert list(fit.customers) == list(np.count_nonzero(x, axis=0))
    residuals = 1 / (1 + np.exp(-x @ weights)) - pdf.label.to_numpy()
    penalised_weights = np.where(fit.term == "intercept", 0, weights)
    assert (
        distance_to_optimum_bound(x.T @ residuals / len(x), penalised_weights) < 0.001
    )


def test_hazard_weights_minimise_penalised_loss(spark, filled_dir):
    fit = models.churn_hazard_fit(spark, filled_dir).toPandas()
    pdf = table(filled_dir).dropna(subset="label")
    indicators = indicator_names(pdf, "contract", "internetservice")
    assert set(fit.term) == {"monthlycharges", "issenior"} | indicators
    x = design_matrix(pdf, fit.term)
    weights = fit.weight.to_numpy()
    times = pdf.tenure.to_numpy()
    assert list(fit.customers) == list(np.count_nonzero(x, axis=0))
    assert (
        distance_to_optimum_bound(
            hazard_gradient(x, weights, times, pdf.label), weights
        )
        < 0.001
    )


def test_high_cardinality_fits_converge_and_exceeding_max_terms_raises(spark):
    rng = np.random.default_rng(0)
    shop = rng.integers(1_500, size=5_000)
    tenure = rng.integers(6, size=5_000)
    churned = rng.random(5_000) < 0.1 + 0.7 * (shop % 3 == 0)
    pdf = pd.DataFrame({"shop": shop.astype(str), "town": (shop // 2).astype(str)})
    input_df = spark.createDataFrame(pdf.assign(tenure=tenure, churned=churned))
    fit_args = [], ["shop", "town"], models.RIDGE_PENALTY

    fit = fit_logistic(input_df, "churned", *fit_args).toPandas()
    pdf = pdf.astype("category").assign(tenure=0, monthlycharges=0, issenior=0)
    x = design_matrix(pdf, fit.term)
    weights = fit.weight.to_numpy()
    gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - churned) / len(x)
    assert len(fit) > 2_000
    assert (
        distance_to_optimum_bound(
            gradient, np.where(fit.term == "intercept", 0, weights)
        )
        < 0.001
    )

    fit = fit_hazards(input_df, "churned", "tenure", *fit_args).toPandas()
    x = design_matrix(pdf, fit.term)
    weights = fit.weight.to_numpy()
    assert (
        distance_to_optimum_bound(hazard_gradient(x, weights, tenure, churned), weights)
        < 0.001
    )
    with pytest.raises(TooManyRowsError):
        fit_logistic(input_df, "churned", *fit_args, FitLimits(max_terms=100))


def test_rare_predictive_value_in_high_cardinality_feature_affects_score(spark, frame):
    common_rows = [
        customer(
            f"C{n}", paymentmethod=f"P{n % 5_000}", churn="No" if n // 5_000 else "Yes"
        )
        for n in range(20_000)
    ]
    rare_rows = [customer(f"R{n}", paymentmethod="Rare", churn="Yes") for n in range(3)]
    customers = frame(common_rows + rare_rows, SILVER_SCHEMA).repartition(4)
    model = ChurnModel.train(build_training_profiles(customers))
    assert len(model.scorecard.weights_of("paymentmethod")) == 5_001
    scores = dict(model.score(customers).select("customerid", "probability").collect())
    assert scores["R0"] == max(scores.values()) > scores["C0"] + 0.01


def test_auc_distinguishes_nearly_equal_probabilities(frame):
    rows = [(1, 0, 0.5), (1, 1, 0.5 + 1e-12), (1, 1, 0.5)]
    scores = frame(rows, "fold int, label int, probability double")
    assert values(
        evaluate_predictions(scores, ["fold"], F.col("label"), F.lit(1)), "auc"
    ) == [0.75]


def test_expected_charges_match_least_squares_fit(spark, filled_dir):
    pdf = table(filled_dir)
    features = pdf[["contract", "internetservice", *SERVICE_COLUMNS]]
    x = pd.get_dummies(features, dummy_na=True).to_numpy(float)
    expected = pd.Series(x @ np.linalg.lstsq(x, pdf.monthlycharges)[0], pdf.customerid)
    fit = models.expected_charges(spark, filled_dir).toPandas().set_index("customerid")
    assert len(fit) == len(pdf)
    assert (fit.expected_charge - expected).abs().max() < 0.005
    assert (fit.excess == fit.monthlycharges - fit.expected_charge).all()


def test_segments_converge_to_compact_clusters(spark, filled_dir):
    pdf = table(filled_dir).merge(
        models.customer_segments(spark, filled_dir).toPandas()
    )
    raw = pdf[list(MEASURE_COLUMNS)].to_numpy(float)
    points = (raw - raw.mean(0)) / raw.std(0)
    centres = pdf[["centre_tenure", "centre_monthly", "centre_total"]].to_numpy()
    scaled_centres = (centres - raw.mean(0)) / raw.std(0)
    distances = np.linalg.norm(points - scaled_centres, axis=1)
    assert sorted(set(pdf.segment)) == [1, 2, 3, 4, 5, 6]
    for segment in range(1, 7):
        (centre,) = np.unique(scaled_centres[pdf.segment == segment], axis=0)
        assert np.linalg.norm(points[pdf.segment == segment].mean(0) - centre) <= 0.01
        assert (distances <= np.linalg.norm(points - centre, axis=1) + 1e-6).all()
    assert (distances**2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_up_to_k_distinct_points_get_separate_segments(frame, distinct):
    rows = (
        [(0.1, 7)] * 500 + [(float(x), 7) for x in range(1, distinct)] + [(math.inf, 7)]
    )
    assignments = collect_multiset(
        with_segment(frame(rows, "x double, same int"), ["x", "same"], 6).select(
            "x", "segment"
        )
    )
    assert sorted(segment for _, segment in assignments) == list(range(1, distinct + 1))


def test_scores_are_calibrated_and_beat_contract_baseline(spark, data_dir):
    pdf = table(data_dir).merge(
        models.churn_scores(spark, data_dir).toPandas(), how="left"
    )
    labelled = pdf.dropna(subset="label")
    assert pdf.probability.between(0, 1).all()
    assert pdf.churned.equals(pdf.label)
    assert labelled.probability.mean() == pytest.approx(labelled.label.mean(), abs=0.01)
    assert (
        roc_auc(labelled.label, labelled.probability)
        > contract_baseline_auc(labelled) + 0.03
    )


def test_held_out_scores_beat_contract_baseline(spark, data_dir):
    labelled = table(data_dir).dropna(subset="label")
    scores = models.churn_cross_validation(spark, data_dir)
    pdf = labelled.merge(scores.toPandas(), how="outer", validate="1:1")
    assert len(pdf) == len(labelled)
    assert pdf.fold.value_counts(normalize=True).between(0.15, 0.25).sum() == 5
    assert roc_auc(pdf.label, pdf.probability) > contract_baseline_auc(pdf) + 0.03
    for metrics in evaluate_predictions(
        scores, ["fold"], F.col("churned"), F.lit(1)
    ).collect():
        fold = pdf[pdf.fold == metrics.fold]
        assert metrics.auc == pytest.approx(
            roc_auc(fold.label, fold.probability), abs=1e-12
        )


def test_top_decile_has_highest_lift_and_deciles_are_calibrated(spark, data_dir):
    deciles = models.churn_lift(spark, data_dir).toPandas().sort_values("decile")
    assert list(deciles.decile) == list(range(1, 11))
    assert deciles.customers.sum() == table(data_dir).label.count()
    assert np.average(deciles.lift, weights=deciles.customers) == pytest.approx(1)
    assert deciles.lift.iloc[0] == deciles.lift.max() > 2
    assert (deciles.predicted_rate - deciles.churn_rate).abs().max() < 0.05


def test_cross_validation_does_not_leak_held_out_labels(spark, awkward_dir):
    def get_first_fold_scores(customers):
        scores = cross_validate(customers, folds=2).where("fold = 1")
        return dict(scores.select("customerid", "probability").collect())

    customers = with_fold(read_input(spark, awkward_dir, SILVER_INPUT_TABLE), 2).where(
        "churn IN ('Yes', 'No')"
    )
    relabelled = customers.withColumn("churn", F.expr("if(fold = 1, 'Yes', churn)"))
    assert get_first_fold_scores(relabelled) == pytest.approx(
        get_first_fold_scores(customers)
    )


def test_selects_model_with_lowest_validation_loss(spark, data_dir):
    report = models.churn_model_selection(spark, data_dir).toPandas()
    (best,) = report[report.selected].itertuples()
    assert best.validation_log_loss == report.validation_log_loss.min()
    assert best.test_auc > contract_baseline_auc(table(data_dir).dropna(subset="label"))


def test_training_partition_size_is_bounded(spark):
    partition_sizes = []

    class NaiveBayesSpy(NaiveBayes):
        def _fit(self, df):
            partition_sizes.extend(
                values(df.groupBy(F.spark_partition_id()).count(), "count")
            )
            return super()._fit(df)

    profiles = spark.range(500_000, numPartitions=1).selectExpr(
        "array(string(id % 7)) AS traits", "double(id % 2) AS label", "1L AS customers"
    )
    ChurnModel.train(profiles, NaiveBayesSpy())
    assert sum(partition_sizes) == 500_002
    assert max(partition_sizes) <= 50_000


def test_churn_reasons_are_customer_features_ranked_by_effect(spark, data_dir):
    reasons = models.churn_reasons(spark, data_dir).toPandas().merge(table(data_dir))
    assert (reasons.probability >= 0.5).all()
    assert (reasons.effect > 0).all()
    for _, customer_reasons in reasons.sort_values("effect", ascending=False).groupby(
        "customerid"
    ):
        assert list(customer_reasons.reason_no) == [1, 2, 3]
    contract_reasons = reasons[reasons.attribute_name == "contract"]
    assert (contract_reasons.attribute_value == contract_reasons.contract).all()
    assert contract_reasons.attribute_value.mode()[0] == "Monthly"


@pytest.mark.parametrize("naive_bayes", [False, True])
def test_saved_model_matches_pipeline_scores_in_batch_and_streaming(
    spark, lake, frame, awkward_dir, naive_bayes
):
    customers = read_input(spark, awkward_dir, SILVER_INPUT_TABLE)
    profiles = build_training_profiles(customers, keep=["customerid"])
    model = ChurnModel.train(profiles, NaiveBayes() if naive_bayes else None)
    save_model(lake.gold, model)
    loaded_model = load_current_model(lake.gold)
    expected = dict(
        model.score_profiles(profiles).select("customerid", "probability").collect()
    )
    scored = loaded_model.score(customers).collect()
    actual = {
        row.customerid: row.probability for row in scored if row.customerid in expected
    }
    assert actual == pytest.approx(expected)

    edge_case = change(
        2, None, None, tenure=None, monthlycharges=math.nan, contract="Unheard of"
    )
    changes = frame([change(1, "A", 1), edge_case], CHANGE_SCHEMA)
    sink = ChurnScoringSink(lake, loaded_model)
    sink.load(changes)
    sink.load(changes)
    assert values(sink.read(), "probability") == values(
        model.score(changes), "probability"
    )


def test_stream_scores_each_change_once_and_meets_auc_threshold(spark, data_dir):
    changes = (
        table(data_dir, CHANGES_TABLE)
        .query("not is_delete")
        .drop_duplicates("change_id")
    )
    scores = stream_churn_scoring(spark, data_dir).toPandas()
    assert sorted(scores.change_id) == sorted(changes.change_id)
    assert scores.probability.between(0, 1).all()
    labelled = changes.merge(scores, on="change_id").dropna(subset="label")
    assert roc_auc(labelled.label, labelled.probability) > 0.7


@pytest.mark.parametrize(
    "size", [0, 12], ids=["no customers", "alike customers of one label"]
)
@pytest.mark.parametrize("name", discover_jobs(models))
def test_models_handle_empty_or_constant_training_data(
    spark, tmp_path, data_dir, name, size
):
    input_dir = write_tables(
        tmp_path,
        {SILVER_INPUT_TABLE: [customer(f"C{n}") for n in range(size)]},
        data_dir,
    )
    result = discover_jobs(models)[name](spark, input_dir).toPandas()
    if name == "churn_model_selection":
        assert result.selected.sum() == 1
    elif name in ("churn_logistic_fit", "churn_hazard_fit", "churn_reasons"):
        assert result.empty
    elif name == "churn_lift":
        assert result.customers.sum() == size
    else:
        assert len(result) == size
        assert result.notna().all(axis=None)
