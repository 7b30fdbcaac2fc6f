"""Tests that evaluate models on held-out outcomes or against a local reference implementation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftlab.operators import evaluation, forecasts
from liftlab.operators.clustering import behaviour_clusters
from liftlab.operators.orders import filter_orders_before
from liftlab.operators.regression import ORDERING_TERMS, logistic_regression
from liftlab.operators.subgroups import discover_subgroups
from liftlab.operators.uplift import score_coupon_uplift
from liftlab.plans import models
from liftlab.plans.catalog import QUERIES
from liftlab.plans.marketplace import MODEL_CUTOFF, Marketplace
from tests.support import assert_same_rows, make_df, run_reference_sql

MODEL_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == models.__name__
]


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, labels):
    n_positive = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * (len(scores) - n_positive))


def make_synthetic_customers(spark, effect):
    """Generate customers whose treatment effect, in orders, is the SQL expression ``effect``."""
    return spark.range(8000).selectExpr(
        "string(id) AS customer_id",
        "if(pmod(hash(id, 1), 2) = 0, 'target', 'control') AS is_target",
        "get(array('Alta', 'Baixa', 'Sul'), pmod(hash(id, 2), 4)) AS city",
        "nullif(pmod(hash(id, 3), 400), 7) AS tenure_days",
        "pmod(hash(id, 4), 9) AS pre_orders",
        "pre_orders * 30D AS pre_gmv",
        f"pre_orders + pmod(hash(id, 5), 5) + if(is_target = 'target', {effect}, 0) AS post_orders",
    )


@pytest.mark.parametrize("tables", ["odd_tables", "uniform_tables", "empty_tables"])
@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_scores_are_finite_on_edge_case_tables(spark, request, name, tables):
    result = to_pandas(QUERIES[name](spark, request.getfixturevalue(tables)))
    for score_col in (
        "churn_probability",
        "predicted_gmv",
        "predicted_uplift",
        "cluster_no",
    ):
        if score_col in result:
            assert np.isfinite(result[score_col]).all()


def test_odds_regression_maximizes_likelihood(spark, sample_tables):
    fit = to_pandas(models.ordering_odds_regression(spark, sample_tables))
    units = run_reference_sql("experiment_units", sample_tables).to_pandas()
    pre_orders = units.pre_orders
    x = np.c_[
        np.ones(len(units)),
        units.is_target == "target",
        np.log1p(pre_orders),
        pre_orders == 0,
    ]
    p = 1 / (1 + np.exp(-x @ fit.coefficient))
    assert list(fit.term) == ["intercept", "target", "log_pre_orders", "no_history"]
    np.testing.assert_allclose(x.T @ ((units.post_orders > 0) - p), 0, atol=1e-8)
    covariance = np.linalg.inv(x.T * (p * (1 - p)) @ x)
    np.testing.assert_allclose(fit.std_error, np.sqrt(np.diag(covariance)), rtol=1e-6)
    np.testing.assert_allclose(fit.odds_ratio, np.exp(fit.coefficient))


@pytest.mark.parametrize(
    "pairs, odds_ratio",
    [
        ([(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1), (1, 1)], 6.0),
        ([(0, 0), (0, 0), (1, 1), (1, 1)], None),
        ([(0, 0), (0, 1), (1, 1), (1, 1)], None),
        ([(1, 0), (1, 1), (1, 1)], None),
        ([(0, 1), (1, 1)], None),
    ],
    ids=["finite", "separated", "half separated", "collinear", "one outcome"],
)
def test_odds_ratio_is_null_without_unique_finite_mle(spark, pairs, odds_ratio):
    fit = logistic_regression(
        make_df(spark, pairs, "x int, y int"), "y = 1", {"one": "1", "x": "x"}
    )
    assert fit.collect()[1].odds_ratio == pytest.approx(odds_ratio)


def test_forecast_outcomes_match_pandas_reference(spark, odd_tables):
    orders = (
        run_reference_sql("timed_orders", odd_tables)
        .to_pandas()
        .dropna(subset="ordered_at")
    )
    orders["age"] = (
        pd.Timestamp(MODEL_CUTOFF) - orders.ordered_at.dt.normalize()
    ).dt.days
    expected_churn, expected_spend = [], []
    for customer_id, group in orders.groupby("customer_id"):
        past = group[group.age > 0]
        future = group[group.age.between(-27, 0)]
        if len(past):
            previous_gmv = past[past.age <= 28].order_total_amount.sum()
            expected_churn.append((customer_id, past.age.min(), future.empty))
            expected_spend.append(
                (customer_id, len(past), previous_gmv, future.order_total_amount.sum())
            )
    assert_same_rows(
        models.churn_risk_model(spark, odd_tables).drop("churn_probability"),
        expected_churn,
    )
    assert_same_rows(
        models.customer_spend_forecast(spark, odd_tables).drop("predicted_gmv"),
        expected_spend,
    )


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_churn_model_matches_recency_auc_and_beats_constant_baseline(
    spark, request, tables
):
    scored = to_pandas(models.churn_risk_model(spark, request.getfixturevalue(tables)))
    recency_auc = roc_auc(scored.days_since_last, scored.churned)
    assert roc_auc(scored.churn_probability, scored.churned) > recency_auc - 0.01
    assert (
        (scored.churn_probability - scored.churned) ** 2
    ).mean() < 0.8 * scored.churned.var()


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_spend_forecast_beats_previous_period_and_constant_baselines(
    spark, request, tables
):
    scored = to_pandas(
        models.customer_spend_forecast(spark, request.getfixturevalue(tables))
    )
    inliers = scored[scored.prior_orders <= 100]
    mse = ((inliers.predicted_gmv - inliers.actual_gmv) ** 2).mean()
    assert (scored.predicted_gmv >= 0).all()
    assert mse < 0.9 * ((inliers.previous_gmv - inliers.actual_gmv) ** 2).mean()
    assert mse < 0.9 * inliers.actual_gmv.var()


@pytest.mark.parametrize("model", [forecasts.churn_risk, forecasts.spend_forecast])
def test_orders_after_cutoff_do_not_leak_into_forecasts(spark, odd_tables, model):
    orders = Marketplace(spark, odd_tables).orders()
    full_df, pre_cutoff_df = (
        model(o, MODEL_CUTOFF)
        for o in (orders, filter_orders_before(orders, MODEL_CUTOFF))
    )
    forecast_cols = ["customer_id", full_df.columns[-1]]
    assert_same_rows(pre_cutoff_df.select(forecast_cols), full_df.select(forecast_cols))


def test_uplift_scores_recover_injected_effect_without_label_leakage(spark):
    units = make_synthetic_customers(spark, "if(tenure_days < 60, 4, 0)")
    scored = to_pandas(score_coupon_uplift(units)).merge(to_pandas(units))
    assert scored[scored.tenure_days < 30].predicted_uplift.mean() > 3
    assert abs(scored[scored.tenure_days > 200].predicted_uplift.mean()) < 0.5
    perturbed = units.withColumn(
        "post_orders", F.expr("if(customer_id = '5', 90, post_orders)")
    )
    rescored = (
        to_pandas(score_coupon_uplift(perturbed))
        .set_index("customer_id")
        .predicted_uplift
    )
    score_diff = rescored - scored.set_index("customer_id").predicted_uplift
    assert score_diff["5"] == 0 and (score_diff != 0).any()


def test_uplift_is_robust_to_high_baseline_and_outlier_account(spark):
    extra_orders = "if(customer_id = '5', 1000000, 110)"
    units = make_synthetic_customers(spark, "20").withColumns(
        {
            name: F.expr(f"{name} + {extra_orders}")
            for name in ("pre_orders", "post_orders")
        }
    )
    scored = to_pandas(score_coupon_uplift(units).filter("customer_id != '5'"))
    assert scored.predicted_uplift.mean() == pytest.approx(20, abs=0.5)
    assert scored.predicted_uplift.std() < 1.5


def test_non_convergence_raises_or_warns(spark):
    units = make_synthetic_customers(spark, "1")
    with pytest.raises(ArithmeticError, match="2 steps"):
        logistic_regression(units, "post_orders > 6", ORDERING_TERMS, max_steps=2)
    customers = units.selectExpr(
        "customer_id",
        "1 + pre_orders AS weeks_since",
        "post_orders AS orders",
        "pre_gmv AS gmv",
    )
    with pytest.warns(UserWarning, match="not settled"):
        behaviour_clusters(customers, max_steps=0)


def test_uplift_ranking_is_comparable_to_signup_date_baseline(spark, large_tables):
    units = run_reference_sql("experiment_units", large_tables).to_pandas()
    scored = units.merge(to_pandas(models.coupon_uplift_model(spark, large_tables)))

    def compute_gain(score_col):
        ranked = scored.sort_values([score_col, "customer_id"], ascending=[False, True])
        halves = ranked[: len(ranked) // 2], ranked[len(ranked) // 2 :]
        top_lift, bottom_lift = (
            half.groupby("is_target").post_orders.mean().diff().target
            for half in halves
        )
        return top_lift - bottom_lift

    assert len(scored) == len(units)
    assert compute_gain("predicted_uplift") > 0.75 * compute_gain("signup_date") > 0


def test_score_deciles_match_pandas_reference(spark, many_partitions):
    rng = np.random.default_rng(2)
    rows = [
        (f"c{n:03d}", rng.choice(["target", "control"]), n % 7, n % 3 == 0, n % 11 / 10)
        for n in range(203)
    ]
    schema = "customer_id string, is_target string, post_orders int, churned boolean, s double"
    score_exprs = ["s AS predicted_uplift", "s AS churn_probability"]
    scored = make_df(spark, rows, schema).selectExpr("*", *score_exprs)
    ranked = to_pandas(scored).sort_values(
        ["s", "customer_id"], ascending=[False, True]
    )
    ranked["band"] = np.arange(203) * 10 // 203 + 1

    def compute_lift(pdf):
        return pdf.groupby("is_target").post_orders.mean().diff().target

    gains, calibration = [], []
    for band, group in ranked.groupby("band"):
        top = ranked[ranked.band <= band]
        arm_sizes = group.is_target.value_counts()
        mean_score = group.s.mean()
        recall = top.churned.sum() / ranked.churned.sum()
        gains.append(
            (
                band,
                arm_sizes.target,
                arm_sizes.control,
                mean_score,
                compute_lift(group),
                compute_lift(top) * len(top),
            )
        )
        calibration.append(
            (
                band,
                len(group),
                group.churned.sum(),
                mean_score,
                group.churned.mean(),
                recall,
            )
        )
    assert_same_rows(evaluation.uplift_gain_curve(scored), gains)
    assert_same_rows(evaluation.churn_score_calibration(scored), calibration)


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_clusters_converge_close_to_best_kmeans_restart(spark, request, tables):
    clusters = to_pandas(
        models.customer_behaviour_clusters(spark, request.getfixturevalue(tables))
    )
    points = np.log(
        np.c_[clusters.weeks_since, 1 + clusters.orders, 1 + clusters.gmv.clip(lower=0)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng, costs = np.random.default_rng(0), []
    for _ in range(15):
        labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels = squared_distances(labels).argmin(axis=1)
        costs.append(squared_distances(labels).min(axis=1).sum())
    model_labels = clusters.cluster_no.to_numpy()
    assert set(model_labels) == set(range(5))
    assert (
        squared_distances(model_labels).argmin(axis=1) == model_labels
    ).mean() > 0.99
    assert squared_distances(model_labels)[
        np.arange(len(model_labels)), model_labels
    ].sum() < 1.05 * min(costs)


def test_no_empty_clusters_when_customers_fall_in_two_grid_cells(spark):
    watchlist = spark.range(600).selectExpr(
        "string(id) AS customer_id",
        "1 AS weeks_since",
        "2L AS orders",
        "if(id % 2 = 0, 10D, 9000D) + id / 1e4 AS gmv",
    )
    clusters = behaviour_clusters(watchlist)
    assert clusters.select("cluster_no").distinct().count() == 5
    assert_same_rows(behaviour_clusters(watchlist.repartition(3)), clusters)


def test_injected_subgroup_is_discovered_and_confirmed(spark):
    units = make_synthetic_customers(
        spark, "if(city = 'Alta' AND tenure_days <= 100, 7, 1)"
    )
    rules = discover_subgroups(units, categories=["city"])
    top_rule = rules.filter("direction = 'higher' AND rule_no = 1").first()
    assert (top_rule.rule, top_rule.confirmed) == (
        "city = Alta and tenure_days <= 100",
        True,
    )
    assert (top_rule.holdout_lift, top_rule.holdout_lift_elsewhere) == pytest.approx(
        (7, 1), abs=1
    )


def test_no_subgroup_is_confirmed_when_lift_is_homogeneous(spark):
    rules = discover_subgroups(
        make_synthetic_customers(spark, "2"), categories=["city"]
    ).collect()
    assert rules and not any(rule.confirmed for rule in rules)
