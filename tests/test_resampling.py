"""Tests for bootstrap, permutation and stratified assignment, using brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pytest

from liftlab.operators.design import stratified_assignment
from liftlab.operators.draws import resample_block_sums, hypergeometric, allocate_draws
from liftlab.operators.resampling import bootstrap_interval, permutation_test
from liftlab.plans import design, verdicts
from liftlab.sources.store import VersionedTable
from tests.support import assert_same_rows, make_df, run_reference_sql, to_sorted_tuples

BRUTE_FORCE_DRAWS = 20_000


def make_synthetic_samples():
    rng = np.random.default_rng(5)
    return {
        "many values": (rng.lognormal(3.02, 1, 1500), rng.lognormal(3, 1, 1200)),
        "many ties": (rng.poisson(2.1, 900), rng.poisson(2, 1100)),
        "outlier": (np.append(rng.normal(50, 5, 39), 9000), rng.normal(50, 5, 30)),
        "constant": (np.full(40, 0.1), np.full(70, 0.1)),
        "too small": (np.arange(29), np.arange(100)),
        "one arm": (np.arange(50), np.arange(0)),
    }


def samples_to_df(spark, samples):
    rows = [
        (name, arm, float(value))
        for name, pair in samples.items()
        for arm, values in zip(("target", "control"), pair)
        for value in values
    ]
    return make_df(spark, rows, "name string, is_target string, value double")


def collect_gmv_samples(tables_dir):
    rows = run_reference_sql("tested_lists", tables_dir).to_pylist()
    return {
        row["customer_categorization"]: (
            np.array(row["a"] or []),
            np.array(row["b"] or []),
        )
        for row in rows
        if row["metric"] == "gmv_per_user"
    }


def iter_validated_resampled_rows(result, samples):
    """Validate sample sizes, mean differences and nulls, and yield the resampled rows."""
    rows = {row[0]: row for row in result.collect()}
    assert rows.keys() == {
        name for name, (a, b) in samples.items() if len(a) and len(b)
    }
    for name, row in rows.items():
        a, b = samples[name]
        assert row[1:4] == pytest.approx((len(a), len(b), a.mean() - b.mean()))
        assert (row[-1] is None) == (min(len(a), len(b)) < 30)
        if row[-1] is not None:
            yield row, a, b


def check_bootstrap(result, samples):
    rng = np.random.default_rng(0)
    for row, a, b in iter_validated_resampled_rows(result, samples):
        differences = [
            rng.choice(a, len(a)).mean() - rng.choice(b, len(b)).mean()
            for _ in range(BRUTE_FORCE_DRAWS)
        ]
        std_error = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        expected = np.percentile(differences, [2.5, 97.5])
        assert [row.ci_low, row.ci_high] == pytest.approx(
            expected, abs=0.25 * std_error + 1e-9
        )


def check_permutation(result, samples):
    rng = np.random.default_rng(0)
    for row, a, b in iter_validated_resampled_rows(result, samples):
        pooled, n_extreme = np.append(a, b), 0
        for _ in range(BRUTE_FORCE_DRAWS):
            rng.shuffle(pooled)
            mean_diff = pooled[: len(a)].mean() - pooled[len(a) :].mean()
            n_extreme += abs(mean_diff) >= abs(row.difference) - 1e-9
        expected_p = n_extreme / BRUTE_FORCE_DRAWS
        assert 0 < row.p_value <= 1
        assert abs(row.p_value - expected_p) <= 0.002 + 4 * math.sqrt(
            expected_p * (1 - expected_p) / 2000
        )


@pytest.mark.parametrize(
    "method, check",
    [(bootstrap_interval, check_bootstrap), (permutation_test, check_permutation)],
)
def test_resampling_is_accurate_and_deterministic_for_a_seed(spark, method, check):
    samples = samples_to_df(spark, make_synthetic_samples())
    result = method(samples, ["name"])
    check(result, make_synthetic_samples())
    assert_same_rows(
        method(samples.repartition(5).sortWithinPartitions("value"), ["name"]), result
    )
    assert to_sorted_tuples(
        method(samples, ["name"], seed=2).drop("difference")
    ) != to_sorted_tuples(result.drop("difference"))


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_resampling_queries_match_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    check_bootstrap(
        verdicts.bootstrap_lift_interval(spark, tables_dir),
        collect_gmv_samples(tables_dir),
    )
    check_permutation(
        verdicts.permutation_test(spark, tables_dir), collect_gmv_samples(tables_dir)
    )


@pytest.mark.parametrize("replace", [True, False])
def test_draws_across_blocks_sum_to_sample_size(replace):
    blocks = [np.array([1]), np.array([1, 2, 1]), np.array([500, 40]), np.array([3])]
    sizes = np.array([block.sum() for block in blocks])
    total_draws = sum(
        resample_block_sums(
            np.ones(len(block)), block, sizes, block_index, 200, 9, 50, replace
        )
        for block_index, block in enumerate(blocks)
    )
    assert (total_draws == 200).all()


def test_allocate_draws_has_expected_mean_and_variance_for_large_population():
    sizes = np.array([4 * 10**9, 6 * 10**9])
    draws = np.full(4000, 5 * 10**9)
    first, second = allocate_draws(
        np.random.default_rng(1), sizes, draws, replace=False
    )
    assert (first + second == draws).all()
    assert first.mean() == pytest.approx(2e9, abs=2000)
    assert first.var() == pytest.approx(5e9 * 0.4 * 0.6 * 0.5, rel=0.1)


def test_hypergeometric_matches_exact_pmf_when_population_is_split(monkeypatch):
    monkeypatch.setattr("liftlab.operators.draws._HYPERGEOMETRIC_LIMIT", 3)
    draws = hypergeometric(np.random.default_rng(1), 5, 7, np.full(100_000, 4))
    pmf = [math.comb(5, k) * math.comb(7, 4 - k) / math.comb(12, 4) for k in range(5)]
    assert np.bincount(draws) / len(draws) == pytest.approx(pmf, abs=0.005)


def test_stratified_assignment_is_balanced_and_random(spark, many_partitions):
    sizes = {"hot": 1001, "pair": 2, "alone": 1, None: 7}
    rows = [
        (f"{name}{i:04d}", name) for name, size in sizes.items() for i in range(size)
    ]
    customers = make_df(spark, rows, "customer_id string, status string")
    assigned = stratified_assignment(customers, "status")
    assert_same_rows(
        stratified_assignment(customers.repartition(3), "status"), assigned
    )
    first = to_sorted_tuples(assigned)
    second = to_sorted_tuples(stratified_assignment(customers, "status", seed=2))
    for name, size in sizes.items():
        arms = [arm for _, status, n, arm in first if (status, n) == (name, size)]
        assert (
            len(arms) == size
            and abs(arms.count("target") - arms.count("control")) == size % 2
        )
    assert 0.4 < np.mean([a[3] == b[3] for a, b in zip(first, second)]) < 0.6
    assert 0.4 < np.mean([a[3] == b[3] for a, b in zip(first, first[1:])]) < 0.6


def test_assignments_cover_watchlist_and_are_persisted(spark, odd_tables, tmp_path):
    assigned = design.stratified_assignment(spark, odd_tables, output=str(tmp_path))
    watchlist = run_reference_sql("churn_watchlist", odd_tables).select(
        ["customer_id", "status"]
    )
    assert_same_rows(assigned.select("customer_id", "status"), watchlist)
    stored = VersionedTable(spark, f"{tmp_path}/ab_test_ref").read()
    assert_same_rows(stored, assigned.select("customer_id", "is_target"))
