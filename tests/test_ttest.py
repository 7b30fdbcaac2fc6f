"""Tests for the segmented t-test with custom column names and arm labels."""

from __future__ import annotations

import math

import pytest

from liftlab.operators.ttest import lift_verdict, segmented_ttest
from tests.support import make_df

# Each case is (target sample, control sample, t_stat, dof, p_value, has_lift).
CASES = {
    "positive": ([2, 4, 6, 8, 10], [1, 2, 3, 4, 5], 1.897366596, 8, 0.094349773, False),
    "lift": ([11, 12, 13], [1, 2, 3], 12.247448714, 4, 0.000255217, True),
    "loss": ([1, 2, 3], [11, 12, 13], -12.247448714, 4, 0.000255217, False),
    "pooled": ([10, 30], [1, 2, 3, 4, 5, 6], 3.356414343, 6, 0.015297368, True),
    "one value": ([5, None, math.nan], [1, 2, 3], 2.598076211, 2, 0.121689934, False),
    "far from zero": (
        [1e9 + 2, 1e9 + 4],
        [1e9, 1e9 + 2],
        1.414213562,
        2,
        0.292893219,
        False,
    ),
    "equal constants": ([0.1] * 3, [0.1] * 7, None, 8, None, False),
    "unequal constants": ([0.3] * 3, [0.1] * 7, math.inf, 8, 0, True),
    "no freedom": ([1], [2], None, 0, None, False),
    "one arm": ([1, 2], [], None, None, None, False),
}


@pytest.fixture
def units(spark):
    rows = [
        (case, variant, value)
        for case, (target_sample, control_sample, *_) in CASES.items()
        for variant, values in (
            (1, target_sample),
            (0, control_sample),
            (7, [99]),
            (None, [99]),
        )
        for value in values
    ]
    rows += [(None, variant % 2, variant) for variant in range(6)]
    return make_df(spark, rows, "`test case` string, variant int, `basket size` double")


def verdicts(units, target, control, alpha=0.05):
    ttest_df = segmented_ttest(
        units, "test case", ["basket size"], "variant", target, control
    )
    return {row["test case"]: row for row in lift_verdict(ttest_df, alpha).collect()}


def test_matches_known_results(units):
    results = verdicts(units, target=1, control=0)
    for case, (_, _, *expected) in CASES.items():
        row = results[case]
        assert [row.t_stat, row.dof, row.p_value, row.has_lift] == pytest.approx(
            expected, abs=1e-9
        )
    assert (results[None].n_target, results[None].n_control, results[None].t_stat) == (
        0,
        0,
        None,
    )


def test_swapping_arms_negates_t_stat_and_preserves_p_value(units):
    original = verdicts(units, 1, 0)
    swapped = verdicts(units, 0, 1)
    for case, row in original.items():
        negated_t_stat = None if row.t_stat is None else -row.t_stat
        assert swapped[case].t_stat == pytest.approx(negated_t_stat)
        assert swapped[case].p_value == pytest.approx(row.p_value)
    assert swapped["loss"].has_lift


def test_significance_level_is_configurable(units):
    assert verdicts(units, 1, 0, alpha=0.1)["positive"].has_lift
