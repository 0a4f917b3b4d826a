"""Tests for AUC and early stopping, checked against exact and hand-computed results."""

import math

import numpy as np
import pandas as pd
import pytest
from tabloom.operators.stopping import StoppingRule
from tabloom.plans.loans.logged_scores import loan_approx_auc
from tabloom.plans.loans.logged_scores_sql import AREA_UNDER_CURVE
from tests.comparison import run_sql, values


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(3)
    label = (rng.random(6000) < 0.15).astype(int)
    smooth = label + rng.normal(size=6000)
    distributions = {
        "smooth": smooth,
        "tied": np.where(rng.random(6000) < 0.4, 0.0, smooth.round()),
        "outliers": np.where(rng.random(6000) < 0.01, 1e300, smooth * 1e-9),
        "tiny": smooth[:25],
    }
    return pd.concat(
        pd.DataFrame({"model": name, "y": label[: len(score)], "score": score})
        for name, score in distributions.items()
    )


def test_approx_auc_is_close_to_exact_auc(spark, odd_dir):
    exact = {
        row["model_name"]: row for row in run_sql(AREA_UNDER_CURVE, odd_dir).to_pylist()
    }
    estimates = loan_approx_auc(spark, odd_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert tuple(row) == pytest.approx(
            tuple(exact[row.model_name].values()), abs=0.002
        )


def test_early_stopping_ignores_improvement_after_patience_is_exhausted():
    decisions = StoppingRule("loss", maximize=False, patience=2).judge(
        [0.9, 0.8, 0.8, 0.85, 0.7]
    )
    assert [decision.is_stop for decision in decisions] == [False, False, False, True]
    assert [decision.is_best for decision in decisions] == [False, True, False, False]


def test_learning_rate_halves_every_fourth_epoch_on_plateau():
    decisions = StoppingRule("loss", maximize=False).judge(
        1 - 1e-6 * n for n in range(9)
    )
    assert all(decision.improved for decision in decisions)
    assert [decision.rate_factor for decision in decisions] == [1] * 4 + [0.5] * 4 + [
        0.25
    ]


def test_no_best_epoch_when_none_beats_baseline():
    rule = StoppingRule(
        "f1", maximize=True, patience=3, baseline=0.0, halve_on_plateau=False
    )
    assert [decision.is_best for decision in rule.judge([0.0] * 9)] == [False] * 3
