"""Laws of the comparisons between runs of the model."""

from __future__ import annotations

import pytest
from flowfit.plans.model import FLAGSHIP, backtest_sparse_fit, published_margin_drift
from flowfit.plans.profiles import model_margins


def test_backtest_uses_margins_that_can_be_fitted(spark, small_dir):
    assert backtest_sparse_fit(spark, small_dir).where("fitted_total > 0").count() > 0
    assert published_margin_drift(spark, small_dir).count() > 0
