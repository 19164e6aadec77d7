"""Tests that approximate AUC stays close to exact AUC regardless of the score distribution."""

import re

import numpy as np
import pyarrow as pa
import pytest
from matinee.plans import evaluation
from tests.support import rows_of


def assert_auc_close(approx_df, exact_df):
    columns = ["model", "n", "roc_auc", "pr_auc"]
    for actual, expected in zip(
        rows_of(approx_df.select(columns)),
        rows_of(exact_df.select(columns)),
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=0.005)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "empty_tables"])
def test_approximate_auc_is_close_to_exact_on_score_log(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_auc_close(
        evaluation.ctr_auc_approx(spark, folder), evaluation.ctr_metrics(spark, folder)
    )
