"""Compare exact queries with their reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from tallyhouse.catalog import discover_queries
from tests.comparison import assert_same_table

QUERIES = discover_queries()

# Map each dataset to the fixture names for its Spark session and input directory.
INPUT_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("stressed", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}

# Approximate queries and models have no exact result; their guarantees are tested separately.
RESULTS_WITHOUT_SQL = {
    "approx_bill_quantiles",
    "approx_billed_companies",
    "approx_heavy_companies",
    "bill_anomaly_scores",
    "churn_risk",
    "seasonality_segments",
    "spend_forecast",
}

# Physical operators that scale poorly: all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize(
    "wrong",
    [
        {"key": ["a", "a"], "value": [1.0, 2.01]},
        {"key": ["a", "a"], "value": [1.0, None]},
        {"key": ["a", "A"], "value": [1.0, 2.0]},
        {"key": ["a", "a"], "value": [1, 2]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_table_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table(wrong), pa.table({"key": ["a", "a"], "value": [2.0, 1.0]})
        )
