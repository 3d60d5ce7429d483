"""Test that every deterministic plan matches its reference SQL on typical, edge-case and empty tables."""

import pytest

from milepost.plans.sql import load_statements
from tests.support import assert_same_rows, run_duckdb_query

STATEMENTS = load_statements()


@pytest.mark.parametrize("plan", STATEMENTS)
@pytest.mark.parametrize("data_set", ["awkward", "small", "empty"])
def test_plan_matches_reference_sql(rows, plan, data_set, data_dir):
    expected = run_duckdb_query(data_dir, STATEMENTS[plan])
    assert_same_rows(rows, expected)
    if data_set == "awkward":
        assert expected, "the awkward data set should give every plan something to find"
        assert rows[0].__fields__ == list(expected[0].__fields__)
