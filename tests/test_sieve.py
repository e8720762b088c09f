"""Test that the hash prefilter gives exact results, even when saturated."""

import pytest

from footfall.operators import sieve
from footfall.operators.lookup import lookup
from tests.support import assert_same_rows, make_dataframe, values


@pytest.mark.parametrize("slots", [1, sieve.SLOTS])
def test_results_are_exact(spark, monkeypatch, slots):
    monkeypatch.setattr(sieve, "SLOTS", slots)
    edge_cases = [(None, 7), (7, None), (None, None), (None, None), (3, 3), (3, 3)]
    df = make_dataframe(
        spark, "a int, b int", [*((n, n) for n in range(300)), *edge_cases]
    )
    assert values(sieve.repeated_rows(df), "a", "b", "repeats") == [
        (None, None, 1),
        (3, 3, 2),
    ]

    lookup_df = make_dataframe(
        spark, "a int, fact int", [(None, 0), *((n, -n) for n in range(0, 300, 3))]
    )
    for nulls_match in (False, True):
        assert_same_rows(
            sieve.sparse_lookup(df, lookup_df, ["a"], nulls_match=nulls_match),
            lookup(df, lookup_df, ["a"], nulls_match=nulls_match),
        )
