"""Tests comparing each built-in query with its SQL or brute-force reference implementation."""

import inspect

import pytest

from framemill.cli import get_available_queries
from framemill.queries import frames
from tests.support import brute_force
from tests.support.rows import to_multiset, run_sql

QUERIES = get_available_queries()
STATEMENTS = {
    name: statement
    for name, function in QUERIES.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]
INEXACT_QUERIES = [
    "train_frame_classifier",
    "classify_frame_images",
    "video_activity_timeline",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, store, name):
    result_df = QUERIES[name](spark, store)
    expected = run_sql(store, STATEMENTS[name])
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected.to_pylist())
