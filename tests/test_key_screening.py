"""Tests that Bloom filtering excludes rows from a join when they cannot match the incoming batch."""

import pytest

from bunkhouse.operators.bloom import split_by_keys
from tests.comparing import rows_of


@pytest.mark.parametrize(("most_blocks", "most_concerned"), [(1000, 600), (1, 5001)])
def test_split_by_keys_preserves_rows_with_no_false_negatives(
    strained, monkeypatch, most_blocks, most_concerned
):
    monkeypatch.setattr("bunkhouse.operators.bloom._MOST_BROADCAST_BLOCKS", most_blocks)
    table_df = strained.range(5001).selectExpr("nullif(id, 5000) AS id")
    batch_df = strained.range(1000).selectExpr("int(id % 500 * 10) AS id")
    candidate_rows, unmatched_rows = map(
        rows_of, split_by_keys(table_df, batch_df, "id")
    )
    assert sorted(candidate_rows + unmatched_rows, key=repr) == sorted(
        rows_of(table_df), key=repr
    )
    assert (
        set(rows_of(batch_df)) <= set(candidate_rows)
        and len(candidate_rows) <= most_concerned
    )
