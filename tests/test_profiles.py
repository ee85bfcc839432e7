"""Cardinality estimates against exact distinct counts of the same tables."""

from __future__ import annotations

import os

import pytest

from keelson.jobs import profiling


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_cardinality_within_bounds(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = {(r.table_name, r.column_name): (r.rows, r.distinct_values)
             for r in profiling.table_profile(spark, folder).collect()}
    got = profiling.approx_column_cardinality(spark, folder).collect()
    assert {(r.table_name, r.column_name) for r in got} == set(exact)
    for r in got:
        rows, distinct = exact[(r.table_name, r.column_name)]
        assert r.rows == rows
        limit = 0.01 if distinct <= 1000 else 0.05
        assert abs(r.approx_distinct - distinct) <= limit * max(distinct, 1), (r.table_name, r.column_name)
