"""Every job with expected SQL returns the same rows as DuckDB running that SQL,
on the smallest scale and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from keelson.jobs import audits, extracts, gold, profiling, silver
from keelson.jobs.expected_sql import EXPECTED_SQL, render

from compare import call_job, diff, duck, rows_of_duck, rows_of_spark
from run_times import AS_OF, LOADED_AT

JOBS = {
    name: fn
    for mod in (silver, gold, audits, profiling, extracts)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
}

# Sorted outputs whose order is part of the result.
ORDERED = {
    "bronze_sales_amount_check", "silver_sales_amount_check", "top_customers_by_revenue",
    "gender_reconciliation",
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    con = duck(folder)
    sql = render(EXPECTED_SQL[name], AS_OF, LOADED_AT)
    sdf = call_job(JOBS[name], spark, folder, as_of=AS_OF, loaded_at=LOADED_AT)
    assert list(sdf.columns) == [c[0] for c in con.execute(sql).description]
    assert diff(rows_of_spark(sdf), rows_of_duck(con, sql), ordered=name in ORDERED) == ""


def test_every_expected_sql_has_a_job():
    assert set(EXPECTED_SQL) <= set(JOBS)
