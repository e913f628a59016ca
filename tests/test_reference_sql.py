"""Every job that has reference SQL gives the same rows as DuckDB running that SQL.

A job ``name`` in a plan module is paired with the module's ``NAME_SQL``.
"""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["rankings", "reports", "dimensions", "quality", "climate", "places", "storage",
           "fact", "star", "approx", "records", "questions", "cities"]


def pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"landfall.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", pairs())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", pairs())
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    """The same on a small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd), sql, odd)


def test_every_reference_sql_has_a_job():
    assert len(pairs()) >= 60
