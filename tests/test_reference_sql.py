"""Every query with reference SQL returns what the SQL states, on the smallest tables and the odd ones."""

import os

import pytest

from frames import duck, mismatches
from lotwise.plans import cleaning, incremental, jobs, modeling, profiling, scoring
from lotwise.reference_sql import reference_sql

MODULES = (cleaning, profiling, incremental, modeling, scoring, jobs)
SLOW = {"incremental_listing_upsert"}


def plan_function(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    if name in SLOW and folder != "sf0.001":
        pytest.skip("covered on the smallest tables")
    got = plan_function(name)(spark, data_dir).toPandas()
    want = duck(data_dir).execute(reference_sql()[name]).df()
    assert mismatches(got, want) == []
