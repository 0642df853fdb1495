"""Every job that has a DuckDB statement of its result must agree with it.

Run on the generated tables and on the small table set with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import assert_same

MODULES = ["tessera.plans.commerce", "tessera.plans.reviews", "tessera.plans.logs", "tessera.plans.regional",
           "tessera.plans.shorttext", "tessera.plans.forum"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL"):
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, attr, id=f"{mod_name.rsplit('.', 1)[1]}.{job}")


CASES = list(_cases())


@pytest.mark.parametrize("mod_name,job,sql", CASES)
def test_matches_oracle(spark, sf001, mod_name, job, sql):
    mod = importlib.import_module(mod_name)
    assert_same(getattr(mod, job)(spark, sf001), sf001, getattr(mod, sql))


@pytest.mark.parametrize("mod_name,job,sql", CASES)
def test_matches_oracle_on_odd_rows(spark, mod_name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    mod = importlib.import_module(mod_name)
    assert_same(getattr(mod, job)(spark, odd), odd, getattr(mod, sql))
