"""Every job that has a checking SQL statement matches it on DuckDB."""

import importlib
import pkgutil

import pytest

import dockwise.plans
from tests.compare import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(dockwise.plans.__path__):
        if info.name.startswith("_"):
            continue
        mod = importlib.import_module(f"dockwise.plans.{info.name}")
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(mod, attr), id=f"{info.name}.{job.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))
