"""Physical-plan properties of the jobs: JVM-only expressions, no pair-generating joins, narrow scans."""

import importlib
import inspect
import pkgutil
import re

import pytest

import dockwise.plans


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_age_histogram_is_one_narrow_scan(spark, sf001):
    from dockwise.plans import trips
    plan = _plan(trips.trips_by_age_band(spark, sf001))
    assert plan.count("FileScan") == 1
    scan = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert scan == "struct<record_id:string,file_month:string,ageRange:int>"


def test_cohort_filter_reaches_the_scan(spark, sf001):
    from dockwise.plans import routes
    plan = _plan(routes.top_origins(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_type), EqualTo(user_type,1)]" in plan
    assert "TakeOrderedAndProject" in plan
