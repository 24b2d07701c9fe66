"""Every named query runs over the odd tables (nulls, repeats, repeated keys) to the end."""

import inspect
import os

import pytest

from vidpulse import queries as Q

NAMES = sorted(n for n, f in inspect.getmembers(Q, inspect.isfunction)
               if f.__module__ == Q.__name__ and not n.startswith("_"))


def test_all_queries_are_listed():
    assert len(NAMES) >= 66


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_odd_tables(spark, data_root, name):
    df = getattr(Q, name)(spark, os.path.join(data_root, "odd"))
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) == len(set(df.columns))
