"""Each query with oracle SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from vidpulse import queries as Q
from vidpulse.sql import oracle_sql

SQL = oracle_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_oracle_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    df = getattr(Q, name)(spark, folder)
    columns, ref = duckdb_rows(folder, SQL[name])
    assert list(df.columns) == list(columns)
    assert_same_rows([tuple(r) for r in df.collect()], ref, columns)
