"""Every query with a SQL statement matches it on the sample and the odd tables."""

import os

import pytest

from compare import diff, duckdb_connection
from marketlens.plans import duckdb_sql, jobs

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_query_matches_sql(spark, sample, name):
    path, con = sample
    df = getattr(jobs, name)(spark, path)
    cols, missing, extra = diff(df, con, duckdb_sql.query_sql(name))
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows only in SQL, {sum(extra.values())} only in Spark; "
        f"columns {cols}; e.g. {list(missing)[:2]} vs {list(extra)[:2]}"
    )
