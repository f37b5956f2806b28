"""Each batch job equals its reference SQL, on the sf0.01 tables and the odd-rows copy."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from reviewlens.plans import exports, learning, reports
from reviewlens.plans.report_sql import BY_JOB

TABLES = ["reviews", "unlabeled_reviews", "review_updates", "movies", "stop_words"]
JOBS = {name: getattr(reports, name, None) or getattr(exports, name, None) or getattr(learning, name)
        for name in BY_JOB}


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if type(value) is dt.date:  # pandas has no dates of its own: the SQL side gives time stamps
        return pd.Timestamp(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(value)
    return value


def _rows(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, name, folder):
    import os

    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expected = con.sql(BY_JOB[name]).df()
    got = JOBS[name](spark, data_dir).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got) == _rows(expected)
