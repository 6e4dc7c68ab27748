"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from shillscope.plans import fraud, reviews, streams, training
from shillscope.plans.oracles import ORACLE_SQL

from compare import assert_same_rows

TABLES = ["review_feed", "review_corpus", "card_txns", "score_requests", "text_model_terms", "fraud_model"]
JOBS = {}
for module in (reviews, fraud, training, streams):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck(data_dir).execute(ORACLE_SQL[name]).df()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(got.columns), rel=1e-9, abs_tol=1e-9)
