"""Every job with reference SQL beside it returns exactly the SQL's rows
(DuckDB over the same tables), on the smallest scale and on the copy with
nulls, repeated rows and repeated keys."""

import importlib
import os
import pkgutil

import pytest

import barcast.plans
from tests.compare import diff_rows, duckdb_rows

PLANS_DIR = os.path.dirname(barcast.plans.__file__)
# SQL stating a job's whole result, named after the job.
FIELD_SQL = ("feed_document_fields.sql", "backfill_document_fields.sql",
             "bar_table_document_fields.sql")
SQL_NAMES = sorted(f[:-4] for f in os.listdir(PLANS_DIR) if f.endswith(".sql") and f not in FIELD_SQL)


def job(name):
    for info in pkgutil.iter_modules([PLANS_DIR]):
        module = importlib.import_module(f"barcast.plans.{info.name}")
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_reference_sql(spark, tables_root, dataset, name):
    tables_dir = os.path.join(tables_root, dataset)
    with open(os.path.join(PLANS_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    df = job(name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []


@pytest.mark.parametrize("name, sql_file", [
    ("feed_forecast_documents", "feed_document_fields.sql"),
    ("backfill_forecast_documents", "backfill_document_fields.sql"),
    ("forecast_from_bar_table", "bar_table_document_fields.sql"),
])
def test_documents_match_reference_fields(spark, tables_root, name, sql_file):
    tables_dir = os.path.join(tables_root, "odd")
    docs = job(name)(spark, tables_dir)
    assert docs.select("processing_timestamp").distinct().count() == 1
    with open(os.path.join(PLANS_DIR, sql_file)) as fh:
        cols, expected = duckdb_rows(tables_dir, fh.read())
    got = docs.drop("processing_timestamp")
    assert got.columns == cols
    assert diff_rows([tuple(r) for r in got.collect()], expected) == []
