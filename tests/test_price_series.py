"""One price series from all sources, and the jobs that read it."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators import bars
from barcast.plans import forecasting, series
from tests.compare import diff_rows, duckdb_rows


@pytest.fixture()
def odd(tables_root):
    return os.path.join(tables_root, "odd")


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_merging_again_or_in_parts_changes_nothing(spark, odd, tmp_path):
    path = str(tmp_path / "series")
    merged = series.merge_bar_sources(spark, odd, path)
    assert same(series.merge_bar_sources(spark, odd, path), merged) and not merged.isEmpty()
    candidates = series._candidates(spark, odd)
    later = bars.merge_sources(candidates.where("source_id % 3 = 1"))
    for part in (2, 0):
        later = bars.merge_sources(candidates.where(F.col("source_id") % 3 == part).unionByName(later))
    assert same(later, merged)


def test_version_received_last_wins(spark):
    def bar(minute, close, source, number, received):
        at = None if received is None else F.timestamp_seconds(F.lit(received))
        return spark.range(1).select(
            F.lit("A").alias("symbol"), F.timestamp_seconds(F.lit(minute * 60)).alias("bar_ts"),
            *[F.lit(1.0).alias(name) for name in ("open", "high", "low")], F.lit(close).cast("double").alias("close"),
            F.lit(None).cast("int").alias("volume"), F.lit(source).alias("source"),
            F.lit(number).cast("long").alias("source_id"), F.lit(at).cast("timestamp").alias("received_at"))

    rows = [bar(0, 1.0, "history", 99, None), bar(0, 2.0, "response", 1, 5),
            bar(5, 1.0, "response", 9, 7), bar(5, 2.0, "message", 1, 7),
            bar(10, 1.0, "message", 1, 7), bar(10, None, "message", 2, 8), bar(10, float("nan"), "response", 3, 9),
            bar(15, 1.0, "history", 1, None), bar(15, 2.0, "history", 2, None)]
    table = rows[0]
    for row in rows[1:]:
        table = table.unionByName(row)
    assert [r.close for r in bars.merge_sources(table).orderBy("bar_ts").collect()] == [2.0, 2.0, 1.0, 2.0]


def test_missing_documents_are_written_once(spark, odd, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(odd):
        if name != "forecast_docs.parquet":
            (tables / name).symlink_to(os.path.join(odd, name))
    written = series.fill_missing_documents(spark, odd)
    spark.read.parquet(f"{odd}/forecast_docs.parquet").unionByName(written, allowMissingColumns=True) \
        .write.parquet(str(tables / "forecast_docs.parquet"))
    assert series.fill_missing_documents(spark, str(tables)).isEmpty() and not written.isEmpty()

    series.merge_bar_sources(spark, odd).write.parquet(str(tmp_path / "series"))
    forecasting.latest_models(spark, odd).write.parquet(str(tmp_path / "models"))
    columns, expected = duckdb_rows(odd, f"""
        WITH scored AS (
            SELECT b.*, intercept + c_open * open + c_high * high + c_low * low + c_close * close AS forecast
            FROM '{tmp_path}/series/*.parquet' b JOIN '{tmp_path}/models/*.parquet' m USING (symbol)
        ), documents AS (
            SELECT b.symbol, strftime(b.bar_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS original_timestamp, location,
                   b.close, p.forecast AS prediction, p.forecast - b.close AS difference
            FROM scored b JOIN (SELECT DISTINCT symbol, location FROM symbol_locations) l USING (symbol)
            LEFT JOIN scored p ON p.symbol = b.symbol AND p.bar_ts = b.bar_ts - INTERVAL 5 MINUTE
            WHERE location IS NOT NULL
        )
        SELECT * FROM documents d WHERE NOT EXISTS (
            SELECT 1 FROM forecast_docs f WHERE f.symbol = d.symbol AND f.location = d.location
            AND f.original_timestamp = d.original_timestamp)""")
    assert diff_rows([tuple(r) for r in written.select(*columns).collect()], expected) == []
