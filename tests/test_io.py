"""Round trips through the files the jobs write."""

import datetime as dt

from barcast.operators.history import type_history


def test_merged_table_skips_uncommitted_snapshots(spark, tmp_path):
    from barcast import schemas
    from barcast.sources.merged import read_merged, write_merged
    path = str(tmp_path / "bars")
    rows = spark.createDataFrame([("A", dt.datetime(2025, 6, 2, 10, 0), 1, dt.datetime(2025, 6, 2, 10, 1),
                                   1.0, 1.0, 1.0, 1.0, 5)], schemas.BAR_TABLE)
    assert write_merged(rows, path) == 1
    (tmp_path / "bars" / "snapshot=2").mkdir()  # a merge that died before committing
    assert read_merged(spark, path, schemas.BAR_TABLE).count() == 1
    assert write_merged(rows.union(rows), path) == 3
    assert read_merged(spark, path, schemas.BAR_TABLE).count() == 2


def test_validation_quarantines_original_values(spark, tmp_path, tables_root):
    import os
    from barcast.plans import bar_topic
    tables_dir = os.path.join(tables_root, "odd")
    quarantine = str(tmp_path / "quarantine")
    statuses = bar_topic.validate_bar_messages(spark, tables_dir, quarantine_path=quarantine)
    held = spark.read.parquet(quarantine)
    bad = statuses.where("status != 'ok'")
    assert held.count() == bad.count() > 0
    original = spark.read.parquet(os.path.join(tables_dir, "bar_messages.parquet")).select("msg_id", "value")
    assert held.select("msg_id", "value").exceptAll(original).count() == 0
    assert held.select("msg_id", "status").exceptAll(bad).count() == 0
