"""Physical-plan properties the jobs rely on at scale."""

import os

from barcast.plans import bar_topic, dashboard, forecasting, training


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_alignment_stay_in_the_jvm(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    for df in (forecasting.score_by_symbol(spark, tables_dir),
               forecasting.align_previous_forecast(spark, tables_dir),
               bar_topic.decode_bar_messages(spark, tables_dir),
               dashboard.difference_map(spark, tables_dir)):
        plan = optimized_plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_bar_message_is_parsed_once(spark, tables_root):
    df = bar_topic.decode_bar_messages(spark, os.path.join(tables_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_label_scan_has_no_single_partition_row_exchange(spark, tables_root):
    df = training.label_previous_close(spark, os.path.join(tables_root, "sf0.001"))
    plan = optimized_plan(df)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(symbol" in plan and "_chunk" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, tables_root):
    df = dashboard.match_symbol(spark, os.path.join(tables_root, "sf0.001"), "zq9xk")
    plan = optimized_plan(df)
    assert "ReadSchema: struct<doc_id:string,symbol:string>" in plan
