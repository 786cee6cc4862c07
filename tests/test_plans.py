"""Plan shape: no Python on the data path, no pair-producing joins, pruned scans."""

from __future__ import annotations

from shelfwise.plans import pricing_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendation_plan_is_jvm_only_and_pair_free(spark, tables_small):
    plan = _plan(pricing_queries.price_recommendations(spark, tables_small))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_no_window_is_partitioned_by_cluster_alone(spark, tables_small):
    plan = _plan(pricing_queries.price_recommendations(spark, tables_small))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "store_cluster_id" not in line.split("Window")[1].split("]")[-2] or \
                "subclass" in line


def test_scans_read_only_needed_columns(spark, tables_small):
    df = pricing_queries.item_cluster_signals(spark, tables_small)
    plan = _plan(df)
    txn_scans = [ln for ln in plan.splitlines() if "txn_lines" in ln and "ReadSchema" in ln]
    assert txn_scans
    for ln in txn_scans:
        schema = ln.split("ReadSchema:")[1]
        assert "total_net_spend_amt" not in schema and "txn_ts" not in schema


def test_inventory_flags_use_no_window(spark, tables_small):
    # the sibling guard is a bucketed summary and probe; a window would hold a
    # whole (subclass, store) group in one task
    plan = _plan(pricing_queries.inventory_flags(spark, tables_small))
    assert "Window" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
