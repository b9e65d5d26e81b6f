"""Physical-plan properties: pruning, pushdown, map-side aggregation, no Python on built-in paths."""

from __future__ import annotations

from riverbend.plans import counters, items, sales, sensors, trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(items.sliding_top_items(spark, sf_small))
    assert "ReadSchema: struct<msg_time:timestamp,msg_value:binary>" in plan
    plan = _plan(counters.parity_split(spark, sf_small))
    assert "ReadSchema: struct<tick_id:bigint,value:bigint>" in plan


def test_running_state_gathers_only_range_partials_in_one_task(spark, sf_small):
    """The only single-partition step is the window over one partial row per quantile range."""
    for df in (sales.running_category_quantity(spark, sf_small), sensors.sensor_watermark_trace(spark, sf_small),
               sales.category_totals_snapshot(spark, sf_small)):
        lines = _plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                below = "\n".join(lines[i + 1:i + 3])
                assert "HashAggregate(keys=[_prefix_range" in below, below


def test_window_joins_are_equi_joins_on_code_and_window(spark, sf_small):
    plan = _plan(trades.trade_quote_window_join(spark, sf_small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
