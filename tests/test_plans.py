"""Physical plan checks: pruned scans, no Python evaluation, map-side combining."""

from __future__ import annotations

from vidlens.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_runs_without_python_and_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(q.above_channel_average(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    for schema in schemas:
        assert "line_no" not in schema


def test_averages_combine_map_side(spark, sf_dir):
    plan = _plan(q.channel_averages(spark, sf_dir))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "EvalPython" not in plan


def test_word_counts_combine_map_side(spark, sf_dir):
    plan = _plan(q.channel_word_counts(spark, sf_dir))
    assert "partial_count" in plan
    assert "EvalPython" not in plan


def test_global_means_are_one_scalar_subquery_not_a_join(spark, sf_dir):
    plan = _plan(q.with_global_averages(spark, sf_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan
