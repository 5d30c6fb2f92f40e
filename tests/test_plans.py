"""Shape of the physical plans: no Python in the hot path, pruned scans,
one scan regardless of the number of profiled columns."""

from __future__ import annotations

from wellspring.plans import loading, outcomes, profiling
from wellspring.sources.tables import load_register
from wellspring.operators import profile as P


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_analyses(spark, small):
    for job in (outcomes.failure_rate_by_extraction_group, outcomes.outcome_shares_by_feature,
                profiling.cardinality, profiling.describe_numeric):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small):
    df = outcomes.failure_rate_by_extraction_group(spark, small)
    text = plan_text(df)
    assert "ReadSchema: struct<id:bigint,extraction_type_group:string>" in text


def test_profile_scans_once_for_many_columns(spark, small):
    reg = load_register(spark, small)
    few = plan_text(P.null_counts(reg.select("id", "funder")))
    many = plan_text(P.null_counts(reg))
    assert few.count("FileScan") == many.count("FileScan") == 1


def test_top_k_is_distributed(spark, small):
    text = plan_text(outcomes.top_values(spark, small))
    assert "TakeOrderedAndProject" in text


def _analysis_jobs():
    import inspect

    from wellspring.plans import breakdowns, cleaning, distributions, loading
    from wellspring.plans import outcomes as o
    from wellspring.plans import profiling as p
    jobs = []
    for mod in (loading, cleaning, p, o, distributions, breakdowns):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "base"] \
                    and not name.startswith("_"):
                jobs.append(fn)
    return jobs


def test_no_cartesian_or_nested_loop_joins(spark, small):
    jobs = _analysis_jobs()
    assert len(jobs) > 40
    bad = []
    for job in jobs:
        text = plan_text(job(spark, small))
        if "CartesianProduct" in text or "BroadcastNestedLoopJoin" in text:
            bad.append(job.__name__)
    assert bad == []


def test_labels_join_without_sorting_the_register(spark, small):
    for job in (loading.attach_labels_left, loading.drop_unlabelled):
        plan = job(spark, small)._jdf.queryExecution().sparkPlan().toString()
        assert "ShuffledHashJoin" in plan


def outer_join(df):
    """The outermost join of the optimised plan."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    return node


def test_missing_report_joins_no_cell_values(spark, small):
    assert "string" not in outer_join(profiling.missing_report(spark, small)).left().schema().simpleString()


def test_only_records_of_the_worst_segments_meet_their_labels(spark, small):
    labels = outer_join(outcomes.rows_in_worst_segments(spark, small))
    assert labels.joinType().toString() == "Inner"
    assert "LeftSemi" in labels.left().toString()
