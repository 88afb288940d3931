"""Physical plans keep the shape the jobs are designed for: pruned scans,
pushed filters, partial aggregation before each shuffle, no token shuffles
for sketches."""

from __future__ import annotations

from tally.plans import counter_jobs as cj
from tally.plans import event_jobs as ej
from tally.plans import reading_jobs as rj
from tally.plans import text_jobs as tj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_dir):
    assert "ReadSchema: struct<key:string,value:int>" in _plan(rj.key_frequency(spark, sf_dir))
    assert "ReadSchema: struct<content:string>" in _plan(tj.word_count_report(spark, sf_dir))
    assert "ReadSchema: struct<value:int>" in _plan(rj.global_mean_report(spark, sf_dir))


def test_filters_reach_the_scan(spark, sf_dir):
    assert "GreaterThanOrEqual(value,-2147483648)" in _plan(rj.sql_over_view(spark, sf_dir))
    assert "EqualTo(family,data)" in _plan(cj.counter_top_rows(spark, sf_dir))


def test_aggregations_are_partial_before_each_shuffle(spark, sf_dir):
    plan = _plan(ej.host_event_volume(spark, sf_dir))
    assert plan.count("hashpartitioning") == 2
    assert plan.count("partial_") >= 2


def test_sketches_do_not_shuffle_tokens(spark, sf_dir):
    for job in (tj.approx_vocabulary_size, tj.approx_top_tokens):
        assert "hashpartitioning" not in _plan(job(spark, sf_dir))
