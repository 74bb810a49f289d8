"""Physical plans: column-only jobs run no Python, caps are limited before the shuffle, filters
reach the scan and small lookup tables end up broadcast."""

import pytest

from tagloom.operators import search as S
from tagloom.plans import audio_jobs, score_jobs, search_jobs
from tagloom.plans.common import tables


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_set_plan(spark, sf001):
    responses, rules, tags = tables(spark, sf001, "search_results", "request_labels", "vision_tags")
    examples = S.training_examples(S.capped_hits(responses, rules), tags, "a", "b")
    text = final_plan(examples)
    assert "Python" not in text and "ArrowEval" not in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(status), IsNotNull(offset), EqualTo(status,200), LessThan(offset,1000)" in text


def test_catalog_search_limits_per_query_before_the_shuffle(spark, sf001):
    text = plan(search_jobs.paged_search(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text and "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(score_jobs.top_label(spark, sf001))
    assert "ReadSchema: struct<score_id:bigint,probs:array<float>>" in text


@pytest.mark.parametrize("job", [
                                 audio_jobs.decode_audio])
def test_pages_pixels_and_audio_are_never_shuffled(spark, sf001, job):
    assert "Exchange" not in plan(job(spark, sf001))
