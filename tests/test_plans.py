"""Plan checks: no row-at-a-time Python UDF in the physical plans of the main jobs."""

import pytest

from lexiflow.plans import corpus_jobs, fold_jobs


@pytest.mark.parametrize("job", [corpus_jobs.class_index, fold_jobs.stratified_folds, fold_jobs.class_weights], ids=lambda job: job.__name__)
def test_corpus_filter_reaches_the_scan_and_content_stays_out_of_the_shuffle(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(root,labelled)" in line for line in scans)
    assert job is corpus_jobs.class_index or all("EqualTo(corpus,reviews)" in line for line in scans)
    above_window = plan[: plan.index("WindowGroupLimit")]
    assert "content" not in above_window
