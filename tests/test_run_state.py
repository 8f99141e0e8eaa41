"""Runs that stop, resume and share their state with other runs."""

import json

import pytest
from pyspark.sql import functions as F

from audiencekit import jobs
from audiencekit.config import CampaignConfig
from audiencekit.plans.cohort import force_plan
from audiencekit.plans.runner import RunStopped, StateStore, compact, resume_run, run_campaigns, run_jobs

AS_OF = "2026-07-10 16:00"


def _store(spark, tables_dir, tmp_path):
    return StateStore(spark, tables_dir, str(tmp_path))


def test_missing_folder_means_no_commits_but_an_unreadable_record_stops(spark, tables_dir, tmp_path):
    store = _store(spark, tables_dir, tmp_path)
    assert store.commits() == []
    (tmp_path / "_commits" / "run").mkdir(parents=True)
    (tmp_path / "_commits" / "run" / "part-0.json").write_text("{broken")
    with pytest.raises(Exception, match="(?i)malformed"):
        store.tables()


def test_a_commit_number_belongs_to_one_run(spark, tables_dir, tmp_path):
    store = _store(spark, tables_dir, tmp_path)
    assert store.claim(0, "a") and store.claim(0, "a")
    assert not store.claim(0, "b") and store.claim(1, "b")


def _config(pricing_code):
    return CampaignConfig(secret="made up for the test", pricing_code=pricing_code)


def _released(store):
    """The documents of all runs whose emails are released."""
    runs = [r["run_id"] for r in store.spark.read.json(store.path("outbox", "_commits", "*")).collect()]
    return store.spark.read.parquet(store.path("outbox")).filter(F.col("run_id").isin(runs))


def test_a_resumed_run_keeps_what_others_committed(spark, tables_dir, tmp_path, pricing_code):
    store, config = _store(spark, tables_dir, tmp_path), _config(pricing_code)
    with pytest.raises(RunStopped):
        run_campaigns(store, ["birthday"], AS_OF, config, run_id="first", stop_after="vouchers")
    run_campaigns(store, ["preorder"], "2026-07-11 16:00", config, run_id="second")
    resume_run(store, "first", AS_OF)
    log = store.tables().delivery_logs.select("job_id")
    for run_id, campaign in (("first", "birthday"), ("second", "preorder")):
        jobs = run_jobs(store, run_id, campaign).select("job_id")
        assert jobs.count() > 0 and jobs.join(log, "job_id", "left_anti").count() == 0


@pytest.mark.parametrize("campaign", ["discount", "birthday"])
def test_a_run_resumed_after_the_same_campaign_ran_sends_nothing_twice(spark, tables_dir, tmp_path, pricing_code, campaign):
    store, config = _store(spark, tables_dir, tmp_path), _config(pricing_code)
    with pytest.raises(RunStopped):
        run_campaigns(store, [campaign], AS_OF, config, run_id="first", stop_after="rules")
    run_campaigns(store, [campaign], AS_OF, config, run_id="second")
    before = store.tables()
    counts = [before.vouchers.count(), before.voucher_rules.count(), before.voucher_pricing_aliases.count()]
    resume_run(store, "first", AS_OF)
    after = store.tables()
    assert [after.vouchers.count(), after.voucher_rules.count(), after.voucher_pricing_aliases.count()] == counts
    documents = _released(store).select("job_id")
    assert documents.count() == documents.distinct().count() == run_jobs(store, "second", campaign).filter("status = 'queued'").count() > 0
    assert after.delivery_logs.groupBy("job_id", "attempt").count().filter("count > 1").count() == 0


def test_a_run_writes_only_the_rows_it_adds(spark, tables_dir, tmp_path, pricing_code):
    store = _store(spark, tables_dir, tmp_path)
    old = store.tables()
    run_campaigns(store, ["birthday"], AS_OF, _config(pricing_code), run_id="one")
    jobs = run_jobs(store, "one", "birthday")
    queued = jobs.filter("status = 'queued'").count()
    commits, new = store.commits(), store.tables()
    assert store.added("vouchers", commits).count() == queued > 0
    assert store.added("delivery_logs", commits).count() == jobs.count()
    links = new.voucher_pricing_aliases.join(new.vouchers, F.col("voucher_id") == F.col("id"))
    assert links.count() == queued == new.vouchers.count() - old.vouchers.count()
    compact(store)
    assert sorted(map(str, store.tables().delivery_logs.collect())) == sorted(map(str, new.delivery_logs.collect()))


def test_emails_are_released_after_the_commit(spark, tables_dir, tmp_path):
    store = _store(spark, tables_dir, tmp_path)
    with pytest.raises(RunStopped):
        run_campaigns(store, ["discount"], AS_OF, CampaignConfig(), run_id="one", stop_after="outbox")
    assert not (tmp_path / "outbox" / "_commits").exists() and store.commits() == []
    with pytest.raises(RuntimeError, match="resume"):
        run_campaigns(store, ["cart"], AS_OF, CampaignConfig(), run_id="two")
    resume_run(store, "one", AS_OF)
    resume_run(store, "two", AS_OF)
    assert [c["run_id"] for c in store.commits()] == ["one", "two"]
    assert _released(store).select("run_id").distinct().count() == 2


def test_vouchers_without_a_pricing_voucher_are_an_error(spark, tables_dir, tmp_path):
    with pytest.raises(ValueError, match="pricing"):
        run_campaigns(_store(spark, tables_dir, tmp_path), ["birthday"], AS_OF, CampaignConfig(secret="made up for the test"))
    with pytest.raises(Exception, match="not found"):
        run_campaigns(_store(spark, tables_dir, tmp_path), ["birthday"], AS_OF, _config("no such code"))


def test_manual_runs_send_the_same_documents(spark, tables_dir, tmp_path, pricing_code):
    store, config = _store(spark, tables_dir, tmp_path / "a"), _config(pricing_code)
    run_campaigns(store, ["discount"], AS_OF, config, run_id="regular")
    cohort = run_jobs(store, "regular", "discount").filter("status = 'queued'").select("user_id")
    other = _store(spark, tables_dir, tmp_path / "b")
    run_campaigns(other, ["discount"], AS_OF, config, run_id="manual", build=lambda snap: [force_plan(snap, "discount", cohort, config)])
    documents = [
        {d["user_id"]: d for d in (json.loads(r["payload"]) | {"job_id": None} for r in _released(s).collect())} for s in (store, other)]
    assert documents[0] == documents[1] and documents[0]
    assert other.added("delivery_logs", other.commits()).count() == 0


def test_steps_that_need_no_other_run_at_the_same_time():
    from threading import Barrier, BrokenBarrierError

    from audiencekit.plans.runner import _side_by_side

    both = Barrier(2)
    _side_by_side(lambda: both.wait(10), lambda: both.wait(10))
    try:
        _side_by_side(lambda: Barrier(2).wait(0.01))
    except BrokenBarrierError:
        return
    raise AssertionError("the error of a step is lost")


def test_compared_tables_count_repeated_rows_and_nulls(spark):
    rows = lambda *values: spark.createDataFrame([(v, "a") for v in values], "id long, name string")
    assert jobs.compared(rows(1, None, None), rows(None, 1, None)) == (3, 3, True)
    assert jobs.compared(rows(1, 1, 2), rows(1, 2, 2)) == (3, 3, False)
    assert jobs.compared(rows(), rows(1)) == (0, 1, False) and jobs.compared(rows(), rows()) == (0, 0, True)
