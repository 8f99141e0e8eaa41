"""Delivery-log merges and run reports on small built rows."""

from datetime import datetime

from audiencekit.plans.reports import run_summary, skip_reasons
from audiencekit.sources.ledger import log_failed_update, log_queued_merge, log_skipped_merge
from audiencekit.sources.tables import schema_of

AS_OF = datetime(2026, 7, 10, 16)
EARLIER = datetime(2026, 7, 1, 9)


def log_rows(spark, rows):
    schema = schema_of("delivery_logs")
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def jobs_frame(spark, rows):
    return spark.createDataFrame(rows, "job_id string, attempt int, user_id string, feature string, reference_id string, "
                                       "queue_name string, to_email string, template_id string, subject string, "
                                       "action_url string, metadata string")


def test_queued_merge_upserts_and_keeps_first_queue_time(spark):
    log = log_rows(spark, [
        dict(id=1, job_id="a", attempt=1, user_id=5, feature="winback", status="sent", queued_at=EARLIER,
             created_at=EARLIER, updated_at=EARLIER),
        dict(id=2, job_id="old", attempt=1, user_id=6, feature="winback", status="sent", created_at=EARLIER,
             updated_at=EARLIER),
    ])
    jobs = jobs_frame(spark, [
        ("a", 1, "5", "winback", "5", "email:winback", "x@y", "t", "s", "u", "{}"),
        ("b", 0, "7", " ", "", "email:birthday_voucher", "z@y", "t", "s", "u", "{}"),
        ("c", None, "abc", "cart", "r", "email:cart", "w@y", "t", "s", "u", "{}"),
    ])
    out = {(r["job_id"], r["attempt"]): r for r in log_queued_merge(log, jobs, AS_OF).collect()}
    assert len(out) == 4
    assert out[("a", 1)]["status"] == "queued" and out[("a", 1)]["queued_at"] == EARLIER
    assert out[("a", 1)]["updated_at"] == AS_OF and out[("a", 1)]["created_at"] == EARLIER
    b = out[("b", 1)]
    assert (b["feature"], b["reference_id"], b["user_id"], b["queued_at"]) == ("birthday_voucher", "7", 7, AS_OF)
    assert out[("c", 1)]["user_id"] is None
    assert out[("old", 1)]["status"] == "sent" and out[("old", 1)]["updated_at"] == EARLIER


def test_skipped_merge_keeps_first_skip_time(spark):
    log = log_rows(spark, [dict(id=1, job_id="s", attempt=1, user_id=5, feature="winback", status="skipped",
                                skip_reason="old", skipped_at=EARLIER, created_at=EARLIER, updated_at=EARLIER)])
    skips = spark.createDataFrame([("s", "5", "winback", "5", "new"), ("t", "6", "winback", "6", "why")],
                                  "job_id string, user_id string, feature string, reference_id string, skip_reason string")
    out = {r["job_id"]: r for r in log_skipped_merge(log, skips, AS_OF).collect()}
    assert (out["s"]["skip_reason"], out["s"]["skipped_at"], out["s"]["updated_at"]) == ("new", EARLIER, AS_OF)
    assert (out["t"]["attempt"], out["t"]["status"], out["t"]["skipped_at"]) == (1, "skipped", AS_OF)


def test_failed_update_marks_only_known_rows(spark):
    log = log_rows(spark, [dict(id=1, job_id="a", attempt=1, status="queued", feature="f", created_at=EARLIER,
                                updated_at=EARLIER)])
    fails = spark.createDataFrame([("a", 1, "down"), ("zzz", 1, "down")], "job_id string, attempt int, reason string")
    out = log_failed_update(log, fails, AS_OF).collect()
    assert len(out) == 1
    assert (out[0]["status"], out[0]["failure_reason"], out[0]["failed_at"]) == ("failed", "down", AS_OF)


def test_run_summary_states(spark):
    runs = spark.createDataFrame([
        ("birthday", "r1", False, None), ("cart", "r1", False, " "), ("restock", "r1", True, None),
        ("discount", "r1", False, "boom"), ("winback", "r1", False, None),
    ], "campaign string, run_id string, weekday_skipped boolean, error string")
    outcomes = spark.createDataFrame([
        ("birthday", "r1", "j1", "queued"), ("birthday", "r1", "j1", "queued"), ("birthday", "r1", "j2", "skipped"),
        ("cart", "r1", "j3", "failed"),
    ], "campaign string, run_id string, job_id string, outcome string")
    got = {r["campaign"]: r for r in run_summary(runs, outcomes).collect()}
    assert (got["birthday"]["queued"], got["birthday"]["skipped"], got["birthday"]["state"]) == (1, 1, "ok")
    assert got["cart"]["state"] == "failed"
    assert got["restock"]["state"] == "skipped_by_weekday" and not got["restock"]["nobody_eligible"]
    assert got["discount"]["state"] == "failed"
    assert got["winback"]["state"] == "ok" and got["winback"]["nobody_eligible"]


def test_skip_reasons_top_ten_and_remaining(spark):
    rows = [dict(id=i, job_id=f"j{i}", attempt=1, feature="cart", status="Skipped", created_at=EARLIER,
                 updated_at=EARLIER, skip_reason=f"r{i % 12:02d}" if i % 12 else "  ") for i in range(1, 61)]
    out = skip_reasons(log_rows(spark, rows)).orderBy("rank").collect()
    assert len(out) == 10 and all(r["remaining"] == 2 for r in out)
    # twelve reasons with five rows each: ties go by reason text
    assert [r["reason"] for r in out] == [f"r{i:02d}" for i in range(1, 11)]
    assert all(r["rows"] == 5 for r in out)
