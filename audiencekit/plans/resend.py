"""Sending failed emails again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.config import RunClock
from audiencekit.functions.dates import ts_lit
from audiencekit.functions.text import norm
from audiencekit.operators.profiles import contactable, live_status
from audiencekit.sources.ledger import log_row_id
from audiencekit.sources.tables import Tables


def due_again(tables: Tables, clock: RunClock, days: int = 7) -> DataFrame:
    """A new log row, with the next attempt, for each failed job of the last ``days`` days that should be sent again.

    The job's last attempt must have failed and none be live. Customers who got
    an email of the same feature since then are left out; of several such jobs
    of one customer and feature, the newest is sent. ``last_failure`` is the
    reason of the last attempt.
    """
    log = tables.delivery_logs
    newest = F.max_by(F.struct(*[c for c in log.columns if c != "job_id"]), F.struct("attempt", "created_at", "id"))
    jobs = log.groupBy("job_id").agg(newest.alias("last"), F.max(live_status()).alias("is_live")).filter(~F.col("is_live"))
    failed = jobs.select("job_id", "last.*").filter(
        norm("status").isin("failed", "dead_letter") & (F.col("created_at") >= ts_lit(clock.days_ago(days))) & (F.col("created_at") < ts_lit(clock.as_of)))
    one = failed.filter(F.col("user_id").isNotNull()).groupBy("user_id", "feature").agg(
        F.max_by(F.struct(*[c for c in log.columns if c not in ("user_id", "feature")]), F.struct("created_at", "id")).alias("last"))
    mailed = log.filter(live_status()).groupBy("user_id", "feature").agg(F.max("created_at").alias("mailed_at"))
    users = tables.app_users.filter(contactable()).select("user_id", F.col("email").alias("address"))
    # Customers who were mailed since the older of two failed jobs, but not since the newer one, get the newer one.
    due = one.select("user_id", "feature", "last.*").join(mailed, ["user_id", "feature"], "left").filter(
        F.col("mailed_at").isNull() | (F.col("mailed_at") < F.col("created_at"))).join(users, "user_id")
    now, attempt = ts_lit(clock.as_of), (F.col("attempt") + 1).cast("int")
    fresh = {
        "attempt": attempt, "id": log_row_id(F.col("job_id"), attempt), "to_email": F.col("address"), "last_failure": F.col("failure_reason"),
        "status": F.lit("queued"), "queued_at": now, "created_at": now, "updated_at": now,
    }
    kept = ("job_id", "user_id", "feature", "reference_type", "reference_id", "queue_name", "template_id", "subject", "action_url", "metadata")
    empty = {c: F.lit(None).cast(log.schema[c].dataType) for c in log.columns if c not in fresh and c not in kept}
    return due.withColumns(fresh | empty).select(*log.columns, "last_failure")
