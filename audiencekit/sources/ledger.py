"""Delivery-log merges: queued upserts, skipped upserts and failed updates.

Each merge is ``(old log, changes) -> new log`` keyed on (job_id, attempt):
a full outer join plus per-column ``when``/``coalesce``. The result is a
whole new snapshot; nothing is updated in place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit
from audiencekit.functions.text import strip_ws
from audiencekit.sources.tables import SCHEMAS, column_names, schema_of

LOG_COLUMNS = column_names("delivery_logs")
DEFAULT_FEATURE = "birthday_voucher"


def _normalize(changes: DataFrame) -> DataFrame:
    """Defaults: attempt <= 0 or NULL -> 1; blank reference -> user id;
    blank feature -> birthday_voucher; non-numeric user id -> NULL. Of changes
    that then have the same key, the one with the highest given attempt stays."""
    uid_text = strip_ws(F.col("user_id").cast("string"))
    out = changes.filter(F.col("job_id").isNotNull()).withColumn(
        "_given", F.col("attempt") if "attempt" in changes.columns else F.lit(1))
    if "attempt" in changes.columns:
        out = out.withColumn("attempt", F.when(F.coalesce(F.col("attempt"), F.lit(0)) <= 0, F.lit(1)).otherwise(F.col("attempt")).cast("int"))
    else:
        out = out.withColumn("attempt", F.lit(1))
    rest = [c for c in changes.columns if c not in ("job_id", "attempt")]
    out = out.groupBy("job_id", "attempt").agg(F.max(F.struct("_given", *rest)).alias("_row")).select(
        "job_id", "attempt", *[F.col(f"_row.{c}").alias(c) for c in rest])
    return out.withColumns({
        "reference_id": F.when(F.coalesce(strip_ws("reference_id"), F.lit("")) == "", uid_text).otherwise(F.col("reference_id")),
        "feature": F.when(F.coalesce(strip_ws("feature"), F.lit("")) == "", F.lit(DEFAULT_FEATURE)).otherwise(F.col("feature")),
        "user_id": F.when(uid_text.rlike(r"^-?[0-9]+$"), uid_text.try_cast("long")),
    })


def log_row_id(job_id: Column, attempt: Column) -> Column:
    return F.abs(F.xxhash64(job_id, attempt))


def _merge(log: DataFrame, changes: DataFrame, on_match: dict[str, Column], on_new: dict[str, Column]) -> DataFrame:
    """Full outer merge: matched rows take ``on_match``; new rows take
    ``on_new`` (other log columns NULL); unmatched old rows are unchanged."""
    old = log.select(*[F.col(c).alias(f"o_{c}") for c in LOG_COLUMNS])
    new = changes.select(*[F.col(c).alias(f"n_{c}") for c in changes.columns])
    j = old.join(new, (old["o_job_id"] == new["n_job_id"]) & (old["o_attempt"] == new["n_attempt"]), "full_outer")
    has_old, has_new = F.col("o_job_id").isNotNull(), F.col("n_job_id").isNotNull()
    cols = []
    types = dict((f.name, f.dataType.simpleString()) for f in schema_of("delivery_logs").fields)
    for c in LOG_COLUMNS:
        matched = on_match.get(c, F.col(f"o_{c}"))
        fresh = on_new.get(c, F.lit(None))
        cols.append(
            F.when(has_old & has_new, matched).when(has_new, fresh).otherwise(F.col(f"o_{c}")).cast(types[c]).alias(c)
        )
    return j.select(*cols)


def log_queued_merge(log: DataFrame, jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert queued jobs: a match takes the job's queue, email, template,
    subject, url and metadata, becomes queued (even from sent) and keeps its
    first queued_at; new rows are queued at as_of."""
    n = _normalize(jobs)
    now = ts_lit(as_of)
    take = ("queue_name", "to_email", "template_id", "subject", "action_url", "metadata")
    on_match = {c: F.col(f"n_{c}") for c in take}
    on_match.update({"status": F.lit("queued"), "queued_at": F.coalesce(F.col("o_queued_at"), now), "updated_at": now})
    on_new = {c: F.col(f"n_{c}") for c in ("job_id", "attempt", "user_id", "feature", "reference_id") + take}
    on_new.update({"id": log_row_id(F.col("n_job_id"), F.col("n_attempt")), "reference_type": F.lit("user"),
                   "status": F.lit("queued"), "queued_at": now, "created_at": now, "updated_at": now})
    return _merge(log, n, on_match, on_new)


def log_skipped_merge(log: DataFrame, skips: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert skips at attempt 1: newest reason, first skipped_at kept."""
    n = _normalize(skips.drop("attempt") if "attempt" in skips.columns else skips)
    now = ts_lit(as_of)
    on_match = {"status": F.lit("skipped"), "skip_reason": F.col("n_skip_reason"),
                "skipped_at": F.coalesce(F.col("o_skipped_at"), now), "updated_at": now}
    on_new = {c: F.col(f"n_{c}") for c in ("job_id", "attempt", "user_id", "feature", "reference_id", "skip_reason")}
    on_new.update({"id": log_row_id(F.col("n_job_id"), F.col("n_attempt")), "reference_type": F.lit("user"),
                   "status": F.lit("skipped"), "skipped_at": now, "created_at": now, "updated_at": now})
    return _merge(log, n, on_match, on_new)


def log_failed_update(log: DataFrame, failures: DataFrame, as_of: datetime) -> DataFrame:
    """Mark (job_id, attempt) rows failed with a reason; this lifts the
    cooldown of jobs that were never published. Unknown keys add nothing."""
    f = failures.select("job_id", F.col("attempt").cast("int").alias("attempt"), "reason").dropDuplicates(["job_id", "attempt"])
    now = ts_lit(as_of)
    hit = f.select(F.col("job_id").alias("_j"), F.col("attempt").alias("_a"), F.col("reason").alias("_r"))
    j = log.join(hit, (log["job_id"] == hit["_j"]) & (log["attempt"] == hit["_a"]), "left")
    m = F.col("_j").isNotNull()
    return j.select(*[
        (F.when(m, F.lit("failed")).otherwise(F.col("status")).alias(c) if c == "status" else
         F.when(m, F.col("_r")).otherwise(F.col(c)).alias(c) if c == "failure_reason" else
         F.when(m, now).otherwise(F.col(c)).alias(c) if c in ("failed_at", "updated_at") else F.col(c))
        for c in LOG_COLUMNS
    ])


__all__ = ["log_queued_merge", "log_skipped_merge", "log_failed_update", "LOG_COLUMNS", "SCHEMAS"]
