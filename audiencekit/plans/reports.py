"""Reports on runs, emails and vouchers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit
from audiencekit.functions.text import strip_ws
from audiencekit.operators.profiles import live_status


def run_summary(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per run (campaign, run_id, weekday_skipped, error) with the
    distinct queued, skipped and publish-failed job counts and a state:
    failed > skipped_by_weekday > ok; nobody_eligible when ok with no jobs."""
    counts = outcomes.groupBy("campaign", "run_id").agg(
        F.countDistinct(F.when(F.col("outcome") == "queued", F.col("job_id"))).alias("queued"),
        F.countDistinct(F.when(F.col("outcome") == "skipped", F.col("job_id"))).alias("skipped"),
        F.countDistinct(F.when(F.col("outcome") == "failed", F.col("job_id"))).alias("publish_failed"),
    )
    j = runs.join(counts, ["campaign", "run_id"], "left").select(
        "campaign", "run_id", "weekday_skipped", "error",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("queued", "skipped", "publish_failed")],
    )
    failed = (F.coalesce(strip_ws("error"), F.lit("")) != "") | (F.col("publish_failed") > 0)
    state = F.when(failed, F.lit("failed")).when(F.coalesce("weekday_skipped", F.lit(False)), F.lit("skipped_by_weekday")).otherwise(F.lit("ok"))
    return j.withColumn("state", state).select(
        "campaign", "run_id", "queued", "skipped", "publish_failed", "state",
        ((F.col("state") == "ok") & (F.col("queued") + F.col("skipped") + F.col("publish_failed") == 0)).alias("nobody_eligible"),
    )


def skip_reasons(log: DataFrame, k: int = 10) -> DataFrame:
    """Top k skip reasons per run (feature, date of created_at) by count desc
    then reason; ``remaining`` counts the run's other distinct reasons."""
    skipped = log.filter(F.lower(F.col("status")) == "skipped").select(
        "feature", F.to_date("created_at").alias("run_date"),
        F.when(F.coalesce(strip_ws("skip_reason"), F.lit("")) == "", F.lit("unknown")).otherwise(strip_ws("skip_reason")).alias("reason"),
    )
    per = skipped.groupBy("feature", "run_date", "reason").agg(F.count(F.lit(1)).alias("rows"))
    run = Window.partitionBy("feature", "run_date")
    ranked = per.withColumn("rank", F.row_number().over(run.orderBy(F.col("rows").desc(), F.col("reason").asc()))) \
        .withColumn("_n", F.count(F.lit(1)).over(run))
    return ranked.filter(F.col("rank") <= k).select(
        "feature", "run_date", F.col("rank").cast("int"), "reason", F.col("rows").cast("long"),
        F.greatest(F.col("_n") - F.lit(k), F.lit(0)).cast("long").alias("remaining"),
    )


def campaign_conversions(log: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign feature and send day: live emails (queued, sending or
    sent, with a known customer), how many were followed by a non-cancelled
    order of that customer within ``days`` days of the email, and the rate."""
    from audiencekit.operators.activity import converted_in_window

    emails = log.filter(live_status() & F.col("user_id").isNotNull()).select(
        "user_id", "feature", F.col("created_at").alias("from_ts"),
        (F.col("created_at") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("to_ts"))
    flagged = converted_in_window(emails, orders)
    return flagged.groupBy("feature", F.to_date("from_ts").alias("send_date")).agg(
        F.count(F.lit(1)).alias("emails"), F.sum(F.col("converted").cast("long")).alias("converted"),
    ).select("feature", "send_date", "emails", "converted", (F.col("converted") / F.col("emails")).alias("conversion_rate"))


def contact_pressure(log: DataFrame, days: int = 7) -> DataFrame:
    """Per customer: emails of all campaigns, and the largest number within ``days`` days.

    An email is a job with a live row, at the time of its first one. ``peak`` is the largest
    number in a window that starts at an email, ``peak_from`` the earliest such
    start and ``peak_features`` the features in that window. How many emails a
    window holds is the difference of two running counts, so a customer costs
    one sort however busy they are.
    """
    live = log.filter(live_status() & F.col("user_id").isNotNull())
    first = F.min(F.struct("created_at", "feature")).alias("first")
    emails = live.groupBy("user_id", "job_id").agg(first).select("user_id", "first.*")
    emails = emails.withColumn("at", F.timestamp_diff("MICROSECOND", ts_lit(datetime(1970, 1, 1)), F.col("created_at")))
    window, up_to = days * 86_400_000_000, Window.partitionBy("user_id").orderBy("at")
    until = F.count(F.lit(1)).over(up_to.rangeBetween(Window.unboundedPreceding, window - 1))
    before = F.count(F.lit(1)).over(up_to.rangeBetween(Window.unboundedPreceding, -1))
    peaks = emails.withColumn("n", until - before).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("emails"), F.max("n").alias("peak"),
        F.max_by(F.struct("created_at", "at"), F.struct(F.col("n"), -F.col("at"))).alias("start"))
    inside = emails.join(peaks, "user_id").filter(F.col("at").between(F.col("start.at"), F.col("start.at") + F.lit(window - 1)))
    features = inside.groupBy("user_id").agg(F.sort_array(F.collect_set("feature")).alias("peak_features"))
    return peaks.join(features, "user_id").select("user_id", "emails", "peak", F.col("start.created_at").alias("peak_from"), "peak_features")


def voucher_redemptions(vouchers: DataFrame, rules: DataFrame, as_of: datetime) -> DataFrame:
    """Per campaign, percent and month of start: personal vouchers issued, claimed, used, and expired without use."""
    owned = vouchers.join(rules.filter(F.col("rule_type") == "user").select(F.col("voucher_id").alias("id")), "id", "left_semi")
    code = F.col("code")
    campaign = (F.when(code.startswith("WBI8-") | code.startswith("WBI6-"), "restock").when(code.startswith("ANV"), "anniversary")
                .when(code.startswith("WB"), "winback").otherwise("birthday"))
    used = F.coalesce(F.exists("claims", lambda c: c["used_at"].isNotNull()), F.lit(False))
    rows = owned.select(
        campaign.alias("campaign"), F.col("amount").alias("percent"), F.trunc("start_at", "month").alias("month"),
        (F.coalesce(F.size("claims"), F.lit(0)) > 0).cast("long").alias("claimed"), used.cast("long").alias("used"),
        F.coalesce(~used & (F.col("expired_at") <= ts_lit(as_of)), F.lit(False)).cast("long").alias("expired_unused"))
    sums = [F.sum(c).alias(c) for c in ("claimed", "used", "expired_unused")]
    return rows.groupBy("campaign", "percent", "month").agg(F.count(F.lit(1)).alias("issued"), *sums).select(
        "campaign", "percent", "month", "issued", "claimed", "used", "expired_unused", (F.col("used") / F.col("issued")).alias("use_rate"))
