"""Weekly reminder of vouchers that run out, with what customers can still buy with them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import CampaignConfig
from audiencekit.functions.dates import rfc3339, ts_lit
from audiencekit.functions.rulevalues import decode_values
from audiencekit.functions.text import norm
from audiencekit.operators.profiles import contactable
from audiencekit.plans.campaigns import CampaignPlan, claim_url, documents, log_rows
from audiencekit.plans.context import Snapshot

FEATURE = "voucher_reminder"


def _rules(rules: DataFrame) -> DataFrame:
    """Per voucher: the lists of items and statuses that its rules name, and the largest numbers they ask for."""
    values, kind = decode_values(F.col("rule_value")), F.col("rule_type")
    # A number that can't be read is one that no item reaches.
    number = F.coalesce(F.get(values, F.lit(0)).try_cast("double"), F.lit(float("inf")))
    return rules.groupBy("voucher_id").agg(
        F.collect_list(F.when(kind == "item_id", values)).alias("item_lists"),
        F.collect_list(F.when(kind == "item_type", F.transform(values, F.lower))).alias("status_lists"),
        F.max(F.when(kind == "item_age_min", number)).alias("least_days"),
        F.max(F.when(kind == "gp_ratio_min", number)).alias("least_margin"))


def _in_all(lists: str, value: Column) -> Column:
    return F.forall(lists, lambda one: F.array_contains(one, value))


def expiring_vouchers(snap: Snapshot, days: int = 7) -> DataFrame:
    """Per customer, each unspent voucher that expires within ``days`` days, with every item it can still buy.

    Items are those that the customer wishlisted or that the voucher's rules
    name. They must be open for sale, cost the voucher's minimum and pass all
    of its rules.
    """
    t, clock = snap.tables, snap.clock
    unspent = ~F.coalesce(F.exists("claims", lambda c: c["used_at"].isNotNull()), F.lit(False))
    until = ts_lit(clock.as_of + timedelta(days=days))
    live = t.vouchers.filter((F.col("is_active") == 1) & unspent & (F.col("expired_at") > ts_lit(clock.as_of)) & (F.col("expired_at") <= until))
    live = live.select(F.col("id").alias("voucher_id"), "code", "amount", "max_discount", "min_purchase", "expired_at")
    rules = snap.stage(t.voucher_rules.join(live.select("voucher_id"), "voucher_id", "left_semi"), "reminder_rules")
    named = rules.select("voucher_id", "rule_type", F.explode(F.transform(
        decode_values(F.col("rule_value")), lambda value: value.try_cast("long"))).alias("value"))
    owners = named.filter("rule_type = 'user'").select("voucher_id", F.col("value").alias("user_id")).distinct().join(
        t.app_users.filter(contactable()).select("user_id"), "user_id", "left_semi")
    wished = owners.join(t.wishlists.select("user_id", "item_id"), "user_id").select("user_id", "voucher_id", "item_id")
    listed = owners.join(named.filter("rule_type = 'item_id'").select("voucher_id", F.col("value").alias("item_id")), "voucher_id")
    pairs = wished.unionByName(listed.select(*wished.columns)).distinct()
    items = snap.catalog.filter("is_open").select("item_id", "price", "status", "created_at", "margin")
    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), ts_lit(clock.as_of)) / F.lit(86_400_000_000)
    rows = pairs.join(live, "voucher_id").join(_rules(rules), "voucher_id").join(items, "item_id").filter(
        (F.col("price") >= F.col("min_purchase")) & _in_all("item_lists", F.col("item_id").cast("string"))
        & _in_all("status_lists", norm("status"))
        & (F.col("least_days").isNull() | (age >= F.col("least_days")))
        & (F.col("least_margin").isNull() | (F.col("margin") >= F.col("least_margin"))))
    saving = F.least(F.expr("price * amount div 100"), "max_discount")
    job_id = F.concat(F.lit(f"voucher-reminder-{clock.today.isoformat()}-user-"), F.col("user_id").cast("string"))
    return rows.select(job_id.alias("job_id"), "user_id", "voucher_id", "item_id", "code", "expired_at", "price", saving.alias("saving"))


def reminder_plan(snap: Snapshot, cfg: CampaignConfig) -> CampaignPlan:
    """One email per customer with their vouchers, the first to expire on top, and the items of each by saving."""
    rows = snap.stage(expiring_vouchers(snap), "reminders")
    shown = rows.join(snap.shown.select("item_id", "name", "url", "image_url"), "item_id")
    item = F.struct(F.col("item_id").cast("string").alias("id"), "name", "url", "image_url", "price", "saving")
    each = shown.groupBy("job_id", "user_id", "expired_at", "voucher_id", "code").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("saving")).alias("first"), "item_id", item.alias("item")))).alias("items"))
    voucher = F.struct("code", rfc3339(F.col("expired_at"), cfg.timezone_offset).alias("expired_at"),
                       claim_url(cfg, F.col("code")).alias("url"), F.transform("items", lambda x: x["item"]).alias("items"))
    emails = each.groupBy("job_id", "user_id").agg(
        F.array_sort(F.collect_list(F.struct("expired_at", "voucher_id", voucher.alias("voucher")))).alias("vouchers"))
    emails = emails.select("job_id", "user_id", F.transform("vouchers", lambda x: x["voucher"]).alias("vouchers"))
    emails = snap.stage(emails.join(snap.tables.app_users.select("user_id", "email"), "user_id"), "reminder_emails")
    metadata = F.struct(F.transform("vouchers", lambda x: x["code"]).alias("voucher_codes"))
    skipped = snap.spark.createDataFrame([], "job_id string, user_id string, feature string, reference_id string, skip_reason string")
    return CampaignPlan(FEATURE, FEATURE, rows, log_rows(emails, FEATURE, metadata), skipped,
                        documents(emails, snap, cfg, FEATURE, [F.col("vouchers")]))
