"""Manual runs of one campaign for a given cohort of customers.

``force`` sends now: it is the regular campaign with the cohort as its
audience, so the emails are the same. The weekday gate and cooldowns are
bypassed. It issues vouchers and writes payloads but no delivery-log rows, so
the regular runs are not suppressed by it. An existing voucher code blocks only
the birthday email (one birthday voucher per year). Restock and pre-order emails
use the wishlist snapshots (most recently restocked or readied items) instead
of last week's events, and a customer with none gets no email.

``preview`` is a dry run that changes no state: it shows the
customer's live voucher code for the campaign, or a stub when there is none
(birthday shows none), and restock uses the feed of the latest Friday,
falling back to the wishlist snapshot for customers without feed items.

Both work on any cohort size: every list is a grouped top-k, so a customer's
lists stay bounded, and the cohort is a DataFrame joined like any audience.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import CampaignConfig, RunClock
from audiencekit.operators import activity, events, history, ranking, recommend
from audiencekit.operators import audiences as Q
from audiencekit.operators.profiles import contactable
from audiencekit.operators.vouchers import live_vouchers, margin_tier
from audiencekit.plans.campaigns import BUILDERS, CAMPAIGNS, CampaignPlan
from audiencekit.plans.context import Snapshot

# Code patterns of each campaign's live vouchers, shown by the preview.
LIVE_PATTERNS = {"anniversary": ("ANV%", None), "winback": ("WB%", "WBI%")}
PREVIEW_STUB = "PREVIEW"
NEEDS_ITEMS = ("restock", "preorder")


def _ids(rows: DataFrame | None, name: str) -> DataFrame | None:
    """(user_id, pos, item_id) -> (user_id, <name> array in pos order); lists are bounded by their k."""
    if rows is None:
        return None
    return rows.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("pos", "item_id"))).alias("_l")).select(
        "user_id", F.transform("_l", lambda x: x["item_id"]).alias(name))


def _order_ids(orders: DataFrame | None) -> DataFrame | None:
    if orders is None:
        return None
    return _ids(orders.select("user_id", "pos", F.col("order_id").alias("item_id")), "order_ids")


def latest_friday(clock: RunClock) -> RunClock:
    """The run time moved back to the latest Friday on or before today."""
    back = (clock.as_of.weekday() - 4) % 7
    return RunClock(clock.as_of - timedelta(days=back))


def cohort_lists(snap: Snapshot, campaign: str, cohort: DataFrame, cfg: CampaignConfig,
                 preview: bool = False) -> DataFrame:
    """Per cohort customer: item_ids (the email's main list), extra_item_ids
    (its recommendations) and order_ids (past orders shown)."""
    t, clock, cat = snap.tables, snap.clock, snap.catalog
    users = cohort.select("user_id").distinct()
    wished = t.wishlists.join(users, "user_id", "left_semi")
    hist = snap.history.join(users, "user_id", "left_semi")
    main = extra = orders = None
    if campaign in ("birthday", "anniversary"):
        picks = ranking.personal_picks(activity.item_affinity(t.item_actions.join(users, "user_id", "left_semi"), snap.series), 3)
        if campaign == "birthday":
            main = ranking.wishlist_top_k(wished, cat, "open", 1)
            extra = picks.select("user_id", "pos", "item_id")
        else:
            wish = ranking.wishlist_top_k(wished, cat, "open_unsold", 3)
            main = recommend.backfill_personal(users, wish, picks, ranking.most_viewed(cat, 3), t.catalog_items, 6)
            orders = hist.filter(F.col("pos") == 1).select("user_id", F.lit(1).alias("pos"), "order_id")
    elif campaign == "cart":
        main = ranking.cart_top_k(t.cart_lines.join(users, "user_id", "left_semi"), snap.items, 4)
        anchors = history.latest_order_anchor(t.shop_orders, t.order_lines, t.item_products).join(users, "user_id", "left_semi")
        known = recommend.known_pairs(anchors.select("user_id", "item_id"), recommend.carted_pairs(t.cart_lines),
                                      recommend.bought_pairs(t.shop_orders, t.order_lines, "paid"))
        related = recommend.related_items(anchors, cat, known, 3)
        extra = recommend.backfill_related(users, related, ranking.most_viewed(cat, 3), hist, snap.links.placeholder_name, 3)
        orders = hist.groupBy("user_id").agg(F.max("pos").alias("_p")).join(hist, "user_id").filter(
            F.col("pos") == F.col("_p")).select("user_id", F.lit(1).alias("pos"), "order_id")
    elif campaign == "discount":
        main = ranking.discounted_wishlist_top_k(wished, snap.sendable(), 12)
        pool = recommend.fill_pool(snap.discounts)
        extra = recommend.discount_fill(recommend.series_interests(wished, snap.discounts), pool,
                                        recommend.wishlisted_in_pool(wished, pool), clock.as_of, 12)
    elif campaign == "winback":
        main = recommend.backfill_ready(users, ranking.wishlist_top_k(wished, cat, "open", 12),
                                        ranking.trending_items(cat, snap.scores, 15), 12)
        orders = history.recent_orders(hist, 3, clock.midnight)
    elif campaign == "restock":
        main = ranking.restock_wishlist_snapshot(users, wished, snap.items, snap.prices(), clock.as_of, 5)
        if preview:
            friday = latest_friday(clock)
            feed = Q.restock_feed(t.stock_logs, snap.items, cat, wished, t.app_users, t.delivery_logs, friday,
                                  cfg.restock_days).filter(F.col("pos") <= cfg.restock_cap)
            main = feed.select("user_id", "pos", "item_id").unionByName(
                main.join(feed.select("user_id"), "user_id", "left_anti").select("user_id", "pos", "item_id"))
        anchors = history.completed_purchase_anchor(t.shop_orders, t.order_lines, t.item_products).join(
            users, "user_id", "left_semi")
        known = recommend.known_pairs(anchors.select("user_id", "item_id"), recommend.wishlisted_pairs(t.wishlists),
                                      recommend.bought_pairs(t.shop_orders, t.order_lines, "paid_loose", ordered_only=True))
        pool = recommend.cross_sell_pool(cat, snap.scores)
        extra = recommend.cross_sell_grid(recommend.series_cross_sell(anchors, pool, known, clock.as_of, 6),
                                          recommend.category_cross_sell(anchors, pool, known, 6), anchors, 6)
    elif campaign == "preorder":
        conv = events.latest_item_event(events.conversion_events(t.stock_logs, None, None))
        main = ranking.ready_wishlist_snapshot(users, wished, snap.items, conv, clock.as_of, 5)
    else:
        raise ValueError(f"unknown campaign {campaign!r}")
    out = users
    for frame in (_ids(main, "item_ids"), _ids(extra, "extra_item_ids"), _order_ids(orders)):
        if frame is not None:
            out = out.join(frame, "user_id", "left")
    empty = F.array().cast("array<bigint>")
    return out.select(
        "user_id", *[F.coalesce(F.col(c), empty).alias(c) if c in out.columns else empty.alias(c)
                     for c in ("item_ids", "extra_item_ids", "order_ids")])


def _margins(snap: Snapshot, lists: DataFrame) -> DataFrame:
    items = lists.select("user_id", F.explode("item_ids").alias("item_id"))
    return items.join(snap.catalog.select("item_id", "margin"), "item_id", "left").select("user_id", "margin")


def _job_id(kind: str, campaign: str, clock: RunClock) -> Column:
    prefix = CAMPAIGNS[campaign][0]
    stamp = f"{clock.as_of:%Y-%m-%dT%H%M%S}" if kind == "force" else clock.today.isoformat()
    return F.concat(F.lit(f"{kind}-{prefix}-{stamp}-user-"), F.col("user_id").cast("string"))


def _known_users(snap: Snapshot, cohort: DataFrame) -> DataFrame:
    """Cohort members that exist and can be emailed, with their name and email."""
    return snap.tables.app_users.filter(contactable()).select("user_id", "name", "email").join(
        cohort.select("user_id").distinct(), "user_id", "left_semi")


def preview_campaign(snap: Snapshot, campaign: str, cohort: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """The jobs one campaign would build for the cohort, changing no state."""
    users = _known_users(snap, cohort)
    lists = cohort_lists(snap, campaign, users, cfg, preview=True)
    out = users.select("user_id").join(lists, "user_id", "left")
    clock, t = snap.clock, snap.tables
    if campaign in LIVE_PATTERNS:
        like, not_like = LIVE_PATTERNS[campaign]
        live = live_vouchers(t.vouchers, t.voucher_rules, like, not_like, clock.as_of).select("user_id", "code")
        out = out.join(live, "user_id", "left").withColumn("voucher_code", F.coalesce("code", F.lit(PREVIEW_STUB)))
    elif campaign == "restock":
        tier = margin_tier(_margins(snap, lists).filter(F.col("margin").isNotNull()))
        lv = None
        for pct in (8, 6):
            one = live_vouchers(t.vouchers, t.voucher_rules, f"WBI{pct}-%", None, clock.as_of).select(
                "user_id", F.lit(pct).alias("tier"), "code")
            lv = one if lv is None else lv.unionByName(one)
        out = out.join(tier, "user_id", "left").join(lv, ["user_id", "tier"], "left").withColumn(
            "voucher_code", F.when(F.coalesce("tier", F.lit(0)) > 0, F.coalesce("code", F.lit(PREVIEW_STUB))))
    else:
        out = out.withColumn("voucher_code", F.lit(None).cast("string"))
    skipped = F.lit(campaign in NEEDS_ITEMS) & (F.size("item_ids") == 0)
    return out.select(
        _job_id("preview", campaign, clock).alias("job_id"), F.lit(campaign).alias("campaign"), "user_id",
        F.when(skipped, F.lit("skipped")).otherwise(F.lit("preview")).alias("status"),
        F.when(skipped, F.lit("no_items")).alias("skip_reason"),
        F.when(~skipped, F.col("voucher_code")).alias("voucher_code"),
        "item_ids", "extra_item_ids", "order_ids",
    )


def force_plan(snap: Snapshot, campaign: str, cohort: DataFrame, cfg: CampaignConfig) -> CampaignPlan:
    """A plan that sends one campaign to the cohort now: vouchers and payloads,
    no delivery-log rows."""
    plan = BUILDERS[campaign](snap, cfg, cohort)
    job_id = F.when(F.col("job_id").startswith("skip-"), F.col("job_id")).otherwise(_job_id("force", campaign, snap.clock))
    return replace(plan, jobs=plan.jobs.withColumn("job_id", job_id), payloads=plan.payloads.withColumn("job_id", job_id),
                   queued=plan.queued.limit(0), skipped=plan.skipped.limit(0))
