"""Ready-to-run jobs over a folder of shop tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
whole tables and returns a DataFrame; campaign jobs also write their state
under a run folder. ``DEFAULT_AS_OF`` is the run time used when none is
given (a Friday afternoon, so the weekly restock run is due).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.config import CampaignConfig, Links, RunClock, VoucherPolicy
from audiencekit.functions.dates import ts_lit
from audiencekit.operators import activity, audiences, catalog, events, history, profiles, ranking, recommend
from audiencekit.operators import suppression, taste, vouchers
from audiencekit.plans import planning, reports
from audiencekit.plans.context import Snapshot
from audiencekit.plans.reports import run_summary, skip_reasons
from audiencekit.plans.runner import RunStopped, StateStore, append, issued_by_campaign, resume_run, run_campaigns, run_jobs
from audiencekit.session import scratch_folder, write_and_read
from audiencekit.sources import outbox
from audiencekit.sources.ledger import log_failed_update, log_queued_merge, log_skipped_merge
from audiencekit.sources.tables import load_tables

DEFAULT_AS_OF = "2026-07-10 16:00:00"


def _snap(spark: SparkSession, tables_dir: str, as_of: str, links: Links = Links()) -> Snapshot:
    return Snapshot(load_tables(spark, tables_dir), RunClock.of(as_of), links)


def _staged_snap(spark: SparkSession, tables_dir: str, as_of: str, links: Links = Links()) -> Snapshot:
    """A snapshot that writes the frames which a whole campaign reuses, so each large table is scanned once."""
    return Snapshot(load_tables(spark, tables_dir), RunClock.of(as_of), links, stage_dir=scratch_folder(spark, "stage"))


def _stored(spark: SparkSession, out_dir: str | None, table: str) -> str:
    """Where a job writes the new version of a table: below ``out_dir``, or a new shared folder without one."""
    return f"{(out_dir or scratch_folder(spark, 'tables')).rstrip('/')}/{table}"


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several branches of one job reuse to a new folder
    under the shared checkpoint root and read it back, so the large order
    tables behind it are scanned once instead of once per branch."""
    return write_and_read(df, f"{scratch_folder(spark, 'stage')}/{name}")


# ------------------------------------------------------------- predicates
def contactable_users(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return profiles.contactable_users(load_tables(spark, tables_dir).app_users)


def sellable_items(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return profiles.sellable_items(t.catalog_items, t.item_products, RunClock.of(as_of).today)


def qualifying_orders(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return profiles.qualifying_orders(load_tables(spark, tables_dir).shop_orders)


def discounted_items(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return profiles.discounted_items(t.catalog_items, t.item_products, RunClock.of(as_of).today)


def display_prices(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return catalog.display_prices(t.catalog_items, t.item_products, RunClock.of(as_of).today)


def item_margins(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return catalog.item_margins(load_tables(spark, tables_dir).item_products)


def restock_events(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Restock rows of the ``days`` days before the run's midnight."""
    c = RunClock.of(as_of)
    return events.restock_events(load_tables(spark, tables_dir).stock_logs, c.midnight - timedelta(days=days), c.midnight)


def conversion_events(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Pre-order conversions of the ``days`` days before as_of."""
    c = RunClock.of(as_of)
    return events.conversion_events(load_tables(spark, tables_dir).stock_logs, c.days_ago(days), c.as_of)


# ------------------------------------------------------------------ joins
def item_catalog(spark, tables_dir, as_of=DEFAULT_AS_OF, links: Links = Links()) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return catalog.display_catalog(catalog.item_catalog(t.catalog_items, t.item_products, RunClock.of(as_of).today, links))


def primary_image(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return catalog.primary_image(load_tables(spark, tables_dir).catalog_items)


def hydrate_ranked(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display rows for every user's 12 best open wishlist items."""
    s = _snap(spark, tables_dir, as_of)
    ranked = ranking.wishlist_top_k(s.tables.wishlists, s.catalog, "open", 12)
    return catalog.hydrate_ranked(ranked, s.catalog)


def _week_restocks(s: Snapshot, days: int = 7) -> DataFrame:
    ev = events.restock_events(s.tables.stock_logs, s.clock.midnight - timedelta(days=days), s.clock.midnight)
    return events.latest_item_event(ev)


def item_watchers(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contactable wishlisters of last week's restocked items."""
    s = _snap(spark, tables_dir, as_of)
    return events.item_watchers(_week_restocks(s), s.tables.wishlists, s.tables.app_users)


def latest_item_event(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest qualifying restock time per item over the whole stock log."""
    return events.latest_item_event(events.restock_events(load_tables(spark, tables_dir).stock_logs, None, None))


def arbitrate_events(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return events.arbitrate_events(_week_restocks(s), s.tables.catalog_items, s.tables.stock_logs, s.clock.as_of)


def suppress_recent(spark, tables_dir, as_of=DEFAULT_AS_OF, feature: str = "discounted_wishlist", days: int = 7) -> DataFrame:
    t = load_tables(spark, tables_dir)
    aud = profiles.contactable_users(t.app_users).select("user_id")
    return suppression.suppress_recent(aud, t.delivery_logs, feature, RunClock.of(as_of).days_ago(days))


def suppress_since_activity(spark, tables_dir, as_of=DEFAULT_AS_OF, feature: str = "leftover_cart") -> DataFrame:
    t = load_tables(spark, tables_dir)
    aud = activity.last_activity(t.cart_lines, t.shop_orders).select("user_id", "last_activity")
    return suppression.suppress_since_activity(aud, t.delivery_logs, feature)


def suppress_announced(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Wishlist pairs that have not been announced in the last 90 days."""
    t = load_tables(spark, tables_dir)
    pairs = t.wishlists.select("user_id", "item_id").distinct()
    return suppression.suppress_announced(pairs, t.delivery_logs, RunClock.of(as_of).as_of)


def logged_this_year(spark, tables_dir, as_of=DEFAULT_AS_OF, feature: str = "birthday_voucher") -> DataFrame:
    t = load_tables(spark, tables_dir)
    aud = profiles.contactable_users(t.app_users).select("user_id")
    return suppression.logged_this_year(aud, t.delivery_logs, feature, RunClock.of(as_of).as_of.year)


def prior_campaign_years(spark, tables_dir, as_of=DEFAULT_AS_OF, feature: str = "anniversary_voucher") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return suppression.prior_campaign_years(t.delivery_logs, feature, RunClock.of(as_of).as_of.year)


def email_conversions(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per delivered email (user, sent time, sent time + days): did the user
    place a non-cancelled order in that window?"""
    t = load_tables(spark, tables_dir)
    windows = t.delivery_logs.filter(profiles.live_status() & F.col("user_id").isNotNull()).select(
        "user_id", F.col("created_at").alias("from_ts"),
        (F.col("created_at") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("to_ts"))
    return activity.converted_in_window(windows, t.shop_orders).select("user_id", "from_ts", "to_ts", "converted")


def exclude_known(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 12) -> DataFrame:
    """Shop-wide top-k open items for every user with a cart, minus what the
    user already bought, carted or wishlisted."""
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    users = t.cart_lines.select("user_id").distinct()
    cand = recommend.per_user(users, ranking.most_viewed(s.catalog, k))
    return recommend.exclude_known(
        cand, recommend.wishlisted_pairs(t.wishlists), recommend.carted_pairs(t.cart_lines),
        recommend.bought_pairs(t.shop_orders, t.order_lines, "paid"),
    ).select("user_id", "item_id")


def order_history(spark, tables_dir, as_of=DEFAULT_AS_OF, links: Links = Links()) -> DataFrame:
    return _snap(spark, tables_dir, as_of, links).history


def resolve_recipients(spark, terms: DataFrame, tables_dir: str, exact: bool = False) -> DataFrame:
    from audiencekit.operators.recipients import resolve_recipients as resolve

    return resolve(terms, load_tables(spark, tables_dir).app_users, exact)


# ------------------------------------------------------------ aggregations
def lifetime_spend(spark, tables_dir, as_of=DEFAULT_AS_OF, profile: str = "paid") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return activity.lifetime_spend(t.app_users, t.shop_orders, profile)


def last_activity(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return activity.last_activity(t.cart_lines, t.shop_orders)


def popularity_scores(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return activity.popularity_scores(load_tables(spark, tables_dir).item_actions, RunClock.of(as_of).as_of)


def item_affinity(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return activity.item_affinity(s.tables.item_actions, s.series)


def series_interests(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return recommend.series_interests(s.tables.wishlists, s.discounts)


def wishlisted_in_pool(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return recommend.wishlisted_in_pool(s.tables.wishlists, recommend.fill_pool(s.discounts))


def _restock_feed(s: Snapshot, days: int = 7) -> DataFrame:
    t = s.tables
    return audiences.restock_feed(t.stock_logs, s.items, s.catalog, t.wishlists, t.app_users, t.delivery_logs, s.clock, days)


def margin_tier(spark, tables_dir, as_of=DEFAULT_AS_OF, cap: int = 10) -> DataFrame:
    """Voucher tier of every restock-feed user over the items the email shows."""
    s = _snap(spark, tables_dir, as_of)
    capped = _restock_feed(s).filter(F.col("pos") <= cap)
    return vouchers.margin_tier(capped.select("user_id", "margin"))


def collect_digest(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """First k restock-feed items per user."""
    s = _snap(spark, tables_dir, as_of)
    return ranking.collect_digest(_restock_feed(s).select("user_id", "item_id", "pos"), k)


def discount_grid(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    wished, fill = _discount_lists(s)
    return recommend.discount_grid(wished, fill)


def _discount_lists(s: Snapshot) -> tuple[DataFrame, DataFrame]:
    t = s.tables
    # Every discount list reads only wishlist rows of items with a live named
    # discount (sendable and fill-pool items are named too): filter the large
    # wishlist table once and reuse the written subset.
    wl = _written(s.spark, recommend.named_wishlist_rows(t.wishlists, s.discounts), "wishlists")
    wished = ranking.discounted_wishlist_top_k(wl, s.sendable(), 12)
    pool = recommend.fill_pool(s.discounts)
    fill = recommend.discount_fill(recommend.series_interests(wl, s.discounts), pool,
                                   recommend.wishlisted_in_pool(wl, pool), s.clock.as_of, 12)
    return wished, fill


def voucher_scope(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Item scope of each user's anniversary-style email lists (wishlist,
    personal picks, most viewed)."""
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    users = profiles.contactable_users(t.app_users).select("user_id")
    wish = ranking.wishlist_top_k(t.wishlists, s.catalog, "open_unsold", 3)
    picks = ranking.personal_picks(activity.item_affinity(t.item_actions, s.series), 3).select("user_id", "pos", "item_id")
    pop = recommend.per_user(users, ranking.most_viewed(s.catalog, 3))
    rows = (wish.withColumn("list_no", F.lit(1)).unionByName(picks.withColumn("list_no", F.lit(2)))
            .unionByName(pop.withColumn("list_no", F.lit(3))))
    return recommend.voucher_scope(rows)


# ---------------------------------------------------------------- windows
def personal_picks(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return ranking.personal_picks(activity.item_affinity(s.tables.item_actions, s.series), k)


def latest_order_anchor(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return history.latest_order_anchor(t.shop_orders, t.order_lines, t.item_products)


def completed_purchase_anchor(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return history.completed_purchase_anchor(t.shop_orders, t.order_lines, t.item_products)


def rotating_past_order(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    prior = suppression.prior_campaign_years(s.tables.delivery_logs, "anniversary_voucher", s.clock.as_of.year)
    return history.rotating_past_order(s.history, prior, s.clock.midnight)


def recent_orders(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return history.recent_orders(s.history, k, s.clock.midnight)


# ----------------------------------------------------------------- top-k
def wishlist_top_k(spark, tables_dir, as_of=DEFAULT_AS_OF, profile: str = "open", k: int = 12) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return ranking.wishlist_top_k(s.tables.wishlists, s.catalog, profile, k)


def cart_top_k(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return ranking.cart_top_k(s.tables.cart_lines, s.items, k)


def discounted_wishlist_top_k(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 12) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return ranking.discounted_wishlist_top_k(s.tables.wishlists, s.sendable(), k)


def most_viewed(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    return ranking.most_viewed(_snap(spark, tables_dir, as_of).catalog, k)


def trending_items(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    return ranking.trending_items(s.catalog, s.scores, k).select("pos", "item_id", "score")


def related_items(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    anchors = _written(spark, history.latest_order_anchor(t.shop_orders, t.order_lines, t.item_products), "anchors")
    known = _written(spark, recommend.known_pairs(anchors.select("user_id", "item_id"), recommend.carted_pairs(t.cart_lines),
                                                  recommend.bought_pairs(t.shop_orders, t.order_lines, "paid")), "known")
    return recommend.related_items(anchors, s.catalog, known, k, lambda rows, name: _written(spark, rows, name))


def discount_fill(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 12) -> DataFrame:
    return _discount_lists(_snap(spark, tables_dir, as_of))[1]


def bought_together(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 6) -> DataFrame:
    """Items that the same customers bought, for cross-sell where series and category fall short."""
    s = _snap(spark, tables_dir, as_of)
    sellable = s.catalog.filter(F.col("is_public_ready")).select("item_id")
    return recommend.bought_together(s.tables.shop_orders, s.tables.order_lines, sellable, k)


def learned_picks(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 10, test_days: int = 14, out_dir: str | None = None) -> DataFrame:
    """New items for each customer, from what customers of similar taste act on.

    The same method is also tested: picks from before the last ``test_days``
    days are compared with what customers acted on since. The share of
    customers with a hit is written to ``hit_rates`` in ``out_dir``, beside
    that of the most liked items.
    """
    s, cut = _snap(spark, tables_dir, as_of), RunClock.of(as_of).days_ago(test_days)
    sellable = _written(spark, s.catalog.filter("is_public_ready").select("item_id"), "sellable")
    liked = s.tables.item_actions.filter(F.col("created_at") <= ts_lit(s.clock.as_of)).groupBy("user_id", "item_id").agg(
        F.min("created_at").alias("since"))
    liked = _written(spark, liked, "liked")
    early = liked.filter(F.col("since") <= ts_lit(cut)).select("user_id", "item_id")
    known = _written(spark, taste.known_items(s.tables, cut), "known")
    likes = early.groupBy("item_id").agg(F.count(F.lit(1)).alias("likes"))
    later = liked.filter(F.col("since") > ts_lit(cut)).select("user_id", "item_id").join(known, ["user_id", "item_id"], "left_anti")
    rates = taste.hit_rates(taste.learned_picks(early, known, sellable, k), taste.most_liked(sellable.join(likes, "item_id"), k), later)
    rates.write.mode("overwrite").parquet(_stored(spark, out_dir, "hit_rates"))
    return taste.learned_picks(liked.select("user_id", "item_id"), taste.known_items(s.tables, datetime.max), sellable, k)


def _cross_sell_inputs(s: Snapshot):
    t = s.tables
    anchors = _written(s.spark, history.completed_purchase_anchor(t.shop_orders, t.order_lines, t.item_products),
                       "anchors")
    known = _written(s.spark, recommend.known_pairs(
        anchors.select("user_id", "item_id"), recommend.wishlisted_pairs(t.wishlists),
        recommend.bought_pairs(t.shop_orders, t.order_lines, "paid_loose", ordered_only=True)), "known")
    return anchors, known, _written(s.spark, recommend.cross_sell_pool(s.catalog, s.scores), "pool")


def series_cross_sell(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 6) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    anchors, known, pool = _cross_sell_inputs(s)
    return recommend.series_cross_sell(anchors, pool, known, s.clock.as_of, k)


def category_cross_sell(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 6) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    anchors, known, pool = _cross_sell_inputs(s)
    return recommend.category_cross_sell(anchors, pool, known, k)


def cross_sell_grid(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 6) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    anchors, known, pool = _cross_sell_inputs(s)
    return recommend.cross_sell_grid(recommend.series_cross_sell(anchors, pool, known, s.clock.as_of, k),
                                     recommend.category_cross_sell(anchors, pool, known, k), anchors, k)


def ready_wishlist_snapshot(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 5, cohort: DataFrame | None = None) -> DataFrame:
    """For a cohort (default: every contactable user)."""
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    cohort = cohort if cohort is not None else profiles.contactable_users(t.app_users).select("user_id")
    conv = events.latest_item_event(events.conversion_events(t.stock_logs, None, None))
    return ranking.ready_wishlist_snapshot(cohort, t.wishlists, s.items, conv, s.clock.as_of, k)


def restock_wishlist_snapshot(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 5, cohort: DataFrame | None = None) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    cohort = cohort if cohort is not None else profiles.contactable_users(s.tables.app_users).select("user_id")
    return ranking.restock_wishlist_snapshot(cohort, s.tables.wishlists, s.items, s.prices(), s.clock.as_of, k)


# ------------------------------------------------------------- backfills
def backfill_personal(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 6) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    users = profiles.contactable_users(t.app_users).select("user_id")
    wish = ranking.wishlist_top_k(t.wishlists, s.catalog, "open_unsold", 3)
    picks = ranking.personal_picks(activity.item_affinity(t.item_actions, s.series), 3)
    return recommend.backfill_personal(users, wish, picks, ranking.most_viewed(s.catalog, 3), t.catalog_items, k)


def backfill_ready(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 12) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    users = profiles.contactable_users(t.app_users).select("user_id")
    wish = ranking.wishlist_top_k(t.wishlists, s.catalog, "open", 12)
    return recommend.backfill_ready(users, wish, ranking.trending_items(s.catalog, s.scores, 15), k)


def backfill_related(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    users = s.history.select("user_id").distinct()
    related = related_items(spark, tables_dir, as_of, k)
    return recommend.backfill_related(users, related, ranking.most_viewed(s.catalog, 3), s.history,
                                      s.links.placeholder_name, k)


# -------------------------------------------------------------- audiences
def birthday_audience(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audiences.birthday_audience(load_tables(spark, tables_dir).app_users, RunClock.of(as_of))


def anniversary_audience(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return audiences.anniversary_audience(t.app_users, t.shop_orders, RunClock.of(as_of))


def cart_audience(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    return audiences.cart_audience(t.app_users, t.cart_lines, t.shop_orders, s.items, t.delivery_logs, s.clock)


def discount_audience(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    return audiences.discount_audience(t.app_users, t.wishlists, s.starting(), t.delivery_logs, s.clock)


def winback_audience(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return audiences.winback_audience(t.app_users, t.shop_orders, t.delivery_logs, RunClock.of(as_of))


def restock_feed(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return _restock_feed(_snap(spark, tables_dir, as_of), days)


def preorder_feed(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    return audiences.preorder_feed(t.stock_logs, s.catalog, t.wishlists, t.app_users, t.delivery_logs, s.clock)


def restock_digest(spark, tables_dir, as_of=DEFAULT_AS_OF, cap: int = 10) -> DataFrame:
    """For each customer: which wishlisted items came back last week (first
    ``cap`` in feed order) and which voucher tier they earn."""
    s = _snap(spark, tables_dir, as_of)
    feed = _written(spark, _restock_feed(s), "feed")
    digest = ranking.collect_digest(feed.select("user_id", "item_id", "pos"), cap)
    tiers = vouchers.margin_tier(feed.filter(F.col("pos") <= cap).select("user_id", "margin"))
    return digest.join(tiers, "user_id").select("user_id", "item_ids", "item_count", "tier")


# --------------------------------------------------------------- vouchers
def live_vouchers(spark, tables_dir, as_of=DEFAULT_AS_OF, like: str = "WBI8-%", not_like: str | None = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return vouchers.live_vouchers(t.vouchers, t.voucher_rules, like, not_like, RunClock.of(as_of).as_of)


def extend_scope(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Extend the item scope of live high-tier restock vouchers with the
    items of this week's restock emails (the reuse step), and store the rules."""
    s = _snap(spark, tables_dir, as_of)
    t = s.tables
    live = vouchers.live_vouchers(t.vouchers, t.voucher_rules, "WBI8-%", None, s.clock.as_of)
    digest = ranking.collect_digest(_written(spark, _restock_feed(s), "feed").select("user_id", "item_id", "pos"), 10)
    additions = live.join(digest, "user_id").select("voucher_id", "item_ids")
    changes = _written(spark, vouchers.extend_scope(t.voucher_rules, additions), "changes")
    stored = vouchers.change_rules(t.voucher_rules, None, changes, s.clock.as_of, _stored(spark, out_dir, "voucher_rules"))
    scopes = stored.filter(F.col("rule_type") == "item_id").select("voucher_id", "rule_value")
    return changes.select("voucher_id", "created").join(scopes, "voucher_id").select("voucher_id", "rule_value", "created")


def issue_vouchers(spark, tables_dir, coded: DataFrame, policy: VoucherPolicy, as_of, start=None,
                   out_dir: str | None = None) -> DataFrame:
    """Issue a voucher per coded customer (user_id, user_name, code), append the new ones to a stored copy
    of the vouchers table, and return the terms, those of new vouchers as stored."""
    t, clock = load_tables(spark, tables_dir), RunClock.of(as_of)
    issued = _written(spark, vouchers.issue_vouchers(coded, t.vouchers, policy, start or clock.as_of), "issued")
    issued = vouchers.settle_ids(issued, t.vouchers, lambda rows, turn: _written(spark, rows, f"issued_{turn}"))
    new = vouchers.new_voucher_rows(issued, policy, clock.as_of)
    stored = vouchers.append_vouchers(t.vouchers, new, _stored(spark, out_dir, "vouchers"))
    fresh = issued.filter(~F.col("existed")).select("user_id", F.col("voucher_id").alias("id"), "existed").join(stored, "id")
    return issued.filter("existed").unionByName(fresh.withColumnRenamed("id", "voucher_id").select(*issued.columns))


def link_pricing(spark, tables_dir, new: DataFrame, policy: VoucherPolicy, as_of, out_dir: str | None = None) -> DataFrame:
    """Link new vouchers (voucher_id) to the policy's pricing voucher and return the links as stored."""
    t = load_tables(spark, tables_dir)
    links = vouchers.link_pricing(new, t.vouchers, policy, RunClock.of(as_of).as_of)
    stored = vouchers.append_aliases(t.voucher_pricing_aliases, links, _stored(spark, out_dir, "voucher_pricing_aliases"))
    return stored.join(new, "voucher_id", "left_semi").select("voucher_id", "pricing_voucher_id", "alias_mode")


def expand_rules(spark, tables_dir, new: DataFrame, scope: DataFrame, policy: VoucherPolicy, as_of,
                 out_dir: str | None = None) -> DataFrame:
    """Write the rules of new vouchers (voucher_id, user_id) and append them to a stored copy of the rules table."""
    t, clock = load_tables(spark, tables_dir), RunClock.of(as_of)
    rows = _written(spark, vouchers.expand_rules(new, scope, policy, clock.as_of), "rules")
    vouchers.change_rules(t.voucher_rules, rows, None, clock.as_of, _stored(spark, out_dir, "voucher_rules"))
    return rows.select("voucher_id", "seq", "rule_type", "rule_value", "rule_operator")


def reuse_or_issue(spark, tables_dir, requests: DataFrame, secret: str, as_of,
                   pricing_code: str, tiers: tuple[VoucherPolicy, ...] = CampaignConfig().restock_tiers,
                   out_dir: str | None = None) -> DataFrame:
    """Decide on a restock voucher per request (user_id, tier, item_ids) and store the vouchers, rules and links that follow."""
    t, clock, cfg = load_tables(spark, tables_dir), RunClock.of(as_of), CampaignConfig(pricing_code=pricing_code)
    out = vouchers.reuse_or_issue(requests, t.vouchers, t.voucher_rules, secret, clock, clock.midnight,
                                  tuple(cfg.priced(p) for p in tiers), lambda rows, name: _written(spark, rows, name))
    vouchers.append_vouchers(t.vouchers, out["new_vouchers"], _stored(spark, out_dir, "vouchers"))
    vouchers.change_rules(t.voucher_rules, out["new_rules"], out["scope_changes"], clock.as_of, _stored(spark, out_dir, "voucher_rules"))
    vouchers.append_aliases(t.voucher_pricing_aliases, out["aliases"], _stored(spark, out_dir, "voucher_pricing_aliases"))
    return out["decisions"]


# ---------------------------------------------------------------- reports
def skip_reasons_report(spark, tables_dir, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return skip_reasons(load_tables(spark, tables_dir).delivery_logs, k)


def log_run_summary(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run summary of every past run in the delivery log, a run being one
    feature on one day; live rows count as queued."""
    log = load_tables(spark, tables_dir).delivery_logs
    st = F.lower(F.trim(F.col("status")))
    outcomes = log.select(
        F.col("feature").alias("campaign"), F.date_format("created_at", "yyyy-MM-dd").alias("run_id"), "job_id",
        F.when(st.isin("queued", "sending", "sent"), F.lit("queued")).when(st == "skipped", F.lit("skipped"))
        .when(st.isin("failed", "dead_letter"), F.lit("failed")).alias("outcome"),
    ).filter(F.col("outcome").isNotNull())
    runs = outcomes.select("campaign", "run_id").distinct().select(
        "campaign", "run_id", F.lit(False).alias("weekday_skipped"), F.lit(None).cast("string").alias("error"))
    return run_summary(runs, outcomes)


def campaign_conversions(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per campaign feature and send day: live emails, how many were followed
    by a non-cancelled order within ``days`` days, and the conversion rate."""
    from audiencekit.plans.reports import campaign_conversions as conversions

    t = load_tables(spark, tables_dir)
    return conversions(t.delivery_logs, t.shop_orders, days)


def contact_pressure(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers' busiest seven days over all campaigns, to find those who are mailed too often."""
    return reports.contact_pressure(load_tables(spark, tables_dir).delivery_logs)


def campaign_lift(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the emails of each campaign bring orders that would not come anyway."""
    from audiencekit.plans import lift

    t = load_tables(spark, tables_dir)
    return lift.campaign_lift(t.delivery_logs, t.shop_orders, t.app_users, RunClock.of(as_of).as_of)


def voucher_redemptions(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What became of the vouchers of each campaign, percent and month."""
    t = load_tables(spark, tables_dir)
    return reports.voucher_redemptions(t.vouchers, t.voucher_rules, RunClock.of(as_of).as_of)


# -------------------------------------------------------------- planning
def audience_calendar(spark, tables_dir, as_of=DEFAULT_AS_OF, days: int = 28, first: date | None = None,
                      last: date | None = None, hour: int | None = None) -> DataFrame:
    c = RunClock.of(as_of)
    last = last or c.today
    first = first or (last - timedelta(days=days - 1))
    return planning.audience_calendar(load_tables(spark, tables_dir), first, last, c.as_of.hour if hour is None else hour)


def restock_window_sweep(spark, tables_dir, as_of=DEFAULT_AS_OF, windows: tuple[int, ...] = (7, 21, 30, 60, 90)) -> DataFrame:
    return planning.restock_window_sweep(_snap(spark, tables_dir, as_of), windows)


def load_campaign_tables(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    from audiencekit.sources.validation import load_and_validate

    return load_and_validate(spark, tables_dir, out_dir or scratch_folder(spark, "typed"))


# --------------------------------------------------------------- campaigns
def run_campaign(spark, tables_dir, campaign: str, as_of, state_dir: str, secret: str | None = None,
                 pricing_code: str | None = None, links: Links = Links()) -> DataFrame:
    """Run one campaign end to end (vouchers, log, outbox, report) and return its jobs.

    ``state_dir`` keeps what runs have sent and issued. Give all runs the same
    one, or customers get the same email again. Campaigns with vouchers need
    ``secret`` for the codes and ``pricing_code``, the pricing voucher that new
    vouchers link to.
    """
    store = StateStore(spark, tables_dir, state_dir)
    cfg = CampaignConfig(secret=secret, pricing_code=pricing_code, links=links)
    rid = run_campaigns(store, [campaign], as_of, cfg)
    return run_jobs(store, rid, campaign)


def export_job_payloads(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Build the discount jobs and write their payloads to an outbox."""
    from audiencekit.plans.campaigns import discount_campaign as plan_discount

    s = _staged_snap(spark, tables_dir, as_of)
    cfg = CampaignConfig()
    payloads = plan_discount(s, cfg).payloads
    run_id = f"{s.clock.as_of:%Y%m%dT%H%M%S}"
    path = out_dir or scratch_folder(spark, "outbox")
    outbox.export_job_payloads(payloads, run_id, path)
    # An explicit schema reads a run that exported no job as an empty table.
    return (spark.read.schema("job_id string, payload string, queue_name string, run_id string").parquet(path)
            .filter(F.col("run_id") == run_id).select("queue_name", "run_id", "job_id", "payload"))


def log_queued_merge_job(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The delivery log after merging this run's discount and cart jobs."""
    from audiencekit.plans.campaigns import cart_campaign as plan_cart, discount_campaign as plan_discount

    s = _staged_snap(spark, tables_dir, as_of)
    cfg = CampaignConfig()
    queued = plan_discount(s, cfg).queued.unionByName(plan_cart(s, cfg).queued)
    return write_and_read(log_queued_merge(s.tables.delivery_logs, queued, s.clock.as_of), _stored(spark, out_dir, "delivery_logs")).select(
        "job_id", "attempt", "user_id", "feature", "reference_id", "status", "metadata", "queued_at", "created_at", "updated_at")


def log_failures(spark, log: DataFrame, failures: DataFrame, as_of, out_dir: str | None = None) -> DataFrame:
    """The delivery log, as stored, after marking the jobs in ``failures`` (job_id, attempt, reason) as failed."""
    return write_and_read(log_failed_update(log, failures, RunClock.of(as_of).as_of), _stored(spark, out_dir, "delivery_logs")).select(
        "job_id", "attempt", "status", "failure_reason", "failed_at", "updated_at")


def log_skipped_merge_job(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The delivery log after merging this run's discount and cart skips."""
    from audiencekit.plans.campaigns import cart_campaign as plan_cart, discount_campaign as plan_discount

    s = _staged_snap(spark, tables_dir, as_of)
    cfg = CampaignConfig()
    skips = plan_discount(s, cfg).skipped.unionByName(plan_cart(s, cfg).skipped)
    return write_and_read(log_skipped_merge(s.tables.delivery_logs, skips, s.clock.as_of), _stored(spark, out_dir, "delivery_logs")).select(
        "job_id", "attempt", "user_id", "feature", "status", "skip_reason", "skipped_at", "updated_at")


# --------------------------------------------------------------- streams
def action_dedupe_stream(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    from audiencekit.streaming import streams

    base = out_dir or scratch_folder(spark, "streams")
    return streams.action_dedupe_stream(spark, tables_dir, f"{base}/actions", f"{base}/_checkpoint")


def restock_event_stream(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    from audiencekit.streaming import streams

    base = out_dir or scratch_folder(spark, "streams")
    return streams.restock_event_stream(spark, tables_dir, f"{base}/restocks", f"{base}/_checkpoint")


def popularity_score_stream(spark, tables_dir, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    from audiencekit.streaming import streams

    base = out_dir or scratch_folder(spark, "streams")
    return streams.popularity_score_stream(spark, tables_dir, f"{base}/scores", f"{base}/_checkpoint")


# ------------------------------------------------------------ cohort runs
def cohort_force_campaign(spark, tables_dir, campaign: str, as_of, state_dir: str,
                          secret: str | None = None, pricing_code: str | None = None, links: Links = Links()) -> DataFrame:
    """Send one campaign now to the customers picked for it in campaign_cohorts,
    bypassing audience rules, weekday and cooldown: vouchers and payloads are written, no log rows."""
    from audiencekit.plans.cohort import force_plan

    store = StateStore(spark, tables_dir, state_dir)
    cohort = load_tables(spark, tables_dir).campaign_cohorts.filter(F.col("campaign") == campaign)
    cfg = CampaignConfig(secret=secret, pricing_code=pricing_code, links=links)
    rid = run_campaigns(store, [campaign], as_of, cfg, build=lambda snap: [force_plan(snap, campaign, cohort, cfg)])
    return run_jobs(store, rid, campaign)


def cohort_preview_campaign(spark, tables_dir, as_of=DEFAULT_AS_OF, links: Links = Links()) -> DataFrame:
    """Dry run of each campaign for the customers picked for it in
    campaign_cohorts: the jobs that would be built, with
    live voucher codes or stubs. No state is written."""
    from audiencekit.plans.cohort import preview_campaign

    s = _staged_snap(spark, tables_dir, as_of, links)
    cfg = CampaignConfig(links=links)
    out = None
    for c in ALL_CAMPAIGNS:
        one = preview_campaign(s, c, s.tables.campaign_cohorts.filter(F.col("campaign") == c), cfg)
        out = one if out is None else out.unionByName(one)
    return out


# ------------------------------------------------------------ batch runs
ALL_CAMPAIGNS = ("birthday", "anniversary", "cart", "discount", "winback", "restock", "preorder")


def daily_campaign_batch(spark, tables_dir, as_of, state_dir: str, secret: str | None = None,
                         pricing_code: str | None = None, links: Links = Links()) -> DataFrame:
    """All seven campaigns on one snapshot, one materialized run, one commit;
    returns queued and skipped counts per campaign from the run report."""
    store = StateStore(spark, tables_dir, state_dir)
    rid = run_campaigns(store, list(ALL_CAMPAIGNS), as_of, CampaignConfig(secret=secret, pricing_code=pricing_code, links=links))
    return spark.read.parquet(store.path("reports", rid)).select("campaign", "queued", "skipped")


def campaign_week_replay(spark, tables_dir, as_of, state_dir: str, secret: str | None = None,
                         pricing_code: str | None = None, days: int = 7, links: Links = Links()) -> DataFrame:
    """Run all campaigns on each of the ``days`` days that end with ``as_of``, each on the state that the day before left.

    Returns the queued and skipped emails and the new vouchers per day and
    campaign. Days that ``state_dir`` holds already are not run again, so a
    stopped replay goes on where it was.
    """
    store, last = StateStore(spark, tables_dir, state_dir), RunClock.of(as_of).as_of
    cfg, out = CampaignConfig(secret=secret, pricing_code=pricing_code, links=links), None
    history = _staged_snap(spark, tables_dir, as_of, links).history
    for back in range(days - 1, -1, -1):
        day = last - timedelta(days=back)
        rid = run_campaigns(store, list(ALL_CAMPAIGNS), day, cfg, run_id=f"replay-{day:%Y%m%dT%H%M%S}", history=history)
        report = spark.read.parquet(store.path("reports", rid))
        one = report.join(issued_by_campaign(store, rid), "campaign", "left").select(
            F.lit(day.date()).alias("run_date"), "campaign", "queued", "skipped", F.coalesce("new_vouchers", F.lit(0)).cast("long").alias("new_vouchers"))
        out = one if out is None else out.unionByName(one)
    return out


def email_contents(spark, tables_dir, as_of, state_dir: str, secret: str | None = None, pricing_code: str | None = None,
                   links: Links = Links()) -> DataFrame:
    """Run all campaigns of the day and list everything their emails show, read back from the written documents."""
    from audiencekit.plans import contents

    store = StateStore(spark, tables_dir, state_dir)
    rid = run_campaigns(store, list(ALL_CAMPAIGNS), as_of, CampaignConfig(secret=secret, pricing_code=pricing_code, links=links))
    return contents.email_contents(store, rid, _snap(spark, tables_dir, as_of, links).catalog, links)


def voucher_reminder_campaign(spark, tables_dir, as_of, state_dir: str, links: Links = Links()) -> DataFrame:
    """Remind customers of unspent vouchers that expire within a week; returns what each voucher can still buy."""
    from audiencekit.plans import reminders

    store, cfg = StateStore(spark, tables_dir, state_dir), CampaignConfig(links=links)
    rid = run_campaigns(store, [reminders.FEATURE], as_of, cfg, build=lambda snap: [reminders.reminder_plan(snap, cfg)])
    return run_jobs(store, rid, reminders.FEATURE)


def resend_failed_emails(spark, tables_dir, as_of, state_dir: str) -> DataFrame:
    """Queue the failed emails of the last week again, in the log as a new attempt of each job."""
    from audiencekit.plans.resend import due_again

    store, clock = StateStore(spark, tables_dir, state_dir), RunClock.of(as_of)
    rows = append(store, f"resend-{uuid.uuid4().hex}", "delivery_logs", lambda tables: due_again(tables, clock))
    return rows.select("job_id", "attempt", "user_id", "feature", "to_email", F.col("last_failure").alias("failure_reason"))


def compared(x: DataFrame, y: DataFrame) -> tuple[int, int, bool]:
    """How many rows two tables have, and whether they are the same ones, each as often. Both are read once."""
    sides = x.withColumns({"_x": F.lit(1), "_y": F.lit(0)}).unionByName(y.withColumns({"_x": F.lit(0), "_y": F.lit(1)}))
    counts = sides.groupBy(*x.columns).agg(F.sum("_x").alias("_x"), F.sum("_y").alias("_y"))
    r = counts.agg(F.coalesce(F.sum("_x"), F.lit(0)), F.coalesce(F.sum("_y"), F.lit(0)), F.count_if(F.col("_x") != F.col("_y"))).first()
    return r[0], r[1], r[2] == 0


def campaign_rerun_after_stop(spark, tables_dir, as_of=DEFAULT_AS_OF, secret: str | None = None,
                              pricing_code: str | None = None, campaign: str = "birthday", stop_after: str = "vouchers") -> DataFrame:
    """Drill: stop a run after one write step, resume it, and compare the final
    state with an uninterrupted run of the same run id.

    Returns (table_name, rows_resumed, rows_uninterrupted, same).
    """
    cfg = CampaignConfig(secret=secret, pricing_code=pricing_code)
    run_id = f"drill-{RunClock.of(as_of).as_of:%Y%m%dT%H%M%S}"
    stopped = StateStore(spark, tables_dir, scratch_folder(spark, "state"))
    try:
        run_campaigns(stopped, [campaign], as_of, cfg, run_id=run_id, stop_after=stop_after)
    except RunStopped:
        pass
    resume_run(stopped, run_id, as_of)
    clean = StateStore(spark, tables_dir, scratch_folder(spark, "state"))
    run_campaigns(clean, [campaign], as_of, cfg, run_id=run_id)
    a, b = stopped.tables(), clean.tables()
    names = ("delivery_logs", "vouchers", "voucher_rules", "voucher_pricing_aliases")
    with ThreadPoolExecutor(len(names)) as pool:
        rows = list(pool.map(lambda name: (name, *compared(getattr(a, name), getattr(b, name))), names))
    return spark.createDataFrame(rows, "table_name string, rows_resumed bigint, rows_uninterrupted bigint, same boolean")
