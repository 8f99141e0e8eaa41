"""Audience selection and the two event-driven feeds.

Every audience starts from contactable users. Date tests compare a column
with a literal derived from the run clock, so Catalyst folds them and pushes
them into the scans.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.config import RunClock
from audiencekit.functions.dates import date_lit, ts_lit
from audiencekit.operators.activity import last_activity, spend_by_user
from audiencekit.operators.events import (
    arbitrate_events, conversion_events, item_watchers, latest_item_event, restock_events,
)
from audiencekit.operators.profiles import contactable
from audiencekit.operators.suppression import suppress_announced, suppress_recent, suppress_since_activity

SPEND_THRESHOLD = 300_000


def birthday_audience(users: DataFrame, clock: RunClock) -> DataFrame:
    """Contactable users whose birth month and day are today's (29 February
    therefore matches only in leap years)."""
    t = clock.today
    return users.filter(
        contactable() & (F.month("birthdate") == t.month) & (F.dayofmonth("birthdate") == t.day)
    ).select("user_id", "name", "email", "birthdate")


def anniversary_audience(users: DataFrame, orders: DataFrame, clock: RunClock) -> DataFrame:
    """Signup month-day today, at least one completed year (time of day
    counts), paid spend over 300,000 and a paid order within the last year."""
    t = clock.today
    years = F.timestamp_diff("YEAR", F.col("created_at"), ts_lit(clock.as_of))
    cand = users.filter(
        contactable() & (F.month("created_at") == t.month) & (F.dayofmonth("created_at") == t.day)
    ).select("user_id", years.cast("int").alias("years")).filter(F.col("years") > 0)
    spend = spend_by_user(orders, "paid")
    return cand.join(spend, "user_id", "inner").filter(
        (F.col("spend") > SPEND_THRESHOLD) & (F.col("last_order_at") >= ts_lit(clock.years_ago(1)))
    ).select("user_id", "years", F.col("spend").cast("long").alias("spend"))


def cart_audience(users: DataFrame, carts: DataFrame, orders: DataFrame, items_with_flags: DataFrame,
                  log: DataFrame, clock: RunClock) -> DataFrame:
    """Users with a ``base`` cart item whose last activity fell exactly 14
    calendar days ago and who got no live cart email since that activity."""
    target = date_lit(clock.today - timedelta(days=14))
    activity = last_activity(carts, orders).filter(F.to_date("last_activity") == target)
    sellable = carts.select("user_id", "item_id").join(
        items_with_flags.filter(F.col("is_base")).select("item_id"), "item_id", "left_semi")
    reachable = users.filter(contactable()).select("user_id")
    aud = (
        activity.select("user_id", "last_activity")
        .join(reachable, "user_id", "left_semi")
        .join(sellable.select("user_id"), "user_id", "left_semi")
    )
    return suppress_since_activity(aud, log, "leftover_cart")


def discount_audience(users: DataFrame, wishlists: DataFrame, starting_items: DataFrame, log: DataFrame,
                      clock: RunClock) -> DataFrame:
    """Users who wishlisted an item whose discount starts today, with no live
    discount email in the last seven days (user ids deduplicated early)."""
    wished = wishlists.select("user_id", "item_id").join(starting_items.select("item_id"), "item_id", "left_semi")
    aud = users.filter(contactable()).select("user_id").join(wished.select("user_id"), "user_id", "left_semi")
    return suppress_recent(aud, log, "discounted_wishlist", clock.days_ago(7))


def winback_audience(users: DataFrame, orders: DataFrame, log: DataFrame, clock: RunClock) -> DataFrame:
    """Last login exactly 90 days before today, paid_loose spend over
    300,000, and no live win-back email within a year."""
    target = date_lit(clock.today - timedelta(days=90))
    cand = users.filter(contactable() & (F.to_date("last_login") == target)).select("user_id")
    spend = spend_by_user(orders, "paid_loose").filter(F.col("spend") > SPEND_THRESHOLD).select(
        "user_id", F.col("spend").cast("long").alias("spend"))
    aud = cand.join(spend, "user_id", "inner")
    return suppress_recent(aud, log, "winback", clock.years_ago(1))


def restock_feed(stock_logs: DataFrame, items: DataFrame, catalog_priced: DataFrame, wishlists: DataFrame,
                 users: DataFrame, log: DataFrame, clock: RunClock, days: int = 7) -> DataFrame:
    """Per user, wishlisted ready or pre-order items restocked in
    [midnight - days, midnight) and not yet announced.

    Events come first (the window is pushed to the stock-log scan), are
    reduced to one row per item before the fan-out to wishlisters, and only
    then meet the large wishlist table.
    """
    start = clock.midnight - timedelta(days=days)
    ev = restock_events(stock_logs, start, clock.midnight)
    eligible = catalog_priced.filter(F.col("is_ready_or_po")).select("item_id")
    latest = latest_item_event(ev.join(eligible, "item_id", "left_semi"))
    kept = arbitrate_events(latest, items, stock_logs, clock.as_of)
    pairs = suppress_announced(item_watchers(kept, wishlists, users), log, clock.as_of)
    priced = pairs.join(
        catalog_priced.select("item_id", "price", F.col("discount_price_shown").alias("discount_price"),
                              "down_payment", "margin"),
        "item_id", "inner",
    )
    w = Window.partitionBy("user_id").orderBy(F.col("event_at").desc(), F.col("item_id").asc())
    return priced.select(
        "user_id", "item_id", F.row_number().over(w).cast("int").alias("pos"),
        F.col("event_at").alias("restocked_at"), "price", "discount_price", "down_payment", "margin",
    )


def preorder_feed(stock_logs: DataFrame, catalog_priced: DataFrame, wishlists: DataFrame, users: DataFrame,
                  log: DataFrame, clock: RunClock) -> DataFrame:
    """Per user, wishlisted ``ready`` items converted from pre-order in
    [as_of - 7 days, as_of) (not cut at midnight) and not yet announced."""
    ev = conversion_events(stock_logs, clock.days_ago(7), clock.as_of)
    eligible = catalog_priced.filter(F.col("is_ready")).select("item_id")
    latest = latest_item_event(ev.join(eligible, "item_id", "left_semi"))
    pairs = suppress_announced(item_watchers(latest, wishlists, users), log, clock.as_of)
    priced = pairs.join(
        catalog_priced.select("item_id", "price", F.col("discount_price_shown").alias("discount_price")),
        "item_id", "inner",
    )
    w = Window.partitionBy("user_id").orderBy(F.col("event_at").desc(), F.col("item_id").asc())
    return priced.select(
        "user_id", "item_id", F.row_number().over(w).cast("int").alias("pos"),
        F.col("event_at").alias("ready_at"), "price", "discount_price",
    )
