"""Planning reports: audience sizes over a date range and restock window sweeps.

Both are vectorized over their parameter: the date range (or the list of
window lengths) is a small table joined or exploded once, never a Python
loop of separate plans.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.activity import last_activity, spend_by_user
from audiencekit.operators.audiences import SPEND_THRESHOLD
from audiencekit.operators.profiles import contactable, discount_profile_flags, item_profile_flags, live_status
from audiencekit.operators.suppression import suppress_since_activity
from audiencekit.functions.dates import date_lit, ts_lit
from audiencekit.functions.text import norm, strip_ws
from audiencekit.sources.tables import Tables

CALENDAR_CAMPAIGNS = ("birthday", "anniversary", "cart", "discount", "winback")


def _dates(spark, first: date, last: date) -> DataFrame:
    n = (last - first).days + 1
    if n <= 0:
        raise ValueError("last date is before first date")
    return spark.range(n).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("run_date"))


def audience_calendar(t: Tables, first: date, last: date, hour: int) -> DataFrame:
    """(run_date, campaign, users) for every day in [first, last] and the five
    daily campaigns, as if each day ran at ``hour`` on these tables.

    The date table is bounded by the requested range, so it is broadcast;
    each audience becomes one equi-join on a date key.
    """
    spark = t.app_users.sparkSession
    dates = F.broadcast(_dates(spark, first, last).withColumn(
        "run_at", F.to_timestamp_ntz(F.concat(F.col("run_date").cast("string"), F.lit(f" {hour:02d}:00:00")))))
    users = t.app_users.filter(contactable())

    bday = users.filter(F.col("birthdate").isNotNull()).select(
        "user_id", F.month("birthdate").alias("m"), F.dayofmonth("birthdate").alias("d"))
    birthday = bday.join(dates.select("run_date", F.month("run_date").alias("m"), F.dayofmonth("run_date").alias("d")),
                         ["m", "d"]).groupBy("run_date").agg(F.countDistinct("user_id").alias("users"))

    paid = spend_by_user(t.shop_orders, "paid")
    signup = users.select("user_id", "created_at", F.month("created_at").alias("m"), F.dayofmonth("created_at").alias("d"))
    ann = signup.join(dates.select("run_date", "run_at", F.month("run_date").alias("m"), F.dayofmonth("run_date").alias("d")), ["m", "d"]) \
        .filter(F.timestamp_diff("YEAR", F.col("created_at"), F.col("run_at")) > 0) \
        .join(paid, "user_id") \
        .filter((F.col("spend") > SPEND_THRESHOLD) & (F.col("last_order_at") >= F.col("run_at") - F.expr("INTERVAL 1 YEAR")))
    anniversary = ann.groupBy("run_date").agg(F.countDistinct("user_id").alias("users"))

    items = t.catalog_items.withColumn("po_deadline", F.lit(None).cast("date"))
    base_items = items.filter(item_profile_flags(first)["base"]).select("item_id")
    has_base = t.cart_lines.join(base_items, "item_id", "left_semi").select("user_id").distinct()
    act = suppress_since_activity(
        last_activity(t.cart_lines, t.shop_orders).join(users.select("user_id"), "user_id", "left_semi")
        .join(has_base, "user_id", "left_semi").select("user_id", "last_activity"),
        t.delivery_logs, "leftover_cart")
    cart = act.select("user_id", F.date_add(F.to_date("last_activity"), 14).alias("run_date")).join(
        dates.select("run_date"), "run_date").groupBy("run_date").agg(F.countDistinct("user_id").alias("users"))

    d = t.catalog_items.join(t.item_products.select("item_id", "price", "series_id"), "item_id", "left")
    sendable_any_day = d.filter(
        (strip_ws("discount_name") != "") & (norm("status") == "ready") & (F.col("discount_price") > 0)
        & (F.col("discount_price") < F.col("price")) & (F.col("discount_end_date") >= F.col("discount_start_date"))
    ).select("item_id", F.col("discount_start_date").alias("run_date")).distinct()
    wished = t.wishlists.select("user_id", "item_id").join(sendable_any_day, "item_id").join(dates, "run_date") \
        .join(users.select("user_id"), "user_id", "left_semi").select("user_id", "run_date", "run_at").distinct()
    last_disc = t.delivery_logs.filter((F.col("feature") == "discounted_wishlist") & live_status() & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.max("created_at").alias("_last"))
    discount = wished.join(last_disc, "user_id", "left").filter(
        F.col("_last").isNull() | (F.col("_last") < F.col("run_at") - F.expr("INTERVAL 7 DAYS"))
    ).groupBy("run_date").agg(F.countDistinct("user_id").alias("users"))

    loose = spend_by_user(t.shop_orders, "paid_loose").filter(F.col("spend") > SPEND_THRESHOLD).select("user_id")
    last_wb = t.delivery_logs.filter((F.col("feature") == "winback") & live_status() & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.max("created_at").alias("_last"))
    wb = users.filter(F.col("last_login").isNotNull()).select(
        "user_id", F.date_add(F.to_date("last_login"), 90).alias("run_date")).join(dates, "run_date") \
        .join(loose, "user_id", "left_semi").join(last_wb, "user_id", "left") \
        .filter(F.col("_last").isNull() | (F.col("_last") < F.col("run_at") - F.expr("INTERVAL 1 YEAR")))
    winback = wb.groupBy("run_date").agg(F.countDistinct("user_id").alias("users"))

    counts = None
    for name, df in zip(CALENDAR_CAMPAIGNS, (birthday, anniversary, cart, discount, winback)):
        tagged = df.withColumn("campaign", F.lit(name))
        counts = tagged if counts is None else counts.unionByName(tagged)
    grid = dates.select("run_date", F.explode(F.array(*[F.lit(c) for c in CALENDAR_CAMPAIGNS])).alias("campaign"))
    return grid.join(counts, ["run_date", "campaign"], "left").select(
        "run_date", "campaign", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def restock_window_sweep(snap, windows: tuple[int, ...], cap: int = 10) -> DataFrame:
    """(days, rows, users, capped_users, max_items) per look-back window.

    Every window ends at the run's midnight, so an item's newest restock in a
    window is its newest restock overall whenever that falls inside the
    window: the feed is built once for the longest window and each row is
    exploded into the windows that contain it.
    """
    from audiencekit.operators.audiences import restock_feed

    t = snap.tables
    widest = max(windows)
    feed = restock_feed(t.stock_logs, snap.items, snap.catalog, t.wishlists, t.app_users, t.delivery_logs, snap.clock, widest)
    midnight = snap.clock.midnight
    lengths = F.array(*[F.lit(int(w)) for w in windows])
    per_window = feed.select(
        "user_id",
        F.explode(F.filter(lengths, lambda w: F.col("restocked_at") >= ts_lit(midnight) - F.make_interval(days=w))).alias("days"),
    )
    per_user = per_window.groupBy("days", "user_id").agg(F.count(F.lit(1)).alias("n"))
    stats = per_user.groupBy("days").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("users"),
        F.count(F.when(F.col("n") > cap, 1)).cast("long").alias("capped_users"), F.max("n").cast("long").alias("max_items"))
    spark = t.app_users.sparkSession
    all_days = spark.createDataFrame([(int(w),) for w in windows], "days int")
    return all_days.join(stats, "days", "left").select(
        "days", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "users", "capped_users", "max_items")])
