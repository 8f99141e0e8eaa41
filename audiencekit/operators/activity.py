"""Per-customer and per-item aggregates over orders, carts and actions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit
from audiencekit.functions.text import norm
from audiencekit.operators.profiles import order_profile, with_item_profiles
from audiencekit.sources.tables import distinct_actions

NO_ORDER_TIME = datetime(2000, 1, 1)
# Popularity points per action kind; the stored weight is not used here.
ACTION_POINTS = {"view": 1, "wishlist": 3, "cart": 5, "bought": 10}


def spend_by_user(orders: DataFrame, profile: str) -> DataFrame:
    """user_id, spend (NULL if no countable amount), last_order_at over one order profile."""
    return (
        orders.filter(order_profile(profile))
        .groupBy("user_id")
        .agg(
            F.sum(F.col("total_price") + F.col("remaining")).alias("spend"),
            F.max("created_at").alias("last_order_at"),
        )
    )


def lifetime_spend(users: DataFrame, orders: DataFrame, profile: str) -> DataFrame:
    """One row per user: sum of total_price + remaining over the profile's
    orders (an order with a NULL term adds nothing), 0 when none."""
    agg = spend_by_user(orders, profile)
    return users.select("user_id").join(agg, "user_id", "left").select(
        "user_id", F.coalesce(F.col("spend"), F.lit(0)).cast("long").alias("spend"), "last_order_at"
    )


def last_activity(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """For users with cart lines: the later of the newest cart line and the
    newest order of any status (2000-01-01 when none)."""
    cart = carts.groupBy("user_id").agg(F.max("created_at").alias("last_cart_at"))
    order = orders.groupBy("user_id").agg(F.max("created_at").alias("_last_order"))
    return cart.join(order, "user_id", "left").select(
        "user_id",
        "last_cart_at",
        F.coalesce("_last_order", ts_lit(NO_ORDER_TIME)).alias("last_order_at"),
        F.greatest("last_cart_at", F.coalesce("_last_order", ts_lit(NO_ORDER_TIME))).alias("last_activity"),
    )


def action_points():
    a = norm("action")
    expr = F.lit(0)
    for name, pts in ACTION_POINTS.items():
        expr = F.when(a == name, F.lit(pts)).otherwise(expr)
    return expr


def popularity_scores(actions: DataFrame, as_of: datetime, days: int = 14) -> DataFrame:
    """Per item: view 1, wishlist 3, cart 5, bought 10 over actions strictly
    after as_of - days (no upper bound); repeated action_ids count once. Other
    kinds of action don't count.

    The time filter is pushed to the scan; deduplication shuffles on
    (item_id, action_id), which is skew-free; the final sum aggregates
    map-side first so a hot item costs one partial row per partition.
    """
    recent = actions.filter((F.col("created_at") > ts_lit(as_of - timedelta(days=days))) & (action_points() > 0))
    return (
        distinct_actions(recent)
        .groupBy("item_id")
        .agg(F.sum(action_points()).cast("long").alias("score"))
    )


def open_series(items: DataFrame, products: DataFrame, today: date) -> DataFrame:
    """(item_id, series_id) for items open for sale. An item with two product
    rows is judged by each of them, and may belong to two series."""
    rows = items.join(products.select("item_id", "po_deadline", "series_id"), "item_id")
    return with_item_profiles(rows, today).filter(F.col("is_open") & F.col("series_id").isNotNull()).select(
        "item_id", "series_id").distinct()


def item_affinity(actions: DataFrame, series: DataFrame) -> DataFrame:
    """Per (user, item, series): total stored weight and last action time over
    all time, for the items in ``series`` (from open_series)."""
    # Only actions on eligible items matter, so the semi-join runs first. One
    # shuffle on (user_id, item_id) then serves both the removal of repeated
    # action ids (copies share user and item) and the per-pair sums; a hot
    # item is spread over its many users.
    kept = actions.select("action_id", "user_id", "item_id", "weight", "created_at").join(
        series.select("item_id"), "item_id", "left_semi").repartition("user_id", "item_id")
    once = kept.groupBy("user_id", "item_id", "action_id").agg(
        F.first("weight").alias("weight"), F.max("created_at").alias("created_at"))
    per_pair = once.groupBy("user_id", "item_id").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("weight"),
        F.max("created_at").alias("last_action_at"),
    )
    return per_pair.join(series, "item_id", "inner").select("user_id", "item_id", "series_id", "weight", "last_action_at")


def converted_in_window(windows: DataFrame, orders: DataFrame) -> DataFrame:
    """Per input window (user_id, from_ts, to_ts, any other columns): a
    not_cancelled order in [from_ts, to_ts)? Input rows keep their
    multiplicity and their other columns; ``converted`` is added.

    A window holds an order exactly when the user's first order at or after
    from_ts comes before to_ts. Windows and orders are sorted together per
    user, latest first (an order sorts before a window at the same instant),
    and a running minimum of the order times so far is that first order. So a
    user with many windows and many orders costs one sort and one pass.
    """
    cols = windows.columns
    w = windows.withColumns({"_t": F.col("from_ts"), "_kind": F.lit(0),
                             "_order_at": F.lit(None).cast("timestamp_ntz")})
    o = orders.filter(order_profile("not_cancelled") & F.col("user_id").isNotNull()).select(
        "user_id", F.col("created_at").alias("_t"), F.lit(1).alias("_kind"), F.col("created_at").alias("_order_at"))
    ahead = (Window.partitionBy("user_id").orderBy(F.col("_t").desc_nulls_first(), F.desc("_kind"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = w.unionByName(o, allowMissingColumns=True).withColumn("_next_order", F.min("_order_at").over(ahead))
    return marked.filter(F.col("_kind") == 0).select(
        *cols, F.coalesce(F.col("_next_order") < F.col("to_ts"), F.lit(False)).alias("converted"))