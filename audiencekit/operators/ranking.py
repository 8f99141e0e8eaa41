"""Ranked lists: grouped top-k per user and global top-k lists.

A grouped top-k is ``row_number() <= k`` over a user window; Spark plans it
with a partial WindowGroupLimit, so each map task keeps at most k rows per
user before the shuffle. Every order ends with an id so ties are
deterministic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit


def top_k_per(df: DataFrame, keys: list[str] | str, order: list[Column], k: int, pos: str = "pos") -> DataFrame:
    keys = [keys] if isinstance(keys, str) else keys
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).filter(F.col(pos) <= k)


def global_top_k(df: DataFrame, order: list[Column], k: int, pos: str = "pos") -> DataFrame:
    """Global top-k: TakeOrderedAndProject keeps k rows per partition, then
    the k survivors are numbered (a window over at most k rows)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def wishlist_top_k(wishlists: DataFrame, catalog: DataFrame, profile: str, k: int) -> DataFrame:
    """Each user's top k wishlisted catalog items of ``profile``: most viewed,
    then newest wishlist row, item id, wishlist id. Repeated saves may repeat."""
    cand = wishlists.select("wishlist_id", "user_id", "item_id", "created_at").join(
        catalog.filter(F.col(f"is_{profile}")).select("item_id", "view_count"), "item_id", "inner"
    )
    ranked = top_k_per(
        cand, "user_id",
        [F.col("view_count").desc_nulls_last(), F.col("created_at").desc(), F.col("item_id").asc(), F.col("wishlist_id").asc()],
        k,
    )
    return ranked.select("user_id", F.col("pos").cast("int"), "item_id")


def cart_top_k(carts: DataFrame, items_with_flags: DataFrame, k: int = 4) -> DataFrame:
    """Each user's top k cart lines of ``base`` items (no product row needed)."""
    cand = carts.select("cart_line_id", "user_id", "item_id", "created_at").join(
        items_with_flags.filter(F.col("is_base")).select("item_id", "view_count"), "item_id", "inner"
    )
    ranked = top_k_per(
        cand, "user_id",
        [F.col("view_count").desc_nulls_last(), F.col("created_at").desc(), F.col("item_id").asc(), F.col("cart_line_id").asc()],
        k,
    )
    return ranked.select("user_id", F.col("pos").cast("int"), "item_id")


def discounted_wishlist_top_k(wishlists: DataFrame, sendable_items: DataFrame, k: int = 12) -> DataFrame:
    """Top k wishlisted items with a sendable discount; ``sendable_items``
    holds (item_id, view_count)."""
    cand = wishlists.select("wishlist_id", "user_id", "item_id", "created_at").join(sendable_items, "item_id", "inner")
    ranked = top_k_per(
        cand, "user_id",
        [F.col("view_count").desc_nulls_last(), F.col("created_at").desc(), F.col("item_id").asc(), F.col("wishlist_id").asc()],
        k,
    )
    return ranked.select("user_id", F.col("pos").cast("int"), "item_id", F.lit(True).alias("is_wishlisted"))


def most_viewed(catalog: DataFrame, k: int = 3) -> DataFrame:
    """The shop's k most viewed ``open`` items (same list for every user)."""
    return global_top_k(
        catalog.filter(F.col("is_open")).select("item_id", "view_count", "updated_at"),
        [F.col("view_count").desc_nulls_last(), F.col("updated_at").desc_nulls_last(), F.col("item_id").asc()],
        k,
    ).select(F.col("pos").cast("int"), "item_id")


def trending_items(catalog: DataFrame, scores: DataFrame, k: int = 15) -> DataFrame:
    """The k ``public_ready`` items with the highest popularity score."""
    cand = catalog.filter(F.col("is_public_ready")).select("item_id", "updated_at", "status").join(scores, "item_id", "left")
    cand = cand.withColumn("score", F.coalesce("score", F.lit(0)).cast("long"))
    return global_top_k(
        cand, [F.col("score").desc(), F.col("updated_at").desc_nulls_last(), F.col("item_id").asc()], k
    ).select(F.col("pos").cast("int"), "item_id", "score", "status")


def personal_picks(affinity: DataFrame, k: int = 3) -> DataFrame:
    """Best item of each of the user's top k series.

    Series rank by total weight, latest action, then series id compared as
    text (so 9 beats 10), all descending; the best item in a series by
    weight, latest action, numeric id, descending. Both picks are map-side
    combinable aggregates; only the series rank is a (bounded) window.
    """
    per_series = affinity.groupBy("user_id", "series_id").agg(
        F.sum("weight").alias("_total"),
        F.max("last_action_at").alias("_last"),
        F.max_by("item_id", F.struct("weight", "last_action_at", "item_id")).alias("item_id"),
    )
    ranked = top_k_per(
        per_series, "user_id",
        [F.col("_total").desc(), F.col("_last").desc(), F.col("series_id").cast("string").desc()],
        k,
    )
    return ranked.select("user_id", F.col("pos").cast("int"), "series_id", "item_id")


def ready_wishlist_snapshot(cohort: DataFrame, wishlists: DataFrame, items_with_flags: DataFrame,
                            conversions: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """For a cohort: distinct ``ready`` wishlisted items, newest ready_at first.

    ready_at is the latest conversion ever, else restocked, updated, created,
    else as_of. ``conversions`` holds (item_id, event_at).
    """
    pairs = wishlists.select("user_id", "item_id").join(cohort.select("user_id"), "user_id", "left_semi").distinct()
    ready = items_with_flags.filter(F.col("is_ready")).select("item_id", "restocked_at", "updated_at", "created_at")
    cand = pairs.join(ready, "item_id", "inner").join(conversions, "item_id", "left").withColumn(
        "ready_at", F.coalesce("event_at", "restocked_at", "updated_at", "created_at", ts_lit(as_of))
    )
    ranked = top_k_per(cand, "user_id", [F.col("ready_at").desc(), F.col("item_id").asc()], k)
    return ranked.select("user_id", F.col("pos").cast("int"), "item_id", "ready_at")


def restock_wishlist_snapshot(cohort: DataFrame, wishlists: DataFrame, items: DataFrame, prices: DataFrame,
                              as_of: datetime, k: int = 5) -> DataFrame:
    """For a cohort: distinct ``ready_or_po`` wishlisted items, most recently
    restocked first, with display prices and margin.

    ``items`` carries the profile flags (no product row required); ``prices``
    has discount_price, down_payment and margin per item, and an item missing
    from it shows NULL."""
    pairs = wishlists.select("user_id", "item_id").join(cohort.select("user_id"), "user_id", "left_semi").distinct()
    cand = pairs.join(
        items.filter(F.col("is_ready_or_po")).select("item_id", "restocked_at", "updated_at", "created_at"),
        "item_id", "inner",
    ).join(prices, "item_id", "left").withColumn(
        "restocked", F.coalesce("restocked_at", "updated_at", "created_at", ts_lit(as_of)))
    ranked = top_k_per(cand, "user_id", [F.col("restocked").desc(), F.col("item_id").asc()], k)
    return ranked.select("user_id", F.col("pos").cast("int"), "item_id", "restocked", "discount_price",
                         "down_payment", "margin")


def collect_digest(rows: DataFrame, k: int) -> DataFrame:
    """One row per user with the item ids of its k smallest pos, in order.

    The group limit runs first, so at most k rows per user are collected.
    """
    limited = top_k_per(rows, "user_id", [F.col("pos").asc()], k, pos="_rn")
    return limited.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("item_id")))).alias("_l")
    ).select(
        "user_id",
        F.transform("_l", lambda x: x["item_id"]).alias("item_ids"),
        F.size("_l").cast("int").alias("item_count"),
    )
