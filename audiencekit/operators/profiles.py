"""Row predicates: contactable users, sellable items, order and discount profiles.

The profiles look alike but select different rows; keep them separate.
Statuses and descriptions are compared trimmed and lower-case.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.dates import date_lit
from audiencekit.functions.text import norm, strip_ws

ITEM_PROFILES = ("base", "open", "open_unsold", "ready", "ready_or_po", "public_ready")
ORDER_PROFILES = ("paid", "paid_loose", "not_cancelled", "fulfilled")
DISCOUNT_PROFILES = ("named", "sendable", "starting", "fill_pool")
LIVE_STATUSES = ("queued", "sending", "sent")


def contactable(email: Column | None = None) -> Column:
    """An email that is present and not blank (verification is not required)."""
    e = F.col("email") if email is None else email
    return e.isNotNull() & (strip_ws(e) != "")


def contactable_users(users: DataFrame) -> DataFrame:
    return users.filter(contactable()).select("user_id", "email")


def item_profile_flags(today: date) -> dict[str, Column]:
    """Boolean columns for the six item profiles.

    Expects item columns (is_available, stock, is_adult, status, name,
    is_admin_only) and the product column po_deadline (NULL when the item has
    no product row).
    """
    status = norm("status")
    base = (F.col("is_available") == 1) & (F.col("stock") > 0) & (F.coalesce(F.col("is_adult"), F.lit(0)) != 1)
    base = F.coalesce(base, F.lit(False))
    open_ = base & F.coalesce(F.col("po_deadline").isNull() | (F.col("po_deadline") >= date_lit(today)), F.lit(False))
    ready = base & (status == "ready")
    return {
        "base": base,
        "open": open_,
        "open_unsold": open_ & (status != "sold_out"),
        "ready": ready,
        "ready_or_po": open_ & status.isin("ready", "po"),
        "public_ready": ready
        & (F.coalesce(F.col("is_admin_only"), F.lit(0)) != 1)
        & ~F.coalesce(F.lower(F.col("name")).contains("wakeari"), F.lit(False)),
    }


def with_item_profiles(items: DataFrame, today: date, prefix: str = "is_") -> DataFrame:
    flags = item_profile_flags(today)
    return items.withColumns({f"{prefix}{k}": v for k, v in flags.items()})


def sellable_items(items: DataFrame, products: DataFrame, today: date) -> DataFrame:
    """(profile, item_id) for every profile an item passes.

    An item with two product rows passes a profile if either row does; the
    final distinct makes it count once.
    """
    joined = items.join(products.select("item_id", "po_deadline"), "item_id", "left")
    flags = item_profile_flags(today)
    tagged = joined.select(
        "item_id",
        F.explode(F.array(*[F.when(v, F.lit(k)) for k, v in flags.items()])).alias("profile"),
    )
    return tagged.filter(F.col("profile").isNotNull()).select("profile", "item_id").distinct()


def order_profile_flags() -> dict[str, Column]:
    s = norm("status")
    return {
        "paid": s.isNotNull() & ~s.isin("not paid", "cancelled", "canceled"),
        "paid_loose": s.isNotNull() & ~s.isin("not paid", "cancelled"),
        "not_cancelled": s.isNull() | ~s.isin("cancelled", "canceled"),
        "fulfilled": F.coalesce(s.isin("shipping", "shipped"), F.lit(False)),
    }


def order_profile(name: str) -> Column:
    return F.coalesce(order_profile_flags()[name], F.lit(False))


def qualifying_orders(orders: DataFrame) -> DataFrame:
    flags = order_profile_flags()
    tagged = orders.select(
        "order_id",
        F.explode(F.array(*[F.when(F.coalesce(v, F.lit(False)), F.lit(k)) for k, v in flags.items()])).alias("profile"),
    )
    return tagged.filter(F.col("profile").isNotNull()).select("profile", "order_id")


def discount_profile_flags(today: date) -> dict[str, Column]:
    """Expects discount_name, discount_end_date, discount_start_date, status,
    discount_price (items) and price, series_id (product row)."""
    d = date_lit(today)
    named = F.coalesce((strip_ws("discount_name") != "") & (F.col("discount_end_date") >= d), F.lit(False))
    sendable = named & F.coalesce(
        (norm("status") == "ready") & (F.col("discount_price") > 0) & (F.col("discount_price") < F.col("price")),
        F.lit(False),
    )
    starting = sendable & F.coalesce(F.col("discount_start_date") == d, F.lit(False))
    fill_pool = sendable & F.col("series_id").isNotNull()
    return {"named": named, "sendable": sendable, "starting": starting, "fill_pool": fill_pool}


def discounted_items(items: DataFrame, products: DataFrame, today: date) -> DataFrame:
    """(profile, item_id) for the discount profiles and the fill pool.

    ``named`` needs no product row; the price tests need one (any row that
    passes counts).
    """
    joined = items.join(products.select("item_id", "price", "series_id"), "item_id", "left")
    flags = discount_profile_flags(today)
    tagged = joined.select(
        "item_id",
        F.explode(F.array(*[F.when(v, F.lit(k)) for k, v in flags.items()])).alias("profile"),
    )
    return tagged.filter(F.col("profile").isNotNull()).select("profile", "item_id").distinct()


def live_status() -> Column:
    return norm("status").isin(*LIVE_STATUSES)
