"""Order history and purchase anchors.

"Latest row per user" picks are ``max_by`` aggregates rather than windows:
they combine map-side, so a customer with a huge order history never lands
whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.config import Links
from audiencekit.functions.dates import ts_lit, whole_days_between
from audiencekit.operators.catalog import first_image, image_url, item_url
from audiencekit.operators.profiles import order_profile
from audiencekit.sources.tables import unique_products


def order_history(orders: DataFrame, lines: DataFrame, items: DataFrame, products: DataFrame,
                  links: Links = Links()) -> DataFrame:
    """One row per fulfilled order, shown by its lowest-id line.

    pos numbers each user's orders from 1, oldest first (ties by order_id).
    A missing line or item gives the placeholder name and '' links; no product
    row is required (the series name is the smallest one among the item's
    product rows, '' if none).
    """
    fulfilled = orders.filter(order_profile("fulfilled")).select("order_id", "user_id", F.col("created_at").alias("order_date"))
    first_line = lines.groupBy("order_id").agg(
        F.min("id").alias("line_id"), F.min_by("item_id", "id").alias("item_id")
    )
    shown = items.select("item_id", F.col("name").alias("_name"), first_image(F.col("images"))["path"].alias("_path"))
    series = products.groupBy("item_id").agg(F.min("series_name").alias("_series"))
    joined = (
        fulfilled.join(first_line, "order_id", "left")
        .join(shown, "item_id", "left")
        .join(series, "item_id", "left")
    )
    known = F.col("_name").isNotNull()
    w = Window.partitionBy("user_id").orderBy(F.col("order_date").asc(), F.col("order_id").asc())
    return joined.select(
        "user_id",
        "order_id",
        F.row_number().over(w).alias("pos"),
        "line_id",
        "item_id",
        F.coalesce("_name", F.lit(links.placeholder_name)).alias("name"),
        F.when(known, F.coalesce("_series", F.lit(""))).otherwise(F.lit("")).alias("series_name"),
        "order_date",
        F.when(known, item_url(links, F.col("item_id"))).otherwise(F.lit("")).alias("url"),
        F.when(known, image_url(links, F.col("_path"))).otherwise(F.lit("")).alias("image_url"),
    )


def latest_order_anchor(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per user, the line of the newest paid order (ties: lowest line id, then
    lowest order_id), with the item's series and category (may be NULL)."""
    paid = orders.filter(order_profile("paid")).select("order_id", "user_id", "created_at")
    cand = lines.select(F.col("id").alias("line_id"), "order_id", "item_id").join(paid, "order_id", "inner")
    best = cand.groupBy("user_id").agg(
        F.max_by(
            F.struct("order_id", "line_id", "item_id"),
            F.struct(F.col("created_at"), -F.col("line_id"), -F.col("order_id")),
        ).alias("a")
    )
    p = unique_products(products).select("item_id", "series_id", "category_id")
    return best.select("user_id", "a.*").join(p, "item_id", "left").select(
        "user_id", "order_id", "line_id", "item_id", "series_id", "category_id"
    )


def completed_purchase_anchor(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per user, the newest completed purchase line whose item has a series
    (> 0) or a category: completed_at desc, order time desc, lowest line id.
    price is the line price, else the product price, else 0."""
    done = orders.filter(order_profile("paid_loose") & F.col("completed_at").isNotNull()).select(
        "order_id", "user_id", "created_at", "completed_at"
    )
    p = unique_products(products).select("item_id", "series_id", "category_id", F.col("price").alias("_price"))
    p = p.filter((F.col("series_id") > 0) | F.col("category_id").isNotNull())
    cand = (
        lines.filter((F.col("ordered") == 1) & (F.col("cancelled_quantity") < F.col("quantity")))
        .select(F.col("id").alias("line_id"), "order_id", "item_id", "item_price")
        .join(done, "order_id", "inner")
        .join(p, "item_id", "inner")
    )
    best = cand.groupBy("user_id").agg(
        F.max_by(
            F.struct("item_id", "series_id", "category_id",
                     F.coalesce("item_price", "_price", F.lit(0)).cast("long").alias("price"), "completed_at"),
            F.struct(F.col("completed_at"), F.col("created_at"), -F.col("line_id")),
        ).alias("a")
    )
    return best.select("user_id", "a.*")


def rotating_past_order(history: DataFrame, prior_years: DataFrame, midnight: datetime) -> DataFrame:
    """The order at zero-based index min(p, n - 1), oldest first, where p is
    the number of earlier campaign years; it moves forward one order a year.
    days_ago is whole 24-hour periods from the order to midnight, truncated."""
    n = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    p = prior_years.select(F.col("reference_id").alias("_ref"), F.col("years").alias("_p"))
    target = n.join(p, n["user_id"].cast("string") == p["_ref"], "left").select(
        "user_id", (F.least(F.coalesce("_p", F.lit(0)), F.col("_n") - 1) + 1).cast("int").alias("_pos")
    )
    return history.join(target, "user_id", "inner").filter(F.col("pos") == F.col("_pos")).select(
        "user_id", "order_id", whole_days_between(F.col("order_date"), ts_lit(midnight)).cast("long").alias("days_ago")
    )


def recent_orders(history: DataFrame, k: int, midnight: datetime) -> DataFrame:
    """The user's k newest orders (ties: higher order_id), numbered 1..k oldest
    first; the newest is the headline. A grouped top-k, so Spark cuts each
    user to k rows before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    newest = history.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    total = Window.partitionBy("user_id")
    return newest.select(
        "user_id",
        (F.count(F.lit(1)).over(total) - F.col("_rn") + 1).cast("int").alias("pos"),
        "order_id",
        whole_days_between(F.col("order_date"), ts_lit(midnight)).cast("long").alias("days_ago"),
        (F.col("_rn") == 1).alias("is_headline"),
    )
