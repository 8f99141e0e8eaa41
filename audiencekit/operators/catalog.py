"""Item catalog: primary image, display columns, prices and margins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import Links
from audiencekit.functions.dates import date_lit
from audiencekit.functions.text import strip_ws
from audiencekit.operators.profiles import item_profile_flags
from audiencekit.sources.tables import unique_products

DISPLAY_COLUMNS = ("name", "url", "image_url", "price", "status", "manufacturer", "series_name")


def first_image(images: Column) -> Column:
    """The image with the smallest sequence, then the smallest image_id.

    Evaluated per row on the item's own image array: no shuffle.
    """
    keyed = F.transform(
        images,
        lambda x: F.struct(x["sequence"].alias("sequence"), x["image_id"].alias("image_id"), x["path"].alias("path")),
    )
    return F.array_min(keyed)


def primary_image(items: DataFrame) -> DataFrame:
    """(item_id, image_id, path) for items with at least one image."""
    return (
        items.select("item_id", first_image(F.col("images")).alias("_img"))
        .filter(F.col("_img").isNotNull())
        .select("item_id", F.col("_img.image_id").alias("image_id"), F.col("_img.path").alias("path"))
    )


def item_url(links: Links, item_id: Column) -> Column:
    return F.concat(F.lit(links.item_base), item_id.cast("string"), F.lit("/"))


def image_url(links: Links, path: Column) -> Column:
    return F.coalesce(F.concat(F.lit(links.image_cdn), path, F.lit(".webp")), F.lit(""))


def item_catalog(items: DataFrame, products: DataFrame, today: date, links: Links = Links()) -> DataFrame:
    """One row per item that has exactly one product row, with display columns
    and the sellability flags ``is_<profile>`` for ``today``.

    Items with two conflicting product rows are left out; maker, series and
    category names are '' when missing.
    """
    p = unique_products(products)
    joined = items.join(p, "item_id", "inner")
    img = first_image(F.col("images"))
    flags = item_profile_flags(today)
    return joined.select(
        "item_id", "name", "character_name", "status", "stock", "is_available", "is_adult", "view_count",
        "discount_name", "discount_price", "discount_qty", "discount_start_date", "discount_end_date",
        "restocked_at", "updated_at", "created_at", "is_admin_only",
        "price", "series_id", F.coalesce("series_name", F.lit("")).alias("series_name"),
        "category_id", F.coalesce("category_name", F.lit("")).alias("category_name"),
        "manufacture_id", F.coalesce("manufacturer_name", F.lit("")).alias("manufacturer"),
        "po_deadline", "po_release_date", "po_down_payment", "cogs",
        item_url(links, F.col("item_id")).alias("url"),
        image_url(links, img["path"]).alias("image_url"),
        F.when(F.coalesce(F.col("character_name"), F.lit("")) == "", F.lit("series")).otherwise(F.lit("character")).alias("kind"),
        *[v.alias(f"is_{k}") for k, v in flags.items()],
    )


def display_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "item_id", "name", "status", "price", "series_id", "series_name", "category_id", "category_name",
        "manufacturer", "url", "image_url", "kind",
    )


def hydrate_ranked(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach display fields to ranked (user_id, item_id, pos) rows.

    Late materialization: only the ranked ids meet the wide catalog columns.
    Unknown items are dropped; pos is kept as given.
    """
    cols = catalog.select("item_id", *DISPLAY_COLUMNS)
    return ranked.join(cols, "item_id", "inner").select("user_id", "item_id", "pos", *DISPLAY_COLUMNS)


def discount_price_expr(today: date) -> Column:
    d = date_lit(today)
    ok = (
        (F.col("discount_price") > 0)
        & (F.col("discount_price") < F.col("price"))
        & (strip_ws("discount_name") != "")
        & (F.col("discount_qty") > 0)
        & (F.col("discount_start_date") <= d)
        & (d <= F.col("discount_end_date"))
    )
    return F.when(F.coalesce(ok, F.lit(False)), F.col("discount_price")).otherwise(F.lit(0)).cast("long")


def down_payment_expr() -> Column:
    ok = F.upper(strip_ws("status")).isin("PO", "LPO", "BO", "BPO") & (F.col("po_down_payment") > 0)
    return F.when(F.coalesce(ok, F.lit(False)), F.col("po_down_payment")).otherwise(F.lit(0)).cast("long")


def margin_expr() -> Column:
    """(price - cogs) * 100 / price, multiplied first so 100/71 gives exactly 29."""
    return F.when(
        F.col("cogs").isNotNull() & (F.col("price") > 0),
        ((F.col("price") - F.col("cogs")) * 100).cast("double") / F.col("price").cast("double"),
    ).cast("double")


def display_prices(items: DataFrame, products: DataFrame, today: date) -> DataFrame:
    """Per product row: the discount price and down payment an email may show, else 0."""
    joined = items.select("item_id", "status", "discount_price", "discount_name", "discount_qty",
                          "discount_start_date", "discount_end_date").join(
        products.select("item_id", "price", "po_down_payment"), "item_id", "inner")
    return joined.select("item_id", "price", discount_price_expr(today).alias("discount_price"),
                         down_payment_expr().alias("down_payment"))


def item_margins(products: DataFrame) -> DataFrame:
    return products.select("item_id", "price", margin_expr().alias("margin"))
