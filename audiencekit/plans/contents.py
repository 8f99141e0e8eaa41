"""What the emails of a run show, read back from the documents on the mail queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import Links
from audiencekit.operators.catalog import item_url
from audiencekit.plans.runner import StateStore, run_jobs

_ITEM = ("struct<name: string, url: string, image_url: string, price: long, original_price: long, discount_price: long, "
         "down_payment: long, series_name: string, ready_at: string, restocked_at: string, is_wishlisted: boolean>")
_ORDER = "struct<name: string, url: string, image_url: string, series_name: string, order_date: string>"
_DOCUMENT = ", ".join(
    [f"{name}: array<{_ITEM}>" for name in ("wishlist_items", "fyp_items", "popular_items", "cart_items", "reco_items", "items")]
    + [f"companion_item: {_ITEM}", f"historical_item: {_ORDER}", f"historical_items: array<{_ORDER}>"])

# Per campaign, which list of the document shows the ids in each column of its jobs.
SECTIONS: dict[str, dict[str, Column | str]] = {
    "birthday": {"wishlist_item_ids": "wishlist_items", "fyp_item_ids": "fyp_items", "popular_item_ids": "popular_items"},
    "anniversary": {"grid_item_ids": "wishlist_items", "past_order_id": "historical_item", "popular_item_ids": "popular_items"},
    "cart": {"cart_item_ids": "cart_items", "history_order_id": "historical_item", "reco_item_ids": "reco_items"},
    "discount": {"wishlist_item_ids": "items", "fill_item_ids": "items"},
    "winback": {"grid_item_ids": "wishlist_items", "history_order_ids": "historical_items", "popular_item_ids": "popular_items"},
    "restock": {"item_ids": "items", "companion_item_id": "companion_item", "reco_item_ids": "reco_items"},
    "preorder": {"item_ids": "items"},
}
_COLUMNS = ("job_id", "section", "pos", "id", "name", "series_name", "url", "image_url", "price", "discount_price", "down_payment", "event_at")


def email_contents(store: StateStore, run_id: str, catalog: DataFrame, links: Links = Links()) -> DataFrame:
    """One row per item or past order in the emails of a run: where it stands and what is shown.

    Prices and series are those of the documents. An item that is not in
    ``catalog`` (item_id) has none there, so they are NULL and its discount and
    down payment are 0; only the companion always has a price.
    """
    documents = store.spark.read.parquet(store.path("outbox")).filter(F.col("run_id") == run_id).select(
        "job_id", F.from_json("payload", f"struct<{_DOCUMENT}>").alias("document"))
    rows = None
    for campaign, sections in SECTIONS.items():
        jobs = run_jobs(store, run_id, campaign).join(documents, "job_id")
        for section, shown in sections.items():
            one = _unfolded(jobs, campaign, section, shown, links)
            rows = one if rows is None else rows.unionByName(one)
    known = catalog.select(F.col("item_id").alias("id"), F.lit(False).alias("is_order"), F.lit(True).alias("is_known"))
    rows = rows.join(known, ["id", "is_order"], "left")
    in_catalog = F.col("is_known") | F.col("is_order")
    companion = F.col("section") == "companion_item_id"
    return rows.withColumns({
        "price": F.when(in_catalog | companion, F.col("price")),
        "series_name": F.when(in_catalog, F.col("series_name")),
        "discount_price": F.when(in_catalog, F.col("discount_price")).otherwise(0),
        "down_payment": F.when(in_catalog, F.col("down_payment")).otherwise(0),
    }).select(*_COLUMNS)


def _unfolded(jobs: DataFrame, campaign: str, section: str, shown: str, links: Links) -> DataFrame:
    """The rows of one section, in the order of its ids."""
    is_order, field = shown.startswith("historical"), F.col(f"document.{shown}")
    ids = F.col(section)
    if section.endswith("_id"):
        ids, field = F.when(ids.isNotNull(), F.array(ids)), F.array(field)
    elif shown == "historical_items":
        field = F.reverse(field)  # documents have the newest order first
    elif campaign == "discount":
        own = section == "wishlist_item_ids"
        field = F.filter(field, lambda x: x["is_wishlisted"] == F.lit(own))
    each = jobs.select("job_id", F.posexplode(F.arrays_zip(ids.alias("id"), field.alias("shown"))).alias("at", "one"))
    each = each.select("job_id", F.lit(section).alias("section"), (F.col("at") + 1).cast("int").alias("pos"), "one.id", "one.shown",
                       F.lit(is_order).alias("is_order"))
    time = lambda text: F.regexp_replace(text, r"(Z|[+-]\d\d:\d\d)$", "").cast("timestamp_ntz")
    none, zero = F.lit(None), F.lit(0).cast("long")
    if is_order:
        # An order without a known item has no link, and its name is a placeholder.
        own = {"name": F.when(F.col("shown.url").isNotNull(), F.col("shown.name")), "url": F.coalesce("shown.url", F.lit("")),
               "price": none.cast("long"), "discount_price": zero, "down_payment": zero, "event_at": time(F.col("shown.order_date"))}
    else:
        main = section == "item_ids"
        discounted = campaign == "discount" or main or (campaign, section) == ("restock", "reco_item_ids")
        own = {"name": F.col("shown.name"), "url": F.coalesce("shown.url", item_url(links, F.col("id"))),
               "price": F.coalesce("shown.price", "shown.original_price"),
               "discount_price": F.coalesce("shown.discount_price", zero) if discounted else zero,
               "down_payment": F.coalesce("shown.down_payment", zero) if main else zero,
               "event_at": time(F.coalesce("shown.ready_at", "shown.restocked_at")) if main else none.cast("timestamp_ntz")}
    own |= {"series_name": F.coalesce("shown.series_name", F.lit("")), "image_url": F.coalesce("shown.image_url", F.lit(""))}
    return each.withColumns(own).select(*_COLUMNS, "is_order")
