"""A run's snapshot: the tables, the clock and the frames derived once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.config import Links, RunClock
from audiencekit.operators.activity import open_series, popularity_scores
from audiencekit.operators.catalog import (
    discount_price_expr, display_prices, down_payment_expr, first_image, image_url, item_catalog, item_margins, item_url, margin_expr,
)
from audiencekit.operators.history import order_history
from audiencekit.operators.profiles import ITEM_PROFILES, with_item_profiles
from audiencekit.operators.recommend import discount_rows
from audiencekit.session import write_and_read
from audiencekit.sources.tables import Tables, unique_products


class Snapshot:
    """Tables plus run clock. Derived frames are built lazily and once per
    snapshot, so campaigns sharing a snapshot share one plan fragment for the
    catalog, the popularity scores and the order history."""

    def __init__(self, tables: Tables, clock: RunClock, links: Links = Links(), stage_dir: str | None = None):
        self.tables = tables
        self.clock = clock
        self.links = links
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a frame that many later steps reuse and read it back.

        With a stage folder (a run's folder on shared storage), the frame is
        computed once, later plans start from a plain Parquet scan (with column
        pruning and pushed filters) instead of re-planning its whole lineage,
        and a lost executor recomputes from the written copy. Without one the
        frame stays lazy.
        """
        if not self.stage_dir:
            return df
        return write_and_read(df, f"{self.stage_dir}/{name}")

    def prepare(self) -> None:
        """Derive the shared frames now, side by side, so that several campaigns can then be planned at the same time."""
        frames = ("items", "series", "scores", "history", "discounts")
        with ThreadPoolExecutor(len(frames) + 1) as pool:
            pool.submit(lambda: self.shown)
            list(pool.map(lambda name: getattr(self, name), frames))

    @property
    def spark(self):
        return self.tables.app_users.sparkSession

    @cached_property
    def catalog(self) -> DataFrame:
        """item_catalog with display prices, down payment and margin."""
        c = item_catalog(self.tables.catalog_items, self.tables.item_products, self.clock.today, self.links)
        return self.stage(c.withColumns({
            "discount_price_shown": discount_price_expr(self.clock.today),
            "down_payment": down_payment_expr(),
            "margin": margin_expr(),
        }), "catalog")

    @cached_property
    def shown(self) -> DataFrame:
        """What emails show of each item. Items that are not in the catalog have a name, links and dates, but no price or series."""
        items = self.tables.catalog_items
        own = items.select(
            "item_id", F.col("name").alias("_name"), F.col("status").alias("_status"), item_url(self.links, F.col("item_id")).alias("_url"),
            image_url(self.links, first_image(F.col("images"))["path"]).alias("_image_url"))
        both = own.join(self.catalog, "item_id", "left")
        return self.stage(both.select("item_id", *[
            F.coalesce(c, f"_{c}").alias(c) if f"_{c}" in own.columns else F.col(c) for c in self.catalog.columns if c != "item_id"]), "shown")

    @cached_property
    def items(self) -> DataFrame:
        """catalog_items with the six profile flags; no product row required.

        An item passes a profile when any of its product rows passes (an
        item without one has a NULL deadline). The flags are folded per item
        in one aggregation; the catalog columns ride along unchanged because
        catalog_items has one row per item.
        """
        items = self.tables.catalog_items
        rows = with_item_profiles(
            items.join(self.tables.item_products.select("item_id", "po_deadline"), "item_id", "left"), self.clock.today)
        cols = [c for c in items.columns if c != "item_id"]
        return self.stage(rows.groupBy("item_id").agg(
            F.first(F.struct(*cols)).alias("_i"),
            *[F.max(f"is_{p}").alias(f"is_{p}") for p in ITEM_PROFILES],
        ).select("item_id", "_i.*", *[f"is_{p}" for p in ITEM_PROFILES]), "items")

    @cached_property
    def series(self) -> DataFrame:
        """(item_id, series_id) of the items open for sale."""
        return self.stage(open_series(self.tables.catalog_items, self.tables.item_products, self.clock.today), "series")

    def prices(self) -> DataFrame:
        """Display prices and margin per item; of two product rows, the smaller value of each."""
        t = self.tables
        shown = display_prices(t.catalog_items, t.item_products, self.clock.today).drop("price")
        rows = shown.unionByName(item_margins(t.item_products).select("item_id", "margin"), allowMissingColumns=True)
        return rows.groupBy("item_id").agg(*[F.min(c).alias(c) for c in ("discount_price", "down_payment", "margin")])

    @cached_property
    def scores(self) -> DataFrame:
        return self.stage(popularity_scores(self.tables.item_actions, self.clock.as_of), "scores")

    @cached_property
    def history(self) -> DataFrame:
        t = self.tables
        return self.stage(order_history(t.shop_orders, t.order_lines, t.catalog_items, t.item_products, self.links),
                          "history")

    @cached_property
    def discounts(self) -> DataFrame:
        return self.stage(discount_rows(self.tables.catalog_items, self.tables.item_products, self.clock.today),
                          "discounts")

    def sendable(self) -> DataFrame:
        return self.discounts.filter(F.col("is_sendable")).select("item_id", "view_count").distinct()

    def starting(self) -> DataFrame:
        return self.discounts.filter(F.col("is_starting")).select("item_id").distinct()
