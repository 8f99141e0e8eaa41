"""Stock events: restocks, pre-order conversions, reduction and fan-out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit
from audiencekit.functions.text import norm
from audiencekit.operators.profiles import contactable

# Stock-log description of a manual stock insert; the misspelling is how the
# shop writes it, and the correctly spelled text does not match.
RESTOCK_DESCRIPTION = "increased via insert stock (adjusment)"
# Stock-log descriptions of a pre-order converted to ready stock.
CONVERSION_DESCRIPTIONS = ("convert po by excel", "convert po manual", "reconvert po to ready")

_INTEGER = r"^-?[0-9]+$"


def _in_window(start: datetime | None, end: datetime | None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created_at") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("created_at") < ts_lit(end))
    return cond


def is_restock_row():
    """Stock went from exactly 0 to a positive integer via a manual insert."""
    info = F.from_json(F.col("information"), "before_all_stock string, after_all_stock string")
    before, after = info["before_all_stock"], info["after_all_stock"]
    ints = before.rlike(_INTEGER) & after.rlike(_INTEGER)
    return F.coalesce(
        (F.col("is_restock") == 1)
        & (norm("type") == "increase")
        & (F.lower(F.col("description")) == RESTOCK_DESCRIPTION)
        & ints
        & (before.try_cast("long") == 0)
        & (after.try_cast("long") > 0),
        F.lit(False),
    )


def restock_events(stock_logs: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """(log_id, item_id, created_at) of restock rows in [start, end).

    The time bounds are plain comparisons on created_at, so they reach the
    Parquet scan as pushed filters.
    """
    return stock_logs.filter(_in_window(start, end)).filter(is_restock_row()).select("log_id", "item_id", "created_at")


def conversion_events(stock_logs: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    return (
        stock_logs.filter(_in_window(start, end))
        .filter(F.lower(F.col("description")).isin(*CONVERSION_DESCRIPTIONS))
        .select("log_id", "item_id", "created_at")
    )


def latest_item_event(events: DataFrame, time_col: str = "created_at", out_col: str = "event_at") -> DataFrame:
    """One row per item with its newest event time.

    Runs before any fan-out to users; the partial aggregate collapses per-branch
    copies and hot items map-side.
    """
    return events.groupBy("item_id").agg(F.max(time_col).alias(out_col))


def arbitrate_events(restocks: DataFrame, items: DataFrame, stock_logs: DataFrame, as_of: datetime) -> DataFrame:
    """Drop restocks of items that pre-order owns: ready now and converted at
    or after as_of - 7 days (no upper bound)."""
    converted = conversion_events(stock_logs, as_of - _week(), None).select("item_id").distinct()
    owned = converted.join(items.filter(norm("status") == "ready").select("item_id"), "item_id", "left_semi")
    return restocks.join(owned, "item_id", "left_anti")


def _week():
    from datetime import timedelta

    return timedelta(days=7)


def item_watchers(triggered: DataFrame, wishlists: DataFrame, users: DataFrame) -> DataFrame:
    """Fan triggered items (item_id, event_at) out to contactable wishlisters.

    One row per distinct (user_id, item_id). The triggered side holds one row
    per item, so adaptive execution broadcasts it when its measured size is
    small and otherwise splits a hot item's wishlist partition (skew join).
    """
    pairs = (
        wishlists.select("user_id", "item_id")
        .join(triggered.select("item_id"), "item_id", "left_semi")
        .distinct()
    )
    reachable = users.filter(contactable()).select("user_id")
    return (
        pairs.join(reachable, "user_id", "left_semi")
        .join(triggered.select("item_id", "event_at"), "item_id", "inner")
        .select("user_id", "item_id", "event_at")
    )
