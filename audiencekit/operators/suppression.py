"""Contact suppression against the delivery log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit
from audiencekit.operators.profiles import live_status

ANNOUNCING_FEATURES = ("po_ready", "wishlist_back_in")


def _live_rows(log: DataFrame, feature: str | tuple[str, ...]) -> DataFrame:
    feats = (feature,) if isinstance(feature, str) else feature
    return log.filter(F.col("feature").isin(*feats) & live_status() & F.col("user_id").isNotNull())


def suppress_recent(audience: DataFrame, log: DataFrame, feature: str, since: datetime) -> DataFrame:
    """Drop users with a live log row of ``feature`` created at or after ``since``."""
    recent = _live_rows(log, feature).filter(F.col("created_at") >= ts_lit(since)).select("user_id").distinct()
    return audience.join(recent, "user_id", "left_anti")


def suppress_since_activity(audience: DataFrame, log: DataFrame, feature: str) -> DataFrame:
    """Drop users with a live row of ``feature`` at or after their own last_activity.

    A live row at or after the activity exists exactly when the user's newest
    live row is, so the log is first reduced to one newest time per user (a
    map-side combined aggregate, which also tames a user with very many log
    rows), then compared on a plain equi-join.
    """
    newest = _live_rows(log, feature).groupBy(F.col("user_id").alias("_uid")).agg(F.max("created_at").alias("_logged"))
    cond = (audience["user_id"] == newest["_uid"]) & (newest["_logged"] >= audience["last_activity"])
    return audience.join(newest, cond, "left_anti")


def announced_pairs(log: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """(user_id, item_text) listed in metadata.item_ids of live restock or
    pre-order rows of the last ``days`` days. Ids may be JSON numbers or
    strings; malformed metadata lists nothing."""
    from datetime import timedelta

    rows = _live_rows(log, ANNOUNCING_FEATURES).filter(F.col("created_at") >= ts_lit(as_of - timedelta(days=days)))
    ids = F.from_json(F.col("metadata"), "item_ids array<string>")["item_ids"]
    return (
        rows.select("user_id", F.explode(ids).alias("item_text"))
        .filter(F.col("item_text").isNotNull())
        .distinct()
    )


def suppress_announced(pairs: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Drop (user, item) pairs already announced; ids compared as decimal text."""
    ann = announced_pairs(log, as_of).select(F.col("user_id").alias("_uid"), "item_text")
    cond = (pairs["user_id"] == ann["_uid"]) & (pairs["item_id"].cast("string") == ann["item_text"])
    return pairs.join(ann, cond, "left_anti")


def _user_reference_rows(log: DataFrame, feature: str) -> DataFrame:
    return log.filter(
        (F.col("feature") == feature) & (F.col("reference_type") == "user") & F.col("reference_id").isNotNull()
    ).withColumn("ref", F.rtrim(F.col("reference_id")))


def logged_this_year(audience: DataFrame, log: DataFrame, feature: str, year: int) -> DataFrame:
    """Flag audience users with any log row of ``feature`` in calendar ``year``
    (any status, skipped and failed included)."""
    start, end = datetime(year, 1, 1), datetime(year + 1, 1, 1)
    refs = (
        _user_reference_rows(log, feature)
        .filter((F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end)))
        .select("ref")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = audience.join(refs, audience["user_id"].cast("string") == refs["ref"], "left")
    return joined.select(audience["user_id"], F.coalesce(F.col("_hit"), F.lit(False)).alias("flagged"))


def prior_campaign_years(log: DataFrame, feature: str, year: int) -> DataFrame:
    """Per user reference: distinct calendar years before ``year`` with a row."""
    return (
        _user_reference_rows(log, feature)
        .filter(F.col("created_at") < ts_lit(datetime(year, 1, 1)))
        .groupBy(F.col("ref").alias("reference_id"))
        .agg(F.countDistinct(F.year("created_at")).cast("long").alias("years"))
    )
