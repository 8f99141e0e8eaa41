"""Whether campaigns bring orders: emailed customers against similar ones without an email."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import date_lit
from audiencekit.operators.profiles import live_status, order_profile

# Customers are similar if their newest order is as old: up to so many days, more, or none.
BANDS = (30, 90, 365)


def _band(age: Column) -> Column:
    band = F.lit(len(BANDS))
    for i in reversed(range(len(BANDS))):
        band = F.when(age <= BANDS[i], i).otherwise(band)
    return F.when(age.isNull(), len(BANDS) + 1).otherwise(band)


def campaign_lift(log: DataFrame, orders: DataFrame, users: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per feature: emails, how many were followed by an order within ``days`` days, and how many would be if their
    customers had ordered like similar customers without any email from that day on.

    A group is all customers of one band on one day. Its size comes from running
    sums over the days on which customers enter and leave a band; only customers
    with an email or an order near the day are looked at one by one. So the work
    grows with emails and orders, not with customers times days.
    """
    known = users.filter(F.col("created_at").isNotNull()).select("user_id", F.to_date("created_at").alias("joined"))
    bought = orders.filter(order_profile("not_cancelled")).select("user_id", F.to_date("created_at").alias("day")).distinct().join(known, "user_id")
    mailed = log.filter(live_status()).select("user_id", "feature", F.to_date("created_at").alias("day")).distinct().join(known, "user_id")

    # Customers with an email or an order near a day, and their band on it.
    near = mailed.select("user_id", "joined", F.explode(F.sequence(F.date_sub("day", days), F.col("day"))).alias("day"),
                         F.lit(1).alias("is_mailed"), F.lit(0).alias("has_ordered"))
    near = near.unionByName(bought.select(
        "user_id", "joined", F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1))).alias("day"),
        F.lit(0).alias("is_mailed"), F.lit(1).alias("has_ordered")))
    near = near.groupBy("user_id", "joined", "day").agg(F.max("is_mailed").alias("is_mailed"), F.max("has_ordered").alias("has_ordered"))
    past = bought.select("user_id", "joined", "day", F.col("day").alias("order_day"))
    so_far = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = near.unionByName(past.withColumn("day", F.date_add("day", 1)), allowMissingColumns=True)
    both = both.withColumn("newest", F.max("order_day").over(so_far)).filter(F.col("is_mailed").isNotNull())
    banded = both.withColumn("band", _band(F.date_diff("day", "newest")))

    counted = banded.filter(F.col("joined") < F.col("day")).groupBy("day", "band").agg(
        F.sum("is_mailed").alias("left_out"), F.sum(F.when(F.col("is_mailed") == 0, F.col("has_ordered")).otherwise(0)).alias("orders"))
    groups = _band_sizes(known, bought).join(counted, ["day", "band"], "left").select(
        "day", "band", (F.col("size") - F.coalesce("left_out", F.lit(0))).alias("size"), F.coalesce("orders", F.lit(0)).alias("orders"))
    emails = mailed.filter(F.date_add("day", days) < date_lit(as_of.date())).select("feature", "user_id", "day").join(banded, ["user_id", "day"])
    compared = emails.join(groups.filter("size > 0").withColumn("share", F.col("orders") / F.col("size")), ["day", "band"])
    sums = compared.groupBy("feature").agg(
        F.count(F.lit(1)).alias("emails"), F.sum("has_ordered").cast("long").alias("ordered"), F.sum("share").alias("expected"))
    return sums.select("feature", "emails", "ordered", "expected", ((F.col("ordered") - F.col("expected")) / F.col("emails")).alias("lift"))


def _band_sizes(known: DataFrame, bought: DataFrame) -> DataFrame:
    """How many customers are in each band on each day on which this changes or an order or email may need it."""
    following = Window.partitionBy("user_id").orderBy("day")
    spans = bought.withColumn("until", F.lead("day").over(following))
    edges = [0, *BANDS]
    parts = [
        F.struct(F.lit(i).alias("band"), F.date_add("day", edges[i] + 1).alias("first"),
                 (F.date_add("day", edges[i + 1]) if i < len(BANDS) else F.lit(None).cast("date")).alias("last"))
        for i in range(len(edges))]
    in_band = spans.select("joined", "until", F.explode(F.array(*parts)).alias("part")).select(
        "joined", F.col("part.band").alias("band"), F.col("part.first").alias("first"), F.least("part.last", "until").alias("last"))
    before = known.join(bought.groupBy("user_id").agg(F.min("day").alias("last")), "user_id", "left")
    none = before.select("joined", F.lit(len(BANDS) + 1).alias("band"), F.date_add("joined", 1).alias("first"), "last")
    # Customers count from the day after they joined.
    spans = in_band.unionByName(none).withColumn("first", F.greatest("first", F.date_add("joined", 1)))
    spans = spans.filter(F.col("last").isNull() | (F.col("first") <= F.col("last")))
    steps = spans.select("band", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))).alias("at")).select("band", "at.*")
    changes = steps.filter(F.col("day").isNotNull()).groupBy("band", "day").agg(F.sum("step").alias("step"))
    # One row per band and day is left, so the running sums are small.
    ends = changes.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = ends.select(F.explode(F.sequence("a", "b")).alias("day")).crossJoin(changes.select("band").distinct())
    total = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("band").orderBy("day"))
    return days.join(changes, ["band", "day"], "left").select("day", "band", total.alias("size"))
