"""Typed load with validation: kept rows become typed tables, rejected rows
go to a quarantine with the table name and a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.sources.tables import SCHEMAS, column_names, read_table

CHECKED_TABLES = ("app_users", "catalog_items", "item_products", "shop_orders", "order_lines", "wishlists",
                  "cart_lines", "item_actions", "stock_logs", "delivery_logs", "vouchers", "voucher_rules")


def split_table(name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) where rejected has (table_name, reason, row_json)."""
    key = column_names(name)[0]
    no_key = raw.filter(F.col(key).isNull())
    ok = raw.filter(F.col(key).isNotNull())
    rejected = no_key.select(F.lit(name).alias("table_name"), F.lit(f"{key} is null").alias("reason"),
                             F.to_json(F.struct(*raw.columns)).alias("row_json"))
    if name == "item_actions":
        cols = raw.columns
        grouped = ok.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        kept = grouped.drop("_n")
        copies = grouped.filter(F.col("_n") > 1).select(
            F.explode(F.array_repeat(F.struct(*cols), (F.col("_n") - 1).cast("int"))).alias("r"))
        rejected = rejected.unionByName(copies.select(
            F.lit(name).alias("table_name"), F.lit("repeated action_id").alias("reason"), F.to_json("r").alias("row_json")))
        return kept, rejected
    if name == "item_products":
        counts = ok.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
        tagged = ok.join(counts, "item_id")
        kept = tagged.filter(F.col("_n") == 1).drop("_n")
        rejected = rejected.unionByName(tagged.filter(F.col("_n") > 1).select(
            F.lit(name).alias("table_name"), F.lit("item has several product rows").alias("reason"),
            F.to_json(F.struct(*raw.columns)).alias("row_json")))
        return kept.select(*raw.columns), rejected
    return ok, rejected


def load_and_validate(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write typed tables and the quarantine under ``out_dir``; return
    (table_name, rows_read, rows_kept, rows_quarantined)."""
    stats = []
    quarantine = None
    for name in CHECKED_TABLES:
        raw = read_table(spark, tables_dir, name)
        kept, rejected = split_table(name, raw)
        kept.write.mode("overwrite").parquet(f"{out_dir}/typed/{name}")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        read = raw.count()
        n_kept = spark.read.parquet(f"{out_dir}/typed/{name}").count()
        stats.append((name, read, n_kept, read - n_kept))
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint")


__all__ = ["load_and_validate", "split_table", "SCHEMAS"]
