"""Typed scans of the shop tables.

Each table has a declared schema; files are read with it, so no schema
inference runs over a large folder and Catalyst prunes columns and pushes
filters into the Parquet scan. Tables live as ``<dir>/<name>.parquet`` (a
file or a folder of part files); other formats can be read with ``fmt``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "app_users": "user_id bigint, name string, username string, email string, birthdate date, "
    "created_at timestamp_ntz, last_login timestamp_ntz, is_confirmed int, email_verified_at timestamp_ntz",
    "catalog_items": "item_id bigint, name string, character_name string, status string, stock int, "
    "is_available int, is_adult int, view_count bigint, discount_name string, discount_price bigint, "
    "discount_qty int, discount_start_date date, discount_end_date date, restocked_at timestamp_ntz, "
    "updated_at timestamp_ntz, created_at timestamp_ntz, is_admin_only int, "
    "images array<struct<image_id: bigint, sequence: int, path: string>>",
    "item_products": "item_id bigint, price bigint, series_id bigint, series_name string, category_id bigint, "
    "category_name string, manufacture_id bigint, manufacturer_name string, po_deadline date, "
    "po_release_date date, po_down_payment bigint, cogs bigint",
    "shop_orders": "order_id bigint, user_id bigint, status string, total_price bigint, remaining bigint, "
    "created_at timestamp_ntz, completed_at timestamp_ntz",
    "order_lines": "id bigint, order_id bigint, item_id bigint, item_price bigint, ordered int, quantity int, "
    "cancelled_quantity int",
    "wishlists": "wishlist_id bigint, user_id bigint, item_id bigint, created_at timestamp_ntz",
    "cart_lines": "cart_line_id bigint, cart_id bigint, user_id bigint, item_id bigint, created_at timestamp_ntz",
    "item_actions": "action_id bigint, user_id bigint, item_id bigint, action string, weight bigint, "
    "created_at timestamp_ntz",
    "stock_logs": "log_id bigint, item_id bigint, is_restock int, type string, description string, "
    "information string, created_at timestamp_ntz",
    "delivery_logs": "id bigint, job_id string, attempt int, user_id bigint, feature string, reference_type string, "
    "reference_id string, queue_name string, to_email string, template_id string, subject string, "
    "action_url string, metadata string, provider string, provider_message_id string, "
    "provider_response string, provider_status_code int, status string, failure_reason string, "
    "skip_reason string, queued_at timestamp_ntz, sending_at timestamp_ntz, sent_at timestamp_ntz, "
    "failed_at timestamp_ntz, skipped_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz",
    "vouchers": "id bigint, code string, name string, description string, type string, distribution string, "
    "amount bigint, max_discount bigint, min_purchase bigint, requires_claim int, usage_limit_per_user int, "
    "is_active int, start_at timestamp_ntz, expired_at timestamp_ntz, created_at timestamp_ntz, "
    "claims array<struct<claimed_at: timestamp_ntz, used_at: timestamp_ntz>>",
    "voucher_rules": "voucher_id bigint, rule_type string, rule_value string, rule_operator string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "campaign_cohorts": "entry_id bigint, campaign string, user_id bigint",
    "voucher_pricing_aliases": "voucher_id bigint, pricing_voucher_id bigint, alias_mode string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
}

# Tables a campaign run may find missing; they start empty.
OPTIONAL = {"voucher_pricing_aliases", "campaign_cohorts"}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared table, without a Spark session."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names


@dataclass
class Tables:
    """The shop snapshot one run reads. Attributes are DataFrames."""

    app_users: DataFrame
    catalog_items: DataFrame
    item_products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    wishlists: DataFrame
    cart_lines: DataFrame
    item_actions: DataFrame
    stock_logs: DataFrame
    delivery_logs: DataFrame
    vouchers: DataFrame
    voucher_rules: DataFrame
    voucher_pricing_aliases: DataFrame
    campaign_cohorts: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Tables(**values)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    schema = schema_of(name)
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except Exception:
        if name in OPTIONAL:
            return spark.createDataFrame([], schema)
        raise


def load_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> Tables:
    """Typed DataFrames over every shop table in ``tables_dir``."""
    loaded = {}
    for f in fields(Tables):
        loaded[f.name] = read_table(spark, tables_dir, f.name, fmt)
    return Tables(**loaded)


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per action_id: re-delivered copies are identical, keep one.

    Deduplicating on (item_id, action_id) is the same as on action_id (copies
    agree on every column) but spreads a hot item's rows over many shuffle
    partitions instead of one.
    """
    return actions.dropDuplicates(["item_id", "action_id"])


def unique_products(products: DataFrame) -> DataFrame:
    """Product rows of items that have exactly one product row.

    One aggregate (one shuffle on item_id) instead of count + semi-join.
    """
    cols = [c for c in products.columns if c != "item_id"]
    return (
        products.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*cols)).alias("_p"))
        .filter(F.col("_rows") == 1)
        .select("item_id", "_p.*")
    )
