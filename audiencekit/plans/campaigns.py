"""The seven campaigns as pure plans: audience -> skips -> lists -> vouchers -> jobs.

Planning has no side effects. A plan holds the job table, the log changes,
the outbox payloads and the voucher rows; ``plans.runner`` materializes it
once and derives every write from that copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import CampaignConfig, VoucherPolicy
from audiencekit.functions.dates import rfc3339, ts_lit
from audiencekit.operators import audiences as Q
from audiencekit.operators.activity import item_affinity
from audiencekit.operators.events import conversion_events, latest_item_event
from audiencekit.operators.history import (
    completed_purchase_anchor, latest_order_anchor, recent_orders, rotating_past_order,
)
from audiencekit.operators.profiles import contactable
from audiencekit.operators.ranking import (
    cart_top_k, collect_digest, discounted_wishlist_top_k, most_viewed, personal_picks, ready_wishlist_snapshot,
    restock_wishlist_snapshot, trending_items, wishlist_top_k,
)
from audiencekit.operators.recommend import (
    backfill_personal, backfill_ready, backfill_related, bought_pairs, carted_pairs, category_cross_sell,
    cross_sell_grid, cross_sell_pool, discount_fill, named_wishlist_rows, discount_grid, fill_pool, known_pairs, related_items,
    series_cross_sell, series_interests, voucher_scope, wishlisted_in_pool, wishlisted_pairs,
)
from audiencekit.operators.suppression import logged_this_year, prior_campaign_years
from audiencekit.operators.vouchers import (
    assign_codes, expand_rules, issue_vouchers, link_pricing, margin_tier, new_voucher_rows, reuse_or_issue,
    settle_ids,
)
from audiencekit.plans.context import Snapshot

# campaign -> (job id prefix, delivery-log feature, weekday gate)
CAMPAIGNS = {
    "birthday": ("birthday", "birthday_voucher", None),
    "anniversary": ("anniversary", "anniversary_voucher", None),
    "cart": ("leftover-cart", "leftover_cart", None),
    "discount": ("discounted-wishlist", "discounted_wishlist", None),
    "winback": ("winback", "winback", None),
    "restock": ("wishlist-back-in", "wishlist_back_in", "Friday"),
    "preorder": ("po-ready", "po_ready", "Saturday"),
}


@dataclass
class CampaignPlan:
    campaign: str
    feature: str
    jobs: DataFrame
    queued: DataFrame
    skipped: DataFrame
    payloads: DataFrame
    new_vouchers: DataFrame | None = None
    new_rules: DataFrame | None = None
    aliases: DataFrame | None = None
    scope_changes: DataFrame | None = None
    weekday_skipped: bool = False
    extras: dict = field(default_factory=dict)


# ------------------------------------------------------------------ helpers
def _date_id(prefix: str, snap: Snapshot) -> Column:
    return F.concat(F.lit(f"{prefix}-{snap.clock.today.isoformat()}-user-"), F.col("user_id").cast("string"))


def _year_skip_id(prefix: str, snap: Snapshot) -> Column:
    return F.concat(F.lit(f"skip-{prefix}-{snap.clock.as_of.year}-user-"), F.col("user_id").cast("string"))


def _date_skip_id(prefix: str, snap: Snapshot) -> Column:
    return F.concat(F.lit(f"skip-{prefix}-{snap.clock.today.isoformat()}-user-"), F.col("user_id").cast("string"))


# The item object that each kind of email list shows.
ITEM_FIELDS = {
    "wishlist": ("id", "name", "url", "image_url", "price", "status", "manufacturer", "series_name",
                 "po_deadline", "po_release_at", "is_wishlisted"),
    "pick": ("id", "name", "kind", "series_id", "image_url", "price", "status", "manufacturer", "series_name",
             "po_deadline", "po_release_at"),
    "discount": ("id", "name", "character_name", "url", "image_url", "original_price", "sale_price", "discount_name",
                 "discount_end", "status", "manufacturer", "series_name", "in_wishlist"),
    "preorder": ("id", "name", "url", "image_url", "price", "discount_price", "ready_at"),
    "restock": ("id", "name", "url", "image_url", "price", "status", "manufacturer", "series_name", "category_name",
                "restocked_at", "discount_price", "down_payment"),
}


def _item_object(kind: str, offset: str) -> Column:
    """Required fields are never NULL; optional ones are NULL when zero or false, and the payload leaves them out."""
    price = F.coalesce("own_price", "price", F.lit(0))
    special = {
        "id": F.col("item_id").cast("string"),
        "price": price,
        "original_price": price,
        "sale_price": F.coalesce("discount_price", F.lit(0)),
        "discount_price": F.nullif("discount_price_shown", F.lit(0)),
        "down_payment": F.nullif("down_payment", F.lit(0)),
        "po_deadline": rfc3339(F.col("po_deadline"), offset),
        "po_release_at": rfc3339(F.col("po_release_date"), offset),
        "discount_end": rfc3339(F.col("discount_end_date"), offset),
        "ready_at": rfc3339(F.col("event_at"), offset),
        "restocked_at": rfc3339(F.coalesce("event_at", "restocked_at"), offset),
        "is_wishlisted": F.when(F.col("is_wishlisted"), F.lit(True)),
        "in_wishlist": F.coalesce("is_wishlisted", F.lit(False)),
    }
    renamed = {"sale_price": "discount_price", "in_wishlist": "is_wishlisted"}
    return F.struct(*[
        (special[f] if f in special else F.coalesce(F.col(f).cast("string"), F.lit(""))).alias(renamed.get(f, f))
        for f in ITEM_FIELDS[kind]
    ])


def list_columns(rows: DataFrame, snap: Snapshot, cfg: CampaignConfig, name: str, kind: str) -> DataFrame:
    """(user_id, pos, item_id) -> user_id, <name>_ids array<bigint>, <name> array of item objects of one kind.

    ``rows`` may also have event_at (when the item came back or became ready),
    is_wishlisted, and own_price, which replaces the catalog price. Lists are bounded by their k, so collecting them per
    user is safe.
    """
    own = {"event_at": F.lit(None).cast("timestamp_ntz"), "is_wishlisted": F.lit(False), "own_price": F.lit(None).cast("long")}
    listed = rows.select("user_id", "pos", "item_id", *[c if c in rows.columns else v.alias(c) for c, v in own.items()])
    hyd = listed.join(snap.shown, "item_id", "left")
    item = _item_object(kind, cfg.timezone_offset)
    agg = hyd.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("item_id"), item.alias("s")))).alias("_l"))
    return agg.select(
        "user_id",
        F.transform("_l", lambda x: x["item_id"]).alias(f"{name}_ids"),
        F.transform("_l", lambda x: x["s"]).alias(name),
    )


def _day(snap: Snapshot, cfg: CampaignConfig) -> Column:
    return F.lit(f"{snap.clock.today.isoformat()}T00:00:00{cfg.timezone_offset}")


def _global_list(rows: DataFrame, snap: Snapshot) -> Column:
    """A bounded global top-k list as one scalar value (ids)."""
    return rows.select(F.array_sort(F.collect_list(F.struct("pos", "item_id"))).alias("l")).select(
        F.transform("l", lambda x: x["item_id"]).alias("ids")).scalar()


def _ids_or_empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast("array<bigint>"))


def claim_url(snap_cfg: CampaignConfig, code: Column) -> Column:
    base = snap_cfg.links.claim_base
    if not base:
        return F.lit("")
    sep = "&" if "?" in base else "?"
    return F.when(code.isNull() | (code == ""), F.lit(base)).otherwise(F.concat(F.lit(f"{base}{sep}claim="), F.url_encode(code)))


def log_rows(df: DataFrame, feature: str, metadata: Column, url: Column | None = None) -> DataFrame:
    return df.select(
        "job_id", F.lit(1).alias("attempt"), F.col("user_id").cast("string").alias("user_id"),
        F.lit(feature).alias("feature"), F.col("user_id").cast("string").alias("reference_id"),
        F.lit(f"email:{feature}").alias("queue_name"), F.col("email").alias("to_email"),
        F.lit(None).cast("string").alias("template_id"), F.lit(None).cast("string").alias("subject"),
        (F.lit(None).cast("string") if url is None else url).alias("action_url"), F.to_json(metadata).alias("metadata"),
    )


def _skip_rows(df: DataFrame, feature: str) -> DataFrame:
    return df.select("job_id", F.col("user_id").cast("string").alias("user_id"), F.lit(feature).alias("feature"),
                     F.col("user_id").cast("string").alias("reference_id"), "skip_reason")


def documents(df: DataFrame, snap: Snapshot, cfg: CampaignConfig, feature: str, fields: list[Column]) -> DataFrame:
    """Each job's document, with the customer's own data as ``user``."""
    user = F.struct(
        F.col("user_id").cast("string").alias("id"), "name", "email", rfc3339(F.col("birthdate"), cfg.timezone_offset).alias("birthday"),
        rfc3339(F.col("created_at"), cfg.timezone_offset).alias("created_at"), F.lit(True).alias("is_active"))
    users = snap.tables.app_users.select("user_id", user.alias("user"))
    documents = df.select("job_id", "user_id", F.lit(feature).alias("feature"), F.struct(*fields).alias("_own"))
    return documents.join(users, "user_id").select("job_id", "user_id", "feature", F.struct("user", "_own.*").alias("fields"))


def _users(snap: Snapshot) -> DataFrame:
    return snap.tables.app_users.select("user_id", "name", "email", "birthdate", F.col("created_at").alias("signup_at"))


def _cohort_users(snap: Snapshot, cohort: DataFrame) -> DataFrame:
    """Members of a hand-picked cohort that exist and can be emailed, once each."""
    return _users(snap).filter(contactable()).join(cohort.select("user_id").distinct(), "user_id", "left_semi")


def _decided(coded: DataFrame, snap: Snapshot, feature: str, sent_reason: str | None, issued_reason: str | None) -> DataFrame:
    """Audience rows with status and skip_reason: an email of this year, or a voucher with the same code, skips the customer.

    Without a reason, the condition doesn't count.
    """
    t, reason = snap.tables, F.lit(None).cast("string")
    if issued_reason:
        coded = coded.join(t.vouchers.select("code").distinct().withColumn("_issued", F.lit(True)), "code", "left")
        reason = F.when(F.col("_issued"), F.lit(issued_reason))
    if sent_reason:
        flagged = logged_this_year(coded.select("user_id"), t.delivery_logs, feature, snap.clock.as_of.year)
        coded = coded.join(flagged, "user_id", "left")
        reason = F.when(F.col("flagged"), F.lit(sent_reason)).otherwise(reason)
    rows = coded.withColumn("skip_reason", reason)
    rows = rows.withColumn("status", F.when(F.col("skip_reason").isNull(), F.lit("queued")).otherwise(F.lit("skipped")))
    return snap.stage(rows.drop("_issued", "flagged"), f"{feature}_decided")


def _voucher_steps(queued: DataFrame, snap: Snapshot, policy: VoucherPolicy, scope_rows: DataFrame,
                   cfg: CampaignConfig) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Issue, link and write rules for queued users."""
    policy = cfg.priced(policy)
    coded = queued.select("user_id", "code", F.col("name").alias("user_name"))
    issued = snap.stage(issue_vouchers(coded, snap.tables.vouchers, policy, snap.clock.as_of), f"{policy.campaign}_issued")
    issued = settle_ids(issued, snap.tables.vouchers, lambda rows, turn: snap.stage(rows, f"{policy.campaign}_issued_{turn}"))
    new_rows = new_voucher_rows(issued, policy, snap.clock.as_of)
    fresh = issued.filter(~F.col("existed")).select("voucher_id", "user_id")
    aliases = link_pricing(fresh, snap.tables.vouchers, policy, snap.clock.as_of)
    scope = voucher_scope(scope_rows).join(issued.select("user_id", "voucher_id"), "user_id").select("voucher_id", "item_ids")
    rules = expand_rules(fresh, scope, policy, snap.clock.as_of)
    return issued, new_rows, aliases, rules


def _empty_plan(snap: Snapshot, campaign: str, columns: str) -> CampaignPlan:
    spark = snap.spark
    _, feature, _ = CAMPAIGNS[campaign]
    return CampaignPlan(
        campaign, feature, spark.createDataFrame([], columns),
        spark.createDataFrame([], "job_id string, attempt int, user_id string, feature string, reference_id string, "
                                  "queue_name string, to_email string, template_id string, subject string, "
                                  "action_url string, metadata string"),
        spark.createDataFrame([], "job_id string, user_id string, feature string, reference_id string, skip_reason string"),
        spark.createDataFrame([], "job_id string, user_id bigint, feature string, fields struct<x:int>"),
        weekday_skipped=True,
    )


# ---------------------------------------------------------------- birthday
def birthday_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, _ = CAMPAIGNS["birthday"]
    aud = Q.birthday_audience(t.app_users, clock) if cohort is None else _cohort_users(snap, cohort)
    coded = assign_codes(aud, "birthday", cfg.require_secret(), clock)
    # There is one birthday voucher a year, also in a manual run.
    decided = _decided(coded, snap, feature, "birthday_voucher_already_sent_this_year" if cohort is None else None,
                       "already_sent_or_issued_within_period")
    queued = decided.filter(F.col("status") == "queued")
    qusers = queued.select("user_id")
    wish = wishlist_top_k(t.wishlists.join(qusers, "user_id", "left_semi"), snap.catalog, "open", 1)
    fyp = personal_picks(item_affinity(t.item_actions.join(qusers, "user_id", "left_semi"), snap.series), 3)
    wish, fyp = snap.stage(wish, "birthday_wish"), snap.stage(fyp, "birthday_fyp")
    popular_ids = _global_list(most_viewed(snap.catalog, 3), snap)
    lists = (
        qusers.join(list_columns(wish, snap, cfg, "wishlist_items", "wishlist"), "user_id", "left")
        .join(list_columns(fyp.select("user_id", "pos", "item_id"), snap, cfg, "fyp_items", "pick"), "user_id", "left")
    )
    popular_rows = qusers.select("user_id", F.posexplode(popular_ids).alias("pos", "item_id")).withColumn("pos", F.col("pos") + 1)
    scope_rows = (
        wish.withColumn("list_no", F.lit(1)).unionByName(fyp.select("user_id", "pos", "item_id").withColumn("list_no", F.lit(2)))
        .unionByName(popular_rows.withColumn("list_no", F.lit(3)))
    )
    issued = None
    new_rows = aliases = rules = None
    if cfg.birthday is not None:
        issued, new_rows, aliases, rules = _voucher_steps(queued, snap, cfg.birthday, scope_rows, cfg)
    full = decided.join(lists, "user_id", "left")
    if issued is not None:
        full = full.join(issued.select("user_id", "voucher_id"), "user_id", "left")
    else:
        full = full.withColumn("voucher_id", F.lit(None).cast("long"))
    is_q = F.col("status") == "queued"
    full = full.withColumns({
        "job_id": F.when(is_q, _date_id(prefix, snap)).otherwise(_year_skip_id(prefix, snap)),
        "voucher_code": F.when(is_q & F.col("voucher_id").isNotNull(), F.col("code")),
        "wishlist_item_ids": F.when(is_q, _ids_or_empty("wishlist_items_ids")),
        "fyp_item_ids": F.when(is_q, _ids_or_empty("fyp_items_ids")),
        "popular_item_ids": F.when(is_q, F.coalesce(popular_ids, F.array().cast("array<bigint>"))),
    })
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "status", "skip_reason", "voucher_code", "wishlist_item_ids",
                       "fyp_item_ids", "popular_item_ids")
    q = full.filter(is_q)
    claim = claim_url(cfg, F.col("voucher_code"))
    log_q = log_rows(q, feature, F.struct(F.col("voucher_id"), F.col("voucher_code"), claim.alias("claim_url")), claim)
    popular_struct = list_columns(popular_rows, snap, cfg, "popular_items", "pick").select("user_id", "popular_items")
    qp = q.join(popular_struct, "user_id", "left")
    payloads = documents(qp, snap, cfg, feature, [
        _day(snap, cfg).alias("birthday_date"),
        F.nullif(F.col("voucher_code"), F.lit("")).alias("voucher_code"),
        F.nullif(F.col("voucher_id"), F.lit(0)).alias("voucher_id"),
        F.coalesce("wishlist_items", F.array()).alias("wishlist_items"),
        F.coalesce("fyp_items", F.array()).alias("fyp_items"),
        F.coalesce("popular_items", F.array()).alias("popular_items"),
    ])
    return CampaignPlan("birthday", feature, jobs, log_q, _skip_rows(full.filter(~is_q), feature), payloads,
                        new_rows, rules, aliases)


# ------------------------------------------------------------- anniversary
def anniversary_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, _ = CAMPAIGNS["anniversary"]
    if cohort is None:
        aud = Q.anniversary_audience(t.app_users, t.shop_orders, clock).join(_users(snap), "user_id", "inner")
    else:
        years = F.greatest(F.timestamp_diff("YEAR", F.col("signup_at"), ts_lit(clock.as_of)), F.lit(1))
        aud = _cohort_users(snap, cohort).withColumn("years", years.cast("int"))
    coded = assign_codes(aud, "anniversary", cfg.require_secret(), clock)
    reasons = ("anniversary_voucher_already_sent_this_year", "already_sent_or_issued_within_period")
    decided = _decided(coded, snap, feature, *(reasons if cohort is None else (None, None)))
    queued = decided.filter(F.col("status") == "queued")
    qusers = queued.select("user_id")
    wish = wishlist_top_k(t.wishlists.join(qusers, "user_id", "left_semi"), snap.catalog, "open_unsold", 3)
    picks = personal_picks(item_affinity(t.item_actions.join(qusers, "user_id", "left_semi"), snap.series), 3)
    popular = most_viewed(snap.catalog, 3)
    grid = snap.stage(backfill_personal(qusers, wish, picks, popular, t.catalog_items, 6), "anniversary_grid")
    prior = prior_campaign_years(t.delivery_logs, feature, clock.as_of.year)
    past = rotating_past_order(snap.history.join(qusers, "user_id", "left_semi"), prior, clock.midnight)
    popular_ids = _global_list(popular, snap)
    popular_rows = qusers.select("user_id", F.posexplode(popular_ids).alias("pos", "item_id")).withColumn("pos", F.col("pos") + 1)
    scope_rows = grid.withColumn("list_no", F.lit(1)).unionByName(popular_rows.withColumn("list_no", F.lit(2)))
    issued = new_rows = aliases = rules = None
    if cfg.anniversary is not None:
        issued, new_rows, aliases, rules = _voucher_steps(queued, snap, cfg.anniversary, scope_rows, cfg)
    full = decided.join(list_columns(grid, snap, cfg, "wishlist_items", "wishlist"), "user_id", "left").join(
        past.select("user_id", F.col("order_id").alias("past_order_id"), "days_ago"), "user_id", "left")
    full = full.join(issued.select("user_id", "voucher_id"), "user_id", "left") if issued is not None else \
        full.withColumn("voucher_id", F.lit(None).cast("long"))
    is_q = F.col("status") == "queued"
    full = full.withColumns({
        "job_id": F.when(is_q, _date_id(prefix, snap)).otherwise(_year_skip_id(prefix, snap)),
        "voucher_code": F.when(is_q & F.col("voucher_id").isNotNull(), F.col("code")),
        "grid_item_ids": F.when(is_q, _ids_or_empty("wishlist_items_ids")),
        "past_order_id": F.when(is_q, F.col("past_order_id")),
        "popular_item_ids": F.when(is_q, F.coalesce(popular_ids, F.array().cast("array<bigint>"))),
    })
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "status", "skip_reason", "years", "voucher_code", "grid_item_ids",
                       "past_order_id", "popular_item_ids")
    q = full.filter(is_q)
    log_q = log_rows(q, feature, F.struct("voucher_id", "voucher_code",
                                           claim_url(cfg, F.col("voucher_code")).alias("claim_url"), "years"),
                      claim_url(cfg, F.col("voucher_code")))
    hist = snap.history.select("user_id", F.col("order_id").alias("past_order_id"), "name", "series_name", "image_url",
                               "url", "order_date").withColumnRenamed("name", "_oname")
    qp = q.join(list_columns(popular_rows, snap, cfg, "popular_items", "pick").select("user_id", "popular_items"), "user_id", "left") \
        .join(hist.drop("user_id"), "past_order_id", "left")
    past_struct = F.when(F.col("past_order_id").isNotNull(), F.struct(
        F.col("_oname").alias("name"), F.nullif("series_name", F.lit("")).alias("series_name"), "image_url",
        F.nullif("url", F.lit("")).alias("url"), rfc3339(F.col("order_date"), cfg.timezone_offset).alias("order_date"),
        "days_ago"))
    payloads = documents(qp, snap, cfg, feature, [
        _day(snap, cfg).alias("anniversary_date"), "years",
        F.nullif(F.col("voucher_code"), F.lit("")).alias("voucher_code"),
        F.nullif(F.col("voucher_id"), F.lit(0)).alias("voucher_id"),
        past_struct.alias("historical_item"),
        F.coalesce("wishlist_items", F.array()).alias("wishlist_items"),
        F.coalesce("popular_items", F.array()).alias("popular_items"),
    ])
    return CampaignPlan("anniversary", feature, jobs, log_q, _skip_rows(full.filter(~is_q), feature), payloads,
                        new_rows, rules, aliases)


# -------------------------------------------------------------------- cart
def cart_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, _ = CAMPAIGNS["cart"]
    if cohort is None:
        aud = Q.cart_audience(t.app_users, t.cart_lines, t.shop_orders, snap.items, t.delivery_logs, clock)
        aud = aud.join(_users(snap), "user_id", "inner")
    else:
        aud = _cohort_users(snap, cohort)
    aud = snap.stage(aud, "cart_audience")
    users = aud.select("user_id")
    carts = t.cart_lines.join(users, "user_id", "left_semi")
    cart_rows = snap.stage(cart_top_k(carts, snap.items, 4), "cart_rows")
    hist = snap.stage(snap.history.join(users, "user_id", "left_semi"), "cart_history")
    newest = hist.groupBy("user_id").agg(F.max_by("order_id", F.struct("order_date", "order_id")).alias("history_order_id"))
    anchors = snap.stage(latest_order_anchor(t.shop_orders.join(users, "user_id", "left_semi"), t.order_lines, t.item_products), "cart_anchors")
    known = snap.stage(known_pairs(anchors.select("user_id", "item_id"), carted_pairs(carts),
                                   bought_pairs(t.shop_orders.join(users, "user_id", "left_semi"), t.order_lines, "paid")), "cart_known")
    # Written before it is merged with the popular items: a task that does both keeps the memory of all their sorts at once.
    related = snap.stage(related_items(anchors, snap.catalog, known, 3, lambda rows, name: snap.stage(rows, f"cart_{name}")), "cart_related")
    reco = snap.stage(backfill_related(users, related, most_viewed(snap.catalog, 3), hist, snap.links.placeholder_name, 3),
                      "cart_reco")
    full = (
        aud.join(list_columns(cart_rows, snap, cfg, "cart_items", "wishlist"), "user_id", "left")
        .join(newest, "user_id", "left")
        .join(list_columns(reco, snap, cfg, "reco_items", "pick"), "user_id", "left")
    )
    has_cart = (F.size(F.coalesce("cart_items_ids", F.array())) > 0) | F.lit(cohort is not None)
    full = full.withColumns({
        "status": F.when(has_cart, F.lit("queued")).otherwise(F.lit("skipped")),
        "skip_reason": F.when(~has_cart, F.lit("no_available_cart_items")),
    })
    is_q = F.col("status") == "queued"
    full = full.withColumns({
        "job_id": F.when(is_q, _date_id(prefix, snap)).otherwise(_date_skip_id(prefix, snap)),
        "cart_item_ids": F.when(is_q, _ids_or_empty("cart_items_ids")),
        "history_order_id": F.when(is_q, F.col("history_order_id")),
        "reco_item_ids": F.when(is_q, _ids_or_empty("reco_items_ids")),
    })
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "status", "skip_reason", "cart_item_ids", "history_order_id", "reco_item_ids")
    q = full.filter(is_q)
    hist_struct = snap.history.select(F.col("order_id").alias("history_order_id"), F.struct(
        "name", F.nullif("series_name", F.lit("")).alias("series_name"), "image_url", F.nullif("url", F.lit("")).alias("url"),
        rfc3339(F.col("order_date"), cfg.timezone_offset).alias("order_date"), F.lit(0).alias("days_ago")).alias("historical_item"))
    qh = q.join(hist_struct, "history_order_id", "left")
    log_q = log_rows(qh, feature, F.struct(F.size("cart_item_ids").alias("cart_item_count"),
                                            F.col("historical_item.name").alias("historical_item"),
                                            F.size("reco_item_ids").alias("reco_item_count")))
    payloads = documents(qh, snap, cfg, feature, [
        _day(snap, cfg).alias("date"), "historical_item",
        F.coalesce("cart_items", F.array()).alias("cart_items"), F.coalesce("reco_items", F.array()).alias("reco_items"),
    ])
    return CampaignPlan("cart", feature, jobs, log_q, _skip_rows(full.filter(~is_q), feature), payloads)


# ---------------------------------------------------------------- discount
def discount_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, _ = CAMPAIGNS["discount"]
    if cohort is None:
        aud = Q.discount_audience(t.app_users, t.wishlists, snap.starting(), t.delivery_logs, clock).join(_users(snap), "user_id")
    else:
        aud = _cohort_users(snap, cohort)
    aud = snap.stage(aud, "discount_audience")
    users = aud.select("user_id")
    wl = snap.stage(named_wishlist_rows(t.wishlists.join(users, "user_id", "left_semi"), snap.discounts), "discount_wishlists")
    wished = snap.stage(discounted_wishlist_top_k(wl, snap.sendable(), 12), "discount_wished")
    pool = fill_pool(snap.discounts)
    fill = snap.stage(discount_fill(series_interests(wl, snap.discounts), pool, wishlisted_in_pool(wl, pool), clock.as_of, 12),
                      "discount_fill")
    full = aud.join(list_columns(wished, snap, cfg, "wishlist_items", "wishlist"), "user_id", "left").join(
        list_columns(fill, snap, cfg, "fill_items", "discount"), "user_id", "left")
    has = (F.size(F.coalesce("wishlist_items_ids", F.array())) > 0) | F.lit(cohort is not None)
    full = full.withColumns({"status": F.when(has, F.lit("queued")).otherwise(F.lit("skipped")),
                             "skip_reason": F.when(~has, F.lit("no_discounted_wishlist_items"))})
    is_q = F.col("status") == "queued"
    full = full.withColumns({
        "job_id": F.when(is_q, _date_id(prefix, snap)).otherwise(_date_skip_id(prefix, snap)),
        "wishlist_item_ids": F.when(is_q, _ids_or_empty("wishlist_items_ids")),
        "fill_item_ids": F.when(is_q, _ids_or_empty("fill_items_ids")),
    })
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "status", "skip_reason", "wishlist_item_ids", "fill_item_ids")
    q = full.filter(is_q)
    log_q = log_rows(q, feature, F.struct(F.size("wishlist_item_ids").alias("wishlist_item_count"),
                                           F.size("fill_item_ids").alias("fill_item_count")))
    grid = discount_grid(wished, fill)
    payloads = documents(q.join(list_columns(grid, snap, cfg, "items", "discount"), "user_id", "left"), snap, cfg, feature, [
        _day(snap, cfg).alias("date"), F.coalesce("items", F.array()).alias("items")])
    return CampaignPlan("discount", feature, jobs, log_q, _skip_rows(full.filter(~is_q), feature), payloads,
                        extras={"grid": grid})


# ----------------------------------------------------------------- winback
def winback_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, _ = CAMPAIGNS["winback"]
    if cohort is None:
        aud = Q.winback_audience(t.app_users, t.shop_orders, t.delivery_logs, clock).join(_users(snap), "user_id")
    else:
        aud = _cohort_users(snap, cohort)
    coded = assign_codes(aud, "winback", cfg.require_secret(), clock)
    decided = _decided(coded, snap, feature, None, "winback_voucher_already_issued_this_year" if cohort is None else None)
    queued = decided.filter(F.col("status") == "queued")
    qusers = queued.select("user_id")
    wish = wishlist_top_k(t.wishlists.join(qusers, "user_id", "left_semi"), snap.catalog, "open", 12)
    grid = snap.stage(backfill_ready(qusers, wish, trending_items(snap.catalog, snap.scores, 15), 12), "winback_grid")
    recent = recent_orders(snap.history.join(qusers, "user_id", "left_semi"), 3, clock.midnight)
    hist_ids = recent.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("pos", "order_id"))).alias("_h")).select(
        "user_id", F.transform("_h", lambda x: x["order_id"]).alias("_hist_ids"))
    popular = most_viewed(snap.catalog, 3)
    popular_ids = _global_list(popular, snap)
    popular_rows = qusers.select("user_id", F.posexplode(popular_ids).alias("pos", "item_id")).withColumn("pos", F.col("pos") + 1)
    scope_rows = grid.select("user_id", "pos", "item_id").withColumn("list_no", F.lit(1)).unionByName(
        popular_rows.withColumn("list_no", F.lit(2)))
    issued = new_rows = aliases = rules = None
    if cfg.winback is not None:
        issued, new_rows, aliases, rules = _voucher_steps(queued, snap, cfg.winback, scope_rows, cfg)
    full = decided.join(list_columns(grid, snap, cfg, "grid_items", "wishlist"), "user_id", "left").join(hist_ids, "user_id", "left")
    full = full.join(issued.select("user_id", "voucher_id"), "user_id", "left") if issued is not None else \
        full.withColumn("voucher_id", F.lit(None).cast("long"))
    is_q = F.col("status") == "queued"
    full = full.withColumns({
        "job_id": F.when(is_q, _date_id(prefix, snap)).otherwise(_year_skip_id(prefix, snap)),
        "voucher_code": F.when(is_q & F.col("voucher_id").isNotNull(), F.col("code")),
        "grid_item_ids": F.when(is_q, _ids_or_empty("grid_items_ids")),
        "history_order_ids": F.when(is_q, _ids_or_empty("_hist_ids")),
        "popular_item_ids": F.when(is_q, F.coalesce(popular_ids, F.array().cast("array<bigint>"))),
    })
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "status", "skip_reason", "voucher_code", "grid_item_ids",
                       "history_order_ids", "popular_item_ids")
    q = full.filter(is_q)
    past = recent.join(snap.history.drop("user_id", "pos"), "order_id").select("user_id", "pos", F.struct(
        "name", F.nullif("series_name", F.lit("")).alias("series_name"), "image_url", F.nullif("url", F.lit("")).alias("url"),
        rfc3339(F.col("order_date"), cfg.timezone_offset).alias("order_date"), "days_ago").alias("order"))
    past = past.groupBy("user_id").agg(
        F.max_by("order", "pos").alias("historical_item"),
        F.sort_array(F.collect_list(F.struct("pos", "order")), asc=False).alias("_past"),
    ).select("user_id", "historical_item", F.transform("_past", lambda x: x["order"]).alias("historical_items"))
    qh = q.join(past, "user_id", "left").join(
        list_columns(popular_rows, snap, cfg, "popular_items", "pick").select("user_id", "popular_items"), "user_id", "left")
    log_q = log_rows(qh, feature, F.struct("voucher_id", "voucher_code",
                                            claim_url(cfg, F.col("voucher_code")).alias("claim_url"),
                                            F.col("historical_item.name").alias("historical_item")),
                      claim_url(cfg, F.col("voucher_code")))
    payloads = documents(qh, snap, cfg, feature, [
        _day(snap, cfg).alias("date"),
        F.nullif(F.col("voucher_code"), F.lit("")).alias("voucher_code"),
        F.nullif(F.col("voucher_id"), F.lit(0)).alias("voucher_id"),
        F.coalesce("grid_items", F.array()).alias("wishlist_items"),
        "historical_item", "historical_items",
        F.coalesce("popular_items", F.array()).alias("popular_items"),
    ])
    return CampaignPlan("winback", feature, jobs, log_q, _skip_rows(full.filter(~is_q), feature), payloads,
                        new_rows, rules, aliases)


# ----------------------------------------------------------------- restock
RESTOCK_COLUMNS = ("job_id string, user_id bigint, item_ids array<bigint>, tier int, voucher_code string, "
                   "discount_percent int, companion_item_id bigint, reco_item_ids array<bigint>")


def restock_grid(snap: Snapshot, users: DataFrame, k: int = 6) -> DataFrame:
    """Six-item cross-sell grid for the given users (all or nothing)."""
    t = snap.tables
    orders = t.shop_orders.join(users, "user_id", "left_semi")
    anchors = snap.stage(completed_purchase_anchor(orders, t.order_lines, t.item_products), "restock_anchors")
    known = snap.stage(known_pairs(
        anchors.select("user_id", "item_id"), wishlisted_pairs(t.wishlists.join(users, "user_id", "left_semi")),
        bought_pairs(orders, t.order_lines, "paid_loose", ordered_only=True)), "restock_known")
    pool = cross_sell_pool(snap.catalog, snap.scores)
    s = series_cross_sell(anchors, pool, known, snap.clock.as_of, k)
    c = category_cross_sell(anchors, pool, known, k)
    grid = cross_sell_grid(s, c, anchors, k)
    return grid.join(anchors.select("user_id", F.col("price").alias("companion_price")), "user_id")


def restock_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, weekday = CAMPAIGNS["restock"]
    if cohort is None and clock.weekday != weekday:
        return _empty_plan(snap, "restock", RESTOCK_COLUMNS)
    if cohort is None:
        feed = Q.restock_feed(t.stock_logs, snap.items, snap.catalog, t.wishlists, t.app_users, t.delivery_logs, clock, cfg.restock_days)
    else:
        feed = restock_wishlist_snapshot(_cohort_users(snap, cohort), t.wishlists, snap.items, snap.prices(), clock.as_of)
        feed = feed.withColumnRenamed("restocked", "restocked_at")
    feed = snap.stage(feed, "restock_feed")
    digest = collect_digest(feed.select("user_id", "item_id", "pos"), cfg.restock_cap)
    capped = feed.filter(F.col("pos") <= cfg.restock_cap)
    tiers = margin_tier(capped.select("user_id", "margin"))
    users = digest.select("user_id")
    grid = snap.stage(restock_grid(snap, users, 6), "restock_grid")
    companion = grid.select("user_id", "companion_item_id").distinct()
    companion_rows = grid.select("user_id", F.lit(1).alias("pos"), F.col("companion_item_id").alias("item_id"),
                                 F.col("companion_price").alias("own_price")).distinct()
    companion_object = list_columns(companion_rows, snap, cfg, "companion", "restock").select(
        "user_id", F.get("companion", F.lit(0)).alias("companion_item"))
    requests = digest.join(tiers, "user_id").select("user_id", "tier", "item_ids")
    tiers_priced = tuple(cfg.priced(p) for p in cfg.restock_tiers)
    v = reuse_or_issue(requests, t.vouchers, t.voucher_rules, cfg.require_secret(), clock, clock.midnight, tiers_priced,
                       lambda rows, name: snap.stage(rows, f"restock_{name}"))
    full = (
        requests.join(t.app_users.select("user_id", "name", "email"), "user_id", "left")
        .join(v["decisions"].select("user_id", F.col("code").alias("voucher_code"), "discount_percent", "action"), "user_id", "left")
        .join(companion, "user_id", "left")
        .join(companion_object, "user_id", "left")
        .join(list_columns(grid, snap, cfg, "reco_items", "restock"), "user_id", "left")
        .join(list_columns(capped.select("user_id", "pos", "item_id", F.col("restocked_at").alias("event_at")), snap, cfg, "items", "restock"), "user_id", "left")
    )
    full = full.withColumns({
        "job_id": _date_id(prefix, snap),
        "discount_percent": F.coalesce("discount_percent", F.lit(0)).cast("int"),
        "reco_item_ids": _ids_or_empty("reco_items_ids"),
        "status": F.lit("queued"), "skip_reason": F.lit(None).cast("string"),
    })
    vid = v["issued"].select("code", "voucher_id").unionByName(
        t.vouchers.select("code", F.col("id").alias("voucher_id"))).groupBy("code").agg(F.max("voucher_id").alias("voucher_id"))
    full = full.join(vid.withColumnRenamed("code", "voucher_code"), "voucher_code", "left")
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "item_ids", "tier", "voucher_code", "discount_percent", "companion_item_id", "reco_item_ids")
    claim = claim_url(cfg, F.col("voucher_code"))
    log_q = log_rows(full, feature, F.struct(
        F.transform("item_ids", lambda x: x.cast("string")).alias("item_ids"), F.size("item_ids").alias("item_count"),
        "companion_item_id", "voucher_id", F.coalesce("voucher_code", F.lit("")).alias("voucher_code"),
        F.col("discount_percent").alias("voucher_discount_percent"), claim.alias("claim_url")), claim)
    payloads = documents(full, snap, cfg, feature, [
        _day(snap, cfg).alias("date"),
        F.nullif(F.col("voucher_code"), F.lit("")).alias("voucher_code"),
        F.nullif(F.col("voucher_id"), F.lit(0)).alias("voucher_id"),
        F.nullif(F.col("discount_percent"), F.lit(0)).alias("voucher_discount_percent"),
        F.coalesce("items", F.array()).alias("items"),
        "companion_item",
        F.when(F.size("reco_item_ids") > 0, F.col("reco_items")).alias("reco_items"),
    ])
    skipped = snap.spark.createDataFrame([], "job_id string, user_id string, feature string, reference_id string, skip_reason string")
    return CampaignPlan("restock", feature, jobs, log_q, skipped, payloads, v["new_vouchers"], v["new_rules"],
                        v["aliases"], v["scope_changes"], extras={"feed": feed, "tiers": tiers})


# ---------------------------------------------------------------- preorder
PREORDER_COLUMNS = "job_id string, user_id bigint, item_ids array<bigint>, item_count int"


def preorder_campaign(snap: Snapshot, cfg: CampaignConfig, cohort: DataFrame | None = None) -> CampaignPlan:
    t, clock = snap.tables, snap.clock
    prefix, feature, weekday = CAMPAIGNS["preorder"]
    if cohort is None and clock.weekday != weekday:
        return _empty_plan(snap, "preorder", PREORDER_COLUMNS)
    if cohort is None:
        feed = Q.preorder_feed(t.stock_logs, snap.catalog, t.wishlists, t.app_users, t.delivery_logs, clock)
    else:
        ready = latest_item_event(conversion_events(t.stock_logs, None, None))
        feed = ready_wishlist_snapshot(_cohort_users(snap, cohort), t.wishlists, snap.items, ready, clock.as_of)
    feed = snap.stage(feed, "preorder_feed")
    digest = collect_digest(feed.select("user_id", "item_id", "pos"), cfg.preorder_cap)
    full = digest.join(t.app_users.select("user_id", "name", "email"), "user_id", "left").withColumn("job_id", _date_id(prefix, snap))
    full = snap.stage(full, f"{feature}_full")
    jobs = full.select("job_id", "user_id", "item_ids", "item_count")
    log_q = log_rows(full, feature, F.struct(F.transform("item_ids", lambda x: x.cast("string")).alias("item_ids"), "item_count"))
    items = list_columns(feed.filter(F.col("pos") <= cfg.preorder_cap).select(
        "user_id", "pos", "item_id", F.col("ready_at").alias("event_at")), snap, cfg, "items", "preorder")
    payloads = documents(full.join(items.select("user_id", "items"), "user_id", "left"), snap, cfg, feature, [
        _day(snap, cfg).alias("date"), F.coalesce("items", F.array()).alias("items")])
    skipped = snap.spark.createDataFrame([], "job_id string, user_id string, feature string, reference_id string, skip_reason string")
    return CampaignPlan("preorder", feature, jobs, log_q, skipped, payloads, extras={"feed": feed})


BUILDERS = {
    "birthday": birthday_campaign,
    "anniversary": anniversary_campaign,
    "cart": cart_campaign,
    "discount": discount_campaign,
    "winback": winback_campaign,
    "restock": restock_campaign,
    "preorder": preorder_campaign,
}
