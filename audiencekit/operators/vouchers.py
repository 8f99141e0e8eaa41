"""Voucher issuing as bulk jobs: codes, new rows, pricing links, rules, reuse.

Voucher ids are derived from the code (first 15 hex digits of its SHA-256)
instead of an auto-increment, so a whole audience is issued in one
distributed pass; ``settle_ids`` finds a free id for codes whose id is taken.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.config import RunClock, VoucherPolicy
from audiencekit.functions.codes import voucher_id_from_code, with_campaign_code
from audiencekit.functions.dates import ts_lit
from audiencekit.functions.rulevalues import decode_values, encode_values
from audiencekit.functions.text import strip_ws
from audiencekit.session import write_and_read

ITEM_IDS_PLACEHOLDER = "{{item_ids}}"
USER_ID_PLACEHOLDER = "{{user_id}}"


def assign_codes(audience: DataFrame, campaign: str, secret: str, clock: RunClock, tier: int | None = None) -> DataFrame:
    """Add a repeatable ``code`` per user for the campaign's period (year, or
    ISO week and tier for restock)."""
    if not secret:
        raise ValueError("an empty secret cannot issue voucher codes")
    iso = clock.iso_week if campaign == "restock" else None
    return with_campaign_code(audience, campaign, secret, clock.as_of.year, iso, tier)


def _existing_by_code(vouchers: DataFrame) -> DataFrame:
    """One voucher per code (the highest id if a code repeats)."""
    return vouchers.groupBy("code").agg(
        F.max_by(F.struct("id", "amount", "max_discount", "min_purchase", "start_at", "expired_at", "name"), "id").alias("v")
    ).select("code", "v.*")


def voucher_title(policy: VoucherPolicy, user_name: Column) -> Column:
    if not policy.append_user_name:
        return F.lit(policy.title)
    n = strip_ws(F.coalesce(user_name, F.lit("")))
    return F.when(n == "", F.lit(policy.title)).otherwise(F.concat(F.lit(policy.title + " "), n))


def issue_vouchers(coded: DataFrame, vouchers: DataFrame, policy: VoucherPolicy, start: datetime) -> DataFrame:
    """Existing codes come back unchanged with ``existed``; others get new
    active voucher terms from the policy, expiring after its duration."""
    checked = coded.withColumn(
        "user_id", F.when(F.col("user_id").isNull(), F.raise_error(F.lit("voucher owner id is blank"))).otherwise(F.col("user_id"))
    )
    old = _existing_by_code(vouchers)
    j = checked.join(old, "code", "left")
    existed = F.col("id").isNotNull()
    start_lit = ts_lit(start)
    return j.select(
        "user_id",
        "code",
        F.when(existed, F.col("id")).otherwise(voucher_id_from_code(F.col("code"))).alias("voucher_id"),
        existed.alias("existed"),
        F.when(existed, F.col("amount")).otherwise(F.lit(policy.percent)).cast("long").alias("amount"),
        F.when(existed, F.col("max_discount")).otherwise(F.lit(policy.cap)).cast("long").alias("max_discount"),
        F.when(existed, F.col("min_purchase")).otherwise(F.lit(policy.min_purchase)).cast("long").alias("min_purchase"),
        F.when(existed, F.col("start_at")).otherwise(start_lit).alias("start_at"),
        F.when(existed, F.col("expired_at")).otherwise(ts_lit(start + timedelta(days=policy.duration_days))).alias("expired_at"),
        F.when(existed, F.col("name")).otherwise(voucher_title(policy, F.col("user_name"))).alias("name"),
    )


def settle_ids(issued: DataFrame, vouchers: DataFrame, stage: Callable[[DataFrame, int], DataFrame] = lambda rows, turn: rows) -> DataFrame:
    """Give new codes another id where theirs belongs to an existing voucher or to a new one with a smaller code.

    The next id is derived from the code and the number of the turn, so a
    repeated run finds the same one. ``stage`` can write the rows of a turn.
    """
    turn = 0
    while True:
        new = issued.filter(~F.col("existed")).select("code", "voucher_id")
        taken = new.join(vouchers.select(F.col("id").alias("voucher_id")), "voucher_id", "left_semi")
        shared = new.groupBy("voucher_id").agg(F.min("code").alias("first"), F.max("code").alias("last")).filter("first != last")
        clashes = taken.select("code").unionByName(new.join(shared, "voucher_id").filter("code != first").select("code")).distinct()
        if not clashes.take(1):
            return issued
        turn += 1
        marked = issued.join(clashes.withColumn("_clash", F.lit(True)), "code", "left")
        other = voucher_id_from_code(F.concat("code", F.lit(f"#{turn}")))
        moved = marked.withColumn("voucher_id", F.when(F.col("_clash"), other).otherwise(F.col("voucher_id")))
        issued = stage(moved.select(*issued.columns), turn)


def new_voucher_rows(issued: DataFrame, policy: VoucherPolicy, as_of: datetime) -> DataFrame:
    """Rows to append to the vouchers table for the not-yet-existing codes."""
    return issued.filter(~F.col("existed")).select(
        F.col("voucher_id").alias("id"), "code", "name", F.lit(None).cast("string").alias("description"),
        F.lit(policy.voucher_type).alias("type"), F.lit(policy.distribution).alias("distribution"),
        "amount", "max_discount", "min_purchase", F.lit(1).alias("requires_claim"),
        F.lit(1).alias("usage_limit_per_user"), F.lit(1).alias("is_active"), "start_at", "expired_at",
        ts_lit(as_of).alias("created_at"),
        F.array().cast("array<struct<claimed_at: timestamp_ntz, used_at: timestamp_ntz>>").alias("claims"),
    )


def check_new_ids(new_rows: DataFrame, vouchers: DataFrame) -> None:
    """Fail if a derived voucher id repeats or hits an existing id."""
    clash = new_rows.groupBy("id").count().filter("count > 1").limit(1).count()
    clash += new_rows.select("id").join(vouchers.select("id"), "id", "left_semi").limit(1).count()
    if clash:
        raise RuntimeError("derived voucher ids collide; refusing to write vouchers")


def append_vouchers(vouchers: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Write the vouchers table with the new rows to ``path`` and return it as stored."""
    check_new_ids(new, vouchers)
    return write_and_read(vouchers.unionByName(new.select(*vouchers.columns)), path)


def append_aliases(aliases: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Write the table of pricing links with the new rows to ``path`` and return it as stored."""
    return write_and_read(aliases.unionByName(new.select(*aliases.columns)), path)


def change_rules(rules: DataFrame, new: DataFrame | None, scope_changes: DataFrame | None, as_of: datetime,
                 path: str) -> DataFrame:
    """Write the rules table with extended item scopes and new rows to ``path`` and return it as stored."""
    out = rules if scope_changes is None else apply_scope_changes(rules, scope_changes, as_of)
    if new is not None:
        out = out.unionByName(new.select(*rules.columns))
    return write_and_read(out.select(*rules.columns), path)


def link_pricing(new: DataFrame, vouchers: DataFrame, policy: VoucherPolicy, as_of: datetime) -> DataFrame:
    """One pricing_only alias per new voucher; the parent is the policy's id,
    else the voucher with the policy's parent code (missing code: error)."""
    if policy.parent_voucher_id is not None:
        parent = F.lit(policy.parent_voucher_id).cast("long")
    elif policy.parent_code:
        found = vouchers.filter(F.col("code") == policy.parent_code).agg(F.min("id")).scalar()
        parent = F.when(found.isNull(), F.raise_error(F.lit(f"pricing voucher {policy.parent_code!r} not found"))).otherwise(found)
    else:
        raise ValueError(f"the {policy.campaign} policy names no pricing voucher")
    return new.select(
        "voucher_id", parent.cast("long").alias("pricing_voucher_id"), F.lit("pricing_only").alias("alias_mode"),
        ts_lit(as_of).alias("created_at"), ts_lit(as_of).alias("updated_at"),
    )


def _template_values(value: str) -> Column:
    v = value.strip()
    if v == "" or v == ITEM_IDS_PLACEHOLDER:
        return F.coalesce(F.transform(F.col("item_ids"), lambda x: x.cast("string")), F.array().cast("array<string>"))
    if v == USER_ID_PLACEHOLDER:
        return F.array(F.col("user_id").cast("string"))
    parts = [p.strip() for p in v.split(",") if p.strip()]
    return F.array(*[F.lit(p) for p in parts]).cast("array<string>")


def expand_rules(new: DataFrame, scope: DataFrame, policy: VoucherPolicy, as_of: datetime) -> DataFrame:
    """Restriction rows per new voucher (voucher_id, user_id): the owner rule,
    then the policy's rules and business rules in order, then item_type.

    The templates are a small, fixed policy list; each becomes one array
    element evaluated per voucher, so the expansion is a single projection.
    """
    entries = [F.struct(F.lit("user").alias("t"), F.lit("include").alias("op"),
                        F.array(F.col("user_id").cast("string")).alias("vals"), F.lit(False).alias("arr"))]
    for tpl in (*policy.rules, *policy.business_rules):
        rtype = (tpl.rule_type or "").strip()
        if not rtype or rtype == "user":
            continue
        op = (tpl.operator or "").strip() or "include"
        entries.append(F.struct(F.lit(rtype).alias("t"), F.lit(op).alias("op"),
                                _template_values(tpl.value).alias("vals"), F.lit(False).alias("arr")))
    if policy.item_types:
        entries.append(F.struct(F.lit("item_type").alias("t"), F.lit("include").alias("op"),
                                F.array(*[F.lit(x) for x in policy.item_types]).alias("vals"), F.lit(True).alias("arr")))
    with_scope = new.select("voucher_id", "user_id").join(scope.select("voucher_id", "item_ids"), "voucher_id", "left")
    rows = with_scope.select("voucher_id", F.filter(F.array(*entries), lambda e: F.size(e["vals"]) > 0).alias("_r"))
    return rows.select("voucher_id", F.posexplode("_r").alias("_i", "_e")).select(
        "voucher_id",
        (F.col("_i") + 1).cast("int").alias("seq"),
        F.col("_e.t").alias("rule_type"),
        F.when(F.col("_e.arr"), encode_values(F.col("_e.vals"), always_array=True))
        .otherwise(encode_values(F.col("_e.vals"))).alias("rule_value"),
        F.col("_e.op").alias("rule_operator"),
        ts_lit(as_of).alias("created_at"),
        ts_lit(as_of).alias("updated_at"),
    )


def voucher_owners(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("rule_type") == "user").select(
        "voucher_id", strip_ws("rule_value").try_cast("long").alias("user_id")
    ).filter(F.col("user_id").isNotNull())


def live_vouchers(vouchers: DataFrame, rules: DataFrame, like: str, not_like: str | None, as_of: datetime) -> DataFrame:
    """Per owner, the live unused voucher whose code matches ``like`` (and not
    ``not_like``) that expires last (NULL expiry last, ties by higher id)."""
    cond = (
        F.col("code").like(like)
        & (F.col("is_active") == 1)
        & (F.col("expired_at").isNull() | (F.col("expired_at") > ts_lit(as_of)))
        & ~F.coalesce(F.exists("claims", lambda c: c["used_at"].isNotNull()), F.lit(False))
    )
    if not_like:
        cond = cond & ~F.col("code").like(not_like)
    live = vouchers.filter(cond).select(F.col("id").alias("voucher_id"), "code", "expired_at")
    owned = live.join(voucher_owners(rules), "voucher_id", "inner")
    best = owned.groupBy("user_id").agg(
        F.max_by(F.struct("voucher_id", "code", "expired_at"),
                 F.struct(F.col("expired_at").isNotNull(), F.col("expired_at"), F.col("voucher_id"))).alias("v")
    )
    return best.select("user_id", "v.*")


def extend_scope(rules: DataFrame, additions: DataFrame) -> DataFrame:
    """New item_id rule value per voucher in ``additions`` (voucher_id,
    item_ids): old values first (trimmed, distinct), then new ids."""
    current = rules.filter(F.col("rule_type") == "item_id").groupBy("voucher_id").agg(
        F.max_by("rule_value", F.struct("updated_at", "created_at")).alias("_old"))
    j = additions.join(current, "voucher_id", "left")
    added = F.transform(F.coalesce(F.col("item_ids"), F.array().cast("array<bigint>")), lambda x: x.cast("string"))
    old = F.when(F.col("_old").isNull(), F.array().cast("array<string>")).otherwise(decode_values(F.col("_old")))
    merged = F.array_distinct(F.concat(old, added))
    return j.select("voucher_id", encode_values(merged).alias("rule_value"), F.col("_old").isNull().alias("created"))


def changed_scopes(rules: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """The new item_id rule of each voucher in ``changes`` (voucher_id, rule_value), in the columns of voucher_rules.

    Items that the present rule holds by now stay in it, before the others.
    """
    present = rules.filter(F.col("rule_type") == "item_id").join(changes.select("voucher_id"), "voucher_id", "left_semi")
    newest = present.groupBy("voucher_id").agg(
        F.max_by(F.struct("rule_value", "rule_operator", "created_at"), F.struct("updated_at", "created_at")).alias("r"))
    old = F.when(F.col("r").isNull(), F.array().cast("array<string>")).otherwise(decode_values(F.col("r.rule_value")))
    return changes.join(newest, "voucher_id", "left").select(
        "voucher_id", F.lit("item_id").alias("rule_type"),
        encode_values(F.array_distinct(F.concat(old, decode_values(F.col("rule_value"))))).alias("rule_value"),
        F.coalesce(F.col("r.rule_operator"), F.lit("include")).alias("rule_operator"),
        F.coalesce(F.col("r.created_at"), ts_lit(as_of)).alias("created_at"), ts_lit(as_of).alias("updated_at"),
    )


def apply_scope_changes(rules: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """The voucher_rules table with extended item_id rules replaced or added."""
    new = changed_scopes(rules, changes, as_of)
    replaced = changes.select("voucher_id", F.lit("item_id").alias("rule_type"))
    return rules.join(replaced, ["voucher_id", "rule_type"], "left_anti").select(*rules.columns).unionByName(new.select(*rules.columns))


def margin_tier(user_items: DataFrame) -> DataFrame:
    """Voucher percent from the lowest margin that is at least 25: none -> 0,
    at least 35 -> 8, else 6. NULL margins are ignored."""
    low = user_items.groupBy("user_id").agg(F.min(F.when(F.col("margin") >= 25, F.col("margin"))).alias("_m"))
    return low.select(
        "user_id",
        F.when(F.col("_m").isNull(), 0).when(F.col("_m") >= 35, 8).otherwise(6).cast("int").alias("tier"),
    )


def restock_policies(tiers: tuple[VoucherPolicy, ...]) -> dict[int, VoucherPolicy]:
    by_tier = {p.percent: p for p in tiers}
    for t in (8, 6):
        if t not in by_tier:
            raise ValueError(f"restock voucher tier {t} is not configured with amount {t}")
    return by_tier


def reuse_or_issue(requests: DataFrame, vouchers: DataFrame, rules: DataFrame, secret: str, clock: RunClock,
                   start: datetime, tiers: tuple[VoucherPolicy, ...],
                   stage: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> dict[str, DataFrame]:
    """Restock vouchers per (user, tier > 0).

    reused: a live WBI{tier}- voucher, whose item scope is extended; existing:
    this ISO week's code already exists (even spent); issued: a new voucher
    with rules scoped to the requested items. Returns the decisions plus the
    new voucher rows, rule rows, pricing links, scope changes and issued
    details. ``stage`` can write the frames that several of these derive from.
    """
    policies = restock_policies(tiers)
    req = requests.filter(F.col("tier") > 0)
    lives = None
    for t in (8, 6):
        lv = live_vouchers(vouchers, rules, f"WBI{t}-%", None, clock.as_of).select(
            "user_id", F.lit(t).alias("tier"), F.col("voucher_id").alias("_live_id"), F.col("code").alias("_live_code"))
        lives = lv if lives is None else lives.unionByName(lv)
    known_codes = vouchers.select(F.col("code").alias("_week_code")).distinct().withColumn("_code_exists", F.lit(True))
    dec = (
        with_campaign_code(req.join(lives, ["user_id", "tier"], "left"), "restock", secret, clock.as_of.year,
                           clock.iso_week, F.col("tier"), out="_week_code")
        .join(known_codes, "_week_code", "left")
        .withColumn("action", F.when(F.col("_live_id").isNotNull(), F.lit("reused"))
                    .when(F.col("_code_exists").isNotNull(), F.lit("existing")).otherwise(F.lit("issued")))
        .withColumn("code", F.when(F.col("action") == "reused", F.col("_live_code")).otherwise(F.col("_week_code")))
    )
    decisions = stage(dec.select("user_id", F.col("tier").cast("int"), "action", "code",
                                 F.col("tier").cast("int").alias("discount_percent"), "item_ids", "_live_id"), "decisions")
    additions = decisions.filter(F.col("action") == "reused").select(F.col("_live_id").alias("voucher_id"), "item_ids")
    scope_changes = stage(extend_scope(rules, additions), "scope_changes")
    issued = new_rows = rule_rows = aliases = None
    for t, policy in policies.items():
        want = decisions.filter((F.col("action") == "issued") & (F.col("tier") == t)).select(
            "user_id", "code", F.lit(None).cast("string").alias("user_name"))
        one = issue_vouchers(want, vouchers, policy, start).withColumn("tier", F.lit(t))
        issued = one if issued is None else issued.unionByName(one)
    issued = settle_ids(stage(issued, "issued"), vouchers, lambda rows, turn: stage(rows, f"issued_{turn}"))
    scope = issued.join(decisions.select("code", "item_ids"), "code").select("voucher_id", "item_ids")
    for t, policy in policies.items():
        own = issued.filter(F.col("tier") == t)
        fresh = own.filter(~F.col("existed")).select("voucher_id", "user_id")
        nv, rr = new_voucher_rows(own, policy, clock.as_of), expand_rules(fresh, scope, policy, clock.as_of)
        links = link_pricing(fresh, vouchers, policy, clock.as_of)
        new_rows = nv if new_rows is None else new_rows.unionByName(nv)
        rule_rows = rr if rule_rows is None else rule_rows.unionByName(rr)
        aliases = links if aliases is None else aliases.unionByName(links)
    return {
        "decisions": decisions.drop("_live_id", "item_ids"),
        "new_vouchers": new_rows,
        "new_rules": rule_rows,
        "scope_changes": scope_changes,
        "aliases": aliases,
        "issued": issued,
    }
