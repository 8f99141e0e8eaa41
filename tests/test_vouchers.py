"""Voucher codes, tiers, rule values and scope changes on small built rows."""

import base64
import hashlib
import hmac
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from audiencekit.config import RunClock
from audiencekit.functions.rulevalues import decode_values, encode_values
from audiencekit.operators import vouchers

CLOCK = RunClock.of("2026-07-10 16:00")
SECRET = "test-secret"  # made-up signing secret for the test


def python_code(campaign, user_id, secret=SECRET, tier=None):
    """Brute-force code of the same rule, computed with the standard library."""
    ident = "".join(ch if ch.isalnum() else "_" for ch in str(user_id).upper()).strip("_")
    if campaign == "restock":
        year, week, _ = CLOCK.as_of.isocalendar()
        msg = f"wishlist-back-in:{year}-W{week:02d}:tier:{tier}:user:{ident}"
    else:
        msg = f"{campaign}:{CLOCK.as_of.year}:user:{ident}"
    b = base64.b32encode(hmac.new(secret.encode(), msg.encode(), hashlib.sha256).digest()).decode()
    if campaign == "birthday":
        return b[:16]
    if campaign == "anniversary":
        return b[:16] if b.startswith("ANV") else "ANV" + b[:13]
    if campaign == "winback":
        return b[:16] if b.startswith("WB") else "WB" + b[:14]
    return f"WBI{tier}-" + b[:13]


@pytest.mark.parametrize("campaign,tier,expected", [
    ("birthday", None, "RUWXG54VZ7MCMZSH"),
    ("anniversary", None, "ANVLSRIIO4VQZL2D"),
    ("winback", None, "WB4FR7SCIEBFEYA5"),
    ("restock", 8, "WBI8-46ZZERY6BR4EP"),
])
def test_known_code_vectors(spark, campaign, tier, expected):
    df = spark.createDataFrame([(123,)], "user_id bigint")
    assert vouchers.assign_codes(df, campaign, SECRET, CLOCK, tier).first()["code"] == expected


@pytest.mark.parametrize("campaign,tier", [("birthday", None), ("anniversary", None), ("winback", None),
                                           ("restock", 8), ("restock", 6)])
def test_codes_match_standard_library_hmac(spark, campaign, tier):
    ids = [0, 1, 7, 123, 10_000_001, 9_223_372_036_854_775_807, -42]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = {r["user_id"]: r["code"] for r in vouchers.assign_codes(df, campaign, SECRET, CLOCK, tier).collect()}
    assert got == {i: python_code(campaign, i, tier=tier) for i in ids}


def test_empty_secret_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "user_id bigint")
    with pytest.raises(ValueError):
        vouchers.assign_codes(df, "birthday", "", CLOCK)


@pytest.mark.parametrize("margins,tier", [
    ([50, 40, 35], 8), ([35], 8), ([50, 10], 8), ([50, None], 8),
    ([90, 34.9], 6), ([40, 30], 6), ([25], 6), ([30, 10], 6),
    ([24.9], 0), ([None, None], 0),
])
def test_margin_tier_examples(spark, margins, tier):
    df = spark.createDataFrame([(1, float(m) if m is not None else None) for m in margins], "user_id bigint, margin double")
    assert vouchers.margin_tier(df).first()["tier"] == tier


def test_rule_values_round_trip(spark):
    rows = [("5",), ("[1, 2, 3]",), ('["4", "5"]',), ('  7  ',), ("[1, 2",), ('["a", 3]',), ("",)]
    df = spark.createDataFrame(rows, "v string").select("v", decode_values(F.col("v")).alias("d"))
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got["5"] == ["5"]
    assert got["[1, 2, 3]"] == ["1", "2", "3"]
    assert got['["4", "5"]'] == ["4", "5"]
    assert got["  7  "] == ["7"]
    assert got["[1, 2"] == ["[1, 2"]  # malformed array: one whole value
    assert got['["a", 3]'] == ["a", "3"]
    assert got[""] == []
    enc = spark.createDataFrame([(["1"],), (["1", "2"],), (["x", "3"],)], "a array<string>").select(
        encode_values(F.col("a")).alias("e")).collect()
    assert [r["e"] for r in enc] == ["1", "[1,2]", '["x",3]']


def test_extend_scope_keeps_old_first_and_reports_created(spark):
    now = datetime(2026, 7, 1)
    rules = spark.createDataFrame([
        (1, "item_id", "[10, 20]", "include", now, now),
        (2, "item_id", '"30"', "include", now, now),
        (3, "user", "99", "include", now, now),
        (4, "item_id", "[5, 6", "include", now, now),
    ], "voucher_id bigint, rule_type string, rule_value string, rule_operator string, created_at timestamp_ntz, updated_at timestamp_ntz")
    adds = spark.createDataFrame([(1, [20, 40]), (3, [7]), (4, [8])], "voucher_id bigint, item_ids array<bigint>")
    got = {r["voucher_id"]: (r["rule_value"], r["created"]) for r in vouchers.extend_scope(rules, adds).collect()}
    assert got[1] == ("[10,20,40]", False)
    assert got[3] == ("7", True)
    assert got[4] == ('["[5, 6",8]', False)


def test_live_vouchers_picks_latest_expiry_and_skips_spent(spark):
    t = datetime
    v = spark.createDataFrame([
        (1, "WBI8-AAA", 1, t(2026, 8, 1), []),
        (2, "WBI8-BBB", 1, t(2026, 9, 1), []),
        (3, "WBI8-CCC", 1, t(2026, 12, 1), [(t(2026, 7, 1), t(2026, 7, 2))]),  # spent
        (4, "WBI8-DDD", 0, t(2026, 12, 1), []),  # inactive
        (5, "WBI6-EEE", 1, t(2026, 12, 1), []),  # other tier
        (6, "WBI8-FFF", 1, None, []),  # no expiry ranks last
        (7, "WBI8-GGG", 1, t(2026, 7, 1), []),  # expired
    ], "id bigint, code string, is_active int, expired_at timestamp_ntz, "
       "claims array<struct<claimed_at: timestamp_ntz, used_at: timestamp_ntz>>")
    rules = spark.createDataFrame([(i, "user", " 42 ") for i in range(1, 8)], "voucher_id bigint, rule_type string, rule_value string")
    out = vouchers.live_vouchers(v, rules, "WBI8-%", None, CLOCK.as_of).collect()
    assert [(r["user_id"], r["voucher_id"]) for r in out] == [(42, 2)]


def voucher_rows(spark, rows):
    from audiencekit.sources.tables import schema_of

    schema = schema_of("vouchers")
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update({"claims": [], "is_active": 1, "amount": 10, "max_discount": 1, "min_purchase": 0,
                     "name": "x", "start_at": datetime(2026, 1, 1), "created_at": datetime(2026, 1, 1)})
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_issue_vouchers_returns_existing_and_creates_new(spark):
    from audiencekit.config import BIRTHDAY_POLICY, WINBACK_POLICY

    old = voucher_rows(spark, [dict(id=77, code="OLDCODE", amount=5, name="Old one", expired_at=datetime(2026, 9, 1))])
    coded = spark.createDataFrame([(1, "OLDCODE", "Ann"), (2, "NEWCODE", "  Bo Lee\t")],
                                  "user_id bigint, code string, user_name string")
    start = datetime(2026, 7, 10, 16)
    got = {r["code"]: r for r in vouchers.issue_vouchers(coded, old, BIRTHDAY_POLICY, start).collect()}
    assert (got["OLDCODE"]["existed"], got["OLDCODE"]["voucher_id"], got["OLDCODE"]["amount"]) == (True, 77, 5)
    new = got["NEWCODE"]
    assert not new["existed"] and new["voucher_id"] != 77
    assert (new["amount"], new["max_discount"], new["min_purchase"]) == (15, 150_000, 0)
    assert (new["start_at"], new["expired_at"]) == (start, datetime(2026, 7, 24, 16))
    assert new["name"] == "Birthday voucher Bo Lee"
    wb = vouchers.issue_vouchers(coded.filter("user_id = 2"), old, WINBACK_POLICY, start).first()
    assert (wb["amount"], wb["max_discount"], wb["min_purchase"], wb["name"]) == (12, 130_000, 300_000, "Welcome back voucher")


def test_blank_owner_is_an_error(spark):
    from audiencekit.config import BIRTHDAY_POLICY

    coded = spark.createDataFrame([(None, "C1", "x")], "user_id bigint, code string, user_name string")
    with pytest.raises(Exception):
        vouchers.issue_vouchers(coded, voucher_rows(spark, []), BIRTHDAY_POLICY, datetime(2026, 7, 10)).collect()


def test_link_pricing_by_id_or_code(spark):
    from audiencekit.config import ANNIVERSARY_POLICY

    old = voucher_rows(spark, [dict(id=5, code="PRICE-A"), dict(id=6, code="PRICE-B")])
    new = spark.createDataFrame([(100,), (101,)], "voucher_id bigint")
    by_code = vouchers.link_pricing(new, old, ANNIVERSARY_POLICY.with_parent(code="PRICE-B"), datetime(2026, 7, 10))
    assert sorted((r["voucher_id"], r["pricing_voucher_id"], r["alias_mode"]) for r in by_code.collect()) == [
        (100, 6, "pricing_only"), (101, 6, "pricing_only")]
    by_id = vouchers.link_pricing(new, old, ANNIVERSARY_POLICY.with_parent(voucher_id=42), datetime(2026, 7, 10))
    assert {r["pricing_voucher_id"] for r in by_id.collect()} == {42}
    with pytest.raises(Exception):
        vouchers.link_pricing(new, old, ANNIVERSARY_POLICY.with_parent(code="NOPE"), datetime(2026, 7, 10)).collect()


def test_expand_rules_order_and_encoding(spark):
    from audiencekit.config import RuleTemplate, VoucherPolicy

    policy = VoucherPolicy(
        campaign="restock", title="t", percent=8, cap=1,
        rules=(RuleTemplate("item_age_min", "30", None), RuleTemplate("user", "9", "include"),
               RuleTemplate("item_id", "{{item_ids}}", " "), RuleTemplate(" ", "1", "include")),
        business_rules=(RuleTemplate("gp_ratio_min", " 35 , 40 ", "exclude"), RuleTemplate("owner", "{{user_id}}", "include"),
                        RuleTemplate("empty_scope", "", "include")),
        item_types=("ready",),
    )
    new = spark.createDataFrame([(1, 42), (2, 43)], "voucher_id bigint, user_id bigint")
    scope = spark.createDataFrame([(1, [7, 8]), (2, [])], "voucher_id bigint, item_ids array<bigint>")
    rows = vouchers.expand_rules(new, scope, policy, datetime(2026, 7, 10)).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["voucher_id"], r["seq"])):
        got.setdefault(r["voucher_id"], []).append((r["seq"], r["rule_type"], r["rule_value"], r["rule_operator"]))
    assert got[1] == [
        (1, "user", "42", "include"), (2, "item_age_min", "30", "include"), (3, "item_id", "[7,8]", "include"),
        (4, "gp_ratio_min", "[35,40]", "exclude"), (5, "owner", "42", "include"), (6, "empty_scope", "[7,8]", "include"),
        (7, "item_type", '["ready"]', "include"),
    ]
    # an empty scope resolves to nothing, so those templates give no row
    assert [x[1] for x in got[2]] == ["user", "item_age_min", "gp_ratio_min", "owner", "item_type"]
