"""Voucher and log jobs store the new tables that their results come from."""

import pytest

from audiencekit import jobs
from audiencekit.config import BIRTHDAY_POLICY, RESTOCK_HIGH_POLICY
from audiencekit.sources.tables import load_tables

AS_OF = "2026-07-10 16:00"


@pytest.fixture(scope="module")
def coded(spark, tables_dir):
    """One customer whose code is new and one whose code has a voucher."""
    old = load_tables(spark, tables_dir).vouchers.selectExpr("min(code)").first()[0]
    return spark.createDataFrame([(1, " Ann ", "NEWCODE"), (2, "Bo", old)], "user_id bigint, user_name string, code string")


def test_new_vouchers_links_and_rules_are_stored(spark, tables_dir, tmp_path, coded):
    out, t = str(tmp_path), load_tables(spark, tables_dir)
    issued = {r["user_id"]: r for r in jobs.issue_vouchers(spark, tables_dir, coded, BIRTHDAY_POLICY, AS_OF, out_dir=out).collect()}
    assert (issued[1]["existed"], issued[1]["name"], issued[2]["existed"]) == (False, "Birthday voucher Ann", True)
    stored = spark.read.parquet(f"{out}/vouchers")
    assert stored.count() == t.vouchers.count() + 1
    assert stored.filter("code = 'NEWCODE'").first()["id"] == issued[1]["voucher_id"]

    new = spark.createDataFrame([(5, 1)], "voucher_id bigint, user_id bigint")
    jobs.link_pricing(spark, tables_dir, new, BIRTHDAY_POLICY.with_parent(voucher_id=9), AS_OF, out_dir=out)
    assert spark.read.parquet(f"{out}/voucher_pricing_aliases").filter("voucher_id = 5 and pricing_voucher_id = 9").count() == 1

    scope = spark.createDataFrame([(5, [3, 4])], "voucher_id bigint, item_ids array<bigint>")
    rules = jobs.expand_rules(spark, tables_dir, new, scope, RESTOCK_HIGH_POLICY, AS_OF, out_dir=out)
    stored = spark.read.parquet(f"{out}/voucher_rules")
    assert rules.count() > 2 and stored.count() == t.voucher_rules.count() + rules.count()


def test_extended_scopes_are_stored(spark, tables_dir, tmp_path):
    changes = jobs.extend_scope(spark, tables_dir, AS_OF, out_dir=str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/voucher_rules").filter("rule_type = 'item_id'")
    assert changes.count() > 0 and changes.join(stored, ["voucher_id", "rule_value"], "left_anti").count() == 0


def test_restock_decisions_store_vouchers_and_rules(spark, tables_dir, tmp_path, pricing_code):
    requests = spark.createDataFrame([(1, 8, [3]), (2, 0, [3])], "user_id bigint, tier int, item_ids array<bigint>")
    row, = jobs.reuse_or_issue(spark, tables_dir, requests, "made up for the test", AS_OF, pricing_code, out_dir=str(tmp_path)).collect()
    assert (row["user_id"], row["action"], row["discount_percent"]) == (1, "issued", 8)
    voucher, = spark.read.parquet(f"{tmp_path}/vouchers").filter(f"code = '{row['code']}'").collect()
    assert spark.read.parquet(f"{tmp_path}/voucher_rules").filter(f"voucher_id = {voucher['id']}").count() > 1
    assert spark.read.parquet(f"{tmp_path}/voucher_pricing_aliases").filter(f"voucher_id = {voucher['id']}").count() == 1


def test_the_merged_log_is_stored(spark, tables_dir, tmp_path):
    merged = jobs.log_queued_merge_job(spark, tables_dir, AS_OF, out_dir=str(tmp_path))
    failures = merged.filter("queued_at = timestamp_ntz'2026-07-10 16:00:00'").selectExpr("job_id", "attempt", "'no queue' as reason")
    log = spark.read.parquet(f"{tmp_path}/delivery_logs")
    assert failures.count() > 0 and log.count() == merged.count() == log.select("job_id", "attempt").distinct().count()
    jobs.log_failures(spark, log, failures, AS_OF, out_dir=f"{tmp_path}/failed")
    failed = spark.read.parquet(f"{tmp_path}/failed/delivery_logs").filter("failure_reason = 'no queue' and status = 'failed'")
    assert failed.count() == failures.count()
