"""Replays, email contents and learned picks. Rows that a test makes are made up for it."""

import random

from pyspark.sql import functions as F

from audiencekit import jobs
from audiencekit.config import BIRTHDAY_POLICY, RunClock
from audiencekit.operators import vouchers
from audiencekit.plans.runner import StateStore
from audiencekit.sources.tables import load_tables

AS_OF = "2026-07-10 16:00"
SECRET = "made up for the test"


def test_a_replay_goes_on_after_any_day(spark, tables_dir, tmp_path, pricing_code):
    state = str(tmp_path)
    before = load_tables(spark, tables_dir).vouchers.count()
    first = jobs.campaign_week_replay(spark, tables_dir, "2026-07-09 16:00", state, SECRET, pricing_code, days=1).collect()
    both = jobs.campaign_week_replay(spark, tables_dir, AS_OF, state, SECRET, pricing_code, days=2).collect()
    assert len(both) == 14 and sorted(first) == sorted(both)[:7]
    store = StateStore(spark, tables_dir, state)
    assert len(store.commits()) == 2
    after = store.tables()
    assert sum(r["new_vouchers"] for r in both) == after.vouchers.count() - before > 0
    live = after.delivery_logs.filter("feature = 'discounted_wishlist' and status = 'queued' and created_at >= timestamp_ntz'2026-07-09 16:00:00'")
    assert live.count() == live.select("user_id").distinct().count() == sum(r["queued"] for r in both if r["campaign"] == "discount")


def test_email_contents_list_every_id_in_order(spark, tables_dir, tmp_path, pricing_code):
    state = str(tmp_path)
    rows = jobs.email_contents(spark, tables_dir, AS_OF, state, SECRET, pricing_code).collect()
    store = StateStore(spark, tables_dir, state)
    run_id = store.commits()[0]["run_id"]
    got = {}
    for r in sorted(rows, key=lambda r: (r["job_id"], r["section"], r["pos"])):
        got.setdefault((r["job_id"], r["section"]), []).append(r["id"])
    want = {}
    for campaign in jobs.ALL_CAMPAIGNS:
        frame = spark.read.parquet(store.path("runs", run_id, campaign, "jobs"))
        sections = [c for c in frame.columns if c.endswith(("_ids", "_order_id", "companion_item_id"))]
        for job in frame.collect():
            for section in sections:
                ids = job[section] if isinstance(job[section], list) else [job[section]]
                if job[section] and not job["job_id"].startswith("skip"):
                    want[job["job_id"], section] = ids
    assert got == want
    items = {r["item_id"]: r["name"] for r in load_tables(spark, tables_dir).catalog_items.collect()}
    catalog = {r["item_id"]: (r["price"], r["series_name"], r["url"], r["image_url"]) for r in jobs.item_catalog(spark, tables_dir, AS_OF).collect()}
    history = {r["order_id"]: r for r in jobs.order_history(spark, tables_dir, AS_OF).collect()}
    feed = {(r["user_id"], r["item_id"]): r for r in jobs.restock_feed(spark, tables_dir, AS_OF).collect()}
    for r in rows:
        if "order" in r["section"]:
            order = history[r["id"]]
            assert (r["name"], r["event_at"], r["url"], r["price"]) == (order["name"] if order["url"] else None, order["order_date"], order["url"], None)
        elif r["section"] != "companion_item_id":
            assert r["name"] == items[r["id"]]
            price, series, url, image = catalog.get(r["id"], (None, None, r["url"], r["image_url"]))
            assert (r["price"], r["series_name"], r["url"], r["image_url"]) == (price, series, url, image)
        if r["job_id"].startswith("wishlist-back-in") and r["section"] == "item_ids":
            own = feed[int(r["job_id"].rsplit("-", 1)[1]), r["id"]]
            assert (r["event_at"], r["discount_price"], r["down_payment"]) == (own["restocked_at"], own["discount_price"], own["down_payment"])


def test_taken_voucher_ids_are_replaced_alike_in_every_run(spark, tables_dir):
    t, clock = load_tables(spark, tables_dir), RunClock.of(AS_OF)
    users = spark.createDataFrame([(i, f"user {i}") for i in range(1, 21)], "user_id long, user_name string")
    coded = vouchers.assign_codes(users, "birthday", SECRET, clock)
    plain = {r["code"]: r["voucher_id"] for r in vouchers.issue_vouchers(coded, t.vouchers, BIRTHDAY_POLICY, clock.as_of).collect()}
    taken = sorted(plain)[3]
    old = t.vouchers.unionByName(t.vouchers.limit(1).withColumns({"id": F.lit(plain[taken]), "code": F.lit("another code")}))
    runs = [
        {r["code"]: r["voucher_id"] for r in vouchers.settle_ids(vouchers.issue_vouchers(coded, old, BIRTHDAY_POLICY, clock.as_of), old).collect()}
        for _ in range(2)]
    assert runs[0] == runs[1] and len(set(runs[0].values())) == 20
    assert {code for code in plain if plain[code] != runs[0][code]} == {taken}


def test_bought_together_with_a_very_busy_customer(spark):
    """A customer with 1,500 items is paired in several blocks, and no pair is lost or counted twice."""
    from audiencekit.operators.recommend import shared_counts

    rows = [(1, item) for item in range(1500)] + [(2, item) for item in range(0, 1500, 100)]
    pairs = spark.createDataFrame(rows, "user_id long, item_id long")
    found = shared_counts(pairs, pairs.filter("item_id < 200").select("item_id").distinct())
    assert found.count() == 1500 * 200 - 200
    twos = {(r["item_id"], r["related_item_id"]) for r in found.filter("customers = 2").collect()}
    assert twos == {(a, b) for a in range(0, 1500, 100) for b in (0, 100) if a != b}


def test_a_resent_email_is_not_sent_again(spark, tables_dir, tmp_path):
    first = jobs.resend_failed_emails(spark, tables_dir, AS_OF, str(tmp_path))
    assert first.count() > 0
    assert jobs.resend_failed_emails(spark, tables_dir, AS_OF, str(tmp_path)).count() == 0
    log = StateStore(spark, tables_dir, str(tmp_path)).tables().delivery_logs
    assert log.count() == load_tables(spark, tables_dir).delivery_logs.count() + first.count()
    again = log.join(first.select("job_id", "attempt"), ["job_id", "attempt"])
    assert again.filter("status = 'queued' and queue_name is not null").count() == first.count()
