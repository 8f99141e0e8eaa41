"""Campaign runs agree with the component queries they are built from."""

import tempfile

from pyspark.sql import functions as F

from audiencekit import jobs

AS_OF = jobs.DEFAULT_AS_OF
DAY = AS_OF[:10]


def lists_by_user(rows):
    out = {}
    for r in sorted(rows.collect(), key=lambda r: (r["user_id"], r["pos"])):
        out.setdefault(r["user_id"], []).append(r["item_id"])
    return out


def test_discount_campaign_matches_its_parts(spark, tables_dir):
    jobs_df = jobs.run_campaign(spark, tables_dir, "discount", AS_OF, tempfile.mkdtemp(prefix="state-"))
    audience = {r["user_id"] for r in jobs.discount_audience(spark, tables_dir).collect()}
    wished = lists_by_user(jobs.discounted_wishlist_top_k(spark, tables_dir))
    fill = lists_by_user(jobs.discount_fill(spark, tables_dir))
    got = {r["user_id"]: r for r in jobs_df.collect()}
    assert set(got) == audience
    for uid, r in got.items():
        if uid in wished:
            assert (r["status"], r["skip_reason"]) == ("queued", None)
            assert r["job_id"] == f"discounted-wishlist-{DAY}-user-{uid}"
            assert r["wishlist_item_ids"] == wished[uid]
            assert r["fill_item_ids"] == fill.get(uid, [])
        else:
            assert (r["status"], r["skip_reason"]) == ("skipped", "no_discounted_wishlist_items")
            assert r["job_id"] == f"skip-discounted-wishlist-{DAY}-user-{uid}"
            assert r["wishlist_item_ids"] is None and r["fill_item_ids"] is None


def test_cart_campaign_matches_its_parts(spark, tables_dir):
    jobs_df = jobs.run_campaign(spark, tables_dir, "cart", AS_OF, tempfile.mkdtemp(prefix="state-"))
    audience = {r["user_id"] for r in jobs.cart_audience(spark, tables_dir).collect()}
    carts = lists_by_user(jobs.cart_top_k(spark, tables_dir))
    reco = lists_by_user(jobs.backfill_related(spark, tables_dir))
    hist = jobs.order_history(spark, tables_dir)
    newest = {r["user_id"]: r["order_id"] for r in hist.groupBy("user_id").agg(
        F.max_by("order_id", "pos").alias("order_id")).collect()}
    got = {r["user_id"]: r for r in jobs_df.collect()}
    assert set(got) == audience
    for uid, r in got.items():
        if uid in carts:
            assert r["status"] == "queued" and r["job_id"] == f"leftover-cart-{DAY}-user-{uid}"
            assert r["cart_item_ids"] == carts[uid]
            assert r["history_order_id"] == newest.get(uid)
            assert r["reco_item_ids"] == reco.get(uid, [])
        else:
            assert (r["status"], r["skip_reason"]) == ("skipped", "no_available_cart_items")
            assert r["job_id"] == f"skip-leftover-cart-{DAY}-user-{uid}"
            assert r["cart_item_ids"] is None and r["reco_item_ids"] is None


def test_preorder_campaign_is_gated_to_saturday(spark, tables_dir):
    friday = jobs.run_campaign(spark, tables_dir, "preorder", AS_OF, tempfile.mkdtemp(prefix="state-"))
    assert friday.count() == 0
    saturday = "2026-07-11 16:00:00"
    got = jobs.run_campaign(spark, tables_dir, "preorder", saturday, tempfile.mkdtemp(prefix="state-"))
    feed = lists_by_user(jobs.preorder_feed(spark, tables_dir, saturday))
    rows = {r["user_id"]: r for r in got.collect()}
    assert set(rows) == set(feed)
    for uid, r in rows.items():
        assert r["item_ids"] == feed[uid][:5] and r["item_count"] == len(feed[uid][:5])
        assert r["job_id"] == f"po-ready-2026-07-11-user-{uid}"


def test_cart_lists_start_from_written_frames(spark, tables_dir):
    from audiencekit.config import CampaignConfig
    from audiencekit.plans.campaigns import cart_campaign

    snap, names = jobs._staged_snap(spark, tables_dir, jobs.DEFAULT_AS_OF), []
    write = snap.stage
    snap.stage = lambda rows, name: names.append(name) or write(rows, name)
    cart_campaign(snap, CampaignConfig())
    assert {"cart_audience", "cart_history", "cart_related"} <= set(names)


def test_related_items_are_written_in_steps(spark, tables_dir):
    """No task merges the candidates of series and categories while it still ranks the groups."""
    found = jobs.related_items(spark, tables_dir)
    folders = {file.split("/")[-2] for file in found.inputFiles()}
    assert {"of_series", "of_category", "known"} == folders
