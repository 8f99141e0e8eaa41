"""The documents that campaign runs put on the mail queues, and the log rows beside them."""

import json
import re

import pytest

from audiencekit import jobs
from audiencekit.config import CampaignConfig
from audiencekit.plans.runner import StateStore, run_campaigns
from audiencekit.sources.ledger import log_queued_merge
from audiencekit.sources.tables import load_tables

TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z").fullmatch
JOB = {"job_id", "user_id", "attempt", "user"}
VOUCHER = {"voucher_code", "voucher_id"}
ITEM = {"id", "name", "url", "image_url", "price", "status", "manufacturer", "series_name"}
PICK = ITEM - {"url"} | {"kind", "series_id"}
PLANNED = {"po_deadline", "po_release_at"}
PAST = {"name", "image_url", "order_date", "days_ago"}
LISTS = {
    "birthday_voucher": {"wishlist_items": ITEM, "fyp_items": PICK, "popular_items": PICK},
    "anniversary_voucher": {"wishlist_items": ITEM, "popular_items": PICK},
    "leftover_cart": {"cart_items": ITEM, "reco_items": PICK},
    "discounted_wishlist": {"items": ITEM - {"price"} | {
        "character_name", "original_price", "discount_price", "discount_name", "discount_end", "is_wishlisted"}},
    "winback": {"wishlist_items": ITEM, "popular_items": PICK, "historical_items": PAST},
    "wishlist_back_in": {"items": ITEM | {"category_name", "restocked_at"}},
    "po_ready": {"items": {"id", "name", "url", "image_url", "price", "ready_at"}},
}
OPTIONAL = PLANNED | {"is_wishlisted", "discount_price", "down_payment", "series_name", "url"}


@pytest.fixture(scope="module")
def sent(spark, tables_dir, pricing_code, tmp_path_factory):
    """The state after one run of all campaigns on a Friday and one on the Saturday after."""
    store = StateStore(spark, tables_dir, str(tmp_path_factory.mktemp("state")))
    config = CampaignConfig(secret="made up for the test", pricing_code=pricing_code)
    run_campaigns(store, [c for c in jobs.ALL_CAMPAIGNS if c != "preorder"], "2026-07-10 16:00", config, run_id="friday")
    run_campaigns(store, ["preorder"], "2026-07-11 16:00", config, run_id="saturday")
    return store


def test_each_campaign_sends_its_own_fields(spark, sent):
    rows = spark.read.parquet(sent.path("outbox")).collect()
    seen = {}
    for row in rows:
        feature = row["queue_name"].removeprefix("email:")
        document = json.loads(row["payload"])
        assert JOB <= set(document) and document["job_id"] == row["job_id"] and document["attempt"] == 1
        user = document["user"]
        assert user["id"] == document["user_id"] and user["is_active"] and TIME(user["created_at"])
        assert set(user) - {"birthday"} == {"id", "name", "email", "created_at", "is_active"} and TIME(user.get("birthday", user["created_at"]))
        assert TIME(next(document[k] for k in ("date", "birthday_date", "anniversary_date") if k in document))
        for name, fields in LISTS[feature].items():
            for item in document.get(name, []):
                assert fields - OPTIONAL <= set(item) <= fields | OPTIONAL, (feature, name, item)
                assert all(TIME(item[k]) for k in item if k in PLANNED | {"ready_at", "restocked_at", "discount_end", "order_date"})
                seen[feature, name] = True
        if feature == "winback" and document.get("historical_items"):
            assert document["historical_item"] == document["historical_items"][0]
        if "companion_item" in document:
            assert ITEM <= set(document["companion_item"])
    assert set(seen) == {(feature, name) for feature, lists in LISTS.items() for name in lists}


def test_voucher_mails_log_their_link(sent):
    log = sent.tables().delivery_logs.filter("status = 'queued' and created_at = timestamp_ntz'2026-07-10 16:00:00'")
    birthday = log.filter("feature = 'birthday_voucher'")
    assert birthday.count() > 0 and birthday.filter("action_url is null or action_url not like '%claim=%'").count() == 0


def test_jobs_that_become_one_key_are_one_log_row(spark, tables_dir):
    log = load_tables(spark, tables_dir).delivery_logs.limit(0)
    columns = ("job_id", "attempt", "user_id", "feature", "reference_id", "queue_name", "to_email", "template_id", "subject",
               "action_url", "metadata")
    given = [("a", n, "7", "", " ", "q", f"{n}@mail.example", None, None, None, None) for n in (0, 1, None)]
    changes = spark.createDataFrame(given, ", ".join(f"{c} {'int' if c == 'attempt' else 'string'}" for c in columns))
    row, = log_queued_merge(log, changes, jobs.RunClock.of("2026-07-10").as_of).collect()
    assert (row["job_id"], row["attempt"], row["to_email"], row["reference_id"]) == ("a", 1, "1@mail.example", "7")
