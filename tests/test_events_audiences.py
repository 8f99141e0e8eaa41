"""Stock-log parsing, audiences and small operators on built rows with odd values."""

from datetime import date, datetime

from audiencekit.config import RunClock
from audiencekit.operators import activity, audiences, catalog, events, ranking, recommend
from audiencekit.operators.recipients import resolve_recipients
from audiencekit.sources.tables import schema_of

CLOCK = RunClock.of("2026-07-10 16:00")
DESC = "Increased via Insert Stock (Adjusment)"


def stock_rows(spark, rows):
    return spark.createDataFrame(rows, schema_of("stock_logs"))


def test_restock_event_json_rules(spark):
    t = datetime(2026, 7, 5, 10)
    rows = [
        (1, 100, 1, "increase", DESC, '{"before_all_stock": 0, "after_all_stock": 3}', t),
        (2, 101, 1, " Increase ", DESC.upper(), '{"before_all_stock": "0", "after_all_stock": "2"}', t),
        (3, 102, 1, "increase", DESC, '{"before_all_stock": 0, "after_all_stock": 2.5}', t),
        (4, 103, 1, "increase", DESC, '{"before_all_stock": 0, "after_all_stock": "n/a"}', t),
        (5, 104, 1, "increase", DESC, '{"before_all_stock": 0, "after_all_st', t),
        (6, 105, 1, "increase", "Increased via Insert Stock (Adjustment)", '{"before_all_stock": 0, "after_all_stock": 3}', t),
        (7, 106, 0, "increase", DESC, '{"before_all_stock": 0, "after_all_stock": 3}', t),
        (8, 107, 1, "increase", DESC, '{"before_all_stock": 1, "after_all_stock": 3}', t),
        (9, 108, 1, "increase", DESC, None, t),
        (10, 109, 1, "increase", DESC, '{"after_all_stock": 3}', t),
        (11, 110, 1, "increase", DESC, '{"before_all_stock": 0, "after_all_stock": 3}', datetime(2026, 7, 10, 0, 0)),
    ]
    got = events.restock_events(stock_rows(spark, rows), CLOCK.midnight.replace(day=3), CLOCK.midnight)
    assert sorted(r["log_id"] for r in got.collect()) == [1, 2]


def test_conversion_events_and_latest_event(spark):
    rows = [
        (1, 200, 0, "x", "Convert PO by Excel", None, datetime(2026, 7, 9)),
        (2, 200, 0, "x", "convert po manual", None, datetime(2026, 7, 10)),
        (3, 201, 0, "x", "reconvert po to ready", None, datetime(2026, 6, 1)),
        (4, 202, 0, "x", "convert po", None, datetime(2026, 7, 9)),
    ]
    conv = events.conversion_events(stock_rows(spark, rows), CLOCK.days_ago(7), CLOCK.as_of)
    latest = {r["item_id"]: r["event_at"] for r in events.latest_item_event(conv).collect()}
    assert latest == {200: datetime(2026, 7, 10)}


def user_rows(spark, rows):
    schema = schema_of("app_users")
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_birthday_leap_day_and_blank_emails(spark):
    # made-up customers for the test
    users = user_rows(spark, [
        dict(user_id=1, email="a@x", birthdate=date(1990, 7, 10), created_at=datetime(2020, 1, 1)),
        dict(user_id=2, email="  ", birthdate=date(1990, 7, 10), created_at=datetime(2020, 1, 1)),
        dict(user_id=3, email=None, birthdate=date(1990, 7, 10), created_at=datetime(2020, 1, 1)),
        dict(user_id=4, email="d@x", birthdate=date(1992, 2, 29), created_at=datetime(2020, 1, 1)),
        dict(user_id=5, email="e@x", birthdate=None, created_at=datetime(2020, 1, 1)),
    ])
    assert [r["user_id"] for r in audiences.birthday_audience(users, CLOCK).collect()] == [1]
    feb28 = RunClock.of("2027-02-28 09:00")
    assert audiences.birthday_audience(users, feb28).count() == 0
    leap = RunClock.of("2028-02-29 09:00")
    assert [r["user_id"] for r in audiences.birthday_audience(users, leap).collect()] == [4]


def test_anniversary_years_count_time_of_day(spark):
    users = user_rows(spark, [
        dict(user_id=1, email="a@x", created_at=datetime(2024, 7, 10, 15, 0)),
        dict(user_id=2, email="b@x", created_at=datetime(2024, 7, 10, 17, 0)),
        dict(user_id=3, email="c@x", created_at=datetime(2025, 7, 10, 17, 0)),
        dict(user_id=4, email="d@x", created_at=datetime(2024, 7, 10, 15, 0)),
    ])
    orders = spark.createDataFrame([
        (1, 1, "shipped", 300_000, 1, datetime(2026, 1, 1), None),
        (2, 2, "completed", 250_000, 60_000, datetime(2026, 2, 1), None),
        (3, 3, "shipped", 400_000, 0, datetime(2026, 3, 1), None),
        (4, 4, "shipped", 300_000, 0, datetime(2026, 3, 1), None),
        (5, 4, "cancelled", 90_000, 0, datetime(2026, 3, 1), None),
    ], schema_of("shop_orders"))
    got = {r["user_id"]: (r["years"], r["spend"]) for r in audiences.anniversary_audience(users, orders, CLOCK).collect()}
    # user 2 signed up after 16:00, so only one year is complete; user 3 has none; user 4 spends exactly 300,000
    assert got == {1: (2, 300_001), 2: (1, 310_000)}


def test_item_margin_is_exact(spark):
    products = spark.createDataFrame([(1, 100, 71), (2, 100, 0), (3, 0, 5), (4, 100, None), (5, 100, 150)],
                                     "item_id bigint, price bigint, cogs bigint")
    got = {r["item_id"]: r["margin"] for r in catalog.item_margins(products).collect()}
    assert got == {1: 29.0, 2: 100.0, 3: None, 4: None, 5: -50.0}


def test_converted_in_window_keeps_repeated_windows(spark):
    w = spark.createDataFrame([(1, datetime(2026, 7, 1), datetime(2026, 7, 8))] * 2 + [(2, datetime(2026, 7, 1), datetime(2026, 7, 8))],
                              "user_id bigint, from_ts timestamp_ntz, to_ts timestamp_ntz")
    orders = spark.createDataFrame([
        (1, 1, None, 1, 1, datetime(2026, 7, 8), None),  # at the end bound: outside
        (2, 1, "not paid", 1, 1, datetime(2026, 7, 1), None),  # counts (not cancelled)
        (3, 2, "canceled", 1, 1, datetime(2026, 7, 2), None),
    ], schema_of("shop_orders"))
    got = sorted((r["user_id"], r["converted"]) for r in activity.converted_in_window(w, orders).collect())
    assert got == [(1, True), (1, True), (2, False)]


def test_collect_digest_and_voucher_scope(spark):
    rows = spark.createDataFrame([(1, 10, 3), (1, 11, 1), (1, 12, 2), (2, 20, 1)], "user_id bigint, item_id bigint, pos int")
    got = {r["user_id"]: (r["item_ids"], r["item_count"]) for r in ranking.collect_digest(rows, 2).collect()}
    assert got == {1: ([11, 12], 2), 2: ([20], 1)}
    lists = spark.createDataFrame([(1, 2, 1, 5), (1, 1, 2, 6), (1, 1, 1, 7), (1, 3, 1, 6), (1, 3, 2, None), (1, 3, 3, 0),
                                   (2, 1, 1, 0)], "user_id bigint, list_no int, pos int, item_id bigint")
    got = {r["user_id"]: r["item_ids"] for r in recommend.voucher_scope(lists).collect()}
    assert got == {1: [7, 6, 5]}


def test_resolve_recipients(spark):
    # made-up customers for the test
    users = spark.createDataFrame([
        (1, "Ann Lee", "annie", "ann@x"), (2, "ann", "a2", "b@x"), (3, "Bob", "bobby", "ANN@y"), (4, "Cy", "cy", None),
    ], "user_id bigint, name string, username string, email string")
    terms = spark.createDataFrame([(" 3 ",), ("ANN",), ("nobody",), ("bob",), ("99",), ("nn",), ("bobby",), ("ann@",),
                                   ("c",), ("lee a",)], "term string")
    got = {r["term"]: r["user_id"] for r in resolve_recipients(terms, users).collect()}
    assert got == {" 3 ": 3, "ANN": 2, "bob": 3, "nn": 1, "bobby": 3, "ann@": 1, "c": 4}
    exact = {r["term"]: r["user_id"] for r in resolve_recipients(terms, users, exact=True).collect()}
    assert exact == {" 3 ": 3}


def test_audience_calendar_matches_single_day_audiences(spark, tables_dir):
    from datetime import timedelta

    from audiencekit import jobs

    last = date(2026, 7, 10)
    cal = jobs.audience_calendar(spark, tables_dir, "2026-07-10 16:00:00", days=28)
    got = {(r["run_date"], r["campaign"]): r["users"] for r in cal.collect()}
    assert len(got) == 28 * 5
    single = {
        "birthday": jobs.birthday_audience, "anniversary": jobs.anniversary_audience, "cart": jobs.cart_audience,
        "discount": jobs.discount_audience, "winback": jobs.winback_audience,
    }
    for day in (last, last - timedelta(days=9), last - timedelta(days=27)):
        as_of = f"{day.isoformat()} 16:00:00"
        for campaign, job in single.items():
            assert got[(day, campaign)] == job(spark, tables_dir, as_of).count(), (day, campaign)


def test_profiles_pass_when_any_product_row_passes(spark):
    from audiencekit.operators.profiles import sellable_items
    from audiencekit.plans.context import Snapshot
    from audiencekit.sources.tables import Tables

    items = spark.createDataFrame([
        (1, "a", None, "PO", 5, 1, None, 1, None, None, None, None, None, None, None, datetime(2026, 1, 1), None, []),
        (2, "b", None, "ready", 5, 1, None, 1, None, None, None, None, None, None, None, datetime(2026, 1, 1), None, []),
        (3, "c", None, "po", 5, 1, None, 1, None, None, None, None, None, None, None, datetime(2026, 1, 1), None, []),
    ], schema_of("catalog_items"))
    products = spark.createDataFrame([
        # item 1: one product row past its deadline, one still open
        (1, 10, None, None, None, None, 1, None, date(2026, 7, 1), None, None, None),
        (1, 10, None, None, None, None, 1, None, date(2026, 8, 1), None, None, None),
        # item 3: its only product row is past its deadline
        (3, 10, None, None, None, None, 1, None, date(2026, 7, 9), None, None, None),
    ], schema_of("item_products"))
    want = {r["item_id"] for r in sellable_items(items, products, CLOCK.today).filter("profile = 'ready_or_po'").collect()}
    assert want == {1, 2}  # item 2 has no product row, so no deadline
    tables = Tables(**{name: None for name in Tables.__dataclass_fields__}).replace(catalog_items=items, item_products=products)
    flags = Snapshot(tables, CLOCK).items
    assert {r["item_id"] for r in flags.filter("is_ready_or_po").collect()} == want
