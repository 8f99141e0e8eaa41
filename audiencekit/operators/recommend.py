"""Recommendations: exclusion sets, group cross-sell, fills and priority unions.

Cross-sell candidates are the main scale risk: every user anchored in a big
series would meet every item of it. The order inside a group is the same for
every user, so each group is ranked once; a user with ``e`` known (excluded)
items in the group can only need ranks up to ``k + e``. Each user explodes
exactly that many rank slots and equi-joins on (group, rank): the work per
user is bounded by k plus what the user already owns, never by group size.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import ts_lit
from audiencekit.functions.text import norm
from audiencekit.operators.profiles import discount_profile_flags, order_profile
from audiencekit.operators.ranking import top_k_per

SOLD_OUT = ("sold_out", "soldout")


# ---------------------------------------------------------------- known sets
def wishlisted_pairs(wishlists: DataFrame) -> DataFrame:
    return wishlists.select("user_id", "item_id")


def carted_pairs(carts: DataFrame) -> DataFrame:
    return carts.select("user_id", "item_id")


def bought_pairs(orders: DataFrame, lines: DataFrame, profile: str = "paid", ordered_only: bool = False) -> DataFrame:
    o = orders.filter(order_profile(profile)).select("order_id", "user_id")
    ln = lines.filter(F.col("ordered") == 1) if ordered_only else lines
    return ln.select("order_id", "item_id").join(o, "order_id", "inner").select("user_id", "item_id")


def known_pairs(*sets: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) over the given sets; NULL ids excluded."""
    out = None
    for s in sets:
        s = s.select("user_id", "item_id")
        out = s if out is None else out.unionByName(s)
    return out.filter(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).distinct()


def exclude_known(candidates: DataFrame, *sets: DataFrame) -> DataFrame:
    """Drop candidates whose (user, item) is in any of the given sets."""
    return candidates.join(known_pairs(*sets), ["user_id", "item_id"], "left_anti")


# ------------------------------------------------------- pruned group top-k
def most_known(known: DataFrame) -> int:
    """How many items the customer with the most known ones has. No customer needs more ranks of a group than this
    and what their list shows."""
    return known.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0


def rank_groups(pool: DataFrame, group_col: str, order: list[Column], most: int) -> DataFrame:
    """(grp, rank, item_id, <order cols>) with each group ranked once, up to rank ``most``.

    With this limit, each task sends only so many rows of a group to the one
    that ranks it, however large the group is.
    """
    members = pool.filter(F.col(group_col).isNotNull()).withColumn("grp", F.col(group_col))
    return top_k_per(members, "grp", order, most, pos="rank")


def group_prefix(anchors: DataFrame, ranked: DataFrame, known: DataFrame, base: int) -> DataFrame:
    """Candidates of each (user_id, grp) anchor, pruned to ranks <= base + e.

    ``e`` counts the user's known items that sit in the group. The result
    still contains known items; callers remove them with an anti-join.
    """
    members = ranked.select("grp", "item_id")
    e = (
        known.join(members, "item_id", "inner")
        .join(anchors.select("user_id", "grp"), ["user_id", "grp"], "left_semi")
        .groupBy("user_id", "grp")
        .agg(F.count(F.lit(1)).alias("_e"))
    )
    slots = anchors.select("user_id", "grp").join(e, ["user_id", "grp"], "left").select(
        "user_id", "grp",
        F.explode(F.sequence(F.lit(1), (F.lit(base) + F.coalesce("_e", F.lit(0))).cast("int"))).alias("rank"),
    )
    return slots.join(ranked, ["grp", "rank"], "inner")


def _grouped_cross_sell(anchors: DataFrame, group_col: str, pool: DataFrame, order: list[Column],
                        known: DataFrame, k: int) -> DataFrame:
    ranked = rank_groups(pool, group_col, order, k + most_known(known))
    a = anchors.filter(F.col(group_col).isNotNull()).select("user_id", F.col(group_col).alias("grp"))
    cand = group_prefix(a, ranked, known, k).join(known, ["user_id", "item_id"], "left_anti")
    return top_k_per(cand.drop("pos"), "user_id", [F.col("rank").asc()], k).select(
        "user_id", F.col("pos").cast("int"), "item_id"
    )


def related_items(anchors: DataFrame, catalog: DataFrame, known: DataFrame, k: int = 3,
                  keep: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """Open items sharing the anchor's series or category (a NULL matches
    nothing), minus known items; same series first, then views, update time
    and id. An OR join would plan as a nested loop, so the two equi-joins are
    unioned instead.

    The category prefix needs ranks up to 2k + e_series + e_category: when the
    series part is short, fewer than k + e_series series items exist, which
    bounds how many category items are skipped as series duplicates.

    ``keep`` may write a frame under a name and read it back. Otherwise one
    task holds the memory of all sorts at once.
    """
    pool = catalog.filter(F.col("is_open")).select("item_id", "series_id", "category_id", "view_count", "updated_at")
    order = [F.col("view_count").desc_nulls_last(), F.col("updated_at").desc_nulls_last(), F.col("item_id").asc()]
    most = 2 * (k + most_known(known))
    ranked_s = keep(rank_groups(pool, "series_id", order, most), "series_ranks")
    ranked_c = keep(rank_groups(pool, "category_id", order, most), "category_ranks")
    a_s = anchors.filter(F.col("series_id").isNotNull()).select("user_id", F.col("series_id").alias("grp"))
    a_c = anchors.filter(F.col("category_id").isNotNull()).select("user_id", F.col("category_id").alias("grp"))
    e_s = _known_count(a_s, ranked_s, known).withColumnRenamed("_e", "_es")
    e_c = _known_count(a_c, ranked_c, known).withColumnRenamed("_e", "_ec")
    lim = anchors.select("user_id").join(e_s, "user_id", "left").join(e_c, "user_id", "left").select(
        "user_id", F.coalesce("_es", F.lit(0)).alias("_es"), F.coalesce("_ec", F.lit(0)).alias("_ec")
    )
    lim = keep(lim, "known_counts")
    series_slots = a_s.join(lim, "user_id").select(
        "user_id", "grp", F.explode(F.sequence(F.lit(1), (F.lit(k) + F.col("_es")).cast("int"))).alias("rank"))
    cat_slots = a_c.join(lim, "user_id").select(
        "user_id", "grp", F.explode(F.sequence(F.lit(1), (F.lit(2 * k) + F.col("_es") + F.col("_ec")).cast("int"))).alias("rank"))
    s_cand = series_slots.join(ranked_s, ["grp", "rank"]).select("user_id", "item_id", F.lit(0).alias("prio"), "view_count", "updated_at")
    c_cand = cat_slots.join(ranked_c, ["grp", "rank"]).select("user_id", "item_id", F.lit(1).alias("prio"), "view_count", "updated_at")
    cand = keep(s_cand, "of_series").unionByName(keep(c_cand, "of_category")).join(known, ["user_id", "item_id"], "left_anti")
    best = cand.groupBy("user_id", "item_id").agg(
        F.min("prio").alias("prio"), F.first("view_count").alias("view_count"), F.first("updated_at").alias("updated_at"))
    return top_k_per(best, "user_id", [F.col("prio").asc()] + order, k).select("user_id", F.col("pos").cast("int"), "item_id")


def _known_count(anchors: DataFrame, ranked: DataFrame, known: DataFrame) -> DataFrame:
    members = ranked.select("grp", "item_id")
    return (
        known.join(members, "item_id", "inner")
        .join(anchors, ["user_id", "grp"], "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_e"))
    )


def cross_sell_pool(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    return catalog.filter(F.col("is_public_ready")).select(
        "item_id", "series_id", "category_id", "updated_at", "created_at"
    ).join(scores, "item_id", "left").withColumn("score", F.coalesce("score", F.lit(0)).cast("long"))


def series_cross_sell(anchors: DataFrame, pool: DataFrame, known: DataFrame, as_of: datetime, k: int = 6) -> DataFrame:
    """Public ready items of the anchor's series (id > 0) by popularity, then
    coalesce(updated_at, created_at, as_of), then id; known items removed.
    ``known`` must include the anchor item itself."""
    a = anchors.filter(F.col("series_id") > 0)
    order = [F.col("score").desc(), F.coalesce("updated_at", "created_at", ts_lit(as_of)).desc(), F.col("item_id").asc()]
    return _grouped_cross_sell(a, "series_id", pool, order, known, k)


def category_cross_sell(anchors: DataFrame, pool: DataFrame, known: DataFrame, k: int = 6) -> DataFrame:
    """As series_cross_sell on category, second key raw updated_at (NULL last)."""
    order = [F.col("score").desc(), F.col("updated_at").desc_nulls_last(), F.col("item_id").asc()]
    return _grouped_cross_sell(anchors, "category_id", pool, order, known, k)


# ------------------------------------------------------------ discount fill
def discount_rows(items: DataFrame, products: DataFrame, today) -> DataFrame:
    """Items joined to every product row, with the discount profile flags."""
    j = items.join(products.select("item_id", "price", "series_id"), "item_id", "left")
    return j.withColumns({f"is_{k}": v for k, v in discount_profile_flags(today).items()})


def named_wishlist_rows(wishlists: DataFrame, drows: DataFrame) -> DataFrame:
    """Wishlist rows whose item has a live named discount: the only rows the
    discount lists (sendable items, series interests, fill pool) can use."""
    named = drows.filter(F.col("is_named")).select("item_id").distinct()
    return wishlists.join(named, "item_id", "left_semi")


def series_interests(wishlists: DataFrame, drows: DataFrame) -> DataFrame:
    """Distinct (user, series) of wishlisted items with a live named discount."""
    named = drows.filter(F.col("is_named") & F.col("series_id").isNotNull()).select("item_id", "series_id").distinct()
    return wishlists.select("user_id", "item_id").join(named, "item_id", "inner").select("user_id", "series_id").distinct()


def fill_pool(drows: DataFrame) -> DataFrame:
    return drows.filter(F.col("is_fill_pool")).select(
        "item_id", "series_id", "view_count", "updated_at", "created_at").distinct()


def wishlisted_in_pool(wishlists: DataFrame, pool: DataFrame) -> DataFrame:
    return wishlists.select("user_id", "item_id").join(pool.select("item_id"), "item_id", "left_semi").distinct().select("user_id", "item_id")


def discount_fill(interests: DataFrame, pool: DataFrame, owned: DataFrame, as_of: datetime, k: int = 12) -> DataFrame:
    """Pool items of the user's series minus the user's wishlisted pool items.

    Order: views (NULL as 0) desc, coalesce(updated, created, as_of) desc,
    item id compared as text ascending. Each series contributes at most
    k + (owned items in that series) rank slots per user.
    """
    order = [
        F.coalesce("view_count", F.lit(0)).desc(),
        F.coalesce("updated_at", "created_at", ts_lit(as_of)).desc(),
        F.col("item_id").cast("string").asc(),
    ]
    ranked = rank_groups(pool, "series_id", order, k + most_known(owned))
    anchors = interests.select("user_id", F.col("series_id").alias("grp"))
    cand = group_prefix(anchors, ranked, owned, k).join(owned, ["user_id", "item_id"], "left_anti")
    once = cand.groupBy("user_id", "item_id").agg(
        F.first("view_count").alias("view_count"), F.first("updated_at").alias("updated_at"),
        F.first("created_at").alias("created_at"))
    return top_k_per(once, "user_id", order, k).select(
        "user_id", F.col("pos").cast("int"), "item_id", F.lit(False).alias("is_wishlisted"))


# ---------------------------------------------------------- priority union
def per_user(audience: DataFrame, global_list: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Give every audience user a copy of a global top-k list.

    The list is bounded by its k (a top-k limit), so it travels as one scalar
    subquery value and is exploded per user: no join, no shuffle.
    """
    fields = [F.col("pos"), F.col("item_id"), *[F.col(c) for c in extra]]
    arr = global_list.select(F.array_sort(F.collect_list(F.struct(*fields))).alias("l")).scalar()
    return audience.select("user_id", F.explode(F.coalesce(arr, F.array())).alias("_g")).select(
        "user_id", *[F.col(f"_g.{c}").alias(c) for c in ("pos", "item_id", *extra)]
    )


def priority_union(sources: list[DataFrame], k: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Union ranked sources in priority order; each (user, item) keeps its
    best (priority, pos); renumber 1.. and cut at k."""
    tagged = None
    for prio, src in enumerate(sources):
        s = src.select("user_id", "item_id", "pos", *extra).withColumn("_prio", F.lit(prio))
        tagged = s if tagged is None else tagged.unionByName(s)
    tagged = tagged.filter(F.col("item_id").isNotNull())
    best = tagged.groupBy("user_id", "item_id").agg(
        F.min(F.struct("_prio", "pos", *extra)).alias("_b")
    ).select("user_id", "item_id", "_b.*")
    return top_k_per(best.withColumnRenamed("pos", "_src_pos"), "user_id",
                     [F.col("_prio").asc(), F.col("_src_pos").asc()], k).select(
        "user_id", F.col("pos").cast("int"), "item_id", *extra)


def not_sold_out(rows: DataFrame, items: DataFrame) -> DataFrame:
    status = items.select("item_id", norm("status").alias("_st"))
    return rows.join(status, "item_id", "left").filter(
        F.col("_st").isNull() | ~F.col("_st").isin(*SOLD_OUT)).drop("_st")


def backfill_personal(audience: DataFrame, wishlist: DataFrame, picks: DataFrame, popular: DataFrame,
                      items: DataFrame, k: int = 6) -> DataFrame:
    """Wishlist, then personal picks, then most viewed; fillers whose status
    is sold_out or soldout (any case) are skipped."""
    aud = audience.select("user_id")
    w = wishlist.join(aud, "user_id", "left_semi")
    p = not_sold_out(picks.join(aud, "user_id", "left_semi").select("user_id", "pos", "item_id"), items)
    pop = not_sold_out(per_user(aud, popular), items)
    return priority_union([w, p, pop], k)


def backfill_ready(audience: DataFrame, wishlist: DataFrame, trending: DataFrame, k: int = 12) -> DataFrame:
    """Own wishlist (is_wishlisted) first, then ``ready`` trending items."""
    aud = audience.select("user_id")
    w = wishlist.join(aud, "user_id", "left_semi").withColumn("is_wishlisted", F.lit(True))
    t = per_user(aud, trending.filter(norm("status") == "ready").select("pos", "item_id")).withColumn(
        "is_wishlisted", F.lit(False))
    return priority_union([w, t], k, extra=("is_wishlisted",))


def newest_history_named(history: DataFrame, placeholder: str) -> DataFrame:
    """Users whose newest order_history row has a real, non-empty name."""
    newest = history.groupBy("user_id").agg(F.max_by("name", F.struct("order_date", "order_id")).alias("_n"))
    return newest.filter(F.col("_n").isNotNull() & (F.trim("_n") != "") & (F.col("_n") != placeholder)).select("user_id")


def backfill_related(audience: DataFrame, related: DataFrame, popular: DataFrame, history: DataFrame,
                     placeholder: str, k: int = 3) -> DataFrame:
    """Related items, then most viewed, only for users whose newest history
    row has a name; popular fillers are not checked against cart or purchases."""
    eligible = audience.select("user_id").join(newest_history_named(history, placeholder), "user_id", "left_semi")
    r = related.join(eligible, "user_id", "left_semi")
    return priority_union([r, per_user(eligible, popular)], k)


def cross_sell_grid(series_top: DataFrame, category_top: DataFrame, anchors: DataFrame, k: int = 6) -> DataFrame:
    """Series picks then category picks, all or nothing: users with fewer
    than k items get no grid and no companion."""
    grid = priority_union([series_top, category_top], k)
    full = grid.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k).select("user_id")
    return grid.join(full, "user_id", "left_semi").join(
        anchors.select("user_id", F.col("item_id").alias("companion_item_id")), "user_id", "inner"
    ).select("user_id", "pos", "item_id", "companion_item_id")


def discount_grid(wishlisted: DataFrame, fill: DataFrame) -> DataFrame:
    """Wishlisted discounts in order, then fill items in order (no joint cap)."""
    a = wishlisted.select("user_id", "pos", "item_id", "is_wishlisted").withColumn("_src", F.lit(0))
    b = fill.select("user_id", "pos", "item_id", "is_wishlisted").withColumn("_src", F.lit(1))
    w = Window.partitionBy("user_id").orderBy("_src", "pos")
    return a.unionByName(b).select("user_id", F.row_number().over(w).cast("int").alias("pos"), "item_id", "is_wishlisted")


def voucher_scope(rows: DataFrame) -> DataFrame:
    """Per user, distinct non-zero item ids of all lists in first-seen order
    (rows: user_id, list_no, pos, item_id)."""
    first = (
        rows.filter(F.col("item_id").isNotNull() & (F.col("item_id") != 0))
        .groupBy("user_id", "item_id")
        .agg(F.min(F.struct("list_no", "pos")).alias("_at"))
    )
    return first.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("_at", "item_id"))).alias("_l")
    ).select("user_id", F.transform("_l", lambda x: x["item_id"]).alias("item_ids"))


def shared_counts(pairs: DataFrame, candidates: DataFrame, block: int = 256) -> DataFrame:
    """customers per (item_id, related_item_id): how many have both, for related items in ``candidates`` (item_id).

    ``pairs`` has distinct (user_id, item_id). The items of a customer are
    paired in blocks: each item lies in one of several blocks and meets all
    candidates of the customer there, so a customer with very many items is
    spread over many tasks. Pairs are counted before the shuffle.
    """
    blocks = pairs.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    sized = pairs.join(blocks, "user_id")
    left = sized.withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int"))
    right = sized.join(candidates, "item_id", "left_semi").select(
        "user_id", F.col("item_id").alias("related_item_id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    both = left.join(right, ["user_id", "block"]).filter("item_id != related_item_id")
    return both.groupBy("item_id", "related_item_id").agg(F.count(F.lit(1)).alias("customers"))


def bought_together(orders: DataFrame, lines: DataFrame, sellable: DataFrame, k: int = 6) -> DataFrame:
    """For each bought item, the k items of ``sellable`` (item_id) that most of its buyers also bought."""
    bought = bought_pairs(orders, lines, "paid_loose", ordered_only=True).filter(F.col("user_id").isNotNull()).distinct()
    ranked = top_k_per(shared_counts(bought, sellable), "item_id", [F.desc("customers"), F.asc("related_item_id")], k)
    return ranked.select("item_id", F.col("pos").cast("int"), "related_item_id", "customers")
