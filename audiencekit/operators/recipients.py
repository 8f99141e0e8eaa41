"""Resolve a table of search terms to one customer each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.functions.text import strip_ws

SEARCH_COLUMNS = ("name", "username", "email")
# Terms are matched through substrings of this length. Shorter ones are shared by too many users.
GRAM = 6


def _grams(text: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters of a text (empty when shorter or NULL)."""
    n = F.coalesce(F.length(text), F.lit(0))
    grams = F.transform(F.sequence(F.lit(1), n - size + 1), lambda i: text.substr(i, F.lit(size)))
    return F.when(n >= size, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def _user_grams(low: DataFrame, cols: list[str], sizes: list[int]) -> DataFrame:
    """(user_id, gram) for every distinct substring of the given sizes in any search column."""
    parts = [_grams(F.col(c), s) for c in cols for s in sizes]
    return low.select("user_id", F.explode(F.array_distinct(F.flatten(F.array(*parts)))).alias("gram"))


def possible_users(longer: DataFrame, low: DataFrame, cols: list[str]) -> DataFrame:
    """(term, _needle, user_id) of the users that share the rarest substring of a term."""
    grams = _user_grams(low, cols, [GRAM])
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_users"))
    options = longer.select("term", "_needle", F.explode(_grams(F.col("_needle"), GRAM)).alias("gram"))
    rarest = options.join(freq, "gram", "left").groupBy("term", "_needle").agg(
        F.min_by("gram", F.coalesce("_users", F.lit(0))).alias("gram"))
    return rarest.join(grams, "gram").select("term", "_needle", "user_id")


def text_matches(text_terms: DataFrame, users: DataFrame, cols: list[str]) -> DataFrame:
    """(term, user_id): the smallest id of the users whose search columns contain the term, ignoring case.

    An equi-join replaces the all-pairs substring test. Terms of at most
    ``GRAM`` characters are looked up in an index from each substring of that length to its smallest
    user id, so a term costs one row however many users it matches. A longer
    term joins on its rarest substring of that length (every text that
    contains the term contains all of them), and ``contains``
    confirms each candidate. A substring shared by many users only fans out to users
    that really contain it; adaptive execution splits such a hot join key.
    """
    low = users.select("user_id", *[F.lower(F.col(c)).alias(c) for c in cols])
    needles = text_terms.select("term", F.lower(F.col("_t")).alias("_needle"))
    short = needles.filter(F.length("_needle") <= GRAM)
    sizes = [r[0] for r in short.select(F.length("_needle")).distinct().collect()]
    found = None
    if sizes:
        index = _user_grams(low, cols, sizes).groupBy("gram").agg(F.min("user_id").alias("user_id"))
        found = short.join(index, F.col("_needle") == F.col("gram")).select("term", "user_id")
    candidates = possible_users(needles.filter(F.length("_needle") > GRAM), low, cols).join(low, "user_id")
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(F.col(c).contains(F.col("_needle")), F.lit(False))
    confirmed = candidates.filter(hit).groupBy("term").agg(F.min("user_id").alias("user_id"))
    return confirmed if found is None else confirmed.unionByName(found)


def resolve_recipients(terms: DataFrame, users: DataFrame, exact: bool = False) -> DataFrame:
    """(term, user_id): an all-digit term is a user id; otherwise (unless
    ``exact``) a case-insensitive substring of name, username or email.
    Per term an exact case-insensitive name match wins, then the lowest id."""
    t = terms.select("term", strip_ws("term").alias("_t")).distinct()
    is_id = F.col("_t").rlike(r"^[0-9]+$")
    by_id = t.filter(is_id).join(users.select("user_id"), F.col("_t").try_cast("long") == F.col("user_id")).select("term", "user_id")
    if exact:
        return by_id
    text = t.filter(~is_id & (F.col("_t") != ""))
    # Terms that are somebody's whole name need no search.
    names = users.groupBy(F.lower("name").alias("_name")).agg(F.min("user_id").alias("user_id"))
    by_name = text.join(names, F.lower("_t") == F.col("_name")).select("term", "user_id")
    rest = text.join(by_name.select("term"), "term", "left_anti")
    return by_id.unionByName(by_name).unionByName(text_matches(rest, users, [c for c in SEARCH_COLUMNS if c in users.columns]))
