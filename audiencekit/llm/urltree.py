"""Judges urls by rules and, where none fits, by a tree of path templates per host.

The tree is learned from the urls that rules decide. Parts of a path that vary
from url to url become wildcards, branches of a host that don't differ in
their share of blocked urls are merged, and a template is blocked if most of
its known urls are. A branch without known urls follows the same path on other
hosts, and is allowed if that isn't known either.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.staging import stage

Rule = tuple[str, str, str]  # host, start of the path, verdict (allow or block)

_LEVELS = 4  # of the tree; the last one holds the whole rest of a path


def host_of(url: Column) -> Column:
    """What stands after the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fitting(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; both null without one."""
    rule = verdict = None
    for host, start, says in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(start)
        rule = F.when(fits, host + start) if rule is None else rule.when(fits, host + start)
        verdict = F.when(fits, says) if verdict is None else verdict.when(fits, says)
    return (F.lit(None).cast("string"),) * 2 if rule is None else (rule, verdict)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], most_branches: int = 16, smoothing: float = 4.0, alike: float = 2.0
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and template of every page.

    A part of a path with a digit is a wildcard, and so are all parts at a
    place where a host has over ``most_branches`` different ones. Branches of a
    host whose share of blocked urls is within ``alike`` standard errors of the
    host's are merged. A template's share is smoothed with ``smoothing`` urls of
    its host's share, and the host's likewise with the share of all hosts; over
    a half, it is blocked.

    A branch without known urls doesn't follow its host, which may be blocked
    for other branches. It takes the longest start of its path that is known on
    any host. There each host has one vote, its share of blocked urls, and the
    mean must be over a half by ``alike`` standard errors to block. Null and odd
    urls have an empty host and path and are judged like any other template.
    """
    rule, verdict = _fitting(rules)
    parts = F.filter(F.split("path", "/"), lambda p: p != "")
    plain = F.transform("parts", lambda p: F.when(p.rlike("[0-9]"), "*").otherwise(p))
    levels = [F.coalesce(F.get(plain, F.lit(i)), F.lit("")) for i in range(_LEVELS - 1)]
    levels.append(F.array_join(F.slice(plain, F.lit(_LEVELS), F.greatest(F.size(plain), F.lit(0))), "/"))
    names = [f"part{i}" for i in range(_LEVELS)]
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    read = read.select("*", rule.alias("rule"), verdict.alias("said"), parts.alias("parts"))
    read = read.select("page_id", "host", "path", "rule", "said", *(c.alias(n) for c, n in zip(levels, names, strict=True)))
    counts = [F.count("*").alias("urls"), F.count("said").alias("known"), F.count_if(F.col("said") == "block").alias("blocked")]
    tree = read.groupBy("host", *names).agg(*counts).select("*", *(F.col(n).alias(f"own{i}") for i, n in enumerate(names)))
    for i, name in enumerate(names):
        above = ["host", *names[:i]]
        wide = tree.groupBy(*above, name).agg(F.lit(1)).groupBy(*above).count().where(F.col("count") > most_branches)
        tree = tree.join(wide, above, "left").withColumn(name, F.when(F.col("count").isNotNull(), "*").otherwise(F.col(name))).drop("count")
    tree = stage(tree)  # many steps read it, and with all that is behind it each time their plan takes much memory
    sums = [F.sum("known").alias("known"), F.sum("blocked").alias("blocked")]
    everywhere = tree.agg((F.coalesce(F.sum("blocked"), F.lit(0)) / F.greatest(F.sum("known"), F.lit(1))).alias("share"))
    hosts = tree.groupBy("host").agg(*sums).crossJoin(F.broadcast(everywhere))  # one row
    hosts = hosts.select("host", ((F.col("blocked") + smoothing * F.col("share")) / (F.col("known") + smoothing)).alias("host_share"))
    branches = tree.groupBy("host", *names).agg(*sums).join(hosts, "host")
    error = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) / F.greatest("known", F.lit(1)))
    merged = F.abs(F.col("blocked") / F.col("known") - F.col("host_share")) <= alike * error
    share = (F.col("blocked") + smoothing * F.col("host_share")) / (F.col("known") + smoothing)
    branches = branches.where("known > 0").select(
        "host", *names,
        F.when(merged, F.concat("host", F.lit("/**"))).otherwise(F.rtrim(F.concat_ws("/", "host", *names), F.lit("/"))).alias("template"),
        F.when(F.when(merged, F.col("host_share")).otherwise(share) > 0.5, "block").otherwise("allow").alias("learned"),
    )
    own = [f"own{i}" for i in range(_LEVELS)]
    judged = tree.join(branches, ["host", *names], "left").select("host", *own, "template", "learned")
    for depth in range(_LEVELS, 0, -1):
        start = own[:depth]
        votes = tree.groupBy("host", *start).agg(*sums).where("known > 0").groupBy(*start).agg(
            F.count("*").alias("hosts"), F.avg(F.col("blocked") / F.col("known")).alias("mean"))
        votes = votes.crossJoin(F.broadcast(everywhere)).withColumn("hosts", F.col("hosts") + smoothing).withColumn(
            "mean", (F.col("mean") * (F.col("hosts") - smoothing) + smoothing * F.col("share")) / F.col("hosts"))
        clear = F.col("mean") - alike * F.sqrt(F.col("mean") * (1 - F.col("mean")) / F.col("hosts")) > 0.5
        path = F.rtrim(F.concat_ws("/", F.lit("*"), *start), F.lit("/"))
        votes = votes.select(
            *start, (path if depth == _LEVELS else F.concat(path, F.lit("/**"))).alias("elsewhere"),
            F.when(clear, "block").otherwise("allow").alias("voted"))
        judged = judged.join(votes, start, "left").select(
            "host", *own, F.coalesce("template", "elsewhere").alias("template"), F.coalesce("learned", "voted").alias("learned"))
    judged = judged.select(
        "host", *(F.col(o).alias(n) for o, n in zip(own, names, strict=True)),
        F.coalesce("template", F.lit("**")).alias("template"), F.coalesce("learned", F.lit("allow")).alias("learned"))
    return read.join(judged, ["host", *names]).select(
        "page_id", "host", "path", "rule", F.coalesce("said", "learned").alias("verdict"), "template"
    )
