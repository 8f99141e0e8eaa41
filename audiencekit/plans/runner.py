"""Executing campaign plans: materialize once, derive every write, commit, then release the emails.

Layout under a state folder (shared storage, e.g. below spark.checkpoint.dir):

* ``runs/<run_id>/<campaign>/<part>``  the materialized plan (jobs, log
  changes, payloads, voucher rows) and ``runs/<run_id>/_materialized``, which
  also records how many commits the plan has seen;
* ``tables/<table>/<run_id>``  the rows that a run adds to a state table, and
  ``tables/<table>/<run_id>_replaced`` the keys of rows that these replace;
* ``outbox/queue_name=.../run_id=...``  payloads, with ``outbox/_commits``;
* ``reports/<run_id>``  the run summary;
* ``_claims/<number>`` and ``_commits/<run_id>``  the order of the runs.

A state table is its base file plus the folders of all commits, in order, so a
run that issues ten vouchers writes ten rows. ``compact`` rewrites the tables
once there are many folders.

Runs can plan at the same time, but each commit number belongs to one run. A
run that finishes leaves out the emails that runs committed since its planning
have sent, takes its number, and releases its emails after the commit. Every
write goes to a run-specific path in overwrite mode, so a run stopped part-way
is finished by ``resume_run`` from its materialized copy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.config import CampaignConfig, RunClock
from audiencekit.operators.profiles import live_status
from audiencekit.operators.vouchers import changed_scopes, check_new_ids
from audiencekit.plans.campaigns import BUILDERS, CampaignPlan
from audiencekit.plans.context import Snapshot
from audiencekit.plans.reports import run_summary
from audiencekit.session import write_and_read
from audiencekit.sources.ledger import log_failed_update, log_queued_merge, log_skipped_merge
from audiencekit.sources.outbox import marker_exists, path_exists, release_payloads, write_payloads
from audiencekit.sources.tables import SCHEMAS, Tables, load_tables, schema_of

# State tables and the columns that tell which rows a run replaces.
STATE_TABLES = {
    "delivery_logs": ["job_id", "attempt"],
    "vouchers": ["id"],
    "voucher_rules": ["voucher_id", "rule_type"],
    "voucher_pricing_aliases": ["voucher_id"],
}
PARTS = ("jobs", "queued", "skipped", "payloads", "new_vouchers", "new_rules", "aliases", "scope_changes")
PART_SCHEMAS = {
    "queued": "job_id string, attempt int, user_id string, feature string, reference_id string, queue_name string, "
              "to_email string, template_id string, subject string, action_url string, metadata string",
    "skipped": "job_id string, user_id string, feature string, reference_id string, skip_reason string",
    "new_vouchers": SCHEMAS["vouchers"],
    "new_rules": "voucher_id bigint, seq int, rule_type string, rule_value string, rule_operator string, "
                 "created_at timestamp_ntz, updated_at timestamp_ntz",
    "aliases": "voucher_id bigint, pricing_voucher_id bigint, alias_mode string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "scope_changes": "voucher_id bigint, rule_value string, created boolean",
}


class RunStopped(RuntimeError):
    """Raised when a run is deliberately stopped after a step (for drills)."""


COMMIT_SCHEMA = "run_id string, number int, committed_at string, tables string"


class StateStore:
    """Base tables (read-only input) plus the changes of committed runs."""

    def __init__(self, spark: SparkSession, base_dir: str, state_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.state_dir = state_dir.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.state_dir, *parts])

    def commits(self) -> list:
        """One row per committed run, oldest first. A missing folder means none; an unreadable record is an error."""
        if not path_exists(self.spark, self.path("_commits")):
            return []
        records = self.spark.read.schema(COMMIT_SCHEMA).option("mode", "FAILFAST").json(self.path("_commits", "*"))
        return records.orderBy("number").collect()

    def commit(self, run_id: str, number: int, changes: dict[str, dict[str, str]]) -> None:
        """Record the folders with a run's changes: rows, replaced (keys) or whole (a compacted table), by table."""
        record = (run_id, number, datetime.now(timezone.utc).isoformat(), json.dumps(changes))
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").json(self.path("_commits", run_id))

    def claim(self, number: int, run_id: str) -> bool:
        """Take a commit number for this run unless another has it, so that no two runs commit on the same state.

        Creating the file is atomic. A run that stopped between its claim and
        its commit keeps the number, and resuming it goes on.
        """
        jvm, path = self.spark._jvm, self.path("_claims", f"{number:09d}")
        where = jvm.org.apache.hadoop.fs.Path(path)
        store = where.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(where):
            try:
                out = store.create(where, False)
                out.write(bytearray(run_id.encode()))
                out.close()
            except Py4JJavaError:
                if not store.exists(where):
                    raise
        owner = self.spark.read.text(path).first()
        return owner is not None and owner["value"] == run_id

    def added(self, table: str, commits: list) -> DataFrame:
        """The rows that the given commits added to a table."""
        paths = [c["rows"] for c in (json.loads(row["tables"]).get(table, {}) for row in commits) if "rows" in c]
        read = self.spark.read.schema(schema_of(table))
        return read.parquet(*paths) if paths else self.spark.createDataFrame([], schema_of(table))

    def tables(self, commits: list | None = None) -> Tables:
        """All tables as the given commits (by default all) left them."""
        base = load_tables(self.spark, self.base_dir)
        commits = self.commits() if commits is None else commits
        return base.replace(**{table: self._current(table, getattr(base, table), commits) for table in STATE_TABLES})

    def _current(self, table: str, rows: DataFrame, commits: list) -> DataFrame:
        waiting = []
        for commit in commits:
            change = json.loads(commit["tables"]).get(table, {})
            if "whole" in change:
                rows, waiting = self.spark.read.schema(schema_of(table)).parquet(change["whole"]), []
            if "replaced" in change:
                keys = STATE_TABLES[table]
                if waiting:
                    rows, waiting = rows.unionByName(self.added(table, waiting)), []
                rows = rows.join(self.spark.read.parquet(change["replaced"]).select(keys), keys, "left_anti").select(rows.columns)
            if "rows" in change:
                waiting.append(commit)
        return rows.unionByName(self.added(table, waiting)) if waiting else rows

    def committed(self, run_id: str) -> bool:
        return marker_exists(self.spark, self.path("_commits", run_id))


def append(store: StateStore, run_id: str, table: str, rows_of: Callable[[Tables], DataFrame]) -> DataFrame:
    """Add the rows that ``rows_of`` derives from the current state to a state table, and return them as written.

    They may have more columns, which are stored with them but aren't part of the table.
    """
    while True:
        commits, path = store.commits(), store.path("tables", table, run_id)
        if not store.committed(run_id):
            rows_of(store.tables(commits)).write.mode("overwrite").parquet(path)
            if store.claim(len(commits), run_id):
                store.commit(run_id, len(commits), {table: {"rows": path}})
            elif len(store.commits()) == len(commits):
                raise RuntimeError(f"another run is committing; repeat {run_id} after it")
            else:
                continue
        return store.spark.read.parquet(path)


def compact(store: StateStore) -> None:
    """Write each state table in one piece, so that readers needn't merge the folders of many runs."""
    commits, run_id = store.commits(), f"compact-{uuid.uuid4().hex}"
    tables, whole = store.tables(commits), {}
    for table in STATE_TABLES:
        path = store.path("tables", table, run_id)
        getattr(tables, table).write.mode("overwrite").parquet(path)
        whole[table] = {"whole": path}
    if not store.claim(len(commits), run_id):
        raise RuntimeError("a run was committed meanwhile; compact again")
    store.commit(run_id, len(commits), whole)


def _empty(spark: SparkSession, part: str) -> DataFrame:
    return spark.createDataFrame([], PART_SCHEMAS[part])


def materialize(store: StateStore, plans: list[CampaignPlan], run_id: str, seen: int) -> None:
    """Write each plan's parts once; later steps read only these copies. ``seen`` is the number of commits behind the plans."""
    marker = store.path("runs", run_id, "_materialized")
    if marker_exists(store.spark, marker):
        return
    parts = [(p.campaign, name, getattr(p, name)) for p in plans for name in PARTS if getattr(p, name) is not None]
    # Most parts are small, so their jobs run side by side.
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda part: part[2].write.mode("overwrite").parquet(store.path("runs", run_id, *part[:2])), parts))
    meta = {"plans": [{"campaign": p.campaign, "feature": p.feature, "weekday_skipped": p.weekday_skipped} for p in plans],
            "seen": seen}
    store.spark.createDataFrame([(run_id, json.dumps(meta))], "run_id string, meta string").coalesce(1) \
        .write.mode("overwrite").json(marker)


def _read_part(store: StateStore, run_id: str, campaign: str, part: str) -> DataFrame | None:
    path = store.path("runs", run_id, campaign, part)
    return store.spark.read.parquet(path) if path_exists(store.spark, path) else None


def _union(frames: list[DataFrame | None], part: str, spark: SparkSession) -> DataFrame:
    out = None
    for f in frames:
        if f is None:
            continue
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out if out is not None else _empty(spark, part)


def _side_by_side(*steps: Callable[[], None]) -> None:
    """Run steps that don't need each other at the same time. Most write little, so one after the other they mostly wait."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(s) for s in steps]:
            step.result()


def finish_run(store: StateStore, run_id: str, as_of: datetime, stop_after: str | None = None) -> None:
    """Apply the changes of the materialized run to the current state, commit, and release its emails.

    The state is that of now, not of when the run was planned. Customers who
    got an email of the same campaign from a run committed since then are left
    out, and vouchers that exist by now are not issued again.
    """
    spark = store.spark
    meta = json.loads(spark.read.json(store.path("runs", run_id, "_materialized")).first()["meta"])
    commits = store.commits()
    old, later = store.tables(commits), commits[meta["seen"]:]
    campaigns = [m["campaign"] for m in meta["plans"]]
    changes: dict[str, dict[str, str]] = {}

    places = [(c, name) for c in campaigns for name in PARTS if name != "jobs"]
    with ThreadPoolExecutor(8) as pool:
        found = dict(zip(places, pool.map(lambda at: _read_part(store, run_id, *at), places)))

    def parts(name: str) -> DataFrame:
        return _union([found[c, name] for c in campaigns], name, spark)

    def put(table: str, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        changes[table] = {"rows": store.path("tables", table, run_id)}
        rows.select(*schema_of(table).names).write.mode("overwrite").parquet(changes[table]["rows"])
        if replaced is not None:
            changes[table]["replaced"] = f"{changes[table]['rows']}_replaced"
            replaced.write.mode("overwrite").parquet(changes[table]["replaced"])

    def staged(rows: DataFrame, name: str) -> DataFrame:
        return write_and_read(rows, store.path("runs", run_id, "_finish", name))

    new, rules, links = parts("new_vouchers"), parts("new_rules"), parts("aliases")
    if later:
        known = staged(new.join(store.added("vouchers", later).select("code"), "code", "left_semi").select(F.col("id").alias("voucher_id")), "known")
        new = new.join(known.withColumnRenamed("voucher_id", "id"), "id", "left_anti")
        rules, links = rules.join(known, "voucher_id", "left_anti"), links.join(known, "voucher_id", "left_anti")
        check_new_ids(new, store.added("vouchers", later))
    if stop_after == "vouchers":
        put("vouchers", new)
        raise RunStopped("stopped after vouchers")

    def put_rules() -> None:
        scopes = staged(changed_scopes(old.voucher_rules, parts("scope_changes"), as_of), "scopes")
        put("voucher_rules", rules.drop("seq").unionByName(scopes), scopes.select("voucher_id", "rule_type") if scopes.take(1) else None)

    _side_by_side(lambda: put("vouchers", new), put_rules, lambda: put("voucher_pricing_aliases", links))
    if stop_after == "rules":
        raise RunStopped("stopped after rules")

    if not store.claim(len(commits), run_id):
        if len(store.commits()) == len(commits):
            raise RuntimeError(f"another run is committing; resume run {run_id} after it")
        return finish_run(store, run_id, as_of, stop_after)  # on the state that the other run left

    # From here on, no other run can change the state.
    sent = None
    if later:
        live = store.added("delivery_logs", later).filter(live_status() & F.col("user_id").isNotNull())
        users = live.select(F.col("user_id").cast("string").alias("user_id"), "feature")
        sent = staged(parts("queued").join(users, ["user_id", "feature"], "left_semi").select("job_id"), "sent")

    def unsent(rows: DataFrame) -> DataFrame:
        return rows if sent is None else rows.join(sent, "job_id", "left_anti").select(*rows.columns)

    queued, skipped = unsent(parts("queued")), parts("skipped")
    failures = spark.createDataFrame([], "job_id string, attempt int, reason string")
    errors: dict[str, str] = {}

    def publish(campaign: str) -> None:
        p = found[campaign, "payloads"]
        if p is None or p.schema["fields"].dataType.simpleString() == "struct<x:int>":
            return
        try:
            write_payloads(unsent(p), run_id, store.path("outbox"))
        except Exception as exc:
            # A failed publish marks the campaign's queued jobs failed, which
            # lifts their cooldown for the next run.
            errors[campaign] = f"publish failed: {type(exc).__name__}"

    _side_by_side(*[partial(publish, c) for c in campaigns])
    for c in errors:
        if found[c, "queued"] is not None:
            failures = failures.unionByName(unsent(found[c, "queued"]).select(
                "job_id", F.lit(1).alias("attempt"), F.lit(errors[c]).alias("reason")))
    if stop_after == "outbox":
        raise RunStopped("stopped after outbox")

    # Only log rows of this run's own jobs can change.
    own = queued.select("job_id").unionByName(skipped.select("job_id")).withColumn("attempt", F.lit(1))

    def put_log() -> None:
        touched = staged(old.delivery_logs.join(own, ["job_id", "attempt"], "left_semi").select(*old.delivery_logs.columns), "touched")
        log = log_failed_update(log_skipped_merge(log_queued_merge(touched, queued, as_of), skipped, as_of), failures, as_of)
        put("delivery_logs", log, touched.select("job_id", "attempt") if touched.take(1) else None)

    runs = spark.createDataFrame([(m["campaign"], run_id, bool(m["weekday_skipped"]), errors.get(m["campaign"])) for m in meta["plans"]],
                                 "campaign string, run_id string, weekday_skipped boolean, error string")
    features = spark.createDataFrame([(m["campaign"], m["feature"]) for m in meta["plans"]], "campaign string, feature string")
    outcomes = queued.select("feature", "job_id", F.lit("queued").alias("outcome")).unionByName(
        skipped.select("feature", "job_id", F.lit("skipped").alias("outcome")))
    outcomes = outcomes.unionByName(failures.join(queued.select("job_id", "feature"), "job_id").select("feature", "job_id", F.lit("failed").alias("outcome")))
    summary = run_summary(runs, outcomes.join(features, "feature").withColumn("run_id", F.lit(run_id)))
    _side_by_side(put_log, lambda: summary.write.mode("overwrite").parquet(store.path("reports", run_id)))
    store.commit(run_id, len(commits), changes)
    release_payloads(spark, run_id, store.path("outbox"))


def _release_last(store: StateStore) -> None:
    """Release the emails of the newest commit if its run stopped before it could."""
    commits = store.commits()
    if commits and not marker_exists(store.spark, store.path("outbox", "_commits", commits[-1]["run_id"])):
        release_payloads(store.spark, commits[-1]["run_id"], store.path("outbox"))


def _planned(snap: Snapshot, campaigns: list[str], config: CampaignConfig) -> list[CampaignPlan]:
    """The plans of all campaigns. Most of their jobs are small, so several campaigns are planned side by side."""
    if len(campaigns) > 1:
        snap.prepare()
    with ThreadPoolExecutor(len(campaigns)) as pool:
        return list(pool.map(lambda c: BUILDERS[c](snap, config), campaigns))


def run_campaigns(store: StateStore, campaigns: list[str], as_of: str | datetime, config: CampaignConfig,
                  run_id: str | None = None, stop_after: str | None = None,
                  build: Callable[[Snapshot], list[CampaignPlan]] | None = None, history: DataFrame | None = None) -> str:
    """Plan the campaigns on one snapshot, materialize, write state, commit.

    All campaigns of one call see the same input snapshot: none sees log
    rows or vouchers written by another in the same run. ``build`` replaces
    the regular campaign builders (manual cohort runs use it). ``history`` is the
    order history of the tables, if the caller has it already: no run changes it.
    """
    clock = RunClock.of(as_of)
    run_id = run_id or f"{clock.as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    _release_last(store)
    if store.committed(run_id):
        return run_id
    commits = store.commits()
    snap = Snapshot(store.tables(commits), clock, config.links, stage_dir=store.path("runs", run_id, "_stage"))
    if history is not None:
        snap.history = history
    if not marker_exists(store.spark, store.path("runs", run_id, "_materialized")):
        plans = build(snap) if build is not None else _planned(snap, campaigns, config)
        materialize(store, plans, run_id, len(commits))
    finish_run(store, run_id, clock.as_of, stop_after)
    return run_id


def resume_run(store: StateStore, run_id: str, as_of: str | datetime) -> str:
    """Finish a run that stopped after materializing; a committed run is left alone."""
    _release_last(store)
    if not store.committed(run_id):
        finish_run(store, run_id, RunClock.of(as_of).as_of)
    return run_id


def run_jobs(store: StateStore, run_id: str, campaign: str) -> DataFrame:
    return store.spark.read.parquet(store.path("runs", run_id, campaign, "jobs"))


def issued_by_campaign(store: StateStore, run_id: str) -> DataFrame:
    """campaign and new_vouchers: how many vouchers a committed run added to the state, by campaign."""
    own = store.added("vouchers", [c for c in store.commits() if c["run_id"] == run_id]).select("id")
    planned = store.spark.read.parquet(store.path("runs", run_id, "*", "new_vouchers")).select(
        "id", F.element_at(F.split(F.input_file_name(), "/"), -3).alias("campaign"))
    return planned.join(own, "id", "left_semi").groupBy("campaign").agg(F.count(F.lit(1)).alias("new_vouchers"))
