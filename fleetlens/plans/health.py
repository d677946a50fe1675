"""Fleet health: every check for every database collection, and the verdicts a monitor receives.

The per-check functions here (``tablespace_usage(spark, root)`` ...) read the
landed tables under ``root`` and return that check's detail rows.
``fleet_health_report`` gives one verdict per collection and check; all thirty
checks are worked out together, in one pass over the exports (see
:mod:`fleetlens.operators.fleet_checks`).
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.status import status_name
from fleetlens.operators.checks import performance as perf
from fleetlens.operators.checks import replication as repl
from fleetlens.operators.checks import sessions as sess
from fleetlens.operators.checks import storage as stor
from fleetlens.operators import alerts, capacity, fleet_checks
from fleetlens.operators import verdicts as vd
from fleetlens.session import materialize, scratch_path
from fleetlens.sources.increments import OffsetStore
from fleetlens.sources.late_exports import LINE, checked_exports
from fleetlens.sources.tables import Tables
from fleetlens.sources.views import MonitoringViews, read_relation as read_view_relation, unusable_rows

K = ["db_id", "snapshot_ts"]


class HealthInputs:
    """The tables the checks read: collections, sessions, repository counters and typed views."""

    def __init__(self, collections: DataFrame, sessions: DataFrame, awr: DataFrame, view_rows: DataFrame):
        self.collections = collections
        self.sessions = sessions
        self.awr = awr
        self.view_rows = view_rows
        self.views = MonitoringViews(view_rows)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "HealthInputs":
        t = Tables(spark, root)
        return cls(t.db_collections, t.db_sessions, t.db_awr_stats, t.db_view_rows)

    def undo_settings(self) -> DataFrame:
        """Undo tablespace name, retention and block size per collection (lowest instance)."""
        p = self.views.parameters(["undo_tablespace", "undo_retention", "db_block_size"])
        return p.select(*K, "undo_tablespace",
                        F.col("undo_retention").try_cast("decimal(38,0)").alias("undo_retention"),
                        F.col("db_block_size").try_cast("decimal(38,0)").alias("db_block_size"))


@dataclass(frozen=True)
class CheckSpec:
    """How to get one check's detail rows, and how they are sorted."""

    name: str
    build: Callable[[HealthInputs], DataFrame]
    order: tuple = ()  # column names, "-name" for descending


CHECKS: list[CheckSpec] = [
    CheckSpec("tablespace_usage",
              lambda i: stor.tablespace_usage(i.views["dba_data_files"], i.views["dba_free_space"], 80, 90),
              ("db_id", "snapshot_ts", "-util_pct", "tablespace_name")),
    CheckSpec("tablespace_size",
              lambda i: stor.tablespace_size(i.views["dba_data_files"], i.views["dba_free_space"], 1),
              ("db_id", "snapshot_ts", "-used_gb", "tablespace_name")),
    CheckSpec("diskgroup_usage", lambda i: stor.diskgroup_usage(i.views["v$asm_diskgroup"], 80, 90)),
    CheckSpec("recovery_area_usage", lambda i: stor.recovery_area_usage(i.views["v$recovery_area_usage"], 80, 90)),
    CheckSpec("archive_dest_usage",
              lambda i: stor.archive_dest_usage(i.views["v$archive_dest"], i.views["v$recovery_file_dest"],
                                                i.views["v$asm_diskgroup"], 80, 90)),
    CheckSpec("archive_volume", lambda i: stor.archive_volume(i.collections, i.views["v$archived_log"], 200, 100)),
    CheckSpec("session_waits", lambda i: sess.session_waits(i.sessions, 5, 10, 240)),
    CheckSpec("session_capacity",
              lambda i: sess.session_capacity(i.sessions, i.views.parameter("sessions"), 80, 90)),
    CheckSpec("process_capacity",
              lambda i: sess.process_capacity(i.views["gv$process"], i.views.parameter("processes"), 80, 90)),
    CheckSpec("long_transactions",
              lambda i: sess.long_transactions(i.views["gv$transaction"], i.sessions,
                                               i.views.parameter("db_block_size"))),
    CheckSpec("daily_commits", lambda i: sess.daily_commits(i.collections, i.awr)),
    CheckSpec("long_op_histogram", lambda i: sess.long_op_histogram(i.views["gv$session_longops"])),
    CheckSpec("undo_health",
              lambda i: sess.undo_health(i.views["v$undostat"], i.views["dba_data_files"],
                                         i.views.parameter("undo_tablespace", per_instance=False))),
    CheckSpec("undo_sizing",
              lambda i: sess.undo_sizing(i.views["v$undostat"], i.views["dba_data_files"], i.undo_settings())),
    CheckSpec("account_changes", lambda i: perf.account_changes(i.views["t_hist_user_state"])),
    CheckSpec("cache_hit_ratios",
              lambda i: perf.cache_hit_ratios(i.views["gv$sysstat"], i.views["gv$librarycache"],
                                              i.views["gv$rowcache"], i.views["gv$pgastat"], i.views["gv$latch"],
                                              90, 80)),
    CheckSpec("db_time_load", lambda i: perf.db_time_load(i.collections, i.awr, 2)),
    CheckSpec("recent_restarts", lambda i: perf.recent_restarts(i.views["gv$instance"], 3600)),
    CheckSpec("active_sessions", lambda i: perf.active_sessions(i.views["gv$sysmetric"])),
    CheckSpec("redo_rate", lambda i: perf.redo_rate(i.views["gv$sysmetric"])),
    CheckSpec("logical_read_rate", lambda i: perf.logical_read_rate(i.views["gv$sysmetric"])),
    CheckSpec("physical_read_rate", lambda i: perf.physical_read_rate(i.views["gv$sysmetric"])),
    CheckSpec("physical_write_rate", lambda i: perf.physical_write_rate(i.views["gv$sysmetric"])),
    CheckSpec("wait_class_time",
              lambda i: perf.wait_class_time(i.views["v$waitclassmetric"], i.views["v$system_wait_class"])),
    CheckSpec("archive_gaps", lambda i: repl.archive_gaps(i.collections, i.views["v$archive_gap"])),
    CheckSpec("apply_lag",
              lambda i: repl.apply_lag(i.views["v$archive_dest"], i.views["v$database"], i.views["scn_time"],
                                       300, 900)),
    CheckSpec("standby_dest_health", lambda i: repl.standby_dest_health(i.views["v$archive_dest_status"])),
    CheckSpec("shipping_process_health",
              lambda i: repl.shipping_process_health(i.views["v$managed_standby"])),
    CheckSpec("apply_process_health",
              lambda i: repl.apply_process_health(i.collections, i.views["v$managed_standby"])),
    CheckSpec("config_drift",
              lambda i: repl.config_drift(i.views["v$database"], i.views["v$archive_dest_status"])),
]

_BY_NAME = {c.name: c for c in CHECKS}


def check_details(inputs: HealthInputs, name: str) -> DataFrame:
    return _BY_NAME[name].build(inputs)


def _ordered(name: str, df: DataFrame) -> DataFrame:
    spec = _BY_NAME[name]
    cols = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in spec.order]
    return df.orderBy(*cols) if cols else df


def _query(name: str, spark: SparkSession, root: str) -> DataFrame:
    return _ordered(name, check_details(HealthInputs.from_root(spark, root), name))


# One function per check, each reading the landed tables under ``root``.
def tablespace_usage(spark, root): return _query("tablespace_usage", spark, root)
def tablespace_size(spark, root): return _query("tablespace_size", spark, root)
def diskgroup_usage(spark, root): return _query("diskgroup_usage", spark, root)
def recovery_area_usage(spark, root): return _query("recovery_area_usage", spark, root)
def archive_dest_usage(spark, root): return _query("archive_dest_usage", spark, root)
def archive_volume(spark, root): return _query("archive_volume", spark, root)
def session_waits(spark, root): return _query("session_waits", spark, root)
def wait_class_sessions(spark, root):
    return sess.wait_class_sessions(Tables(spark, root).db_sessions, 5, 10)
def session_capacity(spark, root): return _query("session_capacity", spark, root)
def process_capacity(spark, root): return _query("process_capacity", spark, root)
def long_transactions(spark, root): return _query("long_transactions", spark, root)
def daily_commits(spark, root): return _query("daily_commits", spark, root)
def long_op_histogram(spark, root): return _query("long_op_histogram", spark, root)
def undo_health(spark, root): return _query("undo_health", spark, root)
def undo_sizing(spark, root): return _query("undo_sizing", spark, root)
def account_changes(spark, root): return _query("account_changes", spark, root)
def cache_hit_ratios(spark, root): return _query("cache_hit_ratios", spark, root)
def db_time_load(spark, root): return _query("db_time_load", spark, root)
def recent_restarts(spark, root): return _query("recent_restarts", spark, root)
def active_sessions(spark, root): return _query("active_sessions", spark, root)
def redo_rate(spark, root): return _query("redo_rate", spark, root)
def logical_read_rate(spark, root): return _query("logical_read_rate", spark, root)
def physical_read_rate(spark, root): return _query("physical_read_rate", spark, root)
def physical_write_rate(spark, root): return _query("physical_write_rate", spark, root)
def wait_class_time(spark, root): return _query("wait_class_time", spark, root)
def archive_gaps(spark, root): return _query("archive_gaps", spark, root)
def apply_lag(spark, root): return _query("apply_lag", spark, root)
def standby_dest_health(spark, root): return _query("standby_dest_health", spark, root)
def shipping_process_health(spark, root): return _query("shipping_process_health", spark, root)
def apply_process_health(spark, root): return _query("apply_process_health", spark, root)
def config_drift(spark, root): return _query("config_drift", spark, root)


# ---------------------------------------------------------------------------
# Verdicts.

def fleet_verdicts(inputs: HealthInputs, limits: DataFrame | None = None) -> DataFrame:
    """One verdict per collection and check, with its detail rows as the array ``details``.

    ``limits`` are the databases' own limits (``db_limits``); without them the defaults hold.
    """
    rows = fleet_checks.collection_rows(inputs.collections, inputs.sessions, inputs.view_rows,
                                        check_details(inputs, "daily_commits"), check_details(inputs, "db_time_load"), limits)
    return fleet_checks.fleet_verdicts(rows)


def _report(spark: SparkSession, root: str) -> DataFrame:
    return fleet_verdicts(HealthInputs.from_root(spark, root)).drop("details")


def fleet_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the fleet's verdicts and their detail rows, and return the verdicts as a monitor receives them."""
    paths = run_fleet_health(spark, root, scratch_path(spark, "fleet-health"))
    return spark.read.schema(f"{VERDICTS}, snapshot_day date").parquet(paths["verdicts"]).drop("snapshot_day")


def fleet_limits_report(spark: SparkSession, root: str) -> DataFrame:
    """The fleet's verdicts under each database's own limits and CPU count, as they held at each collection."""
    verdicts = fleet_verdicts(HealthInputs.from_root(spark, root), Tables(spark, root).db_limits)
    return verdicts.select(*K, "check", "status", "n_rows")


def worst_over_checks(report: DataFrame) -> DataFrame:
    """One overall state per collection from its per-check verdicts."""
    agg = report.groupBy(*K).agg(
        F.max("status_code").alias("status_code"),
        F.count_if(F.col("status") == "CRITICAL").alias("n_critical"),
        F.count_if(F.col("status") == "WARNING").alias("n_warning"),
        F.collect_list(F.struct("status_code", "check")).alias("verdicts"))
    worst = F.array_sort(F.array_distinct(F.transform(
        F.filter("verdicts", lambda v: (v["status_code"] == F.col("status_code")) & (v["status_code"] > 0)),
        lambda v: v["check"])))
    return agg.select(*K, status_name(F.col("status_code")).alias("status"),
                      F.col("status_code").cast("int").alias("status_code"),
                      "n_critical", "n_warning", worst.alias("worst_checks"))


def fleet_worst_status(spark: SparkSession, root: str) -> DataFrame:
    """The worst verdict over all checks, per collection."""
    return worst_over_checks(_report(spark, root))


def worst_status(spark: SparkSession, root: str) -> DataFrame:
    """Worst state of the session-waits check per collection, with row counts."""
    return vd.worst_status(check_details(HealthInputs.from_root(spark, root), "session_waits"), K)


def render_report(spark: SparkSession, root: str) -> DataFrame:
    """Tablespace usage folded into a message and performance data per collection, with values and thresholds."""
    used, usage = check_details(HealthInputs.from_root(spark, root), "tablespace_usage"), F.col("util_pct").cast("string")
    return vd.render_report(used, K, label=F.concat("tablespace_name", F.lit(" is "), usage, F.lit("% full")),
                            perf=vd.perf_pairs((F.col("tablespace_name"), F.concat(usage, F.lit("%;80;90")))),
                            check="tablespace_usage")


def complete_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the collections and checks that produced no detail rows."""
    return _report(spark, root).filter(F.col("n_rows") == 0).select(*K, "check", "status", "message")


def storage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert lines for tablespaces and disk groups, with how full and how large each is."""
    inputs = HealthInputs.from_root(spark, root)
    spaces = alerts.usage_alerts(check_details(inputs, "tablespace_usage"), inputs.collections, "tablespace_usage",
                                 "Tablespace", "tablespace_name", "total_mb", "MB")
    groups = alerts.usage_alerts(check_details(inputs, "diskgroup_usage"), inputs.collections, "diskgroup_usage",
                                 "Disk group", "name", "total_gb", "GB")
    return spaces.unionByName(groups)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each check of each database was not OK, and how bad it got."""
    return alerts.incidents(_report(spark, root))


def tablespace_growth(spark: SparkSession, root: str) -> DataFrame:
    """How fast each tablespace grew over its database's last week of collections."""
    return capacity.tablespace_growth(Tables(spark, root).db_view_rows)


def grade(spark: SparkSession, root: str) -> DataFrame:
    """Two-level grading in both directions over fleet measures.

    Session use per instance is high-is-bad (80/90); cache hit percentages are
    low-is-bad (90/80).
    """
    inputs = HealthInputs.from_root(spark, root)
    cap = sess.session_capacity(inputs.sessions, inputs.views.parameter("sessions")).select(
        *K, "inst_id", F.lit("session_pct").alias("measure"), F.col("used_pct").alias("value"))
    hits = check_details(inputs, "cache_hit_ratios").select(
        *K, "inst_id", F.concat(F.col("ratio"), F.lit("_hit_pct")).alias("measure"), F.col("hit_pct").alias("value"))
    high = vd.grade(cap.withColumn("direction", F.lit("high_is_bad"))
                    .withColumn("warn", F.lit(80.0)).withColumn("crit", F.lit(90.0)),
                    "value", "warn", "crit", high_is_bad=True)
    low = vd.grade(hits.withColumn("direction", F.lit("low_is_bad"))
                   .withColumn("warn", F.lit(90.0)).withColumn("crit", F.lit(80.0)),
                   "value", "warn", "crit", high_is_bad=False)
    return high.unionByName(low)


def read_relation(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed data-file rows of known collections and, apart from them, what can't be used; return the rows."""
    t, out = Tables(spark, root), scratch_path(spark, "data-files")
    rows, unusable = read_view_relation(t.db_view_rows, t.db_collections, "dba_data_files")
    unusable.write.parquet(os.path.join(out, "quarantine"))
    rows.write.parquet(os.path.join(out, "rows"))
    return spark.read.schema(rows.schema).parquet(os.path.join(out, "rows"))


def session_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The users and wait events that held the most active sessions of each database and hour."""
    return sess.session_hotspots(Tables(spark, root).db_sessions)


def late_export_intake(spark: SparkSession, root: str) -> DataFrame:
    """Take in the exports that arrived late, and return what became of each line."""
    paths = run_late_export_intake(spark, root, scratch_path(spark, "late-exports"))
    return spark.read.parquet(paths["checked"]).select(*LINE, "view_name", "reason", "field")


# ---------------------------------------------------------------------------
# Stored jobs.

def run_late_export_intake(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Store the landed exports together with the usable late ones, and the others in a quarantine.

    Layout under ``out``: ``view_rows/`` (in the form of the landed exports,
    which stay as they are), ``quarantine/`` (lines as delivered, with the
    reason) and ``checked/`` (every line). Reruns overwrite each folder.
    """
    t = Tables(spark, root)
    paths = {name: os.path.join(out, name) for name in ("checked", "view_rows", "quarantine")}
    checked_exports(t.db_late_exports, t.db_collections, t.db_view_rows).write.mode("overwrite").parquet(paths["checked"])
    checked = spark.read.parquet(paths["checked"])
    usable = checked.filter(F.col("reason").isNull()).select(*t.db_view_rows.columns)
    t.db_view_rows.unionByName(usable).write.mode("overwrite").parquet(paths["view_rows"])
    checked.filter(F.col("reason").isNotNull()).drop("fields").write.mode("overwrite").parquet(paths["quarantine"])
    return paths


VERDICTS = ("db_id bigint, snapshot_ts timestamp_ntz, check string, status string, status_code int, n_rows bigint, "
            "message string, perfdata string")
PUBLISH_OFFSETS = "db_id bigint, last_snapshot_ts timestamp_ntz"


def fleet_health_increment(spark: SparkSession, root: str) -> DataFrame:
    """Publish the verdicts newer than the landed offsets, and return them as published."""
    out = scratch_path(spark, "health-increment")
    path = run_fleet_health_increment(spark, root, out)
    return spark.read.parquet(path)


def run_fleet_health_increment(spark: SparkSession, root: str, out: str) -> str:
    """Verdicts of the collections that no earlier run published; returns the folder this run wrote.

    The first run starts from the landed offsets, later ones from those stored
    under ``out/state``. They advance only once the verdicts are written, so a
    run that broke off is simply repeated. Exports and sessions are read for the
    new collections alone; the repository counters stay whole for the
    checks that look back.
    """
    t = Tables(spark, root)
    store = OffsetStore(spark, os.path.join(out, "state"), PUBLISH_OFFSETS)
    version = store.version
    offsets = store.offsets() if version else t.db_publish_offsets
    fresh = materialize(t.db_collections.join(offsets, "db_id", "left").filter(
        F.col("last_snapshot_ts").isNull() | (F.col("snapshot_ts") > F.col("last_snapshot_ts")))
        .select(*t.db_collections.columns))
    verdicts = fleet_verdicts(HealthInputs(fresh, t.db_sessions.join(fresh, K, "left_semi"), t.db_awr_stats,
                                           t.db_view_rows.join(fresh, K, "left_semi"))).drop("details")
    path = os.path.join(out, "verdicts", f"version={version + 1}")
    verdicts.write.mode("overwrite").parquet(path)
    newest = fresh.groupBy("db_id").agg(F.max("snapshot_ts").alias("last_snapshot_ts"))
    store.commit(offsets.unionByName(newest).groupBy("db_id").agg(F.max("last_snapshot_ts").alias("last_snapshot_ts")))
    return path


def run_fleet_health(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Store the fleet's verdicts, the detail rows behind them and the exported values that can't be used.

    Layout under ``out``: ``verdicts/`` (one row per collection and check,
    partitioned by snapshot day), ``details/`` (partitioned by check; each row
    has its state and what it measured) and ``quarantine/``. Reruns overwrite
    each folder.
    """
    t = Tables(spark, root)
    paths = {name: os.path.join(out, name) for name in ("verdicts", "details", "quarantine")}
    (fleet_verdicts(HealthInputs.from_root(spark, root)).withColumn("snapshot_day", F.to_date("snapshot_ts"))
     .hint("rebalance", F.col("snapshot_day")).write.mode("overwrite").partitionBy("snapshot_day").parquet(paths["verdicts"]))
    stored = spark.read.parquet(paths["verdicts"]).select(*K, "check", F.inline("details"))
    (stored.select(*K, "check", status_name(F.col("code")).alias("status"), "values").hint("rebalance", F.col("check"))
     .write.mode("overwrite").partitionBy("check").parquet(paths["details"]))
    unusable_rows(t.db_view_rows, t.db_collections).write.mode("overwrite").parquet(paths["quarantine"])
    return paths
