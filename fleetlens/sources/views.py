"""Typed monitoring views from the landed exports.

Collectors land every monitoring view of a database into one long table,
``db_view_rows(db_id, snapshot_ts, view_name, inst_id, fields map<string,string>)``.
This module declares the columns and types of each view and turns the map into
typed columns, keeping a quarantine of values that do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_as, strip_edges

KEY = ["db_id", "snapshot_ts"]

_TS = "timestamp_ntz"
_DEC = "decimal(38,10)"

# Declared columns of each monitoring view, in the view's own column names.
VIEW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dba_data_files": [("tablespace_name", "string"), ("file_id", "bigint"), ("bytes", "bigint"),
                       ("blocks", "bigint")],
    "dba_free_space": [("tablespace_name", "string"), ("bytes", "bigint")],
    "gv$parameter": [("name", "string"), ("value", "string")],
    "gv$instance": [("instance_name", "string"), ("startup_time", _TS), ("status", "string")],
    "gv$process": [("pid", "bigint"), ("program", "string")],
    "gv$sysstat": [("name", "string"), ("value", "decimal(38,0)")],
    "gv$librarycache": [("namespace", "string"), ("pins", "decimal(38,0)"), ("reloads", "decimal(38,0)")],
    "gv$rowcache": [("parameter", "string"), ("gets", "decimal(38,0)"), ("getmisses", "decimal(38,0)")],
    "gv$latch": [("name", "string"), ("gets", "decimal(38,0)"), ("misses", "decimal(38,0)")],
    "gv$pgastat": [("name", "string"), ("value", _DEC), ("unit", "string")],
    "gv$sysmetric": [("metric_name", "string"), ("intsize_csec", "bigint"), ("value", _DEC)],
    "gv$transaction": [("addr", "string"), ("xidusn", "bigint"), ("start_date", _TS), ("used_ublk", "bigint")],
    "gv$session_longops": [("opname", "string"), ("start_time", _TS), ("elapsed_seconds", "bigint")],
    "v$undostat": [("begin_time", _TS), ("undoblks", "bigint"), ("ssolderrcnt", "bigint"),
                   ("nospaceerrcnt", "bigint"), ("maxquerylen", "bigint")],
    "v$waitclassmetric": [("wait_class_no", "bigint"), ("dbtime_in_wait", _DEC)],
    "v$system_wait_class": [("wait_class_no", "bigint"), ("wait_class", "string"), ("total_waits", "bigint")],
    "v$asm_diskgroup": [("name", "string"), ("total_mb", "bigint"), ("free_mb", "bigint"), ("state", "string")],
    "v$recovery_area_usage": [("file_type", "string"), ("percent_space_used", _DEC)],
    "v$recovery_file_dest": [("name", "string"), ("space_limit", "bigint")],
    "v$archive_dest": [("dest_id", "bigint"), ("destination", "string"), ("status", "string"),
                       ("target", "string"), ("archiver", "string"), ("applied_scn", "bigint")],
    "v$archive_dest_status": [("dest_id", "bigint"), ("type", "string"), ("status", "string"),
                              ("error", "string"), ("recovery_mode", "string"), ("database_mode", "string")],
    "v$database": [("current_scn", "bigint"), ("protection_mode", "string"), ("database_role", "string"),
                   ("switchover_status", "string"), ("open_mode", "string")],
    "v$managed_standby": [("process", "string"), ("pid", "string"), ("status", "string"),
                          ("thread_no", "bigint"), ("sequence_no", "bigint")],
    "v$archive_gap": [("thread_no", "bigint"), ("low_sequence_no", "bigint"), ("high_sequence_no", "bigint")],
    "v$archived_log": [("first_time", _TS), ("blocks", "bigint"), ("sequence_no", "bigint")],
    "t_hist_user_state": [("recode_date", _TS), ("new_user", "string"), ("deleted_user", "string"),
                          ("status_changed", "string"), ("near_expiry_date", "string")],
    "scn_time": [("scn", "bigint"), ("scn_ts", _TS)],
}


def _declared(view_name: str, columns):
    if columns is not None:
        return list(columns)
    if view_name not in VIEW_COLUMNS:
        raise KeyError(f"no declared columns for view {view_name!r}")
    return VIEW_COLUMNS[view_name]


def typed_view(view_rows: DataFrame, view_name: str, columns=None) -> DataFrame:
    """All rows of one view as typed columns: ``db_id, snapshot_ts, inst_id, <declared>``.

    Every export row counts (no deduplication). A missing key, a NULL value or
    text that does not parse gives NULL.
    """
    cols = _declared(view_name, columns)
    rows = view_rows.filter(F.col("view_name") == F.lit(view_name))
    return rows.select(
        "db_id", "snapshot_ts", "inst_id",
        *[parse_as(F.col("fields").getItem(name), type_name).alias(name) for name, type_name in cols])


def unusable_rows(view_rows: DataFrame, collections: DataFrame, view_names=None) -> DataFrame:
    """What the exports hold but no check can use, with a reason, in one pass over them.

    That is every value that doesn't parse as its declared type (``not a valid
    value``), and every row of a collection that isn't known (``unknown
    collection``, with the whole row as text). Columns: ``db_id, snapshot_ts,
    inst_id, view_name, field, text, reason``.
    """
    names = list(view_names or VIEW_COLUMNS)
    problem = lambda field, text, reason: F.struct(field.alias("field"), text.alias("text"), F.lit(reason).alias("reason"))
    values = [F.when((F.col("view_name") == view) & value.isNotNull() & parse_as(value, kind).isNull(), problem(F.lit(c), value, "not a valid value"))
              for view in names for c, kind in VIEW_COLUMNS[view] if kind != "string" for value in [F.col("fields").getItem(c)]]
    unknown = F.when(F.col("known").isNull(), problem(F.lit(None).cast("string"), F.to_json("fields"), "unknown collection"))
    known = collections.select(*KEY).distinct().withColumn("known", F.lit(True))
    return (view_rows.filter(F.col("view_name").isin(names)).join(known, KEY, "left")
            .select(*KEY, "inst_id", "view_name", F.inline(F.array_compact(F.array(unknown, *values)))))


def read_relation(view_rows: DataFrame, collections: DataFrame, view_name: str):
    """Typed rows of one view for known collections, and its :func:`unusable_rows`."""
    rows = typed_view(view_rows, view_name).join(collections.select(*KEY).distinct(), KEY, "left_semi")
    return rows, unusable_rows(view_rows, collections, [view_name])


class MonitoringViews:
    """Typed-view accessor over an export table."""

    def __init__(self, view_rows: DataFrame):
        self.view_rows = view_rows
        self._typed: dict[str, DataFrame] = {}

    def __getitem__(self, view_name: str) -> DataFrame:
        if view_name not in self._typed:
            self._typed[view_name] = typed_view(self.view_rows, view_name)
        return self._typed[view_name]

    def parameter(self, name: str, per_instance: bool = True) -> DataFrame:
        """A numeric-or-text setting from ``gv$parameter``, trimmed.

        ``per_instance``: one row per ``(db_id, snapshot_ts, inst_id)`` with the
        largest numeric value. Otherwise one row per collection taking the value
        of the lowest ``inst_id``.
        """
        p = self["gv$parameter"].filter(F.col("name") == F.lit(name))
        text = strip_edges(F.col("value"))
        if per_instance:
            return (p.groupBy(*KEY, "inst_id")
                    .agg(F.max(text.try_cast("decimal(38,0)")).alias("value")))
        return (p.groupBy(*KEY)
                .agg(F.min_by(text, F.struct(F.col("inst_id").isNull(), F.col("inst_id"))).alias("value")))

    def parameters(self, names: list[str]) -> DataFrame:
        """Several text settings per collection in one pass, one column each.

        Each column holds the trimmed value of the lowest ``inst_id`` (as
        ``parameter(name, per_instance=False)``), or NULL where the collection
        lacks that setting. One aggregation serves every name instead of one
        aggregation and one join per name.
        """
        p = self["gv$parameter"].filter(F.col("name").isin(names))
        text = strip_edges(F.col("value"))
        order = F.struct(F.col("inst_id").isNull(), F.col("inst_id"))
        return p.groupBy(*KEY).agg(*[
            F.min_by(text, F.when(F.col("name") == F.lit(n), order)).alias(n) for n in names])
