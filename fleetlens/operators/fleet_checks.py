"""All health checks of a collection at once.

One attempt to monitor a database delivers a bounded set of rows: its views, its
sessions. :func:`collection_rows` brings them together, one row per collection
with an array per view, in a single aggregation of the exports. Every check is
then an expression over these arrays, so a report of the whole fleet reads each
table once and shuffles it once, however many checks there are.

The rules are those of :mod:`fleetlens.operators.checks`, which gives each
check's detail rows as a table of its own. Limits may differ by database and
change with time, see :func:`held_limits`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import half_up, half_up_ratio, truncated_ratio
from fleetlens.functions.status import CRITICAL, OK, WARNING, grade, status_code, status_name
from fleetlens.functions.text import parse_as, strip_edges
from fleetlens.operators.checks.performance import ACCOUNT_FLAGS
from fleetlens.operators.checks.replication import EXPECTED_CONFIG
from fleetlens.operators.checks.sessions import LONG_OP_BUCKETS
from fleetlens.operators.checks.storage import GIB, MIB, RECOVERY_DEST
from fleetlens.operators.verdicts import EMPTY_POLICY, K, distinct_collections
from fleetlens.sources.views import VIEW_COLUMNS

INTEGER = "decimal(38,0)"
SETTINGS = ["sessions", "processes", "db_block_size", "undo_tablespace", "undo_retention"]
# Of some views the checks use only the rows with certain names.
NAMED_ROWS = {
    "gv$parameter": ("name", SETTINGS),
    "gv$sysstat": ("name", ["physical reads", "db block gets", "consistent gets"]),
    "gv$pgastat": ("name", ["cache hit percentage"]),
    "gv$sysmetric": ("metric_name", ["Average Active Sessions", "Redo Generated Per Sec", "Logical Reads Per Sec",
                                     "Physical Read Bytes Per Sec", "Physical Write Bytes Per Sec"]),
}


def _column(view: str) -> str:
    return view.replace("$", "_")


def view(name: str) -> Column:
    """The collection's rows of a monitoring view."""
    return F.coalesce(F.col(_column(name)), F.array())


def collection_rows(collections: DataFrame, sessions: DataFrame, view_rows: DataFrame, commits: DataFrame,
                    db_time: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """One row per collection with everything its checks need.

    ``commits`` and ``db_time`` are the detail rows of the two checks that look
    back over earlier collections; ``limits`` holds the databases' own limits.
    """
    arrays = []
    for name, columns in VIEW_COLUMNS.items():
        wanted = F.col("view_name") == name
        if name in NAMED_ROWS:
            field, names = NAMED_ROWS[name]
            wanted &= F.col("fields")[field].isin(names)
        row = F.struct("inst_id", *[parse_as(F.col("fields")[c], t).alias(c) for c, t in columns])
        arrays.append(F.collect_list(F.when(wanted, row)).alias(_column(name)))
    views = view_rows.groupBy(*K).agg(*arrays)
    seen = sessions.dropDuplicates([*K, "inst_id", "sid"]).groupBy(*K).agg(F.collect_list(F.struct(
        "inst_id", "sid", "event_no", "taddr",
        ((F.col("status") == "ACTIVE") & (F.col("wait_class") != "Idle")).alias("waits"))).alias("sessions"))
    rows = distinct_collections(collections).join(views, K, "left").join(seen, K, "left")
    for name, details in (("commits", commits), ("db_time", db_time)):
        columns = [c for c in details.columns if c not in (*K, "status")]
        rows = rows.join(details.groupBy(*K).agg(F.collect_list(F.struct(*columns)).alias(name)), K, "left")
    if limits is None:
        return rows.withColumn("limits", F.lit(None).cast("array<struct<check_name:string,parameter:string,valid_from:timestamp_ntz,value:double>>"))
    own = limits.groupBy("db_id").agg(F.collect_set(F.struct("check_name", "parameter", "valid_from", "value")).alias("limits"))
    return rows.join(own, "db_id", "left")


def held_limits(defaults: list[tuple[str, str, float]]) -> Column:
    """The database's limits for the given checks and parameters, as they held at the time of the collection.

    A limit is the value set last, up to then. Without one, or if it was
    withdrawn or is negative or not finite, the default holds; so it does for no
    CPUs.
    """
    known = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(name).alias("name"), F.lit(float(default)).alias("default"))
                      for check, name, default in defaults])

    def held(d: Column) -> Column:
        own = F.filter("limits", lambda l: (l["check_name"] == d["check"]) & (l["parameter"] == d["name"]) & (l["valid_from"] <= F.col("snapshot_ts")))
        value = F.array_max(F.transform(own, lambda l: F.struct(l["valid_from"], l["value"])))["value"]
        fine = (value >= 0) & (value < float("inf")) & ((value > 0) | (d["name"] != "cpus"))
        return F.when(fine, value).otherwise(d["default"])

    return F.transform(known, held)


# ---------------------------------------------------------------------------
# Small helpers over arrays of rows.

def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(values: Column, kind: str = INTEGER) -> Column:
    """Sum of the known values; NULL if there are none."""
    return _once(F.array_compact(values), lambda v: F.when(F.size(v) > 0, F.aggregate(
        v, F.lit(0).cast(kind), lambda a, x: (a + x.cast(kind)).cast(kind))))


def _ratio(number: Column, total: Column, scale: int = 0, rounded=half_up_ratio) -> Column:
    """An exact ratio whose two sides are worked out only once."""
    return _once(F.struct(number.alias("a"), total.alias("b")), lambda r: rounded(r["a"], r["b"], scale))


def _graded(value: Column, w: Column, c: Column, label: Column | str, **options) -> Column:
    return _once(value, lambda v: _detail(grade(v, w, c, **options), (label, v)))


def _each(rows: Column, value: Callable[[Column], Column]) -> Column:
    return F.transform(rows, value)


def _by_instance(rows: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(instance, its rows)`` for each instance among the rows."""
    return F.transform(F.array_distinct(_each(rows, lambda r: r["inst_id"])),
                       lambda i: use(i, F.filter(rows, lambda r: r["inst_id"].eqNullSafe(i))))


def _detail(status: Column, *values: tuple[Column | str, Column]) -> Column:
    """One detail row: its state, and what it measured as pairs of a label and a value."""
    text = lambda c, unknown: F.coalesce((F.lit(c) if isinstance(c, str) else c).cast("string"), F.lit(unknown))
    return F.struct(status_code(status).alias("code"),
                    F.array(*[F.struct(text(label, "total").alias("label"), text(value, "").alias("value")) for label, value in values]).alias("values"))


def _only_if(condition: Column, rows: Column) -> Column:
    return F.when(condition, rows).otherwise(F.filter(rows, lambda r: F.lit(False)))


def _instance(inst: Column) -> Column:
    return F.concat(F.lit("inst"), F.coalesce(inst.cast("string"), F.lit("_total")))


def _setting(name: str) -> Column:
    """A setting's text at the lowest instance."""
    rows = F.filter(view("gv$parameter"), lambda p: p["name"] == name)
    return F.array_min(_each(rows, lambda p: F.struct(p["inst_id"].isNull(), p["inst_id"], strip_edges(p["value"]).alias("text"))))["text"]


def _instance_setting(name: str, inst: Column) -> Column:
    """A setting's greatest number at one instance; NULL where there is none."""
    rows = F.filter(view("gv$parameter"), lambda p: (p["name"] == name) & (p["inst_id"] == inst))
    return F.array_max(_each(rows, lambda p: strip_edges(p["value"]).try_cast(INTEGER)))


# ---------------------------------------------------------------------------
# The checks: each gives the array of its detail rows.

def _spaces() -> Column:
    """Each tablespace that has free-space rows, with its total and free bytes."""
    files, free = view("dba_data_files"), view("dba_free_space")
    size = lambda rows, name: _sum(_each(F.filter(rows, lambda r: r["tablespace_name"] == name), lambda r: r["bytes"]))
    names = F.array_distinct(F.array_compact(_each(files, lambda f: f["tablespace_name"])))
    listed = F.filter(names, lambda n: F.exists(free, lambda r: r["tablespace_name"] == n))
    return _each(listed, lambda n: F.struct(n.alias("name"), size(files, n).alias("total"), size(free, n).alias("free")))


def _tablespace_usage(w: Column, c: Column) -> Column:
    util = lambda s: (_ratio(s["total"] - s["free"], s["total"], 4) * 100).cast("decimal(38,2)")
    used = _each(F.filter("spaces", lambda s: ~s["name"].startswith("UNDO")),
                 lambda s: F.struct(s["name"].alias("name"), util(s).alias("util")))
    return _each(F.filter(used, lambda u: u["util"] > w),
                 lambda u: _detail(F.when(u["util"] > c, CRITICAL).otherwise(WARNING), (u["name"], u["util"])))


def _tablespace_size(min_gb: Column) -> Column:
    used = lambda s: (_ratio(s["total"], F.lit(GIB), 0) - _ratio(s["free"], F.lit(GIB), 0)).cast("bigint")
    sizes = _each("spaces", lambda s: F.struct(s["name"].alias("name"), used(s).alias("gb")))
    return _each(F.filter(sizes, lambda s: s["gb"] >= min_gb), lambda s: _detail(F.lit(OK), (s["name"], s["gb"])))


def _group_use(g: Column) -> Column:
    return (_ratio(g["total_mb"] - g["free_mb"], g["total_mb"], 4) * 100).cast("double")


def _diskgroup_usage(w: Column, c: Column) -> Column:
    return _each(view("v$asm_diskgroup"), lambda g: _graded(_group_use(g), w, c, g["name"]))


def _recovery_area_usage(w: Column, c: Column) -> Column:
    rows = view("v$recovery_area_usage")
    used = _sum(_each(rows, lambda r: r["percent_space_used"]), "decimal(28,10)").cast("double")
    return _only_if(F.size(rows) > 0, F.array(_graded(used, w, c, "used_pct")))


def _archive_dest_usage(w: Column, c: Column) -> Column:
    valid = F.filter(view("v$archive_dest"), lambda d: d["status"] == "VALID")
    direct = lambda d: F.upper(F.ltrim(d["destination"], F.lit("+")))
    target = lambda d, group: F.struct(d["dest_id"].alias("dest_id"), group.alias("group"))
    targets = F.flatten(_each(valid, lambda d: F.when(
        direct(d) == RECOVERY_DEST, _each(view("v$recovery_file_dest"), lambda r: target(d, F.upper(F.substring(r["name"], 2, 2 ** 31 - 1)))))
        .otherwise(F.array(target(d, direct(d))))))
    used = lambda t, g: _graded(_group_use(g), w, c, F.concat(F.lit("dest"), t["dest_id"].cast("string"), F.lit("_"), g["name"]))
    return F.flatten(_each(targets, lambda t: _each(
        F.filter(view("v$asm_diskgroup"), lambda g: F.upper(g["name"]) == t["group"]), lambda g: used(t, g))))


def _archive_volume(max_count: Column, max_gb: Column) -> Column:
    today = F.to_date("snapshot_ts")
    logs = F.filter(view("v$archived_log"), lambda l: l["first_time"].between(
        F.date_sub(today, 1).cast("timestamp_ntz"), today.cast("timestamp_ntz")))
    gb = F.coalesce(_ratio(_sum(_each(logs, lambda l: l["blocks"])) * 512, F.lit(GIB), 2), F.lit(0)).cast("double")
    status = F.when((F.size(logs) > max_count) | (gb > max_gb), WARNING).otherwise(OK)
    return _only_if(F.col("error").isNull(), F.array(_detail(status, ("n_logs", F.size(logs)), ("size_gb", gb))))


def _session_waits(w: Column, c: Column, lock_event: int = 240) -> Column:
    waiting = F.filter("sessions", lambda s: s["waits"])
    count = lambda e: F.size(F.filter(waiting, lambda s: s["event_no"].eqNullSafe(e)))
    events = _each(F.array_distinct(_each(waiting, lambda s: s["event_no"])), lambda e: _detail(
        F.when(e == lock_event, WARNING).otherwise(OK), (F.concat(F.lit("event"), F.coalesce(e.cast("string"), F.lit("_total"))), count(e))))
    total = (F.when(F.size(waiting) > c, CRITICAL)
             .when((F.size(waiting) > w) | F.exists(waiting, lambda s: s["event_no"] == lock_event), WARNING).otherwise(OK))
    return F.concat(events, _only_if(F.size(waiting) > 0, F.array(_detail(total, ("event_total", F.size(waiting))))))


def _capacity(rows: Column, setting: str, w: Column, c: Column) -> Column:
    used = lambda i, own: _ratio(F.size(own) * 100, _instance_setting(setting, i), 2).cast("double")
    return _by_instance(rows, lambda i, own: _graded(used(i, own), w, c, _instance(i)))


def _long_transactions() -> Column:
    age = lambda t: F.timestamp_diff("SECOND", t["start_date"], F.col("snapshot_ts"))
    long = F.filter(view("gv$transaction"), lambda t: _ratio(age(t), F.lit(86400), 2) > 0.1)
    owners = lambda t: F.filter("sessions", lambda s: (s["inst_id"] == t["inst_id"]) & (s["taddr"] == t["addr"]))
    return F.flatten(_each(long, lambda t: _each(owners(t), lambda s: _detail(
        F.lit(WARNING), (F.concat(_instance(s["inst_id"]), F.lit("_sid"), s["sid"].cast("string")), age(t))))))


def _long_op_histogram() -> Column:
    skipped = lambda o: o["opname"].startswith("RMAN") | o["opname"].startswith("Gather") | o["opname"].startswith("Advisor")
    recent = F.filter(view("gv$session_longops"), lambda o: o["start_time"].between(
        F.col("snapshot_ts") - F.expr("INTERVAL 1 HOUR"), F.col("snapshot_ts")) & ~skipped(o))
    buckets = [*LONG_OP_BUCKETS, ("b1200_plus", 1201, 2 ** 62)]
    count = lambda own, low, high: F.size(F.filter(own, lambda o: o["elapsed_seconds"].between(low, high)))
    row = lambda i, own: _detail(F.when(count(own, 1201, 2 ** 62) > 0, WARNING).otherwise(OK), *[
        (F.concat(_instance(i), F.lit(f"_{name}")), count(own, low, high)) for name, low, high in buckets])
    return F.concat(_by_instance(recent, row), _only_if(F.size(recent) > 0, F.array(row(F.lit(None), recent))))


def _undo_size(measure: str) -> Column:
    files = F.filter(view("dba_data_files"), lambda f: f["tablespace_name"] == F.col("undo_tablespace"))
    return _sum(_each(files, lambda f: f[measure]))


def _undo_health() -> Column:
    recent = F.filter(view("v$undostat"), lambda u: u["begin_time"].between(
        F.col("snapshot_ts") - F.expr("INTERVAL 1 HOUR"), F.col("snapshot_ts")))
    most = lambda field: F.array_max(_each(recent, lambda u: u[field]))
    usage = _ratio(most("undoblks") * 100, _undo_size("blocks"), 2).cast("double")
    bad = ((F.coalesce(most("ssolderrcnt"), F.lit(0)) > 0) | (F.coalesce(most("nospaceerrcnt"), F.lit(0)) > 0)
           | usage.isNull() | (usage > 80))
    return _only_if(F.size(recent) > 0, F.array(_detail(
        F.when(bad, WARNING).otherwise(OK), ("usage_pct", usage), ("snapshot_too_old", most("ssolderrcnt")), ("no_space", most("nospaceerrcnt")))))


def _undo_sizing(w: int = 85, c: int = 90) -> Column:
    number = lambda name: F.col(name).try_cast(INTEGER)
    peak = F.array_max(_each(view("v$undostat"), lambda u: u["undoblks"]))
    need = _ratio(number("undo_retention") * peak * number("db_block_size") + F.lit(24 * 600) * number("db_block_size"),
                         F.lit(600 * MIB), 0).cast("bigint")
    size = _ratio(_undo_size("bytes"), F.lit(MIB), 0).cast("bigint")
    used = F.try_divide(need * 100, F.when(size != 0, size)).cast("double")
    known = (F.size(view("v$undostat")) > 0) | F.exists(view("gv$parameter"), lambda p: p["name"].isin(
        "undo_tablespace", "undo_retention", "db_block_size"))
    return _only_if(known, F.array(_graded(used, w, c, "used_pct", null_status=WARNING)))


def _account_changes() -> Column:
    recent = F.filter(view("t_hist_user_state"), lambda a: a["recode_date"].between(
        F.col("snapshot_ts") - F.expr("INTERVAL 4 HOURS"), F.col("snapshot_ts")))
    bit = lambda field, b: F.when((F.length(field) != 1) | field.isNull(), b).otherwise(0)
    code = lambda a: sum((bit(a[c], b) for c, b, _ in ACCOUNT_FLAGS), F.lit(0))
    newest = F.array_max(_each(recent, lambda a: F.struct(a["recode_date"], code(a).alias("code"))))["code"]
    return _only_if(F.size(recent) > 0, F.array(_detail(F.when(newest > 0, WARNING).otherwise(OK), ("code", newest))))


def _cache_hit_ratios(w: Column, c: Column) -> Column:
    total = lambda rows, field: _sum(_each(rows, lambda r: r[field]))
    stat = lambda rows, name: F.coalesce(total(F.filter(rows, lambda r: r["name"] == name), "value"), F.lit(0))
    gets = lambda rows: stat(rows, "db block gets") + stat(rows, "consistent gets")
    missed = lambda miss, all_: lambda rows: _ratio((total(rows, all_) - total(rows, miss)) * 100, total(rows, all_), 2, truncated_ratio)
    ratios = [("buffer", "gv$sysstat", lambda rows: _ratio((gets(rows) - stat(rows, "physical reads")) * 100, gets(rows), 2)),
              ("library", "gv$librarycache", missed("reloads", "pins")), ("dictionary", "gv$rowcache", missed("getmisses", "gets")),
              ("pga", "gv$pgastat", lambda rows: F.array_max(_each(rows, lambda r: r["value"]))),
              ("latch", "gv$latch", missed("misses", "gets"))]
    hits = F.concat(*[_by_instance(view(source), lambda i, rows, name=name, hit=hit: F.struct(
        F.concat(F.lit(f"{name}_"), _instance(i)).alias("label"), hit(rows).cast("double").alias("hit"))) for name, source, hit in ratios])
    return _each(F.filter(hits, lambda h: h["hit"] > 0), lambda h: _graded(h["hit"], w, c, h["label"], high_is_bad=False))


def _recent_restarts(min_seconds: Column) -> Column:
    uptime = lambda i: F.timestamp_diff("SECOND", i["startup_time"], F.col("snapshot_ts"))
    return _each(view("gv$instance"), lambda i: _detail(
        F.when(uptime(i).isNull() | (uptime(i) < min_seconds), CRITICAL).otherwise(OK), (_instance(i["inst_id"]), uptime(i))))


def _gauge(metric: str, divisor: int = 1, scale: int = 0, kind: str = "bigint") -> Column:
    rows = F.filter(view("gv$sysmetric"), lambda m: (m["metric_name"] == metric) & (m["intsize_csec"] > 5000))
    value = lambda m: _ratio(m["value"], F.lit(divisor), scale) if divisor != 1 else half_up(m["value"], scale)
    return _each(rows, lambda m: _detail(F.lit(OK), (_instance(m["inst_id"]), value(m).cast(kind))))


def _wait_class_time() -> Column:
    busy = lambda m, k: (m["wait_class_no"] == k["wait_class_no"]) & (k["wait_class"] != "Idle") & (m["dbtime_in_wait"] > 0.1)
    return F.flatten(_each(view("v$waitclassmetric"), lambda m: _each(
        F.filter(view("v$system_wait_class"), lambda k: busy(m, k)),
        lambda k: _detail(F.lit(OK), (F.replace(k["wait_class"], F.lit(" "), F.lit("")), half_up(m["dbtime_in_wait"], 2).cast("double"))))))


def _archive_gaps() -> Column:
    gaps = F.size(view("v$archive_gap"))
    return _only_if(F.col("error").isNull(), F.array(_detail(F.when(gaps > 0, CRITICAL).otherwise(OK), ("gaps", gaps))))


def _apply_lag(w: Column, c: Column) -> Column:
    at = lambda scn: F.array_max(_each(F.filter(view("scn_time"), lambda t: t["scn"] <= scn), lambda t: F.struct(
        t["scn"], F.date_trunc("second", t["scn_ts"]).alias("ts"))))["ts"]
    standby = F.filter(view("v$archive_dest"), lambda d: d["target"] == "STANDBY")
    current = _each(view("v$database"), lambda b: b["current_scn"])
    current = F.when(F.size(current) > 0, current).otherwise(F.array(F.lit(None).cast("bigint")))
    return F.flatten(_each(standby, lambda d: _each(current, lambda scn: _graded(
        F.timestamp_diff("SECOND", at(d["applied_scn"]), at(scn)), w, c, F.concat(F.lit("dest"), d["dest_id"].cast("string")),
        null_status=WARNING))))


def _standby_dest_health() -> Column:
    valid = lambda d: d["status"].eqNullSafe(F.lit("VALID"))
    return _each(F.filter(view("v$archive_dest_status"), lambda d: d["type"] == "PHYSICAL"), lambda d: _detail(
        F.when(valid(d), OK).otherwise(CRITICAL), (F.concat(F.lit("dest"), d["dest_id"].cast("string")), F.when(valid(d), "VALID").otherwise(d["error"]))))


def _shipping_process_health() -> Column:
    name = lambda p: F.concat(F.coalesce(p["process"], F.lit("unknown")), F.lit("_"), F.coalesce(p["pid"], F.lit("")))
    return _each(F.filter(view("v$managed_standby"), lambda p: ~p["process"].eqNullSafe(F.lit("ARCH"))), lambda p: _detail(
        F.when(p["status"].eqNullSafe(F.lit("WRITING")), OK).otherwise(CRITICAL), (name(p), p["status"])))


def _apply_process_health() -> Column:
    processes = view("v$managed_standby")
    recovery = F.filter(processes, lambda p: p["process"] == "MRP0")
    found = _each(recovery, lambda p: _detail(F.when(p["status"].eqNullSafe(F.lit("APPLYING_LOG")), OK).otherwise(CRITICAL), ("MRP0", p["status"])))
    absent = F.array(_detail(F.lit(WARNING), ("MRP0", F.lit("absent"))))
    return _only_if(F.col("error").isNull() & (F.size(processes) > 0), F.when(F.size(recovery) > 0, found).otherwise(absent))


def _config_drift() -> Column:
    physical = F.filter(view("v$archive_dest_status"), lambda d: d["type"] == "PHYSICAL")
    of = lambda d, b, name: (d if name in ("recovery_mode", "database_mode") else b)[name]
    setting = lambda d, b, name, expected: F.when(~of(d, b, name).eqNullSafe(F.lit(expected)), _detail(
        F.lit(CRITICAL), (F.concat(F.lit("dest"), d["dest_id"].cast("string"), F.lit(f"_{name}")), of(d, b, name))))
    return F.flatten(F.flatten(_each(physical, lambda d: _each(view("v$database"), lambda b: F.array_compact(
        F.array(*[setting(d, b, name, expected) for name, expected in EXPECTED_CONFIG]))))))


def _looking_back(rows: str, label: Callable[[Column], Column], value: str, bad: Callable[[Column], Column]) -> Column:
    return _each(F.coalesce(rows, F.array()), lambda r: _detail(F.when(bad(r), WARNING).otherwise(OK), (label(r), r[value])))


# Each check's limits with their defaults, and its detail rows given the limits' columns.
CHECKS: dict[str, tuple[dict[str, float], Callable[..., Column]]] = {
    "tablespace_usage": ({"w": 80, "c": 90}, _tablespace_usage),
    "tablespace_size": ({"min_gb": 1}, _tablespace_size),
    "diskgroup_usage": ({"w": 80, "c": 90}, _diskgroup_usage),
    "recovery_area_usage": ({"w": 80, "c": 90}, _recovery_area_usage),
    "archive_dest_usage": ({"w": 80, "c": 90}, _archive_dest_usage),
    "archive_volume": ({"max_count": 200, "max_gb": 100}, _archive_volume),
    "session_waits": ({"w": 5, "c": 10}, _session_waits),
    "session_capacity": ({"w": 80, "c": 90}, lambda w, c: _capacity(F.col("sessions"), "sessions", w, c)),
    "process_capacity": ({"w": 80, "c": 90}, lambda w, c: _capacity(view("gv$process"), "processes", w, c)),
    "long_transactions": ({}, _long_transactions),
    "daily_commits": ({}, lambda: _looking_back("commits", lambda r: _instance(r["instance_number"]), "commits", lambda r: F.lit(False))),
    "long_op_histogram": ({}, _long_op_histogram),
    "undo_health": ({}, _undo_health),
    "undo_sizing": ({}, _undo_sizing),
    "account_changes": ({}, _account_changes),
    "cache_hit_ratios": ({"w": 90, "c": 80}, _cache_hit_ratios),
    "db_time_load": ({"cpus": 2}, lambda cpus: _looking_back("db_time", lambda r: F.concat(
        _instance(r["instance_number"]), F.lit("_snap"), r["snap_id"].cast("string")), "minutes", lambda r: r["minutes"] / cpus > 60)),
    "recent_restarts": ({"min_seconds": 3600}, _recent_restarts),
    "active_sessions": ({}, lambda: _gauge("Average Active Sessions", 1, 2, "double")),
    "redo_rate": ({}, lambda: _gauge("Redo Generated Per Sec", 1024)),
    "logical_read_rate": ({}, lambda: _gauge("Logical Reads Per Sec")),
    "physical_read_rate": ({}, lambda: _gauge("Physical Read Bytes Per Sec", 1024)),
    "physical_write_rate": ({}, lambda: _gauge("Physical Write Bytes Per Sec", 1024)),
    "wait_class_time": ({}, _wait_class_time),
    "archive_gaps": ({}, _archive_gaps),
    "apply_lag": ({"w": 300, "c": 900}, _apply_lag),
    "standby_dest_health": ({}, _standby_dest_health),
    "shipping_process_health": ({}, _shipping_process_health),
    "apply_process_health": ({}, _apply_process_health),
    "config_drift": ({}, _config_drift),
}


def _verdict(c: Column) -> Column:
    """A check's verdict: the worst state, what is wrong with which values, and all values with the limits they were held to.

    Without detail rows a failed collection is CRITICAL, and any other gets the
    state that the check gives to an empty result.
    """
    details, failed = c["details"], F.col("error").isNotNull()
    some = F.size(details) > 0
    bad = F.filter(details, lambda r: r["code"] > 0)
    said = _each(bad, lambda r: F.array_join(_each(r["values"], lambda v: F.concat(v["label"], F.lit(" is "), v["value"])), ", "))
    text = F.when(F.size(bad) > 0, F.array_join(F.array_sort(said), "; ")).otherwise(F.concat(F.size(details).cast("string"), F.lit(" row(s)")))
    measured = _each(F.array_sort(F.flatten(_each(details, lambda r: r["values"]))),
                     lambda v: F.concat_ws(";", F.concat(v["label"], F.lit("="), v["value"]), c["limits"]))
    status = F.when(some, status_name(F.array_max(_each(details, lambda r: r["code"])))).when(failed, CRITICAL).otherwise(c["empty"])
    return F.struct(c["check"].alias("check"), status.alias("status"), status_code(status).alias("status_code"),
                    F.size(details).cast("bigint").alias("n_rows"),
                    F.when(some, F.concat(status, F.lit(": "), text)).otherwise(F.col("error")).alias("message"),
                    F.when(some, F.array_join(measured, " ")).alias("perfdata"), details.alias("details"))


def fleet_verdicts(rows: DataFrame, checks: list[str] | None = None) -> DataFrame:
    """One verdict per collection and check, from :func:`collection_rows`, with its detail rows as the array ``details``."""
    names = list(checks or CHECKS)
    defaults = [(check, name, default) for check in names for name, default in CHECKS[check][0].items()]
    place = {(check, name): F.get("held", F.lit(n)) for n, (check, name, _) in enumerate(defaults)}
    found = []
    for check in names:
        limits = {name: place[check, name] for name in CHECKS[check][0]}
        shown = F.array(*[F.regexp_replace(l.cast("string"), r"\.0$", "") for l in limits.values()]).cast("array<string>")
        found.append(F.struct(F.lit(check).alias("check"), F.lit(EMPTY_POLICY.get(check, OK)).alias("empty"),
                              shown.alias("limits"), CHECKS[check][1](**limits).alias("details")))
    settings = {name: _setting(name) for name in ("undo_tablespace", "undo_retention", "db_block_size")}
    prepared = rows.withColumns({"sessions": F.coalesce("sessions", F.array()), "spaces": _spaces(), **settings, "held": held_limits(defaults)})
    return prepared.select(*K, F.inline(F.transform(F.array(*found), _verdict)))
