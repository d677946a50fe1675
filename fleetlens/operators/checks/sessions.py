"""Session, process, transaction and undo checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import half_up_ratio
from fleetlens.functions.status import CRITICAL, OK, WARNING, grade
from fleetlens.operators.checks.storage import successful_collections

K = ["db_id", "snapshot_ts"]
SESSION_KEY = K + ["inst_id", "sid"]
MIB = 2 ** 20


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session seen at a collection; exported copies count once."""
    return sessions.dropDuplicates(SESSION_KEY)


def _active_waiting(sessions: DataFrame) -> DataFrame:
    return distinct_sessions(
        sessions.filter((F.col("status") == "ACTIVE") & (F.col("wait_class") != "Idle")))


def session_waits(sessions: DataFrame, w=5, c=10, lock_event=240) -> DataFrame:
    """Active, non-idle sessions per wait event, plus a graded total per collection.

    Per-event rows are OK except the row-lock event, which is WARNING. The
    total row (``event_no`` NULL) is graded against ``w``/``c`` and is at least
    WARNING when any session waits on the row lock. The total is rolled up from
    the per-event counts, so the session rows are aggregated only once.
    """
    per_event = (_active_waiting(sessions)
                 .groupBy(*K, "event_no").agg(F.count(F.lit(1)).alias("n_sessions")))
    totals = (per_event.groupBy(*K)
              .agg(F.sum("n_sessions").cast("bigint").alias("n_sessions"),
                   F.max(F.col("event_no") == F.lit(lock_event)).alias("has_lock")))
    total_status = (F.when(F.col("n_sessions") > c, F.lit(CRITICAL))
                    .when((F.col("n_sessions") > w) | F.col("has_lock"), F.lit(WARNING))
                    .otherwise(F.lit(OK)))
    events = per_event.select(
        *K, "event_no", "n_sessions",
        F.when(F.col("event_no") == F.lit(lock_event), F.lit(WARNING)).otherwise(F.lit(OK)).alias("status"))
    total = totals.select(*K, F.lit(None).cast("bigint").alias("event_no"), "n_sessions",
                          total_status.alias("status"))
    return events.unionByName(total)


def wait_class_sessions(sessions: DataFrame, w=5, c=10) -> DataFrame:
    """Active, non-idle sessions per instance and wait class, each graded."""
    return (_active_waiting(sessions)
            .groupBy(*K, "inst_id", "wait_class").agg(F.count(F.lit(1)).alias("n_sessions"))
            .withColumn("status", grade(F.col("n_sessions"), w, c)))


def session_hotspots(sessions: DataFrame) -> DataFrame:
    """The users and wait events behind the active sessions of each database and hour, ranked by their number.

    A session counts in every collection of the hour that saw it. User names are
    compared in upper case without surrounding spaces; an event without a name
    goes by its number. Equal numbers share a rank.
    """
    user = F.trim(F.upper("username"))
    names = F.array(F.struct(F.lit("user").alias("kind"), F.when(user != "", user).alias("name")),
                    F.struct(F.lit("event").alias("kind"), F.coalesce("event", F.col("event_no").cast("string")).alias("name")))
    busiest = Window.partitionBy("db_id", "hour", "kind").orderBy(F.desc("n_sessions"))
    return (_active_waiting(sessions)
            .select("db_id", F.date_trunc("hour", "snapshot_ts").cast("timestamp_ntz").alias("hour"), F.inline(names))
            .groupBy("db_id", "hour", "kind", "name").agg(F.count(F.lit(1)).alias("n_sessions"))
            .withColumn("rank", F.rank().over(busiest).cast("bigint")))


def _capacity(counts: DataFrame, limits: DataFrame, count_col: str, limit_col: str, w, c) -> DataFrame:
    joined = counts.join(limits.withColumnRenamed("value", "limit_value"), K + ["inst_id"], "left")
    pct = half_up_ratio(F.col(count_col) * 100, F.col("limit_value"), 2).cast("double")
    return (joined.select(*K, "inst_id", count_col,
                          F.col("limit_value").cast("bigint").alias(limit_col), pct.alias("used_pct"))
            .withColumn("status", grade(F.col("used_pct"), w, c)))


def session_capacity(sessions: DataFrame, limits: DataFrame, w=80, c=90) -> DataFrame:
    """Sessions per instance as a percentage of its ``sessions`` setting.

    ``limits``: ``(db_id, snapshot_ts, inst_id, value)`` of the setting. A
    missing or zero limit gives a NULL percentage, graded CRITICAL.
    """
    counts = distinct_sessions(sessions).groupBy(*K, "inst_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    return _capacity(counts, limits, "n_sessions", "session_limit", w, c)


def process_capacity(processes: DataFrame, limits: DataFrame, w=80, c=90) -> DataFrame:
    """Processes per instance (every export row) as a percentage of its ``processes`` setting."""
    counts = processes.groupBy(*K, "inst_id").agg(F.count(F.lit(1)).alias("n_processes"))
    return _capacity(counts, limits, "n_processes", "process_limit", w, c)


def long_transactions(transactions: DataFrame, sessions: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Transactions open at least 9,072 seconds (``round(age_days, 2) > 0.1``).

    Joined to their session on instance and ``addr = taddr``; undo size is
    ``used_ublk * db_block_size / 2^20`` MiB, rounded to 2 places.
    """
    s = distinct_sessions(sessions).select(*K, "inst_id", "sid", "serial_no", "username",
                                           F.col("taddr").alias("addr"))
    age = F.timestamp_diff("SECOND", F.col("start_date"), F.col("snapshot_ts"))
    t = (transactions.select(*K, "inst_id", "addr", "used_ublk", age.alias("age_s"))
         .filter(half_up_ratio(F.col("age_s"), F.lit(86400), 2) > F.lit(0.1)))
    blocks = block_sizes.withColumnRenamed("value", "block_size")
    return (t.join(s, K + ["inst_id", "addr"], "inner")
            .join(blocks, K + ["inst_id"], "left")
            .select(*K, "inst_id", "sid", "serial_no", "username", F.col("age_s").cast("bigint").alias("age_s"),
                    half_up_ratio(F.col("used_ublk").cast("decimal(38,0)") * F.col("block_size"),
                                  F.lit(MIB), 2).cast("double").alias("undo_mb"),
                    F.lit(WARNING).alias("status")))


def daily_commits(collections: DataFrame, awr: DataFrame) -> DataFrame:
    """User commits of the previous day per instance and in total.

    For a collection on day D the window is end times in ``[D-1 01:00, D 01:00)``
    and not after the collection. Counters restart, so each instance is split
    by its startup minute: a segment contributes ``max - min``, or ``max`` when
    the counter did not move. The total row has ``instance_number`` NULL.

    The look-back is an equi-join on ``(db_id, day)`` -- each counter row maps
    to exactly one collection day -- followed by the exact time bounds.
    """
    snaps = successful_collections(collections).withColumn("day", F.to_date("snapshot_ts"))
    stats = (awr.filter(F.col("stat_name") == "user commits")
             .dropDuplicates(["db_id", "instance_number", "snap_id", "stat_name"])
             .filter(F.col("value").isNotNull())
             .withColumn("day", F.date_add(F.to_date(F.col("end_interval_time") - F.expr("INTERVAL 1 HOUR")), 1)))
    joined = (snaps.join(stats, ["db_id", "day"], "inner")
              .filter(F.col("end_interval_time") <= F.col("snapshot_ts")))
    segments = (joined.groupBy(*K, "instance_number", F.date_trunc("minute", "startup_time").alias("startup"))
                .agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
                .select(*K, "instance_number",
                        F.when(F.col("hi") - F.col("lo") == 0, F.col("hi"))
                        .otherwise(F.col("hi") - F.col("lo")).alias("commits")))
    # Per-instance sums and the collection total come out of one aggregation.
    sums = (segments.groupingSets([[*K, "instance_number"], K], *K, "instance_number")
            .agg(F.sum("commits").cast("bigint").alias("commits")))
    return sums.select(*K, F.col("instance_number").cast("bigint"), "commits", F.lit(OK).alias("status"))


LONG_OP_BUCKETS = [("b6_10", 6, 10), ("b11_30", 11, 30), ("b31_60", 31, 60),
                   ("b61_600", 61, 600), ("b601_1200", 601, 1200)]


def long_op_histogram(long_ops: DataFrame) -> DataFrame:
    """Long operations started in the last hour, in elapsed-second buckets.

    Backup, statistics and advisor jobs are excluded. One row per instance plus
    a total (``inst_id`` NULL); WARNING when anything ran over 1,200 seconds.
    """
    ops = long_ops.filter(
        F.col("start_time").between(F.col("snapshot_ts") - F.expr("INTERVAL 1 HOUR"), F.col("snapshot_ts"))
        & ~F.col("opname").startswith("RMAN") & ~F.col("opname").startswith("Gather")
        & ~F.col("opname").startswith("Advisor"))
    e = F.col("elapsed_seconds")
    counts = [F.count_if(e.between(lo, hi)).alias(name) for name, lo, hi in LONG_OP_BUCKETS]
    counts.append(F.count_if(e > 1200).alias("b1200_plus"))
    names = [n for n, _, _ in LONG_OP_BUCKETS] + ["b1200_plus"]
    per_instance = ops.groupBy(*K, "inst_id").agg(*counts)
    total = (per_instance.groupBy(*K).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
             .select(*K, F.lit(None).cast("bigint").alias("inst_id"), *names))
    return (per_instance.select(*K, "inst_id", *[F.col(n).cast("bigint").alias(n) for n in names])
            .unionByName(total)
            .withColumn("status", F.when(F.col("b1200_plus") > 0, F.lit(WARNING)).otherwise(F.lit(OK))))


def _undo_tablespace_blocks(data_files: DataFrame, undo_name: DataFrame, measure: str) -> DataFrame:
    files = data_files.select(*K, F.col("tablespace_name").alias("undo_name"), measure)
    return (undo_name.join(files, K + ["undo_name"], "inner")
            .groupBy(*K).agg(F.sum(measure).alias(measure)))


def undo_health(undostat: DataFrame, data_files: DataFrame, undo_name: DataFrame) -> DataFrame:
    """Last-hour undo peak as a share of the undo tablespace, and undo error peaks.

    ``undo_name``: ``(db_id, snapshot_ts, value)``, the undo tablespace name.
    WARNING when either error count is non-zero or usage is over 80% (or unknown).
    """
    recent = (undostat.filter(F.col("begin_time").between(
        F.col("snapshot_ts") - F.expr("INTERVAL 1 HOUR"), F.col("snapshot_ts")))
        .groupBy(*K).agg(F.max("undoblks").alias("max_blocks"),
                         F.max("ssolderrcnt").alias("max_snapshot_too_old"),
                         F.max("nospaceerrcnt").alias("max_no_space")))
    blocks = _undo_tablespace_blocks(data_files, undo_name.withColumnRenamed("value", "undo_name"), "blocks")
    usage = half_up_ratio(F.col("max_blocks") * 100, F.col("blocks"), 2).cast("double")
    out = recent.join(blocks, K, "left").select(
        *K, "max_blocks", "max_snapshot_too_old", "max_no_space", usage.alias("usage_pct"))
    bad = ((F.coalesce(F.col("max_snapshot_too_old"), F.lit(0)) > 0)
           | (F.coalesce(F.col("max_no_space"), F.lit(0)) > 0)
           | F.col("usage_pct").isNull() | (F.col("usage_pct") > 80))
    return out.withColumn("status", F.when(bad, F.lit(WARNING)).otherwise(F.lit(OK)))


def undo_sizing(undostat: DataFrame, data_files: DataFrame, settings: DataFrame, w=85, c=90) -> DataFrame:
    """Undo space needed to honour the retention setting, as a share of the undo tablespace.

    ``need_mb = round((retention * peak / 600 * block + 24 * block) / 2^20)``
    with ``peak`` the highest undo blocks per 10-minute interval. ``settings``
    has ``(db_id, snapshot_ts, undo_tablespace, undo_retention, db_block_size)``.
    Missing inputs give NULL, graded WARNING.
    """
    peak = undostat.groupBy(*K).agg(F.max("undoblks").alias("peak"))
    size = _undo_tablespace_blocks(
        data_files, settings.select(*K, F.col("undo_tablespace").alias("undo_name")), "bytes")
    keys = peak.select(*K).unionByName(settings.select(*K)).unionByName(size.select(*K)).distinct()
    j = keys.join(peak, K, "left").join(settings, K, "left").join(size, K, "left")
    retention = F.col("undo_retention").cast("decimal(38,0)")
    block = F.col("db_block_size").cast("decimal(38,0)")
    # (retention*peak/600*block + 24*block) / 2^20, kept exact as one fraction.
    numerator = retention * F.col("peak") * block + F.lit(24 * 600) * block
    need = half_up_ratio(numerator, F.lit(600 * MIB), 0)
    undo_mb = half_up_ratio(F.col("bytes"), F.lit(MIB), 0)
    out = j.select(*K, need.cast("bigint").alias("need_mb"), undo_mb.cast("bigint").alias("undo_mb"))
    out = out.withColumn("used_pct", F.try_divide(F.col("need_mb") * 100, F.when(F.col("undo_mb") != 0,
                                                                                 F.col("undo_mb"))).cast("double"))
    return out.withColumn("status", grade(F.col("used_pct"), w, c, null_status=WARNING))
