"""Account, cache, workload and metric-gauge checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import half_up, half_up_ratio, truncated_ratio
from fleetlens.functions.status import CRITICAL, OK, WARNING, grade
from fleetlens.operators.checks.storage import successful_collections

K = ["db_id", "snapshot_ts"]

# Account audit flags in reporting order: (column, bit, letter).
ACCOUNT_FLAGS = [("new_user", 1, "N"), ("deleted_user", 2, "D"), ("status_changed", 4, "C"),
                 ("near_expiry_date", 8, "E")]


def account_changes(user_state: DataFrame) -> DataFrame:
    """Flags from the newest account-audit row of the last four hours.

    A field sets its bit when its text is not exactly one character long
    (``'-'`` means none; NULL also sets it). Ties on the audit time take the
    row giving the highest code.
    """
    flagged = [(F.length(F.col(c)) != 1) | F.col(c).isNull() for c, _, _ in ACCOUNT_FLAGS]
    code = sum((F.when(f, F.lit(bit)).otherwise(F.lit(0)) for f, (_, bit, _) in zip(flagged, ACCOUNT_FLAGS)),
               F.lit(0))
    letters = F.concat_ws("", *[F.when(f, F.lit(letter)) for f, (_, _, letter) in zip(flagged, ACCOUNT_FLAGS)])
    recent = (user_state
              .filter(F.col("recode_date").between(F.col("snapshot_ts") - F.expr("INTERVAL 4 HOURS"),
                                                   F.col("snapshot_ts")))
              .select(*K, "recode_date", code.cast("int").alias("code"), letters.alias("letters")))
    newest = (recent.groupBy(*K)
              .agg(F.max(F.struct("recode_date", "code", "letters")).alias("top"))
              .select(*K, "top.code", "top.letters"))
    return newest.withColumn("status", F.when(F.col("code") > 0, F.lit(WARNING)).otherwise(F.lit(OK)))


def cache_hit_ratios(sysstat: DataFrame, library_cache: DataFrame, row_cache: DataFrame,
                     pgastat: DataFrame, latches: DataFrame, w=90, c=80) -> DataFrame:
    """Five cache hit percentages per instance; low is bad.

    Buffer cache is rounded to 2 places; library, dictionary and latch ratios of
    sums are truncated to 2 places; PGA is the reported percentage. Only ratios
    above zero are kept, and a zero divisor gives no row.
    """
    inst = K + ["inst_id"]
    s = (sysstat.groupBy(*inst).agg(
        F.sum(F.when(F.col("name") == "physical reads", F.col("value")).otherwise(0)).alias("pr"),
        F.sum(F.when(F.col("name") == "db block gets", F.col("value")).otherwise(0)).alias("bg"),
        F.sum(F.when(F.col("name") == "consistent gets", F.col("value")).otherwise(0)).alias("cg")))
    den = F.col("bg") + F.col("cg")
    buffer = s.select(*inst, F.lit("buffer").alias("ratio"),
                      half_up_ratio((den - F.col("pr")) * 100, den, 2).alias("hit"))

    def miss_ratio(df, name, miss, total):
        agg = df.groupBy(*inst).agg(F.sum(miss).alias("m"), F.sum(total).alias("t"))
        return agg.select(*inst, F.lit(name).alias("ratio"),
                          truncated_ratio((F.col("t") - F.col("m")) * 100, F.col("t"), 2).alias("hit"))

    library = miss_ratio(library_cache, "library", "reloads", "pins")
    dictionary = miss_ratio(row_cache, "dictionary", "getmisses", "gets")
    latch = miss_ratio(latches, "latch", "misses", "gets")
    pga = (pgastat.filter(F.col("name") == "cache hit percentage")
           .groupBy(*inst).agg(F.max("value").alias("hit"))
           .select(*inst, F.lit("pga").alias("ratio"), F.col("hit").cast("decimal(38,10)").alias("hit")))
    parts = [p.select(*inst, "ratio", F.col("hit").cast("decimal(38,10)").alias("hit"))
             for p in (buffer, library, dictionary, pga, latch)]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return (allr.filter(F.col("hit") > 0)
            .select(*inst, "ratio", F.col("hit").cast("double").alias("hit_pct"))
            .withColumn("status", grade(F.col("hit_pct"), w, c, high_is_bad=False)))


def db_time_load(collections: DataFrame, awr: DataFrame, cpus=2) -> DataFrame:
    """DB time minutes of the recent repository intervals per instance.

    Rows begun at or after the hour of ``snapshot_ts - 2h`` and ended by the
    collection are differenced per instance in ``snap_id`` order (the first
    row, a NULL or a fall gives 0); rows ended after the collection's hour are
    reported. WARNING above 60 minutes per CPU.

    The look-back is an equi-join on ``(db_id, hour of begin)`` over the three
    hour buckets the window can touch, then the exact bounds.
    """
    snaps = (successful_collections(collections)
             .withColumn("from_hour", F.date_trunc("hour", F.col("snapshot_ts") - F.expr("INTERVAL 2 HOURS")))
             .withColumn("offset", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
             .withColumn("hour", F.col("from_hour") + F.make_dt_interval(F.lit(0), F.col("offset"))))
    stats = (awr.filter(F.col("stat_name") == "DB time")
             .dropDuplicates(["db_id", "instance_number", "snap_id", "stat_name"])
             .withColumn("hour", F.date_trunc("hour", "begin_interval_time")))
    joined = (snaps.join(stats, ["db_id", "hour"], "inner")
              .filter((F.col("begin_interval_time") >= F.col("from_hour"))
                      & (F.col("end_interval_time") <= F.col("snapshot_ts"))))
    order = Window.partitionBy(*K, "instance_number").orderBy("snap_id")
    delta = F.col("value") - F.lag("value").over(order)
    rows = joined.select(*K, "instance_number", "snap_id", "end_interval_time",
                         F.when(delta.isNull() | (delta < 0), F.lit(0)).otherwise(delta).alias("delta"))
    kept = rows.filter(F.col("end_interval_time") > F.date_trunc("hour", "snapshot_ts"))
    minutes = half_up_ratio(F.col("delta"), F.lit(60_000_000), 2)
    return kept.select(*K, "instance_number", "snap_id", minutes.cast("double").alias("minutes")) \
        .withColumn("status", F.when(F.col("minutes") / F.lit(cpus) > 60, F.lit(WARNING)).otherwise(F.lit(OK)))


def recent_restarts(instances: DataFrame, min_seconds=3600) -> DataFrame:
    """Uptime per instance; CRITICAL when shorter than ``min_seconds`` or unknown."""
    uptime = F.timestamp_diff("SECOND", F.col("startup_time"), F.col("snapshot_ts"))
    return (instances.select(*K, "inst_id", uptime.cast("bigint").alias("uptime_s"))
            .withColumn("status", F.when(F.col("uptime_s").isNull() | (F.col("uptime_s") < min_seconds),
                                         F.lit(CRITICAL)).otherwise(F.lit(OK))))


def metric_gauge(sysmetric: DataFrame, metric_name: str, out_col: str, divisor: int = 1,
                 scale: int = 0, out_type: str = "bigint") -> DataFrame:
    """One long-interval system metric per instance, scaled and rounded half away from zero.

    Only the long (60-second) metric interval counts: ``intsize_csec > 5000``.
    Always OK; the figure is reported for trending.
    """
    rows = sysmetric.filter((F.col("metric_name") == F.lit(metric_name)) & (F.col("intsize_csec") > 5000))
    value = half_up_ratio(F.col("value"), F.lit(divisor), scale) if divisor != 1 else half_up(F.col("value"), scale)
    return rows.select(*K, "inst_id", value.cast(out_type).alias(out_col), F.lit(OK).alias("status"))


def active_sessions(sysmetric: DataFrame) -> DataFrame:
    return metric_gauge(sysmetric, "Average Active Sessions", "value", 1, 2, "double")


def redo_rate(sysmetric: DataFrame) -> DataFrame:
    return metric_gauge(sysmetric, "Redo Generated Per Sec", "kib_per_s", 1024)


def logical_read_rate(sysmetric: DataFrame) -> DataFrame:
    return metric_gauge(sysmetric, "Logical Reads Per Sec", "reads_per_s", 1)


def physical_read_rate(sysmetric: DataFrame) -> DataFrame:
    return metric_gauge(sysmetric, "Physical Read Bytes Per Sec", "kib_per_s", 1024)


def physical_write_rate(sysmetric: DataFrame) -> DataFrame:
    return metric_gauge(sysmetric, "Physical Write Bytes Per Sec", "kib_per_s", 1024)


def wait_class_time(wait_class_metric: DataFrame, wait_classes: DataFrame) -> DataFrame:
    """Share of database time in each non-idle wait class above 0.1."""
    classes = wait_classes.select(*K, "wait_class_no", "wait_class")
    return (wait_class_metric.join(classes, K + ["wait_class_no"], "inner")
            .filter((F.col("wait_class") != "Idle") & (F.col("dbtime_in_wait") > F.lit(0.1)))
            .select(*K, F.replace(F.col("wait_class"), F.lit(" "), F.lit("")).alias("class_name"),
                    half_up(F.col("dbtime_in_wait"), 2).cast("double").alias("pct"),
                    F.lit(OK).alias("status")))
