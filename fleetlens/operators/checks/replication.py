"""Data Guard replication checks: archive gaps, apply lag, destinations, processes, configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.status import CRITICAL, OK, WARNING, grade
from fleetlens.operators.checks.storage import successful_collections
from fleetlens.operators.temporal import asof_lookup

K = ["db_id", "snapshot_ts"]

# Expected replication settings of a physical standby pair.
EXPECTED_CONFIG = [
    ("protection_mode", "MAXIMUM PERFORMANCE"),
    ("database_role", "PRIMARY"),
    ("switchover_status", "TO STANDBY"),
    ("recovery_mode", "MANAGED REAL TIME APPLY"),
    ("database_mode", "OPEN_READ-ONLY"),
]


def archive_gaps(collections: DataFrame, archive_gap: DataFrame) -> DataFrame:
    """Archive-log gap rows per successful collection (0 when none); CRITICAL if any."""
    gaps = archive_gap.groupBy(*K).agg(F.count(F.lit(1)).alias("n_gaps"))
    return (successful_collections(collections).join(gaps, K, "left")
            .select(*K, F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps"))
            .withColumn("status", F.when(F.col("n_gaps") > 0, F.lit(CRITICAL)).otherwise(F.lit(OK))))


def apply_lag(archive_dest: DataFrame, databases: DataFrame, scn_time: DataFrame, w=300, c=900) -> DataFrame:
    """Seconds between the primary's current SCN and each standby's applied SCN.

    An SCN's time is that of the latest ``scn_time`` row at or below it, cut to
    whole seconds (an as-of lookup). A time that cannot be found gives NULL,
    graded WARNING.
    """
    dest = (archive_dest.filter(F.col("target") == "STANDBY").select(*K, "dest_id", "applied_scn")
            .join(databases.select(*K, "current_scn"), K, "left"))
    times = scn_time.select(*K, "scn", F.date_trunc("second", "scn_ts").alias("scn_ts"))
    with_applied = asof_lookup(dest, times, K, "applied_scn", "scn", "scn_ts", "applied_ts")
    with_both = asof_lookup(with_applied, times, K, "current_scn", "scn", "scn_ts", "current_ts")
    lag = F.timestamp_diff("SECOND", F.col("applied_ts"), F.col("current_ts"))
    return (with_both.select(*K, "dest_id", lag.cast("bigint").alias("lag_s"))
            .withColumn("status", grade(F.col("lag_s"), w, c, null_status=WARNING)))


def standby_dest_health(dest_status: DataFrame) -> DataFrame:
    """Physical standby destinations: gauge 1 when VALID, else 2 (CRITICAL) with the error text."""
    valid = F.col("status").eqNullSafe(F.lit("VALID"))
    return (dest_status.filter(F.col("type") == "PHYSICAL")
            .select(*K, "dest_id",
                    F.when(valid, F.lit(1)).otherwise(F.lit(2)).cast("int").alias("gauge"),
                    F.when(~valid, F.col("error")).alias("error"),
                    F.when(valid, F.lit(OK)).otherwise(F.lit(CRITICAL)).alias("status")))


def shipping_process_health(standby_processes: DataFrame) -> DataFrame:
    """Transport processes other than ARCH; CRITICAL unless WRITING."""
    return (standby_processes.filter(~F.col("process").eqNullSafe(F.lit("ARCH")))
            .select(*K, "process", "pid", F.col("status").alias("proc_status"),
                    F.when(F.col("status").eqNullSafe(F.lit("WRITING")), F.lit(OK))
                    .otherwise(F.lit(CRITICAL)).alias("status")))


def apply_process_health(collections: DataFrame, standby_processes: DataFrame) -> DataFrame:
    """The managed recovery process MRP0: CRITICAL unless applying, WARNING if absent.

    Only successful collections that export standby processes are judged.
    """
    procs = standby_processes.join(successful_collections(collections), K, "left_semi")
    mrp = procs.filter(F.col("process") == "MRP0").select(
        *K, "pid", F.col("status").alias("proc_status"),
        F.when(F.col("status").eqNullSafe(F.lit("APPLYING_LOG")), F.lit(OK))
        .otherwise(F.lit(CRITICAL)).alias("status"))
    absent = (procs.groupBy(*K).agg(F.max(F.col("process").eqNullSafe(F.lit("MRP0"))).alias("has_mrp"))
              .filter(~F.col("has_mrp"))
              .select(*K, F.lit(None).cast("string").alias("pid"),
                      F.lit(None).cast("string").alias("proc_status"), F.lit(WARNING).alias("status")))
    return mrp.unionByName(absent)


def config_drift(databases: DataFrame, dest_status: DataFrame, expected=None) -> DataFrame:
    """Each replication setting of a physical destination that differs from the expected one.

    The five settings become rows and are compared with the expected
    values, exactly; NULL counts as different. Every difference is CRITICAL.
    """
    expected = expected or EXPECTED_CONFIG
    pairs = (dest_status.filter(F.col("type") == "PHYSICAL")
             .select(*K, "dest_id", "recovery_mode", "database_mode")
             .join(databases.select(*K, "protection_mode", "database_role", "switchover_status"), K, "inner"))
    # One (setting, actual, expected) struct per setting, exploded to rows; the
    # expected value rides along, so no lookup is needed afterwards.
    settings = F.array(*[F.struct(F.lit(name).alias("setting"), F.col(name).cast("string").alias("actual"),
                                  F.lit(value).alias("expected")) for name, value in expected])
    return (pairs.select(*K, "dest_id", F.inline(settings))
            .filter(~F.col("actual").eqNullSafe(F.col("expected")))
            .select(*K, "dest_id", "setting", "actual", "expected", F.lit(CRITICAL).alias("status")))
