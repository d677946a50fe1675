"""Storage checks: tablespaces, ASM disk groups, recovery area, archive logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import floor_ratio, half_up_ratio
from fleetlens.functions.status import CRITICAL, OK, WARNING, grade

K = ["db_id", "snapshot_ts"]
MIB = 2 ** 20
GIB = 2 ** 30
# Archive destination value that points at the recovery area.
RECOVERY_DEST = "USE_DB_RECOVERY_FILE_DEST"


def _tablespace_totals(data_files: DataFrame, free_space: DataFrame, skip_undo: bool,
                       include_full: bool = False) -> DataFrame:
    """Sum data-file and free-extent bytes per collection and tablespace.

    Aggregating each side before the join keeps the sums right (a join first
    would multiply rows) and shrinks both sides to one row per tablespace
    before the shuffle join.
    """
    files = data_files
    if skip_undo:
        files = files.filter(~F.col("tablespace_name").startswith("UNDO"))
    total = files.groupBy(*K, "tablespace_name").agg(F.sum("bytes").alias("total_bytes"))
    free = free_space.groupBy(*K, "tablespace_name").agg(F.sum("bytes").alias("free_bytes"))
    joined = total.join(free, K + ["tablespace_name"], "left" if include_full else "inner")
    if include_full:
        joined = joined.withColumn("free_bytes", F.coalesce("free_bytes", F.lit(0)))
    return joined


def tablespace_usage(data_files: DataFrame, free_space: DataFrame, w=80, c=90,
                     include_full: bool = False) -> DataFrame:
    """Tablespaces whose used share exceeds ``w``, graded against ``w`` and ``c``.

    ``util_pct = round((total - free) / total, 4) * 100``; undo tablespaces are
    skipped. A tablespace with no free-space row is completely full; it is left
    out unless ``include_full`` is set.
    """
    t = _tablespace_totals(data_files, free_space, skip_undo=True, include_full=include_full)
    used = F.col("total_bytes") - F.col("free_bytes")
    util = (half_up_ratio(used, F.col("total_bytes"), 4) * 100).cast("decimal(38,2)")
    return (t.withColumn("util", util)
            .filter(F.col("util") > F.lit(w))
            .select(*K, "tablespace_name",
                    half_up_ratio(F.col("total_bytes"), F.lit(MIB), 0).cast("double").alias("total_mb"),
                    half_up_ratio(F.col("free_bytes"), F.lit(MIB), 2).cast("double").alias("free_mb"),
                    F.col("util").cast("double").alias("util_pct"),
                    F.when(F.col("util") > F.lit(c), F.lit(CRITICAL)).otherwise(F.lit(WARNING)).alias("status")))


def tablespace_size(data_files: DataFrame, free_space: DataFrame, min_gb=1) -> DataFrame:
    """Tablespaces (undo included) using at least ``min_gb`` GiB.

    Total and free GiB are each rounded to whole numbers before subtracting.
    """
    t = _tablespace_totals(data_files, free_space, skip_undo=False)
    used = (half_up_ratio(F.col("total_bytes"), F.lit(GIB), 0)
            - half_up_ratio(F.col("free_bytes"), F.lit(GIB), 0)).cast("bigint")
    return (t.select(*K, "tablespace_name", used.alias("used_gb"))
            .filter(F.col("used_gb") >= F.lit(min_gb))
            .withColumn("status", F.lit(OK)))


def _util_pct(total: str, free: str):
    return (half_up_ratio(F.col(total) - F.col(free), F.col(total), 4) * 100).cast("double")


def diskgroup_usage(diskgroups: DataFrame, w=80, c=90) -> DataFrame:
    """Every ASM disk group row with whole-GiB sizes and a graded used share.

    A zero or NULL total gives a NULL share, graded CRITICAL.
    """
    return diskgroups.select(
        *K, "name",
        floor_ratio(F.col("total_mb"), F.lit(1024)).alias("total_gb"),
        floor_ratio(F.col("total_mb") - F.col("free_mb"), F.lit(1024)).alias("used_gb"),
        _util_pct("total_mb", "free_mb").alias("util_pct"),
    ).withColumn("status", grade(F.col("util_pct"), w, c))


def recovery_area_usage(recovery_area: DataFrame, w=80, c=90) -> DataFrame:
    """Summed used percentage of the recovery area per collection; NULL is CRITICAL."""
    return (recovery_area.groupBy(*K)
            .agg(F.sum("percent_space_used").cast("double").alias("used_pct"))
            .withColumn("status", grade(F.col("used_pct"), w, c)))


def archive_dest_usage(archive_dest: DataFrame, recovery_dest: DataFrame, diskgroups: DataFrame,
                       w=80, c=90) -> DataFrame:
    """Usage of the disk group each valid archive destination writes to.

    The group is the destination without its leading ``+``, upper-cased. A
    destination that points at the recovery area resolves through the recovery
    destination's name instead (without its first character, upper-cased).
    Destinations with no matching disk group give no row; repeated rows stay
    repeated.
    """
    dest = (archive_dest.filter(F.col("status") == "VALID")
            .select(*K, "dest_id", F.upper(F.ltrim(F.col("destination"), F.lit("+"))).alias("grp")))
    via_recovery = F.col("grp") == F.lit(RECOVERY_DEST)
    recovery = recovery_dest.select(*K, F.upper(F.expr("substr(name, 2)")).alias("recovery_grp"))
    # Each branch keeps its own rows: a direct destination never meets the
    # recovery rows, so several recovery rows cannot multiply it.
    resolved = (dest.filter(~via_recovery.eqNullSafe(True))
                .unionByName(dest.filter(via_recovery).join(recovery, K)
                             .select(*K, "dest_id", F.col("recovery_grp").alias("grp"))))
    groups = diskgroups.select(*K, F.upper("name").alias("grp"), F.col("name").alias("diskgroup"),
                               "total_mb", "free_mb")
    return (resolved.join(groups, K + ["grp"], "inner")
            .select(*K, "dest_id", "diskgroup", _util_pct("total_mb", "free_mb").alias("util_pct"))
            .withColumn("status", grade(F.col("util_pct"), w, c)))


def successful_collections(collections: DataFrame) -> DataFrame:
    """Distinct collections whose attempt succeeded (no collector error)."""
    return collections.filter(F.col("error").isNull()).select(*K).distinct()


def archive_volume(collections: DataFrame, archived_log: DataFrame, max_count=200, max_gb=100) -> DataFrame:
    """Count and GiB of archived logs from yesterday 00:00 to today 00:00, both included."""
    logs = (archived_log
            .filter(F.col("first_time").between(
                F.date_sub(F.to_date("snapshot_ts"), 1).cast("timestamp_ntz"),
                F.to_date("snapshot_ts").cast("timestamp_ntz")))
            .groupBy(*K)
            .agg(F.count(F.lit(1)).alias("n_logs"), F.sum("blocks").alias("blocks")))
    size = F.coalesce(half_up_ratio(F.col("blocks").cast("decimal(38,0)") * 512, F.lit(GIB), 2),
                      F.lit(0).cast("decimal(38,2)"))
    out = (successful_collections(collections).join(logs, K, "left")
           .select(*K, F.coalesce("n_logs", F.lit(0)).cast("bigint").alias("n_logs"),
                   size.cast("double").alias("size_gb")))
    return out.withColumn(
        "status",
        F.when((F.col("n_logs") > max_count) | (F.col("size_gb") > max_gb), F.lit(WARNING)).otherwise(F.lit(OK)))
