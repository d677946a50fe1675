"""Capacity over time: what each site's VMs are allocated, and how fast tablespaces grow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_edges
from fleetlens.operators.audit import disk_rows, vm_rows

GIB = 2 ** 30
_VM = ["area", "vm_id"]


def _latest_per_day(feed: DataFrame, key: list[str], value: Column) -> DataFrame:
    """The days on which an object's latest change moved on, with that change's ``value``.

    A change that arrives on a later day than one with a higher ``seq`` is
    already overtaken and gives no row.
    """
    daily = feed.groupBy(*key, "day").agg(F.max("seq").alias("seq"), F.max_by(value, "seq").alias("value"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (daily.withColumn("overtaken", F.max("seq").over(earlier) > F.col("seq"))
            .filter(~F.coalesce("overtaken", F.lit(False))).select(*key, "day", "value"))


def site_capacity_daily(vm_changes: DataFrame, disk_changes: DataFrame, offset_hours: int = 8) -> DataFrame:
    """VMs per site at the end of each local day, with their CPUs, memory and disk.

    Each object contributes only on the days when it changed, as a difference,
    and the differences are summed up over a site's calendar. No step lists
    every VM for every day.
    """
    day = F.to_date(F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(offset_hours))).alias("day")
    vms = vm_changes.select(*_VM, "seq", day, (F.col("op") != "DELETE").alias("exists"), F.coalesce(
        "after.num_vcpu", F.lit(0)).alias("vcpus"), F.coalesce("after.mem_size_mb", F.lit(0)).alias("mem_mb"))
    deleted = F.col("op") == "DELETE"
    capacity = strip_edges(F.col("after.hardware_device_capacity_in")).try_cast("bigint")
    disks = disk_changes.select(
        *_VM, "seq", day, F.when(deleted, F.col("before.update_key")).otherwise(F.col("after.update_key"))
        .alias("update_key"), F.when(deleted, F.lit(0)).otherwise(F.coalesce(capacity, F.lit(0))).alias("kib"))
    per_disk = Window.partitionBy(*_VM, "update_key").orderBy("day")
    disk_steps = (_latest_per_day(disks, [*_VM, "update_key"], F.col("kib"))
                  .withColumn("kib_step", F.col("value") - F.lag("value", 1, 0).over(per_disk))
                  .groupBy(*_VM, "day").agg(F.sum("kib_step").alias("kib_step")))
    images = _latest_per_day(vms, _VM, F.struct("exists", "vcpus", "mem_mb")).withColumnRenamed("value", "vm")

    history = Window.partitionBy(*_VM).orderBy("day")
    timeline = (images.join(disk_steps, [*_VM, "day"], "full")
                .withColumn("vm", F.last("vm", ignorenulls=True).over(history))
                .withColumn("kib", F.coalesce(F.sum("kib_step").over(history), F.lit(0))))
    there = F.coalesce("vm.exists", F.lit(False))
    totals = {"n_vms": F.lit(1), "vcpus": F.col("vm.vcpus"), "mem_mb": F.col("vm.mem_mb"), "kib": F.col("kib")}
    held = timeline.select(*_VM, "day", *[F.when(there, v).otherwise(F.lit(0)).cast("bigint").alias(n)
                                          for n, v in totals.items()])
    steps = (held.select("area", "day", *[(F.col(n) - F.lag(n, 1, 0).over(history)).alias(n) for n in totals])
             .groupBy("area", "day").agg(*[F.sum(n).alias(n) for n in totals]))

    days = vm_changes.select("area", day).union(disk_changes.select("area", day))
    calendar = (days.groupBy("area").agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .select("area", F.explode(F.sequence("first", "last")).alias("day")))
    site = Window.partitionBy("area").orderBy("day")  # one row a day
    summed = calendar.join(steps, ["area", "day"], "left").select(
        "area", "day", *[F.coalesce(F.sum(n).over(site), F.lit(0)).alias(n) for n in totals])
    return summed.select("area", "day", "n_vms", "vcpus", (F.col("mem_mb") / 1024).alias("mem_gb"),
                         (F.col("kib") / 2 ** 20).alias("disk_gb"))


def tablespace_growth(view_rows: DataFrame, days: int = 7) -> DataFrame:
    """GiB a day by which each tablespace grew over its database's last week of collections.

    The growth is the slope of the least-squares line of used GiB against time.
    A collection counts for a tablespace if it gave both its file sizes and its
    free space. Both sums come from one pass over the exports.
    """
    size = strip_edges(F.col("fields")["bytes"]).try_cast("bigint")
    is_file = F.col("view_name") == "dba_data_files"
    sums = (view_rows.filter(F.col("view_name").isin("dba_data_files", "dba_free_space"))
            .groupBy("db_id", "snapshot_ts", F.col("fields")["tablespace_name"].alias("tablespace_name"))
            .agg(F.sum(F.when(is_file, size)).alias("total"), F.sum(F.when(~is_file, size)).alias("free"),
                 F.bool_or(is_file).alias("has_files")))
    newest = F.max(F.when(F.col("has_files"), F.col("snapshot_ts"))).over(Window.partitionBy("db_id"))
    week = (sums.withColumn("newest", newest)
            .filter(F.col("snapshot_ts").between(F.col("newest") - F.make_dt_interval(F.lit(days)), F.col("newest")))
            .filter(F.col("tablespace_name").isNotNull() & F.col("total").isNotNull() & F.col("free").isNotNull())
            .withColumn("used", (F.col("total") - F.col("free")) / GIB)
            .withColumn("day", F.timestamp_diff("MICROSECOND", F.col("newest"), F.col("snapshot_ts")) / 86_400e6))
    return week.groupBy("db_id", "tablespace_name").agg(
        F.min("snapshot_ts").alias("first_ts"), F.max("snapshot_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_collections"), F.max_by("used", "snapshot_ts").alias("used_gb"),
        F.when(F.count(F.lit(1)) > 1, F.regr_slope("used", "day")).alias("growth_gb_per_day"))


def vm_density_report(vm_changes: DataFrame, disk_changes: DataFrame, offset_hours: int = 8) -> DataFrame:
    """How many VMs each site created, dropped and resized in each local month; a VM counts once in each column.

    A change of CPUs, memory, network cards, disk count or a disk's size
    resizes a VM. Disks added or removed don't. Months without any are left out.
    """
    rows = vm_rows(vm_changes).unionByName(disk_rows(disk_changes), allowMissingColumns=True)
    month = F.to_date(F.date_trunc("month", F.col("event_time") + F.make_dt_interval(F.lit(0), F.lit(offset_hours))))
    on_vm = F.col("hd_type") != "disk_space"
    kinds = {"n_created": (F.col("op_type") == 2) & on_vm, "n_dropped": (F.col("op_type") == 3) & on_vm,
             "n_resized": (F.col("op_type") == 1) & (F.col("hd_type") != "ip")}
    vms = rows.groupBy("area", month.alias("month"), "vm_id").agg(*[F.max(held).alias(name) for name, held in kinds.items()])
    counts = vms.groupBy("area", "month").agg(*[F.count_if(name).alias(name) for name in kinds])
    return counts.filter(F.greatest(*kinds) > 0)
