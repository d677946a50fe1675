"""Reports over time and for VMs older than the feeds, on small frames with known answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators import alerts, capacity, lifecycle, seeds
from fleetlens.operators import audit as au
from fleetlens.plans import health
from fleetlens.sources.tables import SCHEMAS, Tables
from fleetlens.streaming import audit as stream

from helpers import assert_same_rows, spark_rows


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def image(mem=None, cpu=None, ip=None, state="running"):
    return (mem, cpu, 1, 1, ip, state)


def test_an_outage_lasts_from_its_first_shutdown_to_the_next_start(spark):
    power = spark.createDataFrame(
        [("a", 1, 7, "poweron", at(1, 8), "x"), ("a", 3, 7, "shutdown", at(1, 9, 1), "z"),
         ("a", 4, 7, "shutdown", at(1, 9), "y"), ("a", 2, 7, "poweron", at(1, 9, 30), "x"),
         ("a", 5, 8, "shutdown", at(1, 10), "w")],
        "area string, event_id long, vm_id long, event_type string, event_time timestamp_ntz, username string")
    assert sorted(map(tuple, lifecycle.vm_outages(power).collect())) == [
        ("a", 7, 4, at(1, 9), at(1, 9, 30), 1800, "y"), ("a", 8, 5, at(1, 10), None, None, "w")]


def test_seeded_vms_keep_their_names_and_follow_later_changes(spark):
    seed = spark.createDataFrame(
        [("a", 1, at(5), "web", None, "init", None)] * 2 + [("a", 2, at(5), "None", "10.0.0.9", "init", at(1))],
        SCHEMAS["vm_seed"])
    changes = spark.createDataFrame([
        ("a", 1, at(4), "UPDATE", 1, image(cpu=1), image(cpu=2)),  # already in the seed row
        ("a", 10, at(6), "UPDATE", 1, image(cpu=2), image(cpu=4)),
        ("a", 11, at(7), "UPDATE", 1, image(), image(ip="162.0.0.1")),
        ("a", 12, at(7), "UPDATE", 2, image(cpu=1), image(cpu=2)),
        ("a", 13, at(7), "UPDATE", 2, image(cpu=2), image(cpu=8)),
        ("a", 15, at(8), "DELETE", 2, image(mem=5, cpu=8), None)], SCHEMAS["vm_changes"])
    names = spark.createDataFrame([("a", 14, at(7), 2, "late"), ("a", 16, at(9), 1, "other")], SCHEMAS["vm_names"])
    state = {r.vm_id: tuple(r)[2:] for r in seeds.seeded_inventory(seed, changes, names).collect()}
    assert state == {1: ("web", "162.0.0.1", "exist", None, None), 2: ("late", "10.0.0.9", "drop", at(1), at(8))}

    disks = spark.createDataFrame([("a", 17, at(9), "INSERT", 1, None, (3, 30, "1024"))], SCHEMAS["disk_changes"])
    backing = spark.createDataFrame([("a", 1, 30, "lun", "f")], SCHEMAS["disk_backing"])
    log = seeds.seeded_audit_log(seed, changes, disks, names, backing)
    rows = {(r.id, r.hd_type): (r.vm_name, r.ip_addr, r.op_type, r.old_value, r.new_value) for r in log.collect()}
    assert rows[82, "cpu"] == ("web", "-1", 1, 2, 4)
    assert rows[98, "cpu"] == ("None", "10.0.0.9", 1, 1, 8)  # settled by the later change while unnamed
    assert rows[122, "cpu"] == ("late", "10.0.0.9", 3, 8, 0)
    assert rows[137, "disk_space"] == ("web", "162.0.0.1", 2, 0, 1024)
    assert len(rows) == 8


def test_site_capacity_follows_each_change(spark):
    vms = spark.createDataFrame([
        ("a", 1, at(1), "INSERT", 1, None, image(2048, 2)), ("a", 4, at(2), "UPDATE", 1, image(2048, 2), image(4096, 2)),
        ("a", 2, at(3), "UPDATE", 1, image(1, 1), image(1, 1)),  # arrives late and is overtaken
        ("a", 6, at(4, 17), "DELETE", 1, image(4096, 2), None)], SCHEMAS["vm_changes"])
    disks = spark.createDataFrame([
        ("a", 3, at(1), "INSERT", 1, None, (1, None, " 1048576 ")), ("a", 5, at(2), "INSERT", 1, None, (2, 2, "junk")),
        ("a", 7, at(2), "INSERT", 9, None, (2, 2, "1048576"))], SCHEMAS["disk_changes"])  # a disk of no VM
    got = [tuple(r)[1:] for r in capacity.site_capacity_daily(vms, disks).orderBy("day").collect()]
    held = (1, 2, 4.0, 1.0)
    assert got == [(dt.date(2024, 3, 1), 1, 2, 2.0, 1.0), *[(dt.date(2024, 3, d), *held) for d in (2, 3, 4)],
                   (dt.date(2024, 3, 5), 0, 0, 0.0, 0.0)]


def test_tablespace_growth_is_the_slope_of_the_last_week(spark):
    def rows(day, used):
        total, free = (used + 1) * 2 ** 30, 2 ** 30
        return [(1, at(day), "dba_data_files", None, {"tablespace_name": "T", "bytes": f" {total}"}),
                (1, at(day), "dba_free_space", None, {"tablespace_name": "T", "bytes": str(free)})]
    exports = spark.createDataFrame([*rows(1, 99), *rows(10, 10), *rows(11, 12), *rows(12, 14)], SCHEMAS["db_view_rows"])
    row, = capacity.tablespace_growth(exports).collect()
    assert tuple(row)[:6] == (1, "T", at(10), at(12), 3, 14.0) and abs(row.growth_gb_per_day - 2) < 1e-9


def test_alert_lines_name_each_object(spark):
    collections = spark.createDataFrame([(1, at(1), "d", "c", None), (1, at(2), "d", "c", "ORA-1"),
                                         (1, at(3), "d", "c", None)], SCHEMAS["db_collections"])
    details = spark.createDataFrame([(1, at(1), "B", None, None, "CRITICAL"), (1, at(1), "USERS", 1000.0, 85.0, "WARNING")],
                                    "db_id long, snapshot_ts timestamp_ntz, name string, size double, util_pct double, status string")
    got = alerts.usage_alerts(details, collections, "t", "Tablespace", "name", "size", "MB").orderBy("snapshot_ts")
    assert [tuple(r)[3:] for r in got.collect()] == [
        ("CRITICAL", "CRITICAL: USERS usage is 85.00%;size 1000MB, B usage is U%;size UMB", "'USERS'=85.00;80;90 'B'=U;80;90"),
        ("CRITICAL", "CRITICAL: ORA-1", ""), ("OK", "OK: Tablespace usage is OK", "")]


def test_incidents_are_unbroken_runs(spark):
    states = ["OK", "WARNING", "CRITICAL", "OK", "WARNING"]
    verdicts = spark.createDataFrame(
        [(1, at(d), "c", s, ["OK", "WARNING", "CRITICAL"].index(s)) for d, s in enumerate(states, 1)],
        "db_id long, snapshot_ts timestamp_ntz, check string, status string, status_code int")
    got = sorted(map(tuple, alerts.incidents(verdicts).collect()))
    assert got == [(1, "c", at(2), at(4), "CRITICAL", 2, 1), (1, "c", at(5), None, "WARNING", 1, 0)]


def test_health_increments_publish_each_verdict_once(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "increments")
    first = spark.read.parquet(health.run_fleet_health_increment(spark, root, out))
    offsets = Tables(spark, root).db_publish_offsets
    report = health.fleet_health_report(spark, root).join(offsets, "db_id", "left")
    new = report.filter(F.col("last_snapshot_ts").isNull() | (F.col("snapshot_ts") > F.col("last_snapshot_ts")))
    assert_same_rows(spark_rows(first), spark_rows(new.select(*first.columns)))
    assert spark.read.parquet(health.run_fleet_health_increment(spark, root, out)).count() == 0


def test_the_stream_goes_on_from_a_compacted_log(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    job = stream.AuditLogStream(spark, str(tmp_path / "log"), t.disk_backing)
    job.prepare()

    def arrive(batch_id, part):
        rows = None
        for name in stream.FEEDS:
            feed = getattr(t, name).filter(part)
            tagged = feed.select(F.lit(name).alias("feed"), "area", "vm_id", F.struct(*feed.columns).alias(name))
            rows = tagged if rows is None else rows.unionByName(tagged, allowMissingColumns=True)
        job.process(rows, batch_id)

    arrive(0, F.col("seq") % 2 == 0)
    before = spark_rows(stream.current_audit_log(spark, job.out_dir))
    stored = spark.read.schema(stream.AUDIT_DDL).parquet(stream.compact(spark, job.out_dir)).select(*au.AUDIT_COLUMNS)
    assert_same_rows(spark_rows(stored), before)
    assert_same_rows(spark_rows(stream.current_audit_log(spark, job.out_dir)), before)
    arrive(1, F.col("seq") % 2 == 1)
    want = au.audit_log(t.vm_changes, t.disk_changes, t.vm_names, t.disk_backing).select(*au.AUDIT_COLUMNS)
    assert_same_rows(spark_rows(stream.current_audit_log(spark, job.out_dir)), spark_rows(want))
    again = spark.read.schema(stream.AUDIT_DDL).parquet(stream.compact(spark, job.out_dir)).select(*au.AUDIT_COLUMNS)
    assert_same_rows(spark_rows(again), spark_rows(want))
