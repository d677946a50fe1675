"""VM audit-log jobs: the log and inventory from the feeds, and the incremental change publish.

``run_vm_audit_log_build`` stores the log partitioned by site and the current
inventory beside it; ``run_vm_change_publish`` publishes rows above each
site's offset as JSON messages and advances the offsets after the write.
Whether a disk is shared depends on the whole log; a stored index of storage
units answers that, so that a run reads only new rows of the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import audit as au
from fleetlens.operators import capacity, seeds
from fleetlens.session import materialize, scratch_path
from fleetlens.operators import lifecycle as lc
from fleetlens.sources.increments import OffsetStore, advance_offsets, read_increment
from fleetlens.sources.sinks import topic_records, write_topic
from fleetlens.sources.tables import Tables


def _feeds(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.vm_changes, t.disk_changes, t.vm_names, t.disk_backing


def vm_created(spark, root):
    return au.vm_created(Tables(spark, root).vm_changes)


def vm_deleted(spark, root):
    t = Tables(spark, root)
    return au.vm_deleted(t.vm_changes, t.vm_names)


def hardware_changes(spark, root):
    return au.hardware_changes(Tables(spark, root).vm_changes)


def settle_provisional(spark, root):
    t = Tables(spark, root)
    return au.settle_provisional(t.vm_changes, t.vm_names)


def activate_on_first_ip(spark, root):
    t = Tables(spark, root)
    return au.activate_on_first_ip(t.vm_changes, t.vm_names)


def ip_changes(spark, root):
    return au.ip_changes(Tables(spark, root).vm_changes)


def backfill_names(spark, root):
    t = Tables(spark, root)
    return au.backfill_names(t.vm_changes, t.vm_names)


def vm_state(spark, root):
    t = Tables(spark, root)
    return au.vm_state(t.vm_changes, t.vm_names)


def seeded_vm_inventory(spark, root):
    """The inventory with the VMs that were there before the feeds began."""
    t = Tables(spark, root)
    return seeds.seeded_inventory(t.vm_seed, t.vm_changes, t.vm_names)


def seeded_vm_audit(spark, root):
    """The audit log of the VMs that were there before the feeds began."""
    return seeds.seeded_audit_log(Tables(spark, root).vm_seed, *_feeds(spark, root))


def site_capacity_daily(spark, root):
    t = Tables(spark, root)
    return capacity.site_capacity_daily(t.vm_changes, t.disk_changes)


def vm_density_report(spark, root):
    t = Tables(spark, root)
    return capacity.vm_density_report(t.vm_changes, t.disk_changes)


def disk_added(spark, root):
    t = Tables(spark, root)
    return au.disk_added(t.disk_changes, t.disk_backing)


def disk_removed(spark, root):
    t = Tables(spark, root)
    return au.disk_removed(t.disk_changes, t.disk_backing)


def disk_resized(spark, root):
    return au.disk_resized(Tables(spark, root).disk_changes)


def audit_log(spark, root):
    return au.audit_log(*_feeds(spark, root))


def _log_and_state(spark, root):
    """The audit log and inventory for the steps that reuse them.

    The per-VM facts both are built from are aggregated once and stored; the
    log is stored too, and the inventory is a projection of the stored facts.
    """
    vm_changes, disk_changes, vm_names, disk_backing = _feeds(spark, root)
    facts = materialize(au.vm_facts(vm_changes, vm_names), "facts")
    log = materialize(au.audit_log(vm_changes, disk_changes, vm_names, disk_backing, facts=facts), "audit")
    return log, au.vm_state(vm_changes, vm_names, facts=facts)


def reconcile_ips(spark, root):
    log, state = _log_and_state(spark, root)
    return au.reconcile_ips(log, state).select("area", "id", "vm_id", "ip_addr")


def mark_shared_disks(spark, root):
    return au.mark_shared_disks(materialize(audit_log(spark, root), "audit"))


def normalize_changes(spark, root):
    log, state = _log_and_state(spark, root)
    return au.publishable_changes(log, state)


def change_messages(spark, root):
    return au.change_messages(normalize_changes(spark, root))


def vm_audit_log_build(spark, root):
    """Store the audit log and the inventory, and return the log as stored (the rows of :func:`audit_log`)."""
    paths = run_vm_audit_log_build(spark, root, scratch_path(spark, "audit-build"))
    schema = audit_log(spark, root).select(*au.AUDIT_COLUMNS).schema
    return spark.read.schema(schema).parquet(paths["audit"]).select(*au.AUDIT_COLUMNS)


def run_vm_audit_log_build(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Store the audit log (partitioned by site) and the current inventory.

    Reruns overwrite the sites they rebuild (dynamic partition overwrite), so a
    rerun on the same feeds yields the same ids and rows.
    """
    vm_changes, disk_changes, vm_names, disk_backing = _feeds(spark, root)
    facts = materialize(au.vm_facts(vm_changes, vm_names), "facts")
    log = au.audit_log(vm_changes, disk_changes, vm_names, disk_backing, facts=facts).select(*au.AUDIT_COLUMNS)
    paths = {"audit": os.path.join(out, "audit"), "inventory": os.path.join(out, "inventory")}
    # Rebalancing gives few large files per site, and splits a large site over several tasks.
    (log.hint("rebalance", F.col("area")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("area").parquet(paths["audit"]))
    (au.vm_state(vm_changes, vm_names, facts=facts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("area").parquet(paths["inventory"]))
    return paths


UNIT_DISKS = "lun_uuid string, area string, vm_id bigint, update_key bigint, n_rows bigint"


def change_increment(audit: DataFrame, state: DataFrame, offsets: DataFrame, units: DataFrame, offset_hours: int = 8):
    """Messages of the audit rows above each site's offset, the advanced offsets, and what the rows add to the index of storage units.

    Only the new rows are read from the log. Whether their disks are shared
    depends on all earlier rows too; of those, ``units`` holds the counts by
    storage unit (:func:`fleetlens.operators.audit.unit_disks`), and only units
    of disks among the new rows are looked up.
    """
    fresh = read_increment(audit, offsets, "id")
    added = au.unit_disks(fresh)
    disk = ["area", "vm_id", "update_key"]
    known = units.unionByName(added)
    touched = known.join(fresh.filter(F.col("hd_type") == "disk_space").select(*disk), disk, "left_semi").select("lun_uuid").distinct()
    shared = au.mark_shared_disks(fresh, known.join(touched, "lun_uuid", "left_semi"))
    messages = au.change_messages(au.normalize_changes(au.reconcile_ips(fresh, state), shared, offset_hours))
    return messages, advance_offsets(fresh, offsets, "id", chain=None), added


def vm_change_publish(spark, root):
    """Publish all change messages in one run from empty offsets, and return them as published."""
    out = scratch_path(spark, "change-publish")
    run_vm_change_publish(spark, *_log_and_state(spark, root), os.path.join(out, "state"), out)
    messages = spark.read.schema("area string, id bigint, value string").parquet(os.path.join(out, "messages"))
    return messages.drop("batch")


def run_vm_change_publish(spark: SparkSession, audit: DataFrame, state: DataFrame, state_dir: str,
                          out_dir: str, topic: str = "vm-events") -> int:
    """Publish one increment to ``out_dir/messages``; commit the offsets and the index of storage units after the write."""
    store = OffsetStore(spark, state_dir)
    version = store.version + 1
    messages, new_offsets, units = change_increment(audit, state, store.offsets(), store.accumulated("units", UNIT_DISKS))
    (messages.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), "value", "area", "id")
     .withColumn("batch", F.lit(version))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
     .parquet(os.path.join(out_dir, "messages")))
    return store.commit(new_offsets, {"units": units})


def publish_events(spark: SparkSession, root: str, topic: str = "vm-events") -> DataFrame:
    """Write change and lifecycle messages to one topic's folder, unkeyed, and return them as written (``topic, key, value, kind``)."""
    changes = change_messages(spark, root)
    lifecycle = lc.lifecycle_messages(lc.normalize_events(Tables(spark, root).vm_events))
    records, out = topic_records({"change": changes, "lifecycle": lifecycle}, topic), scratch_path(spark, topic)
    write_topic(records, out)
    return spark.read.schema(records.schema).parquet(out)
