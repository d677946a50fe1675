"""Stored offsets survive a commit that breaks off, and metric documents stay valid JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.audit import change_messages, publishable_changes
from fleetlens.plans.audit import run_vm_change_publish
from fleetlens.sources.increments import OFFSET_SCHEMA, ConcurrentCommit, OffsetStore
from fleetlens.streaming.audit import AUDIT_DDL, INVENTORY_DDL


def test_a_version_is_committed_whole_and_once(spark, tmp_path):
    store = OffsetStore(spark, str(tmp_path))
    assert store.version == 0 and store.offsets().count() == 0
    halves = spark.createDataFrame([(1,), (2,)], "event_id long")
    broken = spark.createDataFrame([("x", 7, 3)], OFFSET_SCHEMA).withColumn("id", F.raise_error(F.lit("broken off")).cast("long"))
    with pytest.raises(Exception, match="broken off"):
        store.commit(broken, {"carry": halves})  # after the companion was written
    offsets = spark.createDataFrame([("dc-east", 7, 3)], OFFSET_SCHEMA)
    other = OffsetStore(spark, str(tmp_path))
    assert store.commit(offsets, {"carry": halves}) == 1
    with pytest.raises(ConcurrentCommit):
        other.commit(offsets.withColumn("id", F.lit(9).cast("long")), {"carry": halves})
    again = OffsetStore(spark, str(tmp_path))
    assert again.version == 1 and sorted(r.event_id for r in again.companion("carry", "event_id long").collect()) == [1, 2]
    assert [tuple(r) for r in again.offsets().collect()] == [("dc-east", 7, 3)]
    assert again.commit(offsets, {"carry": halves.limit(1)}) == 2
    assert again.accumulated("carry", "event_id long").count() == 3


def test_increments_mark_shared_disks_as_the_whole_log_does(spark, tmp_path):
    # Made up for the test: disks of three VMs on units A and B, added one after the other.
    row = lambda n, vm, key, lun: (n, "dc", vm, "vm", "10.0.0.1", 2, "disk_space", 0, 2 ** 21 * n, dt.datetime(2024, 3, 1), None, 1, key, lun)
    log = spark.createDataFrame([row(1, 1, 1, "A"), row(2, 1, 2, "B"), row(3, 2, 1, "A"), row(4, 3, 5, "B"), row(5, 2, 1, None), row(6, 3, 6, "C"),
                                 row(7, 1, 1, "A"), row(8, 3, 6, "C")], AUDIT_DDL)
    state = spark.createDataFrame([], INVENTORY_DDL)
    folder = str(tmp_path)
    for upto in (2, 4, 6, 8):
        run_vm_change_publish(spark, log.filter(F.col("id") <= upto), state, f"{folder}/state", folder)
        sent = spark.read.parquet(f"{folder}/messages").filter(F.col("id") > upto - 2).select("area", "id", "value")
        whole = change_messages(publishable_changes(log.filter(F.col("id") <= upto), state)).filter(F.col("id") > upto - 2)
        assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, whole.collect()))
    assert spark.read.parquet(f"{folder}/messages").count() == 8
