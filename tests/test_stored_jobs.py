"""Stored jobs write what their query forms return, and a rerun leaves the same output."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.status import status_code
from fleetlens.operators import audit as au
from fleetlens.plans import audit, health
from fleetlens.sources.tables import read_table

from helpers import assert_same_rows, spark_rows


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_audit_log_build_stores_the_log_and_inventory(spark, data_dir, tmp_path):
    root = _root(data_dir)
    out = str(tmp_path / "audit")
    for _ in range(2):
        paths = audit.run_vm_audit_log_build(spark, root, out)
        stored = spark.read.parquet(paths["audit"]).select(*au.AUDIT_COLUMNS)
        assert_same_rows(spark_rows(stored), spark_rows(audit.audit_log(spark, root).select(*au.AUDIT_COLUMNS)))
        inventory = spark.read.parquet(paths["inventory"])
        want = audit.vm_state(spark, root)
        assert_same_rows(spark_rows(inventory.select(*want.columns)), spark_rows(want))


def test_fleet_health_stores_the_report(spark, data_dir, tmp_path):
    root = _root(data_dir)
    paths = health.run_fleet_health(spark, root, str(tmp_path / "health"))
    stored = spark.read.parquet(paths["verdicts"]).drop("snapshot_day")
    want = health.fleet_health_report(spark, root)
    assert_same_rows(spark_rows(stored.select(*want.columns)), spark_rows(want))
    # Each verdict's detail rows are stored, and its state is the worst of theirs.
    details = spark.read.parquet(paths["details"]).groupBy("db_id", "snapshot_ts", "check").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(status_code(F.col("status"))).alias("status_code"))
    judged = want.filter("n_rows > 0").select(*details.columns)
    assert_same_rows(spark_rows(details), spark_rows(judged))
