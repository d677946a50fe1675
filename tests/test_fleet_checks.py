"""The report of all checks at once agrees with each check's own detail rows, and keeps to the databases' own limits."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.status import status_code
from fleetlens.operators import fleet_checks
from fleetlens.plans import health
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.views import read_relation, unusable_rows

from helpers import assert_same_rows, spark_rows

K = ["db_id", "snapshot_ts"]


def test_the_report_judges_as_each_check_does(spark, data_dir):
    inputs = health.HealthInputs.from_root(spark, os.path.join(data_dir, "odd"))
    assert [c.name for c in health.CHECKS] == list(fleet_checks.CHECKS)
    own = [health.check_details(inputs, c.name).groupBy(*K).agg(F.max(status_code(F.col("status"))).alias("status_code"), F.count(F.lit(1)).alias("n_rows"))
           .select(*K, F.lit(c.name).alias("check"), "status_code", "n_rows") for c in health.CHECKS]
    verdicts = health.fleet_verdicts(inputs).persist()
    known = inputs.collections.select(*K).distinct()
    assert verdicts.count() == known.count() * len(own)
    want = reduce(DataFrame.unionByName, own).join(known, K, "left_semi")
    assert_same_rows(spark_rows(verdicts.filter("n_rows > 0").select(*want.columns)), spark_rows(want))


def made_up(spark, limits: list) -> dict:
    """One database, 70% full on two days, with 100 sessions of 130 allowed and one CPU's worth of limits."""
    days = [dt.datetime(2024, 3, 9), dt.datetime(2024, 3, 10)]
    fields = [("dba_data_files", {"tablespace_name": "DATA", "bytes": "1000"}), ("dba_free_space", {"tablespace_name": "DATA", "bytes": " 300"}),
              ("gv$instance", {"startup_time": "2024-03-08T23:30:00"})]
    rows = spark.createDataFrame([(1, day, view, 1, f) for day in days for view, f in fields], SCHEMAS["db_view_rows"])
    collections = spark.createDataFrame([(1, day, "db", "c", None) for day in days], SCHEMAS["db_collections"])
    none = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("db_sessions", "db_awr_stats")}
    inputs = health.HealthInputs(collections, none["db_sessions"], none["db_awr_stats"], rows)
    table = spark.createDataFrame(limits, SCHEMAS["db_limits"]) if limits is not None else None
    return {(r.snapshot_ts.day, r.check): r for r in health.fleet_verdicts(inputs, table).collect()}


def test_limits_hold_from_their_day_on(spark):
    on = lambda day: dt.datetime(2024, 3, day)
    plain = made_up(spark, None)
    assert made_up(spark, []) == plain and plain[10, "tablespace_usage"].status == "OK"
    assert plain[9, "recent_restarts"].message == "CRITICAL: inst1 is 1800" and plain[9, "recent_restarts"].perfdata == "inst1=1800;3600"
    limits = [(1, "tablespace_usage", "w", on(10), 60.0), (1, "tablespace_usage", "w", on(11), 10.0), (1, "recent_restarts", "min_seconds", on(1), 60.0),
              (1, "recent_restarts", "min_seconds", on(10), None), (1, "tablespace_usage", "c", on(1), -5.0), (2, "tablespace_usage", "w", on(1), 1.0),
              (1, "Tablespace_usage", "w", on(1), 1.0)]
    own = made_up(spark, [*limits, limits[0]])
    assert [own[day, "tablespace_usage"].status for day in (9, 10)] == ["OK", "WARNING"]
    assert own[10, "tablespace_usage"].message == "WARNING: DATA is 70.00" and own[10, "tablespace_usage"].perfdata == "DATA=70.00;60;90"
    assert own[9, "recent_restarts"].status == "OK" and own[10, "recent_restarts"] == plain[10, "recent_restarts"]


def test_unusable_rows_are_kept_with_a_reason(spark):
    day = dt.datetime(2024, 3, 9)
    rows = spark.createDataFrame([(1, day, "dba_data_files", None, {"file_id": "x", "bytes": " 7 ", "blocks": None}),
                                  (2, day, "dba_data_files", None, {"file_id": "3"})], SCHEMAS["db_view_rows"])
    collections = spark.createDataFrame([(1, day, "db", "c", None)] * 2, SCHEMAS["db_collections"])
    typed, unusable = read_relation(rows, collections, "dba_data_files")
    assert [(r.db_id, r.file_id, r.bytes) for r in typed.collect()] == [(1, None, 7)]
    found = [(r.db_id, r.field, r.text, r.reason) for r in unusable.orderBy("db_id").collect()]
    assert found == [(1, "file_id", "x", "not a valid value"), (2, None, '{"file_id":"3"}', "unknown collection")]
    assert unusable_rows(rows, collections).count() == 2
