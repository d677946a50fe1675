"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.status import grade
from fleetlens.operators.temporal import asof_lookup
from fleetlens.sources.increments import advance_offsets, read_increment, union_sites


def test_asof_lookup_takes_latest_row_at_or_below_even_when_its_value_is_null(spark):
    table = spark.createDataFrame([(1, 10, "a"), (1, 20, None), (1, 30, "c"), (2, 5, "x")],
                                  "k int, p int, v string")
    probes = spark.createDataFrame([(1, 9), (1, 10), (1, 25), (1, 99), (2, 4), (3, 1), (1, None)],
                                   "k int, q int")
    got = {(r.k, r.q): r.found for r in asof_lookup(probes, table, ["k"], "q", "p", "v", "found").collect()}
    assert got == {(1, 9): None, (1, 10): "a", (1, 25): None, (1, 99): "c", (2, 4): None, (3, 1): None,
                   (1, None): None}


def test_grade_both_directions_and_null_policy(spark):
    df = spark.createDataFrame([(79.0,), (80.0,), (80.5,), (90.0,), (90.01,), (None,)], "v double")
    high = [r.s for r in df.select(grade(F.col("v"), 80, 90).alias("s")).collect()]
    assert high == ["OK", "OK", "WARNING", "WARNING", "CRITICAL", "CRITICAL"]
    low = [r.s for r in df.select(grade(F.col("v"), 90, 80, high_is_bad=False).alias("s")).collect()]
    assert low == ["CRITICAL", "WARNING", "WARNING", "OK", "OK", "CRITICAL"]


def test_increments_and_offsets(spark):
    events = spark.createDataFrame(
        [("east", 1, 100), ("east", 5, 101), ("east", 7, 102), ("west", 2, 200), ("south", 3, 300)],
        "area string, event_id bigint, chain_id bigint")
    offsets = spark.createDataFrame([("east", 5, 101), ("north", 9, None)], "area string, id bigint, cid bigint")
    batch = read_increment(events, offsets, "event_id")
    assert sorted((r.area, r.event_id) for r in batch.collect()) == [("east", 7), ("south", 3), ("west", 2)]
    new = {r.area: (r.id, r.cid) for r in advance_offsets(batch, offsets, "event_id", "chain_id").collect()}
    assert new == {"east": (7, 102), "west": (2, 200), "south": (3, 300), "north": (9, None)}


def test_union_sites_tags_rows(spark):
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,), (3,)], "x int")
    rows = sorted((r.area, r.x) for r in union_sites({"a": one, "b": two}).collect())
    assert rows == [("a", 1), ("b", 2), ("b", 3)]


def test_settings_in_one_pass_match_one_setting_at_a_time(spark):
    from fleetlens.sources.views import MonitoringViews

    t = dt.datetime(2024, 3, 1, 12, 0)
    rows = [
        # Lowest instance wins; a NULL instance sorts after every numbered one.
        (1, t, "gv$parameter", 2, {"name": "undo_retention", "value": " 900 "}),
        (1, t, "gv$parameter", 1, {"name": "undo_retention", "value": "1800"}),
        (1, t, "gv$parameter", None, {"name": "undo_retention", "value": "5"}),
        (1, t, "gv$parameter", None, {"name": "db_block_size", "value": "8192"}),
        (1, t, "gv$parameter", 1, {"name": "sessions", "value": "300"}),
        # Repeated row, and a setting whose value is missing.
        (2, t, "gv$parameter", 1, {"name": "undo_tablespace", "value": "UNDOTBS1"}),
        (2, t, "gv$parameter", 1, {"name": "undo_tablespace", "value": "UNDOTBS1"}),
        (2, t, "gv$parameter", 1, {"name": "db_block_size"}),
        # A collection with none of the asked settings gives no row.
        (3, t, "gv$parameter", 1, {"name": "processes", "value": "150"}),
    ]
    views = MonitoringViews(spark.createDataFrame(
        rows, "db_id bigint, snapshot_ts timestamp_ntz, view_name string, inst_id bigint, fields map<string,string>"))
    names = ["undo_tablespace", "undo_retention", "db_block_size"]
    together = {r.db_id: tuple(r[n] for n in names) for r in views.parameters(names).collect()}
    assert together == {1: (None, "1800", "8192"), 2: ("UNDOTBS1", None, None)}
    for n in names:
        alone = {r.db_id: r.value for r in views.parameter(n, per_instance=False).collect()}
        assert alone == {k: v[names.index(n)] for k, v in together.items() if k in alone}


def _brute_force_doc(object_name, attribute, value_json, hostname, sample_ts):
    """One document by the naming rules, in plain Python (field order is not compared)."""
    import json
    import re

    parts = re.sub(r"[.|:]", "_", object_name).split(",")
    if any(len(p.split("=")) != 2 for p in parts):
        return None
    doc = {}
    for p in parts:
        k, v = p.split("=")
        doc[k] = v
    value = json.loads(value_json)
    if isinstance(value, dict):
        value = {k: v for k, v in value.items() if isinstance(v, (int, float)) and not isinstance(v, bool)}
        if not value:
            return None
    elif isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    doc[attribute] = value
    doc["hostname"] = hostname
    doc["timestamp"] = sample_ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{sample_ts.microsecond // 1000:03d}"
    return doc


def test_an_increment_skips_files_by_its_offsets(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.range(1, 101).selectExpr("id as event_id", "if(id % 2 = 0, 'a', if(id % 3 = 0, null, 'b')) as area").write.parquet(path)
    events = spark.read.parquet(path)
    offsets = spark.createDataFrame([("a", 90), ("a", 80), ("gone", 5)], "area string, id long")
    rows = read_increment(events, offsets, "event_id")
    assert sorted(r.event_id for r in rows.collect()) == sorted([92, 94, 96, 98, 100, *range(1, 101, 2)])
    scan = next(line for line in rows._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line)
    assert "PushedFilters: [Or(" in scan
