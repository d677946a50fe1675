"""Streaming jobs end in the same state as their batch forms, across restarts and late files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import audit as au
from fleetlens.operators import lifecycle as lc
from fleetlens.operators import seeds
from fleetlens.sources.tables import SCHEMAS, read_table, schema_of
from fleetlens.streaming import audit as audit_stream
from fleetlens.streaming import lifecycle as pair_stream
from fleetlens.streaming import metrics as metric_stream

from helpers import assert_same_rows, spark_rows


def _land(table, folder: str, parts: list, start: int = 1_700_000_000) -> list[str]:
    """Write row subsets of ``table`` as files with rising modification times (their arrival order)."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, mask in enumerate(parts):
        path = os.path.join(folder, f"part-{len(os.listdir(folder)):03d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (start + i, start + i))
        paths.append(path)
    return paths


def _seq_parts(table, column: str, late_first: bool = True):
    """Three arrival files: the upper half of ``column``, then the lower half, then a repeat of a slice."""
    values = table.column(column)
    mid = pc.approximate_median(values).as_py()
    upper = pc.greater(values, mid)
    lower = pc.less_equal(values, mid)
    repeat = pc.less_equal(values, pc.min(values).as_py() + (mid - pc.min(values).as_py()) // 4)
    return [upper, lower, repeat] if late_first else [lower, upper, repeat]


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    root = os.path.join(data_dir, "odd")
    return root if os.path.isdir(root) else os.path.join(data_dir, "sf0.001")


def test_audit_stream_matches_batch_across_restart(spark, odd_dir, tmp_path):
    landing = {name: str(tmp_path / "landing" / name) for name in audit_stream.FEEDS}
    tables = {name: pq.read_table(os.path.join(odd_dir, f"{name}.parquet")) for name in audit_stream.FEEDS}
    parts = {name: _seq_parts(tables[name], "seq") for name in audit_stream.FEEDS}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    backing = os.path.join(odd_dir, "disk_backing.parquet")

    # First run sees the later rows only; the restart then receives the earlier (late) rows and repeats.
    for name in audit_stream.FEEDS:
        _land(tables[name], landing[name], parts[name][:1])
    audit_stream.run_audit_log_stream(spark, landing, backing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for name in audit_stream.FEEDS:
        _land(tables[name], landing[name], parts[name][1:], start=1_700_000_100)
    audit_stream.run_audit_log_stream(spark, landing, backing, out, ckpt, max_files_per_trigger=1).awaitTermination()

    feeds = [read_table(spark, odd_dir, n) for n in ("vm_changes", "disk_changes", "vm_names", "disk_backing")]
    want = au.audit_log(*feeds).select(*au.AUDIT_COLUMNS)
    got = audit_stream.current_audit_log(spark, out)
    assert got.groupBy("area", "id").count().filter("count > 1").count() == 0
    assert_same_rows(spark_rows(got), spark_rows(want))
    inventory = au.vm_state(feeds[0], feeds[2]).select(*audit_stream.INVENTORY_COLUMNS)
    assert_same_rows(spark_rows(audit_stream.current_inventory(spark, out)), spark_rows(inventory))


def test_audit_batch_step_is_idempotent(spark, odd_dir, tmp_path):
    """A micro-batch replayed after a failure leaves the same output as one clean run."""
    feeds = {name: read_table(spark, odd_dir, name) for name in audit_stream.FEEDS}
    batch = arrivals(feeds, F.lit(True))
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "out"), read_table(spark, odd_dir, "disk_backing"))
    job.prepare()
    job.process(batch, 0)
    first = spark_rows(audit_stream.current_audit_log(spark, str(tmp_path / "out")))
    job.process(batch, 0)
    assert spark_rows(audit_stream.current_audit_log(spark, str(tmp_path / "out"))) == first
    assert sum(first.values()) == au.audit_log(*[read_table(spark, odd_dir, n) for n in (
        "vm_changes", "disk_changes", "vm_names", "disk_backing")]).count()


def arrivals(feeds: dict, part) -> DataFrame:
    """The rows of all feeds for which ``part`` holds, as one micro-batch."""
    batch = None
    for name, df in feeds.items():
        tagged = df.filter(part).select(F.lit(name).alias("feed"), "area", "vm_id", F.struct(*df.columns).alias(name))
        batch = tagged if batch is None else batch.unionByName(tagged, allowMissingColumns=True)
    return batch


def test_batches_in_order_need_no_earlier_feed_rows(spark, odd_dir, tmp_path, monkeypatch):
    feeds = {name: read_table(spark, odd_dir, name) for name in audit_stream.FEEDS}
    backing, seed = read_table(spark, odd_dir, "disk_backing"), read_table(spark, odd_dir, "vm_seed").limit(0)
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "log"), backing, vm_seed=seed)
    job.prepare()
    stored = job._stored
    monkeypatch.setattr(job, "_stored", lambda name, *rest: stored(name, *rest).filter(F.lit(not name.startswith("feeds/"))))
    ends = [-1, *(int(q) for q in feeds["vm_changes"].agg(F.percentile("seq", F.array(*map(F.lit, (0.4, 0.8))))).first()[0]), 2 ** 62]
    for n, (low, high) in enumerate(zip(ends, ends[1:])):
        job.process(arrivals(feeds, (F.col("seq") > low) & (F.col("seq") <= high)), n)
    want = au.audit_log(*feeds.values(), backing).select(*au.AUDIT_COLUMNS)
    assert_same_rows(spark_rows(audit_stream.current_audit_log(spark, job.out_dir)), spark_rows(want))
    inventory = au.vm_state(feeds["vm_changes"], feeds["vm_names"]).select(*audit_stream.INVENTORY_COLUMNS)
    assert_same_rows(spark_rows(audit_stream.current_inventory(spark, job.out_dir)), spark_rows(inventory))


def test_site_stream_covers_seeded_vms(spark, odd_dir, tmp_path):
    feeds = {name: read_table(spark, odd_dir, name) for name in audit_stream.FEEDS}
    backing, seed = read_table(spark, odd_dir, "disk_backing"), read_table(spark, odd_dir, "vm_seed")
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "log"), backing, vm_seed=seed)
    job.prepare()
    for n, part in enumerate([F.col("seq") % 3 == 0, F.col("seq") % 3 > 0]):
        job.process(arrivals(feeds, part), n)
    tables = [feeds["vm_changes"], feeds["disk_changes"], feeds["vm_names"], backing]
    unseeded = au.audit_log(*tables).join(seed, ["area", "vm_id"], "left_anti").select(*au.AUDIT_COLUMNS)
    want = unseeded.unionByName(seeds.seeded_audit_log(seed, *tables).select(*au.AUDIT_COLUMNS))
    assert_same_rows(spark_rows(audit_stream.current_audit_log(spark, job.out_dir)), spark_rows(want))
    inventory = seeds.seeded_inventory(seed, feeds["vm_changes"], feeds["vm_names"]).select(*audit_stream.INVENTORY_COLUMNS)
    assert_same_rows(spark_rows(audit_stream.current_inventory(spark, job.out_dir)), spark_rows(inventory))


def test_an_id_inserted_again_lives_twice(spark, tmp_path):
    # Made up for the test: VM 1 is dropped and its id given to a new VM.
    at = lambda day: dt.datetime(2024, 3, day)
    image = lambda ip, mem=1024: (mem, 2, 1, 1, ip, "running")
    changes = spark.createDataFrame([
        ("dc", 10, at(1), "INSERT", 1, None, image(None)), ("dc", 12, at(1), "UPDATE", 1, image(None), image("162.0.0.1")),
        ("dc", 20, at(2), "DELETE", 1, image("162.0.0.1"), None), ("dc", 25, at(2), "UPDATE", 1, image(None), image("162.0.0.9")),
        ("dc", 30, at(3), "INSERT", 1, None, image(None, 4096)), ("dc", 33, at(4), "UPDATE", 1, image(None, 4096), image("162.0.0.2", 4096))],
        SCHEMAS["vm_changes"])
    names = spark.createDataFrame([("dc", 11, at(1), 1, "old"), ("dc", 31, at(3), 1, "new")], SCHEMAS["vm_names"])
    disks, backing = (spark.createDataFrame([], SCHEMAS[n]) for n in ("disk_changes", "disk_backing"))
    state = lambda upto: [tuple(r)[2:] for r in au.vm_state(changes.filter(F.col("seq") <= upto), names.filter(F.col("seq") <= upto)).collect()]
    assert state(25) == [("old", "162.0.0.1", "drop", at(1), at(2))]
    assert state(30) == [("None", None, "create", at(3), None)]
    assert state(33) == [("new", "162.0.0.2", "exist", at(3), None)]
    assert [(r.seq, r.ip_addr) for r in au.activate_on_first_ip(changes, names).collect()] == [(12, "162.0.0.1")]
    want = au.audit_log(changes, disks, names, backing).select(*au.AUDIT_COLUMNS)
    assert {((r.id - 1) // 8, r.vm_name, r.ip_addr) for r in want.collect()} == {
        (10, "old", "162.0.0.1"), (20, "old", "162.0.0.1"), (30, "new", "162.0.0.2")}
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "log"), backing)
    job.prepare()
    feeds = dict(zip(audit_stream.FEEDS, (changes, disks, names)))
    for n, (low, high) in enumerate([(0, 11), (11, 25), (25, 30), (30, 99)]):
        job.process(arrivals(feeds, (F.col("seq") > low) & (F.col("seq") <= high)), n)
    assert_same_rows(spark_rows(audit_stream.current_audit_log(spark, job.out_dir)), spark_rows(want))


def test_a_batch_reads_earlier_log_rows_once(spark, tmp_path):
    # Made up for the test: VM 1 goes on, VM 2 gets a late row, VM 3 has a repeated row; two rows lack a VM or a seq.
    at = dt.datetime(2024, 3, 1)
    image = lambda ip, mem=1024: (mem, 2, 1, 1, ip, "running")
    columns = SCHEMAS["vm_changes"]
    first = [("dc", 10, at, "INSERT", 1, None, image(None)), ("dc", 20, at, "INSERT", 2, None, image(None)),
             ("dc", 22, at, "UPDATE", 2, image(None), image(None, 4096)), ("dc", 30, at, "INSERT", 3, None, image(None))]
    second = [("dc", 40, at, "UPDATE", 1, image(None), image("162.0.0.1")), ("dc", 21, at, "UPDATE", 2, image(None), image(None, 2048)),
              first[3], ("dc", 41, at, "INSERT", None, None, image(None)), ("dc", None, at, "UPDATE", 1, image(None), image(None, 8))]
    disks, names, backing = (spark.createDataFrame([], SCHEMAS[n]) for n in ("disk_changes", "vm_names", "disk_backing"))
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "log"), backing)
    job.prepare()
    plans, write = [], job._write_batch

    def watched(df, path, batch_id):
        if path == job.path("audit"):
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0])
        write(df, path, batch_id)

    job._write_batch = watched
    for n, rows in enumerate((first, second)):
        job.process(arrivals(dict(zip(audit_stream.FEEDS, (spark.createDataFrame(rows, columns), disks, names))), F.lit(True)), n)
    assert plans[1].count("FileScan parquet [id#") == 1
    whole = spark.createDataFrame(first + second[:2], columns)
    want = au.audit_log(whole, disks, names, backing).select(*au.AUDIT_COLUMNS)
    assert_same_rows(spark_rows(audit_stream.current_audit_log(spark, job.out_dir)), spark_rows(want))
    emitted = spark.read.parquet(job.path("audit")).filter("batch = 1").select("vm_id", "hd_type").collect()
    assert sorted(map(tuple, emitted)) == [(1, "cpu"), (1, "disk"), (1, "mem"), (1, "nic"), (2, "mem")]


def test_seeded_vms_are_summed_up_once_a_batch(spark, odd_dir, tmp_path, monkeypatch):
    feeds = {name: read_table(spark, odd_dir, name) for name in audit_stream.FEEDS}
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "log"), read_table(spark, odd_dir, "disk_backing"),
                                      vm_seed=read_table(spark, odd_dir, "vm_seed"))
    job.prepare()
    calls, summed = [], seeds.seeded_facts
    monkeypatch.setattr(seeds, "seeded_facts", lambda *args: calls.append(args) or summed(*args))
    job.process(arrivals(feeds, F.lit(True)), 0)
    assert len(calls) == 1


def test_pair_stream_pairs_like_batch_and_expires_lonely_halves(spark, tmp_path):
    # Invented events: two relocations, a doubled clone begin, and a migration begin that never ends.
    rows = [
        ("dc-east", 1, 10, "vim.event.VmBeingRelocatedEvent", "2024-03-01 00:00:00", "ann", 7, "web", "h1", "d1"),
        ("dc-east", 2, 10, "VmRelocatedEvent", "2024-03-01 00:05:00", None, 7, "web", "h2", "d2"),
        ("dc-east", 3, 11, "VmBeingClonedEvent", "2024-03-01 00:10:00", "bob", 8, "db", "h1", None),
        ("dc-east", 4, 11, "VmBeingClonedEvent", "2024-03-01 00:10:00", "bob", 8, "db", "h1", None),
        ("dc-east", 5, 11, "VmClonedEvent", "2024-03-01 00:20:00", "bob", 9, "db-copy", "h3", None),
        ("dc-west", 6, 12, "VmBeingHotMigratedEvent", "2024-03-01 01:00:00", "cy", 5, "app", "h4", "d4"),
        ("dc-east", 7, 13, "VmBeingRelocatedEvent", "2024-03-01 05:00:00", "ann", 7, "web", "h2", "d2"),
        ("dc-east", 8, 13, "VmRelocatedEvent", "2024-03-01 05:30:00", "ann", 7, "web", "h1", "d1"),
        ("dc-west", 9, 14, "VmPoweredOnEvent", "2024-03-01 09:00:00", "cy", 5, "app", "h4", "d4"),
    ]
    names = ["area", "event_id", "chain_id", "event_type", "create_time", "username", "vm_id", "vm_name",
             "host_name", "datastore_name"]
    columns = list(zip(*rows))
    table = pa.table({n: (pa.array([dt.datetime.fromisoformat(v) for v in col], pa.timestamp("us"))
                          if n == "create_time" else pa.array(col)) for n, col in zip(names, columns)})
    flat = str(tmp_path / "events")
    ids = table.column("event_id")
    _land(table, flat, [pc.less_equal(ids, 6), pc.greater(ids, 6)])
    events = spark.read.schema(schema_of("vm_events")).parquet(flat)
    out, ckpt = str(tmp_path / "pairs"), str(tmp_path / "checkpoint")
    pair_stream.run_pair_stream(spark, flat, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(pair_stream.PAIR_DDL).parquet(out)
    paired = {(r.family, r.begin_event_id, r.end_event_id) for r in got.filter("status = 'paired'").collect()}
    normalized = lc.normalize_events(events)
    want = set()
    for family, fn in (("relocate", lc.pair_relocations), ("migrate", lc.pair_migrations), ("clone", lc.pair_clones)):
        want |= {(family, r.begin_event_id, r.end_event_id) for r in fn(normalized).collect()}
    assert paired == want == {("relocate", 1, 2), ("clone", 3, 5), ("relocate", 7, 8)}
    expired = {(r.family, r.begin_event_id) for r in got.filter("status = 'expired'").collect()}
    assert expired == {("clone", 4), ("migrate", 6)}


def test_pair_stream_finds_every_batch_pair_in_many_files(spark, data_dir, tmp_path):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "vm_events.parquet")).sort_by("event_id")
    place = pa.array(range(table.num_rows))
    size = table.num_rows // 12 + 1
    flat, out, ckpt = str(tmp_path / "events"), str(tmp_path / "pairs"), str(tmp_path / "checkpoint")
    _land(table, flat, [pc.equal(pc.divide(place, size), k) for k in range(12)])
    query = pair_stream.run_pair_stream(spark, flat, out, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    got = spark.read.schema(pair_stream.PAIR_DDL).parquet(out).select(pair_stream.PAIR_COLUMNS)
    got = got.unionByName(pair_stream.waiting_halves(spark, ckpt, query.lastProgress["batchId"])).collect()
    events = lc.normalize_events(spark.read.schema(schema_of("vm_events")).parquet(flat))
    want = {(r.begin_event_id, r.end_event_id) for fn in (lc.pair_relocations, lc.pair_migrations, lc.pair_clones)
            for r in fn(events).collect()}
    assert {(r.begin_event_id, r.end_event_id) for r in got if r.status == "paired"} == want
    lonely = sorted(r.begin_event_id or r.end_event_id for r in got if r.status != "paired")
    assert lonely == sorted(r.event_id for r in lc.unpaired_halves(events).collect())


def test_a_lonely_half_expires_while_only_power_events_arrive(spark, tmp_path):
    # Invented events: a relocation begins and never ends; afterwards machines are only switched on.
    row = lambda n, hour, kind: ("dc", n, n, f"vim.event.{kind}", dt.datetime(2024, 3, 1, hour), "ann", 7, "web", "h1", "d1")
    process = pair_stream._pair_batch(str(tmp_path / "out"), str(tmp_path / "checkpoint"), "1 hour")
    for n, rows in enumerate([[row(1, 1, "VmBeingRelocatedEvent")], [row(2, 2, "VmPoweredOnEvent")], [row(3, 4, "VmPoweredOnEvent")]]):
        process(spark.createDataFrame(rows, SCHEMAS["vm_events"]), n)
        emitted = spark.read.schema(pair_stream.PAIR_DDL).parquet(str(tmp_path / "out"))
        assert [(r.begin_event_id, r.status) for r in emitted.collect()] == ([(1, "expired")] if n == 2 else [])


def test_a_metric_batch_writes_one_file_a_day(spark, tmp_path):
    # Made up for the test: two days of samples, dealt over many tasks that are not merged.
    rows = [("kafka", "h1", dt.datetime(2024, 3, 1 + n % 2, n % 24), "java.lang:type=Memory", "Count", str(n)) for n in range(80)]
    watch = spark.createDataFrame([("kafka", 1, "java.lang:type=Memory", ["Count"])], SCHEMAS["jvm_watch_list"])
    job = metric_stream.MetricIndexStream(spark, watch, str(tmp_path))
    job.prepare()
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        job.process(spark.createDataFrame(rows, SCHEMAS["jvm_samples"]), 0)
    finally:
        spark.conf.set(merging, "true")
    assert len(list((tmp_path / "seen").glob("day=*/batch=0/*.parquet"))) == 2
    assert metric_stream.read_index(spark, str(tmp_path)).count() == 80


def test_an_audit_batch_removes_feed_copies_and_finds_facts_once(spark, tmp_path, monkeypatch):
    # Made up for the test: one VM that was there before, and one that is new.
    at, image = dt.datetime(2024, 3, 2), (1024, 2, 1, 1, None, "running")
    changes = spark.createDataFrame([("dc", 10, at, "INSERT", 1, None, image)], SCHEMAS["vm_changes"])
    disks, names, backing = (spark.createDataFrame([], SCHEMAS[n]) for n in ("disk_changes", "vm_names", "disk_backing"))
    seed = spark.createDataFrame([("dc", 2, at, "old", None, "init", None)], SCHEMAS["vm_seed"])
    job = audit_stream.AuditLogStream(spark, str(tmp_path / "log"), backing, vm_seed=seed)
    job.prepare()
    removed, found, distinct, facts = [], [], au.distinct_feed, au.vm_facts
    monkeypatch.setattr(au, "distinct_feed", lambda feed, copies=True: removed.append(copies) or distinct(feed, copies))
    monkeypatch.setattr(au, "vm_facts", lambda *args, **named: found.append(1) or facts(*args, **named))
    job.process(arrivals(dict(zip(audit_stream.FEEDS, (changes, disks, names))), F.lit(True)), 0)
    assert (sum(removed), len(found)) == (3, 1)
    assert audit_stream.current_audit_log(spark, job.out_dir).count() == 4
