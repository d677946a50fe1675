"""The audit log and VM inventory kept current from streamed change feeds.

The three feeds (``vm_changes``, ``disk_changes``, ``vm_names``) are read as
file streams with their declared schemas and unioned into one stream, so
that one micro-batch sees every feed's new rows together.

Between batches the stream remembers a state for each VM: the few feed rows
that its facts rest on (see :func:`fleetlens.operators.audit.vm_facts`), such as
its insert, first name and last IP change. The state and a batch's new rows give
the same facts as the whole feeds would. So a batch

1. stores its feed rows under ``feeds/<feed>/bucket=<b>/batch=<id>``;
2. reads the state of the VMs it touches and works out their new facts;
3. writes the log rows of its own changes, and reads earlier log rows only of
   VMs whose facts changed, to emit those that the facts amend again;
4. writes the inventory rows that changed, and the new states.

Only if a row arrives late, after rows of its VM with a higher seq, are that
VM's stored feeds read from the start. All writes go to partitions of the
batch's own id, so a replay after a failure replaces them.

Every stored row carries ``bucket``, a hash of ``(area, vm_id)`` into a fixed
number of buckets, as its first partition column. A batch reads only the
buckets of the VMs it touched. A row's id is fixed by its feed row's ``seq``, so
amended rows are emitted again under their ids, and the current table is the
last emitted version per key (:func:`current_audit_log`).

Every batch adds files and superseded versions. :func:`compact` rewrites the
current version of each row into few files under ``compacted/``, and from then
on readers and the stream take those instead of the batches they cover. A
compaction counts only once it is recorded in ``compactions/``, after its files
are complete. It deletes nothing: batches it covers are still needed if the last
one is replayed, and can be removed by a retention rule later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import audit as au
from fleetlens.operators import seeds
from fleetlens.session import materialize, scratch_path
from fleetlens.sources.tables import SCHEMAS, read_table, schema_of, stream_path, table_path

FEEDS = ("vm_changes", "disk_changes", "vm_names")
_VM = ["area", "vm_id"]
AUDIT_DDL = ("id bigint, area string, vm_id bigint, vm_name string, ip_addr string, op_type int, hd_type string, "
             "old_value bigint, new_value bigint, event_time timestamp_ntz, comment string, vdevice_id bigint, "
             "update_key bigint, lun_uuid string")
INVENTORY_DDL = ("area string, vm_id bigint, vm_name string, ip_addr string, status string, "
                 "create_time timestamp_ntz, drop_time timestamp_ntz")
# The emitted tables: their columns and the key of a row.
OUTPUTS = {"audit": (AUDIT_DDL, ["area", "id"]), "inventory": (INVENTORY_DDL, _VM)}
INVENTORY_COLUMNS = [c.split()[0] for c in INVENTORY_DDL.split(", ")]
# What is remembered of a VM between batches: the feed rows that its facts rest on.
STATE_DDL = "area string, vm_id bigint, newest bigint, " + ", ".join(
    f"{name} array<struct<{SCHEMAS[name]}>>" for name in FEEDS)
BUCKETS = 16
SEED_BATCH = -1
COMPACTION_DDL = "upto bigint, name string"


def vm_bucket(buckets: int):
    """The stored-history bucket of a row's VM: a hash of ``(area, vm_id)``."""
    return F.pmod(F.xxhash64("area", "vm_id"), F.lit(buckets)).cast("int")


def feed_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The three feeds as one stream of ``(feed, area, vm_id, <feed> struct)`` rows."""
    out = None
    for name in FEEDS:
        reader = spark.readStream.schema(schema_of(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(stream_path(paths[name]))
        tagged = df.select(F.lit(name).alias("feed"), "area", "vm_id", F.struct(*df.columns).alias(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def latest_version(df: DataFrame, key: list[str], order: str = "batch") -> DataFrame:
    """The row with the highest ``order`` per key (a top-1 per key, limited before the shuffle)."""
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def stored_versions(spark: SparkSession, out_dir: str, name: str, upto: int | None = None) -> DataFrame:
    """Emitted rows of ``name`` in batches up to ``upto``: the newest compaction and the batches after it."""
    ddl = f"{OUTPUTS[name][0]}, bucket int, batch bigint"
    rows = spark.read.schema(ddl).parquet(os.path.join(out_dir, name))
    base = compacted_upto(spark, out_dir, name, upto)
    if base is not None:
        rows = rows.filter(F.col("batch") > base).unionByName(
            spark.read.schema(ddl).parquet(os.path.join(out_dir, "compacted", name, f"upto={base}")))
    return rows if upto is None else rows.filter(F.col("batch") <= upto)


def compacted_upto(spark: SparkSession, out_dir: str, name: str, upto: int | None = None) -> int | None:
    """The last batch that a complete compaction of ``name`` covers, looking no further than ``upto``."""
    done = spark.read.schema(COMPACTION_DDL).parquet(os.path.join(out_dir, "compactions")).filter(F.col("name") == name)
    return (done if upto is None else done.filter(F.col("upto") <= upto)).agg(F.max("upto")).first()[0]


def compact(spark: SparkSession, out_dir: str, name: str = "audit") -> str:
    """Rewrite the current version of each row of ``audit`` or ``inventory`` into few files; returns their folder.

    Run it while the stream is stopped, or between its batches.
    """
    newest = spark.read.schema("bucket int, batch bigint").parquet(os.path.join(out_dir, name)).agg(
        F.max("batch")).first()[0]
    base = compacted_upto(spark, out_dir, name)
    upto = -1 if newest is None else newest
    path = os.path.join(out_dir, "compacted", name, f"upto={upto}")
    if base is None or base < upto:
        (latest_version(stored_versions(spark, out_dir, name), OUTPUTS[name][1]).hint("rebalance", F.col("bucket"))
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        (spark.createDataFrame([(upto, name)], COMPACTION_DDL).coalesce(1).write.mode("append").partitionBy("name")
         .parquet(os.path.join(out_dir, "compactions")))
    return path


class AuditLogStream:
    """The per-batch step of the streamed audit log, writing under ``out_dir``.

    With ``vm_seed`` the log and inventory also cover the VMs that a site had
    before its auditing was switched on.
    """

    def __init__(self, spark: SparkSession, out_dir: str, disk_backing: DataFrame, prefix: str = au.SITE_PREFIX,
                 buckets: int = BUCKETS, vm_seed: DataFrame | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.disk_backing = disk_backing
        self.prefix = prefix
        self.buckets = buckets
        self.vm_seed = vm_seed

    def path(self, *parts: str) -> str:
        return os.path.join(self.out_dir, *parts)

    def prepare(self) -> None:
        """Create every stored folder (empty) so that the first batch can read them; seeded VMs enter the inventory."""
        outputs = {f"feeds/{name}": SCHEMAS[name] for name in FEEDS}
        outputs |= {name: ddl for name, (ddl, _) in OUTPUTS.items()} | {"state": STATE_DDL}
        for name, ddl in outputs.items():
            (self.spark.createDataFrame([], f"{ddl}, bucket int, batch bigint").write.mode("append")
             .partitionBy("bucket", "batch").parquet(self.path(*name.split("/"))))
        (self.spark.createDataFrame([], COMPACTION_DDL).write.mode("append").partitionBy("name")
         .parquet(self.path("compactions")))
        if self.vm_seed is not None:
            nothing = [self.spark.createDataFrame([], SCHEMAS[name]) for name in ("vm_changes", "vm_names")]
            self._write_batch(seeds.seeded_state(self.vm_seed, *nothing, self.prefix), self.path("inventory"), SEED_BATCH)

    def _stored(self, name: str, ddl: str, before: int, buckets: list[int]) -> DataFrame:
        """Rows that batches before ``before`` stored in the given buckets (pruned by partition)."""
        rows = self.spark.read.schema(f"{ddl}, bucket int, batch bigint").parquet(self.path(*name.split("/")))
        return rows.filter((F.col("batch") < before) & F.col("bucket").isin(buckets))

    def _write_batch(self, df: DataFrame, path: str, batch_id: int) -> None:
        # Small buckets fill one file each; a first load's large ones are spread over many tasks.
        (df.withColumn("bucket", vm_bucket(self.buckets)).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .hint("rebalance", F.col("bucket"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch").parquet(path))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = {name: batch.filter(F.col("feed") == name).select(f"{name}.*") for name in FEEDS}
            for name in FEEDS:
                self._write_batch(new[name], self.path("feeds", name), batch_id)
            # At most ``self.buckets`` small integers reach the driver.
            buckets = [r[0] for r in batch.select(vm_bucket(self.buckets)).distinct().collect()]
            vms = materialize(self._touched(batch, batch_id, buckets))
            known = {name: materialize(au.distinct_feed(self._known(name, new[name], vms, batch_id, buckets))) for name in FEEDS}
            # Seeded VMs follow rules of their own.
            others = known if self.vm_seed is None else {name: rows.join(self.vm_seed, _VM, "left_anti") for name, rows in known.items()}
            facts = materialize(au.vm_facts(others["vm_changes"], others["vm_names"], self.prefix, copies=False))
            amending = self._amending(vms, facts)
            backing = self.disk_backing.join(vms, _VM, "left_semi")

            # Both uses of ``prior`` take all its columns, so that Spark reads and sorts out the stored versions once.
            prior = latest_version(stored_versions(self.spark, self.out_dir, "audit", batch_id - 1)
                                   .filter(F.col("bucket").isin(buckets)).join(amending, _VM), ["area", "id"])
            earlier = prior.filter(~F.col("whole")).withColumns(
                {"row_id": F.col("id"), "seq": F.floor((F.col("id") - 1) / 8), "own_ip": F.col("ip_addr"), "was": F.struct(*au.AMENDED)})
            own = au.written_rows(others["vm_changes"], others["disk_changes"], backing, copies=False).drop("pos")
            rows = (own.unionByName(earlier.select(*own.columns, "was"), allowMissingColumns=True)
                    .join(vms.select(*_VM, "whole", "first_new"), _VM)
                    .filter(F.col("was").isNotNull() | F.col("whole") | (F.col("seq") >= F.col("first_new"))))
            log = au.amended(rows, facts, "was").filter(~F.struct(*au.AMENDED).eqNullSafe(F.col("was"))).drop("was")
            state = au.vm_state(others["vm_changes"], others["vm_names"], facts=facts)
            if self.vm_seed is not None:
                seed = self.vm_seed.join(vms, _VM, "left_semi")
                started = materialize(seeds.facts_after_seed(seed, known["vm_changes"], known["vm_names"], self.prefix))
                log = log.unionByName(seeds.seeded_audit_log(seed, *known.values(), backing, self.prefix, copies=False, facts=started))
                state = state.unionByName(seeds.seeded_state(seed, known["vm_changes"], known["vm_names"], self.prefix, facts=started))

            # Only VMs that were read again have own rows that may have been emitted before.
            again = prior.filter("whole").select(*au.AUDIT_COLUMNS)
            self._write_batch(log.select(*au.AUDIT_COLUMNS).subtract(again), self.path("audit"), batch_id)
            listed = (stored_versions(self.spark, self.out_dir, "inventory", batch_id - 1)
                      .filter(F.col("bucket").isin(buckets)).join(vms, _VM, "left_semi"))
            self._write_batch(state.select(*INVENTORY_COLUMNS).subtract(latest_version(listed, _VM).select(*INVENTORY_COLUMNS)),
                              self.path("inventory"), batch_id)
            self._write_batch(self._remembered(vms, known, facts), self.path("state"), batch_id)
        finally:
            batch.unpersist()

    def _touched(self, batch: DataFrame, batch_id: int, buckets: list[int]) -> DataFrame:
        """The batch's VMs with what is remembered of them; ``whole`` if their feeds must be read again from the start.

        That is so if one of their new rows belongs before rows already seen, and for seeded VMs.
        """
        seq = F.coalesce(*[F.col(f"{name}.seq") for name in FEEDS])
        seen = batch.groupBy(*_VM).agg(F.min(seq).alias("first_new"), F.max(seq).alias("last_new"))
        state = latest_version(self._stored("state", STATE_DDL, batch_id, buckets).join(seen, _VM, "left_semi"), _VM).drop("bucket", "batch")
        vms = seen.join(state, _VM, "left").withColumn("whole", F.coalesce(F.col("newest") >= F.col("first_new"), F.lit(False)))
        if self.vm_seed is None:
            return vms
        seeded = self.vm_seed.select(*_VM, F.lit(True).alias("seeded")).distinct()
        return vms.join(seeded, _VM, "left").withColumn("whole", F.col("whole") | F.coalesce("seeded", F.lit(False))).drop("seeded")

    @staticmethod
    def _amending(vms: DataFrame, facts: DataFrame) -> DataFrame:
        """The VMs whose earlier log rows may change: a fact of theirs is from this batch, or they are read again."""
        newest = facts.groupBy(*_VM).agg(F.max(F.greatest(*au.fact_seqs())).alias("newest_fact"))
        return (vms.join(newest, _VM, "left").filter(F.col("whole") | (F.col("newest_fact") >= F.col("first_new")))
                .select(*_VM, "whole"))

    def _known(self, name: str, new: DataFrame, vms: DataFrame, batch_id: int, buckets: list[int]) -> DataFrame:
        """A feed's new rows, and of its earlier ones those that the VMs' facts rest on (or all, see :meth:`_touched`)."""
        remembered = vms.filter(~F.col("whole")).select(F.inline(name))
        again = self._stored(f"feeds/{name}", SCHEMAS[name], batch_id, buckets).join(vms.filter("whole"), _VM, "left_semi")
        return new.unionByName(remembered).unionByName(again.select(*new.columns))

    def _remembered(self, vms: DataFrame, known: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
        """The state of each VM: the few feed rows that decide its facts, and the greatest seq seen."""
        deciding = facts.select(*_VM, F.explode(F.array(*au.fact_seqs())).alias("seq")).distinct()
        at_seq = [*_VM, "seq"]
        changes, names = known["vm_changes"], known["vm_names"]
        lives = changes.filter(F.col("op") != "UPDATE")
        moves = changes.filter(F.col("op") == "UPDATE").join(deciding, at_seq, "left_semi")
        added = known["disk_changes"].filter(F.col("op") == "INSERT")
        first_added = added.groupBy(*_VM, "after.update_key").agg(F.min_by(F.struct(*added.columns), "seq").alias("row")).select("row.*")
        kept = None
        for name, rows in (("vm_changes", lives.unionByName(moves)), ("disk_changes", first_added),
                           ("vm_names", names.join(deciding, at_seq, "left_semi"))):
            rows = rows.select(*_VM, F.struct(*rows.columns).alias(name))
            kept = rows if kept is None else kept.unionByName(rows, allowMissingColumns=True)
        lists = kept.groupBy(*_VM).agg(*[F.collect_list(name).alias(name) for name in FEEDS])
        return vms.select(*_VM, F.greatest("newest", "last_new").alias("newest")).join(lists, _VM, "left")


def current_audit_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit table as it stands: the last emitted version of each ``(area, id)``."""
    return latest_version(stored_versions(spark, out_dir, "audit"), ["area", "id"]).select(*au.AUDIT_COLUMNS)


def current_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    """The inventory as it stands: the last emitted version of each ``(area, vm_id)``."""
    return latest_version(stored_versions(spark, out_dir, "inventory"), _VM).select(*INVENTORY_COLUMNS)


def run_audit_log_stream(spark: SparkSession, feed_paths: dict[str, str], backing_path: str, out_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str = "1 minute", vm_seed: DataFrame | None = None):
    """Start (or resume) the streamed audit log; returns the started query.

    ``vm_seed`` adds the VMs that a site had before its auditing was switched on.
    With ``available_now`` the query processes every file present and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    backing = spark.read.schema(schema_of("disk_backing")).parquet(backing_path)
    job = AuditLogStream(spark, out_dir, backing, vm_seed=vm_seed)
    job.prepare()
    writer = (feed_stream(spark, feed_paths, max_files_per_trigger).writeStream
              .foreachBatch(job.process).option("checkpointLocation", checkpoint_dir)
              .queryName(f"audit-log-{os.path.basename(out_dir)}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _run_over_tables(spark: SparkSession, root: str, vm_seed: DataFrame | None = None) -> str:
    work = scratch_path(spark, "audit-log-stream")
    query = run_audit_log_stream(spark, {name: table_path(root, name) for name in FEEDS},
                                 table_path(root, "disk_backing"), os.path.join(work, "out"),
                                 os.path.join(work, "checkpoint"), vm_seed=vm_seed)
    query.awaitTermination()
    return os.path.join(work, "out")


def audit_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """The audit table as the stream leaves it: the last version of each row, after the landed feeds have arrived."""
    return current_audit_log(spark, _run_over_tables(spark, root))


def site_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """The same for whole sites, with the VMs that were there before auditing was switched on."""
    return current_audit_log(spark, _run_over_tables(spark, root, read_table(spark, root, "vm_seed")))
