"""Lifecycle-event jobs: pairing, descriptions, messages and the incremental publish.

``lifecycle_increment`` is one incremental run: events above each site's
offset plus the halves carried from the previous run are paired, described
and turned into messages; halves still unpaired are carried forward and
unknown types are set aside. Because pairing is k-th with k-th in
``event_id`` order and carried halves keep their ids, the union of the
messages of successive runs equals one run over the whole log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import lifecycle as lc
from fleetlens.session import scratch_path
from fleetlens.sources.increments import OffsetStore, advance_offsets, read_increment
from fleetlens.sources.tables import Tables

CARRY_SCHEMA = ("area string, event_id bigint, chain_id bigint, event_type string, event_time timestamp_ntz, "
                "username string, vm_id bigint, vm_name string, host_name string, datastore_name string")
MESSAGE_COLUMNS = ["area", "chain_id", "event_type", "begin_event_id", "value"]
MESSAGE_SCHEMA = "area string, chain_id bigint, event_type string, begin_event_id bigint, value string"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return lc.normalize_events(Tables(spark, root).vm_events)


def normalize_events(spark, root): return _events(spark, root)
def pair_relocations(spark, root): return lc.pair_relocations(_events(spark, root))
def pair_migrations(spark, root): return lc.pair_migrations(_events(spark, root))
def pair_clones(spark, root): return lc.pair_clones(_events(spark, root))
def power_events(spark, root): return lc.power_events(_events(spark, root))
def vm_outages(spark, root): return lc.vm_outages(lc.power_events(_events(spark, root)))
def vm_placements(spark, root): return lc.vm_placements(_events(spark, root), Tables(spark, root).vm_changes)
def describe_events(spark, root): return lc.describe_events(_events(spark, root))
def lifecycle_messages(spark, root): return lc.lifecycle_messages(_events(spark, root))


def unresolved_events(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).vm_events
    return lc.unresolved_events(raw, lc.normalize_events(raw))


def lifecycle_increment(vm_events: DataFrame, offsets: DataFrame, carried: DataFrame,
                        offset_hours: int = 8) -> dict[str, DataFrame]:
    """One incremental run over the raw event log.

    Returns ``messages`` (the publish rows), ``carry`` (halves still waiting),
    ``unknown`` (events of unknown type, set aside) and ``offsets`` (the
    advanced offsets, on ``event_id``).
    """
    batch = read_increment(vm_events, offsets, "event_id")
    events = lc.normalize_events(batch, offset_hours).unionByName(carried.select(*lc.NORMALIZED_COLUMNS))
    messages = lc.with_messages(lc.describe(lc.operations(events))).select(*MESSAGE_COLUMNS)
    unknown = (batch.filter(~lc._stripped(F.col("event_type")).isin(lc.KNOWN_TYPES) | F.col("event_type").isNull())
               .select("area", "event_id", "event_type", F.lit("unknown_type").alias("reason")))
    return {"messages": messages, "carry": lc.unpaired_halves(events), "unknown": unknown,
            "offsets": advance_offsets(batch, offsets, "event_id", "chain_id")}


def vm_lifecycle_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish all lifecycle messages of the log in one run from empty offsets, and return them as published."""
    out = scratch_path(spark, "lifecycle-publish")
    run_lifecycle_publish(spark, Tables(spark, root).vm_events, os.path.join(out, "state"), out)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(out, "messages")).drop("batch")


def run_lifecycle_publish(spark: SparkSession, vm_events: DataFrame, state_dir: str, out_dir: str,
                          topic: str = "vm-events") -> int:
    """Run one increment and store it; returns the committed state version.

    Messages go to ``out_dir/messages`` (a folder sink standing in for the
    topic), unknown events to ``out_dir/unresolved`` and halves still without a
    partner to ``out_dir/unpaired``, all tagged with the run's version. Offsets
    and carried halves are committed only after all writes succeed, so a failed run is simply rerun from the same state.
    """
    store = OffsetStore(spark, state_dir)
    version = store.version + 1
    result = lifecycle_increment(vm_events, store.offsets(), store.companion("carry", CARRY_SCHEMA))
    (result["messages"].select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), "value",
                               *[c for c in MESSAGE_COLUMNS if c != "value"])
     .withColumn("batch", F.lit(version))
     .write.mode("overwrite").partitionBy("batch").option("partitionOverwriteMode", "dynamic")
     .parquet(os.path.join(out_dir, "messages")))
    (result["unknown"].withColumn("batch", F.lit(version))
     .write.mode("overwrite").partitionBy("batch").option("partitionOverwriteMode", "dynamic")
     .parquet(os.path.join(out_dir, "unresolved")))
    (result["carry"].withColumn("batch", F.lit(version))
     .write.mode("overwrite").partitionBy("batch").option("partitionOverwriteMode", "dynamic")
     .parquet(os.path.join(out_dir, "unpaired")))
    return store.commit(result["offsets"], {"carry": result["carry"]})
