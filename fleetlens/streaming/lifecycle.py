"""Begin and end halves of lifecycle operations paired on a stream.

Every micro-batch pairs its halves, and those still waiting from earlier ones,
exactly as the batch job does. A half without a partner waits in a stored table.
How long is counted from its arrival, not from its own time, so a half that
arrives late still finds its partner. Once the stream's newest event, of
whatever type, is ``bound`` later than it was on arrival, the half is given out
as ``expired``. The time of that event is kept apart from the waiting halves.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import lifecycle as lc
from fleetlens.session import scratch_path
from fleetlens.sources.tables import schema_of, stream_path, table_path

BOUND = "1 hour"
PAIR_DDL = ("area string, chain_id bigint, family string, vm_id bigint, begin_event_id bigint, "
            "end_event_id bigint, begin_time timestamp, end_time timestamp, status string")
PAIR_COLUMNS = [c.split()[0] for c in PAIR_DDL.split(", ")]


def _pairs(halves: DataFrame) -> DataFrame:
    """The batch pairings of all families in the shape of the stream's output."""
    parts = []
    for family in lc.FAMILIES:
        keys = ["area", "chain_id"] if family == "clone" else ["area", "chain_id", "vm_id"]
        pairs = lc.pair_halves(halves, family, keys)
        vm_id = F.col("b_vm_id" if family == "clone" else "vm_id")
        parts.append(pairs.select("area", "chain_id", F.lit(family).alias("family"), vm_id.alias("vm_id"),
                                  F.col("b_event_id").alias("begin_event_id"), F.col("e_event_id").alias("end_event_id"),
                                  F.col("b_event_time").cast("timestamp").alias("begin_time"),
                                  F.col("e_event_time").cast("timestamp").alias("end_time"), F.lit("paired").alias("status")))
    return reduce(DataFrame.unionByName, parts)


def lonely(halves: DataFrame, status: str) -> DataFrame:
    """Halves without a partner in the shape of the stream's output."""
    family = F.coalesce(*[F.when(F.col("event_type").isin(*types), name) for name, types in lc.FAMILIES.items()])
    begins = F.col("event_type").isin([begin for begin, _ in lc.FAMILIES.values()])
    time = F.col("event_time").cast("timestamp")
    return halves.select("area", "chain_id", family.alias("family"), "vm_id",
                         F.when(begins, F.col("event_id")).alias("begin_event_id"), F.when(~begins, F.col("event_id")).alias("end_event_id"),
                         F.when(begins, time).alias("begin_time"), F.when(~begins, time).alias("end_time"), F.lit(status).alias("status"))


def _waiting_path(checkpoint_dir: str, batch_id: int) -> str:
    return os.path.join(checkpoint_dir, "waiting", str(batch_id))


def _clock_path(checkpoint_dir: str, batch_id: int) -> str:
    return os.path.join(checkpoint_dir, "clock", str(batch_id))


def _pair_batch(out_dir: str, checkpoint_dir: str, bound: str):
    """What is done with each micro-batch. Its files carry its number, so a repeated batch replaces its own."""
    def process(batch: DataFrame, batch_id: int) -> None:
        types = [half for pair in lc.FAMILIES.values() for half in pair]
        batch = batch.persist()
        halves = lc.normalize_events(batch).where(F.col("event_type").isin(types)).withColumn("arrived", F.lit(None).cast("timestamp_ntz"))
        clock = batch.select(F.max(lc.local_time(F.col("create_time"))).alias("newest"))
        if batch_id:
            read = batch.sparkSession.read
            halves = halves.unionByName(read.schema(halves.schema).parquet(_waiting_path(checkpoint_dir, batch_id - 1)))
            clock = clock.unionByName(read.schema(clock.schema).parquet(_clock_path(checkpoint_dir, batch_id - 1)))
        halves = halves.persist()
        try:
            clock.agg(F.max("newest").alias("newest")).write.mode("overwrite").parquet(_clock_path(checkpoint_dir, batch_id))
            newest = batch.sparkSession.read.parquet(_clock_path(checkpoint_dir, batch_id)).first()[0]
            left = lc.unpaired_halves(halves).withColumn("newest", F.lit(newest).cast("timestamp_ntz"))
            over = F.coalesce(F.col("arrived") + F.expr(f"interval {bound}") < F.col("newest"), F.lit(False))
            (_pairs(halves).unionByName(lonely(left.where(over), "expired"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}")))
            (left.where(~over).withColumn("arrived", F.coalesce("arrived", "newest")).drop("newest")
             .write.mode("overwrite").parquet(_waiting_path(checkpoint_dir, batch_id)))
        finally:
            halves.unpersist()
            batch.unpersist()

    return process


def run_pair_stream(spark: SparkSession, events_path: str, out_dir: str, checkpoint_dir: str,
                    bound: str = BOUND, max_files_per_trigger: int | None = None,
                    available_now: bool = True, processing_time: str = "1 minute"):
    """Start (or resume) the pairing stream into a Parquet folder; returns the started query."""
    reader = spark.readStream.schema(schema_of("vm_events"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(stream_path(events_path)).writeStream.foreachBatch(_pair_batch(out_dir, checkpoint_dir, bound))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def waiting_halves(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> DataFrame:
    """The halves that still waited after a micro-batch."""
    return lonely(spark.read.parquet(_waiting_path(checkpoint_dir, batch_id)), "waiting")


def pair_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed events through the pairing; return all pairs, and the expired and still waiting halves."""
    work = scratch_path(spark, "pair-events-stream")
    out, checkpoint = os.path.join(work, "pairs"), os.path.join(work, "checkpoint")
    query = run_pair_stream(spark, table_path(root, "vm_events"), out, checkpoint)
    query.awaitTermination()
    emitted = spark.read.schema(PAIR_DDL).parquet(out).select(PAIR_COLUMNS)
    return emitted.unionByName(waiting_halves(spark, checkpoint, query.lastProgress["batchId"]))
