"""JVM samples ingested as they land, their documents appended to daily indices.

Samples are read as a file stream with the declared schema, in file order.
However late a sample lands, it is ingested once: every batch compares its
samples with an index of the keys already seen, stored by day, and reads only
the days that occur in the batch. New samples become documents with the batch
operators (the watch list is a static table), written as JSON lines under
``index=<jmx-yyyy.MM.dd>/section=<section>/batch=<id>``.

A watch entry without an attribute list means all numeric attributes of a bean,
which may show only later. Which attributes have been numeric is remembered, and
composite samples of other attributes are held back until theirs has been, so
the cut into batches doesn't matter. Samples whose value is missing or doesn't
parse go to a quarantine.

A replayed batch overwrites its own folders, so a restart from the checkpoint
neither loses nor repeats documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import metrics as mx
from fleetlens.session import scratch_path
from fleetlens.sources.metrics import UNUSABLE_KINDS, quarantine, with_value_kind
from fleetlens.sources.tables import SCHEMAS, schema_of, stream_path, table_path

INDEX_DDL = ("hostname string, sample_ts timestamp_ntz, object_name string, attribute string, doc string, "
             "index string, section string, batch bigint")
INDEX_COLUMNS = ["index", "section", "hostname", "sample_ts", "object_name", "attribute", "doc"]
# What is remembered between batches, by folder.
STATE = {"seen": "h1 bigint, h2 bigint, day date, batch bigint", "numeric": "object_name string, attribute string, batch bigint",
         "held": f"{SCHEMAS['jvm_samples']}, batch bigint"}


class MetricIndexStream:
    """The per-batch step: documents of the samples not seen before, written to the daily index folders."""

    def __init__(self, spark: SparkSession, watch_list: DataFrame, out_dir: str, time_zone: str = "UTC"):
        self.spark = spark
        self.watch_list = watch_list
        self.out_dir = out_dir
        self.time_zone = time_zone

    def prepare(self) -> None:
        """Create the stored folders (empty) so that the first batch and readers find them."""
        (self.spark.createDataFrame([], INDEX_DDL).write.mode("append")
         .partitionBy("index", "section", "batch").json(os.path.join(self.out_dir, "index")))
        for name, ddl in STATE.items():
            self.spark.createDataFrame([], ddl).write.mode("append").parquet(os.path.join(self.out_dir, name))

    def _earlier(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.schema(STATE[name]).parquet(os.path.join(self.out_dir, name)).filter(F.col("batch") < batch_id)

    def _write(self, rows: DataFrame, name: str, batch_id: int, *partitions: str) -> None:
        if partitions:  # else every task would write a file for every day
            rows = rows.hint("rebalance", *map(F.col, partitions))
        (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions, "batch").format("json" if name == "index" else "parquet").save(os.path.join(self.out_dir, name)))

    def _fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's distinct samples that no earlier batch had, with their kind of value, partitioned once by their key."""
        days = [row.day for row in batch.select(F.to_date("sample_ts").alias("day")).distinct().collect()]  # a row a day
        seen = self._earlier("seen", batch_id).filter(F.col("day").isin(days))
        key = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in mx.SAMPLE_KEY]
        keyed = batch.withColumns({"day": F.to_date("sample_ts"), "h1": F.xxhash64(*key), "h2": F.xxhash64(F.lit(1), *key)})
        return (keyed.repartition("day", "h1", "h2").dropDuplicates().join(seen, ["day", "h1", "h2"], "left_anti")
                .withColumn("type", mx.value_type(F.col("value_json")))
                .withColumn("kind", mx.value_kind(F.col("value_json"), F.col("type"))).drop("type"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self._fresh(batch, batch_id).persist()
        kept = [fresh]
        try:
            new = fresh.select(*batch.columns)
            known = self._earlier("numeric", batch_id).select("object_name", "attribute")
            first_numeric = (fresh.filter(F.col("kind") == "number").select("object_name", "attribute").distinct()
                             .join(known, ["object_name", "attribute"], "left_anti").persist())
            kept.append(first_numeric)
            numeric = known.unionByName(first_numeric)
            if first_numeric.head(1):
                held = self._earlier("held", batch_id).join(first_numeric, ["object_name", "attribute"], "left_semi")
                new = new.unionByName(held.select(*batch.columns))
            self._write(mx.metric_index_rows(new, self.watch_list, self.time_zone, numeric), "index", batch_id, "index", "section")
            composite = fresh.filter(F.col("kind") == "object").join(numeric, ["object_name", "attribute"], "left_anti")
            self._write(mx.unlisted_samples(composite.select(*batch.columns), self.watch_list), "held", batch_id)
            unusable = fresh.filter(F.col("kind").isin(*UNUSABLE_KINDS)).select(*batch.columns)
            self._write(quarantine(with_value_kind(unusable)), "quarantine", batch_id)
            self._write(first_numeric, "numeric", batch_id)
            self._write(fresh.select("h1", "h2", "day"), "seen", batch_id, "day")
        finally:
            for df in reversed(kept):
                df.unpersist()


def run_metric_stream(spark: SparkSession, samples_path: str, watch_list: DataFrame, out_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str = "1 minute"):
    """Start (or resume) the metric ingest; returns the started query."""
    job = MetricIndexStream(spark, watch_list, out_dir)
    job.prepare()
    reader = spark.readStream.schema(schema_of("jvm_samples"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(stream_path(samples_path)).writeStream
              .foreachBatch(job.process).option("checkpointLocation", checkpoint_dir)
              .queryName(f"jvm-metrics-{os.path.basename(os.path.dirname(out_dir))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document in the index folders, with its index and section."""
    return spark.read.schema(INDEX_DDL).json(os.path.join(out_dir, "index")).select(*INDEX_COLUMNS)


def jvm_metric_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed samples through the ingest and return the sink's content."""
    work = scratch_path(spark, "jvm-metric-stream")
    watch = spark.read.schema(schema_of("jvm_watch_list")).parquet(table_path(root, "jvm_watch_list"))
    out = os.path.join(work, "out")
    run_metric_stream(spark, table_path(root, "jvm_samples"), watch, out,
                      os.path.join(work, "checkpoint")).awaitTermination()
    return read_index(spark, out)
