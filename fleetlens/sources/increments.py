"""Incremental extraction: per-site offsets, increments above them, and site unions.

Offsets are a small table ``(area, id, cid)``: the highest ``event_id`` (or
audit id) published per site, and the highest chain id seen. An
:class:`OffsetStore` keeps them as versions that replace one another atomically,
so that a restarted job resumes from the last committed one.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFSET_SCHEMA = "area string, id bigint, cid bigint"


class ConcurrentCommit(RuntimeError):
    """Another run has committed the version that this one was about to."""


def union_sites(frames: dict[str, DataFrame]) -> DataFrame:
    """One extract per site, each row tagged with its site as ``area``."""
    out = None
    for site, frame in frames.items():
        tagged = frame.select(F.lit(site).alias("area"), *[c for c in frame.columns if c != "area"])
        out = tagged if out is None else out.unionByName(tagged)
    return out


def read_increment(df: DataFrame, offsets: DataFrame, column: str = "event_id") -> DataFrame:
    """Rows strictly above their site's stored offset; a site without one starts at 0.

    The offsets, a row per site, become literal bounds of a filter, which
    reaches the scan: Parquet files and row groups without newer rows are skipped.
    """
    above = {row["area"]: row["id"] for row in offsets.groupBy("area").agg(F.max("id").alias("id")).collect() if row["area"] is not None}
    wanted = F.col(column) > 0
    if above:
        wanted &= F.col("area").isNull() | ~F.col("area").isin(list(above))
    for area, last in above.items():
        wanted |= (F.col("area") == area) & (F.col(column) > (last or 0))
    return df.filter(wanted)


def advance_offsets(batch: DataFrame, offsets: DataFrame, column: str = "event_id",
                    chain: str | None = "chain_id") -> DataFrame:
    """New offsets after a batch: the largest id read, or the old offset when none.

    One row per site present in the batch or the old offsets; an offset never
    decreases. ``cid`` is the batch's largest chain id (NULL if the site had no rows).
    """
    aggs = [F.max(column).alias("batch_id")]
    aggs.append(F.max(chain).alias("cid") if chain else F.lit(None).cast("bigint").alias("cid"))
    read = batch.groupBy("area").agg(*aggs)
    old = offsets.groupBy("area").agg(F.max("id").alias("old_id"))
    return (read.join(old, "area", "full")
            .select("area", F.greatest("batch_id", "old_id").cast("bigint").alias("id"),
                    F.col("cid").cast("bigint").alias("cid")))


class OffsetStore:
    """Versioned offsets, and the state that goes with them, under one folder.

    A version is written aside in full and then moved into place in one step,
    which fails if the version exists. So readers see whole versions only, what
    a broken-off run left behind is never read, and of two publishers that
    started from the same version one fails. The folder must lie on a file
    system that renames folders atomically, such as HDFS.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = OFFSET_SCHEMA):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = [column.split()[0] for column in schema.split(", ")]
        self.version = self.current_version()

    def _hadoop(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def current_version(self) -> int:
        """The newest version that is stored; 0 before the first."""
        folder = self._hadoop(os.path.join(self.path, "versions"))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return max((int(entry.getPath().getName()) for entry in files.listStatus(folder)), default=0) if files.exists(folder) else 0

    def offsets(self) -> DataFrame:
        return self.companion("offsets", self.schema).select(*self.columns)

    def companion(self, name: str, schema: str) -> DataFrame:
        """State written with the version that this store was opened at (e.g. carried halves)."""
        if not self.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, "versions", str(self.version), name))

    def accumulated(self, name: str, schema: str) -> DataFrame:
        """The state that all versions up to this one wrote under ``name``, together."""
        if not self.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[
            os.path.join(self.path, "versions", str(version), name) for version in range(1, self.version + 1)])

    def commit(self, offsets: DataFrame, companions: dict[str, DataFrame] | None = None) -> int:
        """Store the version after the one this store was opened at, and return its number."""
        attempt = os.path.join(self.path, "attempts", uuid.uuid4().hex)
        for name, df in {**(companions or {}), "offsets": offsets.select(*self.columns)}.items():
            df.write.parquet(os.path.join(attempt, name))
        jvm, version = self.spark._jvm, self.version + 1
        target = self._hadoop(os.path.join(self.path, "versions", str(version)))
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self.spark._jsc.hadoopConfiguration()) \
            if target.toUri().getScheme() else jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.spark._jsc.hadoopConfiguration())
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(target.getParent())
        try:
            files.rename(self._hadoop(attempt), target, self.spark.sparkContext._gateway.new_array(
                getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            raise ConcurrentCommit(f"version {version} of {self.path} was committed by another run") from error
        self.version = version
        return version
