"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The written table outlives lost executors, cuts the lineage, and lets later
    steps read only the columns they need. With ``free_shuffles`` the shuffle
    files behind it are removed at once, not only when Spark next cleans up.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, free_shuffles or before)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text with null as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once.

    It is the start and the end of an aggregate; unlike transform, that doesn't copy the result.
    """
    return F.aggregate(F.array(F.lit(0)), value, lambda kept, _: kept, use)
