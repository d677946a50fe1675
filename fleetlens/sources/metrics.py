"""Landed JVM metric samples, batch or stream, with parsed values and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.metrics import distinct_samples, number_value, value_kind
from fleetlens.sources.tables import schema_of

UNUSABLE_KINDS = ("invalid", "missing")


def read_metric_samples(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read sample files under ``path`` with the declared schema (``readStream`` when ``streaming``)."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema_of("jvm_samples")).parquet(path)


def with_value_kind(samples: DataFrame) -> DataFrame:
    """Add ``value_kind`` and ``number_value`` (the number as double for kind ``number``)."""
    return samples.withColumn("value_kind", value_kind(F.col("value_json"))) \
        .withColumn("number_value", number_value(F.col("value_json")))


def parsed_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples (exact repeats once) with their value kind; late rows are kept."""
    return with_value_kind(distinct_samples(samples))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Samples that cannot become documents: values that are missing or do not parse."""
    return parsed.filter(F.col("value_kind").isin(*UNUSABLE_KINDS))
