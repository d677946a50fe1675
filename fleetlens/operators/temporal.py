"""Time-ordered lookups that Spark has no single operator for.

``asof_lookup`` answers "the value of the latest table row at or before this
point" for many probe points at once. Probes and table rows are unioned and a
running ``last(ignorenulls)`` window over each key carries the latest table
value forward. The window is partitioned by the key, so the work spreads over
the cluster by key and no row pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(probes: DataFrame, table: DataFrame, keys: list[str], probe_point: str,
                table_point: str, value: str, out: str) -> DataFrame:
    """Add ``out`` to ``probes``: ``value`` of the table row with the greatest
    ``table_point <= probe_point`` under the same ``keys`` (NULL if none).

    Probe rows keep all their columns; a probe with a NULL point gets NULL.
    """
    probe_cols = probes.columns
    tagged_probes = probes.select(
        *[F.col(k) for k in keys],
        F.col(probe_point).cast("decimal(38,10)").alias("__point"),
        F.lit(1).alias("__is_probe"),
        F.lit(None).cast(table.schema[value].dataType).alias("__value"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"))
    tagged_table = table.filter(F.col(table_point).isNotNull()).select(
        *[F.col(k) for k in keys],
        F.col(table_point).cast("decimal(38,10)").alias("__point"),
        F.lit(0).alias("__is_probe"),
        F.col(value).alias("__value"),
        F.lit(None).cast(tagged_probes.schema["__probe"].dataType).alias("__probe"))
    # Table rows sort before probes at the same point, so equality matches.
    w = (Window.partitionBy(*keys).orderBy(F.col("__point").asc_nulls_last(), "__is_probe")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Carry the latest table row itself (a non-NULL struct), so that its value is taken even when NULL.
    latest_row = F.when(F.col("__is_probe") == 0, F.struct(F.col("__value").alias("v")))
    carried = tagged_table.unionByName(tagged_probes).select(
        "__is_probe", "__probe", "__point", F.last(latest_row, ignorenulls=True).over(w)["v"].alias("__found"))
    return (carried.filter(F.col("__is_probe") == 1)
            .select("__probe.*", F.when(F.col("__point").isNotNull(), F.col("__found")).alias(out)))
