"""What people read of the verdicts: alert lines with values and thresholds, and the history of incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.status import CRITICAL, OK, status_code, status_name
from fleetlens.operators.verdicts import K, distinct_collections


def _text(value: Column, digits: int = 0) -> Column:
    """A number with a fixed count of decimals; ``U`` where it is unknown."""
    return F.coalesce(value.cast(f"decimal(38,{digits})").cast("string"), F.lit("U"))


def usage_alerts(details: DataFrame, collections: DataFrame, check: str, label: str, name: str, size: str, unit: str,
                 w: int = 80, c: int = 90) -> DataFrame:
    """One alert line per collection for a check of used shares, the fullest object first.

    ``label`` names the check in an empty report, ``name`` and ``size`` are the
    detail columns that name an object and give its size in ``unit``. A
    collection has as many detail rows as its database has such objects.
    """
    item = F.struct(F.col("util_pct").isNull().alias("unknown"), (-F.col("util_pct")).alias("fullest"),
                    F.col(name).alias("name"), (-F.col(size)).alias("largest"), "util_pct", F.col(size).alias("size"))
    folded = details.groupBy(*K).agg(F.max(status_code(F.col("status"))).alias("code"),
                                     F.array_sort(F.collect_list(item)).alias("items"))
    named = lambda i: F.coalesce(i["name"], F.lit("U"))
    lines = F.transform("items", lambda i: F.concat(named(i), F.lit(" usage is "), _text(i["util_pct"], 2),
                                                    F.lit("%;size "), _text(i["size"]), F.lit(unit)))
    perf = F.transform("items", lambda i: F.concat(F.lit("'"), named(i), F.lit("'="), _text(i["util_pct"], 2),
                                                   F.lit(f";{w};{c}")))
    failed = F.col("error").isNotNull()
    status = F.when(F.col("code").isNotNull(), status_name(F.col("code"))).when(failed, F.lit(CRITICAL)).otherwise(
        F.lit(OK))
    body = F.when(F.col("code").isNotNull(), F.array_join(lines, ", ")).when(failed, F.col("error")).otherwise(
        F.lit(f"{label} usage is OK"))
    return distinct_collections(collections).join(folded, K, "left").select(
        *K, F.lit(check).alias("check"), status.alias("status"), F.concat(status, F.lit(": "), body).alias("message"),
        F.coalesce(F.array_join(perf, " "), F.lit("")).alias("perfdata"))


def incidents(verdicts: DataFrame) -> DataFrame:
    """Unbroken runs of collections in which a check of a database was not OK.

    ``end_ts`` is the next collection, which was OK again, or NULL while the
    incident is open.
    """
    order = Window.partitionBy("db_id", "check").orderBy("snapshot_ts")
    runs = (verdicts.select(*K, "check", "status", "status_code")
            .withColumn("run", F.count_if(F.col("status") == OK).over(order))
            .withColumn("next_ts", F.lead("snapshot_ts").over(order)).filter(F.col("status") != OK))
    return runs.groupBy("db_id", "check", "run").agg(
        F.min("snapshot_ts").alias("start_ts"), F.max_by("next_ts", "snapshot_ts").alias("end_ts"),
        status_name(F.max("status_code")).alias("status"), F.count(F.lit(1)).alias("n_collections"),
        F.count_if(F.col("status") == CRITICAL).alias("n_critical")).drop("run")
