"""Verdicts: from a check's detail rows to one state per collection.

``worst_status`` reduces detail rows to the worst state, ``render_report``
folds them into a message and ``label=value`` performance data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.status import CRITICAL, OK, WARNING, grade as grade_column, status_code, status_name

K = ["db_id", "snapshot_ts"]

# State given to a successful collection whose check returned no rows.
EMPTY_POLICY = {
    "tablespace_size": WARNING, "archive_dest_usage": WARNING, "daily_commits": WARNING,
    "long_op_histogram": WARNING, "undo_health": WARNING, "undo_sizing": WARNING,
    "account_changes": WARNING, "apply_lag": WARNING, "standby_dest_health": WARNING,
    "shipping_process_health": WARNING, "apply_process_health": WARNING,
    "recovery_area_usage": CRITICAL, "config_drift": CRITICAL,
}


def grade(df: DataFrame, value: str, warn, crit, high_is_bad: bool = True,
          out: str = "status", null_status: str = CRITICAL) -> DataFrame:
    """Add a graded state column for ``value`` (literal or per-row thresholds)."""
    w = F.col(warn) if isinstance(warn, str) else warn
    c = F.col(crit) if isinstance(crit, str) else crit
    return df.withColumn(out, grade_column(F.col(value), w, c, high_is_bad, null_status))


def worst_status(details: DataFrame, keys=None) -> DataFrame:
    """Worst state over each key's detail rows, with row and not-OK counts."""
    keys = keys or K
    return (details.groupBy(*keys)
            .agg(F.max(status_code(F.col("status"))).alias("status_code"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("status") != F.lit(OK)).alias("n_bad"))
            .select(*keys, status_name(F.col("status_code")).alias("status"),
                    F.col("status_code").cast("int").alias("status_code"), "n_rows", "n_bad"))


def perf_pairs(*pairs: tuple[Column, Column]) -> Column:
    """Performance data of one detail row: an array of ``(label, value)`` text pairs."""
    return F.array(*[F.struct(F.coalesce(label.cast("string"), F.lit("total")).alias("label"),
                              F.coalesce(value.cast("string"), F.lit("")).alias("value"))
                     for label, value in pairs])


def render_report(details: DataFrame, keys=None, label: Column | None = None,
                  perf: Column | None = None, check: str | None = None) -> DataFrame:
    """Fold each key's detail rows into ``message`` and ``perfdata``.

    ``label`` names a row in the message (defaults to the row's status),
    ``perf`` is a :func:`perf_pairs` array. The message lists the rows that are
    not OK, sorted by label; performance data lists every pair sorted by label,
    as ``label=value`` separated by spaces. Each group is one collection's rows
    of one check, so its size is bounded by that database's object count.
    """
    keys = keys or K
    label = label if label is not None else F.col("status")
    perf = perf if perf is not None else F.array()
    rows = details.select(*keys, F.col("status"), label.cast("string").alias("__label"), perf.alias("__perf"))
    folded = rows.groupBy(*keys).agg(
        F.max(status_code(F.col("status"))).alias("status_code"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list(F.when(F.col("status") != OK,
                                           F.concat_ws(" ", F.col("status"), F.col("__label"))))).alias("bad"),
        F.array_sort(F.flatten(F.collect_list("__perf"))).alias("perf"))
    return folded.select(
        *keys, status_name(F.col("status_code")).alias("status"),
        F.col("status_code").cast("int").alias("status_code"), "n_rows",
        _message(F.col("status_code"), F.col("n_rows"), F.col("bad"), check).alias("message"),
        F.array_join(F.transform("perf", lambda p: F.concat(p["label"], F.lit("="), p["value"])), " ")
        .alias("perfdata"))


def _message(code: Column, n_rows: Column, bad: Column, check: str | None) -> Column:
    head = F.concat(status_name(code), F.lit(": "), F.lit(f"{check} " if check else ""),
                    n_rows.cast("string"), F.lit(" row(s)"))
    return F.when(F.size(bad) > 0, F.concat(head, F.lit("; "), F.array_join(bad, ", "))).otherwise(head)


def distinct_collections(collections: DataFrame) -> DataFrame:
    """One row per collection attempt; exported copies count once."""
    return collections.dropDuplicates(K).select(*K, "error")
