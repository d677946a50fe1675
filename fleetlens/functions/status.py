"""Health states and two-level grading.

A state is one of OK < WARNING < CRITICAL, with codes 0, 1, 2 as a monitor
receives them. Grading is strict: CRITICAL if the value is past the critical
threshold, else WARNING if past the warning threshold, else OK.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
STATES = (OK, WARNING, CRITICAL)


def grade(value: Column, warn, crit, high_is_bad: bool = True,
          null_status: str = CRITICAL) -> Column:
    """Two-level comparison, critical first.

    ``warn`` and ``crit`` are literals or columns (a per-database threshold
    table joined in). High-is-bad compares with ``>``, low-is-bad with ``<``.
    A NULL value gets ``null_status``.
    """
    w = warn if isinstance(warn, Column) else F.lit(warn)
    c = crit if isinstance(crit, Column) else F.lit(crit)
    if high_is_bad:
        worse_than_c, worse_than_w = value > c, value > w
    else:
        worse_than_c, worse_than_w = value < c, value < w
    return (F.when(value.isNull(), F.lit(null_status))
            .when(worse_than_c, F.lit(CRITICAL))
            .when(worse_than_w, F.lit(WARNING))
            .otherwise(F.lit(OK)))


def status_code(status: Column) -> Column:
    """0, 1, 2 for OK, WARNING, CRITICAL."""
    return (F.when(status == CRITICAL, F.lit(2))
            .when(status == WARNING, F.lit(1))
            .when(status == OK, F.lit(0))
            .cast("int"))


def status_name(code: Column) -> Column:
    """Inverse of :func:`status_code`."""
    return (F.when(code == 2, F.lit(CRITICAL))
            .when(code == 1, F.lit(WARNING))
            .when(code == 0, F.lit(OK)))
