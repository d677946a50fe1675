"""Database health checks over typed monitoring views.

Every check answers for every database collection ``(db_id, snapshot_ts)`` at
once and returns detail rows carrying a ``status`` column (OK, WARNING or
CRITICAL). Verdicts per collection are formed by :mod:`fleetlens.operators.verdicts`.
All groupings and joins include the collection key, so one database never
affects another's rows and the work partitions by database.
"""
